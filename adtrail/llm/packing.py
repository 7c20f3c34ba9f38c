"""Packing of tokenized documents into sequences of one length, without padding between them.

All documents form one long run of tokens, cut every ``length`` tokens.  The first
pass tokenizes and stores the ids with their place inside the partition.  Prefix
sums over the partitions' totals turn that into places in the whole run, and the
second pass cuts each document at the multiples of ``length``.  Only the last
sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.llm.byte_tokens import byte_tokens
from adtrail.llm.frames import batch, binary_array, saved
from adtrail.llm.words import slices


def _tokenize(tokenizer: str, end_id: int):
    """(id, text) to (id, part, place, ids): ids as 16-bit integers if they fit, else 32-bit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = byte_tokens(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.width)
        for rows in batches:
            for first, texts in slices(rows.column("text")):
                ids = [np.append(i, end) for i in encoder.encode(t or "" for t in texts.to_pylist())]
                ends = place + np.cumsum([len(i) for i in ids], dtype=np.int64)
                yield batch({"id": rows.column("id").slice(first, len(texts)),
                             "part": np.full(len(ids), part, np.int32),
                             "place": np.concatenate(([place], ends[:-1])),
                             "tokens": np.array([len(i) for i in ids], np.int64), "ids": binary_array(ids)})
                place = int(ends[-1])
    return run


def _cut(length: int):
    """(id, place, tokens, ids) to one row per piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            place, tokens = (rows.column(c).to_numpy() for c in ("place", "tokens"))
            pieces = (place + tokens - 1) // length - place // length + 1
            owner = np.repeat(np.arange(len(place)), pieces)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = place[owner] // length + nth
            start = np.maximum(sequence * length - place[owner], 0)
            end = np.minimum((sequence + 1) * length - place[owner], tokens[owner])
            ids = [np.frombuffer(b.as_buffer(), "<u2" if len(b.as_buffer()) == 2 * n else "<u4").astype("<u4")
                   for b, n in zip(rows.column("ids"), tokens)]
            # A few thousand pieces at a time bound the size of a batch.
            for a in range(0, len(owner), 4096):
                some = slice(a, a + 4096)
                yield batch({"id": rows.column("id").take(pa.array(owner[some])), "start": start[some],
                             "length": (end - start)[some], "doc_tokens": tokens[owner[some]],
                             "sequence_id": sequence[some], "offset": (place[owner] + start - sequence * length)[some],
                             "ids": binary_array([ids[o][s:e] for o, s, e in zip(owner[some], start[some], end[some])])})
    return run


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: the boundary records of the packed sequences.

    Columns: the id column; start, the document's tokens before the piece; length;
    doc_tokens, its tokens with the end id; sequence_id; offset, the piece's place in
    the sequence; ids, little-endian unsigned 32-bit integers.  A NULL or empty text
    is the end id alone.  Ids of documents may repeat or be NULL.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    stored = saved(texts.mapInArrow(_tokenize(tokenizer, end_id),
                                    f"id {kind}, part int, place long, tokens long, ids binary"))
    # One row for each partition, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("part").agg(F.sum("tokens").alias("total")) \
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = stored.join(F.broadcast(totals), "part") \
        .select("id", (F.col("place") + F.col("before")).alias("place"), "tokens", "ids")
    return placed.mapInArrow(_cut(length), f"id {kind}, start long, length long, doc_tokens long, "
                                           "sequence_id long, offset long, ids binary") \
        .withColumnRenamed("id", id_column)


def sequences(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(sequence_id, ids, documents): the sequences themselves, with the offset of each piece in them."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", F.col(id_column).alias("id"))))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: F.struct(p["id"].alias("id"), p["offset"].alias("offset"))).alias("documents"))
