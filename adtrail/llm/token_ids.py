"""Encoding of text columns into token ids and decoding of them, as DataFrame steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.bpe import encoder
from adtrail.llm.words import slices


def _map_column(df: DataFrame, source: str, target: str, kind: str, work) -> DataFrame:
    """Add ``target``, made of ``source`` by ``work`` on about two megabytes of values at a time."""
    if target in df.columns:
        raise ValueError(f"the table already has a column {target}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, values in slices(rows.column(source)):
                part = rows.slice(first, len(values))
                yield pa.RecordBatch.from_arrays([*part.columns, work(values)], [*part.schema.names, target])
    return df.mapInArrow(run, df.limit(0).withColumn(target, F.lit(None).cast(kind)).schema)


def encode(df: DataFrame, tokenizer: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add the ids of each whole text, as little-endian unsigned 32-bit integers; NULL counts as empty."""
    return _map_column(df, text_column, ids_column, "binary", lambda texts: pa.array(
        encoder(tokenizer).encode([t or b"" for t in texts.cast(pa.binary()).to_pylist()]), pa.binary()))


def decode(df: DataFrame, tokenizer: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text of each row's ids, special tokens included."""
    return _map_column(df, ids_column, text_column, "string", lambda ids: pa.array(
        [encoder(tokenizer).decode(i or b"") for i in ids.to_pylist()], pa.string()))
