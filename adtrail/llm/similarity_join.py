"""Documents whose word n-grams overlap, found by an exact set similarity join.

A document is the set of its distinct n-grams of words.  Two documents link when
``100 * shared >= percent * united``.  The join returns the connected components
of those links, and it is exact: no candidate is dropped or capped.

1. *Low n-grams.*  Of each document's n-grams, ordered by hash, a bit more than
   the lowest quarter is enough to see whether a partner can exist: both sides of
   a link share some of theirs.  Documents that share too few leave here.
2. *Rare first.*  For the others every n-gram is counted.  With n-grams ordered
   from rare to frequent, linked documents share one within their prefixes, the
   rarest ``n - ceil(n * percent / 100) + 1``.
3. *Pivots.*  All documents with a prefix n-gram are first compared with one of
   them only, then those left with another one, until that links few more.  A
   group of k near copies thus costs a few times k comparisons, not k * k.
4. *The rest.*  Documents that are not in their last pivot's component are paired
   with all others of the n-gram, as far as the length and positional filters
   allow.  This goes by growing slices of the others, and what one slice connects
   is left out of the next.  Each pair is verified once, after a suffix filter.

Hashes have 64 bits.  Two different n-grams or texts share one with a chance of
about one in 10^19 a pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.llm.frames import batch, binary_array, free_shuffles, per_batch, saved
from adtrail.llm.words import hash_spans, lower_ascii, mix, ngram_hashes, runs, word_spans
from adtrail.operators.components import connected_components


#: Where the slices of partners end, the last end being the number of equal parts.
SLICES = (8, 64)


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word n-grams.

    A text with fewer words has one element, its whole sequence of words; a text
    without words, or NULL, has none.  A to Z count as lower case.
    """
    for _, _, data, offsets in runs(texts):
        data = lower_ascii(data)
        starts, ends, counts = word_spans(data, offsets)
        words = hash_spans(data, starts, ends)
        grams, _ = ngram_hashes(words, counts, size)
        first = 0
        for count in counts.tolist():
            if count >= size:
                yield np.unique(grams[first : first + count - size + 1])
            elif count:
                own, _ = ngram_hashes(words[first : first + count], np.array([count]), count)
                yield mix(own[:1] + np.uint64(count))
            else:
                yield np.zeros(0, np.uint64)
            first += count


def _least_shared(n, percent: int):
    """The fewest n-grams that a set of n shares with any set it links with."""
    return (n * percent + 99) // 100


def _tries(n):
    """How many low n-grams more than the lowest possible first shared one are looked at."""
    return np.maximum(1, n // 10)


def _measure(size: int):
    """(id, key, text) to (id, key, n): the set's size."""
    def work(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch({"id": rows.column("id"), "key": rows.column("key"),
                     "n": np.array([len(s) for s in ngram_sets(rows.column("text"), size)], np.int64)})
    return per_batch(work)


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all hashes of a packed column end to end, their number per row)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(np.uint64) if data else np.zeros(0, np.uint64)
    return values, np.diff(offsets) // 8


def _ask(size: int, percent: int):
    """(key, text) to (gram, key, found) for the low n-grams of each set.

    found > 0: so many n-grams of this document were seen in another one of the
    same batch.  0: this n-gram was seen in no other yet.  -1: it was; the row only
    tells other batches.  A frequent n-gram thus leaves a batch as one row.
    """
    def work(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        low = [s[: len(s) - _least_shared(len(s), percent) + _tries(len(s))].copy()
               for s in ngram_sets(rows.column("text"), size)]
        keys, grams = np.repeat(rows.column("key").to_numpy(), [len(s) for s in low]), np.concatenate(low)
        order = np.lexsort((keys, grams))
        grams, keys = grams[order], keys[order]
        fresh = np.ones(len(grams), bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])
        grams, keys = grams[fresh], keys[fresh]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(grams)), bool), grams[1:] != grams[:-1])))
        sizes = np.diff(np.append(first, len(grams)))
        shared, found = np.unique(keys[np.repeat(sizes > 1, sizes)], return_counts=True)
        # A document's rows stay together, so that they compress well in the shuffle.
        first, many = (a[np.argsort(keys[first], kind="stable")] for a in (first, sizes > 1))
        yield batch({"gram": np.concatenate((grams[first].view(np.int64), mix(shared.view(np.uint64)).view(np.int64))),
                     "key": np.concatenate((keys[first], shared)), "found": np.concatenate((-many.astype(np.int64), found))})
    return per_batch(work)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_ask`` sorted by (gram, key) to (key, found); holds one row between batches."""
    held = np.zeros((3, 0), np.int64)
    for rows in batches:
        gram, key, found = (rows.column(c).to_numpy() for c in ("gram", "key", "found"))
        done = found > 0
        credits = [(key[done], found[done])]
        gram, key, found = np.hstack((held, np.stack((gram, key, found))[:, ~done]))
        if len(gram):
            first = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
            sizes = np.diff(np.append(first, len(gram)))
            shared = (np.minimum.reduceat(found, first) < 0) | (key[first] != key[first + sizes - 1])
            fresh = np.concatenate(([True], (gram[1:] != gram[:-1]) | (key[1:] != key[:-1])))
            told = key[np.repeat(shared, sizes) & fresh & (found == 0)]
            credits.append((told, np.ones(len(told), np.int64)))
            held = np.array([[gram[-1]], [key[-1]], [-1 if shared[-1] else 0]])
        keys, place = np.unique(np.concatenate([k for k, _ in credits]), return_inverse=True)
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, place, np.concatenate([c for _, c in credits]))
        yield batch({"key": keys, "found": sums})


def _pack(size: int):
    """(key, text) to (key, n, grams): the whole set."""
    def work(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = list(ngram_sets(rows.column("text"), size))
        yield batch({"key": rows.column("key"), "n": np.array([len(s) for s in sets], np.int64),
                     "grams": binary_array(sets)})
    return per_batch(work)


def _spread(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(key, n, grams) to one row (gram, key, n) per n-gram."""
    grams, counts = _unpack(rows.column("grams"))
    yield batch({"gram": grams.view(np.int64), "key": np.repeat(rows.column("key").to_numpy(), counts),
                 "n": np.repeat(rows.column("n").to_numpy(), counts)})


def may_link(a: np.ndarray, b: np.ndarray, needed: int) -> bool:
    """Suffix filter: whether the counts of n-grams per hash range still allow ``needed`` shared ones."""
    edges = np.arange(1, 32, dtype=np.uint64) << np.uint64(59)
    ranges = [np.diff(np.concatenate(([0], np.searchsorted(s, edges), [len(s)]))) for s in (a, b)]
    return int(np.minimum(*ranges).sum()) >= needed


def _verify(percent: int):
    """(from, to, a, b) with packed sets to the components (src, dst) of the pairs that link."""
    def work(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keep = np.zeros(rows.num_rows, bool)
        for i, (a, b) in enumerate(zip(rows.column("a"), rows.column("b"))):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            needed = -(-percent * (len(a) + len(b)) // (100 + percent))
            if may_link(a, b, needed):
                keep[i] = len(np.intersect1d(a, b, assume_unique=True)) >= needed
        yield batch({c: rows.column(own).filter(pa.array(keep)) for c, own in (("src", "from"), ("dst", "to"))})
    return per_batch(work)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    side = lambda key, grams: sets.select(F.col("key").alias(key), F.col("grams").alias(grams))
    return saved(pairs.join(side("src", "a"), "src").join(side("dst", "b"), "dst")
                 .select("from", "to", "a", "b").mapInArrow(_verify(percent), "src long, dst long"))


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """The prefix rows with the components that they are in once linked components are one."""
    merged = connected_components(links).where("node_key <> component_key")
    placed = saved(placed.join(merged.withColumnRenamed("node_key", "component"), "component", "left").select(
        "gram", "key", "n", "left", F.coalesce("component_key", "component").alias("component")))
    free_shuffles(placed)
    return placed


def _filters(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two prefix rows that share an n-gram.

    ``left`` counts the n-grams from this one on.  If it is the first that both
    share, they share no more than the smaller ``left``.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (F.least(f"{a}.left", f"{b}.left") * (100 + percent) >= (n + m) * percent))


def _pairs(joined: DataFrame) -> DataFrame:
    """Each pair of documents once, with the components that they are in."""
    ends = [F.struct(f"{side}.key", f"{side}.component") for side in ("a", "b")]
    low, high = F.least(*ends), F.greatest(*ends)
    return joined.select(low["key"].alias("src"), high["key"].alias("dst"), low["component"].alias("from"),
                         high["component"].alias("to")).distinct()


def _likely(texts: DataFrame, hopeful: DataFrame) -> DataFrame:
    """The texts whose key may be in ``hopeful``, so that few others travel to the exact join.

    The keys set bits in a map of 2**26, which bounds what is broadcast; the more of
    them are set, the more other texts pass.
    """
    word, bit = (lambda key: F.pmod(key, F.lit(2**20)).cast("int")), lambda key: F.shiftrightunsigned(key, 58).cast("int")
    words = hopeful.groupBy(word(F.col("key")).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 58) as int))")).alias("_bits"))
    return texts.withColumn("_word", word(F.col("key"))).join(F.broadcast(words), "_word") \
        .where(F.getbit("_bits", bit(F.col("key"))) == 1).drop("_word", "_bits")


def text_key(text: Column | str) -> Column:
    """What stands for a text in the join: equal texts have equal keys; NULL counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  size: int = 5, percent: int = 75) -> DataFrame:
    """(id, key, n, component): each row's text key, set size and component of linked texts.

    ``component`` is a text key shared by all texts that links connect.  Rows
    without words have n = 0 and belong with no other row, whatever ``component``
    says.  Ids may repeat or be NULL.
    """
    texts = docs.select(F.col(id_column).alias("id"), text_key(text_column).alias("key"),
                        F.col(text_column).cast("string").alias("text")) \
        .withColumn("row", F.xxhash64("id"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = saved(texts.select("id", "key", "text").mapInArrow(
        _measure(size), f"id {id_type}, key long, n long"))

    found = (texts.select("key", "text")
             .mapInArrow(_ask(size, percent), "gram long, key long, found long")
             .repartition("gram").sortWithinPartitions("gram", "key")
             .mapInArrow(_answer, "key long, found long")
             .groupBy("key").agg(F.sum("found").alias("found")))
    least = F.floor((F.col("n") * percent + 99) / 100)
    # Of the rows that hold a text one is looked up again, so a text with many copies travels once.
    hopeful = saved(rows.where("n > 0").withColumn("row", F.xxhash64("id"))
                    .groupBy("key").agg(F.min("row").alias("row"), F.first("n").alias("n"))
                    .join(found, "key").where(F.col("found") >= F.greatest(F.lit(1), F.floor(least / 10)))
                    .select("key", "row"))
    chosen = _likely(texts, hopeful).join(hopeful, ["key", "row"]).groupBy("key", "row").agg(F.first("text").alias("text"))
    sets = saved(chosen.select("key", "text").mapInArrow(_pack(size), "key long, n long, grams binary"))

    grams = sets.mapInArrow(per_batch(_spread), "gram long, key long, n long")
    known = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # N-grams of one text come first and pair with nothing, so the rest is numbered from the end.
    last = Window.partitionBy("key").orderBy(F.desc("df"), F.desc("gram"))
    prefix = saved(grams.join(known, "gram").withColumn("left", F.row_number().over(last))
                   .where(F.col("left") >= F.floor((F.col("n") * percent + 99) / 100))
                   .select("gram", "key", "n", F.col("left").cast("long").alias("left")))

    placed, tried, most = prefix.withColumn("component", F.col("key")), None, 0
    for turn in itertools.count():
        # Another pivot each time, until that links few more; the rest is paired exactly below.
        pivots = placed.groupBy("gram").agg(F.min_by(F.struct("key", "n", "left", "component"), F.xxhash64("key", F.lit(turn)))
                                            .alias("p")).select("gram", "p.*")
        pairs = _pairs(placed.alias("a").join(pivots.alias("b"), "gram").where("a.component <> b.component")
                       .where(_filters("a", "b", percent)))
        pairs = saved(pairs.join(tried, ["src", "dst"], "left_anti") if tried else pairs)
        tried = tried.unionByName(pairs.select("src", "dst")) if tried else pairs.select("src", "dst")
        links = _links(pairs, sets, percent)
        placed = _merged(placed, links)
        found = links.count()
        most = max(most, found)
        if found * 3 <= most:
            break

    # Few partners come first: what they link needs no comparison with the many that follow.
    first = 0
    for end in SLICES:
        heads = placed.groupBy("gram").agg(F.min("component").alias("head"), F.max("component").alias("other")) \
            .where("head <> other").join(pivots.select("gram", "key"), "gram") \
            .join(placed.select("gram", "key", F.col("component").alias("own")), ["gram", "key"]).select("gram", "own")
        apart = placed.join(heads, "gram").where("component <> own").drop("own")
        partners = placed.where(F.pmod(F.xxhash64(F.lit("slice"), "key"), F.lit(SLICES[-1])).between(first, end - 1))
        pairs = saved(_pairs(apart.alias("a").join(partners.alias("b"), "gram").where("a.component <> b.component")
                             .where(_filters("a", "b", percent))).join(tried, ["src", "dst"], "left_anti"))
        tried = tried.unionByName(pairs.select("src", "dst"))
        placed = _merged(placed, _links(pairs, sets, percent))
        first = end
    return rows.select("id", "key", "n").join(placed.select("key", "component").distinct(), "key", "left") \
        .select("id", "key", "n", F.coalesce("component", "key").alias("component"))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      size: int = 5, percent: int = 75) -> DataFrame:
    """(id column, n_shingles, component_id), one row per document.

    ``component_id`` is the least id that links reach from the document, its own
    included.  A document without words links with nothing.  NULL ids are left out
    of the minimum; an empty table gives an empty result.
    """
    placed = similar_texts(docs, id_column, text_column, size, percent)
    least = placed.where("n > 0").groupBy("component").agg(F.min("id").alias("least"))
    return placed.join(least, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("least")).alias("component_id"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                size: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the least id.

    Documents without words all stay.  Rows that repeat both id and text count as copies.
    """
    placed = similar_texts(docs, id_column, text_column, size, percent).where("n > 0")
    kept = placed.groupBy("component").agg(F.min(F.struct("id", "key")).alias("k")) \
        .select(F.col("k.id").alias("_kept_id"), F.col("k.key").alias("_kept_key"))
    keyed = docs.withColumn("_kept_key", text_key(text_column))
    wordless = F.coalesce(F.col(text_column), F.lit("")).rlike(r"^[\x20\x09-\x0D]*\z")
    first = Window.partitionBy("_kept_key", id_column).orderBy(F.lit(1))
    copies = keyed.where(~wordless).join(
        kept, (keyed["_kept_key"] == kept["_kept_key"]) & keyed[id_column].eqNullSafe(kept["_kept_id"]), "left_semi") \
        .withColumn("_copy", F.row_number().over(first)).where("_copy = 1").drop("_copy")
    return copies.unionByName(keyed.where(wordless)).drop("_kept_key")
