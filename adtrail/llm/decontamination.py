"""Passages of test sets inside training documents, found and taken out.

A test text is the set of its runs of ten words.  Each run sets one bit in a small
map that every task holds, so looking up a document's window costs one array access
and hardly any window gets further.  Those that do are compared word by word with the
test runs, which are broadcast in blocks of a fixed size.

Letters, digits and everything outside ASCII make words; A to Z count as a to z, other
capitals don't.  Only built-in functions run on the documents.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.frames import saved

#: What separates words.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: 64-bit integers in the map of known runs: sixteen bits for each run within these bounds.
LEAST_MAP, GREATEST_MAP = 2**8, 2**14

#: The most test runs that are broadcast at once.
BLOCK = 200_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """The words of a text as written; NULL has none."""
    return F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), BREAK), lambda w: w != "")


def passage(words: Column, first: Column, size: Column | int) -> Column:
    """``size`` words from place ``first`` (from 0) as one lower-case text."""
    run = F.array_join(F.slice(words, first + 1, F.lit(size) if isinstance(size, int) else size), " ")
    return F.translate(run, string.ascii_uppercase, string.ascii_lowercase)


def run_hashes(words: Column, size: int) -> Column:
    """A hash of the ``size`` words from each place on; runs with equal passages have equal ones."""
    return let(F.transform(words, lambda w: F.xxhash64(F.lower(w))), lambda h: F.when(
        F.size(h) >= size, F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(
            *[F.get(h, i + k) for k in range(size)]))).otherwise(F.array().cast("array<bigint>")))


def _place(run: Column, places: int) -> Column:
    return F.pmod(run, F.lit(places)).cast("int")


def _bit(run: Column) -> Column:
    return F.shiftrightunsigned(run, 58).cast("int")


def test_runs(tests: DataFrame, window: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(passage, size, run, items): each distinct run of the test texts and the ids of those that hold it.

    A text with fewer than ``window`` words is one run; one without words has none.
    """
    texts = tests.select(F.col(id_column).alias("item"), split_words(F.col(text_column)).alias("words"))
    parts = []
    for size in range(1, window + 1):
        fits = F.size("words") == size if size < window else F.size("words") >= size
        runs = F.transform(run_hashes(F.col("words"), size), lambda run, i: F.struct(
            passage(F.col("words"), i, size).alias("passage"), F.lit(size).alias("size"), run.alias("run")))
        parts.append(texts.where(fits).select("item", F.explode(runs).alias("r")).select("item", "r.*"))
    return reduce(DataFrame.unionByName, parts).groupBy("passage", "size", "run") \
        .agg(F.collect_set("item").alias("items"))


def _known(runs: DataFrame, count: int) -> np.ndarray:
    """The map of known runs: bit ``_bit`` of integer ``_place`` is set for each."""
    places = LEAST_MAP
    while places < GREATEST_MAP and places * 4 < count:
        places *= 2
    bits = np.zeros(places, np.int64)
    one = F.expr("shiftleft(1L, cast(shiftrightunsigned(run, 58) as int))")
    for r in runs.groupBy(_place(F.col("run"), places).alias("place")).agg(F.bit_or(one).alias("bits")).collect():
        bits[r.place] = r.bits
    return bits


def _likely(words: Column, size: int, known: np.ndarray) -> Column:
    """(first, size, passage) of the windows whose bit is set."""
    bits = F.lit(known)
    marked = F.filter(
        F.transform(run_hashes(words, size), lambda run, i: F.struct(run.alias("run"), i.alias("first"))),
        lambda x: F.getbit(F.get(bits, _place(x["run"], len(known))), _bit(x["run"])) == 1)
    return F.transform(marked, lambda x: F.struct(
        x["first"].alias("first"), F.lit(size).alias("size"), passage(words, x["first"], size).alias("passage")))


def find_overlap(docs: DataFrame, tests: DataFrame, window: int = 10, id_column: str = "doc_id",
                 text_column: str = "text", test_id_column: str = "item_id", test_text_column: str = "text") -> DataFrame:
    """(id column, n_words, hits, items), one row per document.

    ``hits`` are the places (from 0, ascending) of the words inside any run of a test
    text, ``items`` the ids of the test texts with such a run, in no order.  Both are
    empty for clean documents and those without text.  Ids may repeat or be NULL; a test
    text without an id marks words but is not listed.  Without test texts all are clean.
    """
    runs = saved(test_runs(tests, window, test_id_column, test_text_column))
    sizes = {r["size"]: r["count"] for r in runs.groupBy("size").count().collect()}
    count = sum(sizes.values())
    known = _known(runs, count)

    def look(words: Column) -> Column:
        maybe = [_likely(words, size, known) for size in sorted(sizes)]
        none = F.array().cast("array<struct<first:int,size:int,passage:string>>")
        return F.struct(F.size(words).cast("long").alias("n_words"), F.concat(none, *maybe).alias("maybe"))
    found = saved(docs.select(F.col(id_column).alias("id"), let(split_words(F.col(text_column)), look).alias("d"))
                  .select("id", "d.*", F.monotonically_increasing_id().alias("row")))

    maybe = found.select("row", F.explode("maybe").alias("m")).select("row", "m.*")
    blocks = max(1, -(-count // BLOCK))
    hits = reduce(DataFrame.unionByName, [
        maybe.join(F.broadcast(runs.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block)
                               .select("passage", "size", "items")), ["passage", "size"])
        for block in range(blocks)])
    inside = F.flatten(F.collect_list(F.sequence(F.col("first"), F.col("first") + F.col("size") - 1)))
    by_row = hits.groupBy("row").agg(F.array_sort(F.array_distinct(inside)).alias("hits"),
                                     F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    item = runs.schema["items"].dataType
    return found.select("id", "n_words", "row").join(by_row, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast(item)).alias("items"))


def _overlap_by_text(docs: DataFrame, tests: DataFrame, text_column: str, options: dict) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a key for the text, and the hits of each key that has some."""
    keyed = docs.withColumn("_text_key", F.xxhash64(text_column))
    found = find_overlap(keyed, tests, id_column="_text_key", text_column=text_column, **options)
    return keyed, found.where(F.size("hits") > 0).groupBy("_text_key").agg(F.first("hits").alias("_hits"))


def drop_contaminated(docs: DataFrame, tests: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a run of a test text; ``options`` as in ``find_overlap``."""
    keyed, found = _overlap_by_text(docs, tests, text_column, options)
    return keyed.join(found, "_text_key", "left_anti").select(*docs.columns)


def cut_passages(docs: DataFrame, tests: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` with the words inside test runs, and what separates them from the next word, taken out of the texts.

    Clean texts stay as they are.
    """
    keyed, found = _overlap_by_text(docs, tests, text_column, options)
    word = BREAK.replace("[", "[^", 1)
    text = F.col(text_column)
    pieces = F.regexp_extract_all(text, F.lit(f"({word}(?:{BREAK})?)"), F.lit(1))
    kept = let(pieces, lambda p: F.transform(F.array_except(F.sequence(F.lit(0), F.size(p) - 1), "_hits"), lambda i: F.get(p, i)))
    cut = F.concat(F.regexp_extract(text, f"^({BREAK})?", 0), F.array_join(kept, ""))
    return keyed.join(found, "_text_key", "left").select(*[
        F.when(F.col("_hits").isNull(), text).otherwise(cut).alias(c) if c == text_column else F.col(c) for c in docs.columns])
