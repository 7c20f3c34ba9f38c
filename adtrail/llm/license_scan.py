"""Known license texts inside documents, found by MinHash bands over overlapping windows of word n-grams.

Templates of about one size share a grid of windows, a little longer than they are.  A
window's bands are its least hashes under several hash functions.  There are so many bands
that a window which holds enough of a template shares one with it with a chance of at
least ``1 - MISS``.  The window is then verified by the exact share of the whole template's
n-grams in it.  A band can only be shared where the n-gram behind it stands, so windows
without any such n-gram are passed over.

Only built-in functions run on the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The chance that a window at the limit of ``share`` has no band in common with its template.
MISS = 0.001

#: Templates are held by every task, so their number is bounded.
MOST_TEMPLATES = 5000

WORDS = 5


def grid(size: int) -> tuple[int, int, int]:
    """(class, step, length) of the windows for templates of ``size`` n-grams; classes grow by a quarter."""
    most = 1
    while most < size:
        most = max(most + 1, most * 5 // 4)
    step = most // 8 + 1
    # Any stretch of the class's size, and a quarter more for words put in, lies whole in a window.
    return most, step, most + most // 4 + step - 1


def bands_for(size: int, share: float) -> int:
    """How many bands a template of ``size`` n-grams needs."""
    held = math.ceil(size * share)
    likeness = held / (grid(size)[2] + size - held)
    return 1 if likeness >= 1 else math.ceil(math.log(MISS) / math.log(1 - likeness))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def ngrams(text: Column) -> Column:
    """Hashes of the text's runs of five words; letters and digits make words, case does not count."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(
        F.size(h) >= WORDS, F.transform(F.sequence(F.lit(1), F.size(h) - (WORDS - 1)), lambda i: F.xxhash64(
            *[F.get(h, i + (k - 1)) for k in range(WORDS)]))).otherwise(F.array().cast("array<bigint>")))


def _bands(grams: Column, bands: int) -> Column:
    """(least hash, the n-gram that has it) for each of the hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda k: F.array_min(
        F.transform(grams, lambda g: F.struct(F.xxhash64(g, k).alias("least"), g.alias("gram")))))


def _constant_map(entries: dict[int, set[str]]) -> Column:
    """A map from each number to an array of SQL values."""
    return F.expr(f"map({', '.join(f'{key}L, array({", ".join(sorted(values))})' for key, values in entries.items())})")


def _look_up(keys: Column, entries: Column) -> Column:
    """The values of all ``keys`` that a constant map has, without repeats."""
    return F.array_distinct(F.flatten(F.transform(F.array_intersect(keys, F.map_keys(entries)), lambda k: F.element_at(entries, k))))


def _windows(grams: Column, grids: Column, templates: Column, bands: int) -> Column:
    """(class, start, window, found): the windows that share a band with the templates ``found``."""
    hits = _let(F.array_intersect(grams, F.map_keys(grids)), lambda known: F.filter(
        F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))), lambda x: F.array_contains(known, x["gram"])))

    def over(at: Column, g: Column) -> Column:
        first = F.greatest(F.lit(0), F.floor((at - g["length"]) / g["step"]).cast("int") + 1)
        return F.transform(F.sequence(first, F.floor(at / g["step"]).cast("int")), lambda nth: F.struct(
            g["class"].alias("class"), (nth * g["step"]).alias("start"), g["length"].alias("length")))
    places = F.array_distinct(F.flatten(F.transform(hits, lambda x: F.flatten(
        F.transform(F.element_at(grids, x["gram"]), lambda g: over(x["at"], g))))))
    return F.filter(F.transform(places, lambda p: _let(F.slice(grams, p["start"] + 1, p["length"]), lambda window: F.struct(
        p["class"].alias("class"), p["start"].alias("start"), window.alias("window"),
        _look_up(F.transform(_bands(window, bands), lambda b: b["least"]), templates).alias("found")))), lambda w: F.size(w["found"]) > 0)


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]], share: float = 0.75,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, license, share, first_word, passages), a row per document and license in it.

    ``templates`` are (license, text) pairs of at least five words.  ``share`` is the
    greatest part of a whole template's n-grams found in one window, ``first_word`` where
    the first of them stands (from 0), ``passages`` the number of stretches of overlapping
    windows with enough of the template.  Documents without a match, without text or with
    fewer than five words have no row; long texts are scanned whole.
    """
    templates = [t for t in dict.fromkeys(templates) if t[1]]
    if len(templates) > MOST_TEMPLATES:
        raise ValueError(f"at most {MOST_TEMPLATES} templates, not {len(templates)}")
    spark = docs.sparkSession
    named = spark.createDataFrame(templates, "license string, text string").select("license", ngrams(F.col("text")).alias("grams")) \
        .select("license", F.array_distinct("grams").alias("grams")).where(F.size("grams") > 0)
    sizes = [r[0] for r in named.select(F.size("grams")).collect()]
    if not sizes:
        return docs.limit(0).select(id_column, F.lit("").alias("license"), F.lit(0.0).alias("share"),
                                    F.lit(0).alias("first_word"), F.lit(0).cast("long").alias("passages"))
    bands = max(bands_for(size, share) for size in sizes)
    known = named.withColumn("bands", _bands(F.col("grams"), bands)).collect()
    grids, found = defaultdict(set), defaultdict(set)
    for number, template in enumerate(known):
        most, step, length = grid(len(template["grams"]))
        for band in template["bands"]:
            grids[band["gram"]].add(f"struct({most} AS class, {step} AS step, {length} AS length)")
            found[band["least"]].add(str(number))
    grids, found = _constant_map(grids), _constant_map(found)
    whole = spark.createDataFrame([(n, grid(len(t["grams"]))[0], t["license"], t["grams"]) for n, t in enumerate(known)],
                                  "template int, class int, license string, held array<bigint>")

    held = docs.select(F.col(id_column).alias("id"), ngrams(F.col(text_column).cast("string")).alias("grams")) \
        .where(F.arrays_overlap("grams", F.map_keys(grids))) \
        .select("id", F.explode(_windows(F.col("grams"), grids, found, bands)).alias("w")) \
        .select("id", "w.class", "w.start", "w.window", F.explode("w.found").alias("template")) \
        .join(F.broadcast(whole), ["template", "class"]) \
        .withColumn("common", F.array_intersect("window", "held")).withColumn("share", F.size("common") / F.size("held")) \
        .where(F.col("share") >= share).select(
            "id", "license", "share", (F.col("start") + F.array_position("window", F.get("common", 0)) - 1).cast("int").alias("first_word"),
            F.struct("start", (F.col("start") + F.size("window")).alias("end")).alias("place"))
    begins = F.filter("places", lambda p, i: (i == 0) | (p["start"] >= F.get("places", i - 1)["end"]))
    return held.groupBy("id", "license").agg(F.max("share").alias("share"), F.min("first_word").alias("first_word"),
                                             F.array_sort(F.collect_set("place")).alias("places")) \
        .select(F.col("id").alias(id_column), "license", "share", "first_word", F.size(begins).cast("long").alias("passages"))
