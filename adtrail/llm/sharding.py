"""Shards of nearly equal size, cut from one sorted order of the records.

Records are ordered by a group key, so equal records lie together.  Splitters are
drawn from a sample in which a record's chance follows its size; ranges that still
turn out too full are split again.  Exact totals of the ranges then place every
record in the whole order, and the shards are equal stretches of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.llm.frames import saved

#: Records that one range holds about; the number of ranges and splitters follows from it.
RANGE_ROWS = 500_000

#: Sampled records for each splitter.
SAMPLES = 30


def _ranges(keyed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add the number of the range between two splitters that holds each record."""
    pairs = np.array([tuple(s) for s in splitters], [("g", "i8"), ("t", "i8")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            own = np.empty(rows.num_rows, pairs.dtype)
            own["g"], own["t"] = rows.column("_group").to_numpy(), rows.column("_tie").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(np.searchsorted(pairs, own, "right").astype(np.int32))],
                [*rows.schema.names, "_range"])
    return keyed.mapInArrow(work, keyed.withColumn("_range", F.lit(0)).schema)


def _splitters(sample: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
    """Quantiles of a sample; one that falls into a group alone moves to the group's start."""
    sample = sorted(sample)
    picked = [sample[len(sample) * k // count] for k in range(1, count)] if sample else []
    groups = [g for g, _ in picked]
    return [(g, t if groups.count(g) > 1 else -1) for g, t in dict.fromkeys(picked)]


def assign_shards(records: DataFrame, shards: int, size_column: str, group_column: str,
                  seed: int = 11) -> DataFrame:
    """``records`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    The shards' sums of ``size_column`` differ by a few records.  Records of equal
    ``group_column`` (a long; NULL is a group too) share a shard as long as their group
    holds at most a twentieth of one.  Sizes must not be negative.
    """
    keyed = saved(records.withColumn("_group", F.coalesce(F.col(group_column), F.lit(0)).cast("long")))
    # The stored rows never change their order, so this number stays the same.
    keyed = keyed.withColumn("_tie", F.monotonically_increasing_id())
    size = F.col(size_column).cast("long")
    rows, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    count = max(shards, -(-rows // RANGE_ROWS))
    fair = max(1, total / count)

    def sample(of: DataFrame, share: float) -> list[tuple[int, int]]:
        return [tuple(r) for r in of.where(F.rand(seed) < size * SAMPLES / share).select("_group", "_tie").collect()]

    splitters = _splitters(sample(keyed, fair), count)
    while True:
        ranged = _ranges(keyed, sorted(splitters))
        full = [(r["_range"], r["s"]) for r in ranged.groupBy("_range").agg(
            F.sum(size).alias("s"), F.count(F.lit(1)).alias("n"), F.max(size).alias("m"))
            .where((F.col("s") > 2 * fair + F.col("m")) & (F.col("n") > 1)).collect()]
        more = set()
        for number, held in full:
            inside = sample(ranged.where(F.col("_range") == number), fair)
            more |= {s for s in sorted(inside)[:: SAMPLES]} - set(splitters)
        if not more:
            break
        splitters = sorted({*splitters, *more})

    order = Window.partitionBy("_range").orderBy("_group", "_tie")
    group = Window.partitionBy("_range", "_group")
    ranged = ranged.withColumn("_end", F.sum(size).over(order)).withColumn("_held", F.sum(size).over(group)) \
        .withColumn("_first", F.min(F.col("_end") - size).over(group))
    before, start = {}, 0
    for number, held in sorted((r["_range"], r["s"]) for r in ranged.groupBy("_range").agg(F.sum(size).alias("s")).collect()):
        before[number], start = start, start + held
    spark = records.sparkSession
    offsets = spark.createDataFrame(list(before.items()), "_range int, _before long")
    small = F.col("_held") * shards * 20 <= total
    middle = F.when(small, F.col("_first") + F.col("_held") / 2).otherwise(F.col("_end") - size / 2) + F.col("_before")
    placed = ranged.join(F.broadcast(offsets), "_range").withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int"))
    placed = saved(placed.withColumn("_nth", F.row_number().over(
        Window.partitionBy("_range", "shard").orderBy("_group", "_tie"))))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_skip", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return placed.join(F.broadcast(slots.drop("_n")), ["shard", "_range"]).withColumn(
        "slot", F.col("_skip") + F.col("_nth") - 1).select(*records.columns, "shard", "slot")
