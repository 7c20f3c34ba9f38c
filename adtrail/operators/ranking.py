"""Numbering repeated rows within groups, safe against hot groups.

``row_number`` over a window puts every row of a group into one task.  That is
fine while groups are small, but a single key (a shared kiosk cookie, the
NULL token) can hold a large share of a feed.  ``number_within_groups``
therefore samples the keys first, whatever the size of the table.  A key with
more rows than a task's fair share is numbered by a range-partitioned global
sort, which spreads it over many tasks, plus per-task offsets; all other keys
share one window.

Keeping only the first row of each group never needs this: Spark inserts a
partial ``WindowGroupLimit`` before the shuffle, so a hot key is cut to one
row per map task before it moves (see ``keep_first``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.key_map import split_repeated
from adtrail.session import require_checkpoint_dir


@dataclass(frozen=True)
class OrderKey:
    """One sort key: column name, direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def asc(column: str) -> OrderKey:
    """Ascending, NULL last."""
    return OrderKey(column)


def desc_nulls_first(column: str) -> OrderKey:
    """Descending with NULL ahead of every value."""
    return OrderKey(column, descending=True, nulls_first=True)


def full_order(df: DataFrame, keys: list[str], order: list[OrderKey],
               exclude: tuple[str, ...] = ()) -> list[OrderKey]:
    """``order`` followed by every other column in schema order, ascending, NULL last.

    The trailing columns make the numbering deterministic: only rows equal
    in every column can swap places, and those are interchangeable.
    """
    used = set(keys) | {k.column for k in order} | set(exclude)
    return list(order) + [asc(c) for c in df.columns if c not in used]


def keep_first(df: DataFrame, keys: list[str], order: list[OrderKey]) -> DataFrame:
    """The first row of each group under ``order`` (NULL keys form one group)."""
    w = Window.partitionBy(*keys).orderBy(*[k.expr() for k in order])
    return (df.withColumn("_first", F.row_number().over(w))
              .where(F.col("_first") == 1).drop("_first"))


def keep_first_of_few(df: DataFrame, keys: list[str], order: list[OrderKey]) -> DataFrame:
    """``keep_first`` for wide tables with few repeated keys: only rows that may have copies are shuffled."""
    repeated, single = split_repeated(df, keys)
    return keep_first(repeated, keys, order).unionByName(single)


# No task takes more rows of one key than this, however large the table is.
MOST_TASK_ROWS = 5_000_000
# At most about this many keys are numbered by the global sort.
MOST_HOT_KEYS = 10_000
# Sampled rows that stand for a task's fair share.
SAMPLED = 50


def find_hot_keys(df: DataFrame, keys: list[str], *, seed: int = 17, known_rows: int | None = None) -> list[tuple]:
    """Keys with more rows than a task's fair share, estimated from a sample.

    The fair share is that of a quarter of a shuffle partition, at most
    ``MOST_TASK_ROWS``.  ``known_rows`` saves the row count when the caller has it.
    """
    total = df.count() if known_rows is None else known_rows
    tasks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fair = max(1, total // MOST_HOT_KEYS, min(total // tasks, MOST_TASK_ROWS))
    fraction = min(1.0, SAMPLED / fair)
    hot = (df.select(*keys).sample(fraction=fraction, seed=seed).groupBy(*keys).count()
             .where(F.col("count") > max(1, fair * fraction)).drop("count"))
    return [tuple(r) for r in hot.collect()]


def _number_by_global_sort(df: DataFrame, keys: list[str], order: list[OrderKey],
                           rank_col: str) -> DataFrame:
    """Number rows of a few huge groups without putting a group in one task."""
    require_checkpoint_dir(df.sparkSession)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [k.expr() for k in order]
    positioned = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_pos", F.monotonically_increasing_id()))
    # Both uses below must see the same partition ids and positions, so the
    # sorted rows are written once to the shared checkpoint folder.
    positioned = positioned.checkpoint(eager=True)
    per_part = (positioned.groupBy(*keys, "_pid")
                .agg(F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # A key fills whole partitions but for its ends, so offsets has at most partitions + hot keys rows.
    o = F.broadcast(offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_pid",
                                   "_first_pos", "_before").withColumnRenamed("_pid", "_o_pid"))
    cond = reduce(lambda a, b: a & b,
                  [positioned[k].eqNullSafe(o[f"_o_{k}"]) for k in keys]) & (positioned["_pid"] == o["_o_pid"])
    joined = positioned.join(o, cond, "inner")
    rank = (F.col("_pos") - F.col("_first_pos") + F.lit(1) + F.col("_before")).cast("long")
    return joined.withColumn(rank_col, rank).select(*df.columns, rank_col)


def number_within_groups(df: DataFrame, keys: list[str], order: list[OrderKey],
                         rank_col: str, *, skew_safe: bool = True,
                         known_rows: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n within each group of ``keys`` under ``order``.

    NULL keys form one group.  With ``skew_safe`` the keys are sampled first;
    hot keys take the global-sort path, all others one window.
    """
    w = Window.partitionBy(*keys).orderBy(*[k.expr() for k in order])

    def windowed(frame: DataFrame) -> DataFrame:
        return frame.withColumn(rank_col, F.row_number().over(w).cast("long"))

    hot = find_hot_keys(df, keys, known_rows=known_rows) if skew_safe else []
    if not hot:
        return windowed(df)
    named = df.sparkSession.createDataFrame(hot, df.select(*keys).schema).toDF(*[f"_h_{k}" for k in keys])
    is_hot = reduce(lambda a, b: a & b, [df[k].eqNullSafe(named[f"_h_{k}"]) for k in keys])
    cold = windowed(df.join(F.broadcast(named), is_hot, "left_anti"))
    warm = _number_by_global_sort(df.join(F.broadcast(named), is_hot, "left_semi"), keys, order, rank_col)
    return cold.unionByName(warm)


def number_few_repeats(df: DataFrame, keys: list[str], order: list[OrderKey], rank_col: str, *,
                       skew_safe: bool = True, known_rows: int | None = None) -> DataFrame:
    """``number_within_groups`` for wide tables with few repeated keys: a row without copies is number 1 where it is."""
    total = df.count() if known_rows is None else known_rows
    repeated, single = split_repeated(df, keys)
    return number_within_groups(repeated, keys, order, rank_col, skew_safe=skew_safe, known_rows=total) \
        .unionByName(single.withColumn(rank_col, F.lit(1).cast("long")))
