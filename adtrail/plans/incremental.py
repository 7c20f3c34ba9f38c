"""Incremental attribution: fold new impressions and purchases into stored state.

State lives under one folder as versioned tables (version n = run n):

* ``impressions``: typed silver impressions over all loads so far (with
  lineage, so a later load competes under the full occurrence order);
* ``purchases``: typed silver purchase lines, likewise;
* ``exposures``: member exposures of the stored impressions;
* ``attribution``: the attributed conversions;
* ``replaced_impressions``: ids of stored impressions that lost their place in the run.

Rows that a run brought in are marked (``is_new``), so every later step reads
them from the stored tables and nothing is computed twice.

A run merges the new rows by key, finds the impressions and lines whose
winning row changed, and recomputes credit only where it can change: lines of
members whose exposures changed (scanned at or after the earliest changed
exposure) and lines whose own winning row changed.  Everything else is carried
over.  The result always equals a full rebuild over all rows received so far;
a run with no new rows rewrites the same content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import lookback_start, wall_clock_literal
from adtrail.operators import attribution, feeds, identity
from adtrail.operators.asof import CELL_ROWS
from adtrail.operators.feeds import IMPRESSIONS, PURCHASES, FeedSpec
from adtrail.operators.ranking import asc, keep_first
from adtrail.session import materialize
from adtrail.sources.tables import VersionedTable

STATE_TABLES = ("impressions", "purchases", "exposures", "attribution", "replaced_impressions")
IS_NEW = "is_new"


def _near(stored: DataFrame, new: DataFrame, time: str) -> Column:
    """Whether a stored row lies in the time range of ``new``, or has no time."""
    low, high = new.agg(F.min(time), F.max(time)).first()
    if low is None:
        return stored[time].isNull()
    return stored[time].isNull() | stored[time].between(wall_clock_literal(low), wall_clock_literal(high))


def merge_by_key(stored: DataFrame | None, new: DataFrame, spec: FeedSpec, near: Column | None = None) -> DataFrame:
    """Merge typed ``new`` rows into typed winners ``stored``; ``is_new`` marks winners not stored before.

    Stored rows outside ``near`` can't share a key with a new row and are passed on as they are.
    """
    order = spec.rank_order(new) + [asc(IS_NEW)]
    rows = new.withColumn(IS_NEW, F.lit(True))
    if stored is None:
        return keep_first(rows, list(spec.group_keys), order)
    stored = stored.select(*new.columns, F.lit(False).alias(IS_NEW))
    rivals = stored if near is None else stored.where(near)
    winners = keep_first(rows.unionByName(rivals), list(spec.group_keys), order)
    return winners if near is None else winners.unionByName(stored.where(~near))


def replaced_ids(stored: DataFrame, merged: DataFrame, spec: FeedSpec, row_id: str) -> DataFrame:
    """Ids of stored winners whose key a new row has taken."""
    taken = merged.where(IS_NEW).select(*[F.col(k).alias(f"_t_{k}") for k in spec.group_keys])
    same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(taken[f"_t_{k}"]) for k in spec.group_keys])
    return stored.join(taken, same, "left_semi").select(row_id).distinct()


class AttributionState:
    """Versioned state tables of incremental attribution under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.tables = {n: VersionedTable(f"{self.root}/{n}") for n in STATE_TABLES}

    def latest_run(self, spark: SparkSession) -> int | None:
        return self.tables["attribution"].latest_version(spark)

    def read(self, spark: SparkSession, name: str, run: int | None = None) -> DataFrame | None:
        return self.tables[name].read(spark, run)


def refresh_attribution(spark: SparkSession, state: AttributionState,
                        new_raw_impressions: DataFrame, new_raw_purchases: DataFrame,
                        idmap: DataFrame, *, run: int | None = None,
                        lookback_days: int = attribution.LOOKBACK_DAYS,
                        cell_rows: int = CELL_ROWS) -> DataFrame:
    """Fold one batch of new raw rows into the state and return the attribution.

    ``run`` defaults to the next version; passing the number of a run that
    failed midway redoes it from the previous version.
    """
    last = state.latest_run(spark)
    if run is None:
        run = 0 if last is None else last + 1
    earlier = [v for v in state.tables["attribution"].versions(spark) if v < run]
    prev = earlier[-1] if earlier else None

    def previous(name):
        return state.read(spark, name, prev) if prev is not None else None

    def stored(name, df):
        state.tables[name].write(df, run)
        return state.read(spark, name, run)

    # 1. Merge impressions; exposures follow the changed winners.
    new_imps = feeds.typed(new_raw_impressions, IMPRESSIONS).drop(IMPRESSIONS.rank_column)
    old_imps, old_exposures = previous("impressions"), previous("exposures")
    near = None if old_imps is None else _near(old_imps, new_imps, "request_timestamp")
    imps = stored("impressions", merge_by_key(old_imps, new_imps, IMPRESSIONS, near))
    exposures = identity.member_exposures(imps.where(IS_NEW).select(*IMPRESSIONS.silver_columns), idmap) \
        .withColumn(IS_NEW, F.lit(True))
    if old_imps is not None:
        # Stored, so that Spark knows its size: usually few impressions are replaced.
        gone = stored("replaced_impressions", replaced_ids(old_imps.where(near), imps, IMPRESSIONS, "impression_id"))
        kept = old_exposures.join(gone, "impression_id", "left_anti")
        exposures = exposures.unionByName(kept.withColumn(IS_NEW, F.lit(False)))
    exposures = stored("exposures", exposures)

    # 2. Merge purchases.
    new_lines = feeds.typed(new_raw_purchases, PURCHASES)
    old_lines = previous("purchases")
    lines = stored("purchases", merge_by_key(old_lines, new_lines, PURCHASES))

    # 3. Lines whose credit can change.
    changed = exposures.where(IS_NEW).select("member_token", "exposure_timestamp")
    if old_imps is not None:
        changed = changed.unionByName(old_exposures.join(gone, "impression_id", "left_semi")
                                      .select("member_token", "exposure_timestamp"))
    since = changed.groupBy("member_token").agg(F.min("exposure_timestamp").alias("_since"))
    redo = materialize(lines.join(since, "member_token", "left")
                       .where(F.col(IS_NEW) | (F.col("item_scan_timestamp") >= F.col("_since")))
                       .select(*PURCHASES.silver_columns))

    # 4. Recompute those lines from their members' exposures only.
    members = redo.select("member_token").where(F.col("member_token").isNotNull()).distinct()
    since = redo.agg(F.min(lookback_start("item_scan_timestamp", lookback_days))).first()[0]
    relevant = exposures.select(*identity.TOUCH_COLUMNS).join(members, "member_token", "left_semi")
    if since is not None:
        relevant = relevant.where(F.col("exposure_timestamp") >= wall_clock_literal(since))
    result = attribution.attributed_conversions(redo, relevant, lookback_days=lookback_days, cell_rows=cell_rows)
    if old_lines is not None:
        redone = redo.select("purchase_line_item_id").unionByName(
            replaced_ids(old_lines, lines, PURCHASES, "purchase_line_item_id"))
        result = previous("attribution").join(redone, "purchase_line_item_id", "left_anti").unionByName(result)
    return stored("attribution", result)
