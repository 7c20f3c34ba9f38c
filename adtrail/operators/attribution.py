"""Last-touch attribution and the lookback analyses built on it.

Every purchased line with a member and a scan time is credited to the
member's latest exposure within the lookback (both ends included).  Ties in
time go to the greatest impression_id, then campaign, partner and creative,
NULL least.  The product is ignored, one impression may be credited for many
lines, and zero or negative amounts are credited like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions import lookback_start
from adtrail.operators.asof import CELL_ROWS, Lookup, asof_lookups, asof_scan, \
    pivot_lookups

LOOKBACK_DAYS = 14
# Marker payload in tie-break order: the greatest wins among equal times.
TOUCH_PAYLOAD = ["impression_id", "campaign_id", "partner_id", "creative_id"]
LINE_COLUMNS = ["purchase_line_item_id", "transaction_token", "item_scan_timestamp",
                "product_token", "total_sales_amount", "member_token"]
ATTRIBUTED_COLUMNS = LINE_COLUMNS + ["impression_id", "exposure_timestamp", "campaign_id",
                                     "partner_id", "creative_id", "touch_latency"]


def _eligible_lines(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("member_token").isNotNull()
                           & F.col("item_scan_timestamp").isNotNull())


def buyers(purchases: DataFrame) -> DataFrame:
    """The members whose purchases can be credited; exposures of others decide nothing."""
    return _eligible_lines(purchases).select("member_token").distinct()


def latest_touch(purchases: DataFrame, exposures: DataFrame, *,
                 cell_rows: int = CELL_ROWS,
                 line_columns: list[str] | None = None, payload: list[str] | None = None) -> DataFrame:
    """Each eligible line with its member's latest exposure at or before the scan.

    No lookback is applied: ``touch`` (struct of ``t`` and the payload) is NULL
    only when the member has no exposure up to the scan.
    """
    cols = line_columns or LINE_COLUMNS
    found = asof_scan(exposures, _eligible_lines(purchases), key="member_token",
                      marker_time="exposure_timestamp", payload=TOUCH_PAYLOAD if payload is None else payload,
                      probe_time="item_scan_timestamp", probe_columns=cols,
                      cell_rows=cell_rows)
    return found.withColumnRenamed("marker", "touch")


def touch_payload(columns: list[str]) -> list[str]:
    """What an exposure must bring to decide ``columns`` of its credits: the tie-break up to the last of them."""
    return TOUCH_PAYLOAD[:max((n + 1 for n, c in enumerate(TOUCH_PAYLOAD) if c in columns), default=0)]


def attributed_conversions(purchases: DataFrame, exposures: DataFrame, *,
                           lookback_days: int = LOOKBACK_DAYS,
                           cell_rows: int = CELL_ROWS, columns: list[str] | None = None) -> DataFrame:
    """One row per credited line: the line, its last touch and the latency, or just ``columns`` of these."""
    columns = columns or ATTRIBUTED_COLUMNS
    payload = touch_payload(columns)
    lines = [c for c in LINE_COLUMNS if c in columns or c == "item_scan_timestamp"]
    touched = latest_touch(purchases, exposures, cell_rows=cell_rows, line_columns=lines, payload=payload)
    within = touched.where(F.col("touch").isNotNull() & (
        F.col("touch.t") >= lookback_start("item_scan_timestamp", lookback_days)))
    return within.select(
        *lines, *[F.col(f"touch.{c}").alias(c) for c in payload],
        F.col("touch.t").alias("exposure_timestamp"),
        (F.col("item_scan_timestamp") - F.col("touch.t")).alias("touch_latency")).select(*columns)


def stale_exposure_lines(purchases: DataFrame, exposures: DataFrame, *,
                         lookback_days: int = LOOKBACK_DAYS,
                         cell_rows: int = CELL_ROWS) -> DataFrame:
    """Lines whose member was exposed before the scan, but never inside the lookback."""
    touched = latest_touch(purchases, exposures, cell_rows=cell_rows)
    stale = touched.where(F.col("touch").isNotNull() & (
        F.col("touch.t") < lookback_start("item_scan_timestamp", lookback_days)))
    return stale.select("purchase_line_item_id", "member_token", "total_sales_amount",
                        F.col("touch.t").alias("last_exposure_timestamp"),
                        (F.col("item_scan_timestamp") - F.col("touch.t")).alias("gap"))


def lookback_window_sensitivity(purchases: DataFrame, exposures: DataFrame,
                                windows: tuple[int, ...] = (1, 3, 7, 14, 28), *,
                                cell_rows: int = CELL_ROWS) -> DataFrame:
    """Attributed lines, customers and revenue under several lookbacks.

    A line is attributed under lookback L exactly when its latest touch is at
    most L days old, so one as-of pass serves every L.
    """
    touched = latest_touch(purchases, exposures, cell_rows=cell_rows) \
        .where(F.col("touch").isNotNull())
    lookbacks = F.explode(F.array(*[F.lit(d) for d in windows])).alias("lookback_days")
    expanded = touched.select("member_token", "total_sales_amount", "item_scan_timestamp",
                              F.col("touch.t").alias("t"), lookbacks)
    hit = expanded.where(F.col("t") >= F.col("item_scan_timestamp")
                         - F.make_dt_interval(F.col("lookback_days")))
    agg = hit.groupBy("lookback_days").agg(
        F.count(F.lit(1)).alias("attributed_lines"),
        F.count_distinct("member_token").alias("attributed_customers"),
        F.sum("total_sales_amount").cast("decimal(20,2)").alias("attributed_revenue"))
    # Every lookback gets a row, even one that credits nothing.
    spark = purchases.sparkSession
    all_l = spark.createDataFrame([(d,) for d in windows], "lookback_days int")
    return (all_l.join(agg, "lookback_days", "left")
            .select(F.col("lookback_days").cast("int"),
                    F.coalesce("attributed_lines", F.lit(0)).cast("long").alias("attributed_lines"),
                    F.coalesce("attributed_customers", F.lit(0)).cast("long")
                    .alias("attributed_customers"),
                    "attributed_revenue"))


def lookback_touch_counts(purchases: DataFrame, exposures: DataFrame, *,
                          lookback_days: int = LOOKBACK_DAYS,
                          cell_rows: int = CELL_ROWS) -> DataFrame:
    """Per line: how many exposure rows fall in the lookback, and the first and last.

    One as-of pass answers three lookups per line: the running count and
    latest exposure at the scan, the running count just before the window
    start, and the first exposure from the window start.  No line is ever
    paired with its exposures.
    """
    lines = _eligible_lines(purchases).select(
        "purchase_line_item_id", "member_token", "item_scan_timestamp",
        lookback_start("item_scan_timestamp", lookback_days).alias("window_start"))
    lookups = [Lookup("upto", "item_scan_timestamp"),
               Lookup("before", "window_start", inclusive=False),
               Lookup("first", "window_start", direction="forward")]
    found = asof_lookups(exposures, lines, key="member_token", marker_time="exposure_timestamp",
                         payload=[], probe_columns=["purchase_line_item_id", "member_token"],
                         lookups=lookups, weights={"touches": F.lit(1)}, cell_rows=cell_rows)
    found = found.select("purchase_line_item_id", "member_token", "lookup",
                         F.col("marker.t").alias("t"), "touches")
    per_line = pivot_lookups(found, ["purchase_line_item_id", "member_token"], lookups,
                             ["t", "touches"])
    counted = per_line.withColumn("candidate_touches",
                                  F.col("upto_touches") - F.col("before_touches"))
    return (counted.where(F.col("candidate_touches") > 0)
            .select("purchase_line_item_id", "member_token", "candidate_touches",
                    F.col("upto_t").alias("latest_exposure_timestamp"),
                    F.col("first_t").alias("earliest_exposure_timestamp")))


def tied_last_touches(purchases: DataFrame, exposures: DataFrame, *,
                      lookback_days: int = LOOKBACK_DAYS,
                      cell_rows: int = CELL_ROWS) -> DataFrame:
    """Attributed lines whose latest candidate time is shared by several impressions.

    Exposures are first reduced to one row per (member, time) holding the
    number of distinct impressions and the greatest one; the as-of lookup
    then carries that summary.
    """
    per_instant = exposures.where(F.col("member_token").isNotNull()
                                  & F.col("exposure_timestamp").isNotNull()) \
        .groupBy("member_token", "exposure_timestamp") \
        .agg(F.count_distinct("impression_id").alias("tied_impressions"),
             F.max("impression_id").alias("credited_impression_id"))
    found = asof_scan(per_instant, _eligible_lines(purchases), key="member_token",
                      marker_time="exposure_timestamp",
                      payload=["tied_impressions", "credited_impression_id"],
                      probe_time="item_scan_timestamp",
                      probe_columns=["purchase_line_item_id", "item_scan_timestamp"],
                      cell_rows=cell_rows)
    tied = found.where(F.col("marker").isNotNull()
                       & (F.col("marker.t") >= lookback_start("item_scan_timestamp", lookback_days))
                       & (F.col("marker.tied_impressions") > 1))
    return tied.select("purchase_line_item_id", F.col("marker.t").alias("exposure_timestamp"),
                       F.col("marker.tied_impressions").cast("long").alias("tied_impressions"),
                       F.col("marker.credited_impression_id").alias("credited_impression_id"))

