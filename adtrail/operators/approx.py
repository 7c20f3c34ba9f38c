"""Sketch-based estimates: distinct counts (HyperLogLog++) and quantiles (GK).

Both sketches merge map-side, so an estimate costs one small shuffle no
matter how large a group is.  The relative standard deviation is chosen so
that the stated tolerance holds with a wide margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# rsd 0.01 keeps a 5% tolerance above five standard deviations; 0.005 gives
# 2^16 registers (an actual rsd of 0.0043), keeping 2% above four.
REACH_RSD = 0.01
DAILY_RSD = 0.005
QUANTILE_ACCURACY = 10_000


def approx_campaign_reach(exposures: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct members and impressions per campaign."""
    return exposures.groupBy("campaign_id").agg(
        F.approx_count_distinct("member_token", rsd).cast("double").alias("reached_members_estimate"),
        F.approx_count_distinct("impression_id", rsd).cast("double").alias("impressions_estimate"))


def approx_daily_reach(exposures: DataFrame, rsd: float = DAILY_RSD) -> DataFrame:
    """Estimated distinct exposed members per day, with the exact row count.

    Exposures without a time belong to no day and are left out.
    """
    return (exposures.where(F.col("exposure_timestamp").isNotNull())
            .groupBy(F.to_date("exposure_timestamp").alias("exposure_date"))
            .agg(F.approx_count_distinct("member_token", rsd).cast("double")
                 .alias("members_estimate"),
                 F.count(F.lit(1)).alias("exposure_rows")))


def approx_touch_latency_quantiles(attributed: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of touch latency in seconds, per campaign."""
    seconds = (F.timestamp_diff("MICROSECOND", F.col("exposure_timestamp"),
                                F.col("item_scan_timestamp")) / F.lit(1_000_000)).cast("double")
    q = F.percentile_approx(seconds, [0.5, 0.9], accuracy)
    return (attributed.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("campaign_id", "lines", F.col("_q")[0].alias("p50_latency_seconds"),
                    F.col("_q")[1].alias("p90_latency_seconds")))
