"""Stored attribution that follows the identity maps.

Identity feeds are full exports: a later load replaces the earlier one and may change
which members earlier impressions reached.  Instead of attributing everything anew,
``apply_identity_load`` compares whom each combination of tokens reached before with whom
it reaches now, and credits only the lines of members who gained or lost a combination.
Credited lines are stored in buckets by member, and only the buckets of those members
are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import attribution, identity
from adtrail.operators.asof import CELL_ROWS
from adtrail.session import materialize
from adtrail.sources.tables import BucketedTable, TableStore

CREDITED = "purchase_line_item_id string, transaction_token string, item_scan_timestamp timestamp_ntz, " \
           "product_token string, total_sales_amount decimal(10,2), member_token string, impression_id string, " \
           "exposure_timestamp timestamp_ntz, campaign_id string, partner_id string, creative_id string, " \
           "touch_latency interval day to second"
# The stored table that says which members each combination of tokens reaches.
REACHED = "members_by_tokens"


class AttributionByMember:
    """The tables of one stored attribution in a warehouse."""

    def __init__(self, store: TableStore, buckets: int = 256):
        self.store = store
        self.credited = BucketedTable(store.path("gold", "attribution_by_member"), "member_token", buckets)

    def read(self, spark: SparkSession) -> DataFrame:
        """The credited lines, as ``attributed_conversions`` gives them."""
        return self.credited.read(spark, CREDITED)


def _reached(impressions: DataFrame, idmap: DataFrame) -> DataFrame:
    return identity.waterfall(impressions, idmap).where(F.col("member_token").isNotNull()).select(identity.TOKEN_SET, "member_token")


def _credited(impressions: DataFrame, reached: DataFrame, lines: DataFrame, lookback_days: int, cell_rows: int) -> DataFrame:
    """The credited ones of ``lines``; ids travel as 16 bytes."""
    short = impressions.select(F.unhex("impression_id").alias("impression_id"), "request_timestamp", "campaign_id", "partner_id",
                               "creative_id", identity.token_set().alias(identity.TOKEN_SET))
    touches = identity.exposures_of(attribution.buyers(lines), short, reached, identity.TOUCH_COLUMNS)
    return attribution.attributed_conversions(lines, touches, lookback_days=lookback_days, cell_rows=cell_rows) \
        .withColumn("impression_id", F.lower(F.hex("impression_id")))


def start_attribution(state: AttributionByMember, impressions: DataFrame, purchases: DataFrame, idmap: DataFrame, *,
                      lookback_days: int = attribution.LOOKBACK_DAYS, cell_rows: int = CELL_ROWS) -> None:
    """Store the attribution of silver impressions and purchases under one identity map."""
    state.store.replace(_reached(impressions, idmap), "silver", REACHED)
    reached = state.store.read(impressions.sparkSession, "silver", REACHED)
    state.credited.write(_credited(impressions, reached, purchases, lookback_days, cell_rows))


def apply_identity_load(state: AttributionByMember, impressions: DataFrame, purchases: DataFrame, idmap: DataFrame, *,
                        lookback_days: int = attribution.LOOKBACK_DAYS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Bring the stored attribution to a later identity map; return the lines whose credit changed.

    ``impressions`` and ``purchases`` are the silver tables that it was started with.  What
    the tokens reach is stored last, so a run that fails midway is simply repeated.  The same
    map again changes and returns nothing.
    """
    spark = impressions.sparkSession
    reached = materialize(_reached(impressions, idmap))
    sides = state.store.read(spark, "silver", REACHED).withColumn("later", F.lit(False)) \
        .unionByName(reached.withColumn("later", F.lit(True)))
    changed = sides.groupBy(identity.TOKEN_SET, "member_token").agg(F.min("later").alias("low"), F.max("later").alias("high")) \
        .where("low = high").select("member_token").distinct()
    # Members without purchases have no credit that could change.
    members = materialize(attribution.buyers(purchases).join(changed, "member_token", "left_semi"))
    # At most as many rows as there are buckets.
    touched = sorted(r[0] for r in members.select(state.credited.bucket()).distinct().collect())
    credited = materialize(_credited(impressions, reached, purchases.join(members, "member_token", "left_semi"), lookback_days, cell_rows))

    stored = state.credited.read(spark, CREDITED, touched)
    before = stored.join(members, "member_token", "left_semi").select(*credited.columns)
    change = F.when(F.col("old.purchase_line_item_id").isNull(), "gained") \
        .when(F.col("new.purchase_line_item_id").isNull(), "lost").otherwise("moved")
    report = materialize(
        before.alias("old").join(credited.alias("new"), F.col("old.purchase_line_item_id") == F.col("new.purchase_line_item_id"), "full")
        .where(~F.col("old.impression_id").eqNullSafe(F.col("new.impression_id")))
        .select(F.coalesce("old.purchase_line_item_id", "new.purchase_line_item_id").alias("purchase_line_item_id"),
                change.alias("change"), F.coalesce("old.total_sales_amount", "new.total_sales_amount").alias("total_sales_amount"),
                F.col("old.impression_id").alias("old_impression_id"), F.col("old.campaign_id").alias("old_campaign_id"),
                F.col("new.impression_id").alias("new_impression_id"), F.col("new.campaign_id").alias("new_campaign_id")))
    if touched:
        others = stored.join(members, "member_token", "left_anti").select(*credited.columns)
        state.credited.write(others.unionByName(credited), touched)
    state.store.replace(reached, "silver", REACHED)
    return report
