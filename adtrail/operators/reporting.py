"""Gold-layer reports over silver purchases, exposures and attributed lines.

Aggregates are exact (``count_distinct``, decimal sums).  Ratios are exact
decimal quotients rounded half away from zero.  Segments or keys that must
always appear are generated from the data with ``explode`` and joined, never
with a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions import safe_ratio

EXPOSED = "Exposed Cohort"
NON_EXPOSED = "Non-Exposed Cohort"
SEGMENTS = (EXPOSED, NON_EXPOSED)


def revenue_sum(col: str = "total_sales_amount") -> Column:
    """Exact sum of non-NULL amounts as decimal(20,2); NULL when there is none."""
    return F.sum(col).cast("decimal(20,2)")


def unattributed_sales(silver_purchases: DataFrame, attributed: DataFrame) -> DataFrame:
    """Silver lines whose id never received a credit (NULL member or scan included)."""
    credited = attributed.select("purchase_line_item_id")
    return (silver_purchases.join(credited, "purchase_line_item_id", "left_anti")
            .select("purchase_line_item_id", "transaction_token", "total_sales_amount",
                    "member_token"))


def member_universe(silver_member_proxy: DataFrame) -> DataFrame:
    """Distinct members of the bridge, NULL included."""
    return silver_member_proxy.select("member_token").distinct()


def _cohort_aggs() -> list[Column]:
    return [F.count_distinct("member_token").cast("long").alias("total_customers"),
            F.count_distinct("transaction_token").cast("long").alias("total_orders"),
            revenue_sum().alias("total_revenue")]


def cohort_totals(attributed: DataFrame, unattributed: DataFrame) -> DataFrame:
    """Customers, orders and revenue of the exposed and non-exposed cohorts.

    Two global aggregates, so an empty cohort still yields 0, 0 and NULL.
    """
    exposed = attributed.agg(*_cohort_aggs()).select(F.lit(EXPOSED).alias("consumer_segment"), "*")
    other = unattributed.agg(*_cohort_aggs()).select(F.lit(NON_EXPOSED).alias("consumer_segment"),
                                                     "*")
    return exposed.unionByName(other)


def with_cohort_ratios(totals: DataFrame) -> DataFrame:
    """Order value, purchase frequency and revenue per customer."""
    return totals.select(
        "*",
        safe_ratio("total_revenue", "total_orders", 2).alias("average_order_value"),
        safe_ratio("total_orders", "total_customers", 3).alias("purchase_frequency"),
        safe_ratio("total_revenue", "total_customers", 2).alias("revenue_per_customer"))


def campaign_performance_summary(attributed: DataFrame, unattributed: DataFrame) -> DataFrame:
    """Exposed versus non-exposed cohorts; not split by campaign."""
    return with_cohort_ratios(cohort_totals(attributed, unattributed))


def _cohort_split(silver_purchases: DataFrame, attributed: DataFrame,
                  dim_name: str, dim: Column) -> DataFrame:
    """Cohort figures per value of ``dim`` (computed on silver lines)."""
    credited = attributed.select("purchase_line_item_id", F.lit(True).alias("_credited"))
    tagged = (silver_purchases.join(credited, "purchase_line_item_id", "left")
              .select(dim.alias(dim_name), "transaction_token", "total_sales_amount",
                      "member_token",
                      F.when(F.col("_credited"), F.lit(EXPOSED)).otherwise(F.lit(NON_EXPOSED))
                      .alias("consumer_segment")))
    figures = tagged.groupBy(dim_name, "consumer_segment").agg(*_cohort_aggs())
    # Both segments for every dimension value present in silver.
    grid = (silver_purchases.select(dim.alias(dim_name)).distinct()
            .select(dim_name, F.explode(F.array(*[F.lit(s) for s in SEGMENTS]))
                    .alias("consumer_segment")))
    cond = grid[dim_name].eqNullSafe(figures[dim_name]) & \
        (grid["consumer_segment"] == figures["consumer_segment"])
    full = grid.join(figures, cond, "left").select(
        grid[dim_name], grid["consumer_segment"],
        F.coalesce(figures["total_customers"], F.lit(0)).cast("long").alias("total_customers"),
        F.coalesce(figures["total_orders"], F.lit(0)).cast("long").alias("total_orders"),
        figures["total_revenue"])
    return with_cohort_ratios(full)


def cohort_summary_by_channel(silver_purchases: DataFrame, attributed: DataFrame) -> DataFrame:
    """Cohort comparison per sales channel (trimmed, upper-cased; NULL its own channel)."""
    channel = F.upper(F.trim(F.col("channel_type")))
    return _cohort_split(silver_purchases, attributed, "channel", channel)


def cohort_summary_by_month(silver_purchases: DataFrame, attributed: DataFrame) -> DataFrame:
    """Cohort comparison per calendar month of the scan (NULL for lines without one)."""
    month = F.trunc(F.to_date("item_scan_timestamp"), "month")
    return _cohort_split(silver_purchases, attributed, "scan_month", month)


def _sales_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("attributed_lines"),
            F.count_distinct("transaction_token").cast("long").alias("attributed_orders"),
            F.count_distinct("member_token").cast("long").alias("attributed_customers"),
            revenue_sum().alias("attributed_revenue")]


def attributed_sales_by_campaign(attributed: DataFrame) -> DataFrame:
    """Lines, orders, customers, revenue and credited impressions per campaign."""
    return attributed.groupBy("campaign_id").agg(
        *_sales_aggs(), F.count_distinct("impression_id").cast("long").alias("credited_impressions"))


def attributed_sales_by_site(attributed: DataFrame, silver_impressions: DataFrame) -> DataFrame:
    """Attributed figures by site and platform of the credited impression."""
    sites = silver_impressions.select("impression_id", "site_name", "platform")
    return (attributed.select("impression_id", "transaction_token", "member_token",
                              "total_sales_amount")
            .join(sites, "impression_id", "left")
            .groupBy("site_name", "platform").agg(*_sales_aggs()))


def _top_by_revenue(attributed: DataFrame, key: str, n: int, extra: list[Column]) -> DataFrame:
    """The ``n`` keys with the highest attributed revenue, ranked 1..n.

    Aggregation runs per key across the cluster; only the ranked top rows
    (a bounded, deliberate limit) reach the final single-task sort.
    """
    per_key = (attributed.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.coalesce(revenue_sum(), F.lit(0).cast("decimal(20,2)"))
                    .alias("attributed_revenue"),
                    F.count(F.lit(1)).alias("attributed_lines"), *extra))
    top = per_key.orderBy(F.desc("attributed_revenue"), F.asc(key)).limit(n)
    ranked = top.withColumn("revenue_rank", F.row_number().over(
        Window.orderBy(F.desc("attributed_revenue"), F.asc(key))).cast("int"))
    return ranked


def top_campaigns_by_attributed_revenue(attributed: DataFrame, n: int = 10) -> DataFrame:
    """The ten campaigns with the highest attributed revenue."""
    return _top_by_revenue(attributed, "campaign_id", n, []).select(
        "revenue_rank", "campaign_id", "attributed_revenue", "attributed_lines")


def top_products_by_attributed_revenue(attributed: DataFrame, n: int = 20) -> DataFrame:
    """The twenty products with the highest attributed revenue."""
    extra = [F.count_distinct("campaign_id").cast("long").alias("credited_campaigns")]
    return _top_by_revenue(attributed, "product_token", n, extra).select(
        "revenue_rank", "product_token", "attributed_revenue", "attributed_lines",
        "credited_campaigns")


def campaign_reach_frequency(exposures: DataFrame) -> DataFrame:
    """Members reached per campaign and how often each saw it.

    Exposure rows are first reduced to distinct (campaign, member, impression)
    with partial aggregation, then counted per (campaign, member), then per
    campaign: no group is ever gathered whole.
    """
    pairs = exposures.select("campaign_id", "member_token", "impression_id").distinct()
    per_member = pairs.groupBy("campaign_id", "member_token").agg(
        F.count(F.lit(1)).alias("_seen"))
    per_campaign = per_member.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("reached_members"),
        F.sum("_seen").cast("long").alias("member_impressions"),
        F.max("_seen").cast("long").alias("max_frequency"))
    impressions = exposures.groupBy("campaign_id").agg(
        F.count_distinct("impression_id").cast("long").alias("impressions"))
    joined = per_campaign.join(impressions, per_campaign["campaign_id"].eqNullSafe(
        impressions["campaign_id"])).drop(impressions["campaign_id"])
    return joined.select("campaign_id", F.col("reached_members").cast("long"), "impressions",
                         "member_impressions",
                         safe_ratio("member_impressions", "reached_members", 3)
                         .alias("avg_frequency"), "max_frequency")


def daily_attributed_revenue(silver_purchases: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per scan day: lines and revenue, and the part credited to an exposure."""
    credited = attributed.select("purchase_line_item_id", F.lit(1).alias("_credited"))
    lines = (silver_purchases.where(F.col("item_scan_timestamp").isNotNull())
             .join(credited, "purchase_line_item_id", "left")
             .select(F.to_date("item_scan_timestamp").alias("scan_date"), "total_sales_amount",
                     "_credited"))
    per_day = lines.groupBy("scan_date").agg(
        F.count(F.lit(1)).alias("lines"),
        revenue_sum().alias("revenue"),
        F.count("_credited").alias("attributed_lines"),
        F.sum(F.when(F.col("_credited").isNotNull(), F.col("total_sales_amount")))
        .cast("decimal(20,2)").alias("attributed_revenue"))
    return per_day.select("scan_date", "lines", "revenue", "attributed_lines",
                          "attributed_revenue",
                          safe_ratio("attributed_lines", "lines", 4).alias("attributed_share"))


def touch_latency_histogram(attributed: DataFrame) -> DataFrame:
    """Attributed lines and revenue per campaign and whole day of latency."""
    day = F.extract(F.lit("DAY"), F.col("touch_latency")).cast("int")
    return (attributed.select("campaign_id", day.alias("latency_day"), "total_sales_amount")
            .groupBy("campaign_id", "latency_day")
            .agg(F.count(F.lit(1)).alias("attributed_lines"),
                 revenue_sum().alias("attributed_revenue")))


def basket_summary(silver_purchases: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per transaction: lines, revenue, the attributed part, members, campaigns, scans."""
    credit = attributed.select("purchase_line_item_id", F.col("campaign_id").alias("_campaign"),
                               F.lit(1).alias("_credited"))
    lines = silver_purchases.join(credit, "purchase_line_item_id", "left")
    return lines.groupBy("transaction_token").agg(
        F.count(F.lit(1)).alias("lines"),
        revenue_sum().alias("revenue"),
        F.count("_credited").alias("attributed_lines"),
        F.sum(F.when(F.col("_credited").isNotNull(), F.col("total_sales_amount")))
        .cast("decimal(20,2)").alias("attributed_revenue"),
        F.count_distinct("member_token").cast("long").alias("members"),
        F.count_distinct("_campaign").cast("long").alias("campaigns"),
        F.min("item_scan_timestamp").alias("first_scan"),
        F.max("item_scan_timestamp").alias("last_scan"))


def member_purchase_summary(silver_purchases: DataFrame, attributed: DataFrame,
                            exposures: DataFrame) -> DataFrame:
    """Per purchasing member: orders, lines, revenue, attributed part and exposures seen."""
    credit = attributed.select("purchase_line_item_id", F.lit(1).alias("_credited"))
    buys = (silver_purchases.where(F.col("member_token").isNotNull())
            .join(credit, "purchase_line_item_id", "left")
            .groupBy("member_token").agg(
                F.count_distinct("transaction_token").cast("long").alias("orders"),
                F.count(F.lit(1)).alias("lines"),
                revenue_sum().alias("revenue"),
                F.count("_credited").alias("attributed_lines"),
                F.sum(F.when(F.col("_credited").isNotNull(), F.col("total_sales_amount")))
                .cast("decimal(20,2)").alias("attributed_revenue"),
                F.min("item_scan_timestamp").alias("first_scan"),
                F.max("item_scan_timestamp").alias("last_scan")))
    seen = (exposures.select("member_token", "impression_id").distinct()
            .groupBy("member_token").agg(F.count(F.lit(1)).alias("exposures")))
    return (buys.join(seen, "member_token", "left")
            .select("member_token", "orders", "lines", "revenue", "attributed_lines",
                    "attributed_revenue",
                    F.coalesce("exposures", F.lit(0)).cast("long").alias("exposures"),
                    "first_scan", "last_scan"))


FREQUENCY_BUCKETS = ("1", "2-3", "4-7", "8-15", "16+")


def exposure_frequency_conversion(exposures: DataFrame, attributed: DataFrame) -> DataFrame:
    """Members by number of impressions seen, and how many of them converted."""
    seen = (exposures.select("member_token", "impression_id").distinct()
            .groupBy("member_token").agg(F.count(F.lit(1)).alias("_seen")))
    converted = attributed.select("member_token").distinct().withColumn("_conv", F.lit(1))
    bucket = (F.when(F.col("_seen") == 1, "1").when(F.col("_seen") <= 3, "2-3")
              .when(F.col("_seen") <= 7, "4-7").when(F.col("_seen") <= 15, "8-15")
              .otherwise("16+"))
    per_bucket = (seen.join(converted, "member_token", "left")
                  .groupBy(bucket.alias("frequency_bucket"))
                  .agg(F.count(F.lit(1)).alias("members"),
                       F.count("_conv").alias("converting_members")))
    spark = exposures.sparkSession
    grid = spark.createDataFrame([(b,) for b in FREQUENCY_BUCKETS], "frequency_bucket string")
    full = grid.join(per_bucket, "frequency_bucket", "left").select(
        "frequency_bucket",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.coalesce("converting_members", F.lit(0)).cast("long").alias("converting_members"))
    return full.withColumn("conversion_rate", safe_ratio("converting_members", "members", 4))


def member_exposure_recency(exposures: DataFrame) -> DataFrame:
    """Per exposed member: impressions, campaigns, sites, first and last exposure."""
    return exposures.groupBy("member_token").agg(
        F.count_distinct("impression_id").cast("long").alias("impressions"),
        F.count_distinct("campaign_id").cast("long").alias("campaigns"),
        F.count_distinct("site_name").cast("long").alias("sites"),
        F.min("exposure_timestamp").alias("first_exposure"),
        F.max("exposure_timestamp").alias("last_exposure"))

