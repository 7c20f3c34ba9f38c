"""Incremental revenue of campaigns against matched members who never saw them.

An exposed member is compared on the day of their first exposure with every member
without one who had as many recent orders.  Controls are never listed.  How many members
have 0, 1 or more recent orders, and what they go on to spend, changes only on some days
around an order.  So each member becomes a few differences by day.  Their running sums
over all members, minus those over the members a campaign reached, give the number and the
revenue of its controls on any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.session import materialize

# Before every date in the feeds: from here on all members count as without orders.
FIRST_DAY = "0001-01-01"


def _daily_differences(purchases: DataFrame, prior_days: int, revenue_days: int) -> DataFrame:
    """(member_token, day, orders, revenue): by how much a member's two figures change on a day.

    The figures of a day are the distinct orders on the ``prior_days`` before it and the
    revenue on the ``revenue_days`` from it on.
    """
    lines = purchases.where(F.col("member_token").isNotNull() & F.col("item_scan_timestamp").isNotNull()).select(
        "member_token", F.to_date("item_scan_timestamp").alias("scanned"), "transaction_token", "total_sales_amount")
    scans = lines.where(F.col("transaction_token").isNotNull()).select("member_token", "transaction_token", "scanned").distinct()
    # An order scanned on several days counts once: each scan holds until the next one takes over.
    following = F.lead("scanned").over(Window.partitionBy("member_token", "transaction_token").orderBy("scanned"))
    orders = scans.withColumn("last", F.least(F.date_add("scanned", prior_days), following)).select("member_token", F.explode(F.array(
        F.struct(F.date_add("scanned", 1).alias("day"), F.lit(1).cast("long").alias("orders")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).cast("long").alias("orders")))).alias("d"))
    spent = lines.groupBy("member_token", "scanned").agg(F.sum("total_sales_amount").alias("revenue")).where("revenue <> 0")
    revenue = spent.select("member_token", F.explode(F.array(
        F.struct(F.date_sub("scanned", revenue_days - 1).alias("day"), F.col("revenue")),
        F.struct(F.date_add("scanned", 1).alias("day"), (-F.col("revenue")).cast("decimal(20,2)").alias("revenue")))).alias("d"))
    return orders.select("member_token", "d.*").unionByName(revenue.select("member_token", "d.*"), allowMissingColumns=True) \
        .groupBy("member_token", "day").agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                                            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def campaign_incremental_lift(members: DataFrame, exposures: DataFrame, purchases: DataFrame, *,
                              prior_days: int = 14, revenue_days: int = 14) -> DataFrame:
    """Revenue of the members each campaign reached, and the mean revenue of their controls.

    ``members`` (column ``member_token``) are all members, the exposed ones among them.
    Controls have no exposure to the campaign and equally many orders (0, 1 or more) on the
    ``prior_days`` before the exposed member's first exposure; revenue is that of the
    ``revenue_days`` from that day on.  A member whose exposures to a campaign all lack a
    time is on neither side.  A NULL campaign is one campaign; one without any dated exposure
    has no row.
    """
    members = members.where(F.col("member_token").isNotNull()).select("member_token").distinct()
    reached = materialize(exposures.where(F.col("member_token").isNotNull()).groupBy("campaign_id", "member_token")
                          .agg(F.to_date(F.min("exposure_timestamp")).alias("day")))

    # One row per member and day on which something changes or a campaign begins for the member.
    steps = _daily_differences(purchases, prior_days, revenue_days).join(members, "member_token", "left_semi")
    begins = reached.where(F.col("day").isNotNull()).select("member_token", "day", F.struct("campaign_id").alias("begin"))
    upto = Window.partitionBy("member_token").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = materialize(steps.unionByName(begins, allowMissingColumns=True).select(
        "member_token", "day", "begin", "orders", "revenue", F.coalesce(F.sum("orders").over(upto), F.lit(0)).alias("now_orders"),
        F.coalesce(F.sum("revenue").over(upto), F.lit(0)).cast("decimal(20,2)").alias("now_revenue")))

    def group(orders):
        return F.least(orders, F.lit(2)).cast("int").alias("prior")

    began = days.where(F.col("begin").isNotNull()).groupBy(F.col("begin.campaign_id").alias("campaign_id"), group(F.col("now_orders")), "day") \
        .agg(F.count(F.lit(1)).alias("exposed"), F.sum("now_revenue").cast("decimal(20,2)").alias("exposed_revenue"))
    moves = days.where(F.col("begin").isNull()).select("member_token", "day", F.explode(F.array(
        F.struct(group(F.col("now_orders") - F.col("orders")), F.lit(-1).cast("long").alias("n"),
                 (F.col("revenue") - F.col("now_revenue")).cast("decimal(20,2)").alias("amount")),
        F.struct(group(F.col("now_orders")), F.lit(1).cast("long").alias("n"), F.col("now_revenue").alias("amount")))).alias("m")) \
        .select("member_token", "day", "m.*")
    start = [F.lit(FIRST_DAY).cast("date").alias("day"), F.lit(0).alias("prior"), "n", F.lit(0).cast("decimal(20,2)").alias("amount")]

    def add_up(rows: DataFrame, first: DataFrame, asked: DataFrame, keys: list[str], names: tuple[str, str]) -> DataFrame:
        """``asked`` with the members and the revenue of its group on its day; at most three rows per key and day."""
        changes = rows.unionByName(first).groupBy(*keys, "prior", "day").agg(
            F.sum("n").alias("n"), F.sum("amount").cast("decimal(30,2)").alias("amount"))
        running = Window.partitionBy(*keys, "prior").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        stacked = changes.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        return stacked.withColumn(names[0], F.coalesce(F.sum("n").over(running), F.lit(0))) \
            .withColumn(names[1], F.coalesce(F.sum("amount").over(running), F.lit(0)).cast("decimal(30,2)")) \
            .where("asked").select(*asked.columns, *names)

    everyone = add_up(moves.drop("member_token"), members.agg(F.count(F.lit(1)).alias("n")).select(*start),
                      began.select("prior", "day").distinct(), [], ("all_members", "all_revenue"))
    touched = add_up(moves.join(reached.select("campaign_id", "member_token"), "member_token").drop("member_token"),
                     reached.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n")).select("campaign_id", *start),
                     began, ["campaign_id"], ("reached_members", "reached_revenue"))
    compared = touched.join(everyone, ["prior", "day"]).withColumn("controls", F.col("all_members") - F.col("reached_members")) \
        .withColumn("spent", F.col("all_revenue") - F.col("reached_revenue"))
    matched = F.col("controls") > 0
    mean = F.col("spent").cast("double") / F.nullif("controls", F.lit(0))
    totals = compared.groupBy("campaign_id").agg(
        F.coalesce(F.sum(F.when(matched, F.col("exposed"))), F.lit(0)).cast("long").alias("exposed_members"),
        F.coalesce(F.sum(F.when(~matched, F.col("exposed"))), F.lit(0)).cast("long").alias("unmatched_members"),
        F.coalesce(F.sum(F.when(matched, F.col("exposed_revenue"))), F.lit(0)).cast("decimal(20,2)").alias("exposed_revenue"),
        F.coalesce(F.sum(F.when(matched, F.col("exposed") * mean)), F.lit(0.0)).alias("control_revenue"))
    gain = F.col("exposed_revenue").cast("double") - F.col("control_revenue")
    return totals.withColumn("incremental_revenue", gain).withColumn("lift", gain / F.nullif("control_revenue", F.lit(0.0)))
