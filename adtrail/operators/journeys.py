"""Campaigns valued by what would be lost without them, from the paths that members take to an order.

A journey is an unbroken run of a member's exposures that ends in an order or in nothing.
The counted steps of all journeys form an absorbing Markov chain over the campaigns.  The
steps are counted by Spark; the chain itself is as small as the list of campaigns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.ranking import asc, number_within_groups
from adtrail.session import materialize

#: Events of one member that a task takes before the rest goes to another task.
BLOCK_EVENTS = 500_000

#: The chain is solved in memory, with one number for each pair of campaigns.
MOST_CAMPAIGNS = 3_000


def _events(exposures: DataFrame, purchases: DataFrame) -> DataFrame:
    """(member_token, t, is_order, id, campaign_id): each impression and order of a member once."""
    seen = exposures.where(F.col("member_token").isNotNull() & F.col("exposure_timestamp").isNotNull()) \
        .groupBy("member_token", F.col("impression_id").alias("id")) \
        .agg(F.min(F.struct(F.col("exposure_timestamp").alias("t"), "campaign_id")).alias("e")) \
        .select("member_token", "e.t", F.lit(False).alias("is_order"), "id", "e.campaign_id")
    orders = purchases.where(F.col("member_token").isNotNull() & F.col("transaction_token").isNotNull()
                             & F.col("item_scan_timestamp").isNotNull()) \
        .groupBy("member_token", F.col("transaction_token").alias("id")).agg(F.min("item_scan_timestamp").alias("t")) \
        .select("member_token", "t", F.lit(True).alias("is_order"), "id", F.lit(None).cast("string").alias("campaign_id"))
    return seen.unionByName(orders)


def journey_steps(exposures: DataFrame, purchases: DataFrame, *, gap_days: int = 14, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """One row per exposure in a journey: member_token, journey (its number), campaign_id, is_first,
    outcome ('campaign', 'order' or 'none') and next_campaign_id.

    A gap of more than ``gap_days`` between neighbouring events ends a journey without an order.
    Exposures come before orders of the same instant.  A busy member's events are cut into
    blocks by their number, and the events at a cut are known to both blocks.
    """
    numbered = number_within_groups(materialize(_events(exposures, purchases)), ["member_token"],
                                    [asc("t"), asc("is_order"), asc("id")], "nth")
    block = F.floor((F.col("nth") - 1) / block_events)
    place = (F.col("nth") - 1) % block_events
    copies = F.array_compact(F.array(block, F.when(place == block_events - 1, block + 1), F.when((place == 0) & (block > 0), block - 1)))
    order = Window.partitionBy("member_token", "block").orderBy("nth")
    event = F.struct("t", "is_order", "campaign_id")
    linked = numbered.withColumn("block", F.explode(copies)) \
        .withColumns({"before": F.lag(event).over(order), "after": F.lead(event).over(order)}) \
        .where((F.col("block") == block) & ~F.col("is_order"))

    gap = F.make_dt_interval(F.lit(gap_days))
    goes_on = F.coalesce(~F.col("before.is_order") & (F.col("t") <= F.col("before.t") + gap), F.lit(False))
    reached = F.coalesce(F.col("after.t") <= F.col("t") + gap, F.lit(False))
    outcome = F.when(~reached, "none").when(F.col("after.is_order"), "order").otherwise("campaign")
    steps = materialize(linked.select(
        "member_token", "block", "campaign_id", (~goes_on).alias("is_first"), outcome.alias("outcome"),
        F.when(outcome == "campaign", F.col("after.campaign_id")).alias("next_campaign_id"),
        F.sum((~goes_on).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("nth_start")))
    # One row per block; only members with several blocks carry a count over.
    earlier = Window.partitionBy("member_token").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("member_token", "block").agg(F.sum(F.col("is_first").cast("long")).alias("starts")) \
        .withColumn("carried", F.sum("starts").over(earlier)).where("carried > 0").drop("starts")
    return steps.join(carried, ["member_token", "block"], "left").select(
        "member_token", (F.col("nth_start") + F.coalesce("carried", F.lit(0))).alias("journey"),
        "campaign_id", "is_first", "outcome", "next_campaign_id")


def removal_effects(first: np.ndarray, between: np.ndarray, to_order: np.ndarray, to_none: np.ndarray) -> np.ndarray | None:
    """The share of orders lost when each campaign leads nowhere; None if no order can be reached.

    The arguments count steps: from the start to each campaign, between campaigns (rows to
    columns), and from each campaign to an order and to nothing.
    """
    steps = between.sum(1) + to_order + to_none
    visits = np.linalg.inv(np.eye(len(first)) - between / steps[:, None])
    wins = visits @ (to_order / steps)
    start = first / first.sum()
    if not to_order.any():
        return None
    # Orders lost are those of members who ever come to the campaign and would order from there.
    ever = start @ visits / visits.diagonal()
    return ever * wins / (start @ wins)


def campaign_removal_effects(exposures: DataFrame, purchases: DataFrame, *, gap_days: int = 14,
                             block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Per campaign in a journey: journeys with it, its removal effect and the orders credited to it.

    Credited orders share out all converted journeys in proportion to the effects.  Effect and
    credit are NULL if no journey ends in an order.  A NULL campaign is one campaign.  More
    than ``MOST_CAMPAIGNS`` campaigns raise ``ValueError``.
    """
    steps = materialize(journey_steps(exposures, purchases, gap_days=gap_days, block_events=block_events))
    journeys = steps.groupBy("campaign_id", "member_token", "journey").agg(F.max("is_first").alias("is_first")) \
        .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("journeys"), F.count_if("is_first").alias("first"))
    campaigns = journeys.limit(MOST_CAMPAIGNS + 1).collect()
    if len(campaigns) > MOST_CAMPAIGNS:
        raise ValueError(f"more than {MOST_CAMPAIGNS} campaigns")
    schema = "campaign_id string, journeys bigint, removal_effect double, credited_orders double"
    if not campaigns:
        return exposures.sparkSession.createDataFrame([], schema)

    place = {r["campaign_id"]: i for i, r in enumerate(campaigns)}
    between, ends = np.zeros((len(place), len(place))), {"order": np.zeros(len(place)), "none": np.zeros(len(place))}
    for r in steps.groupBy("campaign_id", "outcome", "next_campaign_id").count().collect():
        if r["outcome"] == "campaign":
            between[place[r["campaign_id"]], place[r["next_campaign_id"]]] = r["count"]
        else:
            ends[r["outcome"]][place[r["campaign_id"]]] = r["count"]
    first = np.array([r["first"] for r in campaigns], float)
    effects = removal_effects(first, between, ends["order"], ends["none"])
    shares = [None] * len(place) if effects is None else (effects * ends["order"].sum() / effects.sum()).tolist()
    effects = [None] * len(place) if effects is None else effects.tolist()
    return exposures.sparkSession.createDataFrame(
        [(r["campaign_id"], r["journeys"], e, s) for r, e, s in zip(campaigns, effects, shares)], schema)
