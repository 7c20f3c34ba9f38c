"""Reports on the identity graph and on how impressions resolve to members."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions import safe_ratio
from adtrail.operators.identity import IMPRESSION_TOKEN_COLUMN, MAP_TOKEN_COLUMN, TOKEN_SET, TOKEN_TYPES
from adtrail.operators.feeds import lower_columns


def _all_types(spark, values: DataFrame, column: str, types=TOKEN_TYPES) -> DataFrame:
    grid = spark.createDataFrame([(t,) for t in types], f"{column} string")
    return grid.join(values, column, "left")


def household_sizes(silver_member_proxy: DataFrame) -> DataFrame:
    """How many proxies link to 0, 1, 2, ... distinct members."""
    per_proxy = (silver_member_proxy.where(F.col("proxy_token").isNotNull())
                 .groupBy("proxy_token")
                 .agg(F.count_distinct("member_token").alias("members_per_proxy")))
    return per_proxy.groupBy(F.col("members_per_proxy").cast("long").alias("members_per_proxy")) \
        .agg(F.count(F.lit(1)).alias("proxies"))


def exposures_by_match_source(exposures_with_source: DataFrame) -> DataFrame:
    """Exposure rows, impressions and members by the token type that supplied the member."""
    agg = exposures_with_source.groupBy("match_source").agg(
        F.count(F.lit(1)).alias("exposure_rows"),
        F.count_distinct("impression_id").alias("impressions"),
        F.count_distinct("member_token").alias("members"))
    full = _all_types(exposures_with_source.sparkSession, agg, "match_source")
    return full.select("match_source",
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                         for c in ("exposure_rows", "impressions", "members")])


SOURCE_ORDER = TOKEN_TYPES


def cross_device_reach(exposures_with_source: DataFrame) -> DataFrame:
    """Members by the set of token types that reached them ('cookie+device', ...)."""
    per_member = exposures_with_source.groupBy("member_token").agg(
        *[F.max(F.col("match_source") == t).alias(f"_{t}") for t in SOURCE_ORDER])
    parts = [F.when(F.col(f"_{t}"), F.lit(t)) for t in SOURCE_ORDER]
    labelled = per_member.select("member_token", F.concat_ws("+", *parts).alias("source_set"))
    members = labelled.groupBy("source_set").agg(F.count(F.lit(1)).alias("members"))
    # Distinct impressions over the members of each set: (set, impression)
    # pairs are made distinct before counting, so no set is gathered whole.
    impressions = (exposures_with_source.select("member_token", "impression_id")
                   .join(labelled, "member_token")
                   .select("source_set", "impression_id").distinct()
                   .groupBy("source_set").agg(F.count(F.lit(1)).alias("impressions")))
    return members.join(impressions, "source_set").select(
        "source_set", F.col("members").cast("long"), F.col("impressions").cast("long"))


def unresolved_impressions(silver_impressions: DataFrame, looked_up: DataFrame) -> DataFrame:
    """Silver impressions with no member, by why the waterfall failed.

    The tokens alone decide, so the reason is found for each set of tokens in ``looked_up``
    (see ``waterfall``) and impressions are joined with it once, by their ``token_set``.
    """
    failed = looked_up.groupBy(TOKEN_SET).agg(F.count("member_token").alias("members"), F.max("known").alias("known")) \
        .where("members = 0").select(TOKEN_SET, F.when(F.col("known"), "no_member").otherwise("unknown_token").alias("reason"))
    open_ = silver_impressions.join(failed, TOKEN_SET).select("impression_id", "reason").unionByName(
        silver_impressions.where(F.col(TOKEN_SET).isNull()).select("impression_id", F.lit("no_token").alias("reason")))
    counts = open_.groupBy("reason").agg(F.count_distinct("impression_id").alias("impressions"))
    spark = silver_impressions.sparkSession
    grid = spark.createDataFrame([(r,) for r in ("no_token", "unknown_token", "no_member")],
                                 "reason string")
    return grid.join(counts, "reason", "left").select(
        "reason", F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"))


def orphan_identity_tokens(silver_maps: dict[str, DataFrame],
                           silver_impressions: DataFrame) -> DataFrame:
    """Per token type: map tokens, those seen on an impression, and the unseen share."""
    rows = []
    for t in TOKEN_TYPES:
        tokens = (silver_maps[t].select(F.col(MAP_TOKEN_COLUMN[t]).alias("_tok"))
                  .where(F.col("_tok").isNotNull()).distinct())
        seen = (silver_impressions.select(F.col(IMPRESSION_TOKEN_COLUMN[t]).alias("_tok"))
                .where(F.col("_tok").isNotNull()).distinct()
                .withColumn("_seen", F.lit(1)))
        rows.append(tokens.join(seen, "_tok", "left").agg(
            F.count(F.lit(1)).alias("map_tokens"), F.count("_seen").alias("seen_tokens"))
            .select(F.lit(t).alias("token_type"), "*"))
    counts = reduce(DataFrame.unionByName, rows)
    return counts.select(
        "token_type", F.col("map_tokens").cast("long"), F.col("seen_tokens").cast("long"),
        (F.col("map_tokens") - F.col("seen_tokens")).cast("long").alias("unseen_tokens"),
        safe_ratio(F.col("map_tokens") - F.col("seen_tokens"), "map_tokens", 4)
        .alias("unseen_share"))


def token_mapping_conflicts(raw_maps: dict[str, DataFrame],
                            silver_maps: dict[str, DataFrame]) -> DataFrame:
    """Tokens whose raw rows point to more than one proxy, with the proxy silver keeps."""
    rows = []
    for t in TOKEN_TYPES:
        col = MAP_TOKEN_COLUMN[t]
        raw = lower_columns(raw_maps[t])
        per_token = (raw.where(F.col(col).isNotNull()).groupBy(col)
                     .agg(F.count_distinct("proxy_token").alias("distinct_proxies"),
                          F.count(F.lit(1)).alias("raw_rows"))
                     .where(F.col("distinct_proxies") > 1))
        kept = silver_maps[t].select(F.col(col), F.col("proxy_token").alias("kept_proxy"))
        rows.append(per_token.join(kept, col, "left").select(
            F.lit(t).alias("token_type"), F.col(col).alias("token_identifier"),
            F.col("distinct_proxies").cast("long"), F.col("raw_rows").cast("long"),
            "kept_proxy"))
    return reduce(DataFrame.unionByName, rows)


def attributed_revenue_by_match_source(attributed: DataFrame,
                                       exposures_with_source: DataFrame) -> DataFrame:
    """Attributed lines and revenue by the token type that linked the credited member.

    Shows how much credit rests on cookies versus TTD ids versus device ids.
    A credited (impression, member) pair can be reached through several
    waterfall rows; its source is the highest-priority one (cookie, then ttd,
    then device), so every attributed line counts exactly once.
    """
    rank = (F.when(F.col("match_source") == "cookie", 0)
            .when(F.col("match_source") == "ttd", 1).otherwise(2))
    best = (exposures_with_source.groupBy("impression_id", "member_token")
            .agg(F.min(rank).alias("_rank")))
    names = F.element_at(F.array(*[F.lit(t) for t in TOKEN_TYPES]), F.col("_rank") + 1)
    lines = attributed.join(best, ["impression_id", "member_token"], "left") \
        .select(names.alias("match_source"), "member_token", "total_sales_amount")
    agg = lines.groupBy("match_source").agg(
        F.count(F.lit(1)).alias("attributed_lines"),
        F.count_distinct("member_token").alias("attributed_customers"),
        F.sum("total_sales_amount").cast("decimal(20,2)").alias("attributed_revenue"))
    full = _all_types(attributed.sparkSession, agg, "match_source")
    return full.select("match_source",
                       F.coalesce("attributed_lines", F.lit(0)).cast("long").alias("attributed_lines"),
                       F.coalesce("attributed_customers", F.lit(0)).cast("long")
                       .alias("attributed_customers"),
                       "attributed_revenue")


def identity_map_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tokens whose set of members differs between two identity maps, with both sets.

    Both maps are grouped in one pass, so a token costs one shuffled row per task and member.
    NULL tokens are left out and NULL members don't count.  A token that one map lacks has
    no members there.
    """
    none = F.lit(None).cast("string")
    both = before.select("token_type", "token_identifier", F.col("member_token").alias("old"), none.alias("new")) \
        .unionByName(after.select("token_type", "token_identifier", none.alias("old"), F.col("member_token").alias("new"))) \
        .where(F.col("token_identifier").isNotNull())
    sets = both.groupBy("token_type", "token_identifier").agg(
        F.array_sort(F.collect_set("old")).alias("old_members"), F.array_sort(F.collect_set("new")).alias("new_members"))
    change = F.when(F.size("old_members") == 0, "gained").when(F.size("new_members") == 0, "lost").otherwise("changed")
    return sets.where(F.col("old_members") != F.col("new_members")).withColumn("change", change)
