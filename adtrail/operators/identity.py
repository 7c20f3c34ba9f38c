"""Identity resolution: advertising tokens -> proxies -> members.

Two fixed hops, no transitive closure: a token maps to a proxy through the
silver token maps, a proxy maps to its members through the bridge.  The
waterfall assigns each impression the members of its cookie, else of its TTD
id, else of its device id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators.key_map import key_map, split_by_map
from adtrail.session import materialize

TOKEN_TYPES = ("cookie", "ttd", "device")
# Token column of each silver map and of silver impressions, by token type.
MAP_TOKEN_COLUMN = {"cookie": "cookie_token", "ttd": "ttd_id_token", "device": "device_id_token"}
IMPRESSION_TOKEN_COLUMN = MAP_TOKEN_COLUMN


def token_union(cookie_map: DataFrame, ttd_map: DataFrame, device_map: DataFrame) -> DataFrame:
    """Distinct (token_identifier, token_type, proxy_token) over the three silver maps."""
    maps = {"cookie": cookie_map, "ttd": ttd_map, "device": device_map}
    tagged = [m.select(F.col(MAP_TOKEN_COLUMN[t]).alias("token_identifier"),
                       F.lit(t).alias("token_type"), F.col("proxy_token"))
              for t, m in maps.items()]
    return reduce(DataFrame.unionByName, tagged).distinct()


def resolution_map(cookie_map: DataFrame, ttd_map: DataFrame, device_map: DataFrame,
                   member_proxy: DataFrame) -> DataFrame:
    """The identity map built without the union's ``distinct``.

    Silver maps hold one row per token, so (token, type, proxy) rows are
    already distinct and the map equals ``identity_map(token_union(...))``;
    skipping the distinct saves one aggregation shuffle per token type.
    """
    maps = {"cookie": cookie_map, "ttd": ttd_map, "device": device_map}
    tagged = [m.select(F.col(MAP_TOKEN_COLUMN[t]).alias("token_identifier"),
                       F.lit(t).alias("token_type"), F.col("proxy_token"))
              for t, m in maps.items()]
    return identity_map(reduce(DataFrame.unionByName, tagged), member_proxy)


def identity_map(tokens: DataFrame, member_proxy: DataFrame) -> DataFrame:
    """Each token with every bridge row of its proxy; NULL member when there is none.

    Repeated bridge rows repeat the token; a NULL proxy matches nothing.
    """
    bridge = member_proxy.select(F.col("proxy_token").alias("_bridge_proxy"), "member_token")
    joined = tokens.join(bridge, tokens["proxy_token"] == bridge["_bridge_proxy"], "left")
    return joined.select("token_identifier", "token_type", "proxy_token", "member_token")


IMPRESSION_TOKENS = list(IMPRESSION_TOKEN_COLUMN.values())
# Column with the digest of an impression's tokens.
TOKEN_SET = "token_set"


def digest(text: Column) -> Column:
    """16 bytes that stand for a text in shuffles and comparisons."""
    return F.unhex(F.md5(text))


def token_set() -> Column:
    """Digest of an impression's three tokens; NULL if it has none."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in IMPRESSION_TOKENS]
    return F.when(F.coalesce(*IMPRESSION_TOKENS).isNotNull(), digest(F.concat(*parts)))


def waterfall(tokens: DataFrame, idmap: DataFrame) -> DataFrame:
    """Distinct token combinations with one row per combination of cookie, ttd and device map rows.

    A type with no equal row (or a NULL token) contributes one placeholder.  Returns
    ``token_set``, ``member_token``, the first member in the order of the types (NULL if
    none has one), ``match_source``, its type, and ``known``, whether the map has any of
    the tokens.
    """
    out = tokens.select(token_set().alias(TOKEN_SET), *[digest(F.col(c)).alias(f"_{t}") for t, c in IMPRESSION_TOKEN_COLUMN.items()]) \
        .where(F.col(TOKEN_SET).isNotNull()).distinct() \
        .withColumns({"member_token": F.lit(None).cast("string"), "match_source": F.lit(None).cast("string"), "known": F.lit(False)})
    for t in TOKEN_TYPES:
        m = idmap.where((F.col("token_type") == t) & F.col("token_identifier").isNotNull()) \
            .select(digest(F.col("token_identifier")).alias("_key"), F.col("member_token").alias("_member"))
        # A NULL token would send its row to one task with all others; the set spreads them and equals no key.
        out = out.join(m, F.coalesce(f"_{t}", TOKEN_SET) == m["_key"], "left").withColumns({
            "match_source": F.coalesce("match_source", F.when(F.col("_member").isNotNull(), t)),
            "member_token": F.coalesce("member_token", "_member"),
            "known": F.col("known") | F.col("_key").isNotNull()}).drop("_key", "_member", f"_{t}")
    return out


EXPOSURE_COLUMNS = ["impression_id", "exposure_timestamp", "campaign_id", "partner_id",
                    "creative_id", "site_name", "platform", "member_token"]
TOUCH_COLUMNS = ["impression_id", "exposure_timestamp", "campaign_id", "partner_id", "creative_id", "member_token"]


def exposures(impressions: DataFrame, idmap: DataFrame, columns: list[str], seen: DataFrame | None = None) -> DataFrame:
    """``columns`` of the impressions assigned to members by the cookie > ttd > device waterfall.

    Besides those of ``EXPOSURE_COLUMNS`` there is ``match_source``, the token type that
    supplied the member.  A device's impressions repeat its tokens, so each combination of
    tokens is looked up once and every impression is joined once with what was found.
    Impressions may bring their ``token_set`` in place of the tokens.  ``seen`` may name
    other rows with the same tokens that are cheaper to read.
    """
    found = waterfall(impressions if seen is None else seen, idmap).where(F.col("member_token").isNotNull())
    return _joined(impressions, found, columns)


def _joined(impressions: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    if TOKEN_SET not in impressions.columns:
        impressions = impressions.withColumn(TOKEN_SET, token_set())
    return impressions.where(F.col(TOKEN_SET).isNotNull()).join(found, TOKEN_SET) \
        .withColumnRenamed("request_timestamp", "exposure_timestamp").select(*columns)


def exposures_of(members: DataFrame, impressions: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """The exposures of some members, where ``found`` says which members each ``token_set`` reaches.

    Impressions that reach none of them stay out of the shuffle.
    """
    reached = materialize(found.join(members, "member_token", "left_semi"))
    known = key_map(reached.select(F.xxhash64(TOKEN_SET).alias("hash")))
    return _joined(split_by_map(impressions, [TOKEN_SET], known)[0], reached, columns)


def exposures_with_source(impressions: DataFrame, idmap: DataFrame) -> DataFrame:
    """``member_exposures`` plus ``match_source``: the token type that supplied the member."""
    return exposures(impressions, idmap, [*EXPOSURE_COLUMNS, "match_source"])


def member_exposures(impressions: DataFrame, idmap: DataFrame) -> DataFrame:
    """Impressions assigned to members by the cookie > ttd > device waterfall.

    Households expose every member; a cookie that reaches only NULL members
    falls through to ttd and device; repeated rows are kept.
    """
    return exposures(impressions, idmap, EXPOSURE_COLUMNS)


def touch_exposures(impressions: DataFrame, idmap: DataFrame) -> DataFrame:
    """``member_exposures`` with just the columns that attribution reads."""
    return exposures(impressions, idmap, TOUCH_COLUMNS)
