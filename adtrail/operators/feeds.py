"""The six feeds: typing into bronze and deduplication into silver.

Each feed is a ``FeedSpec``: how raw text columns become typed bronze columns,
which key a duplicate shares, and which copy wins.  One generic pair of
functions (``bronze`` and ``silver``) serves every feed.

Raw tables are all text.  Columns are picked by lower-cased name, so extra
columns are ignored and a missing one fails before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adtrail.functions import flag_to_int, money_or_zero, strict_cast, surrogate_key, wall_clock
from adtrail.operators.ranking import OrderKey, asc, desc_nulls_first, full_order, keep_first, \
    keep_first_of_few, number_few_repeats

LINEAGE = ("ingested_at", "file_source_name")


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed is typed, keyed and deduplicated."""

    name: str
    # (bronze column, expression over lower-cased raw columns), in output order;
    # lineage columns are appended after these.
    columns: tuple[tuple[str, Callable[[], Column]], ...]
    # Raw columns the typing step reads (besides the lineage columns).
    required: tuple[str, ...]
    rank_column: str | None = None
    group_keys: tuple[str, ...] = ()
    order: tuple[OrderKey, ...] = ()
    # Silver keeps these bronze columns (lineage and rank are always dropped).
    silver_drop: tuple[str, ...] = field(default_factory=tuple)

    @property
    def bronze_columns(self) -> list[str]:
        cols = [c for c, _ in self.columns] + list(LINEAGE)
        return cols + ([self.rank_column] if self.rank_column else [])

    @property
    def silver_columns(self) -> list[str]:
        drop = set(LINEAGE) | set(self.silver_drop) | {self.rank_column}
        return [c for c in self.bronze_columns if c not in drop]

    def rank_order(self, typed: DataFrame) -> list[OrderKey]:
        return full_order(typed, list(self.group_keys), list(self.order))


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _ts(name: str) -> Callable[[], Column]:
    return lambda: wall_clock(name, name)


def _int(name: str) -> Callable[[], Column]:
    return lambda: strict_cast(name, "int", name)


IMPRESSIONS = FeedSpec(
    name="impressions",
    columns=(
        ("impression_id", lambda: surrogate_key("req_time", "cookie_token", "ttd_id_token",
                                                "device_id_token")),
        ("request_timestamp", _ts("req_time")),
        ("campaign_id", _c("campaignid")),
        ("partner_id", _c("partnerid")),
        ("creative_id", _c("creative")),
        ("site_name", _c("sitename")),
        ("platform", _c("platform")),
        ("source_file", _c("sourcefile")),
        ("ad_group_id", _c("adgroupid")),
        ("device_type", _c("devicetype")),
        ("cookie_token", _c("cookie_token")),
        ("ttd_id_token", _c("ttd_id_token")),
        ("device_id_token", _c("device_id_token")),
        ("has_cookie", lambda: flag_to_int("has_cookie")),
        ("has_ttd_id", lambda: flag_to_int("has_ttd_id")),
        ("has_device_id", lambda: flag_to_int("has_device_id")),
    ),
    required=("req_time", "campaignid", "partnerid", "creative", "sitename", "platform",
              "sourcefile", "adgroupid", "devicetype", "cookie_token", "ttd_id_token",
              "device_id_token", "has_cookie", "has_ttd_id", "has_device_id"),
    rank_column="impression_occurrence_rank",
    # The campaign is not part of an impression's identity.
    group_keys=("request_timestamp", "cookie_token", "ttd_id_token", "device_id_token"),
    order=(asc("ingested_at"),),
)

COOKIE_PROXY = FeedSpec(
    name="cookie_proxy",
    columns=(
        ("cookie_token", _c("cookie_token")),
        ("proxy_token", _c("proxy_token")),
        ("first_seen_timestamp", _ts("first_seen_req_time")),
        ("last_seen_timestamp", _ts("last_seen_req_time")),
        ("observed_rows", _int("observed_rows")),
        ("observed_days", _int("observed_days")),
    ),
    required=("cookie_token", "proxy_token", "first_seen_req_time", "last_seen_req_time",
              "observed_rows", "observed_days"),
    rank_column="cookie_occurrence_rank",
    group_keys=("cookie_token",),
    # A NULL last-seen time ranks ahead of any time.
    order=(desc_nulls_first("last_seen_timestamp"), desc_nulls_first("observed_rows"),
           asc("ingested_at")),
)

TTD_MATCH = FeedSpec(
    name="ttd_match",
    columns=(("ttd_id_token", _c("ttd_id_token")), ("proxy_token", _c("proxy_token"))),
    required=("ttd_id_token", "proxy_token"),
    rank_column="ttd_occurrence_rank",
    group_keys=("ttd_id_token",),
    order=(asc("ingested_at"),),
)

DEVICE_MATCH = FeedSpec(
    name="device_match",
    columns=(("device_id_token", _c("device_id_token")), ("proxy_token", _c("proxy_token"))),
    required=("device_id_token", "proxy_token"),
    rank_column="device_occurrence_rank",
    group_keys=("device_id_token",),
    order=(asc("ingested_at"),),
)

MEMBER_PROXY = FeedSpec(
    name="member_proxy",
    columns=(
        ("member_proxy_id", lambda: surrogate_key("proxy_token", "member_token")),
        ("proxy_token", _c("proxy_token")),
        ("member_token", _c("member_token")),
    ),
    required=("proxy_token", "member_token"),
    silver_drop=("member_proxy_id",),
)

PURCHASES = FeedSpec(
    name="purchases",
    columns=(
        ("purchase_line_item_id", lambda: surrogate_key("transaction_token", "line_item_number")),
        ("transaction_date", lambda: strict_cast("transaction_date", "date", "transaction_date")),
        ("item_scan_timestamp", _ts("item_scan_timestamp")),
        ("transaction_token", _c("transaction_token")),
        ("line_item_number", _int("line_item_number")),
        ("store_id", _int("store_id")),
        ("channel_type", _c("channel_type")),
        ("product_token", _c("product_token")),
        ("total_basket_quantity", lambda: strict_cast("total_basket_quantity", DecimalType(38, 18),
                                                      "total_basket_quantity")),
        ("total_sales_amount", lambda: strict_cast("total_sales_amount", DecimalType(10, 2),
                                                   "total_sales_amount")),
        ("total_discount_amount", lambda: money_or_zero("total_discount_amount",
                                                        "total_discount_amount")),
        ("total_markdown_amount", lambda: money_or_zero("total_markdown_amount",
                                                        "total_markdown_amount")),
        ("member_token", _c("member_token")),
    ),
    required=("transaction_date", "item_scan_timestamp", "transaction_token", "line_item_number",
              "store_id", "channel_type", "product_token", "total_basket_quantity",
              "total_sales_amount", "total_discount_amount", "total_markdown_amount",
              "member_token"),
    rank_column="purchase_occurrence_rank",
    # Lines '1' and '01' are one line: the typed number is the key.
    group_keys=("transaction_token", "line_item_number"),
    # A copy with no scan time wins, then the latest scan, then the earliest load.
    order=(desc_nulls_first("item_scan_timestamp"), asc("ingested_at")),
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in
                              (IMPRESSIONS, COOKIE_PROXY, TTD_MATCH, DEVICE_MATCH, MEMBER_PROXY,
                               PURCHASES)}
DEDUPLICATED_FEEDS = ("impressions", "cookie_proxy", "ttd_match", "device_match", "purchases")


def required_columns(spec: FeedSpec) -> list[str]:
    """Raw columns (lower-case) the typing step selects."""
    return list(spec.required) + list(LINEAGE)


def lower_columns(raw: DataFrame) -> DataFrame:
    """Rename every column to lower case (CSV headers may be upper case)."""
    return raw.toDF(*[c.lower() for c in raw.columns])


def typed(raw: DataFrame, spec: FeedSpec, names: dict[str, str] | None = None) -> DataFrame:
    """Bronze columns without the rank: hashed key, casts, renames, lineage.

    ``names`` maps a feed's own column names to the expected ones, in any case.
    """
    raw = lower_columns(raw).withColumnsRenamed({k.lower(): v.lower() for k, v in (names or {}).items()})
    missing = [c for c in required_columns(spec) if c not in raw.columns]
    if missing:
        raise ValueError(f"feed {spec.name} lacks required columns: {', '.join(missing)}")
    cols = [make().alias(name) for name, make in spec.columns]
    cols += [wall_clock("ingested_at", "ingested_at").alias("ingested_at"),
             F.col("file_source_name")]
    return raw.select(*cols)


def rank(typed_df: DataFrame, spec: FeedSpec, *, skew_safe: bool = True) -> DataFrame:
    """Add the occurrence rank: 1..n among rows sharing the feed's key."""
    if not spec.rank_column:
        return typed_df
    return number_few_repeats(typed_df, list(spec.group_keys), spec.rank_order(typed_df),
                              spec.rank_column, skew_safe=skew_safe)


def bronze(raw: DataFrame, spec: FeedSpec, *, skew_safe: bool = True) -> DataFrame:
    """Typed feed with every raw row and its occurrence rank."""
    return rank(typed(raw, spec), spec, skew_safe=skew_safe).select(*spec.bronze_columns)


def silver_from_bronze(bronze_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rank-1 rows of a stored bronze table, without lineage and rank."""
    kept = bronze_df.where(F.col(spec.rank_column) == 1) if spec.rank_column else bronze_df
    return kept.select(*spec.silver_columns)


def silver(raw: DataFrame, spec: FeedSpec, columns: list[str] | None = None) -> DataFrame:
    """Silver straight from raw: the rank-1 copy of each key.

    Equivalent to ``silver_from_bronze(bronze(raw))`` but planned as a top-1
    window, which Spark pre-limits per map task before the shuffle.

    With ``columns``, only those silver columns are returned, and the winner
    is chosen on the shortest prefix of the occurrence order that covers
    them.  Rows that tie on that prefix agree on every requested column, so
    the projection is exactly that of the full silver table, while the
    columns after the prefix are never read or shuffled.
    """
    return winners(typed(raw, spec), spec, columns)


def winners(t: DataFrame, spec: FeedSpec, columns: list[str] | None = None, keys: tuple[str, ...] | None = None, *,
            few_repeats: bool = False) -> DataFrame:
    """``silver`` of typed rows; ``keys`` may name columns that tell the same groups apart as the feed's own.

    ``few_repeats`` reads the rows once more to shuffle only those that may have copies.
    """
    wanted = list(columns) if columns else spec.silver_columns
    keys = keys or spec.group_keys
    if not spec.rank_column:
        return t.select(*wanted)
    order = spec.rank_order(t)
    if columns:
        need = [c for c in wanted if c not in keys]
        last = max((i for i, k in enumerate(order) if k.column in need), default=-1)
        order = order[:max(last + 1, 1)]
        missing = [c for c in need if c not in {k.column for k in order}]
        if missing:
            raise ValueError(f"not silver columns of {spec.name}: {missing}")
    return (keep_first_of_few if few_repeats else keep_first)(t, list(keys), order).select(*wanted)
