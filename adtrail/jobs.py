"""Runnable reports: each function reads the six raw feeds from a folder of
Parquet tables (``<folder>/<feed>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each one plans the
whole chain from raw text to the report; Spark prunes every feed down to the
columns the report needs.  For repeated reporting over stored layers, build
the warehouse once (``adtrail.plans.warehouse.refresh_warehouse``) and point
``Model`` at the stored silver tables instead.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators import approx, attribution, components, credit_models, feeds, identity, identity_reports, \
    incremental_lift, journeys, profiling, quality, reporting
from adtrail.plans.model import TOUCH_IMPRESSION_COLUMNS, Model
from adtrail.plans.restatement import AttributionByMember, apply_identity_load, start_attribution
from adtrail.plans.warehouse import publish_tested_gold
from adtrail.session import materialize, require_checkpoint_dir
from adtrail.sources.tables import TableStore, read_raw_tables


def model(spark: SparkSession, folder: str, **options) -> Model:
    """The warehouse model over the raw feeds in ``folder``."""
    return Model(read_raw_tables(spark, folder), **options)


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw_tables(spark, folder, (name,))[name]


def warehouse(spark: SparkSession, folder: str) -> TableStore:
    """Where the jobs store what they make from the feeds in ``folder``, if no other store is given.

    It lies in the shared checkpoint folder, at the same place for the same feeds.
    """
    name = f"{os.path.basename(folder.rstrip('/'))}-{zlib.crc32(folder.rstrip('/').encode()):08x}"
    return TableStore(f"{require_checkpoint_dir(spark).rstrip('/')}/warehouse/{name}")


def _stored_gold(spark: SparkSession, folder: str, df: DataFrame, name: str, store: TableStore | None) -> DataFrame:
    """Write a gold table and return it as stored."""
    store = store or warehouse(spark, folder)
    store.replace(df, "gold", name)
    return store.read(spark, "gold", name)


# -- bronze and silver -------------------------------------------------------

def bronze_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed impressions with every raw row and its occurrence rank."""
    return model(spark, folder).bronze("impressions")

def bronze_cookie_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cookie proxy with every raw row and its occurrence rank."""
    return model(spark, folder).bronze("cookie_proxy")

def bronze_ttd_match(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ttd match with every raw row and its occurrence rank."""
    return model(spark, folder).bronze("ttd_match")

def bronze_device_match(spark: SparkSession, folder: str) -> DataFrame:
    """Typed device match with every raw row and its occurrence rank."""
    return model(spark, folder).bronze("device_match")

def bronze_member_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """Typed member bridge with a hashed key per proxy and member pair."""
    return model(spark, folder).bronze("member_proxy")

def bronze_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases with every raw row and its occurrence rank."""
    return model(spark, folder).bronze("purchases")

def silver_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated impressions: the winning copy of each key."""
    return model(spark, folder).silver("impressions")

def silver_cookie_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated cookie proxy: the winning copy of each key."""
    return model(spark, folder).silver("cookie_proxy")

def silver_ttd_match(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated ttd match: the winning copy of each key."""
    return model(spark, folder).silver("ttd_match")

def silver_device_match(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated device match: the winning copy of each key."""
    return model(spark, folder).silver("device_match")

def silver_member_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """The member bridge as proxy and member pairs, households and repeats kept."""
    return model(spark, folder).silver("member_proxy")

def silver_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated purchases: the winning copy of each key."""
    return model(spark, folder).silver("purchases")


# -- identity ------------------------------------------------------------------

def token_union(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tagged (token, type, proxy) rows over the three silver maps."""
    return model(spark, folder).token_union


def identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every token with the members of its proxy, NULL member when none."""
    return model(spark, folder).identity_map


def identity_map_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that lead to other members in the later identity load, with both sets of members."""
    return identity_reports.identity_map_changes(model(spark, folder).resolution_map, _later_identity(spark, folder).resolution_map)


def member_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions assigned to members through the cookie > ttd > device waterfall."""
    return model(spark, folder).member_exposures


def exposures_by_match_source(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure rows, impressions and members by the token type that matched."""
    return identity_reports.exposures_by_match_source(
        model(spark, folder, short_ids=True).exposures("impression_id", "member_token", "match_source"))


def cross_device_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Exposed members by the combination of token types that reached them."""
    return identity_reports.cross_device_reach(
        model(spark, folder, short_ids=True).exposures("impression_id", "member_token", "match_source"))


def unresolved_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver impressions that reach no member, by reason."""
    m = model(spark, folder)
    return identity_reports.unresolved_impressions(
        m.short_impressions("impression_id", identity.TOKEN_SET, tokened=False), identity.waterfall(m.typed("impressions"), m.resolution_map))


def household_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Proxies by number of distinct members."""
    return identity_reports.household_sizes(model(spark, folder).silver("member_proxy"))


def _silver_maps(m: Model) -> dict[str, DataFrame]:
    return {"cookie": m.silver("cookie_proxy"), "ttd": m.silver("ttd_match"),
            "device": m.silver("device_match")}


def orphan_identity_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Map tokens never seen on an impression, per token type."""
    m = model(spark, folder)
    return identity_reports.orphan_identity_tokens(_silver_maps(m), m.silver("impressions"))


def token_mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that map to several proxies, with the proxy silver keeps."""
    m = model(spark, folder)
    raw = {"cookie": m.raw["cookie_proxy"], "ttd": m.raw["ttd_match"],
           "device": m.raw["device_match"]}
    return identity_reports.token_mapping_conflicts(raw, _silver_maps(m))


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of tokens, proxies and members."""
    m = model(spark, folder)
    return components.identity_components(_silver_maps(m), m.silver("member_proxy"))


# -- attribution -------------------------------------------------------------------

def attributed_conversions(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Each purchased line credited to the member's last exposure within 14 days; stored in gold."""
    return _stored_gold(spark, folder, model(spark, folder).credited_lines, "attributed_conversions", store)


def attribution_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each campaign under last-touch, first-touch and linear credit."""
    m = model(spark, folder, short_ids=True)
    return credit_models.attribution_model_comparison(m.silver("purchases"), m.exposures("member_token", "impression_id", "campaign_id", "exposure_timestamp"))


IDENTITY_FEEDS = ("cookie_proxy", "ttd_match", "device_match", "member_proxy")


def _later_identity(spark: SparkSession, folder: str) -> Model:
    """The model of the identity feeds' later load, the tables whose names end in ``_next``."""
    later = read_raw_tables(spark, folder, tuple(f"{n}_next" for n in IDENTITY_FEEDS))
    return Model({n: later[f"{n}_next"] for n in IDENTITY_FEEDS})


def restate_attribution_after_identity_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Attribute under the earlier identity load, bring the stored result to the later one, list changed credits."""
    now = model(spark, folder)
    impressions = materialize(feeds.winners(now.typed("impressions"), feeds.IMPRESSIONS, list(TOUCH_IMPRESSION_COLUMNS), few_repeats=True))
    purchases = materialize(feeds.winners(now.typed("purchases"), feeds.PURCHASES, few_repeats=True))
    state = AttributionByMember(store or warehouse(spark, folder))
    start_attribution(state, impressions, purchases, now.resolution_map)
    return apply_identity_load(state, impressions, purchases, _later_identity(spark, folder).resolution_map)


def campaign_incremental_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's revenue against that of matched members who never saw it."""
    m = model(spark, folder)
    return incremental_lift.campaign_incremental_lift(
        reporting.member_universe(m.silver("member_proxy")), m.touch_exposures, m.silver("purchases"))


def campaign_removal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Orders credited to campaigns by how many would be lost without each."""
    m = model(spark, folder)
    return journeys.campaign_removal_effects(m.touch_exposures, m.silver("purchases"))


def unattributed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Silver purchase lines that received no credit."""
    return model(spark, folder).unattributed_sales


def lookback_touch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exposures inside each line's 14-day lookback: count, first and last."""
    m = model(spark, folder)
    return attribution.lookback_touch_counts(m.silver("purchases"), m.touch_exposures)


def tied_last_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed lines whose latest touch time is shared by several impressions."""
    m = model(spark, folder)
    return attribution.tied_last_touches(m.silver("purchases"), m.touch_exposures)


def stale_exposure_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose member was exposed before, but not inside the lookback."""
    m = model(spark, folder)
    return attribution.stale_exposure_lines(m.silver("purchases"), m.touch_exposures)


def lookback_window_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed lines, customers and revenue for lookbacks of 1 to 28 days."""
    m = model(spark, folder)
    return attribution.lookback_window_sensitivity(m.silver("purchases"), m.touch_exposures)


# -- gold reports ----------------------------------------------------------------------

def campaign_performance_summary(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Exposed versus non-exposed cohorts with order value and frequency; stored in gold."""
    return _stored_gold(spark, folder, model(spark, folder).campaign_performance_summary,
                        "campaign_performance_summary", store)


def cohort_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders and revenue of both cohorts."""
    m = model(spark, folder)
    return reporting.cohort_totals(m.attributed_conversions, m.unattributed_sales)


def member_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members of the proxy bridge, NULL included."""
    return reporting.member_universe(model(spark, folder).silver("member_proxy"))


def cohort_summary_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort comparison per sales channel."""
    m = model(spark, folder)
    return reporting.cohort_summary_by_channel(m.silver("purchases"), m.attributed_conversions)


def cohort_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort comparison per calendar month of the scan."""
    m = model(spark, folder)
    return reporting.cohort_summary_by_month(m.silver("purchases"), m.attributed_conversions)


def attributed_sales_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed lines, orders, customers and revenue per credited campaign."""
    return reporting.attributed_sales_by_campaign(model(spark, folder, short_ids=True).attributed_conversions)


def attributed_sales_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed lines and revenue by site and platform of the credited impression."""
    m = model(spark, folder, short_ids=True,
              credit_columns=("impression_id", "transaction_token", "member_token", "total_sales_amount"))
    return reporting.attributed_sales_by_site(
        m.attributed_conversions, m.short_impressions("impression_id", "site_name", "platform"))


def top_campaigns_by_attributed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten campaigns with the highest attributed revenue."""
    return reporting.top_campaigns_by_attributed_revenue(model(spark, folder).attributed_conversions)


def top_products_by_attributed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with the highest attributed revenue."""
    return reporting.top_products_by_attributed_revenue(model(spark, folder).attributed_conversions)


def campaign_reach_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Members reached per campaign and how often each saw it."""
    return reporting.campaign_reach_frequency(
        model(spark, folder, short_ids=True).exposures("campaign_id", "member_token", "impression_id"))


def daily_attributed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per scan day: lines, revenue and the attributed part."""
    m = model(spark, folder)
    return reporting.daily_attributed_revenue(m.silver("purchases"), m.attributed_conversions)


def touch_latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed lines and revenue per campaign and whole day of latency."""
    return reporting.touch_latency_histogram(model(spark, folder).attributed_conversions)


def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: lines, revenue and the attributed part."""
    m = model(spark, folder)
    return reporting.basket_summary(m.silver("purchases"), m.attributed_conversions)


def member_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchasing member: orders, revenue, attributed share and exposures."""
    m = model(spark, folder, short_ids=True, credit_columns=("purchase_line_item_id",))
    touches = m.stored_touches("impression_id")
    return reporting.member_purchase_summary(m.silver("purchases"), m.attributed_conversions, touches)


def exposure_frequency_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Members by impressions seen, and how many converted."""
    m = model(spark, folder, short_ids=True, credit_columns=("member_token",))
    touches = m.stored_touches("impression_id")
    return reporting.exposure_frequency_conversion(touches, m.attributed_conversions)


def member_exposure_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Per exposed member: impressions, campaigns, sites, first and last exposure."""
    return reporting.member_exposure_recency(
        model(spark, folder, short_ids=True).exposures("member_token", "impression_id", "campaign_id", "site_name", "exposure_timestamp"))


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct members and impressions per campaign."""
    return approx.approx_campaign_reach(
        model(spark, folder).exposures("campaign_id", "member_token", "impression_id"))


def approx_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct exposed members per day."""
    return approx.approx_daily_reach(model(spark, folder).member_exposures)


def approx_touch_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile touch latency per campaign."""
    return approx.approx_touch_latency_quantiles(model(spark, folder).attributed_conversions)


# -- quality -------------------------------------------------------------------------

def _layers(m: Model) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    bronze = {n: m.bronze(n) for n in feeds.DEDUPLICATED_FEEDS}
    silver = {n: m.silver(n) for n in feeds.DEDUPLICATED_FEEDS}
    return bronze, silver


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows, silver rows and flagged duplicates per deduplicated feed."""
    return quality.layer_row_counts(*_layers(model(spark, folder)))


def data_quality_diagnostics(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Rows removed by deduplication and the duplicate share, per feed; stored in gold."""
    return _stored_gold(spark, folder, quality.data_quality_diagnostics(quality.layer_row_counts(
        *_layers(model(spark, folder)))), "data_quality_diagnostics", store)


def impressions_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Latest load time stored in bronze impressions, and the number of loads."""
    return quality.high_water_mark(model(spark, folder).typed("impressions"))


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen warn-only checks on bronze and silver tables."""
    return quality.run_data_tests(model(spark, folder).tested_tables())


# Attribution rests on silver tables, so their checks decide whether gold is published.
SILVER_TESTS = {(table, column, test): "error" for table, column, tests in quality.DATA_TESTS
                for test in tests if table.startswith("silver_")}


def gate_gold_on_data_tests(spark: SparkSession, folder: str, store: TableStore | None = None,
                            severities: dict[tuple[str, str, str], str] | None = None) -> DataFrame:
    """Run the data tests and publish the gold tables only if no check of severity 'error' fails."""
    severities = SILVER_TESTS if severities is None else severities
    return publish_tested_gold(model(spark, folder), store or warehouse(spark, folder), severities)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw purchases with no scan time."""
    return quality.check_not_null(_raw(spark, folder, "purchases"), "item_scan_timestamp")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Cookie tokens repeated in the raw cookie feed."""
    return quality.check_unique(_raw(spark, folder, "cookie_proxy"), "cookie_token")


def validate_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required and unexpected extra columns per raw feed."""
    return quality.validate_feed_columns(read_raw_tables(spark, folder))


def flag_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token-flag texts and what they type to."""
    return quality.flag_value_audit(_raw(spark, folder, "impressions"))


def purchase_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How discount and markdown texts are typed."""
    return quality.purchase_amount_audit(_raw(spark, folder, "purchases"))


def purchase_line_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines with several hashed ids from different line-number texts."""
    return quality.purchase_line_key_conflicts(model(spark, folder).bronze("purchases"))


def rescanned_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines that arrive more than once, and the copy kept."""
    return quality.rescanned_purchase_lines(model(spark, folder).bronze("purchases"))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw feed: rows, loads, latest load and latest event time."""
    return quality.feed_freshness(read_raw_tables(spark, folder))


def late_impression_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per impressions load: rows older than 48 hours at load time."""
    return quality.late_impression_arrivals(model(spark, folder).typed("impressions"))


def impression_reload_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Impression files loaded more than once and the rows repeated."""
    return quality.impression_reload_copies(model(spark, folder).typed("impressions"))


# -- profiling -----------------------------------------------------------------------------

def profile_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every column of raw purchases."""
    return profiling.profile_column_types(_raw(spark, folder, "purchases"))


def profile_column_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each column of raw impressions holds a NULL."""
    return profiling.profile_column_nulls(_raw(spark, folder, "impressions"))


def detect_json_columns(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-looking columns of raw impressions, by first non-NULL value in table order."""
    raw = _raw(spark, folder, "impressions")
    return profiling.detect_json_columns(raw, raw.columns)


def column_profile_stats(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values and text lengths of every raw impressions column."""
    return profiling.column_profile_stats(_raw(spark, folder, "impressions"))


PREVIEW_ORDER = ["ingested_at", "req_time", "cookie_token", "campaignid", "creative", "sitename"]


def preview_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw impressions in load, time and token order."""
    return profiling.preview_rows(_raw(spark, folder, "impressions"), 5, PREVIEW_ORDER)


def attributed_revenue_by_match_source(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed lines and revenue by the token type that linked the credited member."""
    m = model(spark, folder, short_ids=True, credit_columns=("impression_id", "member_token", "total_sales_amount"))
    touches = m.stored_touches("match_source")
    return identity_reports.attributed_revenue_by_match_source(m.attributed_conversions, touches)
