"""Every job with a reference SQL statement returns exactly its rows."""

import pytest

import adtrail.jobs as jobs
from adtrail.operators import reference_sql as ref
from tests.conftest import data_folder, duckdb_over, normalize

CASES = {
    "bronze_impressions": ref.BRONZE_IMPRESSIONS_SQL,
    "bronze_cookie_proxy": ref.BRONZE_COOKIE_PROXY_SQL,
    "bronze_ttd_match": ref.BRONZE_TTD_MATCH_SQL,
    "bronze_device_match": ref.BRONZE_DEVICE_MATCH_SQL,
    "bronze_member_proxy": ref.BRONZE_MEMBER_PROXY_SQL,
    "bronze_purchases": ref.BRONZE_PURCHASES_SQL,
    "silver_impressions": ref.SILVER_IMPRESSIONS_SQL,
    "silver_cookie_proxy": ref.SILVER_COOKIE_PROXY_SQL,
    "silver_ttd_match": ref.SILVER_TTD_MATCH_SQL,
    "silver_device_match": ref.SILVER_DEVICE_MATCH_SQL,
    "silver_member_proxy": ref.SILVER_MEMBER_PROXY_SQL,
    "silver_purchases": ref.SILVER_PURCHASES_SQL,
    "token_union": ref.TOKEN_UNION_SQL,
    "identity_map": ref.IDENTITY_MAP_SQL,
    "member_exposures": ref.MEMBER_EXPOSURES_SQL,
    "attributed_conversions": ref.ATTRIBUTED_CONVERSIONS_SQL,
    "attribution_model_comparison": ref.ATTRIBUTION_MODEL_COMPARISON_SQL,
    "campaign_incremental_lift": ref.CAMPAIGN_INCREMENTAL_LIFT_SQL,
    "identity_map_changes": ref.IDENTITY_MAP_CHANGES_SQL,
    "unattributed_sales": ref.UNATTRIBUTED_SALES_SQL,
    "cohort_totals": ref.COHORT_TOTALS_SQL,
    "campaign_performance_summary": ref.CAMPAIGN_PERFORMANCE_SUMMARY_SQL,
    "member_universe": ref.MEMBER_UNIVERSE_SQL,
    "layer_row_counts": ref.LAYER_ROW_COUNTS_SQL,
    "data_quality_diagnostics": ref.DATA_QUALITY_DIAGNOSTICS_SQL,
    "impressions_high_water_mark": ref.IMPRESSIONS_HIGH_WATER_MARK_SQL,
    "lookback_touch_counts": ref.LOOKBACK_TOUCH_COUNTS_SQL,
    "tied_last_touches": ref.TIED_LAST_TOUCHES_SQL,
    "stale_exposure_lines": ref.STALE_EXPOSURE_LINES_SQL,
    "lookback_window_sensitivity": ref.LOOKBACK_WINDOW_SENSITIVITY_SQL,
    "attributed_sales_by_campaign": ref.ATTRIBUTED_SALES_BY_CAMPAIGN_SQL,
    "attributed_sales_by_site": ref.ATTRIBUTED_SALES_BY_SITE_SQL,
    "touch_latency_histogram": ref.TOUCH_LATENCY_HISTOGRAM_SQL,
    "basket_summary": ref.BASKET_SUMMARY_SQL,
    "member_exposure_recency": ref.MEMBER_EXPOSURE_RECENCY_SQL,
    "exposures_by_match_source": ref.EXPOSURES_BY_MATCH_SOURCE_SQL,
    "household_sizes": ref.HOUSEHOLD_SIZES_SQL,
    "campaign_reach_frequency": ref.CAMPAIGN_REACH_FREQUENCY_SQL,
    "daily_attributed_revenue": ref.DAILY_ATTRIBUTED_REVENUE_SQL,
    "check_not_null": ref.CHECK_NOT_NULL_SQL,
    "check_unique": ref.CHECK_UNIQUE_SQL,
    "attributed_revenue_by_match_source": ref.ATTRIBUTED_REVENUE_BY_MATCH_SOURCE_SQL,
    "top_campaigns_by_attributed_revenue": ref.TOP_CAMPAIGNS_BY_ATTRIBUTED_REVENUE_SQL,
    "top_products_by_attributed_revenue": ref.TOP_PRODUCTS_BY_ATTRIBUTED_REVENUE_SQL,
    "cohort_summary_by_channel": ref.COHORT_SUMMARY_BY_CHANNEL_SQL,
    "cohort_summary_by_month": ref.COHORT_SUMMARY_BY_MONTH_SQL,
    "member_purchase_summary": ref.MEMBER_PURCHASE_SUMMARY_SQL,
    "exposure_frequency_conversion": ref.EXPOSURE_FREQUENCY_CONVERSION_SQL,
    "orphan_identity_tokens": ref.ORPHAN_IDENTITY_TOKENS_SQL,
    "token_mapping_conflicts": ref.TOKEN_MAPPING_CONFLICTS_SQL,
    "cross_device_reach": ref.CROSS_DEVICE_REACH_SQL,
    "unresolved_impressions": ref.UNRESOLVED_IMPRESSIONS_SQL,
    "flag_value_audit": ref.FLAG_VALUE_AUDIT_SQL,
    "purchase_amount_audit": ref.PURCHASE_AMOUNT_AUDIT_SQL,
    "purchase_line_key_conflicts": ref.PURCHASE_LINE_KEY_CONFLICTS_SQL,
    "rescanned_purchase_lines": ref.RESCANNED_PURCHASE_LINES_SQL,
    "feed_freshness": ref.FEED_FRESHNESS_SQL,
    "late_impression_arrivals": ref.LATE_IMPRESSION_ARRIVALS_SQL,
    "impression_reload_copies": ref.IMPRESSION_RELOAD_COPIES_SQL,
    "run_data_tests": ref.RUN_DATA_TESTS_SQL,
    "profile_column_nulls": ref.PROFILE_COLUMN_NULLS_SQL,
    "column_profile_stats": ref.COLUMN_PROFILE_STATS_SQL,
    "profile_column_types": ref.PROFILE_COLUMN_TYPES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    got = getattr(jobs, name)(spark, path)
    con = duckdb_over(path)
    expected = con.sql(CASES[name])
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert normalize(got.collect()) == normalize(expected.fetchall())
