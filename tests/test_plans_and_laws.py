"""Plan shapes and laws that tie the reports together."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import adtrail.jobs as jobs
from adtrail.operators import reporting
from adtrail.plans.model import Model
from adtrail.sources.tables import read_raw_tables
from tests.conftest import data_folder

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


@pytest.mark.parametrize("name", ["attributed_conversions", "member_exposures",
                                  "lookback_touch_counts", "cohort_summary_by_channel",
                                  "run_data_tests", "column_profile_stats",
                                  "campaign_reach_frequency", "unresolved_impressions"])
def test_no_python_or_pairwise_operators(spark, name):
    df = getattr(jobs, name)(spark, data_folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_attribution_scan_skips_unneeded_columns(spark):
    m = Model(read_raw_tables(spark, data_folder("sf0.001")))
    plan = m.touch_exposures._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "impressions" in line]
    assert scans and all("sitename" not in s and "sourcefile" not in s for s in scans)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(request, spark):
    return request.param, Model(read_raw_tables(spark, data_folder(request.param)))


def test_cohort_revenues_add_up_to_silver(model):
    _, m = model
    totals = {r.consumer_segment: r.total_revenue or Decimal(0)
              for r in reporting.cohort_totals(m.attributed_conversions,
                                                    m.unattributed_sales).collect()}
    silver = m.silver("purchases").agg(F.sum("total_sales_amount")).first()[0] or Decimal(0)
    assert sum(totals.values()) == silver
    lines = m.attributed_conversions.count() + m.unattributed_sales.count()
    assert lines == m.silver("purchases").count()


def test_sensitivity_is_monotone_and_matches_attribution(spark, model):
    folder, m = model
    rows = sorted(jobs.lookback_window_sensitivity(spark, data_folder(folder)).collect())
    for a, b in zip(rows, rows[1:]):
        assert a.attributed_lines <= b.attributed_lines
        assert a.attributed_customers <= b.attributed_customers
    at14 = [r for r in rows if r.lookback_days == 14][0]
    assert at14.attributed_lines == m.attributed_conversions.count()


def test_unresolved_and_resolved_cover_silver(spark, model):
    folder, m = model
    unresolved = sum(r.impressions for r in jobs.unresolved_impressions(spark, data_folder(folder)).collect())
    resolved = m.member_exposures.select("impression_id").distinct().count()
    assert unresolved + resolved == m.silver("impressions").count()


def test_match_sources_and_reach_sum_to_exposures(spark, model):
    folder, m = model
    by_source = jobs.exposures_by_match_source(spark, data_folder(folder)).collect()
    assert sum(r.exposure_rows for r in by_source) == m.member_exposures.count()
    reach = jobs.cross_device_reach(spark, data_folder(folder)).collect()
    assert sum(r.members for r in reach) == m.member_exposures.select("member_token").distinct().count()


def test_rows_removed_equal_duplicates_flagged(spark, model):
    folder, _ = model
    for r in jobs.data_quality_diagnostics(spark, data_folder(folder)).collect():
        assert r.total_rows_removed == r.flagged_duplicate_count


def test_attribution_ignores_input_partitioning(spark):
    raw = read_raw_tables(spark, data_folder("odd"))
    shuffled = {k: v.repartition(7) for k, v in raw.items()}
    a = Model(raw).attributed_conversions
    b = Model(shuffled, cell_rows=100).attributed_conversions
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_identity_components_match_union_find(spark):
    folder = data_folder("odd")
    got = {r.node_key: (r.component_key, r.component_size)
           for r in jobs.identity_components(spark, folder).collect()}
    m = Model(read_raw_tables(spark, folder))
    links = []
    for kind, name, col in (("cookie", "cookie_proxy", "cookie_token"),
                            ("ttd", "ttd_match", "ttd_id_token"),
                            ("device", "device_match", "device_id_token")):
        for r in m.silver(name).collect():
            if r[col] is not None and r.proxy_token is not None:
                links.append((f"{kind}:{r[col]}", f"proxy:{r.proxy_token}"))
    for r in m.silver("member_proxy").collect():
        if r.proxy_token is not None and r.member_token is not None:
            links.append((f"proxy:{r.proxy_token}", f"member:{r.member_token}"))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        least = min(members)
        for node in members:
            expected[node] = (least, len(members))
    assert got == expected
