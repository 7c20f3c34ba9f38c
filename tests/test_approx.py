"""Approximate reports stay inside their stated error against exact counts."""

import pytest
from pyspark.sql import functions as F

from adtrail.operators import approx
from adtrail.plans.model import Model
from adtrail.sources.tables import read_raw_tables
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def model(spark):
    return Model(read_raw_tables(spark, data_folder("sf0.01")))


def _within(estimate, exact, rel, small_limit):
    if exact < small_limit:
        return abs(estimate - exact) <= 2
    return abs(estimate - exact) <= rel * exact


def test_campaign_reach_within_five_percent(model):
    ex = model.member_exposures
    exact = {r.campaign_id: (r.m, r.i) for r in ex.groupBy("campaign_id").agg(
        F.count_distinct("member_token").alias("m"), F.count_distinct("impression_id").alias("i")
    ).collect()}
    got = approx.approx_campaign_reach(ex).collect()
    assert {r.campaign_id for r in got} == set(exact)
    for r in got:
        m, i = exact[r.campaign_id]
        assert _within(r.reached_members_estimate, m, 0.05, 40)
        assert _within(r.impressions_estimate, i, 0.05, 40)


def test_daily_reach_within_two_percent(model):
    ex = model.member_exposures
    exact = {r.d: (r.m, r.n) for r in ex.where("exposure_timestamp IS NOT NULL").groupBy(F.to_date("exposure_timestamp").alias("d")).agg(
        F.count_distinct("member_token").alias("m"), F.count(F.lit(1)).alias("n")).collect()}
    got = approx.approx_daily_reach(ex).collect()
    assert {r.exposure_date for r in got} == set(exact)
    for r in got:
        m, n = exact[r.exposure_date]
        assert r.exposure_rows == n
        assert _within(r.members_estimate, m, 0.02, 100)


def test_latency_quantiles_within_one_percent_rank(model):
    attributed = model.attributed_conversions
    seconds = (F.timestamp_diff("MICROSECOND", "exposure_timestamp", "item_scan_timestamp")
               / 1_000_000).cast("double")
    values = {}
    for r in attributed.select("campaign_id", seconds.alias("s")).collect():
        values.setdefault(r.campaign_id, []).append(r.s)
    for r in approx.approx_touch_latency_quantiles(attributed).collect():
        xs = sorted(values[r.campaign_id])
        assert r.lines == len(xs)
        slack = max(0.01, 1 / len(xs)) if len(xs) >= 100 else 1 / len(xs) + 1e-9
        for q, v in ((0.5, r.p50_latency_seconds), (0.9, r.p90_latency_seconds)):
            assert xs[0] <= v <= xs[-1]
            share = sum(1 for x in xs if x <= v) / len(xs)
            assert abs(share - q) <= max(slack, 0.01) + 1 / len(xs)
