"""Attribution refreshed load by load, on feeds made up for the test."""

from pyspark.sql import functions as F

from adtrail.operators import feeds
from adtrail.plans.incremental import AttributionState, refresh_attribution
from adtrail.plans.model import Model
from tests.conftest import normalize

IDENTITY = {"cookie_proxy": [("c1", "p1"), ("c2", "p2")], "ttd_match": [], "device_match": [], "member_proxy": [("p1", "m1"), ("p2", "m2")]}
TOKEN = {"cookie_proxy": "cookie_token", "ttd_match": "ttd_id_token", "device_match": "device_id_token", "member_proxy": "proxy_token"}


def _feed(spark, name, rows):
    spec = feeds.FEEDS[name]
    columns = feeds.required_columns(spec)
    return spark.createDataFrame([tuple({"file_source_name": "f.csv", **r}.get(c) for c in columns) for r in rows],
                                 ", ".join(f"{c} string" for c in columns))


def _impressions(spark, day, rows):
    return _feed(spark, "impressions", [
        {"req_time": t, "cookie_token": c, "campaignid": campaign, "ingested_at": f"2024-01-{day:02d} 03:00:00"} for t, c, campaign in rows])


def _purchases(spark, day, rows):
    return _feed(spark, "purchases", [
        {"transaction_token": tx, "line_item_number": "1", "item_scan_timestamp": t, "member_token": m, "total_sales_amount": "1.00",
         "ingested_at": f"2024-01-{day:02d} 04:00:00"} for tx, t, m in rows])


def test_a_refresh_reads_each_new_row_once_and_equals_a_rebuild(spark, scratch):
    identity = {n: _feed(spark, n, [{TOKEN[n]: a, "member_token" if n == "member_proxy" else "proxy_token": b,
                                     "ingested_at": "2024-01-01 00:00:00"} for a, b in rows]) for n, rows in IDENTITY.items()}
    loads = [
        (_impressions(spark, 9, [("2024-01-05 10:00:00", "c1", "late copy"), ("2024-01-06 10:00:00", "c2", "B"), (None, "c1", "no time")]),
         _purchases(spark, 9, [("T1", "2024-01-07 10:00:00", "m1"), ("T2", "2024-01-07 11:00:00", "m2"), ("T3", None, "m1")])),
        # An earlier copy takes the place of a stored impression, a later exposure that of a credited one, a rescan that of a line.
        (_impressions(spark, 8, [("2024-01-05 10:00:00", "c1", "first copy"), ("2024-01-06 12:00:00", "c2", "C")]),
         _purchases(spark, 10, [("T1", "2024-01-08 10:00:00", "m1"), ("T4", "2024-01-09 10:00:00", "m2")])),
        (_impressions(spark, 11, []), _purchases(spark, 11, []))]
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    state, maps = AttributionState(scratch), Model(identity).identity_map
    for n, (impressions, purchases) in enumerate(loads):
        read.value = 0
        got = refresh_attribution(spark, state, impressions.withColumn("platform", counted("platform")), purchases, maps)
        assert read.value == impressions.count()
        so_far = {"impressions": loads[0][0], "purchases": loads[0][1]}
        for more in loads[1:n + 1]:
            so_far = {"impressions": so_far["impressions"].unionByName(more[0]), "purchases": so_far["purchases"].unionByName(more[1])}
        assert normalize(got.collect()) == normalize(Model(identity | so_far).credited_lines.collect())
    assert {r.campaign_id for r in got.collect()} == {"first copy", "C"}
