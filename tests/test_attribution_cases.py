"""Attribution on a small hand-worked identity graph (made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adtrail.operators import attribution, feeds, identity, reporting
from adtrail.plans.model import Model

T = dt.datetime


def _maps(spark):
    cookie = spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c3", "p3")],
                                   "cookie_token string, proxy_token string")
    ttd = spark.createDataFrame([("t1", "p4")], "ttd_id_token string, proxy_token string")
    device = spark.createDataFrame([("d1", "p5")], "device_id_token string, proxy_token string")
    bridge = spark.createDataFrame([("p1", "m1"), ("p2", "m2"), ("p2", "m3"), ("p3", None),
                                    ("p4", "m4"), ("p5", "m5")],
                                   "proxy_token string, member_token string")
    return identity.identity_map(identity.token_union(cookie, ttd, device), bridge)


IMPRESSION_SCHEMA = ("impression_id string, request_timestamp timestamp_ntz, campaign_id string, "
                     "partner_id string, creative_id string, site_name string, platform string, "
                     "cookie_token string, ttd_id_token string, device_id_token string")


def _impressions(spark):
    rows = [("i1", T(2024, 1, 1), "c1", None, None), ("i2", T(2024, 1, 10), "c1", "t1", None),
            ("i3", T(2024, 1, 5), "c2", None, None), ("i4", T(2024, 1, 20), "c3", "t1", "d1"),
            ("i5", T(2024, 1, 6), None, None, "d1"), ("i6", T(2024, 1, 7), "c9", None, None)]
    return spark.createDataFrame(
        [(i, t, "cmp", "pt", "cr", "site", "Web", c, tt, d) for i, t, c, tt, d in rows],
        IMPRESSION_SCHEMA)


PURCHASE_SCHEMA = ("purchase_line_item_id string, transaction_token string, "
                   "item_scan_timestamp timestamp_ntz, product_token string, "
                   "total_sales_amount decimal(10,2), member_token string")


def _purchases(spark):
    rows = [("n1", "T1", "m1", T(2024, 1, 10), "10.00"), ("n2", "T2", "m1", T(2024, 1, 24), "20.00"),
            ("n3", "T2", "m1", T(2024, 1, 24, 0, 0, 1), "5.00"), ("n4", "T3", "m2", T(2024, 1, 6), "7.50"),
            ("n5", "T4", "m3", T(2024, 1, 7), "2.50"), ("n6", "T5", "m4", T(2024, 1, 11), "8.00"),
            ("n7", "T6", "m4", T(2024, 1, 21), "4.00"), ("n8", "T7", "m5", T(2024, 1, 21), "3.02"),
            ("n9", "T8", None, T(2024, 1, 10), "6.00"), ("n10", "T9", "m5", T(2024, 1, 8), "1.03")]
    return spark.createDataFrame([(n, tx, ts, "sku", Decimal(a), m) for n, tx, m, ts, a in rows],
                                 PURCHASE_SCHEMA)


def test_waterfall_members(spark):
    exposures = identity.member_exposures(_impressions(spark), _maps(spark))
    got = sorted((r.impression_id, r.member_token) for r in exposures.collect())
    assert got == [("i1", "m1"), ("i2", "m1"), ("i3", "m2"), ("i3", "m3"), ("i4", "m4"),
                   ("i5", "m5")]


def test_last_touch_credits(spark):
    exposures = identity.member_exposures(_impressions(spark), _maps(spark))
    for cell_rows in (1, 4, 1000):
        attributed = attribution.attributed_conversions(_purchases(spark), exposures,
                                                        cell_rows=cell_rows)
        got = {r.purchase_line_item_id: r.impression_id for r in attributed.collect()}
        assert got == {"n1": "i2", "n2": "i2", "n4": "i3", "n5": "i3", "n7": "i4", "n10": "i5"}


def test_summary_rounds_half_cents_away_from_zero(spark):
    exposures = identity.member_exposures(_impressions(spark), _maps(spark))
    purchases = _purchases(spark)
    attributed = attribution.attributed_conversions(purchases, exposures)
    summary = reporting.campaign_performance_summary(
        attributed, reporting.unattributed_sales(purchases, attributed))
    got = {r.consumer_segment: tuple(r)[1:] for r in summary.collect()}
    assert got["Exposed Cohort"] == (5, 6, Decimal("45.03"), Decimal("7.51"), Decimal("1.200"),
                                     Decimal("9.01"))
    assert got["Non-Exposed Cohort"] == (3, 4, Decimal("22.02"), Decimal("5.51"),
                                         Decimal("1.333"), Decimal("7.34"))


def test_empty_cohort_still_reported(spark):
    purchases = _purchases(spark)
    exposures = identity.member_exposures(_impressions(spark).limit(0), _maps(spark))
    attributed = attribution.attributed_conversions(purchases, exposures)
    summary = reporting.campaign_performance_summary(
        attributed, reporting.unattributed_sales(purchases, attributed))
    got = {r.consumer_segment: tuple(r)[1:] for r in summary.collect()}
    assert got["Exposed Cohort"] == (0, 0, None, None, None, None)


def test_cookie_with_null_member_falls_through(spark):
    cookie = spark.createDataFrame([("x", "p1")], "cookie_token string, proxy_token string")
    ttd = spark.createDataFrame([("t", "p2")], "ttd_id_token string, proxy_token string")
    # The same text as a device token must not match the cookie map.
    device = spark.createDataFrame([("y", "p3")], "device_id_token string, proxy_token string")
    bridge = spark.createDataFrame([("p1", "m1"), ("p1", None), ("p2", "m2"), ("p3", "m3")],
                                   "proxy_token string, member_token string")
    idmap = identity.identity_map(identity.token_union(cookie, ttd, device), bridge)
    imps = spark.createDataFrame([("i", T(2024, 1, 1), "c", "p", "cr", "s", "Web", "x", "t", "x")],
                                 IMPRESSION_SCHEMA)
    got = sorted(r.member_token for r in identity.member_exposures(imps, idmap).collect())
    assert got == ["m1", "m2"]


def test_tied_last_touch_credits_greatest_impression(spark):
    exposures = spark.createDataFrame(
        [("ia", T(2024, 1, 5), "c1", "p", "cr", "s", "Web", "m1"),
         ("ib", T(2024, 1, 5), "c2", "p", "cr", "s", "Web", "m1"),
         ("ib", T(2024, 1, 5), "c0", "p", "cr", "s", "Web", "m1"),
         ("ic", T(2024, 1, 4), "c3", "p", "cr", "s", "Web", "m1")],
        "impression_id string, exposure_timestamp timestamp_ntz, campaign_id string, "
        "partner_id string, creative_id string, site_name string, platform string, "
        "member_token string")
    purchases = spark.createDataFrame([("n1", "T1", T(2024, 1, 6), "sku", Decimal("1.00"), "m1")],
                                      PURCHASE_SCHEMA)
    credited = attribution.attributed_conversions(purchases, exposures).first()
    assert (credited.impression_id, credited.campaign_id) == ("ib", "c2")
    tied = attribution.tied_last_touches(purchases, exposures).collect()
    assert [(r.purchase_line_item_id, r.tied_impressions, r.credited_impression_id)
            for r in tied] == [("n1", 2, "ib")]


def test_each_combination_of_tokens_is_looked_up_once(spark):
    often = _impressions(spark).crossJoin(spark.range(50)).withColumn("impression_id", F.concat_ws("-", "impression_id", "id")).drop("id")
    untokened = often.withColumns({t: F.lit(None).cast("string") for t in identity.IMPRESSION_TOKENS})
    looked_up = identity.waterfall(often.unionByName(untokened), _maps(spark))
    # Six combinations, of which c2 reaches two members; impressions without tokens reach nobody.
    assert looked_up.count() == 7
    assert identity.member_exposures(often.unionByName(untokened), _maps(spark)).count() == 6 * 50


def test_tokens_and_ids_travel_as_digests(spark):
    rows = [("2024-01-01 00:00:00", "2024-01-02", *tokens) for tokens in
            [("a", "b", None), ("a", None, "b"), ("a", "b", None), (None, None, None)]]
    raw = spark.createDataFrame(rows, "req_time string, ingested_at string, cookie_token string, ttd_id_token string, device_id_token string")
    raw = raw.withColumns({c: F.lit("1") for c in feeds.required_columns(feeds.IMPRESSIONS) if c not in raw.columns})
    found = Model({"impressions": raw}).short_impressions("impression_id", identity.TOKEN_SET, tokened=False).collect()
    # The same tokens in other places are another set; a repeated impression is kept once.
    assert len(found) == 3 and len({r.token_set for r in found}) == 3
    assert {len(r.impression_id) for r in found} == {16} and {len(r.token_set) for r in found if r.token_set} == {16}
