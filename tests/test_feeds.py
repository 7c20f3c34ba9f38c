"""Typing and deduplication rules of the feeds, on rows made up for the test."""

from pyspark.sql import functions as F

from adtrail.operators import feeds, quality

LOAD = "2026-06-01 05:00:00.000000+00:00"


def _cookie_rows(spark, rows):
    return spark.createDataFrame(
        [(c, p, "2026-01-01 00:00:00", last, n, "3", LOAD, "f.csv") for c, p, last, n in rows],
        "cookie_token string, proxy_token string, first_seen_req_time string, "
        "last_seen_req_time string, observed_rows string, observed_days string, "
        "ingested_at string, file_source_name string")


def test_null_last_seen_wins(spark):
    raw = _cookie_rows(spark, [("c", "p1", "2026-05-01 00:00:00", "9"), ("c", "p2", None, "1"),
                               (None, "p3", None, None), (None, "p4", None, None)])
    bronze = feeds.bronze(raw, feeds.COOKIE_PROXY)
    ranks = {r.proxy_token: r.cookie_occurrence_rank for r in bronze.collect()}
    assert ranks["p2"] == 1 and ranks["p1"] == 2
    assert sorted([ranks["p3"], ranks["p4"]]) == [1, 2]
    silver = feeds.silver(raw, feeds.COOKIE_PROXY)
    assert sorted((r.cookie_token or "", r.proxy_token) for r in silver.collect()) == \
        [("", "p3"), ("c", "p2")]


def test_same_load_smaller_proxy_wins(spark):
    raw = spark.createDataFrame([("t", "p2", LOAD, "f"), ("t", "p1", LOAD, "f")],
                                "ttd_id_token string, proxy_token string, ingested_at string, "
                                "file_source_name string")
    assert [r.proxy_token for r in feeds.silver(raw, feeds.TTD_MATCH).collect()] == ["p1"]


def _purchase(spark, rows):
    cols = ("transaction_date item_scan_timestamp transaction_token line_item_number store_id "
            "channel_type product_token total_basket_quantity total_sales_amount "
            "total_discount_amount total_markdown_amount member_token ingested_at file_source_name")
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols.split()))


def test_line_texts_hash_apart_but_dedupe_together(spark):
    base = ["2026-03-01", "2026-03-01 10:00:00", "T1", "1", "5", "STORE", "SKU1", "1", "2.00",
            "NaN", "", "M1", LOAD, "p.csv"]
    other = list(base)
    other[3] = "01"
    raw = _purchase(spark, [tuple(base), tuple(other)])
    bronze = feeds.bronze(raw, feeds.PURCHASES)
    assert bronze.select("purchase_line_item_id").distinct().count() == 2
    assert feeds.silver(raw, feeds.PURCHASES).count() == 1
    row = feeds.silver(raw, feeds.PURCHASES).first()
    assert str(row.total_discount_amount) == "0.00" and str(row.total_markdown_amount) == "0.00"


def test_campaign_is_not_part_of_impression_identity(spark):
    cols = feeds.IMPRESSIONS.required + feeds.LINEAGE
    row = {c: None for c in cols}
    row.update(req_time="2026-03-01 10:00:00", cookie_token="c", ingested_at=LOAD,
               file_source_name="i.csv")
    a = dict(row, campaignid="A")
    b = dict(row, campaignid="B")
    raw = spark.createDataFrame([tuple(a[c] for c in cols), tuple(b[c] for c in cols)],
                                ", ".join(f"{c} string" for c in cols))
    assert feeds.silver(raw, feeds.IMPRESSIONS).count() == 1


def test_missing_column_stops_typing(spark):
    raw = spark.createDataFrame([("t", LOAD, "f")], "ttd_id_token string, ingested_at string, "
                                                    "file_source_name string")
    try:
        feeds.typed(raw, feeds.TTD_MATCH)
    except ValueError as err:
        assert "proxy_token" in str(err)
    else:
        raise AssertionError("typing should fail")


def test_checks_on_repeats_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [("a", 3)]
    assert quality.check_not_null(df, "v").count() == 2


def test_empty_bronze_gives_null_share(spark):
    empty = feeds.typed(_cookie_rows(spark, [("c", "p", None, "1")]).limit(0), feeds.COOKIE_PROXY)
    counts = quality.layer_row_counts(
        {"cookie_proxy": feeds.rank(empty, feeds.COOKIE_PROXY)},
        {"cookie_proxy": empty.select("cookie_token")}, feeds=("cookie_proxy",))
    row = quality.data_quality_diagnostics(counts).first()
    assert (row.bronze_row_count, row.silver_row_count, row.duplicate_volume_percentage) == (0, 0, None)
    assert counts.where(F.col("source_table") == "cookie_proxy").count() == 1


def test_projected_silver_equals_projection_of_full_silver(spark):
    from tests.conftest import data_folder
    raw = spark.read.parquet(data_folder("odd") + "/impressions.parquet")
    cols = ["impression_id", "request_timestamp", "campaign_id", "cookie_token", "ttd_id_token",
            "device_id_token"]
    full = feeds.silver(raw, feeds.IMPRESSIONS).select(*cols)
    part = feeds.silver(raw, feeds.IMPRESSIONS, cols)
    assert sorted(map(tuple, part.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
