"""Loads without rows, CSV folders with mixed headers, and gold tables kept in the store."""

import os

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.operators import feeds
from adtrail.plans import warehouse
from adtrail.sources.csv_feed import read_feed_csv
from adtrail.sources.tables import TableStore, read_raw_tables
from tests.conftest import data_folder, normalize


def test_full_load_after_an_empty_one_gives_the_full_table(spark, scratch):
    store = TableStore(scratch)
    raw = read_raw_tables(spark, data_folder("sf0.001"), ("impressions",))["impressions"]
    assert warehouse.incremental_impressions_load(spark, raw.limit(0), store) == 0
    assert warehouse.read_bronze_impressions(spark, store).count() == 0
    assert warehouse.incremental_impressions_load(spark, raw, store, skip_known_ids=True) == raw.count()
    got = warehouse.read_bronze_impressions(spark, store)
    assert normalize(got.collect()) == normalize(feeds.bronze(raw, feeds.IMPRESSIONS).collect())


def test_refresh_of_empty_impressions(spark, scratch):
    store = TableStore(scratch)
    for name, df in read_raw_tables(spark, data_folder("sf0.001")).items():
        store.replace(df.limit(0) if name == "impressions" else df, "raw", name)
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, store).collect()}
    assert counts["bronze_impressions"] == counts["attributed_conversions"] == 0 < counts["silver_purchases"]


def test_each_csv_file_is_bound_by_its_own_header(spark, scratch):
    for name, text in {"a b.csv": "X,Y\n1,2\n", "b.csv": "Y,X\n3,4\n", "c.csv": "X,Z\n5,6\n", "d.csv": ""}.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    got = read_feed_csv(spark, scratch, "2026-01-01").select("X", "Y", "Z", "file_source_name").collect()
    assert {tuple(r) for r in got} == {("1", "2", None, "a b.csv"), ("4", "3", None, "b.csv"), ("5", None, "6", "c.csv")}


def test_feeds_with_other_column_names_are_typed(spark):
    raw = read_raw_tables(spark, data_folder("sf0.001"), ("cookie_proxy",))["cookie_proxy"]
    other = raw.withColumnRenamed("cookie_token", "COOKIE_ID")
    assert normalize(feeds.typed(other, feeds.COOKIE_PROXY, {"cookie_id": "cookie_token"}).collect()) == \
        normalize(feeds.typed(raw, feeds.COOKIE_PROXY).collect())


@pytest.mark.parametrize("name", ["attributed_conversions", "campaign_performance_summary", "data_quality_diagnostics"])
def test_gold_tables_are_stored(spark, scratch, name):
    store = TableStore(scratch)
    returned = getattr(jobs, name)(spark, data_folder("sf0.001"), store)
    stored = TableStore(scratch).read(spark, "gold", name)
    assert returned.columns == stored.columns and stored.where(F.lit(True)).count() > 0
    assert normalize(returned.collect()) == normalize(stored.collect())
