"""Tables change in one step, and gold only when its tests pass."""

import pytest
from pyspark.sql import functions as F

import adtrail.jobs as jobs
from adtrail.sources.tables import BucketedTable, TableStore
from tests.conftest import data_folder

GOLD = ("attributed_conversions", "campaign_performance_summary", "data_quality_diagnostics")


def test_a_broken_write_leaves_the_old_table(spark, scratch):
    store = TableStore(scratch)
    broken = spark.range(1000).repartition(8).select(
        F.when(F.col("id") == 777, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store.replace(broken, "gold", "t")
    assert not store.exists(spark, "gold", "t")
    store.replace(spark.range(5), "gold", "t")
    earlier = store.read(spark, "gold", "t")
    with pytest.raises(Exception, match="made to fail"):
        store.replace(broken, "gold", "t")
    assert store.exists(spark, "gold", "t") and store.read(spark, "gold", "t").count() == 5
    # A table may be made from itself, and those who read the old one still can.
    store.replace(store.read(spark, "gold", "t").where("id > 2"), "gold", "t")
    assert (store.read(spark, "gold", "t").count(), earlier.count()) == (2, 5)
    store.append(spark.range(3), "gold", "t")
    assert store.read(spark, "gold", "t").count() == 5


def test_buckets_that_an_update_leaves_alone_are_not_written(spark, scratch):
    table = BucketedTable(f"{scratch}/b", "k", buckets=16)
    assert table.read(spark, "k long, v int").count() == 0
    rows = spark.range(400).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    table.write(rows)
    touched = sorted(r[0] for r in rows.where("k < 2").select(table.bucket()).distinct().collect())
    table.write(table.read(spark, buckets=touched).where("k > 1").withColumn("v", F.lit(2)), touched)
    assert table.read(spark).columns == ["k", "v"]
    assert table.read(spark).count() == 398
    changed = {r[0] for r in table.read(spark).where("v = 2").select(table.bucket()).distinct().collect()}
    assert changed == set(touched) == {b for b, n in table.updates(spark).items() if n == 2}


def test_gold_is_published_only_if_no_error_fails(spark, scratch):
    folder, store = data_folder("odd"), TableStore(scratch)
    plain = {tuple(r)[:4]: r.status for r in jobs.run_data_tests(spark, folder).collect()}
    failing = next(k[:3] for k, status in plain.items() if status == "warn")

    refused = jobs.gate_gold_on_data_tests(spark, folder, store, {failing: "error"}).collect()
    assert {r.gold_published for r in refused} == {False} and len(refused) == 19
    assert not any(store.exists(spark, "gold", name) for name in GOLD)

    published = jobs.gate_gold_on_data_tests(spark, folder, store, {}).collect()
    assert {tuple(r)[:4]: r.status for r in published} == plain
    assert {r.gold_published for r in published} == {True}
    before = {name: store.live_path(spark, "gold", name) for name in GOLD}

    refused = jobs.gate_gold_on_data_tests(spark, folder, store, {failing: "error"}).collect()
    assert [tuple(r)[:3] for r in refused if r.status == "error"] == [failing]
    assert {name: store.live_path(spark, "gold", name) for name in GOLD} == before
    with pytest.raises(ValueError, match="unknown checks"):
        jobs.gate_gold_on_data_tests(spark, folder, store, {("silver_purchases", "nothing", "unique"): "error"})
