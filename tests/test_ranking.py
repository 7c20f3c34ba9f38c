"""Keys with many rows are numbered by several tasks and must match a plain window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtrail.operators.ranking import asc, desc_nulls_first, find_hot_keys, number_within_groups


@pytest.mark.parametrize("hot_share,null_share", [(0.9, 0.05), (0.3, 0.3), (0, 0)])
def test_numbers_match_a_window_however_the_keys_are_spread(spark, all_tasks, hot_share, null_share):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        draw = rnd.random()
        key = "hot" if draw < hot_share else None if draw < hot_share + null_share else f"k{rnd.randint(0, 500)}"
        rows.append((key, rnd.choice([None, rnd.randint(0, 20)]), rnd.randint(0, 5), i))
    df = spark.createDataFrame(rows, "k string, t int, v int, i int").repartition(6)
    order = [desc_nulls_first("t"), asc("v"), asc("i")]
    w = Window.partitionBy("k").orderBy(*[o.expr() for o in order])
    expected = df.withColumn("rn", F.row_number().over(w).cast("long"))
    got = number_within_groups(df, ["k"], order, "rn")
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)
    assert {k for k, in find_hot_keys(df, ["k"])} == ({"hot", None} if hot_share else set())
    if hot_share:
        tasks = got.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks >= 4


def test_empty_table(spark):
    df = spark.createDataFrame([], "k string, t int")
    assert number_within_groups(df, ["k"], [asc("t")], "rn").count() == 0
