"""Rows are told apart by a map of keys without moving them, and stored layers give what raw feeds give."""

from pyspark.sql import functions as F

from adtrail.operators import feeds, identity
from adtrail.operators.key_map import split_repeated
from adtrail.operators.ranking import asc, number_few_repeats, number_within_groups
from adtrail.plans.model import Model
from adtrail.sources.tables import read_raw_tables
from tests.conftest import data_folder, normalize


def test_only_rows_that_may_have_copies_are_set_apart(spark):
    rows = [(f"k{i}", None, i) for i in range(500)] + [("twice", 1, 1), ("twice", 1, 2), (None, None, 1), (None, None, 2), (None, 7, 3)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    repeated, single = split_repeated(df, ["k", "t"])
    assert normalize(repeated.unionByName(single).collect()) == normalize(rows)
    assert {("twice", 1, 1), ("twice", 1, 2), (None, None, 1), (None, None, 2)} <= {tuple(r) for r in repeated.collect()}
    assert single.count() > 490
    assert normalize(number_few_repeats(df, ["k", "t"], [asc("v")], "n").collect()) == \
        normalize(number_within_groups(df, ["k", "t"], [asc("v")], "n").collect())


def test_attribution_from_stored_silver_equals_that_from_raw(spark):
    raw = read_raw_tables(spark, data_folder("sf0.001"))
    silver = {n: feeds.silver(df, feeds.FEEDS[n]) for n, df in raw.items()}
    stored = Model(raw, silver_tables={**silver, "identity_map": Model(raw).identity_map})
    expected = normalize(Model(raw).credited_lines.collect())
    assert expected and normalize(stored.credited_lines.collect()) == expected
    assert stored.member_exposures.count() == Model(raw).member_exposures.count()


def test_impressions_that_reach_no_buyer_stay_out_of_the_join(spark):
    rows = [(f"{i:032x}", None, f"c{i}", None, None) for i in range(300)]
    seen = spark.createDataFrame(rows, "impression_id string, request_timestamp timestamp_ntz, cookie_token string, "
                                       "ttd_id_token string, device_id_token string") \
        .withColumn(identity.TOKEN_SET, identity.token_set())
    found = seen.select(identity.TOKEN_SET, F.concat(F.lit("m"), "cookie_token").alias("member_token"))
    buyers = spark.createDataFrame([("mc7",), ("mc9",), ("other",)], "member_token string")
    got = identity.exposures_of(buyers, seen, found, ["impression_id", "member_token"])
    assert normalize(got.collect()) == [(f"{7:032x}", "mc7"), (f"{9:032x}", "mc9")]
