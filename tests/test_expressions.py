"""Scalar rules: hashed keys, flags, money, wall-clock times, strict casts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtrail.functions import flag_to_int, money_or_zero, safe_ratio, strict_cast, surrogate_key, \
    wall_clock, wall_clock_literal


def test_surrogate_key_writes_null_marker(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    assert df.select(surrogate_key("x", "y")).first()[0] == "6231b1e7ffe3b9d15edc44e40e6f694c"


def test_flags_only_exact_one(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("true",), (None,), ("0",)], "f string")
    assert [r[0] for r in df.select(flag_to_int("f")).collect()] == [1, 0, 0, 0, 0]


def test_money_or_zero(spark):
    df = spark.createDataFrame([("NaN",), ("",), (None,), ("1.005",), ("-1.005",)], "m string")
    got = [r[0] for r in df.select(money_or_zero("m")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), None, Decimal("1.01"), Decimal("-1.01")]


def test_wall_clock_ignores_zone(spark):
    df = spark.createDataFrame([("2026-05-20 10:00:00+10:00",), ("2026-05-20 10:00:00Z",),
                                ("2026-05-20 10:00:00.000",), ("2026-06-01 05:02:03.456789+00:00",)],
                               "s string")
    got = [r[0] for r in df.select(wall_clock("s")).collect()]
    assert got == [dt.datetime(2026, 5, 20, 10), dt.datetime(2026, 5, 20, 10),
                   dt.datetime(2026, 5, 20, 10), dt.datetime(2026, 6, 1, 5, 2, 3, 456789)]


@pytest.mark.parametrize("text,to", [("1.0", "int"), ("100000000", "decimal(10,2)"),
                                     ("2026-13-01 00:00:00", "timestamp_ntz")])
def test_strict_cast_fails_the_job(spark, text, to):
    df = spark.createDataFrame([(text,)], "s string")
    with pytest.raises(Exception):
        df.select(strict_cast("s", to)).collect()


def test_safe_ratio_rounds_half_away_and_handles_zero(spark):
    df = spark.createDataFrame([(Decimal("15.01"), 2), (Decimal("-15.01"), 2), (Decimal("1"), 0)],
                               "n decimal(20,2), d long")
    got = [r[0] for r in df.select(safe_ratio("n", "d", 2)).collect()]
    assert got == [Decimal("7.51"), Decimal("-7.51"), None]
    df2 = spark.createDataFrame([(1, 3)], "n long, d long")
    assert df2.select(safe_ratio("n", "d", 2, factor=100)).first()[0] == Decimal("33.33")
    assert df2.select(F.lit(1)).count() == 1


def test_wall_clock_literal_is_zone_free(spark):
    value = dt.datetime(2026, 3, 29, 2, 30, 0, 123456)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        got = spark.range(1).select(wall_clock_literal(value).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == value
