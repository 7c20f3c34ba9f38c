"""Profiles on small tables made up for the test."""

from pyspark.sql import functions as F
from adtrail.operators import profiling


def test_json_detection_uses_first_non_null_value_in_order(spark):
    df = spark.createDataFrame(
        [(1, None, "{a}", "42", None, None),
         (2, " [1] ", "[2]", "{}", None, "\t{\"k\": 1}\n"),
         (3, "x", None, None, None, "nope")],
        "o int, a string, b string, c string, d string, e string")
    got = {r.column_name: r.is_json for r in profiling.detect_json_columns(df, ["o"]).collect()}
    assert got == {"o": False, "a": True, "b": False, "c": False, "d": False, "e": True}


def test_type_inference_without_trimming(spark):
    df = spark.createDataFrame(
        [("1", "1.5", "TRUE", " 1", None, "9223372036854775808"),
         ("-2", "2e3", "false", "2", None, "1")],
        "i string, f string, b string, s string, n string, big string")
    got = {r.column_name: r.inferred_type for r in profiling.profile_column_types(df).collect()}
    assert got == {"i": "bigint", "f": "double", "b": "boolean", "s": "string", "n": "string",
                   "big": "double"}


def test_column_stats_count_lengths_in_code_points(spark):
    df = spark.createDataFrame([("é",), ("",), (None,), ("ab",), ("ab",)], "v string")
    r = profiling.column_profile_stats(df).first()
    assert (r.null_count, r.non_null_count, r.distinct_count, r.min_length, r.max_length,
            r.empty_count) == (1, 4, 3, 0, 2, 1)


def test_preview_returns_the_first_rows_in_order(spark):
    import adtrail.jobs as jobs
    from tests.conftest import data_folder, duckdb_over
    folder = data_folder("odd")
    order = jobs.PREVIEW_ORDER
    got = [tuple(r[c] for c in order) for r in jobs.preview_feed_rows(spark, folder).collect()]
    sql = ("select " + ", ".join(order) + " from impressions order by "
           + ", ".join(f"{c} asc nulls last" for c in order) + " limit 5")
    assert got == duckdb_over(folder).sql(sql).fetchall()


def test_types_and_json_need_the_whole_text(spark):
    from adtrail.operators.profiling import BIGINT_TEXT, DOUBLE_TEXT, looks_like_json
    texts = ["1", "1\n", ".5", "0.5", "[1] [2]", '{"a":1} x}', '{"a": [1]}', "[1]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.col("t").rlike(BIGINT_TEXT), F.col("t").rlike(DOUBLE_TEXT), looks_like_json(F.col("t"))).collect()
    assert {r[0] for r in rows if r[1]} == {"1"}
    assert {r[0] for r in rows if r[2]} == {"1", "0.5"}
    assert {r[0] for r in rows if r[3]} == {'{"a": [1]}', "[1]"}


def test_long_chain_is_one_component(spark):
    from adtrail.operators.components import connected_components
    links = spark.range(400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.component_key for r in connected_components(links).collect()} == {0}


def test_json_may_repeat_a_key_but_must_be_strict(spark):
    from adtrail.operators.profiling import looks_like_json
    texts = {'{"a":1,"a":2}': True, '[{"b":{"c":1,"c":1}}]': True, " [] ": True, "{}": True, '[1,"x",null]': True,
             "{'a':1}": False, '{"a":NaN}': False, '{"a":1}}': False, "[1],[2]": False, '{"a":01}': False, '{"a":1},{"b":2}': False,
             '{"a"}': False, "[1,]": False, '["a\nb"]': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", looks_like_json(df["t"])).collect()} == texts
