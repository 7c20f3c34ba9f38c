"""Data tests and feed audits.

``check_not_null`` and ``check_unique`` return failing rows like warn-only
data tests; ``run_data_tests`` runs the warehouse's nineteen checks with one
keyed count per tested column, which yields both the NULL count and the
repeated values.  The audits explain how raw text becomes typed values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions import flag_to_int, money_or_zero, safe_ratio, wall_clock
from adtrail.operators.feeds import DEDUPLICATED_FEEDS, FEEDS, lower_columns, required_columns


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (empty text is not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1)
            .select(F.col(column).alias("unique_field"), F.col("count").alias("n_records")))


# (table, column, tests) of the warehouse's warn-only checks: 19 in total.
DATA_TESTS = (
    ("bronze_impressions", "impression_id", ("not_null",)),
    ("bronze_cookie_proxy", "cookie_token", ("not_null", "unique")),
    ("bronze_ttd_match", "ttd_id_token", ("not_null", "unique")),
    ("bronze_device_match", "device_id_token", ("not_null", "unique")),
    ("bronze_member_proxy", "member_proxy_id", ("not_null", "unique")),
    ("bronze_purchases", "purchase_line_item_id", ("not_null", "unique")),
    ("silver_cookie_proxy", "cookie_token", ("not_null", "unique")),
    ("silver_ttd_match", "ttd_id_token", ("not_null", "unique")),
    ("silver_device_match", "device_id_token", ("not_null", "unique")),
    ("silver_purchases", "purchase_line_item_id", ("not_null", "unique")),
)


def run_data_tests(tables: dict[str, DataFrame], tests=DATA_TESTS) -> DataFrame:
    """Failure counts of every check; status 'pass' or 'warn', never an error."""
    results = []
    for table, column, kinds in tests:
        counts = tables[table].groupBy(column).count()
        agg = counts.agg(
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("count"))), F.lit(0))
            .cast("long").alias("not_null"),
            F.count(F.when(F.col(column).isNotNull() & (F.col("count") > 1), F.lit(1)))
            .cast("long").alias("unique"))
        for kind in kinds:
            results.append(agg.select(F.lit(table).alias("table_name"),
                                      F.lit(column).alias("column_name"),
                                      F.lit(kind).alias("test"), F.col(kind).alias("failures")))
    out = reduce(DataFrame.unionByName, results)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("warn"))


def graded_tests(results: DataFrame, severities: dict[tuple[str, str, str], str]) -> DataFrame:
    """Test results with a severity, 'warn' or 'error', by (table, column, test); 'warn' where none is set.

    The status of a failed check is its severity.
    """
    known = {(table, column, test) for table, column, tests in DATA_TESTS for test in tests}
    if wrong := [f"{k}: {v}" for k, v in severities.items() if k not in known or v not in ("warn", "error")]:
        raise ValueError(f"unknown checks or severities: {', '.join(wrong)}")
    strict = [F.struct(*map(F.lit, check)) for check, severity in severities.items() if severity == "error"]
    is_strict = F.struct("table_name", "column_name", "test").isin(*strict) if strict else F.lit(False)
    return results.withColumn("severity", F.when(is_strict, "error").otherwise("warn")).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))) \
        .select("table_name", "column_name", "test", "failures", "severity", "status")


def layer_row_counts(bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                     feeds=DEDUPLICATED_FEEDS) -> DataFrame:
    """Bronze rows, silver rows (counted on silver itself) and rank-flagged duplicates."""
    rows = []
    for name in feeds:
        rank_col = FEEDS[name].rank_column
        b = bronze[name].agg(F.count(F.lit(1)).alias("bronze_row_count"),
                             F.count(F.when(F.col(rank_col) > 1, F.lit(1)))
                             .alias("flagged_duplicate_count"))
        s = silver[name].agg(F.count(F.lit(1)).alias("silver_row_count"))
        rows.append(_stack_counts(name, b, s))
    return reduce(DataFrame.unionByName, rows)


def _stack_counts(name: str, b: DataFrame, s: DataFrame) -> DataFrame:
    # Two one-row aggregates side by side; Spark plans the pair of global
    # aggregates as single-row inputs, so this is no data-sized join.
    both = b.select(F.lit(name).alias("source_table"), "*").join(
        s.select(F.lit(name).alias("source_table"), "*"), "source_table")
    return both.select("source_table", F.col("bronze_row_count").cast("long"),
                       F.col("silver_row_count").cast("long"),
                       F.col("flagged_duplicate_count").cast("long"))


def data_quality_diagnostics(counts: DataFrame) -> DataFrame:
    """Rows removed by deduplication and the duplicate share of bronze, in percent."""
    return counts.select(
        "source_table", "bronze_row_count", "silver_row_count",
        (F.col("bronze_row_count") - F.col("silver_row_count")).alias("total_rows_removed"),
        "flagged_duplicate_count",
        safe_ratio("flagged_duplicate_count", "bronze_row_count", 2, factor=100)
        .alias("duplicate_volume_percentage"))


def high_water_mark(bronze_impressions: DataFrame) -> DataFrame:
    """Latest stored load time (NULL for an empty table) and the number of loads."""
    return bronze_impressions.agg(F.max("ingested_at").alias("high_water_mark"),
                                  F.count_distinct("ingested_at").cast("long").alias("loads"))


def validate_feed_columns(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed, required columns that are missing and unexpected extra columns.

    Works on schemas only; no data is read.
    """
    rows = []
    for feed, df in raw_tables.items():
        present = [c.lower() for c in df.columns]
        required = required_columns(FEEDS[feed])
        rows += [(feed, c, "missing") for c in required if c not in present]
        rows += [(feed, c, "extra") for c in present if c not in required]
    spark = next(iter(raw_tables.values())).sparkSession
    return spark.createDataFrame(rows, "feed string, column_name string, status string")


FLAG_TOKENS = (("has_cookie", "cookie_token"), ("has_ttd_id", "ttd_id_token"),
               ("has_device_id", "device_id_token"))


def flag_value_audit(raw_impressions: DataFrame) -> DataFrame:
    """Each raw flag text, the integer it types to, and how often its token is present."""
    raw = lower_columns(raw_impressions)
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(flag).alias("flag_column"), F.col(flag).alias("raw_value"),
                 F.col(token).isNotNull().alias("token_present"))
        for flag, token in FLAG_TOKENS])).alias("f")).select("f.*")
    return (stacked.groupBy("flag_column", "raw_value")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("token_present"), F.lit(1))).alias("token_present_rows"))
            .select("flag_column", "raw_value", flag_to_int("raw_value").alias("typed_value"),
                    "row_count", "token_present_rows"))


AMOUNT_OUTCOMES = ("null", "nan", "empty", "number")


def purchase_amount_audit(raw_purchases: DataFrame) -> DataFrame:
    """How discount and markdown texts are typed, with counts and typed sums."""
    raw = lower_columns(raw_purchases)
    cols = ("total_discount_amount", "total_markdown_amount")
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("amount_column"), F.col(c).alias("raw")) for c in cols]))
        .alias("a")).select("a.*")
    outcome = (F.when(F.col("raw").isNull(), "null").when(F.col("raw") == "NaN", "nan")
               .when(F.col("raw") == "", "empty").otherwise("number"))
    agg = (stacked.select("amount_column", outcome.alias("outcome"),
                          money_or_zero("raw").alias("typed"))
           .groupBy("amount_column", "outcome")
           .agg(F.count(F.lit(1)).alias("row_count"), F.sum("typed").alias("_sum")))
    spark = raw_purchases.sparkSession
    grid = spark.createDataFrame([(c, o) for c in cols for o in AMOUNT_OUTCOMES],
                                 "amount_column string, outcome string")
    full = grid.join(agg, ["amount_column", "outcome"], "left")
    typed_sum = F.when(F.col("outcome") == "null", F.lit(None)).otherwise(
        F.coalesce(F.col("_sum"), F.lit(0)))
    return full.select("amount_column", "outcome",
                       F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                       typed_sum.cast("decimal(20,2)").alias("typed_sum"))


def purchase_line_key_conflicts(bronze_purchases: DataFrame) -> DataFrame:
    """Lines whose raw line-number texts differ but type alike, giving several ids.

    The id hashes the transaction and the raw line text, so inside one
    (transaction, typed line) group distinct ids and distinct raw texts are
    the same count: no second read of the raw feed is needed.
    """
    per_line = bronze_purchases.groupBy("transaction_token", "line_item_number").agg(
        F.count_distinct("purchase_line_item_id").alias("distinct_ids"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.max(F.when(F.col("purchase_occurrence_rank") == 1, F.col("purchase_line_item_id")))
        .alias("kept_id"))
    return per_line.where(F.col("distinct_ids") > 1).select(
        "transaction_token", "line_item_number", F.col("distinct_ids").cast("long").alias("raw_texts"),
        F.col("distinct_ids").cast("long"), F.col("raw_rows").cast("long"), "kept_id")


def rescanned_purchase_lines(bronze_purchases: DataFrame) -> DataFrame:
    """Lines that arrive more than once: scans, amount changes and the kept copy."""
    amount_key = F.coalesce(F.col("total_sales_amount").cast("string"), F.lit("\u0000NULL"))
    per_line = bronze_purchases.groupBy("transaction_token", "line_item_number").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("item_scan_timestamp").alias("distinct_scans"),
        F.max(F.col("item_scan_timestamp").isNull()).alias("has_null_scan"),
        F.min("item_scan_timestamp").alias("first_scan"),
        F.max("item_scan_timestamp").alias("last_scan"),
        F.count_distinct(amount_key).alias("_amounts"),
        F.max(F.when(F.col("purchase_occurrence_rank") == 1,
                     F.struct(F.col("total_sales_amount").alias("a")))).alias("_kept"))
    return per_line.where(F.col("raw_rows") > 1).select(
        "transaction_token", "line_item_number", F.col("raw_rows").cast("long"),
        F.col("distinct_scans").cast("long"), "has_null_scan", "first_scan", "last_scan",
        (F.col("_amounts") > 1).alias("amount_changed"), F.col("_kept.a").alias("kept_amount"))


# Event-time column of each raw feed, for freshness.
EVENT_TIME = {"impressions": "req_time", "cookie_proxy": "last_seen_req_time",
              "purchases": "item_scan_timestamp"}


def feed_freshness(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw feed: rows, loads, latest load and latest event time."""
    rows = []
    for feed, df in raw_tables.items():
        df = lower_columns(df)
        event = EVENT_TIME.get(feed)
        latest_event = F.max(wall_clock(event)) if event else F.lit(None).cast("timestamp_ntz")
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                           F.count_distinct("ingested_at").alias("loads"),
                           F.max(wall_clock("ingested_at")).alias("latest_load"),
                           latest_event.alias("latest_event"))
                    .select(F.lit(feed).alias("feed"), F.col("row_count").cast("long"),
                            F.col("loads").cast("long"), "latest_load", "latest_event"))
    return reduce(DataFrame.unionByName, rows)


def late_impression_arrivals(typed_impressions: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Per load: rows, rows older than ``lateness_hours`` at load time, time range."""
    late = F.col("request_timestamp") < (
        F.col("ingested_at") - F.make_dt_interval(F.lit(0), F.lit(lateness_hours)))
    return typed_impressions.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.min("request_timestamp").alias("min_request_timestamp"),
        F.max("request_timestamp").alias("max_request_timestamp"))


def impression_reload_copies(typed_impressions: DataFrame) -> DataFrame:
    """Files loaded more than once and how many rows the later loads repeated."""
    per_load = typed_impressions.groupBy("file_source_name", "ingested_at").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_file = per_load.groupBy("file_source_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("ingested_at").alias("first_load"),
        F.max("ingested_at").alias("last_load"),
        F.min_by("_rows", "ingested_at").alias("first_load_rows"),
        F.sum("_rows").alias("_all_rows"))
    return per_file.where(F.col("loads") > 1).select(
        "file_source_name", F.col("loads").cast("long"), "first_load", "last_load",
        F.col("first_load_rows").cast("long"),
        (F.col("_all_rows") - F.col("first_load_rows")).cast("long").alias("repeated_rows"))
