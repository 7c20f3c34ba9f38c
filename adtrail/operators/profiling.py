"""Column profiles of whole tables, computed as Spark aggregates.

Each profile is one aggregate pass; per-column results are turned into rows
with ``unpivot``.  Nothing is sampled: every row is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Literal shapes, matched on the untrimmed text.
BIGINT_TEXT = r"\A[+-]?[0-9]+\z"
DOUBLE_TEXT = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# White space stripped around a value before the JSON test: Java's \s plus the
# Unicode separators a Python str.strip() also removes.
_SPACE = r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u001c-\u001f]"
EDGE_SPACE = f"^{_SPACE}+|{_SPACE}+$"
# Spark reads these by default, but they aren't JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def unpivot_columns(wide: DataFrame, columns: list[str], prefixes: list[str],
             value_names: list[str]) -> DataFrame:
    """Turn ``<prefix><i>`` columns of a one-row frame into one row per column."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"{p}{i}").alias(v) for p, v in zip(prefixes, value_names)])
               for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _is_bigint(c: Column) -> Column:
    return c.rlike(BIGINT_TEXT) & c.try_cast("long").isNotNull()


def _is_double(c: Column) -> Column:
    return c.rlike(DOUBLE_TEXT)


def _is_boolean(c: Column) -> Column:
    return F.lower(c).isin("true", "false")


def type_counts(columns: list[str]) -> list[Column]:
    """Aggregates n, b, d and o with a column's number: its non-NULL values, and those of each type."""
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        aggs += [F.count(c).alias(f"n{i}"),
                 F.count(F.when(_is_bigint(c), 1)).alias(f"b{i}"),
                 F.count(F.when(_is_double(c), 1)).alias(f"d{i}"),
                 F.count(F.when(_is_boolean(c), 1)).alias(f"o{i}")]
    return aggs


TYPE_COUNTS = {"n": "n", "b": "bigint", "d": "double", "o": "boolean"}


def inferred_type() -> Column:
    """The type that ``type_counts``, one row per column, lead to."""
    return (F.when(F.col("n") == 0, "string").when(F.col("bigint") == F.col("n"), "bigint")
            .when(F.col("double") == F.col("n"), "double")
            .when(F.col("boolean") == F.col("n"), "boolean").otherwise("string"))


def profile_column_types(df: DataFrame) -> DataFrame:
    """A type per text column: bigint, double, boolean or string (all-NULL: string)."""
    rows = unpivot_columns(df.agg(*type_counts(df.columns)), df.columns, list(TYPE_COUNTS), list(TYPE_COUNTS.values()))
    return rows.select("column_name", inferred_type().alias("inferred_type"))


def profile_column_nulls(df: DataFrame) -> DataFrame:
    """Whether each column holds at least one NULL."""
    wide = df.agg(*[F.max(F.col(c).isNull()).alias(f"h{i}") for i, c in enumerate(df.columns)])
    rows = unpivot_columns(wide, df.columns, ["h"], ["has_nulls"])
    return rows.select("column_name", F.coalesce("has_nulls", F.lit(False)).alias("has_nulls"))


def _order_key(order_by: list[str]) -> Column:
    """A struct that sorts like ``order_by`` ascending with NULL last."""
    fields = []
    for i, c in enumerate(order_by):
        fields += [F.col(c).isNull().alias(f"z{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields)


def first_values(columns: list[str], order_by: list[str]) -> list[Column]:
    """Aggregates f with a column's number: its first non-NULL value under ``order_by``."""
    key = _order_key(order_by)
    return [F.min_by(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), key)).alias(f"f{i}") for i, c in enumerate(columns)]


def first_non_null_values(df: DataFrame, order_by: list[str]) -> DataFrame:
    """One row: each column's first non-NULL value under ``order_by``."""
    return df.agg(*first_values(df.columns, order_by))


def looks_like_json(c: Column) -> Column:
    """Stripped text wrapped in {} or [] that parses as JSON."""
    s = F.regexp_replace(c, EDGE_SPACE, "")
    wrapped = (s.startswith("{") & s.endswith("}")) | (s.startswith("[") & s.endswith("]"))
    # The parser stops at the end of the first value; inside another value, text behind it fails.
    whole = F.from_json(F.concat(F.lit("["), s, F.lit("]")), "array<string>", STRICT_JSON).isNotNull() \
        & F.from_json(F.concat(F.lit('{"v":'), s, F.lit("}")), "map<string,string>", STRICT_JSON).isNotNull()
    return F.coalesce(wrapped & whole, F.lit(False))


def detect_json_columns(df: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """Per column: is its first non-NULL value (in ``order_by``) a JSON object or array?"""
    order = order_by or df.columns
    firsts = first_non_null_values(df, order)
    wide = firsts.select(*[looks_like_json(F.col(f"f{i}")).alias(f"j{i}")
                           for i in range(len(df.columns))])
    return unpivot_columns(wide, df.columns, ["j"], ["is_json"])


def column_profile_stats(df: DataFrame) -> DataFrame:
    """Per column: NULLs, non-NULLs, exact distinct values, text lengths, empty texts.

    The table is unpivoted to (column, value) and reduced to distinct values
    with map-side combining before any count, so one shuffle serves all
    columns and a repeated value costs one row per task.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns])).alias("cell")).select("cell.*")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("non_null_count"),
        F.count("value").cast("long").alias("distinct_count"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("_n"))), F.lit(0))
        .cast("long").alias("empty_count"))
    # Columns of an empty table still get a row.
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("null_count", "non_null_count", "distinct_count")],
        "min_length", "max_length",
        F.coalesce("empty_count", F.lit(0)).cast("long").alias("empty_count"))


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` (ascending, NULL last) when given.

    A deliberate top-n: Spark keeps the n best rows per task and merges them.
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)
