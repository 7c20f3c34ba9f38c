"""Discovery: profile every feed file named in a manifest.

For each present file: the inferred type, whether it holds NULLs, and whether
its first non-NULL value (in file order) is JSON, per column.  Missing files
are reported and skipped.  Every profile is a Spark aggregate over the whole
file.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import profiling
from adtrail.sources.csv_feed import read_feed_csv
from adtrail.sources.tables import path_exists

FILE_ORDER = "_file_order"


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """A feed file as cleaned text columns plus a column that sorts them in file order."""
    return read_feed_csv(spark, path, "", order_column=FILE_ORDER).drop("ingested_at", "file_source_name")


def profile_feed(df: DataFrame, order_column: str) -> DataFrame:
    """Type, NULL and JSON profile of every column except ``order_column``, from one pass over the rows."""
    cols = [c for c in df.columns if c != order_column]
    found = df.agg(F.count(F.lit(1)).alias("rows"), *profiling.type_counts(cols), *profiling.first_values(cols, [order_column]))
    json = [profiling.looks_like_json(F.col(f"f{i}")).alias(f"j{i}") for i in range(len(cols))]
    nulls = [(F.col(f"n{i}") < F.col("rows")).alias(f"h{i}") for i in range(len(cols))]
    rows = profiling.unpivot_columns(found.select("*", *json, *nulls), cols, [*profiling.TYPE_COUNTS, "h", "j"],
                                     [*profiling.TYPE_COUNTS.values(), "has_nulls", "is_json"])
    return rows.select("column_name", profiling.inferred_type().alias("inferred_type"), "has_nulls", "is_json")


def discover_feed_schemas(spark: SparkSession, folder: str, manifest: dict[str, str]):
    """(profile, report): per-column profiles of present files, and what was skipped."""
    profiles, report = [], []
    for feed, file_name in manifest.items():
        path = os.path.join(folder, file_name)
        if not path_exists(spark, path):
            report.append((feed, file_name, "skipped"))
            continue
        report.append((feed, file_name, "profiled"))
        prof = profile_feed(read_feed_text(spark, path), FILE_ORDER)
        profiles.append(prof.select(F.lit(feed).alias("feed"), "column_name", "inferred_type",
                                    "has_nulls", "is_json"))
    schema = "feed string, column_name string, inferred_type string, has_nulls boolean, " \
             "is_json boolean"
    profile = reduce(DataFrame.unionByName, profiles) if profiles else \
        spark.createDataFrame([], schema)
    return profile, spark.createDataFrame(report, "feed string, file_name string, status string")
