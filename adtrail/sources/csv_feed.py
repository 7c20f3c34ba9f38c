"""Header CSV feeds: all-text reads with missing-value tokens and lineage.

Feeds arrive as header CSV files with double-quote escaping.  Every field is
read as text; fields equal to a missing-value token become NULL whether or not
they were quoted; short records are padded with NULL; all other text is kept
exactly, leading zeros and spaces included.  Two lineage columns are added:
``ingested_at`` (one run instant, as text, identical on every row of a run)
and ``file_source_name`` (the base name of the record's file).  A large file may come as a
folder of parts with the file's name, as Spark writes it; the records then carry that name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.sources.csv_records import csv_records, header_names
from adtrail.sources.tables import TableStore, path_exists

# Texts read as missing values: the default NA list of the pandas CSV reader
# the feeds were first loaded with, so raw tables stay identical.
NULL_TEXTS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
              "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def null_tokens_to_null(c: Column, null_texts: tuple[str, ...] = NULL_TEXTS) -> Column:
    """NULL for a missing-value token, the text itself otherwise."""
    return F.when(~c.isin(*null_texts) | c.isNull(), c)


def csv_options(multi_line: bool = True) -> dict[str, str]:
    """Reader options for the feeds.

    With ``multiLine`` Spark's own reader allows quoted line breaks, but takes each
    file in one task; ``read_feed_csv`` has no such limit.
    """
    return {"header": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE",
            "multiLine": str(multi_line).lower(), "inferSchema": "false"}


def feed_file_name(path: Column) -> Column:
    """The base name of a record's file, or that of the folder if the file is a part of ``<name>.csv/``."""
    return decoded_name(F.regexp_extract(path, r"(?i)([^/]+\.csv(?=/[^/]*$)|[^/]*$)", 1))


def stamp_lineage(df: DataFrame, run_instant: str, file_name: Column) -> DataFrame:
    """Add ``ingested_at`` (the run instant text) and ``file_source_name``."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns],
                     F.lit(run_instant).alias("ingested_at"), file_name.alias("file_source_name"))


def clean_fields(df: DataFrame, columns: list[str],
                 null_texts: tuple[str, ...] = NULL_TEXTS) -> list[Column]:
    """``columns`` with missing-value tokens turned into NULL."""
    return [null_tokens_to_null(F.col(f"`{c}`"), null_texts).alias(c) for c in columns]


def decoded_name(name: Column) -> Column:
    """A file name as Spark gives it, in URL form where a plus sign stands for itself, as it is written."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def text_with_lineage(raw: DataFrame, run_instant: str,
                      null_texts: tuple[str, ...] = NULL_TEXTS) -> DataFrame:
    """A file-source DataFrame of text fields, cleaned and stamped."""
    cols = list(raw.columns)
    return raw.select(*clean_fields(raw, cols, null_texts),
                      F.lit(run_instant).alias("ingested_at"),
                      decoded_name(F.col("_metadata.file_name")).alias("file_source_name"))


def read_feed_csv(spark: SparkSession, path: str, run_instant: str, *,
                  null_texts: tuple[str, ...] = NULL_TEXTS, order_column: str | None = None) -> DataFrame:
    """One feed (a file or a folder of files) as all-text columns plus lineage.

    Large files are read by many tasks, line breaks inside quotes included.  Each
    file's columns come from its own header, so they are bound by name, never by
    position.  Files of one folder may order their columns differently; a column
    that a file lacks is NULL there.  No type is inferred.  ``order_column`` names a
    further column that sorts the rows in file order.
    """
    return feed_rows(csv_records(spark, path), run_instant, null_texts=null_texts, order_column=order_column)


def feed_rows(records: DataFrame, run_instant: str, *, null_texts: tuple[str, ...] = NULL_TEXTS,
              order_column: str | None = None) -> DataFrame:
    """The rows of feed files given as records; see ``read_feed_csv``."""
    headers = records.where("first").select("file", F.col("record").alias("header"))
    # As many rows as there are kinds of headers.
    places = {h: {name: n for n, name in enumerate(header_names(h))}
              for h, in headers.select("header").distinct().orderBy("header").collect()}
    names = list(dict.fromkeys(name for found in places.values() for name in found))
    if not names:
        return records.sparkSession.createDataFrame([], "ingested_at string, file_source_name string")
    rows = records.where(~F.col("first"))
    if len(places) > 1:
        rows = rows.join(headers, "file")
    schema = ", ".join(f"_{n} string" for n in range(max(map(len, places.values()))))
    fields = rows.withColumn("fields", F.from_csv("record", schema, csv_options()))

    def field(name: str) -> Column:
        found: dict[int, list[str]] = {}
        for header, columns in places.items():
            if name in columns:
                found.setdefault(columns[name], []).append(header)
        if len(places) == 1:
            return F.col(f"fields._{next(iter(found))}")
        return F.coalesce(*[F.when(F.col("header").isin(same), F.col(f"fields._{n}")) for n, same in found.items()])
    order = [F.struct("file", "start", "line").alias(order_column)] if order_column else []
    return fields.select(*[null_tokens_to_null(field(n), null_texts).alias(n) for n in names],
                         F.lit(run_instant).alias("ingested_at"), feed_file_name(F.col("file")).alias("file_source_name"), *order)


def ingest_manifest(spark: SparkSession, folder: str, manifest: dict[str, str],
                    store: TableStore, run_instant: str) -> DataFrame:
    """Load each listed file into its raw table, replacing it; skip missing files.

    Returns one row per manifest entry: feed, file_name, status ('loaded' or
    'skipped') and rows_loaded (NULL when skipped).  A skipped feed keeps its
    old raw table.  Rows never pass through the driver: executors read the
    splits and write Parquet; the row count is read back from the written
    table's metadata.
    """
    report = []
    for feed, file_name in manifest.items():
        path = os.path.join(folder, file_name)
        if not path_exists(spark, path):
            report.append((feed, file_name, "skipped", None))
            continue
        df = read_feed_csv(spark, path, run_instant)
        store.replace(df, "raw", feed)
        rows = store.read(spark, "raw", feed).count()
        report.append((feed, file_name, "loaded", rows))
    return spark.createDataFrame(report, "feed string, file_name string, status string, "
                                         "rows_loaded bigint")
