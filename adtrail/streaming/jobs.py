"""Streaming versions of the loads and reports.

Sources are folders that receive feed files (Parquet or CSV); each job runs
until the input present is consumed (``availableNow``) or continuously, and
can be stopped and restarted from its checkpoint folder at any point.

Exactly-once output comes from ``foreachBatch`` writing to a folder named after
the batch id, replaced as a whole, so a batch replayed after a failure
overwrites its own output.

Rows are never dropped for arriving late: no watermark is set, and state is
bounded by keys (campaign-hours), not by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adtrail.functions import wall_clock_literal

from adtrail.operators import feeds
from adtrail.operators.feeds import IMPRESSIONS, PURCHASES
from adtrail.operators.ranking import keep_first, number_within_groups
from adtrail.plans.incremental import AttributionState, refresh_attribution
from adtrail.session import materialize
from adtrail.sources.csv_feed import csv_options, feed_rows
from adtrail.sources.csv_records import TEXT_OPTIONS, csv_lines, records_of_lines
from adtrail.sources.tables import VersionedTable, list_children

BATCH_COLUMN = "batch_id"


def text_schema(columns: list[str]) -> StructType:
    """All-text schema, as raw feeds are stored."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def parquet_stream(spark: SparkSession, folder: str, schema: StructType,
                   files_per_trigger: int = 1) -> DataFrame:
    """Files of ``folder`` as a stream, oldest first, ``files_per_trigger`` at a time."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _run(writer, available_now: bool = True):
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch (``batch_id=<n>`` folders), without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


# -- bronze impressions, load by load --------------------------------------------

def stream_bronze_impressions(spark: SparkSession, source: str, target: str, checkpoint: str,
                              *, files_per_trigger: int = 1, available_now: bool = True):
    """Type and rank impressions as they arrive and append them to ``target``.

    Ranks are computed within a load (rows sharing ``ingested_at``), so the
    result equals an incremental load of the same loads whatever the batching,
    as long as a load arrives in one batch (one file per load, the default).
    """
    schema = text_schema(list(feeds.required_columns(IMPRESSIONS)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = feeds.typed(batch, IMPRESSIONS)
        ranked = keep_rank_within_load(typed)
        ranked.write.mode("overwrite").parquet(_batch_path(target, batch_id))

    stream = parquet_stream(spark, source, schema, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint), available_now)


def keep_rank_within_load(typed: DataFrame) -> DataFrame:
    """Occurrence rank over the feed key within each load."""
    keys = ["ingested_at"] + list(IMPRESSIONS.group_keys)
    ranked = number_within_groups(typed, keys, IMPRESSIONS.rank_order(typed),
                                  IMPRESSIONS.rank_column)
    return ranked.select(*IMPRESSIONS.bronze_columns)


# -- deduplicated impressions across loads ----------------------------------------------

def stream_impression_dedup(spark: SparkSession, source: str, target: str, checkpoint: str,
                            *, files_per_trigger: int = 1, available_now: bool = True):
    """Keep one impression per (time, tokens) across all loads: the earliest loaded.

    Loads arrive in ascending load time, so a key already stored always wins;
    each batch appends its own winners for keys not stored by earlier batches.
    The lookup of stored keys reads only stored rows in the batch's time range.
    """
    schema = text_schema(list(feeds.required_columns(IMPRESSIONS)))
    keys = list(IMPRESSIONS.group_keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = feeds.typed(batch, IMPRESSIONS)
        winners = keep_first(typed, keys, IMPRESSIONS.rank_order(typed))
        earlier = [n for n in list_children(spark, target)
                   if n.startswith(f"{BATCH_COLUMN}=") and int(n.split("=")[1]) < batch_id]
        if earlier:
            stored = spark.read.parquet(target).where(F.col(BATCH_COLUMN) < batch_id)
            bounds = typed.agg(F.min("request_timestamp"), F.max("request_timestamp")).first()
            near = F.col("request_timestamp").isNull()
            if bounds[0] is not None:
                near = near | F.col("request_timestamp").between(
                    wall_clock_literal(bounds[0]), wall_clock_literal(bounds[1]))
            stored_keys = stored.where(near).select(*[F.col(k).alias(f"_s_{k}") for k in keys])
            cond = None
            for k in keys:
                c = winners[k].eqNullSafe(stored_keys[f"_s_{k}"])
                cond = c if cond is None else cond & c
            winners = winners.join(stored_keys, cond, "left_anti")
        winners.select(*IMPRESSIONS.silver_columns, "ingested_at") \
            .write.mode("overwrite").parquet(_batch_path(target, batch_id))

    stream = parquet_stream(spark, source, schema, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint), available_now)


def read_dedup_impressions(spark: SparkSession, target: str) -> DataFrame:
    """The deduplicated impressions written by ``stream_impression_dedup``."""
    return read_batches(spark, target).select(*IMPRESSIONS.silver_columns)


# -- hourly counts ---------------------------------------------------------------------------

def stream_hourly_exposure_counts(spark: SparkSession, source: str, target: str,
                                  checkpoint: str, *, files_per_trigger: int = 1,
                                  available_now: bool = True):
    """Impressions per campaign and hour of request time, late rows included.

    A native stateful aggregation with no watermark: state holds one row per
    (campaign, hour), so it grows with the calendar, not with the data.
    Every trigger writes the complete result as a new version of ``target``.
    """
    schema = text_schema(list(feeds.required_columns(IMPRESSIONS)))
    typed = feeds.typed(parquet_stream(spark, source, schema, files_per_trigger), IMPRESSIONS)
    tokened = (F.col("cookie_token").isNotNull() | F.col("ttd_id_token").isNotNull()
               | F.col("device_id_token").isNotNull())
    counts = (typed.where(F.col("request_timestamp").isNotNull())
              .groupBy("campaign_id", F.window("request_timestamp", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("impressions"),
                   F.count(F.when(tokened, F.lit(1))).alias("tokened_impressions")))
    table = VersionedTable(target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("campaign_id", F.col("w.start").alias("window_start"),
                                 "impressions", "tokened_impressions"), batch_id)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint), available_now)


# -- attribution kept current ------------------------------------------------------------------

def stream_attributed_conversions(spark: SparkSession, impressions_source: str,
                                  purchases_source: str, idmap: DataFrame, state_root: str,
                                  checkpoint: str, *, files_per_trigger: int = 1,
                                  available_now: bool = True):
    """Keep attribution current as impressions and purchases arrive.

    Both feeds are read as streams and unioned into one tagged stream, so each
    micro-batch folds its impressions and purchases into the stored state in
    one step (``refresh_attribution`` with the batch id as run number; a
    replayed batch recomputes from the previous version).  Credits of earlier
    lines are corrected when a late exposure wins.
    """
    imp_cols = list(feeds.required_columns(IMPRESSIONS))
    pur_cols = list(feeds.required_columns(PURCHASES))
    imps = parquet_stream(spark, impressions_source, text_schema(imp_cols), files_per_trigger)
    purs = parquet_stream(spark, purchases_source, text_schema(pur_cols), files_per_trigger)
    imp_type = text_schema(imp_cols)
    pur_type = text_schema(pur_cols)
    tagged = (imps.select(F.struct(*imp_cols).alias("imp"), F.lit(None).cast(pur_type).alias("pur"))
              .unionByName(purs.select(F.lit(None).cast(imp_type).alias("imp"),
                                       F.struct(*pur_cols).alias("pur"))))
    state = AttributionState(state_root)
    # Every batch looks members up, so the map is built once.
    idmap = materialize(idmap)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_imps = batch.where(F.col("imp").isNotNull()).select("imp.*")
        new_purs = batch.where(F.col("pur").isNotNull()).select("pur.*")
        refresh_attribution(spark, state, new_imps, new_purs, idmap, run=batch_id)

    return _run(tagged.writeStream.foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint), available_now)


# -- bounded-piece CSV ingestion ----------------------------------------------------------------

def ingest_csv_in_pieces(spark: SparkSession, folder: str, target: str, checkpoint: str,
                         run_instant: str, *, files_per_trigger: int = 1,
                         available_now: bool = True):
    """Load a folder of header CSV files into a raw table, a few files per step.

    Progress is the stream checkpoint, so a restart skips loaded files.  Each step
    replaces its own folder of ``target`` (see ``read_batches``), so a repeated one keeps
    every record exactly once.  A large file is read by many tasks.  Columns are bound by
    name: one that a file lacks is NULL there, and one that the first file lacks fails.
    All rows written by one run share ``run_instant``.
    """
    header = spark.read.options(**csv_options(), recursiveFileLookup="true").csv(folder).columns
    names = [*header, *feeds.LINEAGE]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = feed_rows(records_of_lines(batch), run_instant)
        unknown = [c for c in rows.columns if c not in names]
        if unknown:
            raise ValueError(f"columns that the first file of {folder} lacks: {', '.join(unknown)}")
        rows = rows.select(*[F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast("string").alias(c) for c in names])
        feeds.lower_columns(rows).write.mode("overwrite").parquet(_batch_path(target, batch_id))

    lines = csv_lines(spark.readStream.options(**TEXT_OPTIONS, maxFilesPerTrigger=files_per_trigger).text(folder))
    return _run(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)
