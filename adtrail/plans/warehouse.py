"""Warehouse jobs that store tables: full refresh, incremental loads, upserts.

Every stored table is a Parquet folder in a ``TableStore``; writing a layer
and reading it back is also the lineage cut between layers, so a lost
executor only recomputes from the last stored layer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import wall_clock_literal

from adtrail.operators import feeds, identity, quality, reporting
from adtrail.operators.feeds import FEEDS, IMPRESSIONS
from adtrail.operators.ranking import keep_first, number_few_repeats, number_within_groups
from adtrail.plans.model import Model
from adtrail.sources.tables import TableStore, VersionedTable, list_children

BRONZE_IMPRESSIONS = "bronze_impressions"
# Stored bronze impressions are partitioned by the calendar date of the load,
# so the latest load is found from folder names and read from one partition.
LOAD_PARTITION = "load_date"
_DATE_FOLDER = re.compile(rf"^{LOAD_PARTITION}=(\d{{4}}-\d{{2}}-\d{{2}})$")


def read_bronze_impressions(spark: SparkSession, store: TableStore,
                            table: str = BRONZE_IMPRESSIONS) -> DataFrame:
    """Stored bronze impressions without the load-date partition column."""
    return _read_load_partitions(spark, store, table).drop(LOAD_PARTITION)


def _read_load_partitions(spark: SparkSession, store: TableStore, table: str) -> DataFrame:
    """The stored table with its load date; a load without rows leaves a folder without files.

    Parquet cannot tell the columns of such a folder, so they are named here.
    """
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in feeds.required_columns(IMPRESSIONS)))
    columns = feeds.bronze(raw, IMPRESSIONS, skew_safe=False).withColumn(LOAD_PARTITION, F.to_date("ingested_at"))
    return spark.read.schema(columns.schema).parquet(store.path("bronze", table))


# -- incremental impressions -------------------------------------------------

def stored_high_water_mark(spark: SparkSession, store: TableStore,
                           table: str = BRONZE_IMPRESSIONS):
    """Latest ``ingested_at`` already stored, or None for a missing or empty table.

    An empty table counts as a first run, so it loads everything.
    """
    if not store.exists(spark, "bronze", table):
        return None
    path = store.path("bronze", table)
    dates = sorted(m.group(1) for m in
                   (_DATE_FOLDER.match(n) for n in list_children(spark, path)) if m)
    stored = _read_load_partitions(spark, store, table)
    if dates:
        # Only the newest load-date folder can hold the maximum.
        stored = stored.where(F.col(LOAD_PARTITION) == F.lit(dates[-1]).cast("date"))
    return stored.agg(F.max("ingested_at")).first()[0]


def new_impression_rows(spark: SparkSession, raw_impressions: DataFrame, store: TableStore,
                        table: str = BRONZE_IMPRESSIONS) -> DataFrame:
    """Typed raw rows strictly newer than the stored high-water mark."""
    typed = feeds.typed(raw_impressions, IMPRESSIONS)
    mark = stored_high_water_mark(spark, store, table)
    if mark is None:
        return typed
    return typed.where(F.col("ingested_at") > wall_clock_literal(mark))


def rank_impression_batch(typed: DataFrame, *, skew_safe: bool = True,
                          known_rows: int | None = None, whole_feed: bool = False) -> DataFrame:
    """Occurrence ranks computed within this batch only (a reload restarts at 1).

    For a ``whole_feed`` another pass over the rows pays off, as few of them are shuffled then.
    """
    number = number_few_repeats if whole_feed else number_within_groups
    return number(typed, list(IMPRESSIONS.group_keys),
                  IMPRESSIONS.rank_order(typed), IMPRESSIONS.rank_column,
                  skew_safe=skew_safe, known_rows=known_rows
                  ).select(*IMPRESSIONS.bronze_columns)


def _stored_ids_near(spark: SparkSession, store: TableStore, table: str, bounds) -> DataFrame:
    """Stored impression ids that could equal an id of ``batch``.

    The id hashes the raw time text, so equal ids have equal request times:
    only stored rows inside the batch's time range (or with no time) are read,
    which Parquet statistics prune.
    """
    stored = read_bronze_impressions(spark, store, table)
    in_range = F.col("request_timestamp").isNull()
    if bounds[0] is not None:
        in_range = in_range | F.col("request_timestamp").between(
            wall_clock_literal(bounds[0]), wall_clock_literal(bounds[1]))
    return stored.where(in_range).select("impression_id").distinct()


def incremental_impressions_load(spark: SparkSession, raw_impressions: DataFrame,
                                 store: TableStore, *, table: str = BRONZE_IMPRESSIONS,
                                 skip_known_ids: bool = False, skew_safe: bool = True,
                                 whole_feed: bool = False) -> int:
    """Append the raw rows newer than the stored maximum load time; return the count.

    Rows are typed and ranked within this run.  With ``skip_known_ids`` rows
    whose impression_id is already stored are left out, so a reloaded file
    adds nothing.  Rerunning the same load appends nothing.
    """
    batch = new_impression_rows(spark, raw_impressions, store, table)
    # One pass gives the row count (for hot-key detection) and the time range
    # (for pruning the stored ids).
    stats = batch.agg(F.count(F.lit(1)), F.min("request_timestamp"),
                      F.max("request_timestamp")).first()
    ranked = rank_impression_batch(batch, skew_safe=skew_safe, known_rows=stats[0], whole_feed=whole_feed)
    if skip_known_ids and store.exists(spark, "bronze", table):
        ranked = ranked.join(_stored_ids_near(spark, store, table, (stats[1], stats[2])),
                             "impression_id", "left_anti").select(*IMPRESSIONS.bronze_columns)
    seen = Observation("appended")
    counted = ranked.observe(seen, F.count(F.lit(1)).alias("rows"))
    store.append(counted.withColumn(LOAD_PARTITION, F.to_date("ingested_at")), "bronze", table,
                 partition_by=[LOAD_PARTITION])
    return int(seen.get["rows"])


# -- gold ------------------------------------------------------------------------

def publish_gold(model: Model, store: TableStore, bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> None:
    """Rebuild the three gold tables; each takes the place of the old one in one step."""
    store.replace(model.credited_lines, "gold", "attributed_conversions")
    attributed = store.read(model.credited_lines.sparkSession, "gold", "attributed_conversions")
    summary = reporting.campaign_performance_summary(
        attributed, reporting.unattributed_sales(silver["purchases"], attributed))
    store.replace(summary, "gold", "campaign_performance_summary")
    counts = quality.layer_row_counts(bronze, silver)
    store.replace(quality.data_quality_diagnostics(counts), "gold", "data_quality_diagnostics")


def publish_tested_gold(model: Model, store: TableStore, severities: dict[tuple[str, str, str], str]) -> DataFrame:
    """Run the data tests and rebuild gold unless a check of severity 'error' fails.

    Returns a row per check with its severity, status and ``gold_published``.  Without
    publication the stored gold tables stay as they are.
    """
    graded = quality.graded_tests(quality.run_data_tests(model.tested_tables()), severities)
    results = graded.collect()
    published = all(r["status"] != "error" for r in results)
    if published:
        publish_gold(model, store, {n: model.bronze(n) for n in FEEDS}, {n: model.silver(n) for n in FEEDS})
    return graded.sparkSession.createDataFrame(results, graded.schema).withColumn("gold_published", F.lit(published))


# -- full refresh ----------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, store: TableStore, *, skew_safe: bool = True,
                      cell_rows: int | None = None) -> DataFrame:
    """Build and store bronze, silver and gold from the stored raw tables.

    Bronze impressions is appended incrementally (only loads newer than its
    latest ``ingested_at``); the other fifteen tables are replaced.  Returns
    one row per stored table: layer, table_name, row_count.
    """
    raw = {n: store.read(spark, "raw", n) for n in FEEDS}
    for name, spec in FEEDS.items():
        if name == "impressions":
            incremental_impressions_load(spark, raw[name], store, skew_safe=skew_safe, whole_feed=True)
        else:
            store.replace(feeds.bronze(raw[name], spec, skew_safe=skew_safe), "bronze",
                          f"bronze_{name}")
    bronze = {n: read_bronze_impressions(spark, store) if n == "impressions"
              else store.read(spark, "bronze", f"bronze_{n}") for n in FEEDS}
    for name, spec in FEEDS.items():
        store.replace(feeds.silver_from_bronze(bronze[name], spec), "silver", f"silver_{name}")
    silver = {n: store.read(spark, "silver", f"silver_{n}") for n in FEEDS}
    idmap = identity.identity_map(
        identity.token_union(silver["cookie_proxy"], silver["ttd_match"], silver["device_match"]),
        silver["member_proxy"])
    store.replace(idmap, "silver", "identity_map")

    options = {"cell_rows": cell_rows} if cell_rows else {}
    model = Model(raw, silver_tables={**silver,
                                      "identity_map": store.read(spark, "silver", "identity_map")},
                  **options)
    publish_gold(model, store, bronze, silver)

    layout = [("bronze", f"bronze_{n}") for n in FEEDS] + \
             [("silver", f"silver_{n}") for n in FEEDS] + [("silver", "identity_map")] + \
             [("gold", t) for t in ("attributed_conversions", "campaign_performance_summary",
                                    "data_quality_diagnostics")]
    report = [(layer, name, (bronze["impressions"] if name == BRONZE_IMPRESSIONS
                             else store.read(spark, layer, name)).count()) for layer, name in layout]
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


# -- keyed upserts -------------------------------------------------------------------

def upsert_winners(stored: DataFrame | None, load: DataFrame, spec) -> DataFrame:
    """Per key, the winner among the stored row and the load's rows.

    ``stored`` and ``load`` hold typed rows (bronze columns without the rank),
    so the competition uses the feed's full occurrence order, lineage
    included.  Keys the load does not touch keep their stored row untouched.
    """
    keys = list(spec.group_keys)
    candidates = load if stored is None else stored.unionByName(load)
    order = spec.rank_order(candidates)
    return keep_first(candidates, keys, order)


def merge_load(spark: SparkSession, table: VersionedTable, raw_load: DataFrame, spec) -> DataFrame:
    """Merge one raw load into a versioned winners table and return the new version.

    Rerunning a load gives the same winners, so the table content is unchanged.
    """
    load = feeds.typed(raw_load, spec)
    current = table.latest_version(spark)
    stored = table.read(spark, current) if current is not None else None
    winners = upsert_winners(stored, load, spec)
    nxt = 0 if current is None else current + 1
    table.write(winners, nxt)
    return table.read(spark, nxt)


def silver_view(winners: DataFrame, spec) -> DataFrame:
    """The silver columns of a winners table."""
    return winners.select(*spec.silver_columns)
