"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  ANSI mode makes a bad cast fail the run, the
# session time zone never affects wall-clock (timestamp_ntz) values but keeps
# date helpers stable, and adaptive execution re-plans shuffles at run time
# (partition coalescing and skewed-join splitting).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "adtrail",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder jobs cut lineage into.

    On a cluster the shared folder must be named in ``spark.checkpoint.dir``.
    A single-machine (``local``) session without one gets a fresh scratch
    folder, since there every task sees the same disk.
    """
    current = checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile
    folder = tempfile.mkdtemp(prefix="adtrail-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def materialize(df):
    """Write ``df`` once to the checkpoint folder and read it back.

    For an intermediate that several branches of one plan consume: Spark
    cannot share it after each branch prunes different columns, so without
    this the whole upstream plan runs once per branch.  The reliable
    checkpoint also cuts the lineage, so a lost executor recomputes from the
    written files, and it keeps the data's partitioning for later joins.
    """
    from pyspark import StorageLevel
    require_checkpoint_dir(df.sparkSession)
    # Cached first, so writing the checkpoint reads the blocks instead of
    # running the plan a second time; the cache is dropped once written.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
