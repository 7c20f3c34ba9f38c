"""Where tables live: raw feeds and the layered warehouse, addressed by path.

A table has the folder ``<root>/<namespace>/<name>``.  Addressing by path (not a
session catalog) lets a new session see tables written by an earlier one, which
incremental loads rely on.  New contents of a table are written beside the old
ones and take their place in a single step, when a small file appears.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.feeds import FEEDS

LAYERS = ("raw", "bronze", "silver", "gold")
# Hashed ids and tokens take half the space that they need with the default codec.
CODEC = "zstd"


def read_raw_tables(spark: SparkSession, folder: str,
                    names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The raw feeds stored as ``<folder>/<name>.parquet``."""
    return {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet"))
            for n in (names or tuple(FEEDS))}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def publish_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Let a small file appear whole; an existing one stays and raises ``FileExistsError``."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, draft = make(path), make(f"{os.path.dirname(path)}/.{uuid.uuid4().hex}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft, False)
    out.write(text.encode())
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"another job has written {path}")


@dataclass(frozen=True)
class TableStore:
    """A warehouse of Parquet tables under ``root``.

    Outside the ``dev`` environment each table goes to its layer's namespace;
    in ``dev`` every model shares ``default_namespace``.  Raw tables always go
    to ``raw``.
    """

    root: str
    env: str = "prod"
    default_namespace: str = "dev"

    def namespace(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        if layer == "raw":
            return "raw"
        return self.default_namespace if self.env == "dev" else layer.strip()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace(layer)}/{name}"

    def _replacements(self, spark: SparkSession, layer: str, name: str) -> int:
        """How often the table was replaced."""
        found = [int(n) for n in list_children(spark, f"{self.path(layer, name)}/_live") if n.isdigit()]
        return max(found, default=0)

    def live_path(self, spark: SparkSession, layer: str, name: str) -> str:
        """The folder with the table's current files."""
        count = self._replacements(spark, layer, name)
        return f"{self.path(layer, name)}/data-{count % 2}" if count else self.path(layer, name)

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        """Whether the table holds complete contents; those of a broken first write don't count."""
        if self._replacements(spark, layer, name):
            return True
        return any(not n.startswith("data-") and n != "_live" for n in list_children(spark, self.path(layer, name)))

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.read.parquet(self.live_path(spark, layer, name))

    def replace(self, df: DataFrame, layer: str, name: str) -> None:
        """Give a table the rows of ``df``, which may be made from the table itself.

        Readers see the old contents until the new ones are complete, also if the job
        dies.  A table has two folders in turn, so jobs that still read the old contents
        can do so until the next replacement.
        """
        count = self._replacements(df.sparkSession, layer, name) + 1
        df.write.mode("overwrite").parquet(f"{self.path(layer, name)}/data-{count % 2}", compression=CODEC)
        publish_file(df.sparkSession, f"{self.path(layer, name)}/_live/{count:010d}")

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: list[str] | None = None) -> None:
        """Add rows to a table without any key check, optionally into partition folders."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.live_path(df.sparkSession, layer, name), compression=CODEC)


@dataclass(frozen=True)
class VersionedTable:
    """A table rewritten as numbered versions: ``<path>/v=<n>``.

    Plain Parquet cannot be overwritten while it is being read, so an upsert
    writes version n+1 from version n.  Writing a version is idempotent (a
    retried step overwrites its own version), and a reader always sees the
    highest complete version (Spark writes ``_SUCCESS`` last).  Old versions
    are kept; retention is left to the operator of the warehouse.
    """

    path: str

    def versions(self, spark: SparkSession) -> list[int]:
        found = []
        for name in list_children(spark, self.path):
            if name.startswith("v=") and path_exists(spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self, spark: SparkSession) -> int | None:
        v = self.versions(spark)
        return v[-1] if v else None

    def version_path(self, n: int) -> str:
        return f"{self.path}/v={n:010d}"

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        n = self.latest_version(spark) if version is None else version
        return None if n is None else spark.read.parquet(self.version_path(n))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))


@dataclass(frozen=True)
class BucketedTable:
    """A table in buckets by the hash of a key, of which an update rewrites only those it touches.

    Every update writes its buckets to a folder of its own and then publishes a list that
    says which folder holds each bucket.  A reader follows the latest list, so it sees all
    of an update or nothing.  Folders of replaced buckets are kept.
    """

    path: str
    key: str
    buckets: int = 256

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _latest(self, spark: SparkSession) -> tuple[int, dict[int, int]]:
        """(number of the latest update, the update that holds each bucket)."""
        numbers = [int(n) for n in list_children(spark, f"{self.path}/_lists") if n.isdigit()]
        if not numbers:
            return 0, {}
        text = spark.read.text(f"{self.path}/_lists/{max(numbers):010d}", wholetext=True).first()
        pairs = [line.split() for line in text[0].splitlines()] if text else []
        return max(numbers), {int(bucket): int(number) for bucket, number in pairs}

    def updates(self, spark: SparkSession) -> dict[int, int]:
        """The update that wrote each bucket last."""
        return self._latest(spark)[1]

    def read(self, spark: SparkSession, schema: str | None = None, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets.  An empty table needs a ``schema``."""
        held = self._latest(spark)[1]
        paths = [f"{self.path}/update-{n:010d}/_bucket={b}" for b, n in held.items() if buckets is None or b in buckets]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.parquet(*paths)

    def write(self, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Replace the given buckets, or all, by ``rows``, which must lie in them."""
        spark = rows.sparkSession
        number, held = self._latest(spark)
        folder = f"{self.path}/update-{number + 1:010d}"
        rows.withColumn("_bucket", self.bucket()).hint("rebalance", "_bucket") \
            .write.mode("overwrite").partitionBy("_bucket").parquet(folder, compression=CODEC)
        kept = {} if buckets is None else {b: n for b, n in held.items() if b not in buckets}
        kept |= {int(n.split("=")[1]): number + 1 for n in list_children(spark, folder) if n.startswith("_bucket=")}
        publish_file(spark, f"{self.path}/_lists/{number + 1:010d}", "\n".join(f"{b} {n}" for b, n in sorted(kept.items())))
