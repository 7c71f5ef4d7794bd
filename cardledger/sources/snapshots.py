"""Published snapshots of a table, switched atomically through a manifest.

A snapshot's rows are stored under ``<root>/data/<run>/_bucket=<b>/``. The
writer chooses the bucket of each row (by default ``pmod(hash(key), buckets)``,
the hash Spark shuffles with, so rows that come out of a shuffle on the key
are already grouped by bucket and each bucket is written by one task).

``<root>/manifest`` is an append-only Parquet table with one row per bucket
and published version: ``version, bucket, buckets, path``. A publish first
writes every data file, then appends the new version's rows to the manifest
as a single file; readers take the highest version. A reader therefore sees
the previous complete snapshot or the new complete one, never a partial one.
A new version may point some buckets at an older run's files, which is how
an incremental update leaves untouched rows exactly as they were. One writer
at a time is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.frames import empty
from cardledger.session import new_run_id

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("path", T.StringType()),
])

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_BUCKETS = 4


@dataclass(frozen=True)
class Published:
    version: int
    buckets: int
    paths: dict[int, str]


def bucket_of(key: str | Column, buckets: int) -> Column:
    """The storage bucket of a key."""
    return F.pmod(F.hash(key), F.lit(buckets)).cast("int")


def latest(spark: SparkSession, root: str) -> Published | None:
    """The highest published version under ``root``, or None if nothing was published."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")
        top = manifest.agg(F.max("version")).first()[0]
    except AnalysisException:
        return None
    if top is None:
        return None
    # One row per bucket of one version: bounded by the bucket count.
    rows = manifest.where(F.col("version") == top).collect()
    return Published(int(top), int(rows[0]["buckets"]),
                     {int(r["bucket"]): r["path"] for r in rows if r["path"] is not None})


def read_published(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the latest published snapshot (empty if there is none)."""
    current = latest(spark, root)
    if current is None or not current.paths:
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(*[current.paths[b] for b in sorted(current.paths)])


def write_buckets(df: DataFrame, root: str, key: str, buckets: int, in_order: bool = False) -> dict[int, str]:
    """Write ``df`` into a new run folder split by bucket; return the bucket paths written.

    Rows that already carry a ``_bucket`` column keep it; otherwise the bucket
    is computed from ``key``. Rows that come ``in_order`` (each task has few
    buckets, and their rows by key) are written as they come.
    """
    data = f"{root}/data/{new_run_id()}"
    if "_bucket" not in df.columns:
        df = df.withColumn("_bucket", bucket_of(key, buckets))
    # The write sorts each task's rows by bucket anyway; sorting by key within
    # the bucket as well gives each row group a narrow key range, so lookups
    # by key skip most row groups.
    spark = df.sparkSession
    if in_order:
        before = spark.conf.get(OPEN_FILES)
        spark.conf.set(OPEN_FILES, OPEN_BUCKETS)  # without open files to choose from, Spark would sort the rows
        try:
            df.write.partitionBy("_bucket").parquet(data)
        finally:
            spark.conf.set(OPEN_FILES, before)
    else:
        df.sortWithinPartitions("_bucket", key).write.partitionBy("_bucket").parquet(data)
    try:
        # One value per bucket written: at most ``buckets`` rows.
        present = spark.read.parquet(data).select("_bucket").distinct().collect()
    except AnalysisException:
        return {}  # nothing was written
    return {int(r["_bucket"]): f"{data}/_bucket={int(r['_bucket'])}" for r in present}


def publish(spark: SparkSession, root: str, buckets: int, paths: dict[int, str]) -> Published:
    """Append a new manifest version pointing at ``paths``: the atomic switch."""
    current = latest(spark, root)
    version = 1 if current is None else current.version + 1
    # An empty snapshot still needs a row, or readers would keep the version before it.
    rows = [(version, b, buckets, p) for b, p in sorted(paths.items())] or [(version, None, buckets, None)]
    (spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root}/manifest"))
    return Published(version, buckets, dict(paths))


def publish_full(df: DataFrame, root: str, key: str, buckets: int, in_order: bool = False) -> Published:
    """Write all of ``df`` as a new snapshot and publish it."""
    return publish(df.sparkSession, root, buckets, write_buckets(df, root, key, buckets, in_order))
