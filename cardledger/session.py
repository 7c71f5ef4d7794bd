"""Session helpers: a local session for development and the shared work folder.

Jobs that must write (posted ledgers, published snapshots, stream state) put
their output under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a written table survives the loss
of any executor. Only when the setting is missing and Spark runs in local
mode do we create a private folder, as a development convenience.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings this library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cardledger")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). If
    neither is set, a local-mode session gets a fresh private folder; a cluster
    session without the setting is refused, because a machine-local folder
    would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    root = tempfile.mkdtemp(prefix="cardledger-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """A run identifier that sorts by start time and never repeats."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder under the shared work root for one run of ``job``."""
    return f"{work_root(spark)}/cardledger/{job}/{run_id or new_run_id()}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a ledger folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table.

    Reading back what was written cuts the lineage: later stages depend on
    files in the shared folder, not on recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Stages:
    """Materializes intermediate results of one run as Parquet in the work folder.

    Writing a stage and reading it back runs the stage once and cuts the
    lineage, so later stages start from files in the shared folder instead of
    re-deriving the stage, and a lost executor only costs the stage it ran.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.root = run_folder(spark, f"{job}-stages")
        self.count = 0

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        return write_table(df, f"{self.root}/{self.count:02d}-{name}.parquet")
