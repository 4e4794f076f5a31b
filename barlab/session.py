"""Session helpers: the settings every barlab job relies on.

Jobs never create their own session; they take one.  ``configure`` applies
the settings the library's semantics depend on (UTC session time zone,
adaptive execution) and ``storage_root`` / ``checkpoint_root`` name the
shared folders that stored tables and stream checkpoints live under.
"""

from __future__ import annotations

import gc
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings barlab's results depend on."""
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "barlab", warehouse: str | None = None) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    for key, value in UTC_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse directory is
    registered, so that ``DataFrame.checkpoint`` and stream checkpoints have
    a home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = _warehouse(spark).rstrip("/") + "/_barlab_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def dataset_tag(path: str) -> str:
    """A short stable tag naming the input folder, so stored tables of
    different inputs never collide."""
    norm = os.path.abspath(path) if "://" not in path else path
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]


def storage_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for tables barlab stores for one input folder."""
    return f"{_warehouse(spark).rstrip('/')}/barlab/{dataset_tag(source_dir)}"


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match a path pattern, in any store
    that Spark can read; none if the folder does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(s.getPath().getName() for s in found or [])


def materialize(df):
    """Cut a long lineage: write ``df`` once to the shared checkpoint folder
    (``DataFrame.checkpoint``) so later passes read it back instead of
    recomputing its plan.  Survives executor loss, unlike a local cache."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_path(spark: SparkSession, kind: str) -> str:
    """A new path in the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared checkpoint folder and read
    it back: later passes neither recompute it nor depend on the executors
    that made it.  Takes less room than ``materialize`` and reads only the columns
    that a pass needs, but rows may come back in other partitions."""
    path = shared_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished jobs now.  It does so once
    the driver no longer holds their plans, which it only notices when it collects
    garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
