"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app: str = "hazardlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Adaptive execution stays on so that shuffle partitions are coalesced and skewed
    join partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. A local session without that
    setting gets a folder under the warehouse directory; on a cluster, whose executors
    may not share that folder, a missing setting is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, label: str, source: str) -> str:
    """Folder that all runs over the same files under ``source`` share, also in later sessions.

    It lies in the folder that ``spark.checkpoint.dir`` names. Its name holds a checksum of the
    files' paths, sizes and times of change; no record is read for it.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    row = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{row[0]}-{row[1]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to the shared checkpoint folder.

    Used where a large scan has been reduced to a small table that several later
    steps read: the result's lineage starts at the checkpoint files, so a lost
    executor costs a re-read of them instead of a re-run of the scan behind them.
    The frame is cached while the checkpoint is written so it is computed once.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
