"""Session helpers: a local session for tests, the shared checkpoint folder, and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(app_name: str = "bankpulse", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, small shuffle count)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark, checkpoint_dir)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession, checkpoint_dir: str | None = None) -> SparkSession:
    """Pin the session zone to UTC, bound the batches sent to Python, and make sure a checkpoint folder is known.

    Batches are bounded by bytes, as ten thousand long texts would fill a worker's memory. A limit that the
    application was started with stays.

    The cluster's own ``spark.checkpoint.dir`` always wins. ``checkpoint_dir`` is used only where
    the session names none; a local-mode session with neither gets a fresh folder under the
    system temporary directory. A cluster session with neither is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    sc = spark.sparkContext
    if not sc.getConf().contains(BATCH_BYTES):
        spark.conf.set(BATCH_BYTES, "8m")
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if checkpoint_dir is None and _is_local(spark):
            checkpoint_dir = tempfile.mkdtemp(prefix="bankpulse-checkpoints-")
        if checkpoint_dir is None:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        current = checkpoint_dir
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the session's shared checkpoint folder for this run's tables."""
    configure(spark)
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    return "/".join([base, "bankpulse", *parts, uuid.uuid4().hex[:12]])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame reading it back.

    Used where a plan would otherwise be evaluated twice with non-deterministic pieces (partition
    ids, sampled range bounds) or where a long lineage must survive lost executors.
    """
    configure(df.sparkSession)
    return df.checkpoint(eager=True)
