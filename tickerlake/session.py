"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.tickerlake.lake.root"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tickerlake") -> SparkSession:
    """A local session for development and tests; clusters bring their own."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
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


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  The
    folder must be on storage every executor can reach; nothing here falls back
    to a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store prefix) before running lake jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Where lake jobs write when the caller names no root.

    ``spark.tickerlake.lake.root`` wins; otherwise a fresh folder under the shared
    checkpoint folder is taken for this run.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark)}/tickerlake-lake-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tickerlake-{name}-{uuid.uuid4().hex[:12]}"


def stream_dir(spark: SparkSession, name: str) -> str:
    """Where a stream keeps its tables and checkpoint.

    Under the configured lake root, so that a stream started again goes on where it
    stopped; without one, a fresh folder.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    return f"{root.rstrip('/')}/streams/{name}" if root else scratch_dir(spark, name)


def reliable_checkpoint(df):
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
