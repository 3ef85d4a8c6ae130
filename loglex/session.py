"""Session helpers: a configured SparkSession and a shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "loglex", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE coalesces small shuffle partitions and splits skewed ones at run time; the
    session time zone is pinned to UTC because log instants are UTC wall clocks.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from the session: ``spark.checkpoint.dir``, else the SparkContext's
    checkpoint directory. When neither is set, a folder under the session's
    warehouse location is used, which on a cluster lives on the shared file
    system. The SparkContext's checkpoint directory is pointed at the same root so
    that ``DataFrame.checkpoint`` writes there too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_loglex_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/loglex/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared checkpoint folder and read it back, so that later steps
    read the files instead of computing the table again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
