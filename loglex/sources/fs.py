"""File-system checks through Hadoop's FileSystem API (works for any Spark path)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def last_complete_batch(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The folder ``batch_id=<n>`` of ``path`` with the greatest n, under ``before`` if
    given, whose write was completed; None if there is none."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    batches = [int(f.getPath().getParent().getName().split("=")[1]) for f in found]
    batches = [b for b in batches if before is None or b < before]
    return f"{path}/batch_id={max(batches)}" if batches else None


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError, before anything is written, if any path exists."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output path already exists: {', '.join(taken)}")
