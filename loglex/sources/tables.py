"""Named parquet tables in one folder, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Session setting: the number of partitions to deal each scanned table into. Unset, a
#: scan keeps its file splits. A parquet row group is read by one task, so it pays to set
#: this for tables of a few large row groups.
SCAN_PARTITIONS = "spark.loglex.scanPartitions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw access-log lines: log_file, byte_offset, line, received_at."""
    return read_table(spark, folder, "access_lines")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of landed log files: log_file, host_id, size_bytes, compression, landed_at."""
    return spark.read.parquet(f"{folder.rstrip('/')}/log_files.parquet")


def hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Host list: host_id, host_name, site, utc_offset_minutes, retired_at."""
    return spark.read.parquet(f"{folder.rstrip('/')}/hosts.parquet")


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of plain-text corpus files: corpus_file, line_no, lang, line."""
    return read_table(spark, folder, "corpus_lines")


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of earlier report files: report_file, line_no, line."""
    return read_table(spark, folder, "report_lines")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shared document corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Shared event table: event_id, ts, user_id, event_type, value, props."""
    return read_table(spark, folder, "events")
