"""Logs made from logs: one merged log per site, and a log that is safe to share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.operators.delivery import KEY, distinct_lines
from loglex.session import checkpoint_root

MERGED_COLUMNS = ["log_file", "byte_offset", "site", "position", "logged_at", "line"]


def merge_site_logs(lines: DataFrame, manifest: DataFrame, hosts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each site's lines numbered in order of logged time, and the lines without a time.

    Numbers are counted inside each minute of a site, then moved on by the number of
    earlier lines, which comes from a small table of counts per minute. So no task holds
    a whole site's log. Lines of unlisted files or unknown hosts form the log of site NULL.
    """
    checkpoint_root(lines.sparkSession)
    sites = manifest.join(hosts, "host_id").select("log_file", "site")
    once = distinct_lines(lines.select(*KEY, "line")).join(sites, "log_file", "left")
    once = once.withColumn("logged_at", A.logged_at(F.col("line"))).checkpoint()

    timed = once.filter(F.col("logged_at").isNotNull()).withColumn(
        "_minute", F.date_trunc("minute", "logged_at").cast("timestamp_ntz")
    )
    earlier = Window.partitionBy("site").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    before = timed.groupBy("site", "_minute").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("site").alias("_site"), F.col("_minute").alias("_at"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy("site", "_minute").orderBy("logged_at", *KEY))
    same = F.col("site").eqNullSafe(F.col("_site")) & (F.col("_minute") == F.col("_at"))
    merged = timed.withColumn("_inside", inside).join(before, same)
    merged = merged.withColumn("position", (F.col("_before") + F.col("_inside")).cast("bigint"))
    return merged.select(*MERGED_COLUMNS), once.filter(F.col("logged_at").isNull()).select(*KEY, "line")


def write_site_logs(merged: DataFrame, path: str) -> None:
    """One folder per site, whose files hold its lines in order of position."""
    ordered = merged.repartitionByRange("site", "position").sortWithinPartitions("site", "position")
    ordered.write.partitionBy("site").parquet(path)


def key_pads(spark: SparkSession, key: bytes) -> tuple[Column, Column]:
    """The inner and outer pad of an HMAC key, as columns whose values no plan shows.

    Spark writes plans with all their literals into its event log. So the pads are the
    one row of a table, read through scalar subqueries.
    """
    if not key or len(key) > 64:
        raise ValueError("the key must have 1 to 64 bytes")
    padded = key.ljust(64, b"\0")
    row = tuple(bytearray(b ^ mask for b in padded) for mask in (0x36, 0x5C))
    pads = spark.createDataFrame([row], "inner binary, outer binary")
    return pads.select("inner").scalar(), pads.select("outer").scalar()


def keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 of a text as hexadecimal digits, in built-in functions."""
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymize(lines: DataFrame, key: bytes) -> DataFrame:
    """Replace the first run of non-blank characters of each line, the client, by its
    keyed hash. Everything else stays, also lines without such a run."""
    line = F.col("line")
    lead = F.regexp_extract(line, f"^({A.SPACE_CLASS}*)", 1)
    client = F.regexp_extract(line, f"^{A.SPACE_CLASS}*({A.NOT_SPACE_CLASS}+)", 1)
    rest = F.substring(line, F.length(lead) + F.length(client) + 1, F.length(line))
    name = keyed_hash(client, *key_pads(lines.sparkSession, key))
    return lines.withColumn("line", F.when(client != "", F.concat(lead, name, rest)).otherwise(line))
