"""Which bytes of each log file have been delivered, kept as a small table of ranges.

Lines of a file follow one another, so the lines delivered so far merge into few ranges.
The stored table of ranges is enough to tell whether a line is new, and it is updated from
newly delivered lines alone. Lines are merged in stretches of ``STRETCH`` bytes first, so
that no task holds all lines of a busy file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglex.session import scratch_path

#: Ranges are merged, and looked up, in stretches of this many bytes of a file.
STRETCH = 64 << 20
RANGES = "log_file string, on_time boolean, range_start bigint, range_end bigint"


def merged(ranges: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ranges (log_file, on_time, range_start, range_end) that overlap or touch, as one each.

    Only ranges equal in ``keys`` are merged.
    """
    w = Window.partitionBy("log_file", "on_time", *keys).orderBy("range_start", "range_end")
    reached = F.max("range_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(reached.isNull() | (F.col("range_start") > reached), F.col("range_start"))
    first = F.max("_fresh").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        ranges.withColumn("_fresh", fresh)
        .withColumn("_first", first)
        .groupBy("log_file", "on_time", *keys, "_first")
        .agg(F.max("range_end").alias("range_end"))
        .select("log_file", "on_time", F.col("_first").alias("range_start"), "range_end")
    )


def delivered_ranges(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The byte ranges that ``lines`` fill: log_file, on_time, range_start, range_end.

    A line fills its UTF-8 bytes and a line end. It is on time if it was received no later
    than its file landed, or if the file isn't listed in ``manifest``. On-time and late
    ranges may overlap where a line came more than once.
    """
    landed = manifest.select("log_file", "landed_at")
    spans = lines.select(
        "log_file", "received_at", F.col("byte_offset").alias("range_start"), (F.col("byte_offset") + F.octet_length("line") + 1).alias("range_end")
    )
    on_time = F.col("landed_at").isNull() | (F.col("received_at") <= F.col("landed_at"))
    timed = spans.join(landed, "log_file", "left").withColumn("on_time", on_time)
    return merged(merged(timed, [F.floor(F.col("range_start") / STRETCH)]), [])


def _versions(spark: SparkSession, store: str) -> dict[int, bool]:
    """The numbered versions in ``store``, and whether each was written to its end."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    fs = path_of(store).getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [x.getPath() for x in fs.listStatus(path_of(store))] if fs.exists(path_of(store)) else []
    return {int(x.getName()): fs.exists(path_of(x, "_SUCCESS")) for x in folders}


def stored_ranges(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete ranges in the folder ``store``; none if it has no version yet."""
    complete = [version for version, done in _versions(spark, store).items() if done]
    if not complete:
        return spark.createDataFrame([], RANGES)
    return spark.read.schema(RANGES).parquet(f"{store}/{max(complete):08d}")


def add_delivery(spark: SparkSession, store: str, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add newly delivered ``lines`` to the stored ranges, and return these.

    Each delivery writes a new version of the small table beside the earlier ones, so a stop
    midway leaves the last version in force. Adding a delivery twice changes nothing.
    """
    ranges = stored_ranges(spark, store).unionByName(delivered_ranges(lines, manifest))
    following = max(_versions(spark, store), default=-1) + 1
    merged(ranges, []).write.parquet(f"{store}/{following:08d}")
    return stored_ranges(spark, store)


def undelivered_lines(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``lines`` that start outside all delivered ``ranges``."""
    stretches = F.sequence(F.floor(F.col("range_start") / STRETCH), F.floor((F.col("range_end") - 1) / STRETCH))
    known = ranges.select(F.col("log_file").alias("_file"), "range_start", "range_end", F.explode(stretches).alias("_stretch"))
    at = F.col("byte_offset")
    inside = (F.col("log_file") == F.col("_file")) & (F.floor(at / STRETCH) == F.col("_stretch"))
    return lines.join(known, inside & (at >= F.col("range_start")) & (at < F.col("range_end")), "left_anti")


def delivery_states(ranges: DataFrame, manifest: DataFrame) -> DataFrame:
    """(log_file, range_start, range_end, state): each file from byte 0 to its end, cut where
    the state changes between on_time, late and missing.

    A file ends where its furthest line does, or at its listed size if that is greater.
    Bytes delivered both on time and late are on_time.
    """
    listed = manifest.select("log_file", F.col("size_bytes").alias("range_end"))
    whole = listed.union(ranges.select("log_file", "range_end")).groupBy("log_file").agg(F.max("range_end").alias("range_end"))
    spans = ranges.select("log_file", "range_start", "range_end", F.when(F.col("on_time"), 2).otherwise(1).alias("rank"))
    spans = spans.unionByName(whole.where("range_end > 0").select("log_file", F.lit(0).cast("bigint").alias("range_start"), "range_end", F.lit(0).alias("rank")))
    edge = F.explode(F.array(F.struct(F.col("range_start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("range_end").alias("at"), F.lit(-1).alias("step"))))
    edges = spans.select("log_file", "rank", edge.alias("edge"))
    steps = edges.groupBy("log_file", F.col("edge.at").alias("at")).agg(
        *(F.sum(F.when(F.col("rank") == k, F.col("edge.step")).otherwise(0)).alias(name) for k, name in enumerate(("file", "late", "on_time")))
    )
    w = Window.partitionBy("log_file").orderBy("at")
    state = F.when(F.sum("on_time").over(w) > 0, "on_time").when(F.sum("late").over(w) > 0, "late").when(F.sum("file").over(w) > 0, "missing")
    cut = steps.select("log_file", "at", state.alias("state"))
    changes = cut.withColumn("_before", F.lag("state").over(w)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return changes.select("log_file", F.col("at").alias("range_start"), F.lead("at").over(w).alias("range_end"), "state").where("state IS NOT NULL")


def log_delivery_ranges(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The delivery states of all files, through a newly stored table of ranges."""
    spark = lines.sparkSession
    return delivery_states(add_delivery(spark, scratch_path(spark, "delivery-ranges"), lines, manifest), manifest)
