"""What a shared cache in front of the sites would have saved."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.operators.access_log import parse_access_log
from loglex.operators.delivery import KEY, distinct_lines

SAVED = "path string, requests bigint, cache_hits bigint, total_bytes bigint, saved_bytes bigint"


def _replayed(batches: Iterator[pa.RecordBatch], lifetime: int) -> Iterator[pa.RecordBatch]:
    """Cache hits of seconds sorted by path and time. Of a path, only its last fetch is remembered."""
    path, fetched = None, 0
    for batch in batches:
        hits, saved = [], []
        columns = [batch.column(name).to_pylist() for name in ("path", "second", "requests", "total_bytes", "first_bytes")]
        for at_path, second, requests, total, first in zip(*columns, strict=True):
            fetches = at_path != path or second > fetched + lifetime
            if fetches:
                path, fetched = at_path, second
            hits.append(requests - fetches)
            saved.append(total - first * fetches)
        kept = [batch.column(name) for name in ("path", "requests", "total_bytes")]
        yield pa.RecordBatch.from_arrays(
            [kept[0], kept[1], pa.array(hits, pa.int64()), kept[2], pa.array(saved, pa.int64())],
            names=["path", "requests", "cache_hits", "total_bytes", "saved_bytes"],
        )


def cache_savings(lines: DataFrame, lifetime_seconds: int = 3600) -> DataFrame:
    """(path, requests, cache_hits, total_bytes, saved_bytes) for successful GET requests.

    A cache that starts empty and serves all clients fetches a path when it is first asked
    for, and again once its copy is older than ``lifetime_seconds``. All other requests are
    hits. Repeated deliveries count once.

    The requests of a path in one second are summed up before they are sorted, so a busy
    path has one row per second and not one per request.
    """
    log = parse_access_log(lines.select(*KEY, "line")).withColumn("at", A.logged_at(F.col("line")))
    asked = distinct_lines(log).where("method = 'GET' AND status = '200' AND path IS NOT NULL AND bytes IS NOT NULL AND at IS NOT NULL")
    second = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("at"))
    seconds = asked.groupBy("path", second.alias("second")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.min_by("bytes", F.struct(*KEY)).cast("bigint").alias("first_bytes"),
    )
    sorted_seconds = seconds.repartition("path").sortWithinPartitions("path", "second")
    replayed = sorted_seconds.mapInArrow(partial(_replayed, lifetime=lifetime_seconds), SAVED)
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("requests", "cache_hits", "total_bytes", "saved_bytes")]
    return replayed.groupBy("path").agg(*sums)
