"""Per-client ordering: sessions split by inactivity and path-to-path transitions.

A plain window partitioned by client sorts all of a client's lines in one task,
which fails when one client sends a large share of the traffic. Sessions only need
the first and last instant and the count of each (client, time bucket), aggregated
before the shuffle. Transitions need the lines in order: for them the lines
are shuffled once, by (client, time bucket). Inside each bucket a window finds
the local sessions (runs with no gap above the limit) and everything that only
needs neighbours inside the bucket. What crosses a bucket edge is decided on the
small table of local sessions: one row per run, so its size per client is bounded
by the time span covered (at most two runs per gap-length of time plus one per
bucket), not by the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.functions import access_log as A

BUCKET = "_bucket"


def with_time_bucket(df: DataFrame, ts_col: str, bucket_minutes: int) -> DataFrame:
    """Add the index of the ``bucket_minutes``-long interval holding ``ts_col``.

    Rows without an instant are dropped after the window; until then they get a
    negative bucket per input partition, so they never pile up in one task.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    minutes = F.timestamp_diff("MINUTE", epoch, F.col(ts_col))
    bucket = F.floor(minutes / F.lit(bucket_minutes)).cast("bigint")
    return df.withColumn(BUCKET, F.coalesce(bucket, (F.lit(-1) - F.spark_partition_id()).cast("bigint")))


def _after_gap(ts, prev_end, gap_minutes: int):
    return prev_end.isNull() | (ts > F.timestamp_add("MINUTE", F.lit(gap_minutes), prev_end))


def local_runs(
    events: DataFrame, key: str, ts_col: str, gap_minutes: int, tie_cols: Sequence[str] = (), bucket_minutes: int = 60
) -> DataFrame:
    """Add ``local_start``: the first instant of the event's run inside its
    (key, bucket), a run ending at a gap of more than ``gap_minutes``."""
    order = [F.col(ts_col), *[F.col(c) for c in tie_cols]]
    staged = with_time_bucket(events, ts_col, bucket_minutes)
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    ts = F.col(ts_col)
    flagged = staged.withColumn("_start", F.when(_after_gap(ts, F.lag(ts).over(w), gap_minutes), ts))
    # A range frame gives rows tied in order the same value whatever their order.
    running = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("local_start", F.max("_start").over(running)).drop("_start")


def merge_runs(runs: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Add ``session_start`` to a table of runs (key, local_start, local_end, ...):
    consecutive runs of a key at most ``gap_minutes`` apart form one session."""
    w = Window.partitionBy(key).orderBy("local_start")
    start = F.col("local_start")
    flagged = runs.withColumn("_s", F.when(_after_gap(start, F.lag("local_end").over(w), gap_minutes), start))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("session_start", F.max("_s").over(running)).drop("_s")


def client_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with a client, and their logged instant (NULL when the line has none).

    Lines without an instant are dropped by the callers after the bucket window:
    a filter on the instant placed here would be pushed into the scan stage and
    make Spark compute the instant twice per line.
    """
    line = F.col(line_col)
    return lines.select(
        *lines.columns, A.client(line).alias("client"), A.logged_at(line).alias("logged_at")
    ).filter(F.col("client").isNotNull())


def sessions_of_runs(runs: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """(key, session_start, session_end, hits) from runs (key, local_start, local_end, n)."""
    return merge_runs(runs, key, gap_minutes).groupBy(key, "session_start").agg(
        F.max("local_end").alias("session_end"), F.sum("n").cast("bigint").alias("hits")
    )


def run_columns(ts_col: str):
    """The aggregates that make a run of events no further apart than the gap."""
    return F.min(ts_col).alias("local_start"), F.max(ts_col).alias("local_end"), F.count(F.lit(1)).alias("n")


def client_sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(client, session_start, session_end, hits) per inactivity-separated session.

    Events in one time bucket as long as the gap always belong together, so each
    bucket is aggregated to one run before anything is shuffled or sorted.
    """
    events = with_time_bucket(client_events(lines).select("client", "logged_at"), "logged_at", gap_minutes)
    runs = events.groupBy("client", BUCKET).agg(*run_columns("logged_at")).filter(F.col("local_start").isNotNull())
    return sessions_of_runs(runs, "client", gap_minutes)


def path_transitions(lines: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """(from_path, to_path, transitions): consecutive requested paths of a session.

    Sessions come from all lines with a client and instant; lines without a path
    are then dropped, and each remaining line pairs with the previous remaining
    line of its session, ordered by instant, log_file and byte_offset.

    Pairs inside one run are found by the bucket window. A pair across runs links
    the last path of one run to the first path of the next run with a path in the
    same session; those come from the table of runs.
    """
    p = A.pieces(F.col("line"))
    events = client_events(lines).select(
        "client", "logged_at", "log_file", "byte_offset", F.get(A.request_tokens(p), 1).alias("path")
    )
    ties = ["log_file", "byte_offset"]
    order = ["logged_at", *ties]
    runs = local_runs(events, "client", "logged_at", gap_minutes, ties, bucket_minutes).filter(
        F.col("logged_at").isNotNull()
    )

    w = Window.partitionBy("client", BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    path_row = F.when(F.col("path").isNotNull(), F.struct(F.col("local_start").alias("s"), F.col("path").alias("p")))
    with_prev = runs.withColumn("_prev", F.last(path_row, ignorenulls=True).over(w))
    inner = with_prev.filter(F.col("path").isNotNull() & (F.col("_prev.s") == F.col("local_start"))).select(
        F.col("_prev.p").alias("from_path"), F.col("path").alias("to_path")
    )

    ordered_path = F.when(F.col("path").isNotNull(), F.struct(*[F.col(c) for c in order], F.col("path").alias("p")))
    run_table = runs.groupBy("client", BUCKET, "local_start").agg(
        F.max("logged_at").alias("local_end"),
        F.min(ordered_path)["p"].alias("first_path"),
        F.max(ordered_path)["p"].alias("last_path"),
    )
    sessions = merge_runs(run_table, "client", gap_minutes).filter(F.col("first_path").isNotNull())
    ws = Window.partitionBy("client", "session_start").orderBy("local_start")
    across = sessions.withColumn("from_path", F.lag("last_path").over(ws)).filter(F.col("from_path").isNotNull())
    across = across.select("from_path", F.col("first_path").alias("to_path"))

    return inner.unionByName(across).groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("transitions"))
