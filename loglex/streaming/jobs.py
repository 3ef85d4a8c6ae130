"""Structured Streaming jobs over access-log lines and corpus lines.

Sources are folders of parquet files with the table's schema, read as a stream of
micro-batches of bounded size. Progress and aggregation state live in each query's
checkpoint folder, so a stopped job restarts where it left off.

Sinks are exactly-once through idempotent writes keyed by micro-batch id:

* running aggregates run in update mode and write the rows changed by batch
  ``n`` to ``<sink>/batch_id=<n>``; replaying a batch rewrites the same folder.
  The current table keeps, per key, the row of the latest batch (``latest_rows``);
* the top-three table is rewritten per batch from the previous batch's table and
  the clients updated in this batch (counts only grow, so nobody else can enter);
* the ingest appends each batch to ``day=<d>/batch=<n>`` partitions with dynamic
  overwrite, after dropping lines that the table already has.

Event-time state is bounded by watermarks: lines more than the allowed lateness
behind the greatest logged instant seen are no longer counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglex.functions import access_log as A
from loglex.functions import text as T
from loglex.operators.aggregate import top_k
from loglex.operators.sessions import run_columns, sessions_of_runs
from loglex.plans.ingest import INGEST_COLUMNS, QUARANTINE_COLUMNS, split_accepted
from loglex.sources.fs import last_complete_batch, path_exists

#: A micro-batch reads files of about this many bytes; a larger file is a batch of its own.
BATCH_BYTES = 512 << 20
ACCESS_LINES_SCHEMA = "log_file string, byte_offset bigint, line string, received_at timestamp_ntz"
CORPUS_LINES_SCHEMA = "corpus_file string, line_no bigint, lang string, line string"


def read_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of ``folder`` as a stream: ``files_per_batch`` in each micro-batch, or as many as
    hold ``BATCH_BYTES``, so that many small files don't make many batches."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def run_until_caught_up(writer) -> StreamingQuery:
    """Start a query that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current table of a changelog sink: per key, the values of its latest batch."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _run_aggregate(agg: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_sink(sink))
    )
    return run_until_caught_up(writer)


# ------------------------------------------------------------ running counts


def method_counts(lines: DataFrame, methods: Sequence[str] = A.DEFAULT_METHODS) -> DataFrame:
    method = F.get(A.request_tokens(A.pieces(F.col("line"))), 0)
    rows = lines.select(method.alias("method")).filter(F.col("method").isin(list(methods)))
    return rows.groupBy("method").agg(F.count(F.lit(1)).alias("hits"))


def run_method_counts(spark, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    _run_aggregate(method_counts(read_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch)), sink, checkpoint)
    return latest_rows(spark, sink, ["method"], ["hits"])


def word_counts(lines: DataFrame) -> DataFrame:
    words = lines.select(F.explode(T.words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def run_word_counts(spark, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    _run_aggregate(word_counts(read_stream(spark, source, CORPUS_LINES_SCHEMA, files_per_batch)), sink, checkpoint)
    return latest_rows(spark, sink, ["word"], ["freq"])


# ------------------------------------------------------------ event-time windows


EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _stamped(lines: DataFrame) -> DataFrame:
    """Lines with their logged instant, also as an event-time column for watermarks.

    The event time is counted from the epoch, so it does not depend on the session zone.
    """
    stamped = lines.withColumn("logged_at", A.logged_at(F.col("line"))).filter(F.col("logged_at").isNotNull())
    return stamped.withColumn("event_time", F.timestamp_seconds(F.timestamp_diff("SECOND", F.expr(EPOCH), F.col("logged_at"))))


def _utc_minute(event_time) -> Column:
    """A whole minute of event time on the UTC wall clock."""
    return F.timestamp_add("MINUTE", F.floor(F.unix_seconds(event_time) / 60).cast("int"), F.expr(EPOCH))


def hits_per_window(lines: DataFrame, minutes: int = 10, lateness: str = "4 days") -> DataFrame:
    stamped = _stamped(lines).withWatermark("event_time", lateness)
    per_window = stamped.groupBy(F.window("event_time", f"{minutes} minutes")).agg(F.count(F.lit(1)).alias("hits"))
    return per_window.select(
        _utc_minute(F.col("window.start")).alias("window_start"),
        _utc_minute(F.col("window.end")).alias("window_end"),
        "hits",
    )


def run_hits_per_window(spark, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    _run_aggregate(hits_per_window(read_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch)), sink, checkpoint)
    return latest_rows(spark, sink, ["window_start"], ["window_end", "hits"])


def late_arrivals(lines: DataFrame, lateness_minutes: int = 60) -> DataFrame:
    """Per arrival hour: lines with a logged instant and those that arrived more
    than ``lateness_minutes`` after it. Hours are cut on the timestamp_ntz clock. The
    state is one row per arrival hour, so it is kept, and no line comes too late."""
    logged = A.logged_at(F.col("line"))
    late = F.col("received_at") > F.timestamp_add("MINUTE", F.lit(lateness_minutes), logged)
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    hour = F.floor(F.timestamp_diff("MINUTE", epoch, F.col("received_at")) / F.lit(60)).cast("int")
    per_hour = lines.filter(logged.isNotNull()).groupBy(F.timestamp_add("HOUR", hour, epoch).alias("arrival_hour"))
    return per_hour.agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))


def run_late_arrivals(spark, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    _run_aggregate(late_arrivals(read_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch)), sink, checkpoint)
    return latest_rows(spark, sink, ["arrival_hour"], ["lines", "late_lines"])


# ------------------------------------------------------------ error alerts


def errors_per_site_hour(lines: DataFrame, manifest: DataFrame, hosts: DataFrame, lateness: str = "4 days") -> DataFrame:
    """(site, hour, lines, server_errors) over lines with a logged instant and a status."""
    sites = manifest.join(hosts, "host_id").select("log_file", "site")
    status = A.status_of(A.tail_tokens(A.tail(A.pieces(F.col("line")))))
    stamped = _stamped(lines).withWatermark("event_time", lateness).select("log_file", "event_time", status.alias("status"))
    known = stamped.filter(F.col("status").isNotNull()).join(sites, "log_file", "left")
    per_hour = known.groupBy("site", F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status").rlike(r"^5[0-9]{2}\z")).alias("server_errors")
    )
    return per_hour.select("site", _utc_minute(F.col("window.start")).alias("hour"), "lines", "server_errors")


def alerts_sink(path: str, min_lines: int, min_share: float) -> Callable[[DataFrame, int], None]:
    """Write the alerts current after each batch: those of the hours that changed, if they
    still hold, and the earlier ones of all other hours. Replaying a batch gives the same."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, changed = batch.sparkSession, batch.persist()
        alerts = changed.filter(
            (F.col("lines") >= min_lines) & (F.col("server_errors") >= F.lit(min_share) * F.col("lines"))
        )
        previous = last_complete_batch(spark, path, before=batch_id)
        if previous is not None:
            now = changed.select(F.col("site").alias("_site"), F.col("hour").alias("_hour"))
            same = F.col("site").eqNullSafe(F.col("_site")) & (F.col("hour") == F.col("_hour"))
            earlier = spark.read.schema(batch.schema).parquet(previous)
            alerts = alerts.unionByName(earlier.join(now, same, "left_anti"))
        alerts.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        changed.unpersist()

    return write


def run_error_alerts(
    spark, source: str, sink: str, checkpoint: str, manifest: DataFrame, hosts: DataFrame,
    min_lines: int = 20, min_share: float = 0.05, files_per_batch: int | None = None,
) -> DataFrame:
    """Sites and hours with at least ``min_lines`` lines, ``min_share`` of them server errors."""
    counts = errors_per_site_hour(read_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch), manifest, hosts)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(alerts_sink(sink, min_lines, min_share))
    )
    run_until_caught_up(writer)
    return spark.read.schema(counts.schema).parquet(last_complete_batch(spark, sink))


# ------------------------------------------------------------ top three


def client_counts(lines: DataFrame) -> DataFrame:
    client = A.client(F.col("line"))
    return lines.select(client.alias("client")).filter(F.col("client").isNotNull()).groupBy("client").agg(
        F.count(F.lit(1)).alias("hits")
    )


def top_clients_sink(spark: SparkSession, path: str, k: int = 3) -> Callable[[DataFrame, int], None]:
    """Rewrite the top-k table for batch n from batch n-1's table and this batch's
    updated counts. A client outside the previous top k whose count did not change
    cannot enter it, because the counts of the others only grew."""

    def previous(batch_id: int) -> DataFrame | None:
        if batch_id == 0 or not path_exists(spark, path):
            return None
        done = spark.read.parquet(path).filter(F.col("batch_id") < batch_id)
        last = done.agg(F.max("batch_id")).first()[0]
        if last is None:
            return None
        return done.filter(F.col("batch_id") == last).select("client", "hits")

    def write(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.select("client", "hits")
        prev = previous(batch_id)
        if prev is not None:
            candidates = candidates.unionByName(prev)
        best = candidates.groupBy("client").agg(F.max("hits").alias("hits"))
        ranked = top_k(best, [F.col("hits").desc(), F.col("client").asc()], k)
        ranked.select("rank", "client", "hits").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_top_clients(spark, source: str, sink: str, checkpoint: str, k: int = 3, files_per_batch: int | None = None) -> DataFrame:
    agg = client_counts(read_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch))
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(top_clients_sink(spark, sink, k))
    )
    run_until_caught_up(writer)
    table = spark.read.parquet(sink)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.filter(F.col("batch_id") == last).select("rank", "client", "hits")


# ------------------------------------------------------------ ingest


def ingest_sink(table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """Append the lines of a micro-batch that no earlier batch has stored.

    A line is known by (log_file, byte_offset). The stored table itself is the memory
    of what was seen, so a copy is dropped however late it comes, also after a restart;
    the batch's own rows are left out of it, so replaying a batch rewrites the same rows.
    """
    keys = ["log_file", "byte_offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:09d}"
        new = batch.select(*QUARANTINE_COLUMNS).dropDuplicates(keys)
        for path in (table, quarantine):
            if path_exists(spark, path):
                stored = spark.read.schema("log_file string, byte_offset bigint, batch string").parquet(path)
                new = new.join(stored.filter(F.col("batch") < name), keys, "left_anti")
        new = new.persist()
        accepted, rejected = split_accepted(new)
        for df, path, parts in [(accepted, table, ["day"]), (rejected, quarantine, [])]:
            (
                df.withColumn("batch", F.lit(name))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*parts, "batch")
                .parquet(path)
            )
        new.unpersist()

    return write


def run_access_ingest(
    spark, source: str, table: str, quarantine: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Continuous ingest into the day-partitioned table, every line exactly once."""
    from loglex.plans.ingest import read_log_table

    lines = read_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest_sink(table, quarantine))
    run_until_caught_up(writer)
    return read_log_table(spark, table).select(*INGEST_COLUMNS)


# ------------------------------------------------------------ sessions


def session_runs(lines: DataFrame, gap_minutes: int = 30, lateness: str = "4 days") -> DataFrame:
    """Streaming runs per client and time bucket as long as the gap: client, bucket,
    local_start, local_end, n.

    Lines up to ``lateness`` behind the greatest logged instant seen still join
    their bucket; a bucket's state is dropped once the watermark has passed it.
    """
    events = (
        _stamped(lines)
        .select(A.client(F.col("line")).alias("client"), "event_time", "logged_at")
        .filter(F.col("client").isNotNull())
        .withWatermark("event_time", lateness)
    )
    runs = events.groupBy("client", F.window("event_time", f"{gap_minutes} minutes")).agg(*run_columns("logged_at"))
    return runs.select("client", _utc_minute(F.col("window.start")).alias("bucket"), "local_start", "local_end", "n")


def run_client_sessions(
    spark, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Sessions of all lines so far: the current runs of the sink, merged across buckets."""
    _run_aggregate(session_runs(read_stream(spark, source, ACCESS_LINES_SCHEMA, files_per_batch), gap_minutes), sink, checkpoint)
    runs = latest_rows(spark, sink, ["client", "bucket"], ["local_start", "local_end", "n"])
    return sessions_of_runs(runs, "client", gap_minutes)
