"""Ingest jobs: raw log lines into a typed, day-partitioned table, once or batch by batch,
and a running word-count table updated from corpus files batch by batch.

Every write is idempotent, so a job can stop at any point and be run again:

* a batch's rows are written under their own ``batch=<id>`` partition (inside
  ``day=<day>`` for the log table) with dynamic partition overwrite, so writing a
  batch again replaces exactly its own files;
* a batch stores what it holds before its data, and counts as done only once its
  progress record is written after it; a restart redoes an unfinished batch as planned.

All state lives under one root folder, which should be on the shared file system
named by ``spark.checkpoint.dir`` so that it survives losing any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from loglex.functions import access_log as A
from loglex.operators import access_log as L
from loglex.operators import delivery as D
from loglex.operators import text as X
from loglex.plans.log_queries import ACCESS_LOG_SQL as _LOG_SQL
from loglex.session import scratch_path
from loglex.sources import tables
from loglex.sources.fs import path_exists

INGEST_COLUMNS = ["log_file", "byte_offset", "client", "method", "path", "status", "bytes", "day", "received_at"]
QUARANTINE_COLUMNS = ["log_file", "byte_offset", "line", "received_at"]

LOG_TABLE_SCHEMA = StructType([
    StructField("log_file", StringType()), StructField("byte_offset", LongType()),
    StructField("client", StringType()), StructField("method", StringType()),
    StructField("path", StringType()), StructField("status", StringType()),
    StructField("bytes", LongType()), StructField("received_at", TimestampNTZType()),
    StructField("day", DateType()), StructField("batch", StringType()),
])


def split_accepted(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of lines with a client and a request, and the other lines as is.

    A line is accepted when it has a client and at least three double-quote
    pieces; empty, blank, junk and cut-off lines go to the quarantine.
    """
    flagged = L.parse_access_log(lines).withColumn(
        "_accepted", F.coalesce(F.col("client").isNotNull() & (F.size(A.pieces(F.col("line"))) >= 3), F.lit(False))
    )
    accepted = flagged.filter("_accepted").select(*INGEST_COLUMNS)
    quarantine = flagged.filter(~F.col("_accepted")).select(*QUARANTINE_COLUMNS)
    return accepted, quarantine


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return D.dedup_lines(lines).select(*QUARANTINE_COLUMNS)


def ingest_access_log(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Deduplicate, type and write the whole input: the table partitioned by day,
    the quarantine beside it. Writing again replaces both, so a rerun on the same
    input leaves the table unchanged."""
    accepted, quarantine = split_accepted(_distinct_lines(lines))
    accepted.write.mode("overwrite").partitionBy("day").parquet(table_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def read_log_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(LOG_TABLE_SCHEMA).parquet(table_path).select(*INGEST_COLUMNS)


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "access_log_ingest")
    ingest_access_log(tables.access_lines(spark, tables_dir), f"{root}/table", f"{root}/quarantine")
    return read_log_table(spark, f"{root}/table")


# ------------------------------------------------------------ batch by batch


def _write_batch(df: DataFrame, path: str, batch: str, partition_by: list[str]) -> None:
    (
        df.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch")
        .parquet(path)
    )


def _lines_of(lines: DataFrame, files: DataFrame, file_col: str = "log_file") -> DataFrame:
    return lines.join(files, file_col, "left_semi")


PLAN_SCHEMA = "log_file string, byte_offset bigint, batch string"


def _plans(spark: SparkSession, root: str, name: str = "plans") -> DataFrame:
    """What the batches of ``root`` hold: whole files, or single lines of ingested files."""
    if not path_exists(spark, f"{root}/{name}"):
        return spark.createDataFrame([], PLAN_SCHEMA)
    return spark.read.schema(PLAN_SCHEMA).parquet(f"{root}/{name}")


def _batch_ids(plans: DataFrame) -> list[str]:
    """The batch ids in order: one short name per batch, not data."""
    return sorted(r["batch"] for r in plans.select("batch").distinct().collect())


def _plan_batch(spark: SparkSession, root: str, keys: DataFrame, kind: str) -> str:
    """Store what a new batch holds under an id that no other batch has, and return the id."""
    batch = f"{len(_batch_ids(_plans(spark, root))):09d}-{kind}"
    offset = F.col("byte_offset") if kind == "lines" else F.lit(None).cast("bigint")
    _write_batch(keys.select("log_file", offset.alias("byte_offset")), f"{root}/plans", batch, [])
    return batch


def _ingest_batch(spark: SparkSession, root: str, lines: DataFrame, batch: str) -> None:
    plan = _plans(spark, root).filter(F.col("batch") == batch)
    keys = ["log_file", "byte_offset"] if batch.endswith("-lines") else ["log_file"]
    accepted, quarantine = split_accepted(_distinct_lines(lines.join(plan.select(*keys), keys, "left_semi")))
    _write_batch(accepted, f"{root}/table", batch, ["day"])
    _write_batch(quarantine, f"{root}/quarantine", batch, [])
    _write_batch(plan.select("log_file", "byte_offset"), f"{root}/progress", batch, [])


def _late_lines(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Keys of lines whose file was ingested before they arrived."""
    files = _plans(spark, root, "progress").select("log_file").distinct()
    known = [
        spark.read.schema("log_file string, byte_offset bigint").parquet(f"{root}/{name}")
        for name in ("table", "quarantine")
        if path_exists(spark, f"{root}/{name}")
    ]
    late = lines.select("log_file", "byte_offset").join(files, "log_file", "left_semi")
    for stored in known:
        late = late.join(stored, ["log_file", "byte_offset"], "left_anti")
    return late.distinct()


def incremental_ingest(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    root: str,
    batch_minutes: int = 24 * 60,
    max_batches: int | None = None,
) -> int:
    """Ingest the lines of newly landed files, batch by batch, under ``root``.

    Files not yet planned are taken in ``landed_at`` order, one batch per
    ``batch_minutes`` of landing time; files missing from the manifest come in a
    last batch. Lines that reach an already ingested file later are added by
    (log_file, byte_offset) in a batch of their own. Each batch has an id of its own
    and stores what it holds before it writes any data, so a run first finishes the
    batches that a stop left open, whatever its settings. Returns the number of
    batches run; ``max_batches`` stops early, as a stop would.
    """
    run = 0

    def may_go_on() -> bool:
        return max_batches is None or run < max_batches

    finished = set(_batch_ids(_plans(spark, root, "progress")))
    for batch in _batch_ids(_plans(spark, root)):
        if batch not in finished and may_go_on():
            _ingest_batch(spark, root, lines, batch)
            run += 1

    planned = _plans(spark, root).select("log_file").distinct()
    # The key counts landing intervals on the timestamp_ntz clock, so it does not
    # depend on the session time zone.
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    interval = F.floor(F.timestamp_diff("MINUTE", epoch, F.col("landed_at")) / F.lit(batch_minutes))
    pending = manifest.select("log_file", F.coalesce(interval, F.lit(-1)).alias("_key")).join(planned, "log_file", "left_anti")
    # One row per landing interval: a short list, not data.
    for key in sorted(r["_key"] for r in pending.select("_key").distinct().collect()):
        if not may_go_on():
            return run
        files = pending.filter(F.col("_key") == key).select("log_file").distinct()
        _ingest_batch(spark, root, lines, _plan_batch(spark, root, files, "files"))
        run += 1

    planned = _plans(spark, root).select("log_file").distinct()
    unlisted = lines.select("log_file").distinct().join(planned, "log_file", "left_anti")
    for keys, kind in ((unlisted, "files"), (_late_lines(spark, root, lines), "lines")):
        if may_go_on() and not keys.isEmpty():
            _ingest_batch(spark, root, lines, _plan_batch(spark, root, keys, kind))
            run += 1
    return run


def access_log_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental ingest run twice over the same landing: stopped after two batches,
    then resumed to the end. Returns the final table."""
    root = scratch_path(spark, "access_log_incremental_ingest")
    lines = tables.access_lines(spark, tables_dir)
    manifest = tables.log_files(spark, tables_dir)
    incremental_ingest(spark, lines, manifest, root, batch_minutes=4 * 24 * 60, max_batches=2)
    incremental_ingest(spark, lines, manifest, root, batch_minutes=4 * 24 * 60)
    return read_log_table(spark, f"{root}/table")


# ------------------------------------------------------------ running word counts


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Finished versions of the totals: version 0 has a null file, the others their files."""
    progress = f"{root}/merged"
    if not path_exists(spark, progress):
        return []
    rows = spark.read.schema("corpus_file string, version int").parquet(progress).select("version").distinct()
    return sorted(r[0] for r in rows.collect())


def upsert_word_counts(
    spark: SparkSession,
    start_totals: DataFrame,
    corpus: DataFrame,
    root: str,
    batches: int = 4,
    max_batches: int | None = None,
) -> int:
    """Keep ``root/totals`` = start totals + word counts of every merged corpus file.

    The totals are stored as versions (``version=<n>``) keyed by word; version 0 is
    the start table. Each batch takes the not yet merged files of one hash group,
    adds their counts to the latest version (existing words updated, new ones
    inserted) and writes the next version, then records its files. A file already
    recorded is never counted again; a restart continues from the last recorded
    version. Returns the number of batches run.
    """
    totals = f"{root}/totals"
    versions = _versions(spark, root)
    if not versions:
        _write_version(start_totals.select("word", F.col("freq").cast("bigint")), totals, 0)
        _record(spark.range(1).select(F.lit(None).cast("string").alias("corpus_file")), root, 0)
        versions = [0]
    current = max(versions)
    merged = spark.read.schema("corpus_file string, version int").parquet(f"{root}/merged").select("corpus_file").dropna()
    pending = corpus.select("corpus_file").distinct().join(merged, "corpus_file", "left_anti")
    grouped = pending.withColumn("_g", F.pmod(F.xxhash64("corpus_file"), F.lit(batches)))
    run = 0
    for g in range(batches):
        if max_batches is not None and run >= max_batches:
            break
        files = grouped.filter(F.col("_g") == g).select("corpus_file")
        if files.limit(1).count() == 0:
            continue
        batch_lines = _lines_of(corpus, files, "corpus_file")
        counts = X.word_count(batch_lines)
        previous = spark.read.parquet(f"{totals}/version={current}")
        updated = previous.join(counts.withColumnRenamed("freq", "add"), "word", "full_outer").select(
            "word", (F.coalesce("freq", F.lit(0)) + F.coalesce("add", F.lit(0))).cast("bigint").alias("freq")
        )
        _write_version(updated, totals, current + 1)
        _record(files, root, current + 1)
        current += 1
        run += 1
    return run


def _write_version(df: DataFrame, totals: str, version: int) -> None:
    df.repartition("word").write.mode("overwrite").parquet(f"{totals}/version={version}")


def _record(files: DataFrame, root: str, version: int) -> None:
    files.select("corpus_file").write.mode("overwrite").parquet(f"{root}/merged/version={version}")


def current_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/totals/version={max(_versions(spark, root))}")


def corpus_word_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start from merged report totals, merge the corpus in hash batches with a stop
    and restart in between, and return the final totals."""
    from loglex.plans.text_queries import merged_word_reports

    root = scratch_path(spark, "corpus_word_count_upsert")
    start = merged_word_reports(tables.report_lines(spark, tables_dir)).select(
        "word", F.col("total").alias("freq")
    )
    corpus = tables.corpus_lines(spark, tables_dir)
    upsert_word_counts(spark, start, corpus, root, max_batches=1)
    upsert_word_counts(spark, start, corpus, root)
    return current_word_counts(spark, root).select("word", "freq")


# ---------------------------------------------------------------------------------
# Expected results stated in DuckDB SQL over the same tables, used by the tests.


# Accepted distinct lines: a client and at least three quote pieces.
ACCESS_LOG_INGEST_SQL = (
    "WITH access_lines AS (SELECT DISTINCT * FROM access_lines), log AS (" + _LOG_SQL + ") "
    "SELECT log_file, byte_offset, client, method, path, status, bytes, day, received_at FROM log "
    "WHERE client IS NOT NULL AND len(pc) >= 3"
)
ACCESS_LOG_INCREMENTAL_INGEST_SQL = ACCESS_LOG_INGEST_SQL
CORPUS_WORD_COUNT_UPSERT_SQL = r"""
WITH r AS (
  SELECT report_file, regexp_extract(line, '^((?s).*)\t(-?[0-9]{1,19})\r?$', ['k', 'v']) AS g FROM report_lines
  WHERE starts_with(report_file, 'reports/wordcount-') AND regexp_matches(line, '^(?s).*\t-?[0-9]{1,19}\r?$')
), start AS (
  SELECT g.k AS word, TRY_CAST(g.v AS BIGINT) AS freq FROM r WHERE TRY_CAST(g.v AS BIGINT) IS NOT NULL
), corpus AS (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word, 1 AS freq FROM corpus_lines
)
SELECT word, CAST(sum(freq) AS BIGINT) AS freq FROM (SELECT * FROM start UNION ALL SELECT * FROM corpus) GROUP BY word
"""
