"""The access-log and corpus report jobs: raw text lines in, a tab-separated report out.

Each ``*_job`` function is a batch entry point: it reads every text file under an
input path as lines, computes one report and writes it as ``key<TAB>value`` lines
to an output path, refusing an output path that already exists. The functions
without the suffix run the same computation over the ``access_lines`` (or
``corpus_lines``) table, write the report to a fresh folder under the checkpoint
root and return the report read back as typed rows.

Report keys of the top-client reports carry a label, as in the original job
outputs: four blanks after the client for the single top client, three blanks and
``Bytes:`` for the top-three reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.functions.text import check_n
from loglex.operators import access_log as L
from loglex.operators import text as X
from loglex.operators.aggregate import top_k
from loglex.plans.log_queries import ACCESS_LOG_SQL as _LOG_SQL
from loglex.session import scratch_path
from loglex.sources import tables
from loglex.sources.fs import refuse_existing
from loglex.sources.lines import read_lines
from loglex.sources.reports import read_report, write_report

TOP_CLIENT_LABEL = "    "
TOP_THREE_LABEL = "   Bytes:"


@dataclass(frozen=True)
class Report:
    """How one report is computed from a parsed log and rendered as lines."""

    name: str
    key: str
    value: str
    compute: Callable[[DataFrame], DataFrame]
    key_suffix: str = ""
    key_type: str = "string"
    sort_by_key: bool = False
    params: dict = field(default_factory=dict)


def directory_hits_spec(prefix: str = "/images/smilies/") -> Report:
    return Report("directory_hits_report", "directory", "hits", lambda log: L.directory_hits(log, prefix))


def client_hits_spec(client: str = "203.0.113.7") -> Report:
    return Report("client_hits_report", "client", "hits", lambda log: L.client_hits(log, client))


def method_counts_spec(methods=A.DEFAULT_METHODS) -> Report:
    return Report(
        "method_counts_report", "method", "hits", lambda log: L.method_counts(log, methods), sort_by_key=True
    )


def top_path_spec() -> Report:
    return Report("top_path_report", "path", "hits", L.top_path)


def top_client_spec() -> Report:
    return Report("top_client_report", "client", "hits", L.top_client, key_suffix=TOP_CLIENT_LABEL)


def method_hits_spec(method: str = "POST") -> Report:
    return Report("method_hits_report", "method", "hits", lambda log: L.method_hits(log, method))


def status_hits_spec(status: str = "404") -> Report:
    return Report("status_hits_report", "status", "hits", lambda log: L.status_hits(log, status))


def date_status_sum_spec(date_text: str = "19/Dec/2020") -> Report:
    return Report("date_status_sum_report", "date_text", "total", lambda log: L.date_status_sum(log, date_text))


def day_bytes_spec(day: str = "2020-12-19") -> Report:
    return Report("day_bytes_report", "day", "total_bytes", lambda log: L.day_bytes(log, day), key_type="date")


def top_clients_by_hits_spec(k: int = 3) -> Report:
    return Report(
        "top_clients_by_hits_report", "client", "hits", lambda log: L.top_clients_collapsed(log, k),
        key_suffix=TOP_THREE_LABEL,
    )


def top_clients_by_bytes_spec(k: int = 3) -> Report:
    return Report(
        "top_clients_by_bytes_report", "client", "total_bytes", lambda log: L.top_clients_by_bytes(log, k),
        key_suffix=TOP_THREE_LABEL,
    )


def _run_job(spark: SparkSession, spec: Report, input_path: str, output_path: str) -> None:
    refuse_existing(spark, output_path)
    log = L.parse_access_log(read_lines(spark, input_path))
    write_report(spec.compute(log), output_path, spec.key, spec.value, spec.key_suffix, spec.sort_by_key)


def _run_on_table(spark: SparkSession, spec: Report, tables_dir: str) -> DataFrame:
    log = L.parse_access_log(tables.access_lines(spark, tables_dir))
    folder = scratch_path(spark, spec.name)
    write_report(spec.compute(log), folder, spec.key, spec.value, spec.key_suffix, spec.sort_by_key)
    back = read_report(spark, folder, spec.key_suffix, spec.key_type)
    return back.select(F.col("key").alias(spec.key), F.col("value").alias(spec.value))


# ------------------------------------------------------------ batch entry points


def directory_hits_job(spark, input_path, output_path, prefix="/images/smilies/"):
    _run_job(spark, directory_hits_spec(prefix), input_path, output_path)


def client_hits_job(spark, input_path, output_path, client="203.0.113.7"):
    _run_job(spark, client_hits_spec(client), input_path, output_path)


def method_counts_job(spark, input_path, output_path, methods=A.DEFAULT_METHODS):
    _run_job(spark, method_counts_spec(methods), input_path, output_path)


def top_path_job(spark, input_path, output_path):
    _run_job(spark, top_path_spec(), input_path, output_path)


def top_client_job(spark, input_path, output_path):
    _run_job(spark, top_client_spec(), input_path, output_path)


def method_hits_job(spark, input_path, output_path, method="POST"):
    _run_job(spark, method_hits_spec(method), input_path, output_path)


def status_hits_job(spark, input_path, output_path, status="404"):
    _run_job(spark, status_hits_spec(status), input_path, output_path)


def date_status_sum_job(spark, input_path, output_path, date_text="19/Dec/2020"):
    _run_job(spark, date_status_sum_spec(date_text), input_path, output_path)


def day_bytes_job(spark, input_path, output_path, day="2020-12-19"):
    _run_job(spark, day_bytes_spec(day), input_path, output_path)


def top_clients_by_hits_job(spark, input_path, output_path, k=3):
    _run_job(spark, top_clients_by_hits_spec(k), input_path, output_path)


def top_clients_by_bytes_job(spark, input_path, output_path, k=3):
    _run_job(spark, top_clients_by_bytes_spec(k), input_path, output_path)


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Word frequency of all lines under ``input_path``, in key byte order."""
    refuse_existing(spark, output_path)
    counts = X.word_count(read_lines(spark, input_path))
    write_report(counts, output_path, "word", "freq", sort_by_key=True)


def ngram_frequency_job(spark: SparkSession, input_path: str, output_path: str, n: int = 2) -> None:
    """Character n-gram frequency inside cleaned words, in key byte order.

    ``n`` is checked before anything is read or written.
    """
    check_n(n)
    refuse_existing(spark, output_path)
    counts = X.ngram_frequency(read_lines(spark, input_path), n)
    write_report(counts, output_path, "ngram", "freq", sort_by_key=True)


# ------------------------------------------------------------ the same reports over tables


def directory_hits_report(spark, tables_dir, prefix="/images/smilies/"):
    return _run_on_table(spark, directory_hits_spec(prefix), tables_dir)


def client_hits_report(spark, tables_dir, client="203.0.113.7"):
    return _run_on_table(spark, client_hits_spec(client), tables_dir)


def method_counts_report(spark, tables_dir, methods=A.DEFAULT_METHODS):
    return _run_on_table(spark, method_counts_spec(methods), tables_dir)


def top_path_report(spark, tables_dir):
    return _run_on_table(spark, top_path_spec(), tables_dir)


def top_client_report(spark, tables_dir):
    return _run_on_table(spark, top_client_spec(), tables_dir)


def method_hits_report(spark, tables_dir, method="POST"):
    return _run_on_table(spark, method_hits_spec(method), tables_dir)


def status_hits_report(spark, tables_dir, status="404"):
    return _run_on_table(spark, status_hits_spec(status), tables_dir)


def date_status_sum_report(spark, tables_dir, date_text="19/Dec/2020"):
    return _run_on_table(spark, date_status_sum_spec(date_text), tables_dir)


def day_bytes_report(spark, tables_dir, day="2020-12-19"):
    return _run_on_table(spark, day_bytes_spec(day), tables_dir)


def top_clients_by_hits_report(spark, tables_dir, k=3):
    return _run_on_table(spark, top_clients_by_hits_spec(k), tables_dir)


def top_clients_by_bytes_report(spark, tables_dir, k=3):
    return _run_on_table(spark, top_clients_by_bytes_spec(k), tables_dir)


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of ``corpus_lines`` written as a key-ordered report and read back."""
    folder = scratch_path(spark, "word_count_report")
    write_report(X.word_count(tables.corpus_lines(spark, tables_dir)), folder, "word", "freq", sort_by_key=True)
    return read_report(spark, folder).select(F.col("key").alias("word"), F.col("value").alias("freq"))


def ngram_frequency_report(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    check_n(n)
    folder = scratch_path(spark, "ngram_frequency_report")
    counts = X.ngram_frequency(tables.corpus_lines(spark, tables_dir), n)
    write_report(counts, folder, "ngram", "freq", sort_by_key=True)
    return read_report(spark, folder).select(F.col("key").alias("ngram"), F.col("value").alias("freq"))


# ------------------------------------------------------------ all eleven from one reading


def suite_specs(client: str = "203.0.113.7") -> list[Report]:
    return [
        directory_hits_spec(), client_hits_spec(client), method_counts_spec(), top_path_spec(),
        top_client_spec(), method_hits_spec(), status_hits_spec(), date_status_sum_spec(),
        day_bytes_spec(), top_clients_by_hits_spec(), top_clients_by_bytes_spec(),
    ]


def _suite_results(spark: SparkSession, log: DataFrame, work: str, client: str) -> dict[str, DataFrame]:
    """The eleven report results from three aggregations of the parsed table.

    One conditional aggregate gives the single totals and the method counts; one
    per-client table gives the four client reports; one per-path count gives the
    top path. The totals and the client table are persisted while the reports are
    written; both are one aggregate away from the saved parsed table, so a lost
    partition is recomputed from it.
    """
    prefix, date_text, day, methods = "/images/smilies/", "19/Dec/2020", "2020-12-19", list(A.DEFAULT_METHODS)
    on_day = (F.col("day") == F.lit(day).cast("date")) & F.col("bytes").isNotNull()
    dated = F.col("mentions_date") & F.col("tail_int").isNotNull()
    totals = log.agg(
        F.count_if(F.startswith(F.col("path"), F.lit(prefix))).alias("dir_hits"),
        F.count_if(F.col("status") == "404").alias("not_found"),
        F.count_if(dated).alias("dated_lines"),
        F.sum(F.when(dated, F.col("tail_int"))).cast("bigint").alias("dated_total"),
        F.count_if(on_day).alias("day_lines"),
        F.sum(F.when(on_day, F.col("bytes"))).cast("bigint").alias("day_total"),
        *[F.count_if(F.col("method") == m).alias(f"m_{i}") for i, m in enumerate(methods)],
    )
    totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
    per_method = totals.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(f"m_{i}").alias("hits")) for i, m in enumerate(methods)])).alias("_m")
    ).select("_m.method", "_m.hits").filter(F.col("hits") > 0)

    clients = log.filter(F.col("client").isNotNull()).groupBy("client").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.count("bytes").alias("sized"),
    )
    clients = clients.persist(StorageLevel.MEMORY_AND_DISK)
    collapsed = clients.groupBy("hits").agg(F.max("client").alias("client"))
    paths = log.filter(F.col("path").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("hits"))

    def single(key_name, key_value, value_col, n_col):
        return totals.filter(F.col(n_col) > 0).select(F.lit(key_value).alias(key_name), F.col(value_col))

    results = {
        "directory_hits_report": single("directory", prefix, "dir_hits", "dir_hits").withColumnRenamed("dir_hits", "hits"),
        "client_hits_report": clients.filter(F.col("client") == F.lit(client)).select("client", "hits"),
        "method_counts_report": per_method,
        "top_path_report": top_k(paths, [F.col("hits").desc(), F.col("path").asc()], 1, rank_col=None),
        "top_client_report": top_k(
            clients.select("client", "hits"), [F.col("hits").desc(), F.col("client").asc()], 1, rank_col=None
        ),
        "method_hits_report": per_method.filter(F.col("method") == "POST"),
        "status_hits_report": single("status", "404", "not_found", "not_found").withColumnRenamed("not_found", "hits"),
        "date_status_sum_report": single("date_text", date_text, "dated_total", "dated_lines").withColumnRenamed(
            "dated_total", "total"
        ),
        "day_bytes_report": single("day", day, "day_total", "day_lines")
        .withColumn("day", F.col("day").cast("date"))
        .withColumnRenamed("day_total", "total_bytes"),
        "top_clients_by_hits_report": top_k(collapsed, [F.col("hits").desc()], 3, rank_col=None).select("client", "hits"),
        "top_clients_by_bytes_report": top_k(
            clients.filter(F.col("sized") > 0).select("client", "total_bytes"),
            [F.col("total_bytes").desc(), F.col("client").asc()], 3, rank_col=None,
        ),
    }
    return results, (totals, clients)


def run_report_suite(
    spark: SparkSession, lines: DataFrame, output_root: str, parsed_path: str, client: str = "203.0.113.7"
) -> DataFrame:
    """Write the eleven access-log reports under ``output_root/<report name>``.

    The lines are parsed once and saved to ``parsed_path`` (a table in the shared
    checkpoint folder, so a lost executor re-reads it instead of re-parsing); the
    reports come from three aggregations of that table. Nothing is written if any
    report folder exists. Returns (report, key, value) rows read back from the
    written reports.
    """
    specs = suite_specs(client)
    outputs = {s.name: f"{output_root.rstrip('/')}/{s.name}" for s in specs}
    refuse_existing(spark, *outputs.values())
    parsed = L.parse_access_log(lines).select(
        *L.LOG_FIELDS, F.contains(F.col("line"), F.lit("19/Dec/2020")).alias("mentions_date")
    )
    parsed.write.mode("errorifexists").parquet(f"{parsed_path}/log")
    log = spark.read.parquet(f"{parsed_path}/log")
    computed, cached = _suite_results(spark, log, parsed_path, client)
    for s in specs:
        write_report(computed[s.name], outputs[s.name], s.key, s.value, s.key_suffix, s.sort_by_key)
    for df in cached:
        df.unpersist()
    results = []
    for s in specs:
        back = read_report(spark, outputs[s.name], s.key_suffix, s.key_type)
        results.append(
            back.select(F.lit(s.name).alias("report"), F.col("key").cast("string").alias("key"), "value")
        )
    combined = results[0]
    for r in results[1:]:
        combined = combined.unionByName(r)
    return combined


def log_report_suite(spark: SparkSession, tables_dir: str, client: str = "203.0.113.7") -> DataFrame:
    root = scratch_path(spark, "log_report_suite")
    return run_report_suite(
        spark, tables.access_lines(spark, tables_dir), f"{root}/reports", f"{root}/parsed", client
    )


def log_report_suite_job(spark: SparkSession, input_path: str, output_root: str, client: str = "203.0.113.7") -> None:
    """Batch entry point: raw log text under ``input_path``, reports under ``output_root``."""
    run_report_suite(spark, read_lines(spark, input_path), output_root, scratch_path(spark, "parsed-log"), client)


# ---------------------------------------------------------------------------------
# Expected report rows stated in DuckDB SQL over the same tables, used by the tests.



def _on_log(body: str) -> str:
    return f"WITH log AS ({_LOG_SQL})\n{body}"


DIRECTORY_HITS_REPORT_SQL = _on_log(
    "SELECT '/images/smilies/' AS directory, count(*) AS hits FROM log "
    "WHERE starts_with(path, '/images/smilies/') HAVING count(*) > 0"
)
CLIENT_HITS_REPORT_SQL = _on_log(
    "SELECT client, count(*) AS hits FROM log WHERE client = '203.0.113.7' GROUP BY client"
)
METHOD_COUNTS_REPORT_SQL = _on_log(
    "SELECT method, count(*) AS hits FROM log WHERE method IN "
    "('GET', 'HEAD', 'POST', 'PUT', 'DELETE', 'TRACE', 'OPTIONS', 'PROPFIND', 'SEARCH', 'TRACK') GROUP BY method"
)
TOP_PATH_REPORT_SQL = _on_log(
    "SELECT path, count(*) AS hits FROM log WHERE path IS NOT NULL GROUP BY path ORDER BY hits DESC, path LIMIT 1"
)
TOP_CLIENT_REPORT_SQL = _on_log(
    "SELECT client, count(*) AS hits FROM log WHERE client IS NOT NULL GROUP BY client "
    "ORDER BY hits DESC, client LIMIT 1"
)
METHOD_HITS_REPORT_SQL = _on_log("SELECT method, count(*) AS hits FROM log WHERE method = 'POST' GROUP BY method")
STATUS_HITS_REPORT_SQL = _on_log("SELECT status, count(*) AS hits FROM log WHERE status = '404' GROUP BY status")
DATE_STATUS_SUM_REPORT_SQL = _on_log(
    "SELECT '19/Dec/2020' AS date_text, CAST(sum(tail_int) AS BIGINT) AS total FROM log "
    "WHERE contains(line, '19/Dec/2020') AND tail_int IS NOT NULL HAVING count(*) > 0"
)
DAY_BYTES_REPORT_SQL = _on_log(
    "SELECT day, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM log "
    "WHERE day = DATE '2020-12-19' AND bytes IS NOT NULL GROUP BY day"
)
TOP_CLIENTS_BY_HITS_REPORT_SQL = _on_log(
    "SELECT max(client) AS client, hits FROM (SELECT client, count(*) AS hits FROM log WHERE client IS NOT NULL "
    "GROUP BY client) GROUP BY hits ORDER BY hits DESC LIMIT 3"
)
TOP_CLIENTS_BY_BYTES_REPORT_SQL = _on_log(
    "SELECT client, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM log WHERE client IS NOT NULL AND bytes IS NOT NULL "
    "GROUP BY client ORDER BY total_bytes DESC, client LIMIT 3"
)


def _strip_with(sql: str) -> str:
    """The body of one of the report statements above, for use inside a union."""
    return sql[len(_on_log("")):]


LOG_REPORT_SUITE_SQL = _on_log(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, CAST({key} AS VARCHAR) AS key, CAST({value} AS BIGINT) AS value "
        f"FROM ({_strip_with(sql)})"
        for name, key, value, sql in [
            ("directory_hits_report", "directory", "hits", DIRECTORY_HITS_REPORT_SQL),
            ("client_hits_report", "client", "hits", CLIENT_HITS_REPORT_SQL),
            ("method_counts_report", "method", "hits", METHOD_COUNTS_REPORT_SQL),
            ("top_path_report", "path", "hits", TOP_PATH_REPORT_SQL),
            ("top_client_report", "client", "hits", TOP_CLIENT_REPORT_SQL),
            ("method_hits_report", "method", "hits", METHOD_HITS_REPORT_SQL),
            ("status_hits_report", "status", "hits", STATUS_HITS_REPORT_SQL),
            ("date_status_sum_report", "date_text", "total", DATE_STATUS_SUM_REPORT_SQL),
            ("day_bytes_report", "day", "total_bytes", DAY_BYTES_REPORT_SQL),
            ("top_clients_by_hits_report", "client", "hits", TOP_CLIENTS_BY_HITS_REPORT_SQL),
            ("top_clients_by_bytes_report", "client", "total_bytes", TOP_CLIENTS_BY_BYTES_REPORT_SQL),
        ]
    )
)

# Words of corpus_lines: maximal runs of characters other than space, tab, LF, CR, FF.
_WORDS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"

WORD_COUNT_REPORT_SQL = (
    f"SELECT word, count(*) AS freq FROM (SELECT unnest({_WORDS}) AS word FROM corpus_lines) GROUP BY word"
)
NGRAM_FREQUENCY_REPORT_SQL = r"""
SELECT substring(word, i, 2) AS ngram, count(*) AS freq FROM (
  SELECT word, unnest(generate_series(1, length(word) - 1)) AS i FROM (
    SELECT unnest(regexp_extract_all(regexp_replace(line, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g'), '[^ \t\n\r\f]+')) AS word
    FROM corpus_lines) WHERE length(word) >= 2)
GROUP BY 1
"""
