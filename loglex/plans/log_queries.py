"""Access-log jobs over a folder of tables (``access_lines``, ``log_files``, ``hosts``).

Every access_lines row is one line: repeated deliveries count each time unless a
job says otherwise. Each function returns the result lazily as a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.operators import access_log as L
from loglex.operators import delivery as D
from loglex.operators import sessions as S
from loglex.operators import site_logs as G
from loglex.operators import sketches as K
from loglex.operators import visits as V
from loglex.session import scratch_path
from loglex.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_lines(spark, tables_dir)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_access_log(_lines(spark, tables_dir))


def access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log table: one row per line, fields NULL when absent."""
    log = _log(spark, tables_dir)
    return log.select("log_file", "byte_offset", *L.LOG_FIELDS)


def hits_per_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per(_log(spark, tables_dir), ["status"]).select("status", "hits")


def hits_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per(_log(spark, tables_dir), ["day"]).select("day", "hits")


def bytes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.bytes_per_day(_log(spark, tables_dir)).select("day", "total_bytes", "sized_lines")


def hits_per_method_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per(_log(spark, tables_dir), ["method", "status"]).select("method", "status", "hits")


def hits_per_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per_directory(_log(spark, tables_dir)).select("directory", "hits")


def error_share_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.error_share_per_path(_log(spark, tables_dir)).select("path", "hits", "errors", "error_share")


def top_paths_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return L.top_paths_per_day(_log(spark, tables_dir), k)


def not_found_top_paths(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return L.not_found_top_paths(_log(spark, tables_dir), k)


def distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.distinct_clients_per_day(_log(spark, tables_dir)).select("day", "clients")


def hits_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per_hour(_lines(spark, tables_dir)).select("day", "hour", "hits")


def client_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per(_log(spark, tables_dir), ["client"]).select("client", "hits")


def client_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.client_bytes(_log(spark, tables_dir)).select("client", "total_bytes", "sized_lines")


def top_paths_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return L.top_paths(_log(spark, tables_dir), k)


def top_clients_ties_kept(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return L.top_clients(_log(spark, tables_dir), k)


def client_day_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hits_per(_log(spark, tables_dir), ["client", "day"]).select("client", "day", "hits")


def busiest_minutes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return L.busiest_minutes(_lines(spark, tables_dir), k)


def bytes_stats_per_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.bytes_stats_per_status(_log(spark, tables_dir)).select(
        "status", "sized_lines", "min_bytes", "max_bytes", "avg_bytes"
    )


def user_agent_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.user_agent_hits(_lines(spark, tables_dir)).select("agent", "hits")


def referer_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.referer_hits(_lines(spark, tables_dir)).select("referer", "hits")


def referer_host_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.referer_host_hits(_lines(spark, tables_dir)).select("scheme", "host", "hits")


def malformed_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.malformed_line_counts(_lines(spark, tables_dir)).select("kind", "lines")


def access_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedup_lines(_lines(spark, tables_dir)).select("log_file", "byte_offset", "line", "received_at", "copies")


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_delivery_report(_lines(spark, tables_dir)).select(
        "log_file", "rows", "distinct_lines", "repeated_rows"
    )


def log_manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.log_manifest_reconciliation(tables.log_files(spark, tables_dir), _lines(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.late_line_report(_lines(spark, tables_dir)).select("day", "lines", "late_lines")


def hits_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.hits_per_site(
        _lines(spark, tables_dir), tables.log_files(spark, tables_dir), tables.hosts(spark, tables_dir)
    ).select("site", "hits")


def bytes_per_site_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.bytes_per_site_day(
        _lines(spark, tables_dir), tables.log_files(spark, tables_dir), tables.hosts(spark, tables_dir)
    ).select("site", "day", "total_bytes", "sized_lines")


def host_offset_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.host_offset_check(
        _lines(spark, tables_dir), tables.log_files(spark, tables_dir), tables.hosts(spark, tables_dir)
    ).select("host_id", "host_name", "lines", "mismatched")


def sample_access_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return D.sample_lines(_lines(spark, tables_dir), fraction, seed).select(
        "log_file", "byte_offset", "line", "received_at"
    )


def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return S.client_sessions(_lines(spark, tables_dir), gap_minutes)


def path_transitions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return S.path_transitions(_lines(spark, tables_dir), gap_minutes).select("from_path", "to_path", "transitions")


def session_length_histogram(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """(hits, sessions): how many client sessions have each number of lines."""
    sessions = S.client_sessions(_lines(spark, tables_dir), gap_minutes)
    return sessions.groupBy("hits").agg(F.count(F.lit(1)).alias("sessions")).select("hits", "sessions")


def status_class_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, status_class, hits): lines per UTC hour of logged time and status class
    ('2xx' to '5xx' for three-digit codes starting 2 to 5, else 'other', NULL status
    included in 'other')."""
    log = L.with_logged_at(L.parse_access_log(_lines(spark, tables_dir)))
    cls = F.when(F.col("status").rlike(r"^[2-5][0-9]{2}\z"), F.concat(F.substring("status", 1, 1), F.lit("xx"))).otherwise(
        "other"
    )
    hour = F.date_trunc("hour", F.col("logged_at")).cast("timestamp_ntz")
    rows = log.select(hour.alias("hour"), cls.alias("status_class")).filter(F.col("hour").isNotNull())
    return rows.groupBy("hour", "status_class").agg(F.count(F.lit(1)).alias("hits"))


def path_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(depth, hits): lines per number of non-empty segments of the requested path,
    query string dropped ('/' is depth 0, '/a/b/' depth 2)."""
    log = L.parse_access_log(_lines(spark, tables_dir)).filter(F.col("path").isNotNull())
    segments = F.filter(F.split(F.substring_index(F.col("path"), "?", 1), "/"), lambda x: x != "")
    return log.groupBy(F.size(segments).cast("int").alias("depth")).agg(F.count(F.lit(1)).alias("hits"))


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.client_retention(_lines(spark, tables_dir))


def broken_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.broken_links(_lines(spark, tables_dir))


def landing_page_report(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return V.landing_pages(_lines(spark, tables_dir), gap_minutes)


def site_log_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write one log per site to ``<output>/sites`` and the lines without a logged time
    to ``<output>/untimed``; return the merged logs."""
    output = output or scratch_path(spark, "site-logs")
    merged, untimed = G.merge_site_logs(
        _lines(spark, tables_dir), tables.log_files(spark, tables_dir), tables.hosts(spark, tables_dir)
    )
    G.write_site_logs(merged, f"{output}/sites")
    untimed.write.parquet(f"{output}/untimed")
    return spark.read.schema(merged.schema).parquet(f"{output}/sites").select(*G.MERGED_COLUMNS)


#: Session setting: the file that holds the secret key of the pseudonyms in a shared log.
PSEUDONYM_KEY_FILE = "spark.loglex.pseudonymKeyFile"


def access_log_pseudonymize(
    spark: SparkSession, tables_dir: str, key: bytes | None = None, output: str | None = None
) -> DataFrame:
    """Write a copy of the log whose clients are pseudonyms, and return it.

    The key of 1 to 64 bytes is the argument, else the content of the file that
    ``spark.loglex.pseudonymKeyFile`` names. Settings are written to Spark's event log, so
    they never hold the key itself. Without either, a new random key is used and
    forgotten, so pseudonyms hold for this run only.
    """
    key_file = spark.conf.get(PSEUDONYM_KEY_FILE, None)
    if key is None and key_file:
        key = bytes(spark.read.format("binaryFile").load(key_file).select("content").first()[0])
    output = output or scratch_path(spark, "shareable-log")
    shareable = G.pseudonymize(_lines(spark, tables_dir), secrets.token_bytes(32) if key is None else key)
    shareable.write.parquet(output)
    return spark.read.schema(shareable.schema).parquet(output)


def approx_distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_per(_log(spark, tables_dir), "day", "client", "clients_estimate")


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_quantiles_per(_log(spark, tables_dir), "status", "bytes")


def approx_top_paths(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Paths holding at least ``share`` of the lines with a path, with estimates.

    The cutoff sits halfway between the required share and 90% of it, so sketch
    error up to 5% of the share neither drops a required path nor adds a rare one.
    """
    log = _log(spark, tables_dir).select("path")
    return K.heavy_hitters(log, "path", share, "est_hits", max_items=1 << 14, cutoff=share * 0.95)


# ---------------------------------------------------------------------------------
# Expected results stated in DuckDB SQL over the same tables (views access_lines,
# log_files, hosts). They state each field rule directly and are used by the tests
# as an independent check of the Spark jobs.

# The typed log table, one row per access_lines row.
ACCESS_LOG_SQL = r"""
WITH s1 AS (
  SELECT *, string_split(regexp_replace(line, '"+$', ''), '"') AS pc FROM access_lines
), s2 AS (
  SELECT *,
    CASE WHEN len(pc) >= 3 THEN string_split(rtrim(pc[2], ' '), ' ') END AS req,
    CASE WHEN len(pc) >= 3 THEN pc[3] END AS tl
  FROM s1
), s3 AS (
  SELECT *,
    string_split_regex(regexp_replace(tl, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS tt,
    string_split_regex(tl, '[ \t\n\x0B\f\r]+') AS ut
  FROM s2
)
SELECT log_file, byte_offset, line, received_at,
  CASE WHEN NOT regexp_full_match(line, '[ \t\n\x0B\f\r]+')
       THEN regexp_extract(line, '^([^ \t\n\x0B\f\r]*)', 1) END AS client,
  req[1] AS method,
  req[2] AS path,
  CASE WHEN len(tt) >= 2 THEN tt[1] END AS status,
  CASE WHEN regexp_full_match(ut[2], '[+-]?[0-9]+') THEN TRY_CAST(ut[2] AS INTEGER) END AS tail_int,
  CASE WHEN len(tt) >= 2 AND regexp_full_match(tt[2], '[+-]?[0-9]+') THEN TRY_CAST(tt[2] AS BIGINT) END AS bytes,
  CAST(try_strptime(regexp_extract(line, '^[^"\[]*\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4})', 1), '%d/%b/%Y') AS DATE) AS day,
  pc
FROM s3
"""

# Lines with their written local time and logged instant (local time minus offset).
STAMPED_LINES_SQL = r"""
WITH m AS (
  SELECT *, regexp_extract(line,
    '^[^"\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\]',
    ['t', 's', 'h', 'm']) AS g
  FROM access_lines
), t AS (
  SELECT *, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S') AS local_time,
    CASE WHEN g.s = '-' THEN -1 ELSE 1 END * (TRY_CAST(g.h AS INTEGER) * 60 + TRY_CAST(g.m AS INTEGER)) AS off
  FROM m
)
SELECT *, CAST(local_time - to_minutes(off) AS TIMESTAMP) AS logged_at FROM t
"""


def _with_log(body: str) -> str:
    return f"WITH log AS ({ACCESS_LOG_SQL})\n{body}"


def _with_stamps(body: str) -> str:
    return f"WITH st AS ({STAMPED_LINES_SQL})\n{body}"


ACCESS_LOG_TABLE_SQL = _with_log(
    "SELECT log_file, byte_offset, client, method, path, status, tail_int, bytes, day FROM log"
)
HITS_PER_STATUS_SQL = _with_log("SELECT status, count(*) AS hits FROM log WHERE status IS NOT NULL GROUP BY status")
HITS_PER_DAY_SQL = _with_log("SELECT day, count(*) AS hits FROM log WHERE day IS NOT NULL GROUP BY day")
BYTES_PER_DAY_SQL = _with_log(
    "SELECT day, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS sized_lines FROM log "
    "WHERE day IS NOT NULL AND bytes IS NOT NULL GROUP BY day"
)
HITS_PER_METHOD_STATUS_SQL = _with_log(
    "SELECT method, status, count(*) AS hits FROM log WHERE method IS NOT NULL AND status IS NOT NULL "
    "GROUP BY method, status"
)
HITS_PER_DIRECTORY_SQL = _with_log(
    "SELECT directory, count(*) AS hits FROM (SELECT regexp_extract(split_part(path, '?', 1), '^(.*/)', 1) "
    "AS directory FROM log WHERE path IS NOT NULL) WHERE directory <> '' GROUP BY directory"
)
ERROR_SHARE_PER_PATH_SQL = _with_log(
    "SELECT path, count(*) AS hits, count(*) FILTER (WHERE regexp_full_match(status, '[45][0-9]{2}')) AS errors, "
    "CAST(count(*) FILTER (WHERE regexp_full_match(status, '[45][0-9]{2}')) AS DOUBLE) / count(*) AS error_share "
    "FROM log WHERE path IS NOT NULL GROUP BY path"
)
TOP_PATHS_PER_DAY_SQL = _with_log(
    "SELECT day, rank, path, hits FROM (SELECT day, path, hits, CAST(row_number() OVER "
    "(PARTITION BY day ORDER BY hits DESC, path) AS INTEGER) AS rank FROM (SELECT day, path, count(*) AS hits "
    "FROM log WHERE day IS NOT NULL AND path IS NOT NULL GROUP BY day, path)) WHERE rank <= 3"
)
NOT_FOUND_TOP_PATHS_SQL = _with_log(
    "SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits FROM "
    "(SELECT path, count(*) AS hits FROM log WHERE status = '404' AND path IS NOT NULL GROUP BY path) "
    "ORDER BY hits DESC, path LIMIT 10"
)
DISTINCT_CLIENTS_PER_DAY_SQL = _with_log(
    "SELECT day, count(DISTINCT client) AS clients FROM log WHERE day IS NOT NULL GROUP BY day"
)
HITS_PER_HOUR_SQL = _with_stamps(
    "SELECT CAST(local_time AS DATE) AS day, CAST(hour(local_time) AS INTEGER) AS hour, count(*) AS hits "
    "FROM st WHERE local_time IS NOT NULL GROUP BY 1, 2"
)
CLIENT_HIT_COUNTS_SQL = _with_log("SELECT client, count(*) AS hits FROM log WHERE client IS NOT NULL GROUP BY client")
CLIENT_BYTES_SQL = _with_log(
    "SELECT client, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS sized_lines FROM log "
    "WHERE client IS NOT NULL AND bytes IS NOT NULL GROUP BY client"
)
TOP_PATHS_K_SQL = _with_log(
    "SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits FROM "
    "(SELECT path, count(*) AS hits FROM log WHERE path IS NOT NULL GROUP BY path) ORDER BY hits DESC, path LIMIT 10"
)
TOP_CLIENTS_TIES_KEPT_SQL = _with_log(
    "SELECT CAST(row_number() OVER (ORDER BY hits DESC, client) AS INTEGER) AS rank, client, hits FROM "
    "(SELECT client, count(*) AS hits FROM log WHERE client IS NOT NULL GROUP BY client) "
    "ORDER BY hits DESC, client LIMIT 3"
)
CLIENT_DAY_HITS_SQL = _with_log(
    "SELECT client, day, count(*) AS hits FROM log WHERE client IS NOT NULL AND day IS NOT NULL GROUP BY client, day"
)
BUSIEST_MINUTES_SQL = _with_stamps(
    "SELECT CAST(row_number() OVER (ORDER BY hits DESC, minute) AS INTEGER) AS rank, minute, hits FROM "
    "(SELECT date_trunc('minute', logged_at) AS minute, count(*) AS hits FROM st WHERE logged_at IS NOT NULL "
    "GROUP BY 1) ORDER BY hits DESC, minute LIMIT 10"
)
BYTES_STATS_PER_STATUS_SQL = _with_log(
    "SELECT status, count(*) AS sized_lines, min(bytes) AS min_bytes, max(bytes) AS max_bytes, "
    "avg(bytes) AS avg_bytes FROM log WHERE status IS NOT NULL AND bytes IS NOT NULL GROUP BY status"
)
USER_AGENT_HITS_SQL = _with_log("SELECT pc[6] AS agent, count(*) AS hits FROM log WHERE len(pc) >= 6 GROUP BY 1")
REFERER_HITS_SQL = _with_log("SELECT pc[4] AS referer, count(*) AS hits FROM log WHERE len(pc) >= 4 GROUP BY 1")
MALFORMED_LINE_COUNTS_SQL = _with_log(
    "SELECT kind, count(*) AS lines FROM (SELECT CASE "
    "WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank' WHEN len(pc) < 3 THEN 'no_request' "
    "WHEN status IS NULL THEN 'no_status' WHEN bytes IS NULL THEN 'no_bytes' ELSE 'ok' END AS kind FROM log) "
    "GROUP BY kind"
)
ACCESS_LOG_DEDUP_SQL = (
    "SELECT log_file, byte_offset, any_value(line) AS line, min(received_at) AS received_at, count(*) AS copies "
    "FROM access_lines GROUP BY log_file, byte_offset"
)
DUPLICATE_DELIVERY_REPORT_SQL = (
    "SELECT log_file, count(*) AS rows, count(DISTINCT byte_offset) AS distinct_lines, "
    "count(*) - count(DISTINCT byte_offset) AS repeated_rows FROM access_lines GROUP BY log_file"
)
LOG_MANIFEST_RECONCILIATION_SQL = """
WITH d AS (
  SELECT log_file, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS delivered_bytes
  FROM (SELECT DISTINCT log_file, byte_offset, line FROM access_lines) GROUP BY log_file
)
SELECT coalesce(f.log_file, d.log_file) AS log_file, f.size_bytes AS listed_size,
  coalesce(d.lines, 0) AS lines, coalesce(d.delivered_bytes, 0) AS delivered_bytes,
  CASE WHEN f.log_file IS NULL THEN 'unlisted' WHEN coalesce(d.lines, 0) = 0 THEN 'missing'
       WHEN f.size_bytes = coalesce(d.delivered_bytes, 0) THEN 'match' ELSE 'mismatch' END AS state
FROM log_files f FULL OUTER JOIN d ON f.log_file = d.log_file
"""
LATE_LINE_REPORT_SQL = _with_stamps(
    "SELECT CAST(local_time AS DATE) AS day, count(*) AS lines, "
    "count(*) FILTER (WHERE received_at > logged_at + INTERVAL 1 HOUR) AS late_lines "
    "FROM st WHERE logged_at IS NOT NULL GROUP BY 1"
)
HITS_PER_SITE_SQL = (
    "SELECT h.site, count(*) AS hits FROM access_lines a LEFT JOIN log_files f ON a.log_file = f.log_file "
    "LEFT JOIN hosts h ON f.host_id = h.host_id GROUP BY h.site"
)
BYTES_PER_SITE_DAY_SQL = (
    "WITH log AS (" + ACCESS_LOG_SQL + ") SELECT h.site, l.day, CAST(sum(l.bytes) AS BIGINT) AS total_bytes, count(*) AS sized_lines "
    "FROM log l LEFT JOIN log_files f ON l.log_file = f.log_file LEFT JOIN hosts h ON f.host_id = h.host_id "
    "WHERE l.bytes IS NOT NULL AND l.day IS NOT NULL GROUP BY h.site, l.day"
)
HOST_OFFSET_CHECK_SQL = r"""
WITH o AS (
  SELECT log_file, regexp_extract(line, '^[^"\[]*\[[^\]"]*? ([+-])([0-9]{2})([0-9]{2})\]', ['s', 'h', 'm']) AS g
  FROM access_lines WHERE regexp_matches(line, '^[^"\[]*\[[^\]"]*? ([+-])([0-9]{2})([0-9]{2})\]')
)
SELECT h.host_id, h.host_name, count(*) AS lines,
  count(*) FILTER (WHERE CASE WHEN g.s = '-' THEN -1 ELSE 1 END * (CAST(g.h AS INTEGER) * 60 + CAST(g.m AS INTEGER))
                         <> h.utc_offset_minutes) AS mismatched
FROM o JOIN log_files f ON o.log_file = f.log_file JOIN hosts h ON f.host_id = h.host_id
GROUP BY h.host_id, h.host_name
"""
CLIENT_SESSIONS_SQL = r"""
WITH st AS (""" + STAMPED_LINES_SQL + r"""),
ev AS (
  SELECT CASE WHEN NOT regexp_full_match(line, '[ \t\n\x0B\f\r]+')
              THEN regexp_extract(line, '^([^ \t\n\x0B\f\r]*)', 1) END AS client, logged_at
  FROM st
), f AS (
  SELECT *, CASE WHEN lag(logged_at) OVER w IS NULL OR logged_at > lag(logged_at) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS st
  FROM ev WHERE client IS NOT NULL AND logged_at IS NOT NULL WINDOW w AS (PARTITION BY client ORDER BY logged_at)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY client ORDER BY logged_at RANGE UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT client, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS hits
FROM g GROUP BY client, sid
"""
PATH_TRANSITIONS_SQL = r"""
WITH st AS (""" + STAMPED_LINES_SQL + r"""),
ev AS (
  SELECT CASE WHEN NOT regexp_full_match(line, '[ \t\n\x0B\f\r]+')
              THEN regexp_extract(line, '^([^ \t\n\x0B\f\r]*)', 1) END AS client, logged_at, log_file, byte_offset,
         CASE WHEN len(string_split(regexp_replace(line, '"+$', ''), '"')) >= 3
              THEN string_split(rtrim(string_split(regexp_replace(line, '"+$', ''), '"')[2], ' '), ' ')[2] END AS path
  FROM st
), f AS (
  SELECT *, CASE WHEN lag(logged_at) OVER w IS NULL OR logged_at > lag(logged_at) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS st
  FROM ev WHERE client IS NOT NULL AND logged_at IS NOT NULL
  WINDOW w AS (PARTITION BY client ORDER BY logged_at, log_file, byte_offset)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY client ORDER BY logged_at, log_file, byte_offset RANGE UNBOUNDED PRECEDING) AS sid
  FROM f
), p AS (
  SELECT path, lag(path) OVER (PARTITION BY client, sid ORDER BY logged_at, log_file, byte_offset) AS prev
  FROM g WHERE path IS NOT NULL
)
SELECT prev AS from_path, path AS to_path, count(*) AS transitions FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
"""

SESSION_LENGTH_HISTOGRAM_SQL = (
    "SELECT hits, count(*) AS sessions FROM (" + CLIENT_SESSIONS_SQL + ") GROUP BY hits"
)
STATUS_CLASS_PER_HOUR_SQL = (
    "WITH log AS (" + ACCESS_LOG_SQL + "), st AS (" + STAMPED_LINES_SQL.replace("FROM access_lines", "FROM log") + ") "
    "SELECT date_trunc('hour', logged_at) AS hour, CASE WHEN regexp_full_match(status, '[2-5][0-9]{2}') "
    "THEN substring(status, 1, 1) || 'xx' ELSE 'other' END AS status_class, count(*) AS hits "
    "FROM st WHERE logged_at IS NOT NULL GROUP BY 1, 2"
)
PATH_DEPTH_HISTOGRAM_SQL = _with_log(
    "SELECT CAST(len(list_filter(string_split(split_part(path, '?', 1), '/'), lambda x: x <> '')) AS INTEGER) AS depth, "
    "count(*) AS hits FROM log WHERE path IS NOT NULL GROUP BY 1"
)
# The typed log with each line's logged instant.
_TIMED_LOG = (
    "WITH log AS (" + ACCESS_LOG_SQL + "), st AS (SELECT DISTINCT line, logged_at FROM (" + STAMPED_LINES_SQL + ")), "
    "timed AS (SELECT log.*, st.logged_at FROM log JOIN st ON log.line = st.line WHERE st.logged_at IS NOT NULL)"
)
CLIENT_RETENTION_SQL = _TIMED_LOG + """,
d AS (SELECT DISTINCT client, CAST(logged_at AS DATE) AS day FROM timed WHERE client IS NOT NULL),
f AS (SELECT client, min(day) AS first_day FROM d GROUP BY client)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS clients,
  count(*) / (SELECT count(*) FROM f AS g WHERE g.first_day = f.first_day) AS share
FROM d JOIN f USING (client) GROUP BY 1, 2
"""
BROKEN_LINK_REPORT_SQL = _TIMED_LOG + """,
w AS (SELECT path, max(logged_at) AS last_worked FROM timed
      WHERE regexp_full_match(status, '[23][0-9]{2}') GROUP BY path)
SELECT t.path, t.pc[4] AS referer, w.last_worked, count(*) AS hits FROM timed t LEFT JOIN w ON t.path = w.path
WHERE t.path IS NOT NULL AND t.status = '404' AND t.pc[4] NOT IN ('', '-')
  AND (w.last_worked IS NULL OR t.logged_at > w.last_worked)
GROUP BY ALL
"""
LANDING_PAGE_REPORT_SQL = _TIMED_LOG + r""",
ev AS (SELECT DISTINCT ON (log_file, byte_offset) * FROM timed WHERE client IS NOT NULL),
a AS (SELECT *, CASE WHEN logged_at <= lag(logged_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM ev WINDOW w AS (PARTITION BY client ORDER BY logged_at, log_file, byte_offset)),
b AS (SELECT *, sum(fresh) OVER (PARTITION BY client ORDER BY logged_at, log_file, byte_offset) AS sid FROM a),
s AS (SELECT count(*) AS pages, first(path ORDER BY logged_at, log_file, byte_offset) AS landing_path,
        first(pc[4] ORDER BY logged_at, log_file, byte_offset) AS referer
      FROM b WHERE path IS NOT NULL GROUP BY client, sid)
SELECT landing_path, nullif(lower(regexp_extract(referer,
    '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*?)(?::[0-9]*)?(?:[/?#]|$)', 1)), '') AS source,
  count(*) AS sessions, count(*) FILTER (WHERE pages = 1) AS bounces, CAST(sum(pages) AS BIGINT) AS page_lines
FROM s GROUP BY 1, 2
"""
SITE_LOG_MERGE_SQL = "WITH st AS (" + STAMPED_LINES_SQL + """),
o AS (SELECT DISTINCT ON (log_file, byte_offset) log_file, byte_offset, line, logged_at FROM st WHERE logged_at IS NOT NULL)
SELECT o.log_file, o.byte_offset, h.site,
  row_number() OVER (PARTITION BY h.site ORDER BY o.logged_at, o.log_file, o.byte_offset) AS position, o.logged_at, o.line
FROM o LEFT JOIN log_files f ON o.log_file = f.log_file LEFT JOIN hosts h ON f.host_id = h.host_id
"""
