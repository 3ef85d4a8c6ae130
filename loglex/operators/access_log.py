"""Access-log operators: the typed log table and the reports computed from it.

``parse_access_log`` turns raw lines into nullable typed columns, one row per line.
Each report reads only the fields it needs; Catalyst prunes the rest, so a report
on clients never splits the line at quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.operators.aggregate import count_by, count_under, top_k, top_k_per_group

LOG_FIELDS = ("client", "method", "path", "status", "tail_int", "bytes", "day")


def parse_access_log(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add client, method, path, status, tail_int, bytes and day to every row.

    The other columns of ``df`` (file, offset, arrival time) are kept.
    """
    line = F.col(line_col)
    staged = df.withColumn("_p", A.pieces(line))
    staged = staged.withColumn("_req", A.request_tokens(F.col("_p"))).withColumn("_tail", A.tail(F.col("_p")))
    staged = staged.withColumn("_tt", A.tail_tokens(F.col("_tail")))
    return staged.select(
        *df.columns,
        A.client(line).alias("client"),
        F.get("_req", 0).alias("method"),
        F.get("_req", 1).alias("path"),
        A.status_of(F.col("_tt")).alias("status"),
        A.tail_int_of(F.col("_tail")).alias("tail_int"),
        A.bytes_of(F.col("_tt")).alias("bytes"),
        A.day(line).alias("day"),
    )


def with_logged_at(df: DataFrame, line_col: str = "line", name: str = "logged_at") -> DataFrame:
    """Add the logged instant (UTC wall clock, timestamp_ntz) of each line."""
    return df.withColumn(name, A.logged_at(F.col(line_col)))


# ---------------------------------------------------------------- single-number reports


def directory_hits(log: DataFrame, prefix: str = "/images/smilies/") -> DataFrame:
    """(directory, hits): lines whose path starts with ``prefix`` literally."""
    return count_under(log.filter(F.startswith(F.col("path"), F.lit(prefix))), prefix, "directory")


# Single-value reports group by the literal value: the filter already decides the
# key, so the parsed field is computed once (in the filter), not again for grouping.


def client_hits(log: DataFrame, client: str) -> DataFrame:
    """(client, hits): lines sent by one client, compared exactly."""
    return count_under(log.filter(F.col("client") == F.lit(client)), client, "client")


def method_counts(log: DataFrame, methods: Sequence[str] = A.DEFAULT_METHODS) -> DataFrame:
    """(method, hits) for each listed method that occurs; case-sensitive."""
    return count_by(log.filter(F.col("method").isin(list(methods))), ["method"])


def method_hits(log: DataFrame, method: str = "POST") -> DataFrame:
    return count_under(log.filter(F.col("method") == F.lit(method)), method, "method")


def status_hits(log: DataFrame, status: str = "404") -> DataFrame:
    return count_under(log.filter(F.col("status") == F.lit(str(status))), str(status), "status")


def date_status_sum(lines: DataFrame, date_text: str = "19/Dec/2020", line_col: str = "line") -> DataFrame:
    """(date_text, total): the sum of ``tail_int`` over lines mentioning ``date_text``.

    The line matches when the text appears anywhere (time stamp, path or referer).
    For ordinary lines ``tail_int`` is the status code, not the size, so this is
    not a byte count; ``day_bytes`` is.
    """
    line = F.col(line_col)
    hits = lines.filter(F.contains(line, F.lit(date_text)))
    ints = hits.select(A.tail_int_of(A.tail(A.pieces(line))).alias("tail_int")).filter(
        F.col("tail_int").isNotNull()
    )
    return ints.groupBy(F.lit(date_text).alias("date_text")).agg(F.sum("tail_int").cast("bigint").alias("total"))


def day_bytes(log: DataFrame, day: str = "2020-12-19") -> DataFrame:
    """(day, total_bytes): 64-bit sum of sizes of lines written on ``day``."""
    sized = log.filter((F.col("day") == F.lit(day).cast("date")) & F.col("bytes").isNotNull())
    return sized.groupBy("day").agg(F.sum("bytes").cast("bigint").alias("total_bytes"))


def top_path(log: DataFrame) -> DataFrame:
    """(path, hits) of the most requested path; ties go to the smallest path."""
    counts = count_by(log.filter(F.col("path").isNotNull()), ["path"])
    return top_k(counts, [F.col("hits").desc(), F.col("path").asc()], 1, rank_col=None)


def top_client(log: DataFrame) -> DataFrame:
    """(client, hits) of the client with the most lines; ties go to the smallest client."""
    counts = count_by(log.filter(F.col("client").isNotNull()), ["client"])
    return top_k(counts, [F.col("hits").desc(), F.col("client").asc()], 1, rank_col=None)


def top_clients_collapsed(log: DataFrame, k: int = 3) -> DataFrame:
    """(client, hits) for the k greatest distinct hit counts, one client per count.

    Among clients sharing a count only the greatest client text is kept, so two
    clients never share a row. Ordered by hits descending.
    """
    counts = count_by(log.filter(F.col("client").isNotNull()), ["client"])
    per_count = counts.groupBy("hits").agg(F.max("client").alias("client"))
    return top_k(per_count, [F.col("hits").desc()], k, rank_col=None).select("client", "hits")


def top_clients(log: DataFrame, k: int = 3) -> DataFrame:
    """(rank, client, hits): ordinary top-k clients, ties kept apart by client."""
    counts = count_by(log.filter(F.col("client").isNotNull()), ["client"])
    return top_k(counts, [F.col("hits").desc(), F.col("client").asc()], k).select("rank", "client", "hits")


def _sized_totals(log: DataFrame, key: str) -> DataFrame:
    """(key, total_bytes, sized_lines) over lines with a size, for non-NULL keys.

    Lines without a size are dropped after aggregating (by their count), so the
    size is parsed once per line rather than again in a pushed-down filter.
    """
    totals = log.groupBy(key).agg(
        F.sum("bytes").cast("bigint").alias("total_bytes"), F.count("bytes").alias("sized_lines")
    )
    return totals.filter(F.col(key).isNotNull() & (F.col("sized_lines") > 0))


def top_clients_by_bytes(log: DataFrame, k: int = 3) -> DataFrame:
    """(client, total_bytes) of the k clients serving the most bytes."""
    totals = _sized_totals(log, "client").select("client", "total_bytes")
    return top_k(totals, [F.col("total_bytes").desc(), F.col("client").asc()], k, rank_col=None)


# ---------------------------------------------------------------- breakdowns


def hits_per(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines per distinct combination of non-NULL ``keys``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return count_by(log.filter(cond), list(keys))


def bytes_per_day(log: DataFrame) -> DataFrame:
    return _sized_totals(log, "day")


def client_bytes(log: DataFrame) -> DataFrame:
    return _sized_totals(log, "client")


def bytes_stats_per_status(log: DataFrame) -> DataFrame:
    sized = log.filter(F.col("status").isNotNull() & F.col("bytes").isNotNull())
    return sized.groupBy("status").agg(
        F.count(F.lit(1)).alias("sized_lines"),
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.avg("bytes").cast("double").alias("avg_bytes"),
    )


def directory_of(path) -> "F.Column":
    """Text of the path before the first '?', cut just after its last '/'; '' if none."""
    return F.regexp_extract(F.substring_index(path, "?", 1), r"(?s)^(.*/)", 1)


def hits_per_directory(log: DataFrame) -> DataFrame:
    dirs = log.select(directory_of(F.col("path")).alias("directory")).filter(F.col("directory") != "")
    return count_by(dirs, ["directory"])


def error_share_per_path(log: DataFrame) -> DataFrame:
    """(path, hits, errors, error_share); an error is a 4xx or 5xx status text."""
    is_error = F.coalesce(F.col("status").rlike(r"^[45][0-9]{2}\z"), F.lit(False))
    per_path = log.filter(F.col("path").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(is_error).alias("errors")
    )
    return per_path.withColumn("error_share", (F.col("errors") / F.col("hits")).cast("double"))


def top_paths(log: DataFrame, k: int = 10) -> DataFrame:
    """(rank, path, hits) of the k most requested paths, ties by path bytes."""
    counts = hits_per(log, ["path"])
    return top_k(counts, [F.col("hits").desc(), F.col("path").asc()], k).select("rank", "path", "hits")


def not_found_top_paths(log: DataFrame, k: int = 10) -> DataFrame:
    return top_paths(log.filter(F.col("status") == "404"), k)


def top_paths_per_day(log: DataFrame, k: int = 3) -> DataFrame:
    counts = hits_per(log, ["day", "path"])
    ranked = top_k_per_group(counts, ["day"], [F.col("hits").desc(), F.col("path").asc()], k)
    return ranked.select("day", "rank", "path", "hits")


def distinct_clients_per_day(log: DataFrame) -> DataFrame:
    """(day, clients): exact distinct non-NULL clients per written day.

    Reduced first to distinct (day, client) pairs, hashed on both, then counted per
    day, so a busy day is spread over many tasks.
    """
    pairs = log.filter(F.col("day").isNotNull() & F.col("client").isNotNull()).select("day", "client").distinct()
    return count_by(pairs, ["day"], name="clients")


def hits_per_hour(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(day, hour, hits) of the written local time stamp, no zone conversion."""
    local = A.local_time(F.col(line_col))
    stamped = lines.select(local.alias("t")).filter(F.col("t").isNotNull())
    return count_by(stamped, [F.to_date("t").alias("day"), F.hour("t").cast("int").alias("hour")])


def busiest_minutes(lines: DataFrame, k: int = 10, line_col: str = "line") -> DataFrame:
    """(rank, minute, hits): the k UTC minutes with most lines, ties by earlier minute."""
    minute = F.date_trunc("minute", A.logged_at(F.col(line_col))).cast("timestamp_ntz")
    per_minute = count_by(lines.select(minute.alias("minute")).filter(F.col("minute").isNotNull()), ["minute"])
    return top_k(per_minute, [F.col("hits").desc(), F.col("minute").asc()], k).select("rank", "minute", "hits")


def quoted_piece_hits(lines: DataFrame, index: int, name: str, line_col: str = "line") -> DataFrame:
    """Lines per text of quote piece ``index`` (1-based), for lines that have it."""
    p = A.pieces(F.col(line_col))
    text = A.piece(p, index - 1, index)
    return count_by(lines.select(text.alias(name)).filter(F.col(name).isNotNull()), [name])


def referer_hits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return quoted_piece_hits(lines, 4, "referer", line_col)


def user_agent_hits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return quoted_piece_hits(lines, 6, "agent", line_col)


def line_kind(line_col: str = "line") -> "F.Column":
    """The first missing part of a line: blank, no_request, no_status, no_bytes or ok."""
    line = F.col(line_col)
    p = A.pieces(line)
    tt = A.tail_tokens(A.tail(p))
    return (
        F.when(line.rlike(r"^[ \t\n\x0B\f\r]*\z"), "blank")
        .when(F.size(p) < 3, "no_request")
        .when(A.status_of(tt).isNull(), "no_status")
        .when(A.bytes_of(tt).isNull(), "no_bytes")
        .otherwise("ok")
    )


def malformed_line_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return count_by(lines.select(line_kind(line_col).alias("kind")), ["kind"], name="lines")


# A URL's scheme and host; user name and port are left out.
REFERER_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::[0-9]*)?(?:[/?#]|\z)"


def ascii_lower(text) -> "F.Column":
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def referer_host(referer) -> "F.Column":
    """The host of a referer in lower case (A-Z only); NULL if it is no URL with a host."""
    return ascii_lower(F.nullif(F.regexp_extract(referer, REFERER_URL_PATTERN, 2), F.lit("")))


def referer_host_hits(lines: DataFrame) -> DataFrame:
    """Lines per scheme and host of the referer; referers that are no URL share a NULL row."""
    host = referer_host(F.col("referer"))
    scheme = F.when(host.isNotNull(), F.regexp_extract("referer", REFERER_URL_PATTERN, 1))
    split = referer_hits(lines).select(ascii_lower(scheme).alias("scheme"), host.alias("host"), "hits")
    return split.groupBy("scheme", "host").agg(F.sum("hits").cast("bigint").alias("hits"))
