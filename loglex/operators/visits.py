"""Where visits begin, which clients come back and which links lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.operators.access_log import referer_host
from loglex.operators.delivery import KEY, distinct_lines
from loglex.operators.sessions import BUCKET, client_events, merge_runs, run_columns, with_time_bucket


def client_retention(lines: DataFrame) -> DataFrame:
    """(first_day, days_later, clients, share): of the clients first seen on a UTC day,
    how many were active that many days later.

    Lines are reduced to one row per client and active day before anything else, so a
    busy client is no larger than any other.
    """
    days = (
        client_events(lines.select("line"))
        .filter(F.col("logged_at").isNotNull())
        .select("client", F.to_date("logged_at").alias("day"))
        .distinct()
    )
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("client")))
    distance = F.datediff("day", "first_day").alias("days_later")
    cohorts = seen.groupBy("first_day", distance).agg(F.count(F.lit(1)).alias("clients"))
    newcomers = F.max(F.when(F.col("days_later") == 0, F.col("clients"))).over(Window.partitionBy("first_day"))
    return cohorts.withColumn("share", F.col("clients") / newcomers)


def broken_links(lines: DataFrame) -> DataFrame:
    """(path, referer, last_worked, hits): links to paths answered only with 404 since
    ``last_worked``, the last 2xx or 3xx answer; NULL if there was none.

    Both sides are aggregated before the join, so a hot path joins one row for each
    referer and second rather than one for each line.
    """
    line = F.col("line")
    p = A.pieces(line)
    log = lines.select(
        F.get(A.request_tokens(p), 1).alias("path"),
        A.status_of(A.tail_tokens(A.tail(p))).alias("status"),
        A.piece(p, 3, 4).alias("referer"),
        A.logged_at(line).alias("logged_at"),
    ).filter(F.col("path").isNotNull() & F.col("logged_at").isNotNull())
    worked = log.filter(F.col("status").rlike(r"^[23][0-9]{2}\z")).groupBy("path").agg(
        F.max("logged_at").alias("last_worked")
    )
    missed = log.filter((F.col("status") == "404") & ~F.col("referer").isin("", "-"))
    missed = missed.groupBy("path", "referer", "logged_at").agg(F.count(F.lit(1)).alias("n"))
    lost = missed.join(worked, "path", "left").filter(
        F.col("last_worked").isNull() | (F.col("logged_at") > F.col("last_worked"))
    )
    return lost.groupBy("path", "referer", "last_worked").agg(F.sum("n").cast("bigint").alias("hits"))


def landing_pages(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(landing_path, source, sessions, bounces, page_lines) per first page of a session
    and host that sent it there.

    Repeated deliveries count once. A time bucket as long as the gap is never split by a
    session's end, so each client's bucket is aggregated to its first page and its number
    of pages before sessions are put together.
    """
    p = A.pieces(F.col("line"))
    events = client_events(lines).select(
        *KEY, "client", "logged_at", F.get(A.request_tokens(p), 1).alias("path"), A.piece(p, 3, 4).alias("referer")
    )
    events = distinct_lines(events).filter(F.col("logged_at").isNotNull())
    page = F.when(F.col("path").isNotNull(), F.struct("logged_at", *KEY, "path", "referer"))
    runs = with_time_bucket(events, "logged_at", gap_minutes).groupBy("client", BUCKET).agg(
        *run_columns("logged_at"), F.min(page).alias("landing"), F.count("path").alias("pages")
    )
    sessions = merge_runs(runs, "client", gap_minutes).groupBy("client", "session_start").agg(
        F.min("landing").alias("landing"), F.sum("pages").alias("pages")
    )
    landed = sessions.filter(F.col("landing").isNotNull()).select(
        F.col("landing.path").alias("landing_path"), referer_host(F.col("landing.referer")).alias("source"), "pages"
    )
    return landed.groupBy("landing_path", "source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("pages") == 1).alias("bounces"),
        F.sum("pages").cast("bigint").alias("page_lines"),
    )
