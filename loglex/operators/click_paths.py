"""Routes that several visitors take through a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.operators.delivery import KEY, distinct_lines
from loglex.operators.sessions import BUCKET, client_events, local_runs, merge_runs
from loglex.session import stored

#: Long sessions are cut into blocks of this many pages. Blocks overlap, so no route is lost.
BLOCK = 1000
SHORTEST, LONGEST = 3, 5
RUN = ["client", BUCKET, "local_start"]


def session_pages(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The pages of each session in order: client, session_start, position (from 0), page.

    A page is a path without its query string. One that equals the page right before it
    is left out. Pages are put in order inside each hour of a client and moved on by the
    number of earlier pages, which comes from a small table of runs. So no task sorts all
    lines of a busy client.
    """
    path = F.get(A.request_tokens(A.pieces(F.col("line"))), 1)
    events = distinct_lines(client_events(lines.select(*KEY, "line")).withColumn("page", F.substring_index(path, "?", 1)).drop("line"))
    runs = local_runs(events, "client", "logged_at", gap_minutes, KEY).where("logged_at IS NOT NULL")
    runs = stored(runs, "page-runs")

    order = Window.partitionBy(*RUN).orderBy("logged_at", *KEY)
    pages = runs.where("page IS NOT NULL").withColumn("_before", F.lag("page").over(order))
    pages = pages.where("_before IS NULL OR page != _before").withColumn("_n", F.row_number().over(order))
    ends = pages.groupBy(*RUN).agg(F.min_by("page", "_n").alias("first"), F.max_by("page", "_n").alias("last"), F.max("_n").alias("n"))

    spans = merge_runs(runs.groupBy(*RUN).agg(F.max("logged_at").alias("local_end")), "client", gap_minutes)
    session = Window.partitionBy("client", "session_start").orderBy("local_start")
    repeats = F.coalesce(F.lag("last").over(session) == F.col("first"), F.lit(False)).cast("int")
    earlier = F.sum(F.col("n") - F.col("repeats")).over(session.rowsBetween(Window.unboundedPreceding, -1))
    placed = spans.join(ends, RUN).withColumn("repeats", repeats).withColumn("earlier", F.coalesce(earlier, F.lit(0)))
    placed = placed.select(*RUN, "session_start", "repeats", "earlier")
    return (
        pages.join(placed, RUN)
        .where("_n > repeats")
        .select("client", "session_start", (F.col("earlier") + F.col("_n") - F.col("repeats") - 1).alias("position"), "page")
    )


def frequent_click_paths(lines: DataFrame, least_clients: int = 3, gap_minutes: int = 30) -> DataFrame:
    """(pages, sessions, clients): sequences of three to five pages that follow one another
    in sessions of at least ``least_clients`` different clients.

    A session counts once for each sequence, however often it holds it. Repeated
    deliveries of a line count once.
    """
    block = F.floor(F.col("position") / BLOCK)
    also = F.when((F.col("position") % BLOCK < LONGEST - 1) & (block > 0), block - 1)
    pages = session_pages(lines, gap_minutes).withColumn("block", F.explode(F.array_compact(F.array(block, also))))
    ahead = Window.partitionBy("client", "session_start", "block").orderBy("position")
    following = F.collect_list("page").over(ahead.rowsBetween(0, LONGEST - 1))
    routes = pages.withColumn("_next", following).where(block == F.col("block"))
    lengths = F.sequence(F.lit(SHORTEST), F.size("_next"))
    found = routes.where(F.size("_next") >= SHORTEST).select(
        "client", "session_start", F.explode(F.transform(lengths, lambda n: F.slice("_next", 1, n))).alias("pages")
    )
    per_client = found.distinct().groupBy("pages", "client").agg(F.count(F.lit(1)).alias("n"))
    counted = per_client.groupBy("pages").agg(F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("clients"))
    return counted.where(F.col("clients") >= least_clients)
