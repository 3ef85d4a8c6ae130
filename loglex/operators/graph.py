"""Link importance of site paths: PageRank over the referer-to-path graph.

An edge runs from the path of a line's referer URL to the path it requested,
weighted by the number of such lines (query strings dropped on both sides). Ranks
are iterated with DataFrame joins and aggregates until the largest change falls
under a tolerance; each iteration needs only one small action (the dangling mass
and the change). The lineage is cut every few iterations with a reliable
checkpoint into the session's checkpoint folder, so a lost executor does not
replay every earlier iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.session import checkpoint_root

URL_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)"


def referer_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(src, dst, weight): referer path -> requested path, counted over lines."""
    p = A.pieces(F.col(line_col))
    referer = A.piece(p, 3, 4)
    path = F.get(A.request_tokens(p), 1)
    edges = lines.select(
        F.regexp_extract(referer, URL_PATH, 1).alias("src"),
        F.substring_index(path, "?", 1).alias("dst"),
    ).filter((F.col("src") != "") & F.col("dst").startswith("/"))
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def link_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(path, rank, in_weight, iterations) with ranks summing to 1.

    The iteration ends when no rank changes by more than ``tolerance`` times the mean
    rank. Each step shrinks the summed change by ``damping``, so it always ends.
    Dangling paths (no outgoing edge) spread their rank evenly over all paths.
    Each iteration's ranks are checkpointed (one small row per path), and the
    change and the dangling mass come from one aggregate over them.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("share")).checkpoint()
    paths = edges.select(F.col("src").alias("path")).union(edges.select(F.col("dst").alias("path"))).distinct()
    has_out = out.select(F.col("src").alias("path"), F.lit(True).alias("has_out"))
    nodes = paths.join(has_out, "path", "left").select("path", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("path", F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("in_weight"),
                            F.lit(0).alias("iterations"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    iterations = 0
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        incoming = ranks.join(norm, ranks["path"] == norm["src"]).groupBy(F.col("dst").alias("path")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("_in")
        )
        new = nodes.join(incoming, "path", "left").select(
            "path", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
        ).checkpoint()
        stats = new.join(ranks.select("path", F.col("rank").alias("_old")), "path").agg(
            F.max(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks, dangling, iterations = new, stats["dangling"] or 0.0, iterations + 1
        if stats["delta"] < tolerance / n:
            break
    in_weight = edges.groupBy(F.col("dst").alias("path")).agg(F.sum("weight").cast("bigint").alias("in_weight"))
    return ranks.join(in_weight, "path", "left").select(
        "path", "rank", F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
        F.lit(iterations).alias("iterations"),
    )
