"""Client behaviour: per-client request features, behaviour clusters, crawler
scores, and minutes whose traffic departs from the daily and weekly baseline.

Features are one aggregate per client (partial aggregation absorbs a client that
sends a large share of the lines). Clustering uses MLlib's distributed k-means on
standardized features; the anomaly baseline is a multiplicative model of the mean
rate per minute, an hour-of-day profile and a day-of-week profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.session import checkpoint_root
from loglex.operators.access_log import parse_access_log

# Agent words that mark automated clients (case-insensitive).
CRAWLER_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|fetch|python|curl|wget|httpclient|scrapy|feed)"
STATIC_PATH_PATTERN = r"(?i)\.(css|js|png|gif|jpe?g|ico|svg|woff2?)(\?|$)|^/static/|^/images/"

# A silence is scored as an outage for this many days after the last day with lines.
QUIET_DAYS = 7

FEATURES = ["log_hits", "post_share", "head_share", "error_share", "static_share", "log_mean_bytes", "path_variety", "night_share"]


def client_features(lines: DataFrame) -> DataFrame:
    """One row per client: counts, shares and rates describing its requests."""
    log = parse_access_log(lines).withColumn("_agent", A.piece(A.pieces(F.col("line")), 5, 6)).withColumn(
        "_local", A.local_time(F.col("line"))
    )
    log = log.filter(F.col("client").isNotNull())
    is_error = F.coalesce(F.col("status").rlike(r"^[45][0-9]{2}\z"), F.lit(False))
    per_client = log.groupBy("client").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("method") == "POST").alias("posts"),
        F.count_if(F.col("method") == "HEAD").alias("heads"),
        F.count_if(is_error).alias("errors"),
        F.count_if(F.coalesce(F.col("path").rlike(STATIC_PATH_PATTERN), F.lit(False))).alias("static_hits"),
        F.count_if(F.coalesce(F.col("path").startswith("/robots.txt"), F.lit(False))).alias("robots_hits"),
        F.count_if(F.coalesce(F.col("_agent").rlike(CRAWLER_AGENT_PATTERN), F.lit(False))).alias("bot_agent_hits"),
        F.count_if(F.hour("_local") < 6).alias("night_hits"),
        F.avg("bytes").alias("mean_bytes"),
        F.approx_count_distinct("path").alias("distinct_paths"),
    )
    h = F.col("hits")
    return per_client.select(
        "client", "hits", "robots_hits", "bot_agent_hits",
        F.log1p(h).alias("log_hits"),
        (F.col("posts") / h).alias("post_share"),
        (F.col("heads") / h).alias("head_share"),
        (F.col("errors") / h).alias("error_share"),
        (F.col("static_hits") / h).alias("static_share"),
        F.log1p(F.coalesce("mean_bytes", F.lit(0.0))).alias("log_mean_bytes"),
        (F.col("distinct_paths") / h).alias("path_variety"),
        (F.col("night_hits") / h).alias("night_share"),
    )


def traffic_clusters(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """(client, cluster, hits, features...): k-means on standardized client features."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(lines.sparkSession)
    feats = client_features(lines).checkpoint()  # read again by every step of the fit
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("client", F.col("cluster").cast("int"), "hits", *FEATURES)


def crawler_scores(lines: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(client, hits, score, is_crawler, ...): a 0..1 likelihood of automation.

    Weighted evidence: a self-declared bot agent (0.5), asking for robots.txt
    (0.2), few static assets among many requests (0.15), many HEAD requests
    (0.1) and night-time activity (0.05).
    """
    f = client_features(lines)
    agent = F.col("bot_agent_hits") / F.col("hits")
    robots = F.when(F.col("robots_hits") > 0, 1.0).otherwise(0.0)
    few_assets = F.when(F.col("hits") >= 5, 1.0 - F.col("static_share")).otherwise(0.0)
    score = 0.5 * agent + 0.2 * robots + 0.15 * few_assets + 0.1 * F.col("head_share") + 0.05 * F.col("night_share")
    return f.select(
        "client", "hits", "bot_agent_hits", "robots_hits", "static_share", "head_share",
        score.alias("score"), (score >= threshold).alias("is_crawler"),
    )


def anomaly_minutes(lines: DataFrame, z_threshold: float = 4.0, min_excess: float = 3.0) -> DataFrame:
    """(minute, hits, expected, z_score, direction) for minutes departing from the
    baseline by more than ``z_threshold`` Poisson standard deviations and by at
    least ``min_excess`` lines (so a single line in a quiet minute is no alarm).

    Minutes without lines are scored too, on every day with lines and the
    ``QUIET_DAYS`` after it. A single line with a junk date, centuries off, thus adds
    a few days of minutes and not all those in between.
    """
    minute = F.date_trunc("minute", A.logged_at(F.col("line"))).cast("timestamp_ntz")
    counts = lines.select(minute.alias("minute")).filter(F.col("minute").isNotNull()).groupBy("minute").agg(
        F.count(F.lit(1)).alias("hits")
    )
    checkpoint_root(lines.sparkSession)
    counts = counts.checkpoint()
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    since = F.timestamp_diff("MINUTE", epoch, F.col("minute"))
    bounds = counts.agg(F.min(since).alias("lo"), F.max(since).alias("hi")).first()
    if bounds["lo"] is None:
        return counts.select(
            "minute", "hits", F.lit(0.0).alias("expected"), F.lit(0.0).alias("z_score"), F.lit("").alias("direction")
        )
    day = F.floor(since / F.lit(1440))
    days = counts.select(day.alias("day")).distinct()
    days = days.select(F.explode(F.sequence("day", F.col("day") + QUIET_DAYS)).alias("day")).distinct()
    minutes = days.select(F.explode(F.sequence(F.col("day") * 1440, F.col("day") * 1440 + 1439)).alias("id"))
    minutes = minutes.filter(F.col("id").between(bounds["lo"], bounds["hi"]))
    grid = minutes.select(F.timestamp_add("MINUTE", F.col("id").cast("int"), epoch).alias("minute"))
    full = grid.join(counts, "minute", "left").select("minute", F.coalesce("hits", F.lit(0)).alias("hits"))
    mean = full.agg(F.avg("hits")).first()[0]
    hourly = full.groupBy(F.hour("minute").alias("_h")).agg((F.avg("hits") / F.lit(mean)).alias("_fh"))
    weekly = full.groupBy(F.dayofweek("minute").alias("_d")).agg((F.avg("hits") / F.lit(mean)).alias("_fd"))
    scored = (
        full.withColumn("_h", F.hour("minute")).withColumn("_d", F.dayofweek("minute"))
        .join(hourly, "_h").join(weekly, "_d")
        .withColumn("expected", F.lit(mean) * F.col("_fh") * F.col("_fd"))
        .withColumn("z_score", (F.col("hits") - F.col("expected")) / F.sqrt(F.greatest(F.col("expected"), F.lit(1e-9))))
    )
    excess = F.abs(F.col("hits") - F.col("expected"))
    flagged = scored.filter((F.abs("z_score") > z_threshold) & (excess >= min_excess))
    return flagged.select(
        "minute", "hits", "expected", "z_score",
        F.when(F.col("z_score") > 0, "high").otherwise("low").alias("direction"),
    )
