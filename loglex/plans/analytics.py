"""Model-based jobs over the access log and the corpus: language labels, link rank,
behaviour clusters, crawler scores and traffic anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglex.operators import behaviour as B
from loglex.operators import graph as G
from loglex.operators import language as LG
from loglex.sources import tables


def language_id_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(corpus_file, line_no, lang_pred) for unlabelled lines with text."""
    return LG.label_unlabelled(tables.corpus_lines(spark, tables_dir))


def language_id_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(lines, correct, accuracy) on a held-out fifth of the labelled files."""
    return LG.holdout_accuracy(tables.corpus_lines(spark, tables_dir))


def referer_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, rank, in_weight, iterations): PageRank of referer-to-path links."""
    return G.link_rank(G.referer_edges(tables.access_lines(spark, tables_dir)))


def client_traffic_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return B.traffic_clusters(tables.access_lines(spark, tables_dir), k)


def crawler_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.crawler_scores(tables.access_lines(spark, tables_dir))


def traffic_anomaly_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.anomaly_minutes(tables.access_lines(spark, tables_dir))
