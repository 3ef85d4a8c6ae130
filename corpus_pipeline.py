"""From raw documents to a training corpus, in stages that are written between each other.

Every stage takes (spark, docs, sf_dir), where docs has the columns of the documents
table and sf_dir is the folder of the other tables. All but the last return these
columns; the last adds what the mix decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglex.llm.decontamination import benchmark_hits
from loglex.llm.language_profiles import UNDETERMINED, identify_languages, learn_profiles
from loglex.llm.line_spread import drop_spread_lines
from loglex.llm.mixing import mix_sources, word_count
from loglex.llm.near_duplicates import near_duplicates
from loglex.llm.queries import table
from loglex.llm.tables import broadcast_if_small, saved

#: The share of recognised labelled documents that score too low to tell a language by the score alone.
LOW_SCORES = 0.001


def without(docs: DataFrame, doc_ids: DataFrame, name: str) -> DataFrame:
    """The documents whose doc_id is not in ``doc_ids``; those without one stay."""
    return docs.join(broadcast_if_small(saved(doc_ids.distinct(), name)), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in missing languages, and drop documents whose language can't be told.

    These have no letter, or they score lower than nearly all labelled documents that are
    recognised, and no label confirms the guess. If there is no label to learn from, all
    documents with letters stay as they are.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, profiles).where(F.col("lang_pred") != UNDETERMINED)
    confirmed = F.col("lang").eqNullSafe(F.col("lang_pred"))
    least = judged.where(confirmed).agg(F.percentile_approx("score", LOW_SCORES)).first()[0]
    told = judged.where(confirmed | (F.col("score") >= F.lit(least or 0.0)))
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources repeat out of the texts; n_chars follows the text."""
    cut = drop_spread_lines(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cut.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Of rows with equal doc_id and text, one stays.
    """
    repeated = near_duplicates(docs).where("NOT kept").select("doc_id")
    same = Window.partitionBy("doc_id", "text").orderBy("doc_id")
    rest = without(docs, repeated, "near-duplicate-ids")
    return rest.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hits = benchmark_hits(docs, table(spark, sf_dir, "benchmark"))
    return without(docs, hits.where("n_hit > 0").select("doc_id"), "contaminated-ids")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that training reads, by first reading, with the time of each reading."""
    return mix_sources(docs.withColumn("size", word_count(F.col("text")))).where("taken > 0")


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and reread."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
