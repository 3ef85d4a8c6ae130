"""Phrase search over the corpus: a written index of terms and their places, and ranked answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.operators.aggregate import top_k_per_group
from loglex.operators.word_index import TERM_PATTERN

LINE = ["corpus_file", "line_no"]


def _places(rows: DataFrame, keep: Sequence[str], text: str) -> DataFrame:
    """One row per term of ``text``, in lower case, with its place from 0 and how many there are."""
    terms = rows.select(*keep, F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0).alias("_all"))
    each = terms.select(*keep, F.size("_all").alias("terms"), F.posexplode("_all").alias("place", "_term"))
    return each.select(*keep, "terms", "place", F.lower("_term").alias("term"))


def write_phrase_index(lines: DataFrame, path: str) -> None:
    """Write the index of ``lines`` (corpus_file, line_no, line) into the new folder ``path``.

    ``postings`` has the places of each term in each line, in order of term, so that a search
    reads only the files with its terms. ``totals`` has the number of lines and terms.
    """
    places = _places(lines, LINE, "line")
    postings = places.groupBy("term", *LINE, "terms").agg(F.sort_array(F.collect_list("place")).alias("places"))
    postings.repartitionByRange("term", *LINE).sortWithinPartitions("term", *LINE).write.parquet(f"{path}/postings")
    first = places.where("place = 0")
    first.agg(F.count(F.lit(1)).alias("lines"), F.avg("terms").alias("mean_terms")).write.parquet(f"{path}/totals")


def search_phrases(lines: DataFrame, index: str, phrases: Sequence[str], k: int = 10) -> DataFrame:
    """(phrase, rank, corpus_file, line_no, line, score): the best ``k`` lines for each phrase.

    A line matches if the phrase's terms stand in it one after another. The score is that of
    Okapi BM25 with the phrase as one term. Equal scores go by file and line number. Only the
    postings of the phrases' terms are read; ``lines`` gives the text of the lines found.
    """
    spark = lines.sparkSession
    asked = _places(spark.createDataFrame([(x,) for x in dict.fromkeys(phrases)], "phrase string"), ["phrase"], "phrase")
    asked = asked.select("phrase", "term", F.col("place").alias("at"), F.col("terms").alias("size"))
    terms = sorted({r.term for r in asked.select("term").collect()})  # as few as the caller has named
    postings = spark.read.parquet(f"{index}/postings").where(F.col("term").isin(terms))
    starts = postings.join(F.broadcast(asked), "term").select("phrase", "size", *LINE, "terms", "at", F.explode("places").alias("place"))
    starts = starts.groupBy("phrase", "size", *LINE, "terms", (F.col("place") - F.col("at")).alias("start")).agg(F.count(F.lit(1)).alias("n"))
    found = starts.where("n = size").groupBy("phrase", *LINE, "terms").agg(F.count(F.lit(1)).alias("f"))
    matches = found.groupBy("phrase").agg(F.count(F.lit(1)).alias("m"))
    totals = spark.read.parquet(f"{index}/totals").first()
    m, f = F.col("m"), F.col("f")
    rarity = F.ln(1 + (F.lit(totals["lines"]) - m + 0.5) / (m + 0.5))
    score = F.round(rarity * 2.2 * f / (f + 0.3 + 0.9 * F.col("terms") / F.lit(totals["mean_terms"])), 6)
    scored = found.join(matches, "phrase").withColumn("score", score)
    best = top_k_per_group(scored, ["phrase"], [F.desc("score"), *map(F.col, LINE)], k)
    return lines.select(*LINE, "line").join(best, LINE).select("phrase", "rank", *LINE, "line", "score")
