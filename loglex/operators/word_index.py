"""A search index of corpus files by word, and the words that set a file apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.operators.aggregate import top_k_per_group
from loglex.session import checkpoint_root

# A term: a maximal run of letters, combining marks and decimal digits of any script.
TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def terms_of(lines: DataFrame) -> DataFrame:
    """One row per term occurrence, in lower case: corpus_file, line_no, term."""
    found = lines.select("corpus_file", "line_no", F.explode(F.regexp_extract_all("line", F.lit(TERM_PATTERN), 0)).alias("t"))
    return found.select("corpus_file", "line_no", F.lower("t").alias("term"))


def word_index(lines: DataFrame) -> DataFrame:
    """(term, corpus_file, occurrences, lines): the numbers of the lines with the term, ascending."""
    return terms_of(lines).groupBy("term", "corpus_file").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("lines")
    )


def write_word_index(index: DataFrame, path: str) -> None:
    """Write the index in order of term, so that looking one up skips all other files."""
    index.repartitionByRange("term", "corpus_file").sortWithinPartitions("term", "corpus_file").write.parquet(path)


def look_up(index: DataFrame, word: str) -> DataFrame:
    """The rows of one word, whatever its case."""
    return index.filter(F.col("term") == F.lower(F.lit(word)))


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """(corpus_file, rank, term, occurrences, score): the k terms that set each file apart.

    The score is the term's occurrences in the file times ln(files / files with the
    term), rounded to 6 decimals; equal scores are ordered by term.
    """
    checkpoint_root(lines.sparkSession)
    counts = terms_of(lines).groupBy("corpus_file", "term").agg(F.count(F.lit(1)).alias("occurrences")).checkpoint()
    files = counts.select("corpus_file").distinct().count()
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("occurrences") * F.log(F.lit(files) / F.col("files")), 6)
    scored = counts.join(spread, "term").withColumn("score", score)
    ranked = top_k_per_group(scored, ["corpus_file"], [F.col("score").desc(), F.col("term").asc()], k)
    return ranked.select("corpus_file", "rank", "term", "occurrences", "score")
