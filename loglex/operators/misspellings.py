"""Rare words of the corpus that are probably misspelt, each with the word probably meant.

Two words at most two edits apart become equal when up to two letters are deleted from each.
Rare and frequent words are joined on what is left after such deletions, so only words that
can be close meet. Long words have too many deletions: these are cut in three, and one of
the parts must then stand unchanged, at most two places off, in the other word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.operators.word_index import terms_of
from loglex.session import stored

#: Words up to this length are joined on deletions, longer ones on their parts.
SHORT = 24
EDITS = 2


def _without_one(words: Column) -> Column:
    """``words`` and all results of deleting one character from one of them."""

    def cuts(word: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(word))
        return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))

    return F.array_distinct(F.concat(words, F.flatten(F.transform(words, cuts))))


def deletion_keys(word: Column) -> Column:
    """What is left of a word after deleting up to ``EDITS`` characters."""
    return _without_one(_without_one(F.array(word)))


def part_keys(word: Column, length: Column, shifts: range) -> Column:
    """The three parts of a word of the given length, read up to some places off."""
    size = F.floor(length / 3).cast("int")
    starts = [(k, k * size + 1) for k in range(3)]
    return F.array(*(F.concat_ws(":", length, F.lit(k), F.substring(word, at + shift, size)) for k, at in starts for shift in shifts))


def likely_misspellings(lines: DataFrame, least_letters: int = 5, ratio: int = 100) -> DataFrame:
    """(term, suggestion, distance, occurrences, suggestion_occurrences): words with another one
    at most two edits away that occurs at least ``ratio`` times as often.

    Terms of fewer than ``least_letters`` characters, or with a digit, take no part. The
    nearest such word is suggested, then the most frequent, then the smallest.
    """
    terms = terms_of(lines).where((F.length("term") >= least_letters) & ~F.col("term").rlike(r"\p{Nd}"))
    counts = stored(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    most = counts.agg(F.max("n")).first()[0] or 0
    rare = counts.where(F.col("n") * ratio <= most)
    frequent = counts.where(F.col("n") >= ratio).select(F.col("term").alias("suggestion"), F.col("n").alias("suggestion_n"))
    length, other = F.length("term"), F.length("suggestion")
    short = rare.where(length <= SHORT + EDITS).withColumn("key", F.explode(deletion_keys(F.col("term"))))
    near = short.join(frequent.where(other <= SHORT).withColumn("key", F.explode(deletion_keys(F.col("suggestion")))), "key")
    lengths = F.explode(F.sequence(length - EDITS, length + EDITS))
    long = rare.where(length > SHORT - EDITS).withColumn("_length", lengths)
    long = long.withColumn("key", F.explode(part_keys(F.col("term"), F.col("_length"), range(-EDITS, EDITS + 1)))).drop("_length")
    near = near.union(long.join(frequent.where(other > SHORT).withColumn("key", F.explode(part_keys(F.col("suggestion"), other, range(1)))), "key"))
    close = (
        near.where(F.col("suggestion_n") >= ratio * F.col("n"))
        .drop("key")
        .distinct()
        .withColumn("distance", F.levenshtein("term", "suggestion", EDITS))
        .where("distance > 0")
    )
    best = F.min(F.struct("distance", (-F.col("suggestion_n")).alias("n"), "suggestion")).alias("best")
    return close.groupBy("term", F.col("n").alias("occurrences")).agg(best).select(
        "term", "best.suggestion", "best.distance", "occurrences", (-F.col("best.n")).alias("suggestion_occurrences")
    )
