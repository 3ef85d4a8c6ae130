"""Corpus operators: tokens, cleaning, character n-grams and word statistics.

All are built from built-in expressions (regular expressions, generators and
aggregates), so tokenizing, slicing and partial counting run in one codegen stage
per task and the shuffle carries one partial count per distinct key and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions import text as T
from loglex.operators.aggregate import top_k, top_k_per_group


def word_tokens(df: DataFrame, text_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, position (1-based) and word."""
    return df.select(*keep, F.posexplode(T.words(F.col(text_col))).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "word"
    )


def words_of(df: DataFrame, text_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence without positions."""
    return df.select(*keep, F.explode(T.words(F.col(text_col))).alias("word"))


def clean_text(df: DataFrame, text_col: str = "line", keep: Sequence[str] = (), out_col: str = "text") -> DataFrame:
    """``keep`` columns and the cleaned text (non-ASCII-alphanumerics deleted)."""
    return df.select(*keep, T.clean(F.col(text_col)).alias(out_col))


def char_ngrams(df: DataFrame, n: int, text_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per n-character slice of each cleaned word.

    Columns: ``keep``, position (1-based word number in the cleaned text), start
    (1-based offset in the word) and ngram. Words shorter than n give nothing.
    """
    n = T.check_n(n)
    cleaned_words = T.words(T.clean(F.col(text_col)))
    tokens = df.select(*keep, F.posexplode(cleaned_words).alias("pos", "word")).filter(
        F.length("word") >= n
    )
    starts = tokens.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("position"),
        "word",
        F.explode(T.ngram_starts(F.col("word"), n)).alias("start"),
    )
    return starts.select(*keep, "position", "start", F.substring("word", F.col("start"), F.lit(n)).alias("ngram"))


def ngrams_of(df: DataFrame, n: int, text_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per n-gram occurrence (no positions), the input of n-gram counts."""
    n = T.check_n(n)
    words = df.select(*keep, F.explode(T.words(T.clean(F.col(text_col)))).alias("word")).filter(
        F.length("word") >= n
    )
    starts = words.select(*keep, "word", F.explode(T.ngram_starts(F.col("word"), n)).alias("_i"))
    return starts.select(*keep, F.substring("word", F.col("_i"), F.lit(n)).alias("ngram"))


def word_count(df: DataFrame, text_col: str = "line") -> DataFrame:
    """(word, freq): occurrences of every distinct word."""
    return words_of(df, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def ngram_frequency(df: DataFrame, n: int, text_col: str = "line") -> DataFrame:
    """(ngram, freq): occurrences of every n-gram inside cleaned words."""
    return ngrams_of(df, n, text_col).groupBy("ngram").agg(F.count(F.lit(1)).alias("freq"))


def word_count_per_file(df: DataFrame, file_col: str = "corpus_file", text_col: str = "line") -> DataFrame:
    return (
        words_of(df, text_col, keep=[file_col])
        .groupBy(file_col, "word")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def ngram_frequency_per_group(df: DataFrame, n: int, group_col: str, text_col: str = "line") -> DataFrame:
    """(group, ngram, freq); a NULL group value is a group of its own."""
    return (
        ngrams_of(df, n, text_col, keep=[group_col])
        .groupBy(group_col, "ngram")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def top_words(df: DataFrame, k: int = 20, text_col: str = "line") -> DataFrame:
    """(rank, word, freq) of the k most frequent words, ties by word bytes."""
    counts = word_count(df, text_col)
    return top_k(counts, [F.col("freq").desc(), F.col("word").asc()], k).select("rank", "word", "freq")


def top_ngrams_per_group(
    df: DataFrame, n: int, group_col: str, k: int = 10, text_col: str = "line"
) -> DataFrame:
    counts = ngram_frequency_per_group(df, n, group_col, text_col)
    ranked = top_k_per_group(counts, [group_col], [F.col("freq").desc(), F.col("ngram").asc()], k)
    return ranked.select(group_col, "rank", "ngram", "freq")


def sorted_word_report(df: DataFrame, k: int = 100, text_col: str = "line") -> DataFrame:
    """(position, word, freq): the first k word counts in UTF-8 byte order of word."""
    counts = word_count(df, text_col)
    return top_k(counts, [F.col("word").asc()], k, rank_col="position").select("position", "word", "freq")


def vocabulary_per_file(df: DataFrame, file_col: str = "corpus_file", text_col: str = "line") -> DataFrame:
    """Per file: lines, blank_lines (no word), words and distinct_words.

    Words are counted over (file, word) pairs hashed on both columns, so a
    file holding a large share of the corpus is still spread over many tasks.
    """
    line_stats = df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(text_col).rlike(T.NO_WORD_PATTERN)).alias("blank_lines"),
    )
    vocabulary = (
        word_count_per_file(df, file_col, text_col)
        .groupBy(file_col)
        .agg(F.sum("freq").alias("words"), F.count(F.lit(1)).alias("distinct_words"))
    )
    totals = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("words", "distinct_words")]
    return line_stats.join(vocabulary, file_col, "left").select(file_col, "lines", "blank_lines", *totals)


def word_length_histogram(df: DataFrame, text_col: str = "line") -> DataFrame:
    """(length, words): word occurrences per length in code points."""
    return (
        words_of(df, text_col)
        .groupBy(F.length("word").cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("words"))
    )


def repeated_lines(df: DataFrame, file_col: str = "corpus_file", text_col: str = "line") -> DataFrame:
    """Line texts found in at least two distinct files: line, files, occurrences.

    Rows are first reduced to (line, file, occurrences) pairs, then counted per line;
    both steps aggregate partially, so boilerplate present in most files is cheap.
    """
    per_file = (
        df.filter(~F.col(text_col).rlike(r"^[ \t\n\x0B\f\r]*\z"))
        .groupBy(F.col(text_col).alias("line"), file_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.groupBy("line")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("occurrences"))
        .filter(F.col("files") >= 2)
    )
