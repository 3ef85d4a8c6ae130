"""Language identification from character trigram profiles (multinomial naive Bayes).

Training counts trigrams of the words of labelled lines, each word padded with one
blank on both sides, case and Unicode kept. A line is scored per language by the
add-one-smoothed log-likelihood of its trigrams. Scoring needs only the
(trigram, language) pairs seen in training: the unseen rest adds the language's
default log-probability once per trigram occurrence, so no line is paired with
every language and nothing is cross-joined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglex.functions import text as T
from loglex.session import checkpoint_root

HAS_TEXT = r"[^ \t\n\x0B\f\r]"


def trigrams(text: Column) -> Column:
    """All trigrams of a text's padded words, in order."""
    padded = F.transform(T.words(text), lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    return F.flatten(F.transform(padded, lambda w: T.word_ngrams(w, 3)))


def trigrams_of(df: DataFrame, keys: list[str], text_col: str = "line") -> DataFrame:
    """(keys..., ngram, n): trigram occurrences per key, pre-aggregated."""
    grams = df.select(*keys, F.explode(trigrams(F.col(text_col))).alias("ngram"))
    return grams.groupBy(*keys, "ngram").agg(F.count(F.lit(1)).alias("n"))


def train(labelled: DataFrame, label_col: str = "lang", text_col: str = "line") -> tuple[DataFrame, dict]:
    """Model rows (ngram, lang, delta) and per-language default log-probabilities.

    delta = log P(ngram | lang) - default(lang), for trigrams seen with the label.
    The per-language totals are one row per label, collected to build the defaults.
    """
    checkpoint_root(labelled.sparkSession)
    counts = trigrams_of(labelled, [label_col], text_col).withColumnRenamed(label_col, "lang").checkpoint()
    vocab = counts.select("ngram").distinct().count()
    totals = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    defaults = {lang: -math.log(total + vocab) for lang, total in totals.items()}
    # log P(g | lang) = log(n + 1) + default(lang), so the difference is log(n + 1).
    model = counts.select("ngram", "lang", F.log(F.col("n") + 1).alias("delta"))
    return model, defaults


def predict(df: DataFrame, model: DataFrame, defaults: dict, keys: list[str], text_col: str = "line") -> DataFrame:
    """(keys..., lang_pred): the label with the highest log-likelihood per row.

    Trigrams are not counted per row first: few repeat within a line, and a task would
    have to hold those of all its lines.
    """
    grams = df.select(*keys, F.explode(trigrams(F.col(text_col))).alias("ngram"))
    per_row = df.groupBy(*keys).agg(F.sum(F.size(trigrams(F.col(text_col)))).alias("_total"))
    partial = (
        grams.join(model, "ngram")
        .groupBy(*keys, "lang")
        .agg(F.sum("delta").alias("_s"))
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("lang", "_s"))).alias("_partial"))
    )
    langs = sorted(defaults)
    scored = df.select(*keys).join(per_row, keys, "left").join(partial, keys, "left")
    total = F.coalesce(F.col("_total"), F.lit(0))
    scores = [
        F.struct(
            (total * F.lit(defaults[lang]) + F.coalesce(F.col("_partial")[F.lit(lang)], F.lit(0.0))).alias("score"),
            F.lit(lang).alias("lang"),
        )
        for lang in langs
    ]
    return scored.select(*keys, F.greatest(*scores)["lang"].alias("lang_pred"))


def label_unlabelled(corpus: DataFrame, keys=("corpus_file", "line_no")) -> DataFrame:
    """Train on labelled lines; label every unlabelled line that has text."""
    keys = list(keys)
    model, defaults = train(corpus.filter(F.col("lang").isNotNull()))
    targets = corpus.filter(F.col("lang").isNull() & F.col("line").rlike(HAS_TEXT))
    return predict(targets, model, defaults, keys)


def holdout_accuracy(corpus: DataFrame, folds: int = 5, min_words: int = 5) -> DataFrame:
    """Train without one fifth of the labelled files (chosen by file hash) and report
    how many held-out lines of at least ``min_words`` words get their file's label."""
    labelled = corpus.filter(F.col("lang").isNotNull())
    # Every fifth labelled file in hash order is held out. The ranking window runs
    # over the list of distinct files (one small row per file), not over lines.
    files = labelled.select("corpus_file").distinct()
    ranked = files.withColumn("_r", F.row_number().over(Window.orderBy(F.xxhash64("corpus_file"), "corpus_file")))
    # Sent to every task, so that the lines of a large file don't have to meet in one.
    held_files = F.broadcast(ranked.filter(F.col("_r") % folds == 0).select("corpus_file"))
    model, defaults = train(labelled.join(held_files, "corpus_file", "left_anti"))
    test = labelled.join(held_files, "corpus_file", "left_semi").filter(F.size(T.words(F.col("line"))) >= min_words)
    predicted = predict(test, model, defaults, ["corpus_file", "line_no"]).join(
        test.select("corpus_file", "line_no", "lang"), ["corpus_file", "line_no"]
    )
    return predicted.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lang_pred") == F.col("lang")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("lines")).cast("double"))
