"""Benchmark passages inside documents, found by a prefix-filtered join.

An item is cut into windows of ten consecutive words. A document holds a window only if
it holds each of its words, so one necessary word per window is enough to find every
candidate: the one with the fewest occurrences in the documents. Its place in the
document gives the only possible start of the window; starts that leave no room for the
whole window fall out, and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.llm.tables import blanks, broadcast_if_small, saved, spaced_words

WINDOW_WORDS = 10


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The distinct word windows of benchmark items: item_id, window (blank-separated).

    An item with fewer words is one window; one without words has none.
    """
    words = F.split(F.trim(spaced_words(F.col("text"))), " ")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (
        benchmark.select("item_id", words.alias("words"))
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.array_join(F.slice("words", F.col("start"), window_words), " ").alias("window"))
        .where("window != ''")
        .distinct()
    )


def rarest_words(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """For each window its rarest word in ``texts``: window_id, window, n, word, offset.

    Windows with a word that no text has cannot occur and are left out.
    """
    seen = texts.select(F.explode(F.split("words", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("seen"))
    placed = windows.select("window_id", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    return (
        placed.join(seen, "word", "left")
        .groupBy("window_id")
        .agg(
            F.min_by(F.struct("word", "offset"), F.struct(F.coalesce("seen", F.lit(0)), "offset")).alias("rarest"),
            F.min(F.coalesce("seen", F.lit(0))).alias("seen"),
            F.count("*").alias("n"),
        )
        .where("seen > 0")
        .join(windows, "window_id")
        .select("window_id", "window", F.col("n").cast("int").alias("n"), "rarest.*")
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find passages of ``benchmark`` (item_id, text) in ``documents`` (doc_id, text).

    Returns one row per document row: doc_id, n_words, n_hit (words inside any
    occurrence of a window), n_items (items with an occurring window), item_ids (as
    strings, sorted). Null and empty texts have no words and no hits; rows that repeat
    a doc_id are judged one by one. An empty benchmark hits nothing. Items without an
    item_id count as hits but are not listed.
    """
    spaced = spaced_words(F.col("text"))
    texts = saved(
        documents.select("doc_id", spaced.alias("spaced")).select(
            F.monotonically_increasing_id().alias("entry"),
            "doc_id",
            (blanks(F.col("spaced")) - 1).cast("long").alias("n_words"),
            F.trim("spaced").alias("words"),
        ),
        "document-words",
    )
    by_item = saved(item_windows(benchmark, window_words), "item-windows")
    windows = saved(by_item.select("window").distinct().select(F.monotonically_increasing_id().alias("window_id"), "window"), "windows")
    prefixes = saved(rarest_words(windows, texts), "window-prefixes")
    looked_up = broadcast_if_small(prefixes)
    placed = (
        texts.select("entry", "n_words", F.split("words", " ").alias("words"))
        .select("entry", "n_words", "words", F.posexplode("words").alias("at", "word"))
        .withColumn("first", F.lit(0))
    )
    if looked_up is prefixes:  # the words are shuffled, so each takes along only those that a window can reach
        placed = placed.withColumn("first", F.greatest(F.col("at") - window_words + 1, F.lit(0)))
        placed = placed.withColumn("words", F.slice("words", F.col("first") + 1, F.lit(2 * window_words - 1)))
    start = F.col("at") - F.col("offset")
    found = saved(
        placed.join(looked_up, "word")
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
        .where(F.array_join(F.slice("words", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("n")), " ") == F.col("window"))
        .select("entry", "window", start.alias("start"), "n"),
        "window-hits",
    )
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "n")), lambda x: F.sequence(x.start, x.start + x.n - 1)))
    hits = found.groupBy("entry").agg(F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    items = (
        found.select("entry", "window")
        .distinct()
        .join(by_item, "window")
        .groupBy("entry")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    return (
        texts.drop("words")
        .join(hits, "entry", "left")
        .join(items, "entry", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
