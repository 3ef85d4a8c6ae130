"""Boilerplate lines: text lines that many different sites carry.

Each line is reduced to a 64-bit hash. A HyperLogLog sketch of the sites that show it
merges in the map tasks and again after the shuffle, so a line on every page costs one
small row per task. Only lines whose estimate lies near the threshold have their sites
counted exactly. Lines with enough sites are boilerplate and leave every document,
except documents that consist mostly of such lines and are near copies of another one:
those are left to document-level deduplication, which keeps one of them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.llm.near_duplicates import similar_pairs, with_near_copy
from loglex.llm.tables import broadcast_if_small, saved

#: log2 of the registers of a line's sketch: a relative standard error of about 6.5%.
SKETCH_LG_K = 8
#: Estimates this far from the threshold, as a share of it, are settled by an exact count.
DOUBT = 0.4
#: Near copies have this much of their shingles of ``WIDTH`` words in common, in percent.
ALIKE = 80
WIDTH = 5
#: A near copy of a text that is mostly boilerplate has at least this part of the same share.
PARTNER = 0.4
#: A text is first compared with this many of those that have one of its rarest boilerplate lines.
HUBS = 8


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The hashes of lines shown by at least ``min_sites`` sites (line_key, sites).

    ``lines`` has line_key and site. The site count is the sketch's estimate, or exact
    where the estimate is within ``DOUBT`` of the threshold.
    """
    estimates = saved(
        lines.groupBy("line_key")
        .agg(F.hll_sketch_agg("site", SKETCH_LG_K).alias("sketch"))
        .select("line_key", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - DOUBT)),
        "line-spread",
    )
    clear = estimates.where(F.col("sites") > min_sites * (1 + DOUBT))
    doubtful = estimates.where(F.col("sites") <= min_sites * (1 + DOUBT)).select("line_key")
    exact = (
        lines.join(doubtful, "line_key", "left_semi")
        .distinct()
        .groupBy("line_key")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return clear.unionByName(exact)


def recurring(texts: DataFrame) -> DataFrame:
    """The _row_key of every text that asks and is a near copy of another one.

    ``texts`` has _row_key, text, _spread (its boilerplate lines) and asks. For each of its two
    rarest boilerplate lines, a text is first compared with the ``HUBS`` longest texts that have
    the line among their own rarest, which finds most copies. A text that is like none of these
    is looked for among all others by its rarest shingles, so no copy is missed.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"\s+", " ")), " ")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WIDTH + 1, F.lit(1)))
    shingles = F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WIDTH)))))
    rows = saved(
        texts.dropDuplicates(["_row_key"]).withColumn("words", words).select("_row_key", "_spread", "asks", shingles.alias("shingles"))
        .withColumn("class_id", F.xxhash64("shingles")),
        "boilerplate-texts",
    )
    classes = saved(
        rows.groupBy("class_id").agg(
            F.count("*").alias("n"), F.any_value("shingles").alias("shingles"), F.any_value("_spread").alias("lines")
        ),
        "boilerplate-classes",
    )
    sets = classes.select("class_id", "shingles")
    lines = classes.select("class_id", F.size("shingles").alias("size"), F.explode("lines").alias("line"))
    shared = lines.groupBy("line").agg(F.count("*").alias("frequency")).where("frequency > 1")
    rarest = F.row_number().over(Window.partitionBy("class_id").orderBy("frequency", "line"))
    rare = saved(lines.join(shared, "line").withColumn("rank", rarest).where("rank <= 2").drop("rank"), "rare-lines")
    first = F.row_number().over(Window.partitionBy("line").orderBy(F.desc("size"), "class_id"))
    hubs = rare.withColumn("rank", first).where(F.col("rank") <= HUBS).select("line", F.col("class_id").alias("hub"))
    met = rare.join(hubs, "line").where("class_id != hub").select(F.least("class_id", "hub").alias("a"), F.greatest("class_id", "hub").alias("b"))
    links = saved(similar_pairs(met.distinct(), sets, ALIKE), "boilerplate-links")

    found = links.select(F.explode(F.array("a", "b")).alias("class_id")).union(classes.where("n > 1").select("class_id")).distinct()
    unmatched = rows.where("asks").select("class_id").distinct().join(found, "class_id", "left_anti")
    copies = found.union(with_near_copy(unmatched, sets, ALIKE))
    return saved(rows.where("asks").join(copies, "class_id", "left_semi").select("_row_key"), "boilerplate-copies")


def drop_spread_lines(documents: DataFrame, min_sites: int = 8, min_words: int = 1, max_share: float = 0.5) -> DataFrame:
    """Remove boilerplate lines from ``documents`` (doc_id, text, source, any others).

    A boilerplate line has a letter or digit and at least ``min_words`` words and stands,
    blanks at its ends aside, in documents of at least ``min_sites`` sites (values of source; null is one
    unnamed site). A document in which such lines make up more than ``max_share`` of
    all characters is left whole if it is a near copy of another document.

    Returns every input row with its columns, text without the removed lines, and
    n_lines, n_spread (boilerplate lines found) and n_removed. Null texts stay null
    and empty ones empty, with no spread lines. Repeated rows are treated alike.
    """
    rows = documents.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    lines = (
        rows.select("_row_key", F.coalesce("source", F.lit("")).alias("site"), F.length("text").alias("of"), F.explode(F.split("text", "\n")).alias("line"))
        .select("_row_key", "site", "of", F.length("line").alias("length"), F.trim(F.regexp_replace("line", "\r$", "")).alias("line"))
        .where(F.col("line").rlike(rf"^(?:\S+\s+){{{min_words - 1}}}\S") & F.col("line").rlike(r"[\p{L}\p{N}]"))
        .select("_row_key", "site", "of", "length", F.xxhash64("line").alias("line_key"))
    )
    lines = saved(lines, "line-keys")
    spread = saved(spread_lines(lines.select("line_key", "site"), min_sites).select("line_key"), "spread-lines")
    in_lines = F.sum(F.col("length") + 1)
    found = saved(
        lines.join(spread, "line_key").groupBy("_row_key").agg(
            F.collect_set("line_key").alias("_spread"), (F.any_value("of") - in_lines < (1 - PARTNER * max_share) * F.any_value("of")).alias("much")
        ),
        "documents-with-spread-lines",
    )

    def is_spread(line):
        return F.array_contains("_spread", F.xxhash64(F.trim(F.regexp_replace(line, "\r$", ""))))

    all_lines = F.split("text", "\n")
    kept = F.array_join(F.filter(all_lines, lambda line: ~is_spread(line)), "\n")

    def marked(some: DataFrame) -> DataFrame:
        # Both sides grow with the documents, so neither is sent to every task.
        return (
            some.join(found.drop("much").hint("merge"), "_row_key", "left")
            .withColumn("_kept", F.when(F.col("_spread").isNotNull(), kept))
            .withColumn("n_lines", F.coalesce(F.size(all_lines), F.lit(0)))
            .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")))
            .withColumn(
                "n_spread",
                F.when(F.col("_spread").isNull(), 0).otherwise(F.size(F.filter(all_lines, is_spread))),
            )
        )

    mostly = F.length("_kept") < (1 - max_share) * F.length("text")
    # The lengths of the lines tell which texts can matter, so that the others stay where they are.
    much = rows.join(broadcast_if_small(found.where("much").select("_row_key")), "_row_key", "left_semi")
    texts = marked(much).where(F.length("_kept") < (1 - PARTNER * max_share) * F.length("text"))
    copies = recurring(texts.select("_row_key", "text", "_spread", mostly.alias("asks"))).withColumn("_is_copy", F.lit(True))
    cut = F.col("_kept").isNotNull() & F.col("_is_copy").isNull()
    return (
        marked(rows).join(copies, "_row_key", "left")
        .withColumn("n_removed", F.when(cut, F.col("n_spread")).otherwise(0))
        .withColumn("text", F.when(cut, F.col("_kept")).otherwise(F.col("text")))
        .drop("_row_key", "_spread", "_kept", "_is_copy")
    )
