"""Passages that corpus files have in common, found by runs of neighbouring terms.

Files are cut into blocks of lines and of terms that overlap by one run, so a long file is
the work of many tasks. Runs are compared by a 128-bit hash. Passages with the same text are
looked up once, so a notice that stands in every file costs one row per file, not one per
pair of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglex.operators.word_index import TERM_PATTERN
from loglex.session import stored

#: Terms in a run, and how many lines, or terms, of a file one task handles together.
RUN = 8
BLOCK = 10_000


def numbered_terms(lines: DataFrame) -> DataFrame:
    """(corpus_file, number, line_no, term): all terms of each file in order, from 1."""
    terms = lines.select("corpus_file", "line_no", F.floor(F.col("line_no") / BLOCK).alias("block"), F.regexp_extract_all("line", F.lit(TERM_PATTERN), 0).alias("terms"))
    size = F.size("terms")
    blocks = terms.groupBy("corpus_file", "block").agg(F.sum(size).alias("n"))
    earlier = Window.partitionBy("corpus_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("corpus_file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    above = Window.partitionBy("corpus_file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = terms.withColumn("above", F.coalesce(F.sum(size).over(above), F.lit(0))).join(blocks, ["corpus_file", "block"])
    each = placed.select("corpus_file", "line_no", (F.col("ahead") + F.col("above") + 1).alias("first"), F.posexplode("terms").alias("place", "term"))
    return each.select("corpus_file", (F.col("first") + F.col("place")).alias("number"), "line_no", F.lower("term").alias("term"))


def runs(terms: DataFrame) -> DataFrame:
    """(corpus_file, number, first_line, last_line, run): every run of ``RUN`` terms by its first one."""
    own = F.floor(F.col("number") / BLOCK)
    blocks = F.when(F.col("number") % BLOCK < RUN - 1, F.array(own, own - 1)).otherwise(F.array(own))
    dealt = terms.select("*", own.alias("own"), F.explode(blocks).alias("block"))
    ahead = Window.partitionBy("corpus_file", "block").orderBy("number")
    following = [F.lead("term", k).over(ahead) for k in range(RUN)]
    seen = dealt.select(
        "corpus_file", "number", "own", "block", F.col("line_no").alias("first_line"),
        F.lead("line_no", RUN - 1).over(ahead).alias("last_line"),
        F.struct(F.xxhash64(*following).alias("a"), F.xxhash64(F.lit(RUN), *following).alias("b")).alias("run"),
    )
    return seen.where("own = block AND last_line IS NOT NULL").drop("own", "block")


def _joined(rows: DataFrame, keys: list[str], first: Column, last: Column, name: str) -> DataFrame:
    """``rows`` with the first number of their stretch as ``name``: it ends where the next row
    starts more than ``RUN`` after the last number so far."""
    order = Window.partitionBy(*keys).orderBy(first)
    before = F.lag(last).over(order)
    return rows.withColumn("_begin", F.when(before.isNull() | (first - before > RUN), first)).withColumn(name, F.max("_begin").over(order)).drop("_begin")


def shared_passages(lines: DataFrame) -> DataFrame:
    """(corpus_file, start_term, terms, first_line, last_line, other_files): the longest stretches
    of terms of each file in which every term belongs to a run that another file has too.

    other_files is the number of other files that have a run of the passage.
    """
    found = stored(runs(numbered_terms(lines)), "term-runs")
    holders = found.groupBy("run").agg(F.min("corpus_file").alias("one"), F.max("corpus_file").alias("other"))
    shared = stored(found.join(holders.where("one != other").select("run"), "run"), "shared-runs")
    # Runs up to RUN apart cover a stretch of terms without a gap. Stretches are found within
    # blocks first, and the few of each file are then put together.
    piece = ["corpus_file", "block", "piece"]
    dealt = shared.withColumn("block", F.floor(F.col("number") / BLOCK))
    marked = _joined(dealt, ["corpus_file", "block"], F.col("number"), F.col("number"), "piece")
    pieces = marked.groupBy(*piece).agg(
        F.max("number").alias("last"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.count("*").alias("n"),
        F.min("run").alias("least"),
        *(F.sum(F.col(f"run.{x}").cast("decimal(20, 0)")).alias(x) for x in "ab"),
    )
    pieces = stored(_joined(pieces, ["corpus_file"], F.col("piece"), F.col("last"), "start_term"), "passage-pieces")
    passage = ["corpus_file", "start_term"]
    text = F.struct(F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"), F.min("least").alias("least"))
    passages = pieces.groupBy(*passage).agg(
        (F.max("last") + RUN - F.col("start_term")).alias("terms"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        text.alias("text"),
    )
    passages = stored(passages, "passages")
    texts = passages.groupBy("text").agg(F.min(F.struct(*passage)).alias("at")).select("text", "at.*")
    held = marked.join(pieces.join(texts, passage).select(*piece, "text"), piece).select("text", "run").distinct()
    held = held.join(shared.select("run", "corpus_file").distinct(), "run")
    files = held.select("text", "corpus_file").distinct().groupBy("text").agg((F.count("*") - 1).alias("other_files"))
    return passages.join(files, "text").select(*passage, "terms", "first_line", "last_line", "other_files")
