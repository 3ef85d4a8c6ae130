"""A training order that mixes sources to target sizes, with weights that change over time.

Each source has a target number of words, which fixes how often its documents are
taken, and a weight curve over training time. The integral of the curve is the share of
the source's target that is due by a given time; a document's place in its source,
counted in words, is turned into a position in training by inverting that integral.
Sorting all documents by position gives the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglex.llm.tables import broadcast_if_small, saved

#: Weights of the sources in name order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: For each weight, the source's rate at the start and at the end of training, on
#: average 1: heavy sources come more towards the end, light ones towards the start.
RAMPS = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5))
#: A source's documents are numbered within this many hash ranges, each by one task.
RANGES = 4096


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights=WEIGHTS) -> DataFrame:
    """Target words per source, from ``sizes`` (source, source_size): adds turn and target.

    The sources, by name with null last, get ``weights`` in turn and share ``share``
    times all words in proportion, none above ``most`` times its own words; what a
    capped source leaves goes to the others by weight. There is a level L with targets
    ``min(most * source_size, L * weight)``: with the sources sorted by the level at
    which they reach their cap, L follows from running sums at the first source that
    stays below its cap.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1)
    cap = most * F.col("source_size")
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("turn", turn)
        .withColumn("weight", weight)
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("full", F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open_weight"))
        .withColumn("open", F.when(F.col("level") <= F.col("full_at"), F.struct(F.row_number().over(filling), "level")))
        .withColumn("target", F.least(cap, F.coalesce(F.min("open").over(everything)["level"] * F.col("weight"), cap)))
        .select("source", "source_size", "turn", "target")
    )


def time_due(share: Column, start: Column, end: Column) -> Column:
    """The training time (0 to 1) by which ``share`` of a source's target is due.

    The rate runs in a straight line from ``start`` to ``end``, so what is due by time t
    is ``start * t + (end - start) * t ** 2 / 2`` of their mean; this is its inverse.
    """
    due = share * (start + end) / 2
    slope = end - start
    return F.when(slope == 0, due / start).otherwise((F.sqrt(start * start + 2 * slope * due) - start) / slope)


def word_count(text: Column) -> Column:
    """The number of words between blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, share: float = 1.5, most: float = 2.0, weights=WEIGHTS, ramps=RAMPS) -> DataFrame:
    """Mix ``documents`` (doc_id, source, size, any others) to target sizes per source.

    Returns every input row with its columns and source_size, target, taken (words the
    mix takes of it) and positions (when in training, from 0 to 1, it is read; one
    entry each time), sorted by first position with documents never taken last.

    Documents are taken whole: with r = target / source_size, each is taken floor(r)
    times and the first ones in a fixed hash order once more, until the target is met to
    within half a document. Documents of size 0 are never taken. Rows that repeat each
    other are mixed as separate documents. Null is a source of its own.
    """
    documents = documents.drop("source_size", "target", "taken", "positions")
    rows = documents.withColumn("_place", F.xxhash64("doc_id", "size")).withColumn(
        "_range", F.shiftrightunsigned("_place", 64 - RANGES.bit_length() + 1)
    )
    ranges = saved(rows.groupBy("source", "_range").agg(F.sum("size").alias("_held")), "source-ranges")
    sources = source_targets(ranges.groupBy("source").agg(F.sum("_held").alias("source_size")), share, most, weights)
    sources = broadcast_if_small(
        saved(sources.withColumn("_source_no", F.monotonically_increasing_id()).withColumnRenamed("source", "_name"), "source-targets")
    )
    of_source = F.col("source").eqNullSafe(F.col("_name"))
    earlier = Window.partitionBy("_source_no").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.join(sources.select("_name", "_source_no"), of_source)
        .withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
        .select("_source_no", "_range", "_before")
    )
    within = Window.partitionBy("_source_no", "_range").orderBy("_place", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    ratio = F.col("target") / F.col("source_size")
    extra = F.col("_start") + F.col("size") / 2 <= (F.col("_ratio") - F.floor("_ratio")) * F.col("source_size")
    ramp = F.element_at(F.array(*(F.array(*map(F.lit, r)) for r in ramps)), F.col("turn") % len(ramps) + 1)

    def position(turn: Column) -> Column:
        due = (turn * F.col("source_size") + F.col("_start")) / F.col("target")
        return time_due(due, F.element_at("_ramp", 1), F.element_at("_ramp", 2))

    return (
        rows.join(sources, of_source)
        .join(offsets, ["_source_no", "_range"])
        .withColumn("_start", start)
        .withColumn("_ratio", F.when(F.col("source_size") > 0, ratio).otherwise(0.0))
        .withColumn("_times", F.when(F.col("size") > 0, F.floor("_ratio") + extra.cast("int")).otherwise(0).cast("int"))
        .withColumn("taken", F.col("_times") * F.col("size"))
        .withColumn("_ramp", ramp)
        .withColumn(
            "positions",
            F.when(F.col("_times") > 0, F.transform(F.sequence(F.lit(0), F.col("_times") - 1), position)).otherwise(
                F.array().cast("array<double>")
            ),
        )
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "_place")
        .select(*documents.columns, "source_size", "target", "taken", "positions")
    )
