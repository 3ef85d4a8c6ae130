"""Exact copies of documents, found through an index of text keys on shared files.

A text's key is the 64-bit hash of its normalised form. The key space is cut like an
extendible hash table: a bucket holds all keys that share their leading bits, and a
bucket with more than ``capacity`` documents splits by one more bit, which doubles the
directory where needed. Tasks own ranges of buckets, and the index is written in that
order. Texts that meet under one key are compared as whole texts, so two texts that
only collide form two chain entries under the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.llm.tables import saved

KEY_BITS = 64


def normalised(text: Column) -> Column:
    """The text with every run of blanks, tabs and line ends as one blank; null is empty.

    A single blank is left as it is, so only the other runs are rewritten.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def slot_of(key: Column, depth: int) -> Column:
    """The directory slot of a key: its ``depth`` leading bits."""
    return F.shiftrightunsigned(key, KEY_BITS - depth)


def directory(keys: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """The directory of an extendible hash table: slot, depth and bucket.

    A bucket with more than ``capacity`` keys splits by one more bit, so a slot's bucket
    lies as deep as there are overfull buckets around the slot. There are at most
    ``2 ** max_depth`` slots; a bucket at the largest depth may hold more.
    """
    slots = keys.groupBy(slot_of(F.col("key"), max_depth).alias("slot")).agg(F.count("*").alias("held"))
    levels = slots.select("slot", "held", F.explode(F.sequence(F.lit(0), F.lit(max_depth - 1))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {max_depth} - depth)")
    )
    overfull = levels.groupBy("depth", "prefix").agg(F.sum("held").alias("total")).where(F.col("total") > capacity)
    return (
        levels.join(F.broadcast(overfull), ["depth", "prefix"], "left")
        .groupBy("slot")
        .agg(F.count("total").cast("int").alias("depth"))
        .withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)"))
    )


def exact_copies(
    documents: DataFrame,
    key_of: Callable[[Column], Column] = F.xxhash64,
    capacity: int = 1_000_000,
    max_depth: int = 16,
) -> DataFrame:
    """Mark the copies among ``documents`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, keep_id (smallest doc_id with the same
    text), group_size (rows with that text), kept and text_sha256 (of the normalised
    text), bucket. Exactly one row of a group is kept: of rows that repeat the
    smallest doc_id, the first in the index. Rows without doc_id come last; a group of
    such rows has a null keep_id. Null texts equal empty ones. An empty table gives an
    empty result.

    ``key_of`` maps a text to its 64-bit key.
    """
    texts = documents.select("doc_id", normalised(F.col("text")).alias("words"))
    entries = saved(
        texts.select(
            F.monotonically_increasing_id().alias("entry"),
            "doc_id",
            key_of(F.col("words")).cast("long").alias("key"),
            F.sha2("words", 256).alias("text_sha256"),
        ),
        "text-entries",
    )
    # Grouping by the text itself compares whole texts; copies meet in the map tasks first.
    chains = (
        texts.groupBy(key_of(F.col("words")).cast("long").alias("key"), "words")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("words", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    firsts = entries.groupBy("key", "text_sha256", F.col("doc_id").alias("keep_id")).agg(F.min("entry").alias("keep_entry"))
    buckets = F.broadcast(directory(entries, capacity, max_depth).select("slot", "bucket"))
    same = (
        (F.col("c.key") == F.col("f.key"))
        & (F.col("c.text_sha256") == F.col("f.text_sha256"))
        & F.col("c.keep_id").eqNullSafe(F.col("f.keep_id"))
    )
    index = saved(
        chains.alias("c")
        .join(firsts.alias("f"), same)
        .select("c.*", "f.keep_entry")
        .join(buckets, slot_of(F.col("key"), max_depth) == F.col("slot"))
        .drop("slot")
        .repartitionByRange("bucket", "key")
        .sortWithinPartitions("bucket", "key"),
        "text-index",
    )
    return entries.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("entry") == F.col("keep_entry")).alias("kept"), "text_sha256", "bucket"
    )
