"""Keyed counts and sums, and top-k selection.

Every aggregate is keyed, so input with no match gives no row rather than a zero.
Spark aggregates partially inside each task before the shuffle, so a hot key costs
one partial row per task, not one row per input line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "hits") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_under(df: DataFrame, key_value, key_name: str, name: str = "hits") -> DataFrame:
    """One total under a fixed key: one row when ``df`` has rows, none otherwise."""
    return df.groupBy(F.lit(key_value).alias(key_name)).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k in ``rank_col``.

    Planned as TakeOrderedAndProject: each task keeps its best k rows and only those
    are merged, so memory stays bounded by k whatever the input size.
    """
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # This window has no partition key, but it only sees the k rows kept above.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    shuffle (WindowGroupLimit), so a huge group sends at most k rows per task.
    """
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
