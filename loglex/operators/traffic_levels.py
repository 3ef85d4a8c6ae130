"""Lasting changes in the traffic of sites."""

from __future__ import annotations

from fractions import Fraction
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions import access_log as A

#: A level lasts this many days at least.
SHORTEST = 3


def levels(counts: list[int]) -> list[int]:
    """Where the levels of a series begin, the first at 0.

    The cuts make the squared distances from each level's mean, plus a price per level,
    as small as possible. The price is half the mean squared step between neighbours times
    the logarithm of the length. Of equal totals, fewer levels and then earlier cuts win.
    """
    n = len(counts)
    if n < 2 * SHORTEST:
        return [0]
    price = Fraction(log(n) * sum((b - a) ** 2 for a, b in zip(counts, counts[1:], strict=False)) / (2 * (n - 1)))
    middle = sum(counts) // n
    sums, squares = [0], [0]
    for x in counts:
        sums.append(sums[-1] + x - middle)
        squares.append(squares[-1] + (x - middle) ** 2)
    total, square = np.array(sums, dtype=float), np.array(squares, dtype=float)
    rounding = 1e-9 * (square[-1] + 1)

    # For each end, the best way to cut all days before it: exact total, number of levels, starts.
    best: dict[int, tuple[Fraction, int, list[int]]] = {0: (Fraction(0), 0, [])}
    least = np.full(n + 1, np.inf)
    least[0] = 0
    for end in range(SHORTEST, n + 1):
        starts = np.arange(end - SHORTEST + 1)
        about = least[starts] + square[end] - square[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        close = np.flatnonzero(about <= about.min() + rounding).tolist()  # only these are compared exactly
        best[end] = min(
            (before + squares[end] - squares[k] - Fraction((sums[end] - sums[k]) ** 2, end - k) + price, parts + 1, [*cuts, k])
            for k in close
            for before, parts, cuts in [best[k]]
        )
        least[end] = float(best[end][0])
    return best[n][2]


def _levels_of_site(days: pd.DataFrame) -> pd.DataFrame:
    hits = dict(zip(days["day"], days["hits"].tolist(), strict=True))
    span = pd.date_range(min(hits), max(hits)).date
    counts = [hits.get(day, 0) for day in span]
    starts = levels(counts)
    ends = [*starts[1:], len(counts)]
    return pd.DataFrame(
        {
            "site": days["site"].iloc[0],
            "first_day": [span[k] for k in starts],
            "last_day": [span[k - 1] for k in ends],
            "daily_hits": [sum(counts[a:b]) / (b - a) for a, b in zip(starts, ends, strict=True)],
        }
    )


def site_traffic_levels(lines: DataFrame, manifest: DataFrame, hosts: DataFrame, tolerance_days: int = 4) -> DataFrame:
    """(site, first_day, last_day, daily_hits): the levels between which each site's daily
    traffic moved, with their mean lines per UTC day.

    Unlisted files and unknown hosts form site NULL. Lines without an instant, and those
    logged more than ``tolerance_days`` from when they were received, are left out, as
    their dates are junk. Only one number per site and day reaches the search for levels.
    """
    timed = lines.select("log_file", "received_at", A.logged_at(F.col("line")).alias("at"))
    near = F.abs(F.timestamp_diff("MICROSECOND", F.col("at"), F.col("received_at"))) <= tolerance_days * 86_400_000_000
    per_file = timed.where(near).groupBy("log_file", F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    sites = manifest.select("log_file", "host_id").join(hosts.select("host_id", "site"), "host_id", "left")
    per_site = per_file.join(sites, "log_file", "left").groupBy("site", "day").agg(F.sum("n").alias("hits"))
    return per_site.groupBy("site").applyInPandas(_levels_of_site, "site string, first_day date, last_day date, daily_hits double")
