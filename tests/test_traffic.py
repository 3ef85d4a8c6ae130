"""Routes, traffic levels and cache savings, compared with plain Python versions."""

import datetime
import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglex.functions import access_log as A
from loglex.operators import click_paths
from loglex.operators.access_log import parse_access_log
from loglex.operators.caching import cache_savings
from loglex.operators.traffic_levels import levels, site_traffic_levels

LINES = "log_file string, byte_offset bigint, line string, received_at timestamp_ntz"
START = datetime.datetime(2020, 12, 14)


def made_up_lines(seed=3, n=900):
    """Log lines invented for these tests: few clients and pages, gaps around the session limit, some lines twice."""
    draw = random.Random(seed)
    rows, now = [], START
    for k in range(n):
        now += datetime.timedelta(seconds=draw.choice([0, 1, 40, 600, 1800, 1801]) if k % 9 else 4000)
        at = now.strftime("%d/%b/%Y:%H:%M:%S +0000")
        request = draw.choice(["GET /a", "GET /a?x=1", "GET /b", "GET /c", "GET /d?", "POST /b", "-"])
        tail = draw.choice(["200 10", "200 7", "200 -", "404 5", "200 3000000000"])
        rows.append((f"f{k % 3}", k, f'10.0.0.{draw.choice([1, 1, 1, 2, 3, 4])} - - [{at}] "{request} HTTP/1.1" {tail} "-" "x"', now))
    odd = [("f9", 1, None, START), ("f9", 2, "", None), ("f9", 3, '10.0.0.1 - - [-] "GET /a HTTP/1.1" 200 1', START), (None, None, "x", START)]
    return [*rows, *rows[::7], *odd]


def parsed(lines):
    log = parse_access_log(lines).withColumn("at", A.logged_at(F.col("line"))).dropDuplicates(["log_file", "byte_offset"])
    return sorted((r for r in log.collect() if r["at"]), key=lambda r: (r["at"], r["log_file"], r["byte_offset"]))


def tables_of(spark, data_root):
    return {name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("access_lines", "log_files", "hosts")}


def routes(log, least):
    sessions, last = defaultdict(list), {}
    for r in log:
        if r["client"] is None:
            continue
        before = last.get(r["client"])
        fresh = before is None or r["at"] - before[0] > datetime.timedelta(minutes=30)
        last[r["client"]] = (r["at"], r["at"] if fresh else before[1])
        pages = sessions[r["client"], last[r["client"]][1]]
        if r["path"] is not None and pages[-1:] != [page := r["path"].split("?")[0]]:
            pages.append(page)
    holders = defaultdict(set)
    for session, pages in sessions.items():
        for n in (3, 4, 5):
            for k in range(len(pages) - n + 1):
                holders[tuple(pages[k : k + n])].add(session)
    found = {p: (len(s), len({client for client, _ in s})) for p, s in holders.items()}
    return {p: x for p, x in found.items() if x[1] >= least}


@pytest.mark.parametrize("block", [1000, 6])
def test_click_paths_match_a_walk_through_all_sessions(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(click_paths, "BLOCK", block)
    for lines in (spark.createDataFrame(made_up_lines(), LINES), tables_of(spark, data_root)["access_lines"]):
        got = click_paths.frequent_click_paths(lines).collect()
        want = routes(parsed(lines), 3)
        assert len(got) == len(want) and {tuple(r.pages): (r.sessions, r.clients) for r in got} == want
    assert click_paths.frequent_click_paths(lines.limit(0)).count() == 0


def test_cache_savings_match_a_replay_of_all_requests(spark, data_root):
    for lines in (spark.createDataFrame(made_up_lines(), LINES), tables_of(spark, data_root)["access_lines"]):
        want, fetched = {}, {}
        for r in parsed(lines):
            if (r["method"], r["status"]) != ("GET", "200") or r["path"] is None or r["bytes"] is None:
                continue
            hit = r["path"] in fetched and r["at"] - fetched[r["path"]] <= datetime.timedelta(hours=1)
            if not hit:
                fetched[r["path"]] = r["at"]
            n, hits, total, saved = want.get(r["path"], (0, 0, 0, 0))
            want[r["path"]] = (n + 1, hits + hit, total + r["bytes"], saved + hit * r["bytes"])
        got = cache_savings(lines).collect()
        assert len(want) > 2 and len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want


def best_cuts(counts):
    """The cheapest of all ways to cut a series into levels."""
    n = len(counts)
    price = Fraction(math.log(n) * sum((b - a) ** 2 for a, b in zip(counts, counts[1:], strict=False)) / (2 * (n - 1))) if n > 1 else 0

    def cost(starts):
        parts = [counts[a:b] for a, b in zip(starts, [*starts[1:], n], strict=True)]
        return sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) + price for p in parts)

    ways = [[0, *cuts] for k in range(max(n // 3, 1)) for cuts in combinations(range(3, n - 2), k)]
    ways = [w for w in ways if all(b - a >= 3 for a, b in zip(w, w[1:], strict=False))]
    return min(ways, key=lambda w: (cost(w), len(w), w))


def test_levels_are_the_cheapest_of_all_cuts():
    draw = random.Random(8)
    series = [[5] * 12, [0, 0, 0, 9, 9, 9, 0, 0, 0], [1], [1, 9], [1, 1, 1, 9, 9], [7, 7, 7, 7, 900, 7, 7, 7, 7], [10**12 + x for x in (1, 2, 1, 9, 8, 9)]]
    series += [[draw.randrange(10) + 12 * (k // size % 2) for k in range(draw.randrange(6, 15))] for size in (3, 4, 5, 6) for _ in range(8)]
    for counts in series:
        assert levels(counts) == best_cuts(counts), counts
    assert levels([100, 102, 99, 101] * 50 + [140, 139, 141, 142] * 50) == [0, 200]


def test_traffic_levels_of_sites(spark, data_root):
    tables = tables_of(spark, data_root)
    site = {r.log_file: r.site for r in tables["log_files"].join(tables["hosts"], "host_id").collect()}
    per_site = defaultdict(lambda: defaultdict(int))
    for r in tables["access_lines"].withColumn("at", A.logged_at(F.col("line"))).where("at IS NOT NULL").collect():
        if abs(r["at"] - r["received_at"]) <= datetime.timedelta(days=4):
            per_site[site.get(r["log_file"])][r["at"].date()] += 1
    want = set()
    for name, days in per_site.items():
        span = [min(days) + datetime.timedelta(days=k) for k in range((max(days) - min(days)).days + 1)]
        counts = [days[day] for day in span]
        starts = best_cuts(counts)
        for a, b in zip(starts, [*starts[1:], len(span)], strict=True):
            want.add((name, span[a], span[b - 1], sum(counts[a:b]) / (b - a)))
    got = [tuple(r) for r in site_traffic_levels(tables["access_lines"], tables["log_files"], tables["hosts"]).collect()]
    assert len(got) == len(want) and set(got) == want
    assert site_traffic_levels(tables["access_lines"].limit(0), tables["log_files"], tables["hosts"]).count() == 0
