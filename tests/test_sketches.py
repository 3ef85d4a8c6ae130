"""Approximate jobs stay inside their error bounds against exact answers; the
sample is repeatable and of the expected size."""

import math

import pytest
from pyspark.sql import functions as F

from loglex.operators import access_log as L
from loglex.operators import text as X
from loglex.plans import log_queries as LQ
from loglex.plans import text_queries as TQ


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_clients_per_day_within_five_percent(spark, tables_dir):
    exact = {r.day: r.clients for r in LQ.distinct_clients_per_day(spark, tables_dir).collect()}
    est = {r.day: r.clients_estimate for r in LQ.approx_distinct_clients_per_day(spark, tables_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_words_within_two_percent(spark, tables_dir):
    exact = TQ.word_count(spark, tables_dir).count()
    est = TQ.approx_distinct_words(spark, tables_dir).first().words_estimate
    assert abs(est - exact) <= 0.02 * exact


def test_bytes_quantiles_rank_bound(spark, tables_dir):
    log = L.parse_access_log(spark.read.parquet(f"{tables_dir}/access_lines.parquet"))
    sized = log.filter(F.col("status").isNotNull() & F.col("bytes").isNotNull())
    values = {}
    for r in sized.select("status", "bytes").collect():
        values.setdefault(r.status, []).append(r.bytes)
    got = {r.status: r for r in LQ.approx_bytes_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for status, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[status], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_heavy_paths(spark, tables_dir):
    log = L.parse_access_log(spark.read.parquet(f"{tables_dir}/access_lines.parquet"))
    exact = {r.path: r.hits for r in L.hits_per(log, ["path"]).collect()}
    n = sum(exact.values())
    got = {r.path: r.est_hits for r in LQ.approx_top_paths(spark, tables_dir).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_frequent_words(spark, tables_dir):
    corpus = spark.read.parquet(f"{tables_dir}/corpus_lines.parquet")
    exact = {r.word: r.freq for r in X.word_count(corpus).collect()}
    t = sum(exact.values())
    got = {r.word: r.est_freq for r in TQ.approx_word_frequency(spark, tables_dir).collect()}
    assert {w for w, f in exact.items() if f >= 0.001 * t} <= set(got)
    assert all(exact[w] >= 0.0009 * t and exact[w] <= got[w] <= exact[w] + 0.0001 * t for w in got)


def test_sample_is_repeatable_and_sized(spark, tables_dir):
    a = LQ.sample_access_lines(spark, tables_dir, seed=11)
    b = LQ.sample_access_lines(spark, tables_dir, seed=11)
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b
    n = spark.read.parquet(f"{tables_dir}/access_lines.parquet").count()
    mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
    assert abs(len(rows_a) - mean) <= 5 * sd
    source = spark.read.parquet(f"{tables_dir}/access_lines.parquet")
    assert a.exceptAll(source).count() == 0
