"""Model-based jobs: link rank against a direct power iteration, language labels
against held-out files, clusters, crawler scores and anomaly minutes."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from loglex.operators import behaviour as B
from loglex.operators import graph as G
from loglex.operators import language as LG


def log_line(client, path, referer="-", agent="Mozilla/5.0", when="19/Dec/2020:10:00:00", method="GET"):
    """A made-up Combined Log Format line."""
    return f'{client} - - [{when} +0000] "{method} {path} HTTP/1.1" 200 100 "{referer}" "{agent}"'


def lines_of(spark, lines):
    return spark.createDataFrame([(s,) for s in lines], "line string")


def test_link_rank_matches_power_iteration(spark):
    site = "https://www.example.org"
    links = [("/a", "/b"), ("/a", "/c"), ("/b", "/c"), ("/c", "/a"), ("/d", "/c"), ("/c", "/e")]
    lines = [log_line("10.0.0.1", dst, f"{site}{src}?x=1") for src, dst in links] + [
        log_line("10.0.0.2", "/b", f"{site}/a"),
        log_line("10.0.0.3", "/z", "android-app://org.example.reader"),
    ]
    got = {r.path: r.rank for r in G.link_rank(G.referer_edges(lines_of(spark, lines)), tolerance=1e-12).collect()}
    nodes = sorted({p for e in links for p in e})
    idx = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for src, dst in links + [("/a", "/b")]:
        w[idx[src], idx[dst]] += 1
    n, d = len(nodes), 0.85
    r = np.full(n, 1 / n)
    for _ in range(500):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (flow + dangling / n)
    assert set(got) == set(nodes)
    for p in nodes:
        assert abs(got[p] - r[idx[p]]) < 1e-6


def test_language_holdout_accuracy(spark, data_root):
    corpus = spark.read.parquet(f"{data_root}/sf0.01/corpus_lines.parquet")
    row = LG.holdout_accuracy(corpus).first()
    assert row.lines > 0 and row.accuracy >= 0.95


def test_language_labels_every_unlabelled_line_with_text(spark, data_root):
    corpus = spark.read.parquet(f"{data_root}/sf0.001/corpus_lines.parquet")
    got = LG.label_unlabelled(corpus)
    labels = {r.lang for r in corpus.select("lang").distinct().collect()} - {None}
    expected = corpus.filter(F.col("lang").isNull() & F.col("line").rlike(r"[^ \t\n\x0B\f\r]")).count()
    assert got.count() == expected == got.select("corpus_file", "line_no").distinct().count()
    assert {r.lang_pred for r in got.select("lang_pred").distinct().collect()} <= labels


def test_clusters_cover_each_client_once(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/access_lines.parquet")
    got = B.traffic_clusters(lines, k=3)
    assert got.count() == got.select("client").distinct().count()
    assert {r.cluster for r in got.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_crawler_scores_rank_bots_above_browsers(spark):
    # Made-up clients: a declared crawler fetching robots.txt and pages, a browser fetching assets.
    bot = [log_line("192.0.2.1", p, agent="ExampleBot/1.0 (+https://bot.example)") for p in ["/robots.txt", "/a", "/b", "/c", "/d"]]
    person = [log_line("192.0.2.2", p) for p in ["/a", "/static/app.css", "/images/x.png", "/app.js", "/b"]]
    got = {r.client: r for r in B.crawler_scores(lines_of(spark, bot + person)).collect()}
    assert got["192.0.2.1"].is_crawler and not got["192.0.2.2"].is_crawler
    assert all(0.0 <= r.score <= 1.0 for r in got.values())


def test_anomaly_minutes_find_a_spike(spark):
    base = datetime.datetime(2020, 12, 14, 0, 0)
    lines = []
    for m in range(0, 7 * 24 * 60, 7):
        t = base + datetime.timedelta(minutes=m)
        lines.append(log_line("10.0.0.9", "/a", when=t.strftime("%d/%b/%Y:%H:%M:%S")))
    spike = base + datetime.timedelta(days=3, minutes=21)
    lines += [log_line("10.0.0.8", "/x", when=spike.strftime("%d/%b/%Y:%H:%M:%S"))] * 30
    got = B.anomaly_minutes(lines_of(spark, lines)).collect()
    assert [r.minute for r in got if r.direction == "high"] == [spike]
    lines.append(log_line("10.0.0.7", "/a", when="01/Jan/0001:00:00:00"))  # a made-up junk date
    got = B.anomaly_minutes(lines_of(spark, lines)).collect()
    assert [r.minute for r in got if r.direction == "high"] == [spike]


def test_language_scores_hold_no_trigram_table_per_line(spark):
    from loglex.operators import language

    lines = spark.createDataFrame([("a", 1, "en", "the house"), ("b", 1, "de", "das Haus")], "corpus_file string, line_no long, lang string, line string")
    scored = language.predict(lines, *language.train(lines), ["corpus_file", "line_no"])
    grouped = [x for x in scored._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate [corpus_file" in x]
    assert grouped and not any("ngram" in x.split("]")[0] for x in grouped)
    assert {r.corpus_file: r.lang_pred for r in scored.collect()} == {"a": "en", "b": "de"}
