"""Streaming jobs: the final tables equal the batch answers, across a restart."""

import os
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglex.operators import access_log as L
from loglex.operators import text as X
from loglex.plans import ingest as I
from loglex.streaming import jobs as J
from tests.conftest import normalized


def feed(df, source, order_col, rounds):
    """Append ``df`` to ``source`` in ``rounds`` files of increasing ``order_col``."""
    ordered = df.withColumn("_r", F.ntile(rounds).over(Window.orderBy(order_col)))
    for r in range(1, rounds + 1):
        yield ordered.filter(F.col("_r") == r).drop("_r").coalesce(1).write.mode("append").parquet(source)


def run_twice(spark, df, order_col, run, scratch):
    source, sink, ckpt = (os.path.join(scratch, n) for n in ("source", "sink", "ckpt"))
    steps = feed(df, source, order_col, 4)
    next(steps), next(steps)
    run(spark, source, sink, ckpt)
    for _ in steps:
        pass
    return run(spark, source, sink, ckpt)


@pytest.fixture(scope="module")
def access(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/access_lines.parquet")


def test_method_counts(spark, access, scratch):
    got = run_twice(spark, access, "received_at", J.run_method_counts, scratch)
    assert normalized(got.collect()) == normalized(L.method_counts(L.parse_access_log(access)).collect())


def test_small_files_share_a_batch(spark, access, scratch):
    access.repartition(6).write.parquet(f"{scratch}/source")
    J.run_method_counts(spark, f"{scratch}/source", f"{scratch}/sink", f"{scratch}/ckpt")
    assert len([n for n in os.listdir(f"{scratch}/sink") if n.startswith("batch_id=")]) == 1


def test_word_counts(spark, data_root, scratch):
    corpus = spark.read.parquet(f"{data_root}/sf0.001/corpus_lines.parquet")
    got = run_twice(spark, corpus, "line_no", J.run_word_counts, scratch)
    assert normalized(got.collect()) == normalized(X.word_count(corpus).collect())


def test_top_clients(spark, access, scratch):
    got = run_twice(spark, access, "received_at", J.run_top_clients, scratch)
    assert normalized(got.collect()) == normalized(L.top_clients(L.parse_access_log(access), 3).collect())


def test_hits_per_window_counts_every_stamped_line(spark, access, scratch):
    got = run_twice(spark, access, "received_at", J.run_hits_per_window, scratch)
    stamped = L.with_logged_at(access).filter(F.col("logged_at").isNotNull())
    assert got.agg(F.sum("hits")).first()[0] == stamped.count()
    bad = got.filter(F.minute("window_start") % 10 != 0).count()
    assert bad == 0


def test_access_ingest_drops_repeats_across_batches(spark, data_root, access, scratch):
    def run(spark, source, sink, ckpt):
        return J.run_access_ingest(spark, source, f"{sink}/t", f"{sink}/q", ckpt)

    got = run_twice(spark, access, "received_at", run, scratch)
    expected_dir = os.path.join(scratch, "batch")
    I.ingest_access_log(access, f"{expected_dir}/t", f"{expected_dir}/q")
    assert normalized(got.collect()) == normalized(I.read_log_table(spark, f"{expected_dir}/t").collect())


def test_client_sessions_equal_batch_sessions(spark, access, scratch):
    from loglex.operators.sessions import client_sessions

    got = run_twice(spark, access, "received_at", J.run_client_sessions, scratch)
    assert normalized(got.collect()) == normalized(client_sessions(access).collect())


def _delivered(offset, received):
    line = f'10.0.0.{offset} - - [19/Dec/2020:10:00:00 +0100] "GET /a HTTP/1.1" 200 1'
    return ("a", offset, line, datetime.fromisoformat(received))


def test_ingest_keeps_late_lines_and_drops_late_copies(spark, scratch):
    source, rest = f"{scratch}/source", (f"{scratch}/t", f"{scratch}/q", f"{scratch}/c")
    rounds = [
        [_delivered(1, "2020-12-20 10:00:00"), _delivered(2, "2020-12-20 10:15:00")],
        [_delivered(1, "2020-12-21 11:00:00"), _delivered(3, "2020-12-20 02:00:00"), _delivered(3, "2020-12-20 03:00:00")],
    ]
    for rows in rounds:
        spark.createDataFrame(rows, J.ACCESS_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        table = J.run_access_ingest(spark, source, *rest)
    assert sorted(r.byte_offset for r in table.collect()) == [1, 2, 3]


def test_arrival_hours_do_not_depend_on_the_session_zone(spark):
    lines = spark.createDataFrame([_delivered(1, "2020-12-20 10:15:00"), _delivered(2, "2020-12-19 09:30:00")], J.ACCESS_LINES_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = sorted(tuple(r) for r in J.late_arrivals(lines).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(datetime(2020, 12, 19, 9), 1, 0), (datetime(2020, 12, 20, 10), 1, 1)]


def test_windows_do_not_depend_on_the_session_zone(spark):
    lines = spark.createDataFrame([_delivered(1, "2020-12-20 10:15:00")], J.ACCESS_LINES_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = [r.window_start for r in J.hits_per_window(lines, minutes=60).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime(2020, 12, 19, 9)]


def test_alerts_are_raised_kept_and_withdrawn(spark, scratch):
    """Log lines made up for the test: errors first, then late good lines of one site."""
    manifest = spark.createDataFrame([("a", 1), ("b", 2)], "log_file string, host_id bigint")
    hosts = spark.createDataFrame([(1, "par"), (2, "osl")], "host_id bigint, site string")

    def rows(log_file, status, n):
        line = f'c - - [19/Dec/2020:10:30:00 +0000] "GET / HTTP/1.1" {status} 1'
        return [(log_file, i, line, datetime(2020, 12, 19, 11)) for i in range(n)]

    def run(batch):
        spark.createDataFrame(batch, J.ACCESS_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        got = J.run_error_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state", manifest, hosts)
        return sorted((r.site or "", r.lines, r.server_errors) for r in got.collect())

    first = rows("a", 503, 2) + rows("a", 200, 18) + rows("b", 500, 20) + rows("unlisted", 500, 19)
    assert run(first) == [("osl", 20, 20), ("par", 20, 2)]
    assert run(rows("a", 200, 30) + rows("unlisted", 500, 1)) == [("", 20, 20), ("osl", 20, 20)]
    assert run(rows("b", 200, 400)) == [("", 20, 20)]
    assert run(rows("unlisted", 200, 400)) == []
