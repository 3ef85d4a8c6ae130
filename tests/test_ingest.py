"""Ingest jobs: idempotent reruns, stops and restarts, and merged word totals."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loglex.plans import ingest as I
from tests.conftest import duck_over, normalized


def test_ingest_rerun_leaves_table_unchanged(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{tables_dir}/access_lines.parquet")
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    I.ingest_access_log(lines, table, quarantine)
    first = normalized(I.read_log_table(spark, table).collect())
    I.ingest_access_log(lines, table, quarantine)
    assert normalized(I.read_log_table(spark, table).collect()) == first
    expected = normalized(duck_over(tables_dir).sql(I.ACCESS_LOG_INGEST_SQL).fetchall())
    assert first == expected
    distinct = lines.select("log_file", "byte_offset").distinct().count()
    assert len(first) + spark.read.parquet(quarantine).count() == distinct
    assert any(name.startswith("day=") for name in os.listdir(table))


def test_incremental_ingest_any_stops_same_table(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{tables_dir}/access_lines.parquet")
    manifest = spark.read.parquet(f"{tables_dir}/log_files.parquet")
    expected = normalized(duck_over(tables_dir).sql(I.ACCESS_LOG_INGEST_SQL).fetchall())
    straight = os.path.join(scratch, "straight")
    I.incremental_ingest(spark, lines, manifest, straight, batch_minutes=24 * 60)
    assert normalized(I.read_log_table(spark, f"{straight}/table").collect()) == expected
    stopped = os.path.join(scratch, "stopped")
    assert I.incremental_ingest(spark, lines, manifest, stopped, batch_minutes=2 * 24 * 60, max_batches=1) == 1
    I.incremental_ingest(spark, lines, manifest, stopped, batch_minutes=6 * 60)
    assert normalized(I.read_log_table(spark, f"{stopped}/table").collect()) == expected
    # Running again finds nothing new.
    assert I.incremental_ingest(spark, lines, manifest, stopped) == 0


def test_incremental_ingest_merges_late_lines(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{tables_dir}/access_lines.parquet")
    manifest = spark.read.parquet(f"{tables_dir}/log_files.parquet")
    early = lines.filter(F.col("byte_offset") % 2 == 0)
    root = os.path.join(scratch, "late")
    I.incremental_ingest(spark, early, manifest, root)
    I.incremental_ingest(spark, lines, manifest, root)
    expected = normalized(duck_over(tables_dir).sql(I.ACCESS_LOG_INGEST_SQL).fetchall())
    assert normalized(I.read_log_table(spark, f"{root}/table").collect()) == expected


def test_upsert_any_grouping_and_restart(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    corpus = spark.read.parquet(f"{tables_dir}/corpus_lines.parquet")
    start = spark.createDataFrame([("erpor", 5), ("zz-only-in-start", 2)], "word string, freq long")
    root_a, root_b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    I.upsert_word_counts(spark, start, corpus, root_a, batches=1)
    I.upsert_word_counts(spark, start, corpus, root_b, batches=5, max_batches=2)
    I.upsert_word_counts(spark, start, corpus, root_b, batches=5)
    I.upsert_word_counts(spark, start, corpus, root_b, batches=5)
    a = normalized(I.current_word_counts(spark, root_a).collect())
    b = normalized(I.current_word_counts(spark, root_b).collect())
    assert a == b
    got = dict(a)
    assert got["zz-only-in-start"] == 2
    from loglex.operators.text import word_count

    exact = dict(tuple(r) for r in word_count(corpus).collect())
    assert got["erpor"] == exact.get("erpor", 0) + 5


def _line(file, offset, received="2020-12-20 10:00:00"):
    text = f'10.0.0.{offset} - - [19/Dec/2020:10:00:00 +0100] "GET /{file} HTTP/1.1" 200 1'
    return (file, offset, text, datetime.fromisoformat(received))


LINES = "log_file string, byte_offset bigint, line string, received_at timestamp_ntz"
MANIFEST = "log_file string, landed_at timestamp_ntz"


def _stored(spark, root):
    return sorted((r.log_file, r.byte_offset) for r in I.read_log_table(spark, f"{root}/table").collect())


def test_files_landing_in_an_ingested_interval_are_added(spark, scratch):
    rows, landed = [], []
    for k, file in enumerate(["a", "b", "c"]):
        rows += [_line(file, 1), _line(file, 2), _line(f"unlisted-{file}", 1)]
        landed.append((file, datetime(2020, 12, 20, 10 + k)))
        I.incremental_ingest(spark, spark.createDataFrame(rows, LINES), spark.createDataFrame(landed, MANIFEST), scratch)
        assert _stored(spark, scratch) == sorted(r[:2] for r in rows)


def test_a_stop_between_data_and_progress_stores_nothing_twice(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([_line("a", 1), _line("b", 1), _line("b", 2)], LINES)
    manifest = spark.createDataFrame([("a", datetime(2020, 12, 20, 1)), ("b", datetime(2020, 12, 20, 9))], MANIFEST)
    write = I._write_batch

    def stop_before_progress(df, path, *rest):
        if path.endswith("/progress"):
            raise KeyboardInterrupt
        write(df, path, *rest)

    monkeypatch.setattr(I, "_write_batch", stop_before_progress)
    with pytest.raises(KeyboardInterrupt):
        I.incremental_ingest(spark, lines, manifest, scratch)
    monkeypatch.undo()
    I.incremental_ingest(spark, lines, manifest, scratch, batch_minutes=60)
    assert _stored(spark, scratch) == [("a", 1), ("b", 1), ("b", 2)]


def test_upsert_of_an_empty_corpus_keeps_the_start(spark, scratch):
    start = spark.createDataFrame([("a", 5)], "word string, freq long")
    corpus = spark.createDataFrame([], "corpus_file string, line_no long, line string")
    I.upsert_word_counts(spark, start, corpus, scratch)
    assert [tuple(r) for r in I.current_word_counts(spark, scratch).collect()] == [("a", 5)]
