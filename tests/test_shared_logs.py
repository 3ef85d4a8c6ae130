"""The shareable log and the word look-up, on small rows made up for the tests."""

import base64
import hashlib
import hmac
import os
import subprocess
import sys

from loglex.operators.access_log import referer_host_hits
from loglex.operators.site_logs import pseudonymize
from loglex.operators.visits import client_retention
from loglex.operators.word_index import look_up, word_index, write_word_index

KEY = b"made up for this test"


def test_pseudonyms_replace_only_the_client(spark):
    lines = ["10.0.0.1 - - [x]  \"GET /\" ", " \t10.0.0.1\tb", "ü😀 a\nb", "10.0.0.1", "", " \t ", "10.0.0.10 10.0.0.1"]
    got = [r.line for r in pseudonymize(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), KEY).collect()]

    def name(client):
        return hmac.new(KEY, client.encode(), hashlib.sha256).hexdigest()

    a = name("10.0.0.1")
    assert got == [
        a + " - - [x]  \"GET /\" ", " \t" + a + "\tb", name("ü😀") + " a\nb", a, "", " \t ", name("10.0.0.10") + " 10.0.0.1"
    ]


SHARE_LOG = """
import sys
from loglex.plans.log_queries import access_log_pseudonymize
from pyspark.sql import SparkSession
folder, tables = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
    .config("spark.eventLog.dir", folder + "/events").config("spark.eventLog.compress", "false").config("spark.checkpoint.dir", folder + "/scratch")
    .config("spark.loglex.pseudonymKeyFile", folder + "/key").getOrCreate()
)
print("CLIENT", access_log_pseudonymize(spark, tables).orderBy("log_file", "byte_offset").first().line.split()[0])
spark.stop()
"""


def test_the_event_log_does_not_tell_the_key(spark, data_root, tmp_path):
    (tmp_path / "events").mkdir()
    (tmp_path / "key").write_bytes(KEY)
    tables = f"{data_root}/sf0.001"
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", SHARE_LOG, str(tmp_path), tables], env=env, capture_output=True, text=True, timeout=300)
    first = spark.read.parquet(f"{tables}/access_lines.parquet").orderBy("log_file", "byte_offset").first().line.split()[0]
    assert f"CLIENT {hmac.new(KEY, first.encode(), hashlib.sha256).hexdigest()}" in run.stdout, run.stderr[-2000:]

    written = b"".join(f.read_bytes() for f in (tmp_path / "events").rglob("*") if f.is_file())
    assert b"SparkListenerSQLExecutionStart" in written and b"sha2" in written
    padded = KEY.ljust(64, b"\0")
    for secret in (KEY, *(bytes(b ^ mask for b in padded) for mask in (0x36, 0x5C))):
        start = secret[:9]  # plans shorten long values
        spelled = [start, start.hex().encode(), start.hex().upper().encode(), start.hex(" ").upper().encode(), base64.b64encode(start)]
        spelled += [sep.join(str(b - 256 * (b > 127)) for b in start).encode() for sep in (",", ", ")]
        assert not any(x in written for x in spelled)


def test_a_word_is_found_in_the_written_index_whatever_its_case(spark, scratch):
    rows = [("a", 2, "Don't STOP, stop"), ("a", 1, "(stop)"), ("b", 1, "Été don"), ("b", 2, "")]
    lines = spark.createDataFrame(rows, "corpus_file string, line_no bigint, line string")
    write_word_index(word_index(lines), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    assert [tuple(r) for r in look_up(index, "Stop").collect()] == [("stop", "a", 3, [1, 2])]
    assert sorted(r.corpus_file for r in look_up(index, "DON").collect()) == ["a", "b"]
    assert look_up(index, "ÉTÉ").count() == 1


def test_retention_counts_clients_that_came_back(spark):
    def line(client, day):
        return (f'{client} - - [{day:02d}/Dec/2020:23:30:00 -0100] "GET / HTTP/1.1" 200 1',)

    rows = [line("a", 1), line("a", 1), line("a", 3), line("b", 1), line("c", 3), ("junk",)]
    got = client_retention(spark.createDataFrame(rows, "line string")).collect()
    assert sorted((str(r.first_day), r.days_later, r.clients, r.share) for r in got) == [
        ("2020-12-02", 0, 2, 1.0), ("2020-12-02", 2, 1, 0.5), ("2020-12-04", 0, 1, 1.0)
    ]


def test_referer_hosts_are_without_user_and_port(spark):
    referers = ["HTTPS://me:x@Site.Example:80/a", "https://site.example?q", "-", "http://:80/"]
    rows = [(f'c - - [t] "GET / HTTP/1.1" 200 1 "{r}" "agent"',) for r in referers]
    got = {(r.scheme, r.host): r.hits for r in referer_host_hits(spark.createDataFrame(rows, "line string")).collect()}
    assert got == {("https", "site.example"): 2, (None, None): 2}
