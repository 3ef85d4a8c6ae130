"""Field extraction and the report answers on hand-made log lines."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from loglex.operators import access_log as L
from loglex.plans import report_jobs as RJ

# Made-up access-log lines covering ordinary and damaged shapes; then an empty line
# and a line of three blanks.
LINES = [
    '10.0.0.1 - - [19/Dec/2020:10:00:00 +0100] "GET /images/smilies/a.gif HTTP/1.1" 200 100 "-" "ua"',
    '10.0.0.1 - - [19/Dec/2020:00:10:00 +0100] "GET /images/smilies/b.gif?v=1 HTTP/1.1" 404 50 "-" "ua"',
    '10.0.0.1 - - [19/Dec/2020:10:00:02 +0100] "HEAD /images/smilies HTTP/1.1" 304 - "-" "ua"',
    '10.0.0.2 - - [20/Dec/2020:10:00:00 +0100] "POST /index.php HTTP/1.1" 200 7000 "http://h/19/Dec/2020" "ua"',
    '10.0.0.2 - - [20/Dec/2020:10:00:01 +0100] "PATCH /index.php HTTP/1.1" 405 10',
    '10.0.0.2 - - [20/Dec/2020:10:00:02 +0100] "post /index.php HTTP/1.1" 404 20 "-" "ua" "-"',
    '10.0.0.3 - - [19/Dec/2020:11:00:00 +0100] "-" 408 0 "-" "-"',
    '10.0.0.3 - - [19/Dec/2020:11:00:01 +0100] "GET /cut HTTP/1.1"',
    '10.0.0.4 - - [19/Dec/2020:11:00:02 +0100] "GET /nosize HTTP/1.1" 404',
    '10.0.0.5 - - [19/Dec/2020:11:00:03 +0100] "GET /q\\"x HTTP/1.1" 404 30 "-" "ua"',
    '10.0.0.6 - - [19/Dec/2020:11:00:04 +0100] "GET  /two HTTP/1.1" 200 3000000000 "-" "ua"',
    "garbage",
    "",
    "   ",
]
D19, D20 = datetime.date(2020, 12, 19), datetime.date(2020, 12, 20)
PARSED = [
    ("10.0.0.1", "GET", "/images/smilies/a.gif", "200", 200, 100, D19),
    ("10.0.0.1", "GET", "/images/smilies/b.gif?v=1", "404", 404, 50, D19),
    ("10.0.0.1", "HEAD", "/images/smilies", "304", 304, None, D19),
    ("10.0.0.2", "POST", "/index.php", "200", 200, 7000, D20),
    ("10.0.0.2", "PATCH", "/index.php", "405", 405, 10, D20),
    ("10.0.0.2", "post", "/index.php", "404", 404, 20, D20),
    ("10.0.0.3", "-", None, "408", 408, 0, D19),
    ("10.0.0.3", None, None, None, None, None, D19),
    ("10.0.0.4", "GET", "/nosize", None, 404, None, D19),
    ("10.0.0.5", "GET", "/q\\", "x", None, None, D19),
    ("10.0.0.6", "GET", "", "200", 200, 3000000000, D19),
    ("garbage", None, None, None, None, None, None),
    ("", None, None, None, None, None, None),
    (None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "n int, line string")


@pytest.fixture(scope="module")
def log(lines):
    return L.parse_access_log(lines)


def test_fields_row_by_row(log):
    got = [tuple(r) for r in log.orderBy("n").select(*L.LOG_FIELDS).collect()]
    assert got == PARSED


def test_logged_instant_subtracts_offset(lines):
    got = L.with_logged_at(lines).filter("n = 1").select("logged_at").collect()[0][0]
    assert got == datetime.datetime(2020, 12, 18, 23, 10, 0)


@pytest.mark.parametrize(
    "op, expected",
    [
        (lambda log, lines: L.directory_hits(log, "/images/smilies/"), [("/images/smilies/", 2)]),
        (lambda log, lines: L.client_hits(log, "10.0.0.1"), [("10.0.0.1", 3)]),
        (lambda log, lines: L.method_counts(log), [("GET", 5), ("HEAD", 1), ("POST", 1)]),
        (lambda log, lines: L.method_hits(log, "POST"), [("POST", 1)]),
        (lambda log, lines: L.status_hits(log, "404"), [("404", 2)]),
        (lambda log, lines: L.date_status_sum(lines, "19/Dec/2020"), [("19/Dec/2020", 2120)]),
        (lambda log, lines: L.day_bytes(log, "2020-12-19"), [(D19, 3000000150)]),
        (lambda log, lines: L.top_path(log), [("/index.php", 3)]),
        (lambda log, lines: L.top_client(log), [("10.0.0.1", 3)]),
    ],
)
def test_single_reports(log, lines, op, expected):
    assert sorted(tuple(r) for r in op(log, lines).collect()) == expected


def test_top_three_collapsed_and_kept(log):
    collapsed = [tuple(r) for r in L.top_clients_collapsed(log, 3).collect()]
    assert collapsed == [("10.0.0.2", 3), ("10.0.0.3", 2), ("garbage", 1)]
    kept = [tuple(r) for r in L.top_clients(log, 3).collect()]
    assert kept == [(1, "10.0.0.1", 3), (2, "10.0.0.2", 3), (3, "10.0.0.3", 2)]


def test_top_three_by_bytes(log):
    got = [tuple(r) for r in L.top_clients_by_bytes(log, 3).collect()]
    assert got == [("10.0.0.6", 3000000000), ("10.0.0.2", 7030), ("10.0.0.1", 150)]


def test_no_match_gives_no_row(log, lines):
    assert L.directory_hits(log, "/nothing/").count() == 0
    assert L.client_hits(log, "192.0.2.99").count() == 0
    assert L.date_status_sum(lines, "01/Jan/1999").count() == 0
    empty = log.limit(0)
    assert L.top_path(empty).count() == 0
    assert L.top_client(empty).count() == 0


def test_report_laws(log):
    post = dict(tuple(r) for r in L.method_counts(log).collect())["POST"]
    assert L.method_hits(log).collect()[0].hits == post
    assert L.top_client(log).collect()[0].hits == L.top_clients_collapsed(log).collect()[0].hits


def test_line_kinds(lines):
    got = dict(tuple(r) for r in L.malformed_line_counts(lines).collect())
    assert got == {"ok": 7, "no_bytes": 2, "no_request": 2, "no_status": 1, "blank": 2}
    assert sum(got.values()) == len(LINES)


def test_job_writes_labelled_report(spark, scratch, lines):
    src = os.path.join(scratch, "log.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    out = os.path.join(scratch, "top3")
    RJ.top_clients_by_hits_job(spark, src, out)
    text = "".join(
        open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.startswith("part-")
    )
    assert text == "10.0.0.2   Bytes:\t3\n10.0.0.3   Bytes:\t2\ngarbage   Bytes:\t1\n"
    with pytest.raises(FileExistsError):
        RJ.top_clients_by_hits_job(spark, src, out)


def test_suite_writes_eleven_reports(spark, scratch, lines):
    root = os.path.join(scratch, "suite")
    rows = RJ.run_report_suite(spark, lines, root, os.path.join(scratch, "parsed"), client="10.0.0.1")
    got = {(r.report, r.key): r.value for r in rows.collect()}
    assert got[("client_hits_report", "10.0.0.1")] == 3
    assert got[("top_client_report", "10.0.0.1")] == 3
    assert got[("day_bytes_report", "2020-12-19")] == 3000000150
    assert got[("date_status_sum_report", "19/Dec/2020")] == 2120
    assert len(os.listdir(root)) == 11
    with pytest.raises(FileExistsError):
        RJ.run_report_suite(spark, lines, root, os.path.join(scratch, "parsed2"))
    assert not os.path.exists(os.path.join(scratch, "parsed2"))


def test_parse_filters_stay_in_the_jvm(log):
    plan = log.filter(F.col("status") == "404")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_referer_hosts(spark):
    referers = ["https://User@Www.Site.ORG:8080/a?b", "https://www.site.org", "-", "", "android-app://com.x/", "http://", "no url", "HTTP://a.b?c@d"]
    rows = [(f'1.1.1.1 - - [19/Dec/2020:10:00:00 +0100] "GET / HTTP/1.1" 200 1 "{r}" "ua"',) for r in referers]
    got = {(r.scheme, r.host): r.hits for r in L.referer_host_hits(spark.createDataFrame(rows, "line string")).collect()}
    hits = L.referer_hits(spark.createDataFrame(rows, "line string")).agg({"hits": "sum"}).first()[0]
    assert sum(got.values()) == hits
    assert got.pop((None, None)) == hits - 4
    assert got == {("https", "www.site.org"): 2, ("android-app", "com.x"): 1, ("http", "a.b"): 1}


def test_suite_command_goes_from_text_files_to_report_files(spark, scratch):
    from loglex.__main__ import JOBS

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/access.log", "w") as out:  # made up for this test
        out.write('10.0.0.1 - - [19/Dec/2020:10:00:00 +0000] "GET /a HTTP/1.1" 404 7\n' * 2)
        out.write('10.0.0.2 - - [20/Dec/2020:10:00:00 +0000] "POST /b HTTP/1.1" 200 9\n')
    job, options = JOBS["log-report-suite"]
    job(spark, f"{scratch}/in", f"{scratch}/out", **{options[0][0]: "10.0.0.2"})

    def report(name):
        return sorted(r.value for r in spark.read.text(f"{scratch}/out/{name}").collect())

    assert report("method_counts_report") == ["GET\t2", "POST\t1"]
    assert report("client_hits_report") == ["10.0.0.2\t1"]
    assert report("status_hits_report") == ["404\t2"]
