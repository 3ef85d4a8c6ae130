"""Report parsing with damaged lines, the text-file round trip, directory rules and
manifest bookkeeping, on small inputs built here."""

import datetime
import os

from loglex.operators import access_log as L
from loglex.sources.lines import read_lines, write_lines_per_file
from loglex.sources.reports import parse_report_lines

# Made-up report lines with the usual damage.
REPORT = [
    ("r/a", 1, "word\t3"),
    ("r/a", 2, "word\t4"),
    ("r/a", 3, "no tab here"),
    ("r/a", 4, "neg\t-7"),
    ("r/a", 5, "nan\tx1"),
    ("r/a", 6, "huge\t99999999999999999999"),
    ("r/a", 7, "\t5"),
    ("r/a", 8, "cr\t6\r"),
    ("r/a", 9, "two\ttabs\t8"),
    ("r/a", 10, "client   Bytes:\t9"),
    ("r/a", 11, "max\t9223372036854775807"),
    ("r/a", 12, "over\t9223372036854775808"),
    ("r/a", 13, "plus\t+4"),
    ("r/a", 14, "trail\t5\t"),
]


def test_report_lines_split_into_valid_and_quarantine(spark):
    df = spark.createDataFrame(REPORT, "report_file string, line_no long, line string")
    valid, quarantine = parse_report_lines(df)
    got = sorted((r.line_no, r.key, r.value) for r in valid.collect())
    assert got == [
        (1, "word", 3), (2, "word", 4), (4, "neg", -7), (7, "", 5), (8, "cr", 6), (9, "two\ttabs", 8),
        (10, "client   Bytes:", 9), (11, "max", 9223372036854775807),
    ]
    assert sorted(r.line_no for r in quarantine.collect()) == [3, 5, 6, 12, 13, 14]


def test_text_files_round_trip_every_character(spark, scratch):
    # Made-up corpus lines with tabs, vertical tab, form feed, no-break space and emoji.
    lines = ["a\tb", "v\x0bw", "f\x0cg", "x\xa0y", "😀 ok", "", "   ", "last"]
    rows = [("f1" if i % 2 else "f2", i, s) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, "corpus_file string, line_no long, line string")
    folder = os.path.join(scratch, "files")
    write_lines_per_file(df, folder, "corpus_file", "line_no")
    assert sorted(r.line for r in read_lines(spark, folder).collect()) == sorted(lines)
    written = [f for _, _, fs in os.walk(folder) for f in fs if f.startswith("part-")]
    assert len(written) == 2


def test_directory_rules(spark):
    # Made-up request lines.
    paths = ["/images/smilies/a.gif?v=1", "/images/smilies", "/a?b/c", "nodir", "", "/x/y/"]
    lines = [f'1.2.3.4 - - [19/Dec/2020:10:00:00 +0000] "GET {p} HTTP/1.1" 200 1' for p in paths]
    log = L.parse_access_log(spark.createDataFrame([(s,) for s in lines], "line string"))
    got = sorted(tuple(r) for r in L.hits_per_directory(log).collect())
    assert got == [("/", 1), ("/images/", 1), ("/images/smilies/", 1), ("/x/y/", 1)]
