"""Word counts, cleaning and character n-grams on small inputs built here."""

import os

import pytest
from pyspark.sql import functions as F

from loglex.operators import text as X
from loglex.plans import report_jobs as RJ
from loglex.sources.reports import read_report

# The classic five-line word-count sample and its expected report.
WORD_SAMPLE = [
    "Hello world",
    "Hello Hadoop",
    "Hadoop is a framework for distributed processing",
    "This is a WordCount example",
    "end",
]
WORD_EXPECTED = [
    ("Hadoop", 2), ("Hello", 2), ("This", 1), ("WordCount", 1), ("a", 2), ("distributed", 1),
    ("end", 1), ("example", 1), ("for", 1), ("framework", 1), ("is", 2), ("processing", 1), ("world", 1),
]

# Text edge cases: punctuation, tab, non-ASCII, vertical tab, no-break space, blanks.
EDGE_LINES = ["aaa aaa,", "don't\tcafé", "a\x0bb", "x\xa0y", " I  ?! ", ""]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")


def read_report_files(folder):
    """Report lines from part files in name order, as written."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_word_count_golden_file_to_file(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "sample.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(WORD_SAMPLE) + "\n")
    out = os.path.join(scratch, "out")
    RJ.word_count_job(spark, src, out)
    assert read_report_files(out) == [f"{w}\t{c}" for w, c in WORD_EXPECTED]


def test_ngram_golden_file_to_file(spark, scratch):
    src = os.path.join(scratch, "hello.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("Helloworld")
    out = os.path.join(scratch, "out")
    RJ.ngram_frequency_job(spark, src, out, 2)
    expected = ["He", "el", "ld", "ll", "lo", "or", "ow", "rl", "wo"]
    assert read_report_files(out) == [f"{g}\t1" for g in expected]


def test_existing_output_is_refused_and_untouched(spark, scratch):
    src = os.path.join(scratch, "in.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("a b a\n")
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    marker = os.path.join(out, "keep.txt")
    with open(marker, "w") as fh:
        fh.write("x")
    with pytest.raises(FileExistsError):
        RJ.word_count_job(spark, src, out)
    assert os.listdir(out) == ["keep.txt"]


@pytest.mark.parametrize("bad", [0, -1, 1.5, "2", True])
def test_ngram_length_is_validated_before_output(spark, scratch, bad):
    out = os.path.join(scratch, "out")
    with pytest.raises(ValueError):
        RJ.ngram_frequency_job(spark, scratch, out, bad)
    assert not os.path.exists(out)


def test_edge_words(spark):
    got = sorted(tuple(r) for r in X.word_count(lines_df(spark, EDGE_LINES)).collect())
    expected = sorted((w, 1) for w in ["?!", "I", "a\x0bb", "aaa", "aaa,", "café", "don't", "x\xa0y"])
    assert got == expected


def test_edge_bigrams(spark):
    got = dict(tuple(r) for r in X.ngram_frequency(lines_df(spark, EDGE_LINES), 2).collect())
    expected = {"aa": 4, "\x0bb": 1, "a\x0b": 1, "af": 1, "ca": 1, "do": 1, "nt": 1, "on": 1, "xy": 1}
    assert got == expected


def test_clean_keeps_whitespace_and_deletes_the_rest(spark):
    got = [r.text for r in X.clean_text(lines_df(spark, EDGE_LINES), keep=["n"]).orderBy("n").collect()]
    assert got == ["aaa aaa", "dont\tcaf", "a\x0bb", "xy", " I   ", ""]


def test_token_positions_and_ngram_offsets(spark):
    df = lines_df(spark, ["  ab  cde f"])
    toks = [(r.position, r.word) for r in X.word_tokens(df, keep=["n"]).collect()]
    assert toks == [(1, "ab"), (2, "cde"), (3, "f")]
    grams = sorted((r.position, r.start, r.ngram) for r in X.char_ngrams(df, 2, keep=["n"]).collect())
    assert grams == [(1, 1, "ab"), (2, 1, "cd"), (2, 2, "de")]


def test_ngram_total_law(spark):
    df = lines_df(spark, EDGE_LINES + ["abcdef ghi", "x"])
    for n in (1, 2, 3, 5):
        total = X.ngram_frequency(df, n).agg(F.sum("freq")).collect()[0][0] or 0
        words = [w for s in df.collect() for w in X_clean_words(s.line)]
        assert total == sum(max(len(w) - n + 1, 0) for w in words)


def X_clean_words(line):
    import re

    cleaned = re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\r]", "", line)
    return [w for w in re.split(r"[ \t\n\r\f]+", cleaned) if w]


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "n int, line string")
    assert X.word_count(empty).count() == 0
    assert X.ngram_frequency(empty, 2).count() == 0
    assert X.top_words(empty).count() == 0


def test_repartitioning_changes_nothing(spark):
    df = lines_df(spark, EDGE_LINES * 7 + WORD_SAMPLE * 3)
    a = sorted(tuple(r) for r in X.word_count(df).collect())
    b = sorted(tuple(r) for r in X.word_count(df.repartition(5)).collect())
    assert a == b


def test_report_roundtrip_keeps_awkward_keys(spark, scratch):
    # Made-up words with quotes, backslashes, a trailing blank and non-ASCII text.
    rows = [('say "hi"', 3), ("back\\slash", 1), ("tail ", 2), ("", 4), ("ü€😀", 5)]
    df = spark.createDataFrame(rows, "word string, freq long")
    out = os.path.join(scratch, "r")
    from loglex.sources.reports import write_report

    write_report(df, out, "word", "freq", sort_by_key=True)
    back = sorted(tuple(r) for r in read_report(spark, out).collect())
    assert back == sorted(rows)


def test_command_line_job(spark, scratch):
    from loglex.__main__ import JOBS

    src = os.path.join(scratch, "in.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("b a b\n")
    out = os.path.join(scratch, "out")
    job, options = JOBS["word-count"]
    job(spark, src, out)
    assert read_report_files(out) == ["a\t1", "b\t2"]
    assert [o for o, _ in JOBS["ngram-frequency"][1]] == ["n"]
