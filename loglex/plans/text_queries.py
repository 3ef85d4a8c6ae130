"""Corpus jobs over a folder of tables (``corpus_lines``, ``documents``, ``report_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.operators import sketches as K
from loglex.operators import text as X
from loglex.operators import word_index as W
from loglex.session import scratch_path
from loglex.sources import tables
from loglex.sources.lines import read_lines, write_lines_per_file
from loglex.sources.reports import parse_report_lines, read_report, write_report

CORPUS_KEY = ["corpus_file", "line_no"]


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.corpus_lines(spark, tables_dir)


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.word_tokens(_corpus(spark, tables_dir), "line", keep=CORPUS_KEY)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.clean_text(_corpus(spark, tables_dir), "line", keep=CORPUS_KEY)


def char_ngrams(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return X.char_ngrams(_corpus(spark, tables_dir), n, "line", keep=CORPUS_KEY)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.word_count(_corpus(spark, tables_dir)).select("word", "freq")


def ngram_frequency(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return X.ngram_frequency(_corpus(spark, tables_dir), n).select("ngram", "freq")


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequency over whole documents; LF separates words like any blank."""
    return X.word_count(tables.documents(spark, tables_dir), "text").select("word", "freq")


def documents_ngram_frequency(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return X.ngram_frequency(tables.documents(spark, tables_dir), n, "text").select("ngram", "freq")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.word_count_per_file(_corpus(spark, tables_dir)).select("corpus_file", "word", "freq")


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return X.top_words(_corpus(spark, tables_dir), k)


def vocabulary_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.vocabulary_per_file(_corpus(spark, tables_dir))


def ngram_frequency_per_lang(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return X.ngram_frequency_per_group(_corpus(spark, tables_dir), n, "lang").select("lang", "ngram", "freq")


def top_ngrams_per_lang(spark: SparkSession, tables_dir: str, n: int = 3, k: int = 10) -> DataFrame:
    return X.top_ngrams_per_group(_corpus(spark, tables_dir), n, "lang", k)


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.word_length_histogram(_corpus(spark, tables_dir)).select("length", "words")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.repeated_lines(_corpus(spark, tables_dir)).select("line", "files", "occurrences")


def sorted_report(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return X.sorted_word_report(_corpus(spark, tables_dir), k)


def corpus_word_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the search index of the corpus and return it; ``look_up`` finds a word in it."""
    output = output or scratch_path(spark, "word-index")
    W.write_word_index(W.word_index(_corpus(spark, tables_dir)), output)
    return spark.read.parquet(output)


def corpus_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return W.keywords(_corpus(spark, tables_dir), k)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_words(_corpus(spark, tables_dir))


def approx_word_frequency(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all word occurrences, with estimates."""
    words = X.words_of(_corpus(spark, tables_dir))
    return K.heavy_hitters(words, "word", share, "est_freq", max_items=1 << 17, cutoff=share * 0.95)


def text_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each corpus file as a text file (lines in order, LF-ended), then scan the
    folder back as ``line`` rows."""
    folder = scratch_path(spark, "corpus-files")
    write_lines_per_file(_corpus(spark, tables_dir), folder, "corpus_file", "line_no")
    return read_lines(spark, folder)


def report_write_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as a tab-separated report, then read back as (word, freq)."""
    folder = scratch_path(spark, "word-count-report")
    write_report(X.word_count(_corpus(spark, tables_dir)), folder, "word", "freq", sort_by_key=True)
    return read_report(spark, folder).select(F.col("key").alias("word"), F.col("value").alias("freq"))


def report_read_back(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid report lines as (report_file, line_no, key, value); invalid ones are
    written to a quarantine folder with report_file, line_no and line."""
    valid, quarantine = parse_report_lines(tables.report_lines(spark, tables_dir))
    quarantine.select("report_file", "line_no", "line").write.mode("errorifexists").parquet(
        quarantine_path or scratch_path(spark, "report-quarantine")
    )
    return valid.select("report_file", "line_no", "key", "value")


def merged_word_reports(report_rows: DataFrame, prefix: str = "reports/wordcount-") -> DataFrame:
    """(word, total, files) over valid lines of word-count report files."""
    valid, _ = parse_report_lines(report_rows.filter(F.startswith("report_file", F.lit(prefix))))
    per_file = valid.groupBy(F.col("key").alias("word"), "report_file").agg(F.sum("value").alias("t"))
    return per_file.groupBy("word").agg(
        F.sum("t").cast("bigint").alias("total"), F.count(F.lit(1)).alias("files")
    )


def report_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_word_reports(tables.report_lines(spark, tables_dir))


# ---------------------------------------------------------------------------------
# Expected results stated in DuckDB SQL over the same tables, used by the tests.
# Words: maximal runs of characters other than space, tab, LF, CR and form feed.
# Cleaning: delete all but ASCII letters, digits, space, tab, LF, VT, FF and CR.

_WORDS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
_CLEAN = r"regexp_replace(line, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')"
_CLEAN_WORDS = r"regexp_extract_all(" + _CLEAN + r", '[^ \t\n\r\f]+')"


def _ngram_rows(n: int, keep: str) -> str:
    return (
        f"SELECT {keep}, substring(word, i, {n}) AS ngram FROM (SELECT {keep}, word, "
        f"unnest(generate_series(1, length(word) - {n - 1})) AS i FROM (SELECT {keep}, "
        f"unnest({_CLEAN_WORDS}) AS word FROM corpus_lines) WHERE length(word) >= {n})"
    )


WORD_TOKENS_SQL = (
    f"SELECT corpus_file, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word "
    f"FROM (SELECT corpus_file, line_no, {_WORDS} AS w FROM corpus_lines)"
)
CLEAN_TEXT_SQL = f"SELECT corpus_file, line_no, {_CLEAN} AS text FROM corpus_lines"
CHAR_NGRAMS_SQL = (
    "SELECT corpus_file, line_no, CAST(position AS INTEGER) AS position, CAST(i AS INTEGER) AS start, "
    "substring(word, i, 3) AS ngram FROM (SELECT corpus_file, line_no, position, word, "
    "unnest(generate_series(1, length(word) - 2)) AS i FROM (SELECT corpus_file, line_no, "
    "generate_subscripts(w, 1) AS position, unnest(w) AS word FROM (SELECT corpus_file, line_no, "
    f"{_CLEAN_WORDS} AS w FROM corpus_lines)) WHERE length(word) >= 3)"
)
DOCUMENTS_WORD_COUNT_SQL = (
    r"SELECT word, count(*) AS freq FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word "
    r"FROM documents) GROUP BY word"
)
DOCUMENTS_NGRAM_FREQUENCY_SQL = (
    r"SELECT substring(word, i, 2) AS ngram, count(*) AS freq FROM (SELECT word, "
    r"unnest(generate_series(1, length(word) - 1)) AS i FROM (SELECT unnest(regexp_extract_all("
    r"regexp_replace(text, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g'), '[^ \t\n\r\f]+')) AS word FROM documents) "
    r"WHERE length(word) >= 2) GROUP BY 1"
)
WORD_COUNT_PER_FILE_SQL = (
    f"SELECT corpus_file, word, count(*) AS freq FROM (SELECT corpus_file, unnest({_WORDS}) AS word "
    "FROM corpus_lines) GROUP BY corpus_file, word"
)
TOP_WORDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq FROM "
    f"(SELECT word, count(*) AS freq FROM (SELECT unnest({_WORDS}) AS word FROM corpus_lines) GROUP BY word) "
    "ORDER BY freq DESC, word LIMIT 20"
)
VOCABULARY_PER_FILE_SQL = (
    "SELECT corpus_file, count(*) AS lines, count(*) FILTER (WHERE len(w) = 0) AS blank_lines, "
    "CAST(sum(len(w)) AS BIGINT) AS words, "
    "(SELECT count(DISTINCT x) FROM (SELECT unnest(flatten(list(w))) AS x)) AS distinct_words "
    f"FROM (SELECT corpus_file, {_WORDS} AS w FROM corpus_lines) GROUP BY corpus_file"
)
NGRAM_FREQUENCY_PER_LANG_SQL = f"SELECT lang, ngram, count(*) AS freq FROM ({_ngram_rows(2, 'lang')}) GROUP BY lang, ngram"
TOP_NGRAMS_PER_LANG_SQL = (
    "SELECT lang, rank, ngram, freq FROM (SELECT lang, ngram, freq, CAST(row_number() OVER (PARTITION BY lang "
    "ORDER BY freq DESC, ngram) AS INTEGER) AS rank FROM (SELECT lang, ngram, count(*) AS freq FROM "
    f"({_ngram_rows(3, 'lang')}) GROUP BY lang, ngram)) WHERE rank <= 10"
)
WORD_LENGTH_HISTOGRAM_SQL = (
    "SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS words FROM "
    f"(SELECT unnest({_WORDS}) AS word FROM corpus_lines) GROUP BY 1"
)
REPEATED_LINES_SQL = (
    "SELECT line, count(DISTINCT corpus_file) AS files, count(*) AS occurrences FROM corpus_lines "
    r"WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*') GROUP BY line HAVING count(DISTINCT corpus_file) >= 2"
)
SORTED_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY word) AS INTEGER) AS position, word, freq FROM "
    f"(SELECT word, count(*) AS freq FROM (SELECT unnest({_WORDS}) AS word FROM corpus_lines) GROUP BY word) "
    "ORDER BY word LIMIT 100"
)
TEXT_LINE_SCAN_SQL = "SELECT line FROM corpus_lines"
REPORT_WRITE_ROUNDTRIP_SQL = (
    f"SELECT word, count(*) AS freq FROM (SELECT unnest({_WORDS}) AS word FROM corpus_lines) GROUP BY word"
)
# A valid report line: a tab, then after one trailing CR an optional '-' and 1 to 19 digits fitting bigint.
_REPORT_PARTS = (
    r"SELECT *, regexp_extract(line, '^((?s).*)\t(-?[0-9]{1,19})\r?$', ['k', 'v']) AS g FROM report_lines"
)
REPORT_READ_BACK_SQL = (
    f"SELECT report_file, line_no, g.k AS key, TRY_CAST(g.v AS BIGINT) AS value FROM ({_REPORT_PARTS}) "
    r"WHERE regexp_matches(line, '^(?s).*\t-?[0-9]{1,19}\r?$') AND TRY_CAST(g.v AS BIGINT) IS NOT NULL"
)
REPORT_MERGE_SQL = (
    "SELECT key AS word, CAST(sum(value) AS BIGINT) AS total, count(DISTINCT report_file) AS files FROM "
    f"({REPORT_READ_BACK_SQL}) WHERE starts_with(report_file, 'reports/wordcount-') GROUP BY key"
)
# Terms: maximal runs of letters, combining marks and decimal digits, in lower case.
_TERMS = (
    r"SELECT corpus_file, line_no, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+'))) AS term FROM corpus_lines"
)
CORPUS_WORD_INDEX_SQL = (
    "SELECT term, corpus_file, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS lines "
    f"FROM ({_TERMS}) GROUP BY term, corpus_file"
)
CORPUS_KEYWORDS_SQL = f"""
WITH c AS (SELECT corpus_file, term, count(*) AS occurrences FROM ({_TERMS}) GROUP BY ALL),
d AS (SELECT term, count(*) AS files FROM c GROUP BY term),
s AS (SELECT c.*, round(occurrences * ln((SELECT count(DISTINCT corpus_file) FROM c) / files), 6) AS score FROM c JOIN d USING (term)),
r AS (SELECT *, row_number() OVER (PARTITION BY corpus_file ORDER BY score DESC, term) AS rank FROM s)
SELECT corpus_file, CAST(rank AS INTEGER) AS rank, term, occurrences, score FROM r WHERE rank <= 10
"""
