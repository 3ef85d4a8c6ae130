"""Tab-separated reports: one line per row, ``key<TAB>value<LF>``, no header or quoting.

The text writer is used rather than the CSV writer, which would quote keys holding
double quotes and trim trailing blanks. Writing refuses an existing target path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.sources.lines import read_lines

# A valid report line: key, the last tab, then an optional '-' and 1 to 19 digits,
# with at most one trailing CR.
REPORT_LINE_PATTERN = r"(?s)^(.*)\t(-?[0-9]{1,19})\r?\z"


def report_lines_of(df: DataFrame, key: str, value: str, key_suffix: str = "") -> DataFrame:
    """Render rows as report lines; the row order of ``df`` is kept."""
    return df.select(
        F.concat(
            F.col(key).cast("string"), F.lit(key_suffix), F.lit("\t"), F.col(value).cast("string")
        ).alias("value")
    )


def write_report(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    key_suffix: str = "",
    sort_by_key: bool = False,
) -> None:
    """Write ``df`` as a report folder at ``path``; fail without writing if it exists.

    With ``sort_by_key`` the lines are range-partitioned and sorted by the UTF-8 bytes
    of the key, so part files read in name order give one sorted report. Otherwise the
    current row order is written as is (a top-k result keeps its descending order).
    """
    if sort_by_key:
        df = df.orderBy(F.col(key).cast("string"))
    report_lines_of(df, key, value, key_suffix).write.mode("errorifexists").text(path)


def split_report_line(line: Column) -> tuple[Column, Column]:
    """Key (text before the last tab) and value (bigint) of a valid report line."""
    key = F.regexp_extract(line, REPORT_LINE_PATTERN, 1)
    value = F.regexp_extract(line, REPORT_LINE_PATTERN, 2).try_cast("bigint")
    return key, value


def is_valid_report_line(line: Column) -> Column:
    _, value = split_report_line(line)
    return line.rlike(REPORT_LINE_PATTERN) & value.isNotNull()


def parse_report_lines(df: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split report lines into (valid rows with key and value, quarantined rows).

    Every input row lands in exactly one of the two outputs; the other columns of
    ``df`` are kept in both.
    """
    line = F.col(line_col)
    key, value = split_report_line(line)
    flagged = df.withColumn("_valid", F.coalesce(is_valid_report_line(line), F.lit(False)))
    others = [c for c in df.columns if c != line_col]
    valid = flagged.filter("_valid").select(*others, key.alias("key"), value.alias("value"))
    quarantine = flagged.filter(~F.col("_valid")).drop("_valid")
    return valid, quarantine


def read_report(
    spark: SparkSession, path: str, key_suffix: str = "", key_type: str = "string"
) -> DataFrame:
    """Read a report folder back as (key, value), stripping ``key_suffix`` from keys."""
    valid, _ = parse_report_lines(read_lines(spark, path))
    key = F.col("key")
    if key_suffix:
        key = F.when(
            F.endswith(key, F.lit(key_suffix)),
            F.expr(f"left(key, length(key) - {len(key_suffix)})"),
        ).otherwise(key)
    return valid.select(key.cast(key_type).alias("key"), F.col("value"))
