"""Plain text files as one row per line, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan a file, a directory (recursively) or a glob as rows of ``line string``.

    Line ends (LF, CR, CRLF) are removed; blank lines and an unterminated last line
    are kept. Bytes that are not valid UTF-8 are replaced, so keys compare as text.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.option("recursiveFileLookup", "true").text(paths)
    return df.select(F.make_valid_utf8("value").alias("line"))


def write_lines_per_file(
    df: DataFrame, path: str, file_col: str, order_col: str, line_col: str = "line"
) -> None:
    """Write one UTF-8 text file per value of ``file_col``, lines in ``order_col`` order.

    Each value's rows are sent to one task and sorted there, so every file is written
    by a single writer, each line ended by LF. Fails if ``path`` exists.
    """
    (
        df.select(file_col, order_col, line_col)
        .repartition(file_col)
        .sortWithinPartitions(file_col, order_col)
        .select(F.col(file_col).alias("file"), F.col(line_col).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("file")
        .text(path)
    )
