"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared checkpoint folder and read it back.

    Later steps then read the files instead of computing the table again, also after
    an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Lookup tables of up to this many short rows are sent to every executor.
BROADCAST_ROWS = 200_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast when it has at most ``BROADCAST_ROWS`` rows.

    A larger table is joined by shuffling, with the same result.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text, each with one blank before it and one after the last.

    A word is a run of letters, digits and non-ASCII characters. A text without words,
    or a null, gives a single blank.
    """
    blanked = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(blanked), F.when(F.trim(blanked) != "", F.lit(" ")).otherwise(F.lit("")))


def blanks(text: Column) -> Column:
    """How many blanks a text has."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def in_large_tasks(documents: DataFrame) -> DataFrame:
    """``documents`` in at most two tasks per core.

    For counts that are added up inside a task: the more text it reads, the fewer rows it
    sends for values that occur everywhere.
    """
    return documents.coalesce(2 * documents.sparkSession.sparkContext.defaultParallelism)
