"""Runnable jobs.

Functions named after a job take ``(spark, tables_dir)`` and return the result as
a DataFrame, reading the parquet tables of ``tables_dir``. The ``*_job`` functions
take input and output paths of text files, like a command-line batch job.
"""
