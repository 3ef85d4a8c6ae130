"""loglex: Spark-native analytics for plain-text corpora and web-server access logs.

Every operator is a lazy function from DataFrame to DataFrame built from Spark's
built-in expressions, so Catalyst can push filters and projections into the scan,
aggregate partially before each shuffle and keep work inside whole-stage codegen.

Layout:
  functions/  column expressions (tokenizing, cleaning, access-log field extraction)
  sources/    readers and writers (text lines, tab-separated reports, parquet tables)
  operators/  DataFrame -> DataFrame operators (counts, top-k, sessions, sketches, ...)
  plans/      runnable jobs over a folder of tables or over input and output paths
  streaming/  Structured Streaming versions of the running reports and the ingest
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
