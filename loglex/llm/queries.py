"""The training-data operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.llm.context_tree import score_texts
from loglex.llm.decontamination import benchmark_hits
from loglex.llm.exact_copies import exact_copies
from loglex.llm.html_text import extract_main_text
from loglex.llm.language_profiles import identify_languages, learn_profiles
from loglex.llm.license_scan import scan_licenses
from loglex.llm.line_spread import drop_spread_lines
from loglex.llm.mixing import mix_sources, word_count
from loglex.llm.near_duplicates import near_duplicates
from loglex.llm.phrases import collocations
from loglex.llm.secret_scan import scan_secrets
from loglex.llm.spelling import spelling_variants
from loglex.llm.url_rules import judge_urls

#: One document in this many is held out of language training.
HOLD_OUT = 3
#: One document in this many is held out of the language models that score texts.
SCORE_HOLD_OUT = 7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, by shingles of four words."""
    return near_duplicates(table(spark, folder, "documents"), width=4)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the open ones, and all places."""
    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    is_open = F.filter("secrets", lambda x: x.is_open)

    def count(kind: str) -> Column:
        return F.size(F.filter(is_open, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    def places(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(places(is_open), 256).alias("base_sha256"),
        places("secrets").alias("spans"),
        "cut_layers",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    return benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in training order, with how much the mix takes of each."""
    sized = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "positions")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 1
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    profiles = learn_profiles(documents.where("NOT held_out"))
    return identify_languages(documents.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url")).drop("url")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    found = scan_licenses(table(spark, folder, "documents"))
    joined = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that many sources repeat."""
    return drop_spread_lines(table(spark, folder, "documents").select("doc_id", "source", "text"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exact copies of each document, white space aside."""
    return exact_copies(table(spark, folder, "documents")).drop("bucket")


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of the documents with the more frequent word that each is probably a variant of."""
    return spelling_variants(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under language models learned from those not held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % SCORE_HOLD_OUT == 2
    return score_texts(table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return collocations(table(spark, folder, "documents"))
