"""Jobs over a folder of tables that look for structure: networks, links, phrases, shared text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglex.operators import byte_ranges, caching, click_paths, misspellings, networks, passages, phrase_search, site_map, traffic_levels
from loglex.session import scratch_path
from loglex.sources import tables

PHRASES = ("the", "end of chapter", "all rights reserved")


def log_delivery_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which bytes of each log file came on time, came late or never came."""
    return byte_ranges.log_delivery_ranges(tables.access_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def busy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks with at least a hundredth of all lines, apart from busy ones inside them."""
    return networks.busy_networks(tables.access_lines(spark, tables_dir))


def clicks_from_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clicks each page lies from the home page."""
    return site_map.clicks_from_home(tables.access_lines(spark, tables_dir))


def url_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per kind of page, with varying parts of the address folded."""
    return site_map.url_templates(tables.access_lines(spark, tables_dir))


def frequent_click_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of three to five pages that at least three clients took."""
    return click_paths.frequent_click_paths(tables.access_lines(spark, tables_dir))


def site_traffic_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The levels between which each site's daily traffic moved."""
    lines, manifest = tables.access_lines(spark, tables_dir), tables.log_files(spark, tables_dir)
    return traffic_levels.site_traffic_levels(lines, manifest, tables.hosts(spark, tables_dir))


def cache_savings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a shared cache that keeps responses for an hour would have saved for each path."""
    return caching.cache_savings(tables.access_lines(spark, tables_dir))


def corpus_phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best lines for some phrases, from a newly written phrase index."""
    lines, index = tables.corpus_lines(spark, tables_dir), scratch_path(spark, "phrase-index")
    phrase_search.write_phrase_index(lines, index)
    return phrase_search.search_phrases(lines, index, PHRASES)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of eight or more words that corpus files have in common."""
    return passages.shared_passages(tables.corpus_lines(spark, tables_dir))


def likely_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words close to one that is at least a hundred times as frequent."""
    return misspellings.likely_misspellings(tables.corpus_lines(spark, tables_dir))
