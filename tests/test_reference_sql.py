"""Every job with a DuckDB statement of its result gives exactly those rows.

The statements state the field and counting rules directly in SQL, so they check
the Spark jobs independently. Run on the smallest tables and on the copy with
nulls, repeated rows and repeated keys.
"""

import os

import pytest

from loglex.plans import log_queries as LQ
from loglex.plans import report_jobs as RJ
from loglex.plans import text_queries as TQ
from tests.conftest import duck_over, normalized

CASES = [
    (LQ.access_log_table, LQ.ACCESS_LOG_TABLE_SQL),
    (LQ.hits_per_status, LQ.HITS_PER_STATUS_SQL),
    (LQ.hits_per_day, LQ.HITS_PER_DAY_SQL),
    (LQ.bytes_per_day, LQ.BYTES_PER_DAY_SQL),
    (LQ.hits_per_method_status, LQ.HITS_PER_METHOD_STATUS_SQL),
    (LQ.hits_per_directory, LQ.HITS_PER_DIRECTORY_SQL),
    (LQ.error_share_per_path, LQ.ERROR_SHARE_PER_PATH_SQL),
    (LQ.top_paths_per_day, LQ.TOP_PATHS_PER_DAY_SQL),
    (LQ.not_found_top_paths, LQ.NOT_FOUND_TOP_PATHS_SQL),
    (LQ.distinct_clients_per_day, LQ.DISTINCT_CLIENTS_PER_DAY_SQL),
    (LQ.hits_per_hour, LQ.HITS_PER_HOUR_SQL),
    (LQ.client_hit_counts, LQ.CLIENT_HIT_COUNTS_SQL),
    (LQ.client_bytes, LQ.CLIENT_BYTES_SQL),
    (LQ.top_paths_k, LQ.TOP_PATHS_K_SQL),
    (LQ.top_clients_ties_kept, LQ.TOP_CLIENTS_TIES_KEPT_SQL),
    (LQ.client_day_hits, LQ.CLIENT_DAY_HITS_SQL),
    (LQ.busiest_minutes, LQ.BUSIEST_MINUTES_SQL),
    (LQ.bytes_stats_per_status, LQ.BYTES_STATS_PER_STATUS_SQL),
    (LQ.user_agent_hits, LQ.USER_AGENT_HITS_SQL),
    (LQ.referer_hits, LQ.REFERER_HITS_SQL),
    (LQ.malformed_line_counts, LQ.MALFORMED_LINE_COUNTS_SQL),
    (LQ.access_log_dedup, LQ.ACCESS_LOG_DEDUP_SQL),
    (LQ.duplicate_delivery_report, LQ.DUPLICATE_DELIVERY_REPORT_SQL),
    (LQ.log_manifest_reconciliation, LQ.LOG_MANIFEST_RECONCILIATION_SQL),
    (LQ.late_line_report, LQ.LATE_LINE_REPORT_SQL),
    (LQ.hits_per_site, LQ.HITS_PER_SITE_SQL),
    (LQ.bytes_per_site_day, LQ.BYTES_PER_SITE_DAY_SQL),
    (LQ.host_offset_check, LQ.HOST_OFFSET_CHECK_SQL),
    (LQ.client_sessions, LQ.CLIENT_SESSIONS_SQL),
    (LQ.path_transitions, LQ.PATH_TRANSITIONS_SQL),
    (LQ.session_length_histogram, LQ.SESSION_LENGTH_HISTOGRAM_SQL),
    (LQ.status_class_per_hour, LQ.STATUS_CLASS_PER_HOUR_SQL),
    (LQ.path_depth_histogram, LQ.PATH_DEPTH_HISTOGRAM_SQL),
    (LQ.client_retention, LQ.CLIENT_RETENTION_SQL),
    (LQ.broken_link_report, LQ.BROKEN_LINK_REPORT_SQL),
    (LQ.landing_page_report, LQ.LANDING_PAGE_REPORT_SQL),
    (LQ.site_log_merge, LQ.SITE_LOG_MERGE_SQL),
    (RJ.directory_hits_report, RJ.DIRECTORY_HITS_REPORT_SQL),
    (RJ.client_hits_report, RJ.CLIENT_HITS_REPORT_SQL),
    (RJ.method_counts_report, RJ.METHOD_COUNTS_REPORT_SQL),
    (RJ.top_path_report, RJ.TOP_PATH_REPORT_SQL),
    (RJ.top_client_report, RJ.TOP_CLIENT_REPORT_SQL),
    (RJ.method_hits_report, RJ.METHOD_HITS_REPORT_SQL),
    (RJ.status_hits_report, RJ.STATUS_HITS_REPORT_SQL),
    (RJ.date_status_sum_report, RJ.DATE_STATUS_SUM_REPORT_SQL),
    (RJ.day_bytes_report, RJ.DAY_BYTES_REPORT_SQL),
    (RJ.top_clients_by_hits_report, RJ.TOP_CLIENTS_BY_HITS_REPORT_SQL),
    (RJ.top_clients_by_bytes_report, RJ.TOP_CLIENTS_BY_BYTES_REPORT_SQL),
    (RJ.log_report_suite, RJ.LOG_REPORT_SUITE_SQL),
    (RJ.word_count_report, RJ.WORD_COUNT_REPORT_SQL),
    (RJ.ngram_frequency_report, RJ.NGRAM_FREQUENCY_REPORT_SQL),
    (TQ.word_tokens, TQ.WORD_TOKENS_SQL),
    (TQ.clean_text, TQ.CLEAN_TEXT_SQL),
    (TQ.char_ngrams, TQ.CHAR_NGRAMS_SQL),
    (TQ.documents_word_count, TQ.DOCUMENTS_WORD_COUNT_SQL),
    (TQ.documents_ngram_frequency, TQ.DOCUMENTS_NGRAM_FREQUENCY_SQL),
    (TQ.word_count_per_file, TQ.WORD_COUNT_PER_FILE_SQL),
    (TQ.top_words, TQ.TOP_WORDS_SQL),
    (TQ.vocabulary_per_file, TQ.VOCABULARY_PER_FILE_SQL),
    (TQ.ngram_frequency_per_lang, TQ.NGRAM_FREQUENCY_PER_LANG_SQL),
    (TQ.top_ngrams_per_lang, TQ.TOP_NGRAMS_PER_LANG_SQL),
    (TQ.word_length_histogram, TQ.WORD_LENGTH_HISTOGRAM_SQL),
    (TQ.repeated_lines, TQ.REPEATED_LINES_SQL),
    (TQ.sorted_report, TQ.SORTED_REPORT_SQL),
    (TQ.text_line_scan, TQ.TEXT_LINE_SCAN_SQL),
    (TQ.report_write_roundtrip, TQ.REPORT_WRITE_ROUNDTRIP_SQL),
    (TQ.report_read_back, TQ.REPORT_READ_BACK_SQL),
    (TQ.report_merge, TQ.REPORT_MERGE_SQL),
    (TQ.corpus_word_index, TQ.CORPUS_WORD_INDEX_SQL),
    (TQ.corpus_keywords, TQ.CORPUS_KEYWORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no tables in {tables_dir}")
    got = normalized(job(spark, tables_dir).collect())
    expected = normalized(duck_over(tables_dir).sql(sql).fetchall())
    assert got == expected
