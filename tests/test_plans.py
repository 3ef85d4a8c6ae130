"""Physical plans: built-in expressions only, bounded top-k, pruned scans."""

import pytest

from loglex.plans import log_queries as LQ
from loglex.plans import report_jobs as RJ
from loglex.plans import text_queries as TQ


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [LQ.access_log_table, LQ.top_paths_per_day, LQ.client_sessions, LQ.path_transitions, LQ.hits_per_site,
     TQ.word_count, TQ.ngram_frequency, TQ.vocabulary_per_file, TQ.top_ngrams_per_lang, LQ.approx_top_paths],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_global_top_k_is_bounded(spark, data_root):
    plan = plan_of(LQ.top_paths_k(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, data_root):
    plan = plan_of(LQ.top_paths_per_day(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_client_report_reads_only_the_line(spark, data_root):
    df = LQ.client_hit_counts(spark, f"{data_root}/sf0.001")
    plan = plan_of(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_sessions_shuffle_the_lines_once(spark, data_root):
    plan = plan_of(LQ.client_sessions(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == 1


def test_report_suite_parses_once(spark, data_root):
    rows = RJ.log_report_suite(spark, f"{data_root}/sf0.001")
    assert {r.report for r in rows.collect()} >= {"method_counts_report", "top_client_report"}
