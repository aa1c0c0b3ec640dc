"""Physical-plan properties: built-in expressions only, partial aggregation, bounded top-k."""

import contextlib
import io

import pytest

from churnlens.plans import delivery_jobs, log_jobs, score_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

JOBS = [log_jobs.build_user_features, log_jobs.churn_running_count, log_jobs.segment_churn_report,
        log_jobs.categorical_profile, log_jobs.enrich_events_with_agent, log_jobs.repair_mis_encoded_text,
        log_jobs.weekly_activity_trend, log_jobs.cohort_retention, score_jobs.evaluate_model_runs,
        score_jobs.roc_curve, delivery_jobs.ingest_log_lines]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, tables_root, job):
    plan = plan_of(job(spark, f"{tables_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_feature_matrix_aggregates_partially_and_prunes_columns(spark, tables_root):
    df = log_jobs.user_features_frame(spark, f"{tables_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "partial_mode" in plan and "partial_count" in plan
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    schemas = [line for line in buffer.getvalue().split("\n") if line.startswith("ReadSchema")]
    assert schemas and all("song" not in s and "artist" not in s for s in schemas)


def test_global_rankings_use_per_partition_top_k(spark, tables_root):
    for job in (log_jobs.preview_rows, log_jobs.top_categories, log_jobs.top_artists_by_plays):
        assert "TakeOrderedAndProject" in plan_of(job(spark, f"{tables_root}/sf0.001"))
    assert "WindowGroupLimit" in plan_of(log_jobs.categorical_profile(spark, f"{tables_root}/sf0.001"))
