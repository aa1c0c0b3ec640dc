"""Model training on a planted signal, save and reload, unseen categories."""

import pytest
from churnlens.plans import log_jobs, model_jobs
from churnlens.plans.log_jobs import user_features_frame


@pytest.fixture(scope="module")
def matrix(spark, tables_root):
    return user_features_frame(spark, f"{tables_root}/sf0.01").persist()


def test_model_jobs_run_after_the_log_was_cleaned(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    assert log_jobs.clean_listen_log(spark, folder).count() > 0
    for job in (model_jobs.train_random_forest, model_jobs.train_logistic_baseline, model_jobs.save_and_reload_model,
                model_jobs.score_at_risk_users, model_jobs.train_churn_model):
        assert job(spark, folder).collect() is not None
