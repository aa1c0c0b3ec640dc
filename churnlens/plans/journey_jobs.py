"""Jobs on what leads users to cancel, over the clean log of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import journeys
from churnlens.plans.log_jobs import clean_listen_log_frame


def paths_to_cancellation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page sequences of the last week before users cancel, beside the last week of users who stay."""
    return journeys.cancellation_paths(clean_listen_log_frame(spark, base_dir))


def expected_weeks_to_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many more weeks free, paid and silent users stay on average."""
    return journeys.expected_weeks_to_churn(clean_listen_log_frame(spark, base_dir))


def churn_hazard_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """How last week's behaviour changes the odds of cancelling this week."""
    return journeys.churn_hazard(clean_listen_log_frame(spark, base_dir))


def page_effect_on_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn after weeks with a page, beside comparable users' weeks without it."""
    return journeys.page_effects(clean_listen_log_frame(spark, base_dir))
