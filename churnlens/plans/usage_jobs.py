"""Jobs on how the service is used, over the log of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import usage
from churnlens.plans.delivery_jobs import merge_late_events
from churnlens.plans.log_jobs import clean_listen_log_frame
from churnlens.session import join_path, run_folder
from churnlens.sources.sinks import write_table


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users; the daily sketches are stored and answer all ranges."""
    path = join_path(run_folder(spark, "active_users"), "daily_sketches")
    write_table(usage.daily_user_sketches(clean_listen_log_frame(spark, base_dir)), path)
    return usage.rolling_active_users(spark.read.parquet(path))


def lost_events_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that are missing from each day's sessions after all deliveries were merged."""
    return usage.lost_events(merge_late_events(spark, base_dir))


def shared_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that play songs in several sessions at once."""
    return usage.shared_accounts(clean_listen_log_frame(spark, base_dir))


def artist_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each artist is among listeners."""
    return usage.artist_influence(usage.heard_artists(clean_listen_log_frame(spark, base_dir)))
