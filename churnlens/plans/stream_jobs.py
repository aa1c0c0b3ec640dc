"""Streaming jobs over the delivered lines, each run to completion.

A job streams the ``log_lines`` table with an available-now trigger (all
data present, then stop), waits for the query, and returns the table the
stream maintains. Restarting a job on the same folder resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import modeling, upserts
from churnlens.plans.delivery_jobs import _ONCE_SOURCE, LINES_TYPED_CTE
from churnlens.plans.log_jobs import clean_listen_log_frame
from churnlens.plans.model_jobs import train_churn_model
from churnlens.plans.duckdb_sql import clean_ctes, with_clean
from churnlens.schema import CLEAN_COLUMNS
from churnlens.session import join_path, path_exists, run_folder, use_utc
from churnlens.streaming import pipelines as sp

CLEAN_SELECT = ", ".join(CLEAN_COLUMNS)


def table_glob(base_dir: str, name: str) -> str:
    """A glob that matches exactly one table file; the file source needs a folder or a glob."""
    return join_path(base_dir, f"{name}.parque[t]")


def _source(spark: SparkSession, base_dir: str) -> str:
    use_utc(spark)
    return table_glob(base_dir, "log_lines")


def stream_ingest_log_lines(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Stream delivered lines into the clean log with a checkpoint, then read it."""
    folder = folder or run_folder(spark, "stream_ingest")
    sp.start_ingest(spark, _source(spark, base_dir), folder).awaitTermination()
    return sp.ingested_rows(spark, folder)


_LINES_CLEAN = f"""{LINES_TYPED_CTE.format(source=_ONCE_SOURCE)},
{clean_ctes('lines_typed', ['file_name', 'line_no'], 'lines_')}"""

STREAM_INGEST_LOG_LINES_SQL = f"WITH {_LINES_CLEAN}\nSELECT {CLEAN_SELECT}, file_name, line_no FROM lines_clean_log"


def _aggregate_job(spark, base_dir, folder, name, partial):
    folder = folder or run_folder(spark, name)
    sp.start_partials(spark, _source(spark, base_dir), folder, partial).awaitTermination()
    return sp.read_partials(spark, folder)


def stream_user_activity_daily(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per-user daily events, plays, sessions and listening time, late events included."""
    partials = _aggregate_job(spark, base_dir, folder, "stream_activity", sp.user_day_session_aggregate)
    return sp.merged_user_day_sessions(partials)


STREAM_USER_ACTIVITY_DAILY_SQL = f"""WITH {_LINES_CLEAN}
SELECT userId AS user_id, CAST(ts AS DATE) AS day, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays, COUNT(DISTINCT sessionId) AS sessions,
       SUM(CASE WHEN page = 'NextSong' THEN length END) AS listen_seconds
FROM lines_clean_log GROUP BY 1, 2
"""


def stream_session_spans(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Start, end, duration, events and plays of every delivered session."""
    partials = _aggregate_job(spark, base_dir, folder, "stream_sessions", sp.session_span_aggregate)
    return sp.merged_session_spans(partials)


STREAM_SESSION_SPANS_SQL = f"""WITH {_LINES_CLEAN}
SELECT userId AS user_id, sessionId AS session_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts,
       CAST(epoch(MAX(ts)) - epoch(MIN(ts)) AS BIGINT) AS duration_s, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM lines_clean_log GROUP BY 1, 2
"""


def stream_plays_by_artist_hourly(spark: SparkSession, base_dir: str,
                                  folder: str | None = None) -> DataFrame:
    """Plays and distinct listeners per artist and UTC hour."""
    partials = _aggregate_job(spark, base_dir, folder, "stream_artists", sp.artist_hour_listener_aggregate)
    return sp.merged_artist_hours(partials)


STREAM_PLAYS_BY_ARTIST_HOURLY_SQL = f"""WITH {_LINES_CLEAN}
SELECT artist, date_trunc('hour', ts) AS hour, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
FROM lines_clean_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1, 2
"""


def stream_cancellation_alerts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """One alert per distinct delivered cancellation."""
    folder = folder or run_folder(spark, "stream_alerts")
    sp.start_alerts(spark, _source(spark, base_dir), folder).awaitTermination()
    return sp.alerts_table(spark, folder)


STREAM_CANCELLATION_ALERTS_SQL = f"""WITH {_LINES_CLEAN}
SELECT DISTINCT ON (userId, sessionId, itemInSession, ts)
       userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts AS cancelled_at,
       level, location, registration,
       CAST(floor((epoch(ts) - epoch(registration)) / 86400) AS INTEGER) AS tenure_days
FROM lines_clean_log WHERE page = 'Cancellation Confirmation'
"""


def stream_churn_label_updates(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Churn labels seeded from the clean log, then kept current from delivered events."""
    folder = folder or run_folder(spark, "stream_labels")
    target = join_path(folder, "labels")
    if not upserts.has_seed(spark, target):
        upserts.seed_keyed(spark, sp.churn_label_aggregate(clean_listen_log_frame(spark, base_dir)), target)
    sp.start_label_updates(spark, _source(spark, base_dir), folder, target).awaitTermination()
    return upserts.read_keyed(spark, target)


STREAM_CHURN_LABEL_UPDATES_SQL = with_clean("""
SELECT userId AS user_id,
       CAST(MAX(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churned,
       MIN(CASE WHEN page = 'Cancellation Confirmation' THEN ts END) AS first_cancel_ts,
       MAX(ts) AS last_event_ts
FROM all_rows GROUP BY userId
""", extra_ctes=f"""{_LINES_CLEAN},
all_rows AS (SELECT {CLEAN_SELECT} FROM clean_log UNION ALL SELECT {CLEAN_SELECT} FROM lines_clean_log)""")


def stream_rescore_users(spark: SparkSession, base_dir: str, folder: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Churn risks of all users with delivered events, and who newly entered the at-risk range.

    Without ``model_dir`` a model is trained on the log and saved first, so the
    stream always scores with a model from storage.
    """
    folder = folder or run_folder(spark, "stream_risks")
    if model_dir is None:
        model_dir = join_path(folder, "model")
        if not path_exists(spark, join_path(model_dir, "stages")):
            train_churn_model(spark, base_dir, model_dir)
    sp.start_rescoring(spark, _source(spark, base_dir), folder, clean_listen_log_frame(spark, base_dir),
                       modeling.load_model(model_dir)).awaitTermination()
    return upserts.read_keyed(spark, join_path(folder, "risks"))


def stream_silence_alerts(spark: SparkSession, base_dir: str, folder: str | None = None, idle_days: int = 7) -> DataFrame:
    """Silences of at least ``idle_days`` in the log and the deliveries, with the return where there was one."""
    folder = folder or run_folder(spark, "stream_silences")
    sp.start_silence_alerts(spark, _source(spark, base_dir), folder, clean_listen_log_frame(spark, base_dir),
                            idle_days).awaitTermination()
    return sp.silence_alerts(spark, folder)
