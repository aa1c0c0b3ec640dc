"""Declared schemas and the event vocabulary of the activity log."""

from __future__ import annotations

from pyspark.sql import types as T

#: Page value of a song play.
PLAY_PAGE = "NextSong"
#: Page value that confirms a cancellation; it defines churn.
CANCEL_PAGE = "Cancellation Confirmation"

#: The 18 raw fields, in the alphabetical order that JSON inference produces.
RAW_LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.LongType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

RAW_COLUMNS = [f.name for f in RAW_LOG_SCHEMA.fields]

#: Clean-log types of the fields that cleaning changes.
CLEAN_TYPES = {
    "registration": T.TimestampType(),
    "status": T.StringType(),
    "ts": T.TimestampType(),
    "userId": T.LongType(),
}

CLEAN_LOG_SCHEMA = T.StructType([
    T.StructField(f.name, CLEAN_TYPES.get(f.name, f.dataType),
                  f.name not in ("userId", "sessionId"))
    for f in RAW_LOG_SCHEMA.fields
])

CLEAN_COLUMNS = RAW_COLUMNS

#: The eleven text columns that the categorical profile covers.
PROFILE_TEXT_COLUMNS = ["artist", "auth", "firstName", "gender", "lastName", "level",
                        "location", "method", "page", "song", "status"]

#: One delivered line of a JSON-lines file.
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_kind", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("outcome", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "listen_log": RAW_LOG_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}

#: Columns of the user feature matrix, in order.
FEATURE_COLUMNS = [
    "user_id", "churned", "avg_songs_week", "avg_sessions_week", "avg_session_duration",
    "cohort", "avg_length", "metropolitan_area", "state", "gender", "level", "browser",
    "os", "device", "is_phone", "is_tablet", "is_computer",
]

#: Numeric model inputs, in vector order.
NUMERIC_FEATURES = ["avg_songs_week", "avg_sessions_week", "avg_session_duration",
                    "avg_length", "is_phone", "is_tablet", "is_computer"]
#: Categorical model inputs, one-hot encoded in this order after the numbers.
CATEGORICAL_FEATURES = ["level", "gender", "cohort", "browser", "device", "os"]
