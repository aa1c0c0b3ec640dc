"""Jobs over the activity log: cleaning, enrichment, labels, features, profiles.

Each job takes a session and a folder of Parquet tables and returns a
DataFrame. Jobs that read "the clean log" derive it from ``listen_log`` in
the same plan (``clean_listen_log_frame``); production pipelines write it
once with ``clean_listen_log`` and point later jobs at the written table.
Each job's ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.location import metropolitan_area, state
from churnlens.functions.timefns import cohort_month, epoch_ms_to_timestamp, year_week
from churnlens.operators import activity, cleaning, clients, features, labels, profiling, segments, upserts
from churnlens.plans.duckdb_sql import (agent_case_sql, epoch_sql, repair_pass_sql,
                                           with_clean, with_features)
from churnlens.schema import CLEAN_LOG_SCHEMA, RAW_COLUMNS
from churnlens.session import join_path, run_folder, use_utc
from churnlens.sources.sinks import write_table
from churnlens.sources import tables
from churnlens.sources.tables import read_listen_log

CLEAN_SELECT = ", ".join(RAW_COLUMNS)


def clean_listen_log_frame(spark: SparkSession, base_dir: str, clean_table: str | None = None) -> DataFrame:
    """The clean log of ``base_dir``, derived lazily from ``listen_log`` in the caller's plan.

    With ``clean_table``, the path of a table that ``clean_listen_log`` wrote,
    that table is read instead.
    """
    use_utc(spark)
    if clean_table:
        return spark.read.schema(CLEAN_LOG_SCHEMA).parquet(clean_table).select(*RAW_COLUMNS)
    return cleaning.clean_log(read_listen_log(spark, base_dir))


def user_features_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.user_feature_matrix(clean_listen_log_frame(spark, base_dir))


# --------------------------------------------------------------- cleaning

def epoch_to_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw epoch-millisecond times beside their whole-second UTC timestamps."""
    use_utc(spark)
    raw = read_listen_log(spark, base_dir)
    return raw.select(F.col("ts").alias("ts_ms"), epoch_ms_to_timestamp("ts").alias("ts"),
                      F.col("registration").alias("registration_ms"),
                      epoch_ms_to_timestamp("registration").alias("registration"))


EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT ts AS ts_ms, {epoch_sql('ts')} AS ts, registration AS registration_ms,
       {epoch_sql('registration')} AS registration
FROM listen_log
"""


def cast_raw_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw user id and status beside their parsed forms."""
    raw = read_listen_log(spark, base_dir)
    return raw.select(F.col("userId").alias("user_id_raw"),
                      cleaning.parsed_user_id("userId").alias("user_id"),
                      "status", F.col("status").cast("string").alias("status_text"))


CAST_RAW_TYPES_SQL = """
SELECT userId AS user_id_raw, TRY_CAST(userId AS BIGINT) AS user_id, status,
       CAST(status AS VARCHAR) AS status_text
FROM listen_log
"""


def drop_missing_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with a parsable user id and a session id; user id parsed."""
    raw = read_listen_log(spark, base_dir)
    parsed = raw.withColumn("userId", cleaning.parsed_user_id("userId"))
    return cleaning.drop_missing_keys(parsed).select(*RAW_COLUMNS)


DROP_MISSING_KEYS_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, TRY_CAST(userId AS BIGINT) AS userId
FROM listen_log
WHERE TRY_CAST(userId AS BIGINT) IS NOT NULL AND sessionId IS NOT NULL
"""


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after key cleaning, and the reasons rows are removed."""
    return cleaning.cleaning_audit(read_listen_log(spark, base_dir))


CLEANING_AUDIT_SQL = """
SELECT COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE TRY_CAST(userId AS BIGINT) IS NOT NULL AND sessionId IS NOT NULL) AS rows_after,
       COUNT(*) - COUNT(*) FILTER (WHERE TRY_CAST(userId AS BIGINT) IS NOT NULL AND sessionId IS NOT NULL)
           AS rows_removed,
       COUNT(*) FILTER (WHERE TRY_CAST(userId AS BIGINT) IS NULL) AS missing_user,
       COUNT(*) FILTER (WHERE sessionId IS NULL) AS missing_session
FROM listen_log
"""


def clean_listen_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw log, write it and its audit as tables, return the written log.

    The raw log is read with its declared schema. The clean table lands in a
    new folder under the session's shared folder, beside a one-row audit of
    rows before, after and removed.
    """
    raw = read_listen_log(spark, base_dir)
    out = run_folder(spark, "clean_listen_log")
    write_table(cleaning.clean_log(raw), join_path(out, "clean_log"))
    write_table(cleaning.cleaning_audit(raw), join_path(out, "audit"))  # reads two columns
    return spark.read.parquet(join_path(out, "clean_log"))


#: Most rows in one compressed JSON-lines file.
JSON_FILE_ROWS = 500_000


def read_json_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw log as JSON lines, one object per row, and read it back with its declared types.

    The files are compressed, since names and repeated values make JSON many times
    larger than the log. One task reads a compressed file, so none grows large.
    """
    path = join_path(run_folder(spark, "json_log"), "listen_log")
    read_listen_log(spark, base_dir).write.options(**{"maxRecordsPerFile": JSON_FILE_ROWS, "zlib.compress.level": "BEST_SPEED"}) \
        .json(path, compression="gzip")
    return tables.read_json_log(spark, path)


READ_JSON_LOG_SQL = f"SELECT {CLEAN_SELECT} FROM listen_log"

CLEAN_LISTEN_LOG_SQL = with_clean(f"SELECT {CLEAN_SELECT} FROM clean_log")


def lookup_events(spark: SparkSession, base_dir: str, user_id: int = 77, session_id: int = 4,
                  item_in_session: int = 0) -> DataFrame:
    """All clean events at one (user, session, position)."""
    clean = clean_listen_log_frame(spark, base_dir)
    return cleaning.lookup_event(clean, user_id, session_id, item_in_session)


LOOKUP_EVENTS_SQL = with_clean(
    f"SELECT {CLEAN_SELECT} FROM clean_log WHERE userId = 77 AND sessionId = 4 AND itemInSession = 0")


def filter_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Song plays of the clean log."""
    use_utc(spark)
    # Text repair leaves this ASCII value alone, so the raw page can be filtered in the scan.
    return cleaning.clean_log(cleaning.plays(read_listen_log(spark, base_dir)))


FILTER_PLAYS_SQL = with_clean(f"SELECT {CLEAN_SELECT} FROM clean_log WHERE page = 'NextSong'")


def select_text_columns(spark: SparkSession, base_dir: str, exclude=()) -> DataFrame:
    """The stored log's string columns, found from its schema."""
    return cleaning.select_by_type(read_listen_log(spark, base_dir), exclude=exclude)


SELECT_TEXT_COLUMNS_SQL = """
SELECT artist, auth, firstName, gender, lastName, level, location, method, page, song, userAgent, userId
FROM listen_log
"""


def transcode_column(spark: SparkSession, base_dir: str, col: str = "artist",
                     from_charset: str = "ISO-8859-1", to_charset: str = "UTF-8") -> DataFrame:
    """Distinct values of a column and their one-pass charset reinterpretation."""
    return cleaning.transcode_values(read_listen_log(spark, base_dir), col, from_charset, to_charset)


TRANSCODE_COLUMN_SQL = f"""
SELECT value, {repair_pass_sql('value')} AS transcoded
FROM (SELECT DISTINCT artist AS value FROM listen_log WHERE artist IS NOT NULL)
"""


def repair_mis_encoded_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text value that two-pass repair changes, per column, with its row count."""
    return cleaning.repair_report(read_listen_log(spark, base_dir))


def _repair_report_sql() -> str:
    cols = ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method",
            "page", "song", "userAgent", "userId"]
    union = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM listen_log WHERE {c} IS NOT NULL" for c in cols)
    return f"""
WITH pairs AS ({union}),
counted AS (SELECT column_name, value, COUNT(*) AS rows FROM pairs GROUP BY 1, 2),
p1 AS (SELECT column_name, value, rows, {repair_pass_sql('value')} AS r1 FROM counted),
p2 AS (SELECT column_name, value, rows, {repair_pass_sql('r1')} AS repaired FROM p1)
SELECT column_name, value, repaired, rows FROM p2 WHERE repaired <> value
"""


REPAIR_MIS_ENCODED_TEXT_SQL = _repair_report_sql()


def flag_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean event with a 0/1 cancellation flag."""
    clean = clean_listen_log_frame(spark, base_dir)
    return labels.flag_event(clean).select("userId", "sessionId", "itemInSession", "ts", "page", "churn")


FLAG_CANCELLATIONS_SQL = with_clean("""
SELECT userId, sessionId, itemInSession, ts, page,
       CAST(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM clean_log
""")


def registration_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-up month of each distinct (user, registration) pair."""
    clean = clean_listen_log_frame(spark, base_dir)
    pairs = clean.select("userId", "registration").distinct()
    return pairs.withColumn("cohort", cohort_month("registration"))


REGISTRATION_COHORT_SQL = with_clean("""
SELECT userId, registration, strftime(registration, '%Y-%m') AS cohort
FROM (SELECT DISTINCT userId, registration FROM clean_log)
""")


def event_year_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar year, ISO week and the year-week key of every clean event."""
    clean = clean_listen_log_frame(spark, base_dir)
    return clean.select("userId", "sessionId", "itemInSession", "ts",
                        F.year("ts").alias("year"), F.weekofyear("ts").alias("week"),
                        year_week(F.col("ts")).alias("year_week"))


EVENT_YEAR_WEEK_SQL = with_clean("""
SELECT userId, sessionId, itemInSession, ts, CAST(year(ts) AS INTEGER) AS year,
       CAST(weekofyear(ts) AS INTEGER) AS week,
       CAST(year(ts) AS VARCHAR) || '-' || CAST(weekofyear(ts) AS VARCHAR) AS year_week
FROM clean_log
""")


def split_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro area and state of every distinct location."""
    clean = clean_listen_log_frame(spark, base_dir)
    locs = clean.select("location").distinct()
    return locs.select("location", metropolitan_area("location").alias("metropolitan_area"),
                       state("location").alias("state"))


SPLIT_LOCATION_SQL = with_clean("""
SELECT location, string_split(location, ',')[1] AS metropolitan_area,
       string_split(location, ',')[2] AS state
FROM (SELECT DISTINCT location FROM clean_log)
""")


# ---------------------------------------------------------------- clients

def agent_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client attributes of every distinct agent of the clean log."""
    return clients.agent_dimension(clean_listen_log_frame(spark, base_dir))


_A = agent_case_sql("user_agent")
AGENT_DIMENSION_SQL = with_clean(f"""
SELECT user_agent, {_A['browser']} AS browser, {_A['os']} AS os, {_A['device']} AS device,
       {_A['is_phone']} AS is_phone, {_A['is_tablet']} AS is_tablet, {_A['is_computer']} AS is_computer
FROM (SELECT DISTINCT userAgent AS user_agent FROM clean_log)
""")


def enrich_events_with_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean event with its six client attributes."""
    return clients.enrich_with_agent(clean_listen_log_frame(spark, base_dir))


_E = agent_case_sql("userAgent")
ENRICH_EVENTS_WITH_AGENT_SQL = with_clean(f"""
SELECT {CLEAN_SELECT}, {_E['browser']} AS browser, {_E['os']} AS os, {_E['device']} AS device,
       {_E['is_phone']} AS is_phone, {_E['is_tablet']} AS is_tablet, {_E['is_computer']} AS is_computer
FROM clean_log
""")


def parse_user_agent_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Families, versions, brand and engine of every distinct agent."""
    return clients.parse_agent_full(clean_listen_log_frame(spark, base_dir))


# ----------------------------------------------------------------- labels

def churn_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each event, the user's cancellations at or after its time."""
    clean = clean_listen_log_frame(spark, base_dir)
    return labels.churn_running_count(clean).select("userId", "sessionId", "itemInSession", "ts",
                                                    "page", "churn_count")


CHURN_RUNNING_COUNT_SQL = with_clean("""
SELECT userId, sessionId, itemInSession, ts, page,
       CAST(SUM(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS churn_count
FROM clean_log
""")


def user_churn_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn label of every clean-log user."""
    return labels.user_label(clean_listen_log_frame(spark, base_dir))


USER_CHURN_LABEL_SQL = with_clean("""
SELECT userId AS user_id,
       CAST(MAX(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churned
FROM clean_log GROUP BY userId
""")


# --------------------------------------------------------------- activity

def weekly_activity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users, plays, sessions and cancellations per year-week."""
    return activity.weekly_activity_trend(clean_listen_log_frame(spark, base_dir))


WEEKLY_ACTIVITY_TREND_SQL = with_clean("""
SELECT CAST(year(ts) AS VARCHAR) || '-' || CAST(weekofyear(ts) AS VARCHAR) AS year_week,
       COUNT(DISTINCT userId) AS active_users,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT (userId, sessionId)) AS sessions,
       COUNT(*) FILTER (WHERE page = 'Cancellation Confirmation') AS cancellations
FROM clean_log GROUP BY 1
""")


def top_artists_by_plays(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most played artists (after text repair) with their listeners."""
    return activity.top_artists(clean_listen_log_frame(spark, base_dir), k)


TOP_ARTISTS_BY_PLAYS_SQL = with_clean("""
SELECT CAST(rank AS INTEGER) AS rank, artist, plays, listeners FROM (
    SELECT artist, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners,
           ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, artist ASC) AS rank
    FROM clean_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
WHERE rank <= 10
""")


def approx_distinct_users_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact events and approximate distinct users per UTC day."""
    return activity.approx_daily_users(clean_listen_log_frame(spark, base_dir))


def approx_session_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length."""
    return activity.session_quantiles_of_log(clean_listen_log_frame(spark, base_dir))


# ------------------------------------------------------- per-user features

def avg_songs_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.avg_songs_week(clean_listen_log_frame(spark, base_dir))


AVG_SONGS_PER_WEEK_SQL = with_features(
    "SELECT user_id, avg_songs_week FROM f_weekly WHERE n_plays > 0")


def avg_sessions_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.avg_sessions_week(clean_listen_log_frame(spark, base_dir))


AVG_SESSIONS_PER_WEEK_SQL = with_features("SELECT user_id, avg_sessions_week FROM f_weekly")


def session_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.session_spans(clean_listen_log_frame(spark, base_dir))


SESSION_SPANS_SQL = with_clean("""
SELECT userId AS user_id, sessionId AS session_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts,
       CAST(epoch(MAX(ts)) - epoch(MIN(ts)) AS BIGINT) AS duration_s, COUNT(*) AS events
FROM clean_log GROUP BY userId, sessionId
""")


def avg_session_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.avg_session_duration(clean_listen_log_frame(spark, base_dir))


AVG_SESSION_DURATION_SQL = with_features("SELECT user_id, avg_session_duration FROM f_duration")


def user_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.user_cohort(clean_listen_log_frame(spark, base_dir))


USER_COHORT_SQL = with_features("SELECT user_id, cohort FROM f_label")


def avg_song_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.avg_length(clean_listen_log_frame(spark, base_dir))


AVG_SONG_LENGTH_SQL = with_features("SELECT user_id, avg_length FROM f_label")


def latest_metro_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.latest_value(clean_listen_log_frame(spark, base_dir), "metropolitan_area")


LATEST_METRO_AREA_SQL = with_features("SELECT user_id, metropolitan_area FROM f_latest_metro")


def latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.latest_value(clean_listen_log_frame(spark, base_dir), "state")


LATEST_STATE_SQL = with_features("SELECT user_id, state FROM f_latest_state")


def latest_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.latest_value(clean_listen_log_frame(spark, base_dir), "gender")


LATEST_GENDER_SQL = with_features("SELECT user_id, gender FROM f_latest_gender")


def latest_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.latest_value(clean_listen_log_frame(spark, base_dir), "level")


LATEST_LEVEL_SQL = with_features("SELECT user_id, level FROM f_latest_level")


def most_used_browser(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.most_frequent(clean_listen_log_frame(spark, base_dir), "browser")


MOST_USED_BROWSER_SQL = with_features("SELECT user_id, browser FROM f_mode_browser")


def most_used_os(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.most_frequent(clean_listen_log_frame(spark, base_dir), "os")


MOST_USED_OS_SQL = with_features("SELECT user_id, os FROM f_mode_os")


def most_used_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.most_frequent(clean_listen_log_frame(spark, base_dir), "device")


MOST_USED_DEVICE_SQL = with_features("SELECT user_id, device FROM f_mode_device")


def mostly_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.most_frequent(clean_listen_log_frame(spark, base_dir), "is_phone")


MOSTLY_PHONE_SQL = with_features("SELECT user_id, CAST(is_phone AS INTEGER) AS is_phone FROM f_mode_phone")


def mostly_tablet(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.most_frequent(clean_listen_log_frame(spark, base_dir), "is_tablet")


MOSTLY_TABLET_SQL = with_features(
    "SELECT user_id, CAST(is_tablet AS INTEGER) AS is_tablet FROM f_mode_tablet")


def mostly_computer(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.most_frequent(clean_listen_log_frame(spark, base_dir), "is_computer")


MOSTLY_COMPUTER_SQL = with_features(
    "SELECT user_id, CAST(is_computer AS INTEGER) AS is_computer FROM f_mode_computer")


def build_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user feature matrix, written as a table keyed by user_id, then read back."""
    out = join_path(run_folder(spark, "user_features"), "user_features")
    upserts.write_keyed(spark, user_features_frame(spark, base_dir), out)
    return upserts.read_keyed(spark, out)


BUILD_USER_FEATURES_SQL = with_features("SELECT * FROM user_features")


def cutoff_churn_features(spark: SparkSession, base_dir: str,
                          cutoff: str = "2018-12-01 00:00:00") -> DataFrame:
    """Features before the cut-off with labels from after it."""
    return features.cutoff_features(clean_listen_log_frame(spark, base_dir), cutoff)


# --------------------------------------------------------------- segments

def churn_by_latest_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, churned users and churn percentage by latest tier (all users)."""
    clean = clean_listen_log_frame(spark, base_dir)
    return segments.churn_by_attribute(labels.user_label(clean),
                                       features.latest_value(clean, "level"), "level")


CHURN_BY_LATEST_LEVEL_SQL = with_features("""
SELECT v.level, COUNT(*) AS users, COUNT(*) FILTER (WHERE l.churned = 1) AS churned,
       100.0 * COUNT(*) FILTER (WHERE l.churned = 1) / COUNT(*) AS churn_pct
FROM f_label l JOIN f_latest_level v ON v.user_id = l.user_id
GROUP BY v.level
""")


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per churn label."""
    return segments.class_balance(labels.user_label(clean_listen_log_frame(spark, base_dir)))


CLASS_BALANCE_SQL = with_features("""
SELECT CAST(churned AS INTEGER) AS churned, COUNT(*) AS users FROM f_label GROUP BY churned
""")


def churn_by_segment(spark: SparkSession, base_dir: str, col: str = "level") -> DataFrame:
    """Churned and stayed users per value of one matrix attribute."""
    return segments.churn_by_segment(user_features_frame(spark, base_dir), col)


CHURN_BY_SEGMENT_SQL = with_features("""
SELECT CAST(level AS VARCHAR) AS value, COUNT(*) FILTER (WHERE churned = 1) AS churned,
       COUNT(*) FILTER (WHERE churned = 0) AS stayed
FROM user_features GROUP BY 1
""")


def churn_share_by_segment(spark: SparkSession, base_dir: str, col: str = "level") -> DataFrame:
    """Churned and stayed users per value, with their percentage shares."""
    return segments.churn_share_by_segment(
        segments.churn_by_segment(user_features_frame(spark, base_dir), col))


CHURN_SHARE_BY_SEGMENT_SQL = with_features("""
SELECT value, churned, stayed, 100.0 * churned / (churned + stayed) AS churned_pct,
       100.0 * stayed / (churned + stayed) AS stayed_pct
FROM (SELECT CAST(level AS VARCHAR) AS value, COUNT(*) FILTER (WHERE churned = 1) AS churned,
             COUNT(*) FILTER (WHERE churned = 0) AS stayed FROM user_features GROUP BY 1)
""")


def rank_segments(spark: SparkSession, base_dir: str, col: str = "level") -> DataFrame:
    """Segment values ordered by label, by absolute counts and by percentages."""
    shares = segments.churn_share_by_segment(
        segments.churn_by_segment(user_features_frame(spark, base_dir), col))
    return segments.rank_segments(shares)


RANK_SEGMENTS_SQL = with_features("""
SELECT * FROM (
    SELECT 'label' AS order_by, CAST(ROW_NUMBER() OVER (ORDER BY value ASC NULLS FIRST) AS INTEGER) AS position,
           value, churned, stayed, churned_pct, stayed_pct FROM shares
    UNION ALL
    SELECT 'abs', CAST(ROW_NUMBER() OVER (ORDER BY churned ASC, stayed ASC, value ASC NULLS FIRST) AS INTEGER),
           value, churned, stayed, churned_pct, stayed_pct FROM shares
    UNION ALL
    SELECT 'perc', CAST(ROW_NUMBER() OVER (ORDER BY churned_pct ASC, stayed_pct ASC, churned ASC,
                                           stayed ASC, value ASC NULLS FIRST) AS INTEGER),
           value, churned, stayed, churned_pct, stayed_pct FROM shares)
""", extra_ctes="""
shares AS (
    SELECT value, churned, stayed, 100.0 * churned / (churned + stayed) AS churned_pct,
           100.0 * stayed / (churned + stayed) AS stayed_pct
    FROM (SELECT CAST(level AS VARCHAR) AS value, COUNT(*) FILTER (WHERE churned = 1) AS churned,
                 COUNT(*) FILTER (WHERE churned = 0) AS stayed FROM user_features GROUP BY 1)
)""")


def segment_churn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of churned and stayed users for nine segments."""
    return segments.segment_report(user_features_frame(spark, base_dir))


def _segment_report_sql() -> str:
    cols = ["level", "gender", "cohort", "browser", "device", "os", "is_phone", "is_tablet",
            "is_computer"]
    union = " UNION ALL ".join(
        f"SELECT '{c}' AS segment, CAST({c} AS VARCHAR) AS value, churned FROM user_features"
        for c in cols)
    return with_features(f"""
SELECT segment, value, churned, stayed, 100.0 * churned / (churned + stayed) AS churned_pct,
       100.0 * stayed / (churned + stayed) AS stayed_pct
FROM (SELECT segment, value, COUNT(*) FILTER (WHERE churned = 1) AS churned,
             COUNT(*) FILTER (WHERE churned = 0) AS stayed FROM ({union}) GROUP BY 1, 2)
""")


SEGMENT_CHURN_REPORT_SQL = _segment_report_sql()


def churn_drivers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviours and attributes that separate churned from retained users."""
    return segments.churn_drivers(user_features_frame(spark, base_dir))


# -------------------------------------------------------------- profiling

def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the raw and the clean log."""
    raw = read_listen_log(spark, base_dir)
    return (profiling.table_shape(raw, "raw")
            .unionByName(profiling.table_shape(clean_listen_log_frame(spark, base_dir), "clean")))


TABLE_SHAPE_SQL = with_clean("""
SELECT 'raw' AS stage, (SELECT COUNT(*) FROM listen_log) AS n_rows, 18 AS n_columns
UNION ALL
SELECT 'clean', (SELECT COUNT(*) FROM clean_log), 18
""")


def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the clean log with their types and nullability."""
    return profiling.schema_report(spark, clean_listen_log_frame(spark, base_dir),
                                   non_null=cleaning.KEYS)


SCHEMA_REPORT_SQL = """
SELECT * FROM (VALUES
    (1, 'artist', 'string', true), (2, 'auth', 'string', true), (3, 'firstName', 'string', true),
    (4, 'gender', 'string', true), (5, 'itemInSession', 'bigint', true),
    (6, 'lastName', 'string', true), (7, 'length', 'double', true), (8, 'level', 'string', true),
    (9, 'location', 'string', true), (10, 'method', 'string', true), (11, 'page', 'string', true),
    (12, 'registration', 'timestamp', true), (13, 'sessionId', 'bigint', false),
    (14, 'song', 'string', true), (15, 'status', 'string', true), (16, 'ts', 'timestamp', true),
    (17, 'userAgent', 'string', true), (18, 'userId', 'bigint', false)
) AS t(position, column_name, data_type, nullable)
"""


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n clean events in a total, repeatable order."""
    return profiling.preview_rows(clean_listen_log_frame(spark, base_dir), n)


PREVIEW_ROWS_SQL = with_clean(f"""
SELECT * FROM (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY ts ASC NULLS FIRST, userId ASC NULLS FIRST,
        sessionId ASC NULLS FIRST, itemInSession ASC NULLS FIRST, artist ASC NULLS FIRST,
        auth ASC NULLS FIRST, firstName ASC NULLS FIRST, gender ASC NULLS FIRST,
        lastName ASC NULLS FIRST, length ASC NULLS FIRST, level ASC NULLS FIRST,
        location ASC NULLS FIRST, method ASC NULLS FIRST, page ASC NULLS FIRST,
        registration ASC NULLS FIRST, song ASC NULLS FIRST, status ASC NULLS FIRST,
        userAgent ASC NULLS FIRST) AS INTEGER) AS row_number, {CLEAN_SELECT}
    FROM clean_log)
WHERE row_number <= 5
""")


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct user ids before and after cleaning."""
    raw = profiling.distinct_count(read_listen_log(spark, base_dir), "userId")
    clean = profiling.distinct_count(clean_listen_log_frame(spark, base_dir), "userId")
    both = (raw.select(F.lit("raw").alias("stage"), "n_distinct")
            .unionByName(clean.select(F.lit("clean").alias("stage"), "n_distinct")))
    return both.agg(F.max(F.when(F.col("stage") == "raw", F.col("n_distinct"))).alias("n_users_raw"),
                    F.max(F.when(F.col("stage") == "clean", F.col("n_distinct"))).alias("n_users_clean"))


DISTINCT_USERS_SQL = with_clean("""
SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT userId FROM listen_log)) AS n_users_raw,
       (SELECT COUNT(DISTINCT userId) FROM clean_log) AS n_users_clean
""")


def column_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest event and registration times of the clean log."""
    return profiling.column_period(clean_listen_log_frame(spark, base_dir))


COLUMN_PERIOD_SQL = with_clean("""
SELECT 'ts' AS column_name, MIN(ts) AS earliest, MAX(ts) AS latest,
       CAST(floor((epoch_us(MAX(ts)) - epoch_us(MIN(ts))) / 86400000000) AS BIGINT) AS days
FROM clean_log
UNION ALL
SELECT 'registration', MIN(registration), MAX(registration),
       CAST(floor((epoch_us(MAX(registration)) - epoch_us(MIN(registration))) / 86400000000) AS BIGINT)
FROM clean_log
""")


HISTOGRAM_BINS = {"userId": 10, "sessionId": 10, "itemInSession": 10, "length": 50}


def numeric_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histograms of user id, session id, position and song length."""
    return profiling.histogram(clean_listen_log_frame(spark, base_dir), HISTOGRAM_BINS)


def _histogram_sql() -> str:
    parts = []
    for c, n in HISTOGRAM_BINS.items():
        v = f"CAST({c} AS DOUBLE)"
        parts.append(f"SELECT '{c}' AS column_name, {n} AS nb, {v} AS v FROM clean_log "
                     f"WHERE {c} IS NOT NULL AND NOT isnan({v})")
    union = " UNION ALL ".join(parts)
    return with_clean("""
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lower, g.upper, COALESCE(c.n, 0) AS count
FROM grid g LEFT JOIN counts c ON c.column_name = g.column_name AND c.bin = g.bin
""", extra_ctes=f"""
vals AS ({union}),
stats0 AS (SELECT column_name, MAX(nb) AS nb, MIN(v) AS lo0, MAX(v) AS hi0 FROM vals GROUP BY 1),
stats AS (SELECT column_name, nb,
                 CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                 CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM stats0),
widths AS (SELECT column_name, nb, lo, hi, (hi - lo) / nb AS w FROM stats),
grid AS (SELECT column_name, b AS bin, lo + b * w AS lower, lo + (b + 1) * w AS upper
         FROM widths, range(0, 50) r(b) WHERE b < nb),
counts AS (SELECT v.column_name,
                  LEAST(CAST(floor((v.v - w.lo) / w.w) AS BIGINT), w.nb - 1) AS bin, COUNT(*) AS n
           FROM vals v JOIN widths w ON w.column_name = v.column_name GROUP BY 1, 2)""")


NUMERIC_HISTOGRAMS_SQL = _histogram_sql()


def top_categories(spark: SparkSession, base_dir: str, col: str = "artist", k: int = 10,
                   max_chars: int = 20) -> DataFrame:
    """The k most frequent values of one clean-log column with display labels."""
    return profiling.top_categories(clean_listen_log_frame(spark, base_dir), col, k, max_chars)


def _label_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN 'None' WHEN length({v}) >= 20 "
            f"THEN substr({v}, 1, 20) || '...' ELSE {v} END")


TOP_CATEGORIES_SQL = with_clean(f"""
SELECT CAST(rank AS INTEGER) AS rank, value, {_label_sql('value')} AS label, count FROM (
    SELECT artist AS value, COUNT(*) AS count,
           ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, artist ASC NULLS FIRST) AS rank
    FROM clean_log GROUP BY artist)
WHERE rank <= 10
""")


def categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten values of eleven clean-log text columns in one pass."""
    return profiling.categorical_profile(clean_listen_log_frame(spark, base_dir))


def _categorical_profile_sql() -> str:
    cols = ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method",
            "page", "song", "status"]
    union = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM clean_log" for c in cols)
    return with_clean(f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, {_label_sql('value')} AS label, count FROM (
    SELECT column_name, value, COUNT(*) AS count,
           ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY COUNT(*) DESC, value ASC NULLS FIRST) AS rank
    FROM ({union}) GROUP BY column_name, value)
WHERE rank <= 10
""")


CATEGORICAL_PROFILE_SQL = _categorical_profile_sql()


def distinct_values(spark: SparkSession, base_dir: str, col: str = "page") -> DataFrame:
    """Distinct values of a clean-log column in ascending order."""
    return profiling.distinct_values(clean_listen_log_frame(spark, base_dir), col)


DISTINCT_VALUES_SQL = with_clean("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value ASC NULLS FIRST) AS INTEGER) AS position, value
FROM (SELECT DISTINCT page AS value FROM clean_log)
""")


def log_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, distinct users and periods of the raw log."""
    return profiling.log_overview(read_listen_log(spark, base_dir))


LOG_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS n_rows, 18 AS n_columns,
       (SELECT COUNT(*) FROM (SELECT DISTINCT userId FROM listen_log)) AS n_users,
       {epoch_sql('MIN(ts)')} AS first_ts, {epoch_sql('MAX(ts)')} AS last_ts,
       {epoch_sql('MIN(registration)')} AS first_registration,
       {epoch_sql('MAX(registration)')} AS last_registration
FROM listen_log
"""


def _cutoff_sql(cutoff: str = "2018-12-01 00:00:00") -> str:
    from churnlens.plans.duckdb_sql import USER_FEATURES_CTES, clean_ctes
    cols = ", ".join(c for c in ["user_id", "avg_songs_week", "avg_sessions_week", "avg_session_duration",
                                 "cohort", "avg_length", "metropolitan_area", "state", "gender", "level",
                                 "browser", "os", "device", "is_phone", "is_tablet", "is_computer"])
    return f"""WITH {clean_ctes('listen_log', (), 'all_')},
clean_log AS (SELECT * FROM all_clean_log WHERE ts < TIMESTAMP '{cutoff}'),
{USER_FEATURES_CTES},
after AS (
    SELECT userId AS user_id,
           MAX(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churned_after
    FROM all_clean_log WHERE ts >= TIMESTAMP '{cutoff}' GROUP BY userId
)
SELECT {', '.join('f.' + c for c in cols.split(', '))},
       CAST(COALESCE(a.churned_after, 0) AS INTEGER) AS churned_after
FROM user_features f LEFT JOIN after a ON a.user_id = f.user_id
WHERE f.churned = 0
"""


CUTOFF_CHURN_FEATURES_SQL = _cutoff_sql()


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retention curve of every sign-up cohort."""
    return activity.cohort_retention(clean_listen_log_frame(spark, base_dir))


COHORT_RETENTION_SQL = with_clean("""
SELECT a.cohort, a.week, s.cohort_users, a.active_users, a.active_users / s.cohort_users AS retention
FROM (SELECT cohort, week, COUNT(DISTINCT userId) AS active_users FROM (
        SELECT c.userId, strftime(u.signup, '%Y-%m') AS cohort,
               CAST(floor((epoch(c.ts) - epoch(u.signup)) / 604800) AS INTEGER) AS week
        FROM clean_log c JOIN signup u ON u.userId = c.userId
        WHERE c.ts >= u.signup)
      GROUP BY 1, 2) a
JOIN (SELECT strftime(signup, '%Y-%m') AS cohort, COUNT(*) AS cohort_users FROM signup GROUP BY 1) s
  ON s.cohort = a.cohort
""", extra_ctes="""signup AS (SELECT userId, MIN(registration) AS signup FROM clean_log
                   WHERE registration IS NOT NULL GROUP BY userId)""")


def level_change_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn of users who upgraded, downgraded, both or neither."""
    return segments.level_change_churn(clean_listen_log_frame(spark, base_dir))


LEVEL_CHANGE_CHURN_SQL = with_clean("""
SELECT upgraded, downgraded, COUNT(*) AS users, CAST(SUM(churned) AS BIGINT) AS churned,
       SUM(churned) * 100.0 / COUNT(*) AS churn_pct
FROM (SELECT userId,
             MAX(CAST(page = 'Submit Upgrade' AS INTEGER)) AS upgraded,
             MAX(CAST(page = 'Submit Downgrade' AS INTEGER)) AS downgraded,
             MAX(CAST(page = 'Cancellation Confirmation' AS INTEGER)) AS churned
      FROM clean_log GROUP BY userId)
GROUP BY 1, 2
""")
