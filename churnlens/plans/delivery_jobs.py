"""Jobs over delivered JSON-lines files: ingest, incremental ingest and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features, ingest, upserts
from churnlens.operators.cleaning import clean_log
from churnlens.plans.duckdb_sql import clean_ctes, with_clean
from churnlens.schema import CLEAN_COLUMNS, FEATURE_COLUMNS
from churnlens.session import join_path, run_folder, use_utc
from churnlens.sources.json_lines import good_lines, parse_log_lines, quarantined_lines
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import read_listen_log, read_table

CLEAN_SELECT = ", ".join(CLEAN_COLUMNS)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "log_lines")


def delivered_rows(spark: SparkSession, base_dir: str, once: bool = True) -> DataFrame:
    """Clean rows of the delivered lines, each (file_name, line_no) once by default."""
    lines = _lines(spark, base_dir)
    if once:
        lines = lines.dropDuplicates(ingest.LINE_KEYS)
    clean, _, _ = ingest.ingest_lines(lines)
    return clean


def ingest_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse and clean every delivered line; write rows, quarantine and report."""
    out = run_folder(spark, "ingest_log_lines")
    write_table(parse_log_lines(_lines(spark, base_dir)), join_path(out, "parsed"))
    parsed = spark.read.parquet(join_path(out, "parsed"))  # the lines are parsed once for all three
    write_table(ingest.ingest_report(parsed), join_path(out, "report"))
    write_table(quarantined_lines(parsed), join_path(out, "quarantine"))
    write_table(clean_log(good_lines(parsed), keep=ingest.LINE_KEYS), join_path(out, "clean"))
    return spark.read.parquet(join_path(out, "clean"))


_LINE_FIELDS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
                "userAgent", "userId"]
_INTEGRAL = {"itemInSession", "registration", "sessionId", "status", "ts"}


def _typed_field_sql(name: str) -> str:
    text = f"json_extract_string(jline, '$.{name}')"
    if name in _INTEGRAL:
        return (f"COALESCE(TRY_CAST({text} AS BIGINT), CASE WHEN TRY_CAST({text} AS DOUBLE) = "
                f"floor(TRY_CAST({text} AS DOUBLE)) THEN CAST(TRY_CAST({text} AS DOUBLE) AS BIGINT) END)"
                f" AS {name}")
    if name == "length":
        return f"TRY_CAST({text} AS DOUBLE) AS {name}"
    return f"{text} AS {name}"


LINES_TYPED_CTE = f"""
lines_valid AS (
    SELECT file_name, line_no,
           CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT' THEN line END AS jline
    FROM {{source}}
),
lines_typed AS (
    SELECT {', '.join(_typed_field_sql(c) for c in _LINE_FIELDS)}, file_name, line_no
    FROM lines_valid
    WHERE jline IS NOT NULL
)"""


def _ingest_sql(source: str) -> str:
    typed = LINES_TYPED_CTE.format(source=source)
    return f"WITH {typed},\n{clean_ctes('lines_typed', ['file_name', 'line_no'], 'lines_')}"


INGEST_LOG_LINES_SQL = _ingest_sql("log_lines") + f"""
SELECT {CLEAN_SELECT}, file_name, line_no FROM lines_clean_log
"""


def incremental_log_ingest(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the delivered lines that are new to a clean-log table, each exactly once.

    Run it again on the same ``table_dir`` whenever files have arrived.
    """
    ledger = ingest.DeliveryLedger(spark, table_dir or run_folder(spark, "incremental_ingest"))
    ledger.apply(_lines(spark, base_dir), ingest.ingest_tables)
    return ledger.table("clean").select(*CLEAN_COLUMNS, *ingest.LINE_KEYS)


_ONCE_SOURCE = ("(SELECT file_name, line_no, ANY_VALUE(line) AS line FROM log_lines "
                "GROUP BY file_name, line_no)")

INCREMENTAL_LOG_INGEST_SQL = _ingest_sql(_ONCE_SOURCE) + f"""
SELECT {CLEAN_SELECT}, file_name, line_no FROM lines_clean_log
"""


def _tagged_log(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_listen_log(spark, base_dir).withColumn("raw_ts", F.col("ts"))
    return upserts.tag_source(clean_log(raw, keep=["raw_ts"]), "listen_log")


def _tagged_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = good_lines(parse_log_lines(_lines(spark, base_dir))).withColumn("raw_ts", F.col("ts"))
    clean = clean_log(parsed, keep=["raw_ts", "file_name", "line_no"])
    return upserts.tag_source(clean, "log_lines")


def merge_late_events(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert delivered events into an event table so each event appears once.

    The table is partitioned by event day. It is first loaded from the log,
    then the deliveries are merged in, which rewrites only the days that they
    touch. Merging them again would change nothing.
    """
    target = table_dir or join_path(run_folder(spark, "merged_events"), "events")
    upserts.load_events(spark, target, _tagged_log(spark, base_dir))
    upserts.upsert_events(spark, target, _tagged_lines(spark, base_dir))
    return spark.read.parquet(target).select(*CLEAN_COLUMNS, "raw_ts", "source")


#: Remaining tie-break between different rows of one identity: larger values first.
_VALUE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in CLEAN_COLUMNS
                         if c not in ("userId", "sessionId", "itemInSession"))


def _merge_sql() -> str:
    listen = clean_ctes("listen_typed", ["raw_ts"], "log_")
    lines = LINES_TYPED_CTE.format(source="log_lines")
    return f"""WITH listen_typed AS (SELECT *, ts AS raw_ts FROM listen_log),
{listen},
{lines},
lines_raw AS (SELECT *, ts AS raw_ts FROM lines_typed),
{clean_ctes('lines_raw', ['raw_ts', 'file_name', 'line_no'], 'lines_')},
both_sources AS (
    SELECT {CLEAN_SELECT}, raw_ts, 'listen_log' AS source, 0 AS priority,
           CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no FROM log_clean_log
    UNION ALL
    SELECT {CLEAN_SELECT}, raw_ts, 'log_lines', 1, file_name, line_no FROM lines_clean_log
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY userId, sessionId, itemInSession, raw_ts
        ORDER BY priority DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
                 {_VALUE_ORDER}) AS rn
    FROM both_sources
)
SELECT {CLEAN_SELECT}, raw_ts, source FROM ranked WHERE rn = 1
"""


MERGE_LATE_EVENTS_SQL = _merge_sql()


def merge_user_features(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Refresh the stored feature table for the users that deliveries touch."""
    use_utc(spark)
    history = clean_log(read_listen_log(spark, base_dir))
    target = table_dir or join_path(run_folder(spark, "user_features"), "features")
    stored = features.user_feature_matrix(history)
    upserts.write_keyed(spark, stored, target)
    delivered = delivered_rows(spark, base_dir)
    upserts.upsert_user_features(spark, target, history, delivered)
    return upserts.read_keyed(spark, target).select(*FEATURE_COLUMNS)


def user_profile_latest(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep one current profile per user, upserted from the log and then the deliveries."""
    use_utc(spark)
    target = table_dir or join_path(run_folder(spark, "user_profiles"), "profiles")
    upserts.upsert_profiles(spark, target, clean_log(read_listen_log(spark, base_dir)))
    upserts.upsert_profiles(spark, target, delivered_rows(spark, base_dir))
    return upserts.read_profiles(spark, target)


def _profile_sql() -> str:
    lines = LINES_TYPED_CTE.format(source=_ONCE_SOURCE)
    def latest(col, name):
        return (f"(SELECT userId AS user_id, {col} AS {name} FROM (SELECT userId, {col}, ROW_NUMBER() "
                f"OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC "
                f"NULLS LAST, {col} ASC NULLS FIRST) AS rn FROM all_rows) WHERE rn = 1)")
    return with_clean(f"""
SELECT c.user_id, lv.level, g.gender, lc.location, ua.user_agent, c.cohort, c.first_ts, c.last_ts
FROM (SELECT userId AS user_id, strftime(MIN(registration), '%Y-%m') AS cohort, MIN(ts) AS first_ts,
             MAX(ts) AS last_ts FROM all_rows GROUP BY userId) c
JOIN {latest('level', 'level')} lv ON lv.user_id = c.user_id
JOIN {latest('gender', 'gender')} g ON g.user_id = c.user_id
JOIN {latest('location', 'location')} lc ON lc.user_id = c.user_id
JOIN {latest('userAgent', 'user_agent')} ua ON ua.user_id = c.user_id
""", extra_ctes=f"""{lines},
{clean_ctes('lines_typed', ['file_name', 'line_no'], 'lines_')},
all_rows AS (SELECT {CLEAN_SELECT} FROM clean_log UNION ALL SELECT {CLEAN_SELECT} FROM lines_clean_log)""")


USER_PROFILE_LATEST_SQL = _profile_sql()


def _merge_features_sql() -> str:
    from churnlens.plans.duckdb_sql import USER_FEATURES_CTES
    lines = LINES_TYPED_CTE.format(source=_ONCE_SOURCE)
    return f"""WITH {clean_ctes('listen_log', (), 'log_')},
{lines},
{clean_ctes('lines_typed', ['file_name', 'line_no'], 'lines_')},
clean_log AS (SELECT {CLEAN_SELECT} FROM log_clean_log UNION ALL SELECT {CLEAN_SELECT} FROM lines_clean_log),
{USER_FEATURES_CTES}
SELECT * FROM user_features
"""


MERGE_USER_FEATURES_SQL = _merge_features_sql()
