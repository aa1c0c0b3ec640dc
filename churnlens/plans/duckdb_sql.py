"""Building blocks of the DuckDB SQL that tests compare jobs with.

The statements are written independently of the Spark plans, in a
plain join-and-window style over views named after the tables
(``listen_log``, ``log_lines``, ``model_runs``, ``model_scores``).
"""

from __future__ import annotations

#: Text columns of the raw log that cleaning repairs.
REPAIRED_COLUMNS = ["artist", "auth", "firstName", "gender", "lastName", "level", "location",
                    "method", "page", "song", "userAgent"]


def repair_pass_sql(expr: str) -> str:
    """One guarded Latin-1 to UTF-8 pass over a DuckDB string expression."""
    latin1_hex = (f"array_to_string(list_transform(string_split({expr}, ''), "
                  f"lambda c: printf('%02x', unicode(c))), '')")
    return (f"CASE WHEN {expr} IS NULL THEN NULL "
            f"WHEN octet_length(encode({expr})) = length({expr}) THEN {expr} "
            f"WHEN regexp_full_match({expr}, '[\\x{{00}}-\\x{{ff}}]*') "
            f"THEN coalesce(try(decode(from_hex({latin1_hex}))), {expr}) "
            f"ELSE {expr} END")


def _pass_select(source: str, extra=()) -> str:
    cols = []
    for c in ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
              "level", "location", "method", "page", "registration", "sessionId", "song",
              "status", "ts", "userAgent", "userId"]:
        cols.append(f"{repair_pass_sql(c)} AS {c}" if c in REPAIRED_COLUMNS else c)
    return f"SELECT {', '.join(cols + list(extra))} FROM {source}"


def epoch_sql(expr: str) -> str:
    """Epoch milliseconds to a whole-second TIMESTAMP (milliseconds floored)."""
    return f"date_trunc('second', make_timestamp({expr} * 1000))"


def clean_ctes(source: str = "listen_log", extra=(), prefix: str = "") -> str:
    """CTEs ending in ``<prefix>clean_log``: typed, keyed, twice-repaired rows of ``source``."""
    more = "".join(f", {c}" for c in extra)
    return f"""
{prefix}clean_typed AS (
    SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
           method, page, {epoch_sql('registration')} AS registration, sessionId, song,
           CAST(status AS VARCHAR) AS status, {epoch_sql('ts')} AS ts, userAgent,
           TRY_CAST(userId AS BIGINT) AS userId{more}
    FROM {source}
    WHERE TRY_CAST(userId AS BIGINT) IS NOT NULL AND sessionId IS NOT NULL
),
{prefix}clean_pass1 AS ({_pass_select(prefix + 'clean_typed', extra)}),
{prefix}clean_log AS ({_pass_select(prefix + 'clean_pass1', extra)})
"""


#: CTEs ending in ``clean_log``: typed, keyed and twice-repaired listen_log rows.
CLEAN_LOG_CTES = clean_ctes()


def agent_case_sql(agent: str = "userAgent") -> dict[str, str]:
    """The six client attributes of an agent as DuckDB CASE expressions."""
    a = f"coalesce({agent}, '')"

    def has(s):
        return f"contains({a}, '{s}')"
    browser = (f"CASE WHEN {has('Edg')} THEN 'Edge' WHEN {has('OPR/')} THEN 'Opera' "
               f"WHEN {has('Trident/')} OR {has('MSIE')} THEN 'IE' "
               f"WHEN {has('Firefox/')} THEN 'Firefox' WHEN {has('Chromium/')} THEN 'Chromium' "
               f"WHEN {has('Chrome/')} THEN 'Chrome' "
               f"WHEN {has('Safari/')} AND {has('Mobile')} THEN 'Mobile Safari' "
               f"WHEN {has('Safari/')} THEN 'Safari' ELSE 'Other' END")
    os = (f"CASE WHEN {has('iPhone')} OR {has('iPad')} THEN 'iOS' WHEN {has('Android')} THEN 'Android' "
          f"WHEN {has('Windows')} THEN 'Windows' WHEN {has('Mac OS X')} THEN 'Mac OS X' "
          f"WHEN {has('Ubuntu')} THEN 'Ubuntu' WHEN {has('Linux')} THEN 'Linux' ELSE 'Other' END")
    device = (f"CASE WHEN {has('iPad')} THEN 'iPad' WHEN {has('iPhone')} THEN 'iPhone' "
              f"WHEN {has('Macintosh')} THEN 'Mac' ELSE 'Other' END")
    tablet = f"({has('iPad')} OR ({has('Android')} AND NOT {has('Mobile')}))"
    phone = f"(NOT {tablet} AND ({has('iPhone')} OR {has('Android')}))"
    computer = (f"(NOT {tablet} AND NOT {phone} AND ({has('Windows NT')} OR {has('Macintosh')} "
                f"OR {has('X11')}))")
    return {
        "browser": browser, "os": os, "device": device,
        "is_phone": f"CAST({phone} AS INTEGER)",
        "is_tablet": f"CAST({tablet} AS INTEGER)",
        "is_computer": f"CAST({computer} AS INTEGER)",
    }


def with_clean(body: str, extra_ctes: str = "") -> str:
    """A full statement: the clean-log CTEs, optional further CTEs, then ``body``."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_LOG_CTES}{more}\n{body}"


_AGENTS = agent_case_sql()

#: CTEs ending in ``user_features``: the user feature matrix in join form.
USER_FEATURES_CTES = f"""
enriched AS (
    SELECT *, {_AGENTS['browser']} AS browser, {_AGENTS['os']} AS os, {_AGENTS['device']} AS device,
           {_AGENTS['is_phone']} AS is_phone, {_AGENTS['is_tablet']} AS is_tablet,
           {_AGENTS['is_computer']} AS is_computer,
           CAST(year(ts) AS VARCHAR) || '-' || CAST(weekofyear(ts) AS VARCHAR) AS year_week
    FROM clean_log
),
f_label AS (
    SELECT userId AS user_id,
           MAX(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churned,
           strftime(MIN(registration), '%Y-%m') AS cohort, AVG(length) AS avg_length
    FROM enriched GROUP BY userId
),
f_weeks AS (
    SELECT userId, year_week, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
           COUNT(DISTINCT sessionId) AS sessions
    FROM enriched GROUP BY userId, year_week
),
f_weekly AS (
    SELECT userId AS user_id,
           SUM(plays) / NULLIF(COUNT(*) FILTER (WHERE plays > 0), 0) AS avg_songs_week,
           AVG(sessions) AS avg_sessions_week, SUM(plays) AS n_plays
    FROM f_weeks GROUP BY userId
),
f_sessions AS (
    SELECT userId, sessionId, epoch(MAX(ts)) - epoch(MIN(ts)) AS duration_s
    FROM enriched GROUP BY userId, sessionId
),
f_duration AS (
    SELECT userId AS user_id, AVG(duration_s) AS avg_session_duration FROM f_sessions GROUP BY userId
),
f_ranked AS (
    SELECT userId,
           string_split(location, ',')[1] AS metropolitan_area,
           string_split(location, ',')[2] AS state, gender, level, location,
           ts, sessionId, itemInSession
    FROM enriched
),
f_latest_metro AS (
    SELECT userId AS user_id, metropolitan_area FROM (
        SELECT userId, metropolitan_area, ROW_NUMBER() OVER (PARTITION BY userId
            ORDER BY ts DESC, sessionId DESC, itemInSession DESC NULLS LAST,
                     metropolitan_area ASC NULLS FIRST) AS rn FROM f_ranked) WHERE rn = 1
),
f_latest_state AS (
    SELECT userId AS user_id, state FROM (
        SELECT userId, state, ROW_NUMBER() OVER (PARTITION BY userId
            ORDER BY ts DESC, sessionId DESC, itemInSession DESC NULLS LAST,
                     state ASC NULLS FIRST) AS rn FROM f_ranked) WHERE rn = 1
),
f_latest_gender AS (
    SELECT userId AS user_id, gender FROM (
        SELECT userId, gender, ROW_NUMBER() OVER (PARTITION BY userId
            ORDER BY ts DESC, sessionId DESC, itemInSession DESC NULLS LAST,
                     gender ASC NULLS FIRST) AS rn FROM f_ranked) WHERE rn = 1
),
f_latest_level AS (
    SELECT userId AS user_id, level FROM (
        SELECT userId, level, ROW_NUMBER() OVER (PARTITION BY userId
            ORDER BY ts DESC, sessionId DESC, itemInSession DESC NULLS LAST,
                     level ASC NULLS FIRST) AS rn FROM f_ranked) WHERE rn = 1
),
f_mode_browser AS (
    SELECT userId AS user_id, v AS browser FROM (SELECT userId, v, ROW_NUMBER() OVER (
        PARTITION BY userId ORDER BY n DESC, v ASC) AS rn FROM (
            SELECT userId, browser AS v, COUNT(*) AS n FROM enriched GROUP BY 1, 2)) WHERE rn = 1
),
f_mode_os AS (
    SELECT userId AS user_id, v AS os FROM (SELECT userId, v, ROW_NUMBER() OVER (
        PARTITION BY userId ORDER BY n DESC, v ASC) AS rn FROM (
            SELECT userId, os AS v, COUNT(*) AS n FROM enriched GROUP BY 1, 2)) WHERE rn = 1
),
f_mode_device AS (
    SELECT userId AS user_id, v AS device FROM (SELECT userId, v, ROW_NUMBER() OVER (
        PARTITION BY userId ORDER BY n DESC, v ASC) AS rn FROM (
            SELECT userId, device AS v, COUNT(*) AS n FROM enriched GROUP BY 1, 2)) WHERE rn = 1
),
f_mode_phone AS (
    SELECT userId AS user_id, v AS is_phone FROM (SELECT userId, v, ROW_NUMBER() OVER (
        PARTITION BY userId ORDER BY n DESC, v ASC) AS rn FROM (
            SELECT userId, is_phone AS v, COUNT(*) AS n FROM enriched GROUP BY 1, 2)) WHERE rn = 1
),
f_mode_tablet AS (
    SELECT userId AS user_id, v AS is_tablet FROM (SELECT userId, v, ROW_NUMBER() OVER (
        PARTITION BY userId ORDER BY n DESC, v ASC) AS rn FROM (
            SELECT userId, is_tablet AS v, COUNT(*) AS n FROM enriched GROUP BY 1, 2)) WHERE rn = 1
),
f_mode_computer AS (
    SELECT userId AS user_id, v AS is_computer FROM (SELECT userId, v, ROW_NUMBER() OVER (
        PARTITION BY userId ORDER BY n DESC, v ASC) AS rn FROM (
            SELECT userId, is_computer AS v, COUNT(*) AS n FROM enriched GROUP BY 1, 2)) WHERE rn = 1
),
user_features AS (
    SELECT l.user_id, CAST(l.churned AS INTEGER) AS churned, w.avg_songs_week, w.avg_sessions_week,
           d.avg_session_duration, l.cohort, l.avg_length, m.metropolitan_area, s.state, g.gender,
           v.level, b.browser, o.os, dv.device, CAST(ph.is_phone AS INTEGER) AS is_phone,
           CAST(tb.is_tablet AS INTEGER) AS is_tablet, CAST(cp.is_computer AS INTEGER) AS is_computer
    FROM f_label l
    JOIN f_weekly w ON w.user_id = l.user_id AND w.n_plays > 0
    JOIN f_duration d ON d.user_id = l.user_id
    JOIN f_latest_metro m ON m.user_id = l.user_id
    JOIN f_latest_state s ON s.user_id = l.user_id
    JOIN f_latest_gender g ON g.user_id = l.user_id
    JOIN f_latest_level v ON v.user_id = l.user_id
    JOIN f_mode_browser b ON b.user_id = l.user_id
    JOIN f_mode_os o ON o.user_id = l.user_id
    JOIN f_mode_device dv ON dv.user_id = l.user_id
    JOIN f_mode_phone ph ON ph.user_id = l.user_id
    JOIN f_mode_tablet tb ON tb.user_id = l.user_id
    JOIN f_mode_computer cp ON cp.user_id = l.user_id
)
"""


def with_features(body: str, extra_ctes: str = "") -> str:
    """A full statement over the clean log and the user feature matrix."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_LOG_CTES},\n{USER_FEATURES_CTES}{more}\n{body}"


#: CTE ``scored``: latest score per (run, user) with known score and outcome.
SCORED_CTES = """
latest AS (
    SELECT run_id, user_id, score, outcome, ROW_NUMBER() OVER (
        PARTITION BY run_id, user_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM model_scores
),
scored AS (
    SELECT run_id, user_id, CAST(outcome AS INTEGER) AS label, score
    FROM latest WHERE rn = 1 AND score IS NOT NULL AND outcome IS NOT NULL
)
"""
