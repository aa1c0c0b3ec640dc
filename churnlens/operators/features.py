"""Per-user behavioural features and the user feature matrix.

Every feature is an aggregate that Spark can compute partially on the map
side (count, sum, min, max, ``min_by``, ``mode``), so a very heavy user is
collapsed inside each map task before any shuffle and never lands whole in
one task. Distinct counts are not computed with ``count(DISTINCT)`` (which
expands rows) or ``collect_set`` (whose buffer grows with a user's history);
instead the log is first aggregated to one row per (user, session, week),
and distinct weeks and sessions become plain counts of those rows.

Each feature is defined once here and used both by its standalone operator
and by ``user_feature_matrix``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.agents import AGENT_ATTRIBUTES, agent_attributes
from churnlens.functions.location import metropolitan_area, state
from churnlens.functions.timefns import cohort_month, year_week
from churnlens.schema import CANCEL_PAGE, FEATURE_COLUMNS, PLAY_PAGE

USER = "userId"


# ---------------------------------------------------------------- expressions

def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def is_cancel() -> Column:
    return F.col("page") == F.lit(CANCEL_PAGE)


def churned_agg() -> Column:
    """1 if any event is a cancellation confirmation (NULL pages count as 0)."""
    return F.max(F.when(is_cancel(), 1).otherwise(0)).cast("int")


def latest_order(value: Column) -> Column:
    """Ordering for ``min_by`` that picks the user's latest row.

    Largest ts first, then largest session id, then largest position (a NULL
    position ranks below any number); remaining ties go to the smallest
    value, NULL first, which is how struct ordering treats NULL fields.
    """
    item = F.col("itemInSession")
    return F.struct(
        (-F.unix_micros(F.col("ts"))).alias("t"),
        (-F.col("sessionId")).alias("s"),
        item.isNull().alias("i_null"),
        (-item).alias("i"),
        value.alias("v"),
    )


def latest_agg(value: Column) -> Column:
    """The value on the user's latest row."""
    return F.min_by(value, latest_order(value))


def most_frequent_agg(value: Column) -> Column:
    """The value on most of the user's rows; ties go to the smallest value."""
    return F.mode(value, deterministic=True)


def cohort_agg() -> Column:
    """Sign-up month of the earliest non-NULL registration."""
    return cohort_month(F.min("registration"))


def avg_length_agg() -> Column:
    return F.avg("length")


LATEST_VALUES = {
    "metropolitan_area": lambda: metropolitan_area(F.col("location")),
    "state": lambda: state(F.col("location")),
    "gender": lambda: F.col("gender"),
    "level": lambda: F.col("level"),
}


# ------------------------------------------------------- session/week grain

def session_week_grain(log: DataFrame) -> DataFrame:
    """One row per (user, session, week key): plays, events and time span.

    This is the pre-aggregation that weekly and session features share; it
    shrinks the log by roughly the number of events per session.
    """
    return (log.groupBy(F.col(USER).alias("user_id"), F.col("sessionId").alias("session_id"),
                        year_week(F.col("ts")).alias("year_week"))
            .agg(F.count_if(is_play()).alias("plays"),
                 F.count(F.lit(1)).alias("events"),
                 F.min("ts").alias("start_ts"),
                 F.max("ts").alias("end_ts")))


def week_stats(grain: DataFrame) -> DataFrame:
    """One row per (user, week key): plays and distinct sessions that week."""
    return (grain.groupBy("user_id", "year_week")
            .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("sessions")))


def weekly_features(grain: DataFrame) -> DataFrame:
    """avg_songs_week (over weeks with a play) and avg_sessions_week (over active weeks)."""
    weeks = week_stats(grain)
    return (weeks.groupBy("user_id")
            .agg(F.try_divide(F.sum("plays"), F.count_if(F.col("plays") > 0)).alias("avg_songs_week"),
                 F.avg("sessions").alias("avg_sessions_week"),
                 F.sum("plays").alias("_plays")))


def session_spans(log: DataFrame) -> DataFrame:
    """Start, end and length in seconds of every (user, session)."""
    spans = (log.groupBy(F.col(USER).alias("user_id"), F.col("sessionId").alias("session_id"))
             .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                  F.count(F.lit(1)).alias("events")))
    return (spans.withColumn("duration_s", F.unix_seconds("end_ts") - F.unix_seconds("start_ts"))
            .select("user_id", "session_id", "start_ts", "end_ts", "duration_s", "events"))


def duration_features(spans: DataFrame) -> DataFrame:
    """Plain mean of session lengths per user, single-event sessions as 0."""
    return spans.groupBy("user_id").agg(F.avg("duration_s").alias("avg_session_duration"))


# ------------------------------------------------------ standalone features

def avg_songs_week(log: DataFrame) -> DataFrame:
    """Mean plays per week that has a play; users with at least one play."""
    feats = weekly_features(session_week_grain(log))
    return feats.where(F.col("_plays") > 0).select("user_id", "avg_songs_week")


def avg_sessions_week(log: DataFrame) -> DataFrame:
    """Mean distinct sessions per active week, for every user."""
    return weekly_features(session_week_grain(log)).select("user_id", "avg_sessions_week")


def avg_session_duration(log: DataFrame) -> DataFrame:
    return duration_features(session_spans(log))


def user_cohort(log: DataFrame) -> DataFrame:
    return log.groupBy(F.col(USER).alias("user_id")).agg(cohort_agg().alias("cohort"))


def avg_length(log: DataFrame) -> DataFrame:
    return log.groupBy(F.col(USER).alias("user_id")).agg(avg_length_agg().alias("avg_length"))


def latest_value(log: DataFrame, name: str) -> DataFrame:
    """One of metropolitan_area, state, gender or level from each user's latest row."""
    value = LATEST_VALUES[name]()
    return log.groupBy(F.col(USER).alias("user_id")).agg(latest_agg(value).alias(name))


def most_frequent(log: DataFrame, attribute: str, agent_col: str = "userAgent") -> DataFrame:
    """The user's most frequent value of one client attribute (ties to the smallest)."""
    value = agent_attributes(F.col(agent_col))[attribute]
    return log.groupBy(F.col(USER).alias("user_id")).agg(most_frequent_agg(value).alias(attribute))


# ------------------------------------------------------------------ matrix

def user_event_aggregates(log: DataFrame, agent_col: str = "userAgent") -> DataFrame:
    """Label, cohort, mean length, latest profile and most-used client per user.

    One partial-aggregated pass over the events; the client attributes are
    computed inline from the agent string.
    """
    attrs = agent_attributes(F.col(agent_col))
    aggs = [
        churned_agg().alias("churned"),
        F.count_if(is_play()).alias("_plays"),
        cohort_agg().alias("cohort"),
        avg_length_agg().alias("avg_length"),
    ]
    aggs += [latest_agg(make()).alias(name) for name, make in LATEST_VALUES.items()]
    aggs += [most_frequent_agg(attrs[a]).alias(a) for a in AGENT_ATTRIBUTES]
    return log.groupBy(F.col(USER).alias("user_id")).agg(*aggs)


def activity_features(grain: DataFrame) -> DataFrame:
    """Weekly and session-length features from one (user, session, week) pre-aggregate.

    Each pre-aggregated row is emitted twice, once keyed by its week and once
    by its session, so one aggregate chain yields both per-week and
    per-session statistics and the log is scanned and shuffled once for them.
    A week key's row count is its number of distinct sessions; a session
    key's min start and max end span all its weeks.
    """
    keyed = grain.select("user_id", F.explode(F.array(
        F.struct(F.lit("w").alias("kind"), F.col("year_week").alias("key"), "plays", "start_ts", "end_ts"),
        F.struct(F.lit("s").alias("kind"), F.col("session_id").cast("string").alias("key"), "plays",
                 "start_ts", "end_ts"),
    )).alias("k")).select("user_id", "k.*")
    per_key = (keyed.groupBy("user_id", "kind", "key")
               .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("rows"),
                    F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")))
    week, sess = F.col("kind") == "w", F.col("kind") == "s"
    return (per_key.groupBy("user_id")
            .agg(F.try_divide(F.sum(F.when(week, F.col("plays"))),
                              F.count_if(week & (F.col("plays") > 0))).alias("avg_songs_week"),
                 F.avg(F.when(week, F.col("rows"))).alias("avg_sessions_week"),
                 F.avg(F.when(sess, F.unix_seconds("end_ts") - F.unix_seconds("start_ts")))
                 .alias("avg_session_duration")))


def user_feature_matrix(log: DataFrame, keep_inactive: bool = False) -> DataFrame:
    """One row per user with a play (or every user with ``keep_inactive``).

    Two aggregates meet in one join on user_id: the event aggregate (label,
    profile, client) and the activity aggregate (weekly and session
    features). Both come out partitioned by user, so the join adds no
    exchange beyond what their sizes call for.
    """
    events = user_event_aggregates(log)
    activity_feats = activity_features(session_week_grain(log))
    matrix = events.join(activity_feats, "user_id", "left")
    if keep_inactive:
        matrix = matrix.withColumn("avg_songs_week", F.coalesce("avg_songs_week", F.lit(0.0)))
    else:
        matrix = matrix.where(F.col("_plays") > 0)
    return matrix.select(*FEATURE_COLUMNS)


def cutoff_features(log: DataFrame, cutoff) -> DataFrame:
    """Forecast-style rows: features before ``cutoff``, label from events after it.

    Users qualify with a play before the cutoff and no cancellation before
    it; churned_after is 1 when they cancel at or after the cutoff.
    """
    cut = F.lit(cutoff).cast("timestamp")
    before = user_feature_matrix(log.where(F.col("ts") < cut))
    history = before.where(F.col("churned") == 0).drop("churned")
    after = (log.where(F.col("ts") >= cut)
             .groupBy(F.col(USER).alias("user_id"))
             .agg(churned_agg().alias("churned_after")))
    out = history.join(after, "user_id", "left").withColumn(
        "churned_after", F.coalesce("churned_after", F.lit(0)).cast("int"))
    return out.select(*[c for c in FEATURE_COLUMNS if c != "churned"], "churned_after")
