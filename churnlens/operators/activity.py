"""Service-level activity: weekly trends, top artists and approximate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.timefns import year_week
from churnlens.operators.features import is_cancel, is_play, session_spans


def weekly_activity_trend(log: DataFrame) -> DataFrame:
    """Active users, plays, sessions and cancellations per year-week key.

    Two partial aggregates: first per (week, user, session), then per week,
    so distinct users and sessions are counts of pre-aggregated rows and no
    per-week set is ever held in memory.
    """
    grain = (log.groupBy(year_week(F.col("ts")).alias("year_week"), "userId", "sessionId")
             .agg(F.count_if(is_play()).alias("plays"),
                  F.count_if(is_cancel()).alias("cancellations")))
    per_user = (grain.groupBy("year_week", "userId")
                .agg(F.count(F.lit(1)).alias("sessions"), F.sum("plays").alias("plays"),
                     F.sum("cancellations").alias("cancellations")))
    return (per_user.groupBy("year_week")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.sum("plays").cast("bigint").alias("plays"),
                 F.sum("sessions").cast("bigint").alias("sessions"),
                 F.sum("cancellations").cast("bigint").alias("cancellations")))


def top_artists(log: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with most plays, with distinct listeners.

    Plays are pre-aggregated per (artist, user), which also yields distinct
    listeners as a row count; the ranking filter keeps each partition's top
    k before the final ordering.
    """
    per_listener = (log.where(is_play() & F.col("artist").isNotNull())
                    .groupBy("artist", "userId").agg(F.count(F.lit(1)).alias("plays")))
    per_artist = (per_listener.groupBy("artist")
                  .agg(F.sum("plays").cast("bigint").alias("plays"),
                       F.count(F.lit(1)).alias("listeners")))
    from churnlens.operators.profiling import number_top
    ranked = number_top(per_artist, [F.col("plays").desc(), F.col("artist").asc()], k)
    return ranked.select("rank", "artist", "plays", "listeners")


def approx_daily_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and HyperLogLog++ distinct users per UTC day.

    The sketch has a fixed size per day whatever the traffic, and merges
    across partitions, so memory stays bounded. With ``rsd=0.01`` the
    estimate is well within 5% of the exact count.
    """
    return (log.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("userId", rsd).cast("double").alias("users_estimate")))


QUANTILES = (0.5, 0.9, 0.99)


def session_duration_quantiles(spans: DataFrame, quantiles=QUANTILES,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of session length with a mergeable sketch.

    ``percentile_approx`` with ``accuracy=10000`` has a rank error of about
    1/10000, far inside the 0.01 required; the sessions count is exact.
    """
    qs = list(quantiles)
    agg = spans.agg(F.percentile_approx("duration_s", qs, accuracy).alias("v"),
                    F.count(F.lit(1)).alias("sessions"))
    rows = agg.select(F.posexplode("v").alias("i", "duration_s"), "sessions")
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return rows.select(F.element_at(qarr, F.col("i") + 1).alias("quantile"),
                       F.col("duration_s").cast("bigint").alias("duration_s"), "sessions")


def session_quantiles_of_log(log: DataFrame, quantiles=QUANTILES) -> DataFrame:
    return session_duration_quantiles(session_spans(log), quantiles)


WEEK_SECONDS = 7 * 24 * 3600


def cohort_retention(log: DataFrame) -> DataFrame:
    """Share of each sign-up cohort active in each whole week since sign-up.

    A user's sign-up is their earliest registration; the cohort is its
    month. Events are first reduced to one row per (user, day), which
    bounds what a heavy user contributes, and only then joined to the
    per-user sign-up table. Events before sign-up are ignored.
    """
    signup = (log.where(F.col("registration").isNotNull())
              .groupBy("userId").agg(F.min("registration").alias("signup")))
    # A day spans less than a week, so its earliest and latest events name
    # every week-since-sign-up that the day touches.
    days = (log.groupBy("userId", F.to_date("ts").alias("day"))
            .agg(F.min("ts").alias("t0"), F.max("ts").alias("t1")))
    joined = days.join(signup, "userId", "inner").select(
        "userId", "signup", F.explode(F.array("t0", "t1")).alias("t"))
    week = F.floor((F.unix_seconds("t") - F.unix_seconds("signup")) / F.lit(WEEK_SECONDS))
    active = (joined.where(F.col("t") >= F.col("signup"))
              .select("userId", F.date_format("signup", "yyyy-MM").alias("cohort"),
                      week.cast("int").alias("week")).distinct())
    sizes = signup.groupBy(F.date_format("signup", "yyyy-MM").alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_users"))
    counts = active.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    return (counts.join(sizes, "cohort", "inner")
            .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
            .select("cohort", "week", "cohort_users", "active_users", "retention"))
