"""Jobs on when and how users leave, and on whom to offer a reason to stay.

They read the clean log or the stored model runs. Each job's ``*_SQL`` constant
states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators import evaluation, labels, recommend, usage
from churnlens.operators.journeys import written
from churnlens.plans.duckdb_sql import with_clean
from churnlens.plans.log_jobs import clean_listen_log_frame
from churnlens.schema import CANCEL_PAGE, PLAY_PAGE
from churnlens.session import join_path, run_folder, use_utc
from churnlens.sources.sinks import export_ids
from churnlens.sources.tables import read_table

WEEK = 7 * 86400


def _first_cancel() -> Column:
    return F.min(F.when(F.col("page") == CANCEL_PAGE, F.unix_seconds("ts")))


def churn_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn hazard and survival by whole weeks since registration."""
    clean = clean_listen_log_frame(spark, base_dir)
    last = clean.agg(F.max(F.unix_seconds("ts"))).first()[0]
    week = lambda t: F.greatest(F.lit(0), F.floor((t - F.col("since")) / WEEK)).cast("int")
    users = (clean.groupBy("userId")
             .agg(F.min(F.unix_seconds("registration")).alias("since"), F.min(F.unix_seconds("ts")).alias("first"),
                  _first_cancel().alias("cancel"))
             .where("since is not null")
             .select(week(F.col("first")).alias("start"), week(F.coalesce("cancel", F.lit(last))).alias("stop"),
                     F.col("cancel").isNotNull().alias("left")))
    weeks = users.select(F.explode(F.sequence("start", "stop")).alias("tenure_week"), "stop", "left")
    hazard = (weeks.groupBy("tenure_week")
              .agg(F.count("*").alias("at_risk"), F.count_if(F.col("left") & (F.col("stop") == F.col("tenure_week"))).alias("churned"))
              .withColumn("hazard", F.col("churned") / F.col("at_risk")))
    so_far = Window.orderBy("tenure_week").rowsBetween(Window.unboundedPreceding, 0)  # one row per week
    return hazard.withColumn("survival", F.product(1 - F.col("hazard")).over(so_far))


CHURN_BY_TENURE_SQL = with_clean(f"""
SELECT *, PRODUCT(1 - hazard) OVER (ORDER BY tenure_week ROWS UNBOUNDED PRECEDING) AS survival FROM (
    SELECT CAST(tenure_week AS INTEGER) AS tenure_week, COUNT(*) AS at_risk,
           COUNT(*) FILTER (WHERE gone AND stop = tenure_week) AS churned,
           COUNT(*) FILTER (WHERE gone AND stop = tenure_week) / COUNT(*) AS hazard
    FROM (SELECT UNNEST(range(start, stop + 1)) AS tenure_week, stop, gone FROM (
        SELECT GREATEST(0, CAST(floor((epoch(first_ts) - epoch(since)) / {WEEK}) AS BIGINT)) AS start,
               GREATEST(0, CAST(floor((epoch(COALESCE(cancel, (SELECT MAX(ts) FROM clean_log))) - epoch(since)) / {WEEK}) AS BIGINT)) AS stop,
               cancel IS NOT NULL AS gone
        FROM (SELECT MIN(registration) AS since, MIN(ts) AS first_ts,
                     MIN(CASE WHEN page = '{CANCEL_PAGE}' THEN ts END) AS cancel FROM clean_log GROUP BY userId)
        WHERE since IS NOT NULL))
    GROUP BY 1)
""")


def level_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upgrades and downgrades per user and month, with the churn rate of users who downgraded first.

    A user's history is compared day by day, and then from day to day, so a
    heavy user's events are not sorted in one task.
    """
    clean = clean_listen_log_frame(spark, base_dir)
    order = ["ts", "sessionId", "itemInSession", "level"]
    rows = clean.where(F.col("level").isin("free", "paid")) \
        .select(F.col("userId").alias("user_id"), F.to_date("ts").alias("day"), F.struct(*order).alias("at"))
    in_day = F.lag("at").over(Window.partitionBy("user_id", "day").orderBy("at"))
    within = rows.withColumn("before", in_day["level"]).where("before <> at.level").select("user_id", "at")
    days = rows.groupBy("user_id", "day").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    day_before = F.lag("last").over(Window.partitionBy("user_id").orderBy("day"))
    between = days.withColumn("before", day_before["level"]).where("before <> at.level").select("user_id", "at")
    changes = within.unionByName(between).groupBy("user_id", F.date_format("at.ts", "yyyy-MM").alias("month")) \
        .agg(F.count_if(F.col("at.level") == "paid").alias("upgrades"),
             F.count_if(F.col("at.level") == "free").alias("downgrades"), F.min("at").alias("first"))
    first = changes.groupBy("user_id").agg((F.min("first")["level"] == "free").cast("int").alias("downgraded_first"))
    users = first.join(labels.user_label(clean), "user_id")
    rate = users.where("downgraded_first = 1").agg(F.avg("churned")).first()[0]
    return changes.join(users, "user_id").select(
        "user_id", "month", "upgrades", "downgrades", "downgraded_first", "churned",
        F.lit(rate).cast("double").alias("downgraded_first_churn_rate"))


LEVEL_TRANSITIONS_SQL = with_clean("""
SELECT c.user_id, c.month, c.upgrades, c.downgrades, u.downgraded_first, u.churned,
       (SELECT AVG(churned) FROM users WHERE downgraded_first = 1) AS downgraded_first_churn_rate
FROM (SELECT user_id, strftime(ts, '%Y-%m') AS month, COUNT(*) FILTER (WHERE level = 'paid') AS upgrades,
             COUNT(*) FILTER (WHERE level = 'free') AS downgrades FROM changes GROUP BY 1, 2) c
JOIN users u ON u.user_id = c.user_id
""", extra_ctes=f"""ordered AS (
    SELECT userId AS user_id, ts, level,
           ROW_NUMBER() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession NULLS FIRST, level) AS n
    FROM clean_log WHERE level IN ('free', 'paid')),
changes AS (SELECT b.* FROM ordered a JOIN ordered b ON a.user_id = b.user_id AND b.n = a.n + 1 AND a.level <> b.level),
users AS (
    SELECT f.user_id, f.downgraded_first, l.churned
    FROM (SELECT user_id, CAST(arg_min(level, n) = 'free' AS INTEGER) AS downgraded_first FROM changes GROUP BY 1) f
    JOIN (SELECT userId AS user_id, CAST(MAX(CASE WHEN page = '{CANCEL_PAGE}' THEN 1 ELSE 0 END) AS INTEGER) AS churned
          FROM clean_log GROUP BY 1) l ON l.user_id = f.user_id)""")

#: Columns of activity_before_churn and the pages that they count.
COUNTED_PAGES = {"plays": PLAY_PAGE, "thumbs_down": "Thumbs Down", "adverts": "Roll Advert"}


def activity_before_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weekly activity by weeks before users cancel, beside users who stay."""
    clean = clean_listen_log_frame(spark, base_dir)
    ends = (clean.groupBy("userId")
            .agg(_first_cancel().alias("cancel"), F.min(F.unix_seconds("ts")).alias("first"), F.max(F.unix_seconds("ts")).alias("last"))
            .select("userId", F.col("cancel").isNotNull().cast("int").alias("churned"), F.coalesce("cancel", "last").alias("end"), "first"))
    ends = written(ends, "user_ends")  # joined as a table, so a heavy user's events can be split or stay where they are
    before = lambda t: F.floor((F.col("end") - t) / WEEK).cast("int")
    users = ends.select("churned", F.explode(F.sequence(F.lit(0), before(F.col("first")))).alias("weeks_before")) \
        .groupBy("churned", "weeks_before").agg(F.count("*").alias("users"))
    rows = clean.select("userId", "sessionId", "page", F.unix_seconds("ts").alias("t")).join(ends, "userId").where("t <= end")
    sessions = rows.groupBy("churned", before(F.col("t")).alias("weeks_before"), "userId", "sessionId") \
        .agg(*(F.count_if(F.col("page") == page).alias(name) for name, page in COUNTED_PAGES.items()))
    totals = sessions.groupBy("churned", "weeks_before") \
        .agg(F.count("*").alias("sessions"), *(F.sum(name).alias(name) for name in COUNTED_PAGES))
    return users.join(totals, ["churned", "weeks_before"], "left").select(
        "churned", "weeks_before", "users",
        *((F.coalesce(name, F.lit(0)) / F.col("users")).alias(f"{name}_per_user")
          for name in ("plays", "sessions", "thumbs_down", "adverts")))


ACTIVITY_BEFORE_CHURN_SQL = with_clean("""
SELECT u.churned, u.weeks_before, u.users, COALESCE(plays, 0) / users AS plays_per_user,
       COALESCE(sessions, 0) / users AS sessions_per_user, COALESCE(thumbs_down, 0) / users AS thumbs_down_per_user,
       COALESCE(adverts, 0) / users AS adverts_per_user
FROM (SELECT churned, CAST(w AS INTEGER) AS weeks_before, COUNT(*) AS users
      FROM (SELECT churned, UNNEST(range(0, first_week + 1)) AS w FROM ends) GROUP BY 1, 2) u
LEFT JOIN (
    SELECT churned, w, COUNT(DISTINCT (userId, sessionId)) AS sessions, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
           COUNT(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, COUNT(*) FILTER (WHERE page = 'Roll Advert') AS adverts
    FROM (SELECT e.churned, CAST(floor((epoch(e.stop) - epoch(c.ts)) / 604800) AS BIGINT) AS w, c.*
          FROM clean_log c JOIN ends e ON e.user_id = c.userId AND c.ts <= e.stop)
    GROUP BY 1, 2) t ON t.churned = u.churned AND t.w = u.weeks_before
""", extra_ctes="""ends AS (
    SELECT user_id, churned, stop, CAST(floor((epoch(stop) - epoch(first_ts)) / 604800) AS BIGINT) AS first_week FROM (
        SELECT userId AS user_id, CAST(COUNT(*) FILTER (WHERE page = 'Cancellation Confirmation') > 0 AS INTEGER) AS churned,
               COALESCE(MIN(ts) FILTER (WHERE page = 'Cancellation Confirmation'), MAX(ts)) AS stop, MIN(ts) AS first_ts
        FROM clean_log GROUP BY userId))""")

SEGMENTS = ["level", "gender", "cohort", "browser", "device", "os", "is_phone", "is_tablet", "is_computer"]


def calibration_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted against observed churn per model run, segment and value."""
    use_utc(spark)
    keys = ["run_id", "user_id", "scored_at"]
    latest = evaluation.latest_scores(read_table(spark, base_dir, "model_scores")).where("score is not null and outcome is not null")
    seen = read_table(spark, base_dir, "score_features").select(*keys, *SEGMENTS).dropDuplicates(keys)
    pairs = F.array(*(F.struct(F.lit(x).alias("segment"), F.col(x).cast("string").alias("value")) for x in SEGMENTS))
    return (latest.join(seen, keys).select("run_id", "score", "outcome", F.explode(pairs).alias("x"))
            .groupBy("run_id", "x.segment", "x.value")
            .agg(F.count("*").alias("users"), F.avg("score").alias("mean_score"),
                 F.avg((F.col("outcome") == 1).cast("int")).alias("churn_rate"))
            .withColumn("calibration_gap", F.col("mean_score") - F.col("churn_rate")))


CALIBRATION_BY_SEGMENT_SQL = f"""
WITH latest AS (
    SELECT run_id, user_id, MAX(scored_at) AS scored_at, arg_max(row(score, outcome), scored_at) AS r
    FROM model_scores GROUP BY 1, 2),
features AS (SELECT DISTINCT run_id, user_id, scored_at, {', '.join(SEGMENTS)} FROM score_features),
joined AS (SELECT f.*, r[1] AS score, r[2] AS outcome FROM latest l JOIN features f USING (run_id, user_id, scored_at)
           WHERE r[1] IS NOT NULL AND r[2] IS NOT NULL)
SELECT *, mean_score - churn_rate AS calibration_gap FROM (
{' UNION ALL '.join(f"SELECT run_id, '{x}' AS segment, CAST({x} AS VARCHAR) AS value, COUNT(*) AS users, AVG(score) AS mean_score, "
                    f"AVG(CASE WHEN outcome = 1 THEN 1 ELSE 0 END) AS churn_rate FROM joined GROUP BY 1, 2, 3" for x in SEGMENTS)})
"""


def plan_retention_campaign(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """List the users whom the best model run would offer a reason to stay, and export their ids.

    The run has the highest AUC, and its threshold the highest F1 for churn.
    Scores are rounded, so a run has few distinct ones.
    """
    use_utc(spark)
    scores = read_table(spark, base_dir, "model_scores")
    best = evaluation.evaluate_runs(scores, read_table(spark, base_dir, "model_runs")) \
        .where("auc is not null").orderBy(F.desc("auc"), "run_id").first()
    own = scores.where(F.col("run_id") == F.lit(best.run_id if best else None))
    points = evaluation.scored_rows(own).groupBy("score") \
        .agg(F.sum("label").alias("churned"), F.sum(1 - F.col("label")).alias("stayed"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    hits, misses = (F.coalesce(F.sum(x).over(above), F.lit(0)) for x in ("churned", "stayed"))
    every = F.sum("churned").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    cut = points.select("score", (2 * hits / (hits + misses + every)).alias("f1")).orderBy(F.desc("f1"), F.desc("score")).first()
    offers = evaluation.latest_scores(own).where(F.col("score") > F.lit(cut.score if cut else None)) \
        .where("outcome is null or outcome <> 1") \
        .select("user_id", "score", "run_id", F.lit(cut.score if cut else None).cast("double").alias("threshold"))
    export_ids(offers, path or join_path(run_folder(spark, "retention_campaign"), "user_ids"))
    return offers


def recommend_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten artists for each listener to discover, to keep them engaged."""
    return recommend.recommend_artists(usage.heard_artists(clean_listen_log_frame(spark, base_dir)))


RECOMMEND_ARTISTS_SQL = with_clean(f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, artist, votes FROM (
    SELECT h.user_id, n.other AS artist, COUNT(*) AS votes,
           ROW_NUMBER() OVER (PARTITION BY h.user_id ORDER BY COUNT(*) DESC, n.other) AS rank
    FROM heard h JOIN near n ON n.artist = h.artist
    WHERE NOT EXISTS (SELECT 1 FROM heard k WHERE k.user_id = h.user_id AND k.artist = n.other)
    GROUP BY h.user_id, n.other)
WHERE rank <= 10
""", f"""
heard AS MATERIALIZED (SELECT DISTINCT userId AS user_id, artist FROM clean_log WHERE page = '{PLAY_PAGE}' AND artist IS NOT NULL),
fans AS (SELECT artist, COUNT(*) AS n FROM heard GROUP BY artist),
common AS (SELECT a.artist, b.artist AS other, COUNT(*) AS n FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.artist <> b.artist GROUP BY ALL),
near AS MATERIALIZED (
    SELECT c.artist, c.other FROM common c JOIN fans f ON f.artist = c.artist JOIN fans g ON g.artist = c.other
    QUALIFY ROW_NUMBER() OVER (PARTITION BY c.artist ORDER BY c.n / (f.n + g.n - c.n) DESC, c.other) <= 20)
""")
