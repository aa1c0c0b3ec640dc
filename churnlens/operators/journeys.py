"""What users do before they cancel, and how likely they are to cancel next.

All functions take the clean log. A user may hold a large share of it, so events
are aggregated before users are compared, and the small per-user tables that
events are joined with are written first: adaptive execution can then broadcast
them or split a heavy user's events.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.features import USER, is_cancel, latest_agg, latest_order
from churnlens.schema import CANCEL_PAGE, PLAY_PAGE
from churnlens.session import join_path, run_folder

WEEK, DAY = 7 * 86400, 86400
#: Pages that lead to or are the cancellation itself, or fill every journey.
NOT_IN_PATHS = (PLAY_PAGE, "Cancel", CANCEL_PAGE)
COVARIATES = {"plays": PLAY_PAGE, "thumbs_down": "Thumbs Down", "adverts": "Roll Advert"}


def first_cancel() -> Column:
    """The second in which a user first confirmed a cancellation."""
    return F.min(F.when(is_cancel(), F.unix_seconds("ts")))


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a new table in the shared folder."""
    path = join_path(run_folder(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_second(log: DataFrame) -> int | None:
    return log.agg(F.max(F.unix_seconds("ts"))).first()[0]


# ------------------------------------------------------------------- paths

def cancellation_paths(log: DataFrame, days: int = 7, least_share: float = 0.05) -> DataFrame:
    """Sequences of two or three pages that churned users visited in their last days, beside users who stayed.

    A user's last days end with the first cancellation, or else with the last
    event. A journey holds a path if different events have its pages in its
    order, with any others between them. Only paths of at least ``least_share`` of
    all churned users are listed.

    A path a > b exists if the first a is before the last b. For a > b > c, the
    first b after the first a must be before the last c. So a few positions per
    user and pair of pages tell all, however long the journey is.
    """
    ends = written(log.groupBy(USER).agg(first_cancel().alias("cancel"), F.max(F.unix_seconds("ts")).alias("last"))
                   .select(USER, F.col("cancel").isNotNull().alias("churned"), F.coalesce("cancel", "last").alias("end")), "ends")
    at = F.struct("ts", "sessionId", "itemInSession", "page").alias("at")
    rows = log.where(~F.col("page").isin(*NOT_IN_PATHS)).select(USER, "page", at, F.unix_seconds("ts").alias("t")) \
        .join(ends, USER).where((F.col("t") <= F.col("end")) & (F.col("t") > F.col("end") - days * DAY)) \
        .select(USER, "churned", "page", "at")
    bounds = written(rows.groupBy(USER, "churned", "page").agg(F.min("at").alias("first"), F.max("at").alias("last")), "page_bounds")
    pages = written(bounds.groupBy(USER).agg(F.collect_list(F.struct("page", "first", "last")).alias("pages")), "pages")
    # Per user and pair of pages, the first event of the second page after the first event of the first page.
    earlier = F.explode(F.filter("pages", lambda x: x["first"] < F.col("at"))).alias("before")
    pairs = written(rows.join(pages, USER).select(USER, "churned", "page", "at", earlier)
                    .groupBy(USER, "churned", F.col("before.page").alias("a"), F.col("page").alias("b")).agg(F.min("at").alias("at")), "pairs")
    longer = pairs.join(pages, USER).select(
        "churned", "a", "b", F.explode(F.filter("pages", lambda x: x["last"] > F.col("at"))).alias("c"))
    paths = pairs.select("churned", F.concat_ws(" > ", "a", "b").alias("path")) \
        .unionByName(longer.select("churned", F.concat_ws(" > ", "a", "b", "c.page").alias("path")))
    users = ends.agg(F.count_if("churned").alias("churned"), F.count_if(~F.col("churned")).alias("stayed")).first()
    share = lambda n, of: F.try_divide(F.col(n), F.lit(of))
    return paths.groupBy("path").agg(F.count_if("churned").alias("churned_users"), F.count_if(~F.col("churned")).alias("stayed_users")) \
        .where((F.col("churned_users") > 0) & (F.col("churned_users") / users.churned >= least_share)) \
        .withColumns({"churned_share": share("churned_users", users.churned), "stayed_share": share("stayed_users", users.stayed)}) \
        .withColumn("lift", F.try_divide("churned_share", "stayed_share"))


# ------------------------------------------------------------------ states

def weekly_states(log: DataFrame) -> DataFrame:
    """Rows (userId, week, state): each user's weeks since their first event.

    The state is the tier at the week's end, ``unknown``, ``silent`` without events, or
    ``churned`` in the week of the first cancellation, which is the last one.
    Users who stay are followed as long as their weeks are over by the log's end.
    """
    end = latest_second(log)
    users = written(log.groupBy(USER).agg(F.min(F.unix_seconds("ts")).alias("begin"), first_cancel().alias("cancel")), "user_spans")
    week = lambda t: F.floor((t - F.col("begin")) / WEEK).cast("int")
    last = F.coalesce(week(F.col("cancel")), week(F.lit(end)) - 1)
    states = log.select(USER, "ts", "sessionId", "itemInSession", "level").join(users, USER) \
        .groupBy(USER, week(F.unix_seconds("ts")).alias("week")) \
        .agg(F.coalesce(latest_agg(F.col("level")), F.lit("unknown")).alias("level"))
    weeks = users.where(last >= 0).select(USER, "cancel", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("week"))
    left = F.col("cancel").isNotNull() & (F.col("week") == F.col("last"))
    return weeks.join(states, [USER, "week"], "left") \
        .select(USER, "week", F.when(left, "churned").otherwise(F.coalesce("level", F.lit("silent"))).alias("state"))


def weeks_until(counts: dict[tuple[str, str], int], goal: str = "churned") -> dict[str, float | None]:
    """Mean steps to the goal from each state of a Markov chain; None if it may never be reached.

    ``counts`` has how often one state followed another.
    """
    states = sorted({a for a, _ in counts})
    follows = {a: {b for x, b in counts if x == a} for a in states}
    reaches = {goal}
    while more := {a for a in states if a not in reaches and follows[a] & reaches}:
        reaches |= more
    certain = [a for a in states if a in reaches]
    while lost := [a for a in certain if not follows[a] <= {*certain, goal}]:
        certain = [a for a in certain if a not in lost]
    if not certain:
        return dict.fromkeys(states)
    total = {a: sum(n for (x, _), n in counts.items() if x == a) for a in certain}
    moves = np.array([[counts.get((a, b), 0) / total[a] for b in certain] for a in certain])
    steps = np.linalg.solve(np.eye(len(certain)) - moves, np.ones(len(certain)))
    return dict.fromkeys(states) | dict(zip(certain, map(float, steps), strict=True))


def expected_weeks_to_churn(log: DataFrame) -> DataFrame:
    """Rows (state, user_weeks, churn_rate, expected_weeks) per state that a further week followed."""
    following = F.lead("state").over(Window.partitionBy(USER).orderBy("week"))
    moves = weekly_states(log).withColumn("next", following).where("next is not null").groupBy("state", "next").count().collect()
    counts = {(r.state, r.next): r["count"] for r in moves}  # one for each pair of states
    rows = []
    for state, weeks in weeks_until(counts).items():
        total = sum(n for (a, _), n in counts.items() if a == state)
        rows.append((state, total, counts.get((state, "churned"), 0) / total, weeks))
    return log.sparkSession.createDataFrame(rows, "state string, user_weeks long, churn_rate double, expected_weeks double")


# ------------------------------------------------------------------ hazard

def person_weeks(log: DataFrame) -> DataFrame:
    """One row per user and week of tenure, but their first: did they cancel, and what did they do the week before?

    Tenure counts whole weeks since registration. ``paid`` tells whether the latest
    event before the week was on the paid tier. Users without a registration are left out.
    """
    end = latest_second(log)
    users = written(log.groupBy(USER).agg(F.min(F.unix_seconds("registration")).alias("since"), F.min(F.unix_seconds("ts")).alias("first"),
                                          first_cancel().alias("cancel")).where("since is not null"), "tenures")
    week = lambda t: F.greatest(F.lit(0), F.floor((t - F.col("since")) / WEEK)).cast("int")
    spans = users.select(USER, F.col("cancel").isNotNull().alias("left"), week(F.col("first")).alias("start"),
                         week(F.coalesce("cancel", F.lit(end))).alias("stop"))
    sessions = log.join(users, USER).groupBy(USER, week(F.unix_seconds("ts")).alias("week"), "sessionId").agg(
        *(F.count_if(F.col("page") == page).alias(name) for name, page in COVARIATES.items()),
        F.min(latest_order(F.col("level"))).alias("latest"))
    weeks = sessions.groupBy(USER, "week").agg(*(F.sum(x).alias(x) for x in COVARIATES), F.count("*").alias("sessions"),
                                               F.min("latest").alias("latest"))
    every = spans.select(USER, "left", "start", "stop", F.explode(F.sequence("start", "stop")).alias("week")) \
        .join(weeks, [USER, "week"], "left")
    in_order = Window.partitionBy(USER).orderBy("week")
    before = {x: F.coalesce(F.lag(x).over(in_order), F.lit(0)) for x in (*COVARIATES, "sessions")}
    latest = F.last("latest", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return every.withColumns(before | {"paid": F.coalesce(latest["v"] == "paid", F.lit(False)).cast("int")}) \
        .where("week > start") \
        .select(USER, F.col("week").alias("tenure_week"), *before, "paid",
                (F.col("left") & (F.col("week") == F.col("stop"))).cast("int").alias("label"))


def churn_hazard(log: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Rows (covariate, odds_ratio): how one standard deviation more changes the odds of cancelling in a week.

    A logistic regression over ``person_weeks``, with ``penalty`` times the sum of
    squared coefficients.
    """
    names = ["tenure_week", *COVARIATES, "sessions", "paid"]
    rows = written(person_weeks(log), "person_weeks")
    facts = rows.agg(F.count_distinct("label").alias("labels"), *(F.stddev(x).alias(x) for x in names)).first()
    effects = [0.0] * len(names)
    if facts.labels > 1:
        model = LogisticRegression(regParam=2 * penalty, maxIter=500, tol=1e-10) \
            .fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
        effects = model.coefficients.toArray().tolist()
    return log.sparkSession.createDataFrame(
        [(x, float(np.exp(effect * (facts[x] or 0.0)))) for x, effect in zip(names, effects, strict=True)],
        "covariate string, odds_ratio double")


# ----------------------------------------------------------------- effects

def page_effects(log: DataFrame, horizon_days: int = 28) -> DataFrame:
    """How often users churn after a week with a page, beside comparable users without it.

    Users are comparable in a week if they end it on the same tier and have about
    as many events, by the binary digits of the number. Only groups are compared,
    never pairs of users. Weeks start on Mondays; those that end less than
    ``horizon_days`` before the log does are left out, as are users who cancelled.
    """
    end, horizon = latest_second(log), horizon_days * DAY
    monday = F.unix_seconds(F.date_trunc("week", "ts"))
    per_page = log.groupBy(USER, monday.alias("week"), "page").agg(F.count("*").alias("n"), F.min(latest_order(F.col("level"))).alias("latest"))
    weeks = per_page.where(F.col("week") + WEEK + horizon <= F.lit(end)) \
        .groupBy(USER, "week").agg(F.sum("n").alias("n"), F.min("latest")["v"].alias("level"), F.collect_list("page").alias("pages"))
    cancels = log.where(is_cancel()).groupBy(USER).agg(first_cancel().alias("cancel"))
    stop = F.col("week") + WEEK
    known = weeks.join(cancels, USER, "left").where(F.col("cancel").isNull() | (F.col("cancel") >= stop)) \
        .select("week", F.coalesce(F.concat(F.lit("="), "level"), F.lit("")).alias("level"), F.length(F.bin("n")).alias("size"), "pages",
                F.coalesce(F.col("cancel") < stop + horizon, F.lit(False)).cast("int").alias("churned"))
    group = ["week", "level", "size"]
    known = written(known, "user_weeks")
    everyone = known.groupBy(*group).agg(F.count("*").alias("all"), F.sum("churned").alias("all_churned"))
    with_page = known.select(*group, "churned", F.explode("pages").alias("page")).groupBy(*group, "page") \
        .agg(F.count("*").alias("n"), F.sum("churned").alias("churned"))
    others = F.col("all") - F.col("n")
    matched = F.when(others > 0, F.col("n"))
    return with_page.join(everyone, group).groupBy("page").agg(
        F.sum("n").alias("exposed"), F.coalesce(F.sum(matched), F.lit(0)).alias("matched"),
        F.try_divide(F.sum(F.when(others > 0, F.col("churned"))), F.sum(matched)).alias("churn_rate"),
        F.try_divide(F.sum(matched * F.try_divide(F.col("all_churned") - F.col("churned"), others)), F.sum(matched)).alias("comparable_churn_rate"))
