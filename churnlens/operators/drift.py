"""How far the model's features have moved from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.features import USER, user_feature_matrix
from churnlens.operators.journeys import written

AVERAGES = ["avg_songs_week", "avg_sessions_week", "avg_session_duration", "avg_length"]
CATEGORIES = ["level", "gender", "cohort", "browser", "os", "device", "is_phone", "is_tablet", "is_computer"]
#: An average's values are swept in about so many ranges, each in a task of its own.
RANGES = 200


def monthly_values(log: DataFrame) -> DataFrame:
    """Rows (month, feature, number, text, users): the users of each month with each value of each feature.

    A month's features come from its own events alone. Averages are in
    ``number``, rounded to 6 decimals; all other values are in ``text``.
    """
    by_month = log.withColumn(USER, F.struct(F.to_date(F.trunc("ts", "month")).alias("month"), F.col(USER).alias("id")))
    number = lambda c: F.struct(F.lit(c).alias("feature"), F.round(c, 6).alias("number"), F.lit(None).cast("string").alias("text"))
    text = lambda c: F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).cast("string").alias("text"))
    return user_feature_matrix(by_month) \
        .select("user_id.month", F.explode(F.array(*map(number, AVERAGES), *map(text, CATEGORIES))).alias("x")) \
        .groupBy("month", "x.feature", "x.number", "x.text").agg(F.count("*").alias("users"))


def feature_drift(log: DataFrame) -> DataFrame:
    """Rows (month, feature, users, users_before, drift): the distance of each month's values from those of the month before.

    Averages have the largest gap between the two cumulative distributions
    (Kolmogorov-Smirnov), NULLs left out; other features have half the sum of
    all differences between shares (total variation), NULL being a value. Both
    lie between 0 and 1. Only months that follow on a month with users have rows.

    Distinct averages grow with the users, so they are not sorted in one task:
    they are cut into ranges, whose totals are summed up first.
    """
    values = written(monthly_values(log), "feature_drift")
    now = values.withColumn("before", F.lit(0).cast("long"))
    then = values.withColumns({"month": F.add_months("month", 1), "before": F.col("users"), "users": F.lit(0).cast("long")})
    both = now.unionByName(then).groupBy("month", "feature", "number", "text").agg(F.sum("users").alias("users"), F.sum("before").alias("before"))
    known = F.col("number").isNotNull()
    sizes = both.groupBy("month", "feature").agg(
        F.sum("users").alias("users"), F.sum("before").alias("users_before"),
        F.sum(F.when(known, F.col("users"))).alias("known"), F.sum(F.when(known, F.col("before"))).alias("known_before")) \
        .where("users > 0 and users_before > 0")

    shares = both.where(~F.col("feature").isin(AVERAGES)).join(sizes.select("month", "feature", F.col("users").alias("all"), "users_before"), ["month", "feature"])
    moved = shares.groupBy("month", "feature").agg(
        (F.sum(F.abs(F.col("users") / F.col("all") - F.col("before") / F.col("users_before"))) / 2).alias("drift"))

    cuts = values.where(known).groupBy("feature").agg(F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)]).alias("cuts"))
    ranged = both.where(known).join(F.broadcast(cuts), "feature") \
        .withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("number")))).drop("cuts")
    earlier = Window.partitionBy("month", "feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("month", "feature", "range").agg(F.sum("users").alias("u"), F.sum("before").alias("b")) \
        .select("month", "feature", "range", *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_start") for x in "ub"))
    up_to = Window.partitionBy("month", "feature", "range").orderBy("number")
    gap = F.abs((F.col("u_start") + F.col("u")) / F.col("known") - (F.col("b_start") + F.col("b")) / F.col("known_before"))
    apart = ranged.select("month", "feature", "range", F.sum("users").over(up_to).alias("u"), F.sum("before").over(up_to).alias("b")) \
        .join(starts, ["month", "feature", "range"]) \
        .join(sizes.where("known > 0 and known_before > 0").select("month", "feature", "known", "known_before"), ["month", "feature"]) \
        .groupBy("month", "feature").agg(F.max(gap).alias("drift"))
    return sizes.join(moved.unionByName(apart), ["month", "feature"], "left") \
        .select(F.date_format("month", "yyyy-MM").alias("month"), "feature", "users", "users_before", "drift")
