"""Churn by user segment: counts, shares, rankings and driver reports.

Segment tables have one row per distinct value of a user attribute, so they
are small; they are still computed entirely in Spark from the user matrix.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.schema import NUMERIC_FEATURES

#: The nine segments of the segment report.
SEGMENT_COLUMNS = ["level", "gender", "cohort", "browser", "device", "os",
                   "is_phone", "is_tablet", "is_computer"]


def class_balance(labels: DataFrame, label: str = "churned") -> DataFrame:
    """Number of users per label value."""
    return labels.groupBy(label).agg(F.count(F.lit(1)).alias("users"))


def _as_text(matrix: DataFrame, col: str) -> Column:
    dtype = matrix.schema[col].dataType
    c = F.col(col)
    return c if isinstance(dtype, T.StringType) else c.cast("string")


def churn_by_segment(matrix: DataFrame, col: str = "level", label: str = "churned") -> DataFrame:
    """Churned and stayed users per value; NULL is a value, missing cells are 0."""
    return (matrix.groupBy(_as_text(matrix, col).alias("value"))
            .agg(F.count_if(F.col(label) == 1).alias("churned"),
                 F.count_if(F.col(label) == 0).alias("stayed")))


def churn_share_by_segment(counts: DataFrame) -> DataFrame:
    """Add churned_pct and stayed_pct, each 100 * count / segment total."""
    total = F.col("churned") + F.col("stayed")
    return counts.withColumns({
        "churned_pct": F.try_divide(F.col("churned") * F.lit(100.0), total),
        "stayed_pct": F.try_divide(F.col("stayed") * F.lit(100.0), total),
    })


#: Sort keys of the three segment orderings.
RANK_ORDERS = {
    "label": ["value"],
    "abs": ["churned", "stayed", "value"],
    "perc": ["churned_pct", "stayed_pct", "churned", "stayed", "value"],
}


def rank_segments(shares: DataFrame, orders: dict[str, list[str]] | None = None) -> DataFrame:
    """Position of every value under each ordering (ascending, NULL first)."""
    orders = orders or RANK_ORDERS
    cols = ["value", "churned", "stayed", "churned_pct", "stayed_pct"]
    parts = []
    for name, keys in orders.items():
        w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
        parts.append(shares.select(F.lit(name).alias("order_by"),
                                   F.row_number().over(w).alias("position"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_report(matrix: DataFrame, cols: Iterable[str] = SEGMENT_COLUMNS,
                   label: str = "churned") -> DataFrame:
    """Counts and shares for many segments in one aggregate.

    Segment values are unpivoted as text to (segment, value) pairs and
    counted together, so the matrix is scanned once.
    """
    names = list(cols)
    pairs = matrix.select(F.col(label), F.explode(F.array(*[
        F.struct(F.lit(c).alias("segment"), _as_text(matrix, c).alias("value")) for c in names
    ])).alias("p")).select(label, "p.*")
    counts = (pairs.groupBy("segment", "value")
              .agg(F.count_if(F.col(label) == 1).alias("churned"),
                   F.count_if(F.col(label) == 0).alias("stayed")))
    return churn_share_by_segment(counts).select("segment", "value", "churned", "stayed",
                                                 "churned_pct", "stayed_pct")


def churn_by_attribute(labels: DataFrame, attribute: DataFrame, col: str) -> DataFrame:
    """Users, churned users and churn percentage per value of a user attribute."""
    joined = labels.join(attribute, "user_id", "left")
    return (joined.groupBy(col)
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("churned") == 1).alias("churned"))
            .withColumn("churn_pct", F.try_divide(F.col("churned") * F.lit(100.0), F.col("users"))))


def churn_drivers(matrix: DataFrame, numeric: Iterable[str] = NUMERIC_FEATURES,
                  segments: Iterable[str] = SEGMENT_COLUMNS, label: str = "churned") -> DataFrame:
    """Which behaviours and attributes separate churned from retained users.

    Numeric features: the mean of each class, their difference and the
    standardised difference (Cohen's d with a pooled deviation). Segment
    attributes: for each value, its churn rate against the overall rate, and
    its lift. Rows are ranked by the absolute effect within each kind. All of
    it is two aggregates over the user matrix.
    """
    nums = [c for c in numeric if c not in segments]
    stats = matrix.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in nums],
        *[F.var_samp(c).alias(f"v_{c}") for c in nums])
    num_rows = stats.select(label, "n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"v_{c}").alias("var"))
        for c in nums])).alias("s")).select(label, "n", "s.*")
    wide = (num_rows.groupBy("feature")
            .agg(F.max(F.when(F.col(label) == 1, F.col("mean"))).alias("churned_value"),
                 F.max(F.when(F.col(label) == 0, F.col("mean"))).alias("retained_value"),
                 F.max(F.when(F.col(label) == 1, F.col("var"))).alias("v1"),
                 F.max(F.when(F.col(label) == 0, F.col("var"))).alias("v0"),
                 F.max(F.when(F.col(label) == 1, F.col("n"))).alias("n1"),
                 F.max(F.when(F.col(label) == 0, F.col("n"))).alias("n0")))
    pooled = F.sqrt(F.try_divide((F.col("n1") - 1) * F.col("v1") + (F.col("n0") - 1) * F.col("v0"),
                                 F.col("n1") + F.col("n0") - 2))
    numeric_part = wide.select(
        F.lit("numeric").alias("kind"), "feature", F.lit(None).cast("string").alias("value"),
        "churned_value", "retained_value",
        (F.col("churned_value") - F.col("retained_value")).alias("difference"),
        F.try_divide(F.col("churned_value") - F.col("retained_value"), pooled).alias("effect"),
        F.lit(None).cast("bigint").alias("users"))
    report = segment_report(matrix, segments, label)
    # Every segment covers all users, so its totals give the overall churn rate.
    per_segment = Window.partitionBy("segment")
    seg = report.withColumn("base_rate", F.try_divide(
        F.sum("churned").over(per_segment).cast("double"),
        F.sum(F.col("churned") + F.col("stayed")).over(per_segment)))
    segment_part = seg.select(
        F.lit("segment").alias("kind"), F.col("segment").alias("feature"), "value",
        (F.col("churned_pct") / 100).alias("churned_value"),
        F.col("base_rate").alias("retained_value"),
        (F.col("churned_pct") / 100 - F.col("base_rate")).alias("difference"),
        F.try_divide(F.col("churned_pct") / 100, F.col("base_rate")).alias("effect"),
        (F.col("churned") + F.col("stayed")).alias("users"))
    out = numeric_part.unionByName(segment_part)
    w = Window.partitionBy("kind").orderBy(F.abs(F.col("difference")).desc_nulls_last(),
                                           "feature", F.col("value").asc_nulls_first())
    return out.withColumn("rank", F.row_number().over(w))


def level_change_churn(log: DataFrame) -> DataFrame:
    """Churn of users by whether they ever submitted an upgrade and a downgrade.

    One partial-aggregated pass per user gives the two flags and the label;
    the segment table then has at most four rows.
    """
    page = F.col("page")
    per_user = (log.groupBy("userId")
                .agg(F.max((page == "Submit Upgrade").cast("int")).alias("upgraded"),
                     F.max((page == "Submit Downgrade").cast("int")).alias("downgraded"),
                     F.max((page == "Cancellation Confirmation").cast("int")).alias("churned")))
    return (per_user.groupBy("upgraded", "downgraded")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("churned").cast("bigint").alias("churned"))
            .withColumn("churn_pct", F.col("churned") * 100.0 / F.col("users")))
