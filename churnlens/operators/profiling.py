"""Profiling: shape, schema, previews, periods, histograms and top values.

Everything is computed in Spark; only bounded aggregates (one row per
column, or the k top values) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.common import with_global_position
from churnlens.schema import PROFILE_TEXT_COLUMNS


def table_shape(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Row count and column count (one row; tagged by ``stage`` when given)."""
    cols = [F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")]
    out = df.agg(*cols)
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "*")
    return out


def _simple_type(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_report(spark: SparkSession, df: DataFrame, non_null: Iterable[str] = ()) -> DataFrame:
    """Position, name, simple type name and nullability of every column.

    ``non_null`` names columns that the producing job guarantees to be set
    (such as keys that cleaning filters on) even where the schema cannot
    express it.
    """
    sure = set(non_null)
    rows = [(i + 1, f.name, _simple_type(f.dataType), bool(f.nullable) and f.name not in sure)
            for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def preview_rows(df: DataFrame, n: int = 5, order_by: Iterable[str] = ("ts", "userId", "sessionId",
                                                                      "itemInSession")) -> DataFrame:
    """The first ``n`` rows in a total, repeatable order, numbered from 1.

    The given columns order first; every other column breaks remaining ties
    in column order, ascending with NULL first. The ranking filter lets
    Spark keep only the top ``n`` of each partition before the final sort.
    """
    keys = list(order_by)
    rest = [c for c in df.columns if c not in keys]
    order = [F.col(c).asc_nulls_first() for c in keys + rest]
    return number_top(df, order, n, "row_number").select("row_number", *df.columns)


def number_top(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first k rows in ``order``, numbered from 1.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge,
    so no task ever holds more than k rows per partition; only the k
    survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct values, NULL counting as one value."""
    return (df.groupBy(col).agg(F.lit(1).alias("_one"))
            .agg(F.count(F.lit(1)).alias("n_distinct")))


def column_period(df: DataFrame, cols: Iterable[str] = ("ts", "registration")) -> DataFrame:
    """Earliest and latest value and the whole days between them, NULL skipped."""
    names = list(cols)
    aggs = []
    for c in names:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    stats = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("earliest"),
                 F.col(f"{c}__max").alias("latest")) for c in names
    ])).alias("r")
    out = stats.select(rows).select("r.*")
    days = F.floor((F.unix_micros("latest") - F.unix_micros("earliest")) / F.lit(86_400_000_000))
    return out.withColumn("days", days.cast("bigint"))


def histogram(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width bin counts of numeric columns, empty bins included.

    ``bins`` maps a column to its number of bins. Bin i covers
    [min + i*w, min + (i+1)*w) with w = (max - min) / bins, the last bin also
    holds max, and a constant column is widened by 0.5 each way. NULL and
    NaN are skipped. One aggregate finds every column's range (a single
    bounded row), then one more pass counts all columns' bins together.
    """
    spark = df.sparkSession
    names = list(bins)

    def clean(c):
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    stats_row = df.agg(*[F.min(clean(c)).alias(f"lo{i}") for i, c in enumerate(names)],
                       *[F.max(clean(c)).alias(f"hi{i}") for i, c in enumerate(names)]).first()
    ranges = {}
    for i, c in enumerate(names):
        lo, hi = stats_row[f"lo{i}"], stats_row[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[c] = (float(lo), float(hi), (float(hi) - float(lo)) / bins[c])
    grid_rows = [(c, b, lo + b * w, lo + (b + 1) * w)
                 for c, (lo, hi, w) in ranges.items() for b in range(bins[c])]
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, lower double, upper double")
    if not ranges:
        return grid.withColumn("count", F.lit(0).cast("bigint"))
    entries = []
    for c, (lo, hi, w) in ranges.items():
        v = clean(c)
        # least() skips NULL, so only bin values that are present.
        b = F.when(v.isNotNull(),
                   F.least(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins[c] - 1)))
        entries.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin")))
    binned = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .where(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(F.broadcast(binned), ["column_name", "bin"], "left")
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
            .select("column_name", "bin", "lower", "upper", "count"))


def display_label(value, max_chars: int = 20):
    """'None' for NULL; values of ``max_chars`` characters or more are cut with '...'."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(v.isNull(), F.lit("None"))
            .when(F.length(v) >= max_chars, F.concat(F.substring(v, 1, max_chars), F.lit("...")))
            .otherwise(v))


def top_categories(df: DataFrame, col: str = "artist", k: int = 10, max_chars: int = 20) -> DataFrame:
    """The k most frequent values (NULL is a value), ranked with ties by value."""
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    ranked = number_top(counts, [F.col("count").desc(), F.col("value").asc_nulls_first()], k)
    return ranked.select("rank", "value", display_label("value", max_chars).alias("label"), "count")


def categorical_profile(df: DataFrame, cols: Iterable[str] = PROFILE_TEXT_COLUMNS, k: int = 10,
                        max_chars: int = 20) -> DataFrame:
    """``top_categories`` of many columns in one scan and one aggregate.

    The columns are unpivoted to (column_name, value) text pairs, counted by
    a single partial aggregate, and ranked per column; the rank filter lets
    each partition keep only its top k per column before the final sort.
    """
    names = list(cols)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in names])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(),
                                                  F.col("value").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value",
                         display_label("value", max_chars).alias("label"), "count")


def distinct_values(df: DataFrame, col: str = "page") -> DataFrame:
    """Distinct values in ascending order (NULL first), numbered from 1."""
    values = df.select(F.col(col).alias("value")).distinct()
    numbered = with_global_position(values, [F.col("value").asc_nulls_first()])
    return numbered.select("position", "value")


def log_overview(raw: DataFrame) -> DataFrame:
    """The app's summary of a raw log: rows, columns, distinct users and periods.

    Distinct users are counted with a two-level aggregate (user ids first),
    which stays exact and shuffles one row per user id per partition.
    """
    from churnlens.functions.timefns import epoch_ms_to_timestamp
    per_user = (raw.groupBy("userId")
                .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"), F.max("ts").alias("t1"),
                     F.min("registration").alias("r0"), F.max("registration").alias("r1")))
    out = per_user.agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_users"),
        F.min("t0").alias("t0"), F.max("t1").alias("t1"),
        F.min("r0").alias("r0"), F.max("r1").alias("r1"))
    return out.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
        F.col("n_users").cast("bigint").alias("n_users"),
        epoch_ms_to_timestamp("t0").alias("first_ts"),
        epoch_ms_to_timestamp("t1").alias("last_ts"),
        epoch_ms_to_timestamp("r0").alias("first_registration"),
        epoch_ms_to_timestamp("r1").alias("last_registration"))
