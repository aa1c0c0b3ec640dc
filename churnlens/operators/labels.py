"""Churn flags and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.schema import CANCEL_PAGE


def cancel_flag(page: str = "page", values=(CANCEL_PAGE,)) -> Column:
    """1 on a cancellation confirmation, else 0 (a NULL page gives 0)."""
    return F.when(F.col(page).isin(list(values)), 1).otherwise(0).cast("int")


def flag_event(df: DataFrame, col: str = "page", values=(CANCEL_PAGE,), name: str = "churn") -> DataFrame:
    """Add a 0/1 flag column that marks events whose column is one of ``values``."""
    return df.withColumn(name, cancel_flag(col, values))


def user_label(log: DataFrame, user: str = "userId") -> DataFrame:
    """One row per user: churned is 1 if they ever confirmed a cancellation."""
    return (log.groupBy(F.col(user).alias("user_id"))
            .agg(F.max(cancel_flag()).cast("int").alias("churned")))


def churn_running_count(log: DataFrame, user: str = "userId", ts: str = "ts") -> DataFrame:
    """For each event, the user's cancellations at or after its time (peers included).

    Cancellations are gathered per user and day, and a window over a user's
    days adds up those of later days. Events then join their own day and count
    only its cancellations one by one, so neither a heavy user nor a user with
    many cancellations meets in one task.
    """
    at_cancel = F.when(F.col("page") == F.lit(CANCEL_PAGE), F.col(ts))
    later = Window.partitionBy("_u").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (log.groupBy(F.col(user).alias("_u"), F.to_date(ts).alias("_day"))
            .agg(F.collect_list(at_cancel).alias("_cancels"))
            .withColumn("_later", F.coalesce(F.sum(F.size("_cancels")).over(later), F.lit(0))))
    joined = log.join(days, (F.col(user) == F.col("_u")) & (F.to_date(ts) == F.col("_day")), "left")
    own = F.size(F.filter("_cancels", lambda x: x >= F.col(ts)))
    count = F.coalesce(F.col("_later") + own, F.lit(0)).cast("bigint")
    return joined.withColumn("churn_count", count).drop("_u", "_day", "_cancels", "_later")
