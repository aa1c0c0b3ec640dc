"""Small helpers shared by operators: the bound of broadcasts, and global numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest number of rows that an operator broadcasts, after it counted them.
DEFAULT_BROADCAST_ROWS = 1_000_000


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in a total order without collecting them in one task.

    The rows are range-partitioned and sorted, the sorted result is
    checkpointed so that both passes see the same partitions, and each
    partition adds the row count of the partitions before it (a table with
    one row per partition, broadcast by construction).
    """
    spark = df.sparkSession
    from churnlens.session import shared_dir
    shared_dir(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                                .cast("int"))
            .drop("_pid", "_mid", "_first", "_offset"))
