"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnlens.session import join_path, run_folder, table_path

__all__ = ["join_path", "run_folder", "read", "saved", "row_slices", "tasks"]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a frame under a shared folder and read it back.

    This cuts the plan's lineage: a lost executor costs only a read, never a
    repeat of the work behind the table.
    """
    path = join_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks(spark: SparkSession) -> int:
    """The number of tasks that a compute-heavy shuffle is dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_slices(batches: Iterable[pa.RecordBatch], column: int, most_bytes: int
               ) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a variable-width column stays near a number of bytes.

    A single value that is larger than the bound comes alone. After each batch,
    Arrow returns the memory that it keeps for later ones: Python workers live on
    between tasks, and share an executor's memory with its JVM.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * most_bytes / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()
