"""Readers with declared schemas.

Declaring the schema avoids the extra inference job that JSON needs, makes
the column types independent of the data, and lets Parquet scans prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.schema import RAW_LOG_SCHEMA, TABLE_SCHEMAS
from churnlens.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema when one is known."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_listen_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw activity log of a folder of tables."""
    return read_table(spark, base_dir, "listen_log")


def read_json_log(spark: SparkSession, path: str, schema=RAW_LOG_SCHEMA) -> DataFrame:
    """Read a JSON-lines activity log from a local or object-store path.

    ``schema=None`` falls back to inference, which costs a full extra pass.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
