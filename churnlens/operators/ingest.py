"""Exactly-once ingestion of delivered JSON-lines files into the clean log.

Deliveries are (file_name, line_no, line) rows. Batch and streaming jobs share
one kind of ledger, which remembers every processed line, so a file that is
delivered again with more lines adds just those.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.cleaning import clean_log
from churnlens.session import delete_own, join_path, path_exists
from churnlens.sources.json_lines import good_lines, parse_log_lines, quarantined_lines

LINE_KEYS = ["file_name", "line_no"]


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse and clean delivered lines.

    Returns (clean rows with file_name and line_no, quarantined lines, the
    parsed frame). Every line occurrence is processed, so a file delivered
    twice gives its rows twice; deduplicate keys first for exactly-once.
    """
    parsed = parse_log_lines(lines)
    clean = clean_log(good_lines(parsed), keep=LINE_KEYS)
    return clean, quarantined_lines(parsed), parsed


def ingest_report(parsed: DataFrame) -> DataFrame:
    """Lines read, parsed, quarantined and dropped (parsed but lacking a key)."""
    uid = F.col("userId").try_cast("bigint")
    return parsed.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if("_ok").alias("lines_parsed"),
        F.count_if(~F.col("_ok")).alias("lines_quarantined"),
        F.count_if(F.col("_ok") & (uid.isNull() | F.col("sessionId").isNull())).alias("rows_dropped"))


def delivery_day(file_name: Column | str) -> Column:
    """Arrival day of a delivered file, from its ``incoming/YYYY-MM-DD/HH/`` folder; else ``none``."""
    day = F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})/\d{2}/", 1)
    return F.when(day == "", "none").otherwise(day)


@dataclass
class DeliveryLedger:
    """Applies each delivered line exactly once, across stops, restarts and repeated deliveries.

    A folder holds tables, the keys of all processed lines by arrival day, and
    the ids of finished attempts. An attempt writes its rows under a fresh id
    and records that id last. Readers and later attempts only see finished
    attempts, so one that stopped part way is simply done again.
    """

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return join_path(self.folder, name)

    def _finished(self, name: str) -> DataFrame | None:
        """Rows of a table that finished attempts wrote; None before the first one."""
        if not path_exists(self.spark, self._path("attempts")) or not path_exists(self.spark, self._path(name)):
            return None
        attempts = self.spark.read.schema("attempt string").parquet(self._path("attempts"))
        return self.spark.read.parquet(self._path(name)).join(attempts, "attempt", "left_semi")

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The distinct lines that no finished attempt processed.

        Only the ledger of the lines' own arrival days is read.
        """
        fresh = lines.dropDuplicates(LINE_KEYS)
        seen = self._finished("ledger")
        if seen is None:
            return fresh
        days = [r[0] for r in lines.select(delivery_day("file_name")).distinct().collect()]
        return fresh.join(seen.where(F.col("day").isin(days)).select(*LINE_KEYS), LINE_KEYS, "left_anti")

    def apply(self, lines: DataFrame, derive: Callable[[DataFrame], dict[str, DataFrame]]) -> str:
        """Write the tables that ``derive`` makes of the unseen lines; returns the attempt's id."""
        attempt = uuid.uuid4().hex
        stamp = F.lit(attempt).alias("attempt")
        fresh = self._path(f"lines/attempt={attempt}")
        self.unseen(lines).write.parquet(fresh)
        fresh = self.spark.read.schema(lines.schema).parquet(fresh)
        for name, df in derive(fresh).items():
            df.select("*", stamp).write.mode("append").parquet(self._path(name))
        fresh.select(*LINE_KEYS, stamp, delivery_day("file_name").alias("day")) \
            .write.mode("append").partitionBy("day").parquet(self._path("ledger"))
        self.spark.range(1).select(stamp).write.mode("append").parquet(self._path("attempts"))
        delete_own(self.spark, self._path(f"lines/attempt={attempt}"))  # all its lines are in the tables now
        return attempt

    def table(self, name: str) -> DataFrame:
        """A table of the folder, with the rows of finished attempts."""
        rows = self._finished(name)
        if rows is None:
            raise FileNotFoundError(f"no finished attempt has written {name} in {self.folder}")
        return rows.drop("attempt")


def ingest_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Clean rows, quarantined lines and the report of delivered lines, by table name."""
    clean, quarantine, parsed = ingest_lines(lines)
    return {"clean": clean, "quarantine": quarantine, "report": ingest_report(parsed)}
