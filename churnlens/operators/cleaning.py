"""Typing, keying and text repair of the raw activity log.

All of these are narrow transformations: no shuffle, one pass, and the
projection collapses into the scan so Parquet reads only the columns a
downstream query uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.text import latin1_utf8_pass, repair_text, transcode
from churnlens.functions.timefns import epoch_ms_to_timestamp
from churnlens.schema import CANCEL_PAGE, CLEAN_COLUMNS, PLAY_PAGE

KEYS = ("userId", "sessionId")


def parsed_user_id(c="userId") -> Column:
    """Decimal parse of a text user id; empty, non-numeric or out-of-range gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("bigint")


def epoch_ms_to_timestamps(df: DataFrame, cols: Iterable[str] = ("ts", "registration")) -> DataFrame:
    """Replace epoch-millisecond columns with whole-second UTC timestamps."""
    return df.withColumns({c: epoch_ms_to_timestamp(c) for c in cols})


def cast_raw_types(df: DataFrame) -> DataFrame:
    """User id to bigint and status to its decimal text, never failing on bad values."""
    return df.withColumns({
        "userId": parsed_user_id("userId"),
        "status": F.col("status").cast("string"),
    })


def drop_missing_keys(df: DataFrame, keys: Iterable[str] = KEYS) -> DataFrame:
    """Drop rows whose (already parsed) keys are NULL; repeated rows stay."""
    return df.dropna(subset=list(keys))


def audit_counts() -> list[Column]:
    """Aggregates over the raw log: rows before and after key cleaning, and rows without a key."""
    missing_user = parsed_user_id("userId").isNull()
    missing_session = F.col("sessionId").isNull()
    return [F.count(F.lit(1)).alias("rows_before"),
            F.count_if(~missing_user & ~missing_session).alias("rows_after"),
            F.count_if(missing_user).alias("missing_user"),
            F.count_if(missing_session).alias("missing_session")]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: rows before and after key cleaning, and why rows are removed."""
    return raw.agg(*audit_counts()).select("rows_before", "rows_after",
             (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
             "missing_user", "missing_session")


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the string columns in schema order, minus exclusions."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def select_by_type(df: DataFrame, dtype=T.StringType, exclude: Iterable[str] = ()) -> DataFrame:
    """Project the columns of one type, found from the schema, minus exclusions."""
    skip = set(exclude)
    names = [f.name for f in df.schema.fields
             if isinstance(f.dataType, dtype) and f.name not in skip]
    return df.select(*names)


def repair_columns(df: DataFrame, cols: Iterable[str] | None = None, passes: int = 2) -> DataFrame:
    """Repair double mis-encoding on string columns (all of them by default).

    One ``withColumns`` replaces every column at once, so the plan holds a
    single projection however many columns are repaired.
    """
    names = string_columns(df) if cols is None else list(cols)
    out = df
    for _ in range(passes):
        # One projection per pass: the previous pass stays a column instead of
        # being inlined into every reference of the next one.
        out = out.withColumns({c: latin1_utf8_pass(c) for c in names})
    return out


def clean_log(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Raw log to the clean log that user analytics read.

    Types: ``ts`` and ``registration`` become whole-second timestamps,
    ``status`` text and ``userId`` a bigint. Rows without a parsable user id
    or a session id are dropped, then every text column is repaired.
    ``keep`` names extra columns (such as a source file and line) that pass
    through unchanged after the 18 log columns.
    """
    extra = list(keep)
    typed = epoch_ms_to_timestamps(cast_raw_types(raw))
    keyed = drop_missing_keys(typed)
    text = [c for c in string_columns(keyed) if c in CLEAN_COLUMNS]
    repaired = repair_columns(keyed, text)
    return repaired.select(*CLEAN_COLUMNS, *extra)


def lookup_rows(df: DataFrame, predicate) -> DataFrame:
    """Events matching a predicate (a Column or a SQL expression string)."""
    return df.where(predicate)


def lookup_event(df: DataFrame, user_id: int, session_id: int, item_in_session: int) -> DataFrame:
    """Every event at one (user, session, position); repeats are all returned."""
    return df.where((F.col("userId") == F.lit(user_id))
                    & (F.col("sessionId") == F.lit(session_id))
                    & (F.col("itemInSession") == F.lit(item_in_session)))


def filter_events(df: DataFrame, col: str = "page", values: Iterable[str] = (PLAY_PAGE,)) -> DataFrame:
    """Keep events whose column equals one of the values exactly."""
    return df.where(F.col(col).isin(list(values)))


def plays(df: DataFrame) -> DataFrame:
    """Song plays of a clean log."""
    return filter_events(df, "page", [PLAY_PAGE])


def cancellations(df: DataFrame) -> DataFrame:
    """Cancellation confirmations of a clean log."""
    return filter_events(df, "page", [CANCEL_PAGE])


def transcode_values(df: DataFrame, col: str = "artist", from_charset: str = "ISO-8859-1",
                     to_charset: str = "UTF-8") -> DataFrame:
    """One row per distinct non-NULL value with its one-pass transcoding."""
    values = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.select("value", transcode("value", from_charset, to_charset).alias("transcoded"))


def repair_report(raw: DataFrame, cols: Iterable[str] | None = None, passes: int = 2) -> DataFrame:
    """Each (column, value) that repair changes, with its repaired text and row count.

    The values of all text columns are unpivoted into one (column, value)
    stream and counted with a partial aggregate, so each distinct value is
    repaired once rather than once per row.
    """
    names = string_columns(raw) if cols is None else list(cols)
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names
    ])).alias("cv")).select("cv.column_name", "cv.value")
    # Only values with a non-ASCII character can change; drop the rest early.
    stacked = stacked.where(F.octet_length("value") != F.length("value"))
    counted = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    fixed = counted.withColumn("repaired", repair_text("value", passes))
    return (fixed.where(F.col("repaired") != F.col("value"))
            .select("column_name", "value", "repaired", "rows"))
