"""Parse delivered JSON-lines text into raw log rows, with a quarantine.

Deliveries are messy: fields may be missing or ``null``, numbers may arrive as
JSON strings, the user id may arrive as a number, unknown fields appear, and
some lines are truncated or empty. Every field is therefore read as text by
``from_json`` (a JSON number read into a string field keeps its literal text)
and then cast with ``try_cast``, so a value that does not fit gives NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.schema import RAW_LOG_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"
JSON_BLANKS = " \t\n\r"

#: The 18 log fields as text, plus the parser's corrupt-record column.
TEXT_LINE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in RAW_LOG_SCHEMA.fields]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def parsed_struct(line: Column) -> Column:
    """``from_json`` of one line into the text schema."""
    return F.from_json(line, TEXT_LINE_SCHEMA, _PARSE_OPTIONS)


def is_json_object(line: Column, parsed: Column) -> Column:
    """True when the line is one well-formed JSON object, with nothing but JSON white space around it.

    The parser stops after the first object, so the line is also counted as
    the content of an array: a second value would make two or break it.
    """
    trimmed = F.btrim(line, F.lit(JSON_BLANKS))
    return (F.coalesce(trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))
            & parsed.isNotNull() & parsed[CORRUPT_COLUMN].isNull()
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, F.lit(False)))


def typed_fields(parsed: Column) -> list[Column]:
    """The raw log fields, cast from text to their declared raw types."""
    cols = []
    for f in RAW_LOG_SCHEMA.fields:
        text = parsed[f.name]
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            # Integral fields may arrive as "123" or 123.0; keep the value when whole.
            as_long = F.coalesce(text.try_cast("bigint"),
                                 F.when(text.try_cast("double") == F.floor(text.try_cast("double")),
                                        text.try_cast("double").try_cast("bigint")))
            cols.append(as_long.alias(f.name))
        else:
            cols.append(text.try_cast(f.dataType).alias(f.name))
    return cols


def parse_log_lines(lines: DataFrame, line_col: str = "line",
                    keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse each line; adds ``_ok`` (parsed as an object) and the raw fields.

    The result keeps ``keep`` columns and the original line, so callers can
    route rows with ``_ok = false`` to a quarantine table.
    """
    parsed = parsed_struct(F.col(line_col))
    staged = lines.select(*[F.col(c) for c in keep], F.col(line_col),
                          parsed.alias("_parsed"))
    ok = is_json_object(F.col(line_col), F.col("_parsed"))
    return staged.select(*keep, line_col, ok.alias("_ok"), *typed_fields(F.col("_parsed")))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_log_lines`` that parsed, without the helper columns."""
    return parsed.where("_ok").drop("_ok", "line")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_log_lines`` that did not parse: where they came from and their text."""
    return (parsed.where(~F.col("_ok"))
            .select("file_name", "line_no", "line",
                    F.when(F.col("line").isNull() | (F.btrim("line", F.lit(JSON_BLANKS)) == ""), "empty")
                    .otherwise("malformed").alias("reason")))
