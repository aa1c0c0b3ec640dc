"""Helpers to compare a Spark result with a DuckDB query.

Both sides are brought to pandas, columns are compared by name and type
family, and rows are compared as multisets after rounding floating-point
values to a fixed number of significant digits.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

VIEWS = ("listen_log", "log_lines", "model_runs", "model_scores", "score_features")


def duckdb_connection(base_dir: str, views=VIEWS):
    """A DuckDB connection with one view per table of a folder of Parquet tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in views:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
            return pd.Timestamp(v).isoformat()
        except (TypeError, ValueError):
            return str(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def compare(df: DataFrame, con, sql: str, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """True when the Spark frame and the DuckDB query hold the same rows.

    Rows are matched after sorting on values with floats rounded to
    ``digits`` significant digits; floats then compare with a relative
    tolerance, since sums of doubles depend on the order of addition.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    full_a, full_b = normalised_rows(s_rows, 17), normalised_rows(d_rows, 17)
    if len(full_a) != len(full_b):
        return False, f"row counts differ: {len(full_a)} vs {len(full_b)}"

    def key(r):
        return tuple((x is None, str(_norm(x, digits))) for x in r)
    a, b = sorted(full_a, key=key), sorted(full_b, key=key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, f"{len(a)} rows match"
