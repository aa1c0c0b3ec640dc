"""Time keys: whole-second timestamps, week keys and sign-up months (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp of whole seconds, milliseconds floored.

    ``floor(ms / 1000)`` is exact for any epoch below 2**53 ms, because an
    integer division by 1000 rounds correctly and never falls below the true
    whole-second value. NULL stays NULL.
    """
    return F.timestamp_seconds(F.floor(_col(c) / F.lit(1000)))


def year_week(ts, iso: bool = False) -> Column:
    """Week key ``<year>-<week>``, unpadded.

    By default the calendar year is paired with the ISO week number, so
    2018-12-31 (ISO week 1 of 2019) gives ``2018-1``. ``iso=True`` pairs the
    ISO week with its own ISO year instead.
    """
    t = _col(ts)
    year = F.extract(F.lit("YEAROFWEEK"), t) if iso else F.year(t)
    return F.concat_ws("-", year.cast("string"), F.weekofyear(t).cast("string"))


def cohort_month(ts) -> Column:
    """Sign-up month ``yyyy-MM`` of a timestamp, zero-padded; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")
