"""Split ``Metro area, ST`` locations at their commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metropolitan_area(c, trim: bool = False) -> Column:
    """Text before the first comma, or the whole value when there is none."""
    part = F.get(F.split(_col(c), ","), 0)
    return F.trim(part) if trim else part


def state(c, trim: bool = False) -> Column:
    """Text between the first and second commas (or to the end).

    White space is kept by default, so ``Redvale, CA`` gives ``' CA'``. A
    location without a comma gives NULL.
    """
    part = F.get(F.split(_col(c), ","), 1)
    return F.trim(part) if trim else part
