"""Monthly drift of features against plain Python over a small made-up log."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from small_log import SCHEMA, small_log

from churnlens.operators import drift


def full_log(spark, rows):
    """The small log with the profile columns it lacks."""
    agent = F.when(F.month("ts") % 2 == 0, "Mozilla/5.0 (Windows NT 6.1) Firefox/31.0").otherwise("Mozilla/5.0 (X11; Ubuntu) Firefox/31.0")
    return spark.createDataFrame(rows, SCHEMA).withColumns({
        "gender": F.when(F.col("userId") % 3 == 0, "F").when(F.col("userId") % 3 == 1, "M"),
        "location": F.lit("Springfield, IL"), "userAgent": agent})


def test_drift_of_averages_and_categories(spark):
    rows = small_log(11, users=60, events=1500, days=95)
    got = {(r.month, r.feature): r for r in drift.feature_drift(full_log(spark, rows)).collect()}
    songs, genders = defaultdict(lambda: defaultdict(Counter)), defaultdict(dict)
    lengths = defaultdict(lambda: defaultdict(list))
    for x in rows:
        month, week = x.ts.strftime("%Y-%m"), x.ts.isocalendar()[1]
        if x.length is not None:
            lengths[month][x.userId].append(x.length)
        if x.page == "NextSong":
            songs[month][x.userId][week] += 1
            genders[month][x.userId] = {0: "F", 1: "M"}.get(x.userId % 3)
    months = sorted(songs)
    assert {m for m, _ in got} == set(months[1:]) and len(got) == 13 * (len(months) - 1)

    def gap(a, b):
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        return max(abs(share(a, x) - share(b, x)) for x in a + b)

    for before, month in zip(months, months[1:]):
        weekly = [[round(c.total() / len(c), 6) for c in songs[m].values()] for m in (month, before)]
        assert got[month, "avg_songs_week"].drift == pytest.approx(gap(*weekly))
        mean = [[round(sum(v) / len(v), 6) for u, v in lengths[m].items() if u in songs[m]] for m in (month, before)]
        assert got[month, "avg_length"].drift == pytest.approx(gap(*mean))
        a, b = (Counter(genders[m].values()) for m in (month, before))
        moved = sum(abs(a[g] / a.total() - b[g] / b.total()) for g in ("F", "M", None)) / 2
        assert got[month, "gender"].drift == pytest.approx(moved)
        assert got[month, "os"].drift == 1.0 and got[month, "browser"].drift == 0.0
        assert (got[month, "os"].users, got[month, "os"].users_before) == (len(songs[month]), len(songs[before]))


def test_months_without_a_month_before_and_unknown_values(spark):
    rows = [x._replace(length=None) for x in small_log(12) if x.ts.month != 11]
    assert drift.feature_drift(full_log(spark, [x for x in rows if x.ts.month == 10])).count() == 0
    got = drift.feature_drift(full_log(spark, rows)).collect()
    assert "2018-12" not in {r.month for r in got}  # nothing happened in November
    pair = [x._replace(length=None) for x in small_log(12) if x.ts.month in (10, 11)]
    got = {r.feature: r.drift for r in drift.feature_drift(full_log(spark, pair)).collect()}
    assert got["avg_length"] is None and got["avg_songs_week"] is not None
    assert drift.feature_drift(full_log(spark, [])).count() == 0
