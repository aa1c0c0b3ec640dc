"""Operators on tables small enough to state every result by hand, with nulls and repeated rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import cleaning, clients, evaluation, features, profiling, segments

FIREFOX = "Mozilla/5.0 (Windows NT 6.1; WOW64; rv:31.0) Gecko/20100101 Firefox/31.0"


def at(day, hour=0, minute=0):
    return datetime(2018, 10, day, hour, minute)


@pytest.fixture(scope="module")
def log(spark):
    """Made-up events: user 1 plays in two weeks, user 2 never plays, and one row stands twice."""
    rows = [(1, 1, 0, at(1, 8), "NextSong", "A", FIREFOX), (1, 1, 1, at(1, 9), "NextSong", "B", FIREFOX),
            (1, 2, 0, at(2, 8), "Home", None, FIREFOX), (1, 3, 0, at(9, 8), "NextSong", "A", None),
            (1, 3, 1, at(9, 8, 30), "Help", None, None), (1, 4, 0, at(16, 8), "Home", None, None),
            (2, 1, 0, at(1, 8), "Home", None, "nothing known"), (2, 1, 0, at(1, 8), "Home", None, "nothing known"),
            (2, 1, None, at(1, 10), None, None, "")]
    return spark.createDataFrame(rows, "userId long, sessionId long, itemInSession long, ts timestamp, page string, "
                                       "artist string, userAgent string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_weekly_and_session_means(log):
    assert rows(features.avg_songs_week(log)) == [(1, 1.5)]  # three plays in two weeks; the third week has none
    assert rows(features.avg_sessions_week(log)) == [(1, 4 / 3), (2, 1.0)]
    assert rows(features.avg_session_duration(log)) == [(1, (3600 + 0 + 1800 + 0) / 4), (2, 7200.0)]


def test_lookups_and_filters(log):
    assert cleaning.lookup_rows(log, "userId = 1 and page = 'Help'").count() == 1
    assert cleaning.lookup_rows(log, F.col("artist") == "A").count() == 2
    assert cleaning.lookup_event(log, 2, 1, 0).count() == 2  # repeats are all shown
    assert cleaning.filter_events(log).count() == 3
    assert rows(cleaning.filter_events(log, "page", ["Help", "nextsong"]).select("sessionId")) == [(3,)]


def test_columns_by_type(log):
    assert cleaning.select_by_type(log).columns == ["page", "artist", "userAgent"]
    assert cleaning.select_by_type(log, exclude=["artist"]).columns == ["page", "userAgent"]
    assert cleaning.select_by_type(log, T.LongType).columns == ["userId", "sessionId", "itemInSession"]


def test_agents(log):
    agents = {r.user_agent: r for r in clients.agent_dimension(log).collect()}
    assert set(agents) == {FIREFOX, None, "nothing known", ""}
    assert (agents[FIREFOX].browser, agents[FIREFOX].is_computer, agents[FIREFOX].is_phone) == ("Firefox", 1, 0)
    every = clients.enrich_with_agent(log)
    assert every.count() == log.count() and every.columns[:7] == log.columns
    assert all(r.browser == agents[r.userAgent].browser and r.os == agents[r.userAgent].os for r in every.collect())


def test_profiles_of_a_table(spark, log):
    assert rows(profiling.table_shape(log)) == [(9, 7)]
    assert rows(profiling.table_shape(log.limit(0), "raw")) == [("raw", 0, 7)]
    report = profiling.schema_report(spark, log, non_null=["userId"]).orderBy("position").collect()
    assert [tuple(r) for r in report[:4]] == [(1, "userId", "bigint", False), (2, "sessionId", "bigint", True),
                                              (3, "itemInSession", "bigint", True), (4, "ts", "timestamp", True)]
    first = profiling.preview_rows(log, 3).orderBy("row_number").collect()
    assert [(r.row_number, r.userId, r.itemInSession) for r in first] == [(1, 1, 0), (2, 2, 0), (3, 2, 0)]
    assert rows(profiling.distinct_count(log, "artist")) == [(3,)]  # null counts as a value
    assert rows(profiling.column_period(log, ["ts"])) == [("ts", at(1, 8), at(16, 8), 15)]
    assert rows(profiling.column_period(log.limit(0), ["ts"])) == [("ts", None, None, None)]


def test_values_of_columns(log):
    assert [tuple(r) for r in profiling.distinct_values(log, "artist").orderBy("position").collect()] == [(1, None), (2, "A"), (3, "B")]
    got = profiling.categorical_profile(log, ["artist", "page"], k=2, max_chars=4).orderBy("column_name", "rank").collect()
    assert [tuple(r) for r in got] == [("artist", 1, None, "None", 6), ("artist", 2, "A", "A", 2),
                                       ("page", 1, "Home", "Home...", 4), ("page", 2, "NextSong", "Next...", 3)]


def test_class_balance(spark):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, None)], "user_id long, churned int")
    assert rows(segments.class_balance(labels)) == [(0, 2), (1, 1), (None, 1)]


def test_risk_band_holds_its_bounds_and_only_latest_scores(spark):
    scores = [(1, 0.5, 1), (2, 0.49999, 1), (3, 0.8, 1), (4, 0.80001, 1), (5, None, 1), (6, 0.6, 1), (6, 0.9, 2), (7, 0.9, 1), (7, 0.6, 2)]
    table = spark.createDataFrame([(9, u, at(day), s, None) for u, s, day in scores] + [(8, 2, at(1), 0.6, None)],
                                  "run_id long, user_id long, scored_at timestamp, score double, outcome int")
    assert rows(evaluation.select_risk_band(table, 9, 0.5, 0.8).select("user_id", "score")) == [(1, 0.5), (3, 0.8), (7, 0.6)]
