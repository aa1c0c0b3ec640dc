"""Bucketed user tables: the bucket count is a session setting and never changes results."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning, upserts
from churnlens.plans.delivery_jobs import merge_late_events
from churnlens.schema import CLEAN_LOG_SCHEMA, LOG_LINES_SCHEMA, RAW_LOG_SCHEMA
from churnlens.sources.tables import read_listen_log


@pytest.fixture
def bucket_setting(spark):
    previous = spark.conf.get(upserts.USER_BUCKETS_CONF, None)
    yield
    if previous is None:
        spark.conf.unset(upserts.USER_BUCKETS_CONF)
    else:
        spark.conf.set(upserts.USER_BUCKETS_CONF, previous)


def _rows(df):
    return sorted(df.collect(), key=lambda r: r["user_id"])


def test_profile_upserts_in_three_buckets_match_one_pass(spark, tables_root, scratch, bucket_setting):
    events = cleaning.clean_log(read_listen_log(spark, os.path.join(tables_root, "sf0.001")))
    cut = events.agg(F.percentile_approx(F.unix_seconds("ts"), 0.5)).first()[0]
    early = events.where(F.unix_seconds("ts") <= cut)
    late = events.where(F.unix_seconds("ts") > cut)
    spark.conf.set(upserts.USER_BUCKETS_CONF, "3")
    target = os.path.join(scratch, "profiles")
    upserts.upsert_profiles(spark, target, early)
    upserts.upsert_profiles(spark, target, late)
    stored = spark.read.parquet(target)
    spark.conf.set(upserts.USER_BUCKETS_CONF, "5")  # the table keeps its own count
    upserts.upsert_profiles(spark, target, late)
    stored = spark.read.parquet(target)
    buckets = {r["_bucket"] for r in stored.select("_bucket").distinct().collect()}
    assert buckets <= {0, 1, 2}
    assert stored.count() == stored.select("user_id").distinct().count()
    assert _rows(upserts.read_profiles(spark, target)) == _rows(upserts.user_profiles(events))


def test_bucket_setting_must_be_positive(spark, bucket_setting):
    spark.conf.set(upserts.USER_BUCKETS_CONF, "0")
    with pytest.raises(ValueError):
        upserts.user_buckets(spark)
    spark.conf.unset(upserts.USER_BUCKETS_CONF)
    assert upserts.user_buckets(spark) == upserts.USER_BUCKETS


def test_second_merge_changes_nothing_and_reads_only_touched_days(spark, scratch):
    # Made-up events of three days; the delivery corrects one of them and adds another.
    def events(rows, source):
        values = {"userId": "u", "sessionId": "1", "itemInSession": "i", "page": "p", "ts": "cast(d as timestamp)"}
        fields = [f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in CLEAN_LOG_SCHEMA.fields]
        df = spark.createDataFrame(rows, "u long, i long, d string, p string")
        return upserts.tag_source(df.selectExpr(*fields, "u as raw_ts"), source)
    target = f"{scratch}/events"
    base = events([(1, 0, "2019-01-01", "Home"), (1, 1, "2019-01-02", "Home"), (2, 0, "2019-01-03", "Home")], "listen_log")
    upserts.replace_partitions(spark, upserts.merge_events(base).withColumn("event_day", F.to_date("ts")), target, ["event_day"])
    untouched = set(os.listdir(f"{target}/event_day=2019-01-01"))
    delivered = events([(1, 1, "2019-01-02", "Help"), (3, 0, "2019-01-02", "Home")], "log_lines")
    for _ in range(2):
        upserts.upsert_events(spark, target, delivered)
        got = sorted((r.userId, r.itemInSession, r.page) for r in spark.read.parquet(target).collect())
        assert got == [(1, 0, "Home"), (1, 1, "Help"), (2, 0, "Home"), (3, 0, "Home")]
    assert set(os.listdir(f"{target}/event_day=2019-01-01")) == untouched


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_events_are_shuffled_once_for_merge_and_write(spark):
    fields = [f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in CLEAN_LOG_SCHEMA.fields
              if f.name not in ("userId", "sessionId", "itemInSession", "page")]
    rows = spark.range(40).selectExpr("id % 4 as userId", "1L as sessionId", "id % 5 as itemInSession", "cast(id as string) as page",
                                      "id % 10 as raw_ts", *fields)
    merged = upserts.merge_events(upserts.in_time_order(upserts.tag_source(rows, "listen_log")))
    assert _plan(merged).count("Exchange ") == 1
    latest = {}
    for i in range(40):
        key = (i % 4, i % 5, i % 10)
        latest[key] = max(latest.get(key, ""), str(i))
    got = merged.collect()
    assert len(got) == len(latest) and {(r.userId, r.itemInSession, r.raw_ts): r.page for r in got} == latest


def test_more_events_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(upserts, "EVENTS_PER_TASK", 10)
    events = spark.range(95).selectExpr("id as raw_ts", "1L as sessionId", "id as itemInSession")
    assert upserts.in_time_order(events).rdd.getNumPartitions() == 10
    assert upserts.in_time_order(events.limit(0)).count() == 0


def test_profiles_sort_only_the_latest_rows_of_users(spark):
    # Made-up events: user 2 has an event without a time, which counts as the latest.
    events = spark.createDataFrame(
        [(1, 5, 0, 10, "free"), (1, 5, 1, 10, "paid"), (1, 4, 9, 10, "free"), (1, 9, 9, 3, "free"), (2, 1, 0, None, "paid"), (2, 1, 1, 7, "free")],
        "userId long, sessionId long, itemInSession long, s long, level string") \
        .selectExpr("*", "timestamp_seconds(s) as ts", "timestamp_seconds(s) as registration", "'F' as gender", "level as location", "level as userAgent")
    state = upserts.profile_state(events)
    assert sorted((r.user_id, r.level, r.last_ts.timestamp()) for r in upserts.profiles_from_state(state).collect()) == [(1, "paid", 10), (2, "paid", 7)]
    lines = _plan(state).splitlines()
    sorting = [i for i, x in enumerate(lines) if "SortAggregate" in x]
    assert sorting and max(sorting) < next(i for i, x in enumerate(lines) if "LeftSemi" in x)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_loading_a_log_moves_only_events_with_several_versions(spark, scratch, monkeypatch, broadcast_rows):
    # Made-up events of three days. Event 5 comes twice with different pages, event 7 (without a position) as equal copies.
    values = {"userId": "cast(id % 4 as string)", "sessionId": "1", "itemInSession": "if(id = 7, null, id)",
              "page": "if(copy = 1 and id = 5, 'Help', 'About')", "ts": "1546300800000 + id % 3 * 86400000"}
    fields = [f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in RAW_LOG_SCHEMA.fields]
    rows = spark.range(60).selectExpr("id", "explode(if(id in (5, 7), array(0, 1), array(0))) as copy")
    rows.selectExpr(*fields).write.parquet(f"{scratch}/listen_log.parquet")
    spark.createDataFrame([], LOG_LINES_SCHEMA).write.parquet(f"{scratch}/log_lines.parquet")
    moved, deal = [], upserts.in_time_order
    monkeypatch.setattr(upserts, "in_time_order", lambda events: moved.append(events.count()) or deal(events))
    monkeypatch.setattr(upserts, "DEFAULT_BROADCAST_ROWS", broadcast_rows)
    got = merge_late_events(spark, scratch).collect()
    assert sorted((-1 if r.itemInSession is None else r.itemInSession, r.page) for r in got) == \
        sorted((-1 if i == 7 else i, "Help" if i == 5 else "About") for i in range(60))
    assert moved[0] == (4 if broadcast_rows else 62)
