"""A small made-up log that pins cleaning, week keys, labels and the feature matrix."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning, features, labels
from churnlens.schema import RAW_LOG_SCHEMA

UA = {
    0: "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 Chrome/70.0 Safari/537.36",
    1: "Mozilla/5.0 (X11; Ubuntu; Linux x86_64; rv:63.0) Gecko/20100101 Firefox/63.0",
    3: "Mozilla/5.0 (iPhone; CPU iPhone OS 12_0 like Mac OS X) Version/12.0 Mobile/15E148 Safari/604.1",
}


def ms(text: str) -> int:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return int(datetime.strptime(text, fmt).replace(tzinfo=timezone.utc).timestamp() * 1000)


# event_id, user, session, ts, page, length, level, location, agent (all made up)
EVENTS = [
    (1, "1", 10, "2018-12-24 10:00:00.900", "NextSong", 200.0, "free", "Redvale, CA", 0),
    (2, "1", 10, "2018-12-24 10:05:00.100", "NextSong", 100.0, "free", "Redvale, CA", 0),
    (3, "1", 11, "2018-12-31 23:59:00", "NextSong", 300.0, "paid", "Dry Creek, TX", 1),
    (4, "1", 11, "2019-01-01 00:01:00", "Home", None, "paid", "Dry Creek, TX", 1),
    (5, "2", 10, "2018-12-24 09:00:00", "NextSong", 50.0, "paid", "Nowhere", 3),
    (6, "2", 10, "2018-12-24 09:01:00", "Cancellation Confirmation", None, "paid", "Nowhere", 3),
    (7, "2", 10, "2018-12-24 09:01:00", "Home", None, "paid", "Nowhere", 3),
    (8, "2", 12, "2018-12-26 09:00:00", "Cancellation Confirmation", None, "paid", "Nowhere", 3),
    (9, "2", 12, "2018-12-26 09:00:30", "Home", None, "free", "Nowhere", 3),
    (10, "3", 13, "2018-12-25 12:00:00", "Home", None, "free", "Redvale, CA", None),
    (11, "", 14, "2018-12-25 12:00:00", "Home", None, "free", None, None),
    (12, "4", None, "2018-12-25 12:00:00", "Home", None, "free", None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for eid, user, session, ts, page, length, level, loc, ua in EVENTS:
        rows.append({"artist": None, "auth": "Logged In", "firstName": "A", "gender": "F",
                     "itemInSession": eid, "lastName": "B", "length": length, "level": level,
                     "location": loc, "method": "PUT", "page": page,
                     "registration": ms("2018-07-01 00:00:00"), "sessionId": session, "song": None,
                     "status": 200, "ts": ms(ts), "userAgent": UA.get(ua), "userId": user})
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


def test_cleaning_audit(raw):
    r = cleaning.cleaning_audit(raw).first()
    assert (r.rows_before, r.rows_after, r.rows_removed) == (12, 10, 2)
    assert (r.missing_user, r.missing_session) == (1, 1)


def test_week_keys_pair_calendar_year_with_iso_week(raw):
    from churnlens.functions.timefns import year_week
    clean = cleaning.clean_log(raw)
    got = (clean.where(F.col("itemInSession") <= 4).orderBy("itemInSession")
           .select(year_week(F.col("ts"))).collect())
    assert [r[0] for r in got] == ["2018-52", "2018-52", "2018-1", "2019-1"]


def test_running_churn_count_counts_peers_and_later_cancellations(raw):
    clean = cleaning.clean_log(raw)
    got = (labels.churn_running_count(clean).where(F.col("userId") == 2)
           .orderBy("itemInSession").select("churn_count").collect())
    assert [r[0] for r in got] == [2, 2, 2, 1, 0]


def test_session_length_uses_whole_seconds(raw):
    spans = features.session_spans(cleaning.clean_log(raw))
    first = spans.where((F.col("user_id") == 1) & (F.col("session_id") == 10)).first()
    assert first.duration_s == 300


def test_feature_matrix_rows(raw):
    m = {r.user_id: r for r in features.user_feature_matrix(cleaning.clean_log(raw)).collect()}
    assert set(m) == {1, 2}
    u1, u2 = m[1], m[2]
    assert (u1.churned, u1.avg_songs_week, u1.avg_sessions_week, u1.avg_session_duration,
            u1.avg_length) == (0, 1.5, 1.0, 210.0, 200.0)
    assert (u1.level, u1.metropolitan_area, u1.state, u1.browser) == ("paid", "Dry Creek", " TX", "Chrome")
    assert (u2.churned, u2.avg_songs_week, u2.avg_sessions_week, u2.avg_session_duration,
            u2.avg_length) == (1, 1.0, 2.0, 45.0, 50.0)
    assert (u2.level, u2.metropolitan_area, u2.state, u2.browser) == ("free", "Nowhere", None, "Mobile Safari")
    assert (u2.is_phone, u2.is_tablet, u2.is_computer) == (1, 0, 0)
    assert u1.cohort == "2018-07"


def test_keep_inactive_retains_users_without_plays(raw):
    m = features.user_feature_matrix(cleaning.clean_log(raw), keep_inactive=True)
    assert sorted(r.user_id for r in m.collect()) == [1, 2, 3]


def test_labels_include_users_without_plays(raw):
    got = {r.user_id: r.churned for r in labels.user_label(cleaning.clean_log(raw)).collect()}
    assert got == {1: 0, 2: 1, 3: 0}
