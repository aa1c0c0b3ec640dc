"""Active users, lost events, shared accounts and central artists against plain Python."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from small_log import BEGIN, SCHEMA, small_log

from churnlens.operators import usage


def test_active_users_of_any_range(spark, scratch):
    rows = [x for x in small_log(1, users=300, events=900) if not 20 <= x.ts.timetuple().tm_yday % 60 <= 31]  # with days without events
    usage.daily_user_sketches(spark.createDataFrame(rows, SCHEMA)).write.parquet(f"{scratch}/daily")
    got = {r.day: tuple(r)[1:] for r in usage.rolling_active_users(spark.read.parquet(f"{scratch}/daily")).collect()}
    first, last = min(x.ts.date() for x in rows), max(x.ts.date() for x in rows)
    assert sorted(got) == [first + timedelta(days=i) for i in range((last - first).days + 1)]
    for day, values in got.items():
        exact = [len({x.userId for x in rows if timedelta(0) <= day - x.ts.date() < timedelta(days=n)}) for n in (1, 7, 28)]
        assert values == pytest.approx(exact, rel=0.05)
    assert any(v[0] == 0 for v in got.values())


def test_lost_events(spark):
    rows = small_log(2, users=30, events=300)
    sessions, want = defaultdict(list), defaultdict(lambda: np.zeros(4, int))
    for x in rows:
        if x.itemInSession is not None:
            sessions[x.userId, x.sessionId].append(x)
    for own in sessions.values():
        places = {x.itemInSession for x in own}
        lost = max(places) - min(places) + 1 - len(places)
        want[min(x.ts for x in own).date()] += np.array([1, lost > 0, len(places), lost])
    got = {r.day: r for r in usage.lost_events(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {day: tuple(r)[1:5] for day, r in got.items()} == {day: tuple(x.tolist()) for day, x in want.items()}
    assert all(r.loss_rate == pytest.approx(r.lost_events / (r.events + r.lost_events)) for r in got.values())


def test_shared_accounts(spark):
    rows = small_log(3, users=15, events=2500, days=6)
    plays = defaultdict(lambda: defaultdict(list))
    for x in rows:
        if x.page == "NextSong" and x.length:
            plays[x.userId][x.sessionId].append((x.ts.timestamp(), x.ts.timestamp() + x.length))
    want = {}
    for user, sessions in plays.items():
        edges = sorted({t for own in sessions.values() for span in own for t in span})
        active = [(b - a, sum(any(s <= a and b <= e for s, e in own) for own in sessions.values())) for a, b in zip(edges, edges[1:])]
        if max(n for _, n in active) > 1:
            want[user] = (max(n for _, n in active), sum(t for t, n in active if n > 1), sum(t for t, n in active if n))
    got = {r.user_id: tuple(r)[1:] for r in usage.shared_accounts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == want.keys() and len(want) > 3
    assert all(got[u] == pytest.approx(want[u]) for u in want)
    touching = [(1, 1, 1, rows[0].ts, "NextSong", None, None, 60.0, "A"), (1, 2, 1, rows[0].ts + timedelta(seconds=60), "NextSong", None, None, 5.0, "A")]
    assert usage.shared_accounts(spark.createDataFrame(touching, SCHEMA)).count() == 0


def test_repeated_and_odd_plays_of_shared_accounts(spark):
    def play(user, session, second, length, page="NextSong"):
        return (user, session, None, BEGIN + timedelta(seconds=second), page, None, None, length, None)

    rows = [play(1, 1, 0, 5.0), play(1, 1, 0, 10.0), play(1, 1, 0, 10.0), play(1, 1, 10, 2.5), play(1, 2, 5, 5.0), play(1, 3, 10, 1.0),
            play(1, 4, 6, None), play(1, 4, 6, -3.0), play(1, 4, 6, 9.0, "Home"),
            play(2, 1, 68390, 20.0), play(2, 2, 68395, 20.0), play(3, 1, 0, 9.0), play(3, 1, 4, 9.0)]  # user 2 plays over midnight
    got = {tuple(x) for x in usage.shared_accounts(spark.createDataFrame(rows + rows, SCHEMA)).collect()}
    assert got == {(1, 2, 6.0, 12.5), (2, 2, 15.0, 25.0)}


def test_shared_accounts_move_plays_once(spark):
    plan = usage.shared_accounts(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2  # plays by user and day, then each user's sums


def test_influence_is_the_walks_long_run(spark):
    rows = [x for x in small_log(4, users=25, events=90)] + [small_log(5)[0]._replace(userId=99, artist="Alone", page="NextSong")]
    heard = {(x.userId, x.artist) for x in rows if x.page == "NextSong"}
    users, artists = sorted({u for u, _ in heard}), sorted({a for _, a in heard})
    has = np.array([[(u, a) in heard for a in artists] for u in users], float)
    walk = (has / has.sum(axis=0)).T @ (has / has.sum(axis=1, keepdims=True))
    exact = np.linalg.solve(np.eye(len(artists)) - 0.85 * walk.T, np.full(len(artists), 0.15))
    got = {r.artist: (r.influence, r.listeners) for r in usage.artist_influence(usage.heard_artists(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert [got[a][0] for a in artists] == pytest.approx(exact.tolist(), rel=1e-3)
    assert [got[a][1] for a in artists] == has.sum(axis=0).tolist()


def test_empty_log(spark):
    log = spark.createDataFrame([], SCHEMA)
    assert usage.rolling_active_users(usage.daily_user_sketches(log)).count() == 0
    assert usage.lost_events(log).count() == usage.shared_accounts(log).count() == 0
    assert usage.artist_influence(usage.heard_artists(log)).count() == 0
