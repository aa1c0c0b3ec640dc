"""Paths, states, hazard and effects against plain Python over small random logs."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from small_log import BEGIN, SCHEMA, latest, small_log

from churnlens.operators import journeys

CANCEL, WEEK = "Cancellation Confirmation", timedelta(days=7)


def by_user(rows):
    users = defaultdict(list)
    for x in rows:
        users[x.userId].append(x)
    return users


def cancelled_at(rows):
    return min((x.ts for x in rows if x.page == CANCEL), default=None)


def near(got, want):
    return (got is None) == (want is None) and (got is None or math.isclose(got, want, rel_tol=1e-9))


@pytest.mark.parametrize("seed", [1, 2])
def test_paths(spark, seed):
    rows = small_log(seed)
    found, users = defaultdict(Counter), Counter()
    for own in by_user(rows).values():
        end = cancelled_at(own) or max(x.ts for x in own)
        churned = cancelled_at(own) is not None
        users[churned] += 1
        last = {(x.ts, x.sessionId, -1 if x.itemInSession is None else x.itemInSession, x.page) for x in own
                if end - WEEK < x.ts <= end and x.page not in ("NextSong", "Cancel", CANCEL)}
        pages = [x[3] for x in sorted(last)]
        for path in {p for n in (2, 3) for p in combinations(pages, n)}:
            found[" > ".join(path)][churned] += 1
    want = {p: (n[True], n[False]) for p, n in found.items() if n[True] and n[True] / users[True] >= 0.05}
    got = journeys.cancellation_paths(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.path: (r.churned_users, r.stayed_users) for r in got} == want and len(want) > 5
    for r in got:
        a, b = r.churned_users / users[True], r.stayed_users / users[False]
        assert near(r.churned_share, a) and near(r.stayed_share, b) and near(r.lift, a / b if b else None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_states(spark, seed):
    rows = small_log(seed)
    end, moves = max(x.ts for x in rows), Counter()
    for own in by_user(rows).values():
        begin, gone = min(x.ts for x in own), cancelled_at(own)
        states, week = [], 0
        while (begin + week * WEEK <= gone) if gone else (begin + (week + 1) * WEEK <= end):
            here = [x for x in own if begin + week * WEEK <= x.ts < begin + (week + 1) * WEEK]
            states.append(latest(here).level or "unknown" if here else "silent")
            week += 1
        if gone:
            states[-1] = "churned"
        moves.update(zip(states, states[1:]))
    got = {r.state: r for r in journeys.expected_weeks_to_churn(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {a for a, _ in moves}
    for state, r in got.items():
        total = sum(n for (a, _), n in moves.items() if a == state)
        assert r.user_weeks == total and near(r.churn_rate, moves[state, "churned"] / total)
        rest = [moves[state, b] / total * (got[b].expected_weeks if b in got else 0) for a, b in moves if a == state]
        assert near(r.expected_weeks, 1 + sum(rest))  # one week, and then what follows


def test_weeks_until_a_goal_that_may_be_missed():
    weeks = journeys.weeks_until({("a", "churned"): 1, ("a", "a"): 3, ("b", "a"): 1, ("b", "trap"): 1, ("trap", "trap"): 5, ("c", "b"): 2})
    assert weeks == {"a": pytest.approx(4), "b": None, "c": None, "trap": None}
    assert journeys.weeks_until({}) == {} and journeys.weeks_until({("a", "gone"): 1}) == {"a": None}


def person_weeks(rows):
    end, out = max(x.ts for x in rows), []
    for user, own in by_user(rows).items():
        since = min((x.registration for x in own if x.registration), default=None)
        if since is None:
            continue
        week = lambda t: max(0, (t - since) // WEEK)
        gone = cancelled_at(own)
        for w in range(week(min(x.ts for x in own)) + 1, week(gone or end) + 1):
            last, before = [x for x in own if week(x.ts) == w - 1], [x for x in own if week(x.ts) < w]
            count = lambda page: sum(x.page == page for x in last)
            out.append((user, w, count("NextSong"), count("Thumbs Down"), count("Roll Advert"), len({x.sessionId for x in last}),
                        int(latest(before).level == "paid"), int(gone is not None and week(gone) == w)))
    return sorted(out)


def test_hazard(spark):
    rows = small_log(4, users=60, events=3000)
    log = spark.createDataFrame(rows, SCHEMA)
    want = person_weeks(rows)
    assert sorted(tuple(r) for r in journeys.person_weeks(log).collect()) == want
    x, y = np.array(want, float)[:, 1:-1], np.array(want, float)[:, -1]
    x = np.c_[x / x.std(axis=0, ddof=1), np.ones(len(x))]
    beta, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, 0.001), 0]
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + np.diag(penalty), x.T @ (p - y) / len(x) + penalty * beta)
        beta -= step
    got = journeys.churn_hazard(log).collect()
    assert [r.odds_ratio for r in got] == pytest.approx(np.exp(beta[:-1]).tolist(), rel=1e-4)
    stayed = log.where(f"page <> '{CANCEL}'")
    assert {r.odds_ratio for r in journeys.churn_hazard(stayed).collect()} == {1.0}


@pytest.mark.parametrize("seed", [5, 6])
def test_page_effects(spark, seed):
    rows = small_log(seed, users=40, events=1500)
    monday, end, month = (BEGIN - timedelta(hours=5)), max(x.ts for x in rows), timedelta(days=28)
    weeks = defaultdict(list)
    for x in rows:
        weeks[x.userId, (x.ts - monday) // WEEK].append(x)
    gone, groups = {u: cancelled_at(own) for u, own in by_user(rows).items()}, defaultdict(list)
    for (user, week), own in weeks.items():
        stop = monday + (week + 1) * WEEK
        if stop + month <= end and not (gone[user] and gone[user] < stop):
            groups[week, latest(own).level, len(own).bit_length()].append(({x.page for x in own}, bool(gone[user] and gone[user] < stop + month)))
    want = {}
    for page in {p for own in groups.values() for pages, _ in own for p in pages}:
        exposed = [(left, [y for q, y in own if page not in q]) for own in groups.values() for pages, left in own if page in pages]
        matched = [(left, np.mean(others)) for left, others in exposed if others]
        want[page] = (len(exposed), len(matched), *(np.mean(matched, axis=0).tolist() if matched else (None, None)))
    got = {r.page: tuple(r)[1:] for r in journeys.page_effects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == want.keys() and len(want) >= 5
    for page, values in want.items():
        assert got[page][:2] == values[:2] and near(got[page][2], values[2]) and near(got[page][3], values[3])


def test_empty_log(spark):
    log = spark.createDataFrame([], SCHEMA)
    for job in (journeys.cancellation_paths, journeys.expected_weeks_to_churn, journeys.page_effects):
        assert job(log).count() == 0
    assert {r.odds_ratio for r in journeys.churn_hazard(log).collect()} == {1.0}
