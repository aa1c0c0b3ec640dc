"""Recommended artists against plain Python over random made-up listeners."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from churnlens.operators import recommend
from churnlens.operators.recommend import recommend_artists

COLUMNS = "user_id long, artist string"


def expected(heard, offers, nearest):
    fans = {a: {u for u, b in heard if b == a} for _, a in heard}
    near = {}
    for a in fans:
        close = [(-Fraction(len(fans[a] & fans[b]), len(fans[a] | fans[b])), b) for b in fans if b != a and fans[a] & fans[b]]
        near[a] = [b for _, b in sorted(close)[:nearest]]
    rows = set()
    for user in {u for u, _ in heard}:
        own = {a for u, a in heard if u == user}
        votes = Counter(b for a in own for b in near[a] if b not in own)
        best = sorted(votes.items(), key=lambda x: (-x[1], x[0]))[:offers]
        rows |= {(user, i, artist, n) for i, (artist, n) in enumerate(best, 1)}
    return rows


def test_recommendations(spark):
    r = random.Random(5)
    names = [f"{x}{y}" for x in "aZé\U0001F3B5" for y in range(12)]
    heard = {(u, names[min(r.randrange(48), r.randrange(48))]) for u in range(40) for _ in range(r.choice([1, 4, 15]))}
    heard |= {(77, a) for a in names[:30]} | {(99, "heard by nobody else")}
    got = [tuple(x) for x in recommend_artists(spark.createDataFrame(sorted(heard), COLUMNS), offers=5, nearest=4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(heard, 5, 4)
    assert 99 not in {x[0] for x in got}


def test_nobody_listened(spark):
    assert recommend_artists(spark.createDataFrame([], COLUMNS)).count() == 0


def test_rows_without_a_user_exclude_nothing(spark):
    heard = [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "C"), (None, "A"), (None, "B"), (3, None)]
    got = {tuple(x) for x in recommend_artists(spark.createDataFrame(heard, COLUMNS)).collect()}
    assert got == {(1, 1, "C", 2), (None, 1, "C", 2), (None, 2, "A", 1), (None, 3, "B", 1)}


def operators(df):
    """The plan's operators from the last to the first, without plain projections and filters."""
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    return [x for x in (line.lstrip(" :+-*") for line in lines) if not x.startswith(("Project", "Filter"))]


def test_pairs_and_votes_are_summed_after_they_were_dealt_out(spark):
    known = spark.createDataFrame([(1, 1, 1), (1, 2, 1)], "user_id long, artist int, listeners long")
    steps = operators(recommend.similar_artists(known))
    above = steps[[x.startswith("MapInArrow") for x in steps].index(True) - 1]
    assert above.startswith("Exchange hashpartitioning(a#")
    steps = operators(recommend_artists(spark.createDataFrame([(1, "A"), (1, "B"), (2, "A")], COLUMNS)))
    below = steps[[x.startswith("Generate posexplode") for x in steps].index(True) + 1]
    assert below.startswith("Exchange hashpartitioning(user_id#")


@pytest.mark.parametrize(("held", "handed_on"), [(10**6, 10**6), (300, 20)])
def test_a_task_hands_on_each_pair_of_artists_once_per_part(monkeypatch, held, handed_on):
    monkeypatch.setattr(recommend, "HELD", held)
    monkeypatch.setattr(recommend, "HANDED_ON", handed_on)
    r = random.Random(3)
    lists = [sorted(r.sample(range(10**9, 10**9 + 40), r.choice([1, 2, 12]))) for _ in range(200)] + [[5, 7]]
    batches = [pa.record_batch({"artists": pa.array(lists[i:i + 30], pa.list_(pa.int32()))}) for i in range(0, len(lists), 30)]
    rows = [tuple(x.values()) for b in recommend._pair_counts(iter(batches)) for x in b.to_pylist()]
    counts = Counter()
    for a, b, both in rows:
        counts[a, b] += both
    assert counts == Counter(p for x in lists for p in combinations(x, 2))
    if held == 10**6:
        assert len(rows) == len(counts)
