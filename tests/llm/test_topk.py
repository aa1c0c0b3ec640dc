import math
import random

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm import topk


def plain_top(rows, queries, k):
    """Every score of every query, sorted."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_answers_equal_all_scores(spark, monkeypatch):
    r = random.Random(1)
    rows = {i: [r.choice([0.5, -0.25, r.gauss(0, 1)]) for _ in range(6)] for i in range(700)}
    rows |= {i: rows[1] for i in range(700, 760)}  # ties
    rows |= {5: None, 10: [1.0, None, 0.0, 0.0, 0.0, 0.0], 20: [math.nan] * 6, 30: [math.inf] + [0.0] * 5}
    df = spark.createDataFrame([(i, v, 3) for i, v in rows.items()], "id long, embedding array<float>, score int").repartition(3)
    rows = {x.id: x.embedding for x in df.collect()}
    df = df.select("id", topk.whole_numbers(F.col("embedding"), 256).alias("vector"))
    monkeypatch.setattr(topk, "SHARD_ROWS", 50)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    got = topk.top_k(df, df.where("id % 10 = 0"), 5)
    assert sorted(tuple(x) for x in got.collect()) == plain_top(rows, range(0, 760, 10), 5)
    few = df.where("id in (0, 1, 2)")
    assert topk.top_k(few, few, 5).count() == 6
    assert topk.top_k(df.limit(0), df.limit(0), 5).count() == 0


def test_far_blocks_are_not_scored():
    near, far = np.ones((topk.BLOCK_ROWS, 4)), -np.ones((5 * topk.BLOCK_ROWS, 4))
    rows = np.concatenate([far, near])
    ids, scores, searched = topk.search_blocks(np.ones((2, 4)), np.array([-1, -2]), rows, np.arange(len(rows)), 3)
    assert searched == 2 and (scores == 4).all() and ids[0].tolist() == [5 * topk.BLOCK_ROWS + i for i in range(3)]


def test_repeated_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 5.0])],
                                 "id long, vector array<double>")
    got = topk.top_k(rows, rows.where("id = 1"), 3).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.id, r.score) for r in got] == [(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 3, 1)]


def test_vectors_of_unequal_length(spark):
    r = random.Random(3)
    rows = {i: [r.gauss(0, 1) for _ in range((2, 3, 6)[i % 3])] for i in range(90)} | {90: [1.0]}
    df = spark.createDataFrame(list(rows.items()), "id long, embedding array<float>").repartition(4)
    rows = {x.id: x.embedding for x in df.collect()}
    df = df.select("id", topk.whole_numbers(F.col("embedding"), 256).alias("vector"))
    got = sorted(tuple(x) for x in topk.top_k(df, df.where("id % 5 = 0"), 4).collect())
    same = [plain_top({i: v for i, v in rows.items() if len(v) == n}, range(0, 91, 5), 4) for n in (1, 2, 3, 6)]
    assert got == sorted(x for own in same for x in own)


def test_a_task_passes_on_few_rows_a_query(spark, monkeypatch):
    passed = []
    frame = type(spark.range(0))
    plain = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, f, kind: passed.append(plain(self, f, kind)) or passed[-1])
    rows = spark.range(6000).selectExpr("id", "array(cast(id % 97 as double), cast(id % 89 as double)) as vector")
    assert topk.top_k(rows, rows.where("id % 50 = 0"), 5).count() == 600
    assert passed[-1].count() <= 8 * 5 * 120  # eight tasks
