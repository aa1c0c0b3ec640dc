"""Metrics on made-up scored rows, checked by hand and against MLlib's evaluators."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnlens.operators import evaluation, profiling

SCORED = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.5), (1, 0.4), (0, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(7, y, s) for y, s in SCORED], "run_id bigint, label int, score double")


def test_null_accuracy_and_auc(rows):
    assert evaluation.null_accuracy(rows).first().null_accuracy == pytest.approx(0.625)
    assert evaluation.roc_auc(rows).first().auc == pytest.approx(0.833333, abs=1e-6)


def test_roc_points(rows):
    pts = [(r.fpr, r.tpr) for r in evaluation.roc_curve(rows).orderBy("point").collect()]
    expected = [(0, 0), (0, 1 / 3), (0.2, 2 / 3), (0.4, 2 / 3), (0.4, 1), (0.6, 1), (0.8, 1), (1, 1)]
    assert len(pts) == len(expected)
    for (a, b), (c, d) in zip(pts, expected):
        assert a == pytest.approx(c) and b == pytest.approx(d)


def test_threshold_metrics_strict_threshold(rows):
    got = {r.threshold: r for r in evaluation.threshold_metrics(rows, [0.5, 0.85]).collect()}
    a, b = got[0.5], got[0.85]
    assert (a.tp, a.fp, a.fn, a.tn) == (2, 1, 1, 4)
    assert a.accuracy == pytest.approx(0.75) and a.weighted_f1 == pytest.approx(0.75)
    assert a.churn_f1 == pytest.approx(2 / 3)
    assert (b.tp, b.fp, b.fn, b.tn) == (1, 0, 2, 5)
    assert b.weighted_f1 == pytest.approx(0.708333, abs=1e-6) and b.churn_f1 == pytest.approx(0.5)


def test_metrics_equal_mllib_evaluators(spark, rows):
    auc = evaluation.roc_auc(rows).first().auc
    vec = spark.createDataFrame([(float(y), Vectors.dense([1 - s, s])) for y, s in SCORED],
                                ["label", "rawPrediction"])
    ml_auc = BinaryClassificationEvaluator(numBins=0).evaluate(vec)
    assert auc == pytest.approx(ml_auc)
    pred = evaluation.with_predictions(rows, threshold=0.5)
    wf1 = evaluation.weighted_f1(pred).first().weighted_f1
    acc = evaluation.accuracy(pred).first().accuracy
    ml = pred.select(F.col("label").cast("double").alias("label"),
                     F.col("prediction").cast("double").alias("prediction"))
    assert wf1 == pytest.approx(MulticlassClassificationEvaluator(metricName="f1").evaluate(ml))
    assert acc == pytest.approx(MulticlassClassificationEvaluator(metricName="accuracy").evaluate(ml))


def test_single_class_gives_null_auc(spark):
    one = spark.createDataFrame([(1, 1, 0.3), (1, 1, 0.6)], "run_id bigint, label int, score double")
    assert evaluation.roc_auc(one).first().auc is None
    pts = evaluation.roc_curve(one).orderBy("point").collect()
    assert pts[0].fpr is None and pts[-1].tpr == 1.0


def test_binned_auc_close_to_exact(spark):
    import random
    rnd = random.Random(5)
    data = [(3, int(rnd.random() < 0.3 + 0.4 * s), round(s, 6)) for s in (rnd.random() for _ in range(3000))]
    df = spark.createDataFrame(data, "run_id bigint, label int, score double")
    exact = evaluation.roc_auc(df).first().auc
    approx = evaluation.binned_roc_auc(df, 1000).first().auc_estimate
    assert abs(approx - exact) <= 0.01 * exact


def test_latest_score_wins_and_copies_collapse(spark):
    from datetime import datetime
    t0, t1 = datetime(2019, 1, 1), datetime(2019, 1, 2)
    df = spark.createDataFrame([(1, 10, t0, 0.2, 1), (1, 10, t1, 0.9, 1), (1, 10, t1, 0.9, 1),
                                (1, 11, t0, None, 0), (1, 12, t0, 0.5, None)],
                               "run_id bigint, user_id bigint, scored_at timestamp, score double, outcome int")
    got = evaluation.scored_rows(df).collect()
    assert [(r.user_id, r.score) for r in got] == [(10, 0.9)]


def test_histogram_bins_close_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    got = [r["count"] for r in profiling.histogram(df, {"x": 2}).orderBy("bin").collect()]
    assert got == [2, 3]
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = profiling.histogram(const, {"x": 2}).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 2] and rows[0].lower == 4.5
