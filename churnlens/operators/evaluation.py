"""Evaluation of churn scores: accuracy, F1, ROC and PR curves, thresholds.

The operators take any table of (run_id, label, score) rows, so they work
for stored model runs and for freshly scored hold-out users alike. Curves
and AUC first count labels per distinct (run, score); the cumulative
windows then run over at most one row per distinct score of a run, which
is bounded by the score's precision rather than by the number of users.
Ratios use ``try_divide`` so an absent class gives NULL instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = "run_id"


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each (run, user)'s row with the latest scored_at; identical repeats collapse."""
    latest = F.max_by(F.struct("score", "outcome"), "scored_at")
    return (scores.groupBy(RUN, "user_id")
            .agg(latest.alias("r"), F.max("scored_at").alias("scored_at"))
            .select(RUN, "user_id", "scored_at", "r.score", "r.outcome"))


def scored_rows(scores: DataFrame) -> DataFrame:
    """Latest scores with a known score and outcome; ``label`` is the outcome."""
    return (latest_scores(scores)
            .where(F.col("score").isNotNull() & F.col("outcome").isNotNull())
            .select(RUN, "user_id", F.col("outcome").cast("int").alias("label"), "score"))


def with_predictions(rows: DataFrame, runs: DataFrame | None = None,
                     threshold: float = 0.5) -> DataFrame:
    """Add ``prediction`` = score strictly above the run's threshold (or a fixed one)."""
    if runs is None:
        return rows.withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))
    cut = runs.select(RUN, F.col("threshold").alias("_threshold"))
    joined = rows.join(F.broadcast(cut) if _is_small(runs) else cut, RUN, "inner")
    return (joined.withColumn("prediction", (F.col("score") > F.col("_threshold")).cast("int"))
            .drop("_threshold"))


def _is_small(runs: DataFrame, bound: int = 100_000) -> bool:
    return runs.limit(bound + 1).count() <= bound


def confusion_counts(pred: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """tp, fp, fn and tn per key."""
    y, p = F.col("label"), F.col("prediction")
    return pred.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"))


def _f1(tp, fp, fn):
    den = 2 * tp + fp + fn
    return F.when(den == 0, F.lit(0.0)).otherwise(2.0 * tp / den)


def weighted_f1_expr():
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    f1_pos = _f1(tp, fp, fn)
    f1_neg = _f1(tn, fn, fp)
    return F.try_divide((tp + fn) * f1_pos + (tn + fp) * f1_neg, n)


def churn_f1_expr():
    return _f1(F.col("tp"), F.col("fp"), F.col("fn"))


def null_accuracy(rows: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """Accuracy of always predicting the majority class."""
    return (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("churned_share"))
            .withColumn("null_accuracy", F.greatest("churned_share", 1 - F.col("churned_share"))))


def accuracy(pred: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """Share of correct predictions."""
    return (pred.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def weighted_f1(pred: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """Class-weighted F1 (the evaluator's ``f1``) beside the churn-class F1."""
    return (confusion_counts(pred, keys)
            .select(*keys, weighted_f1_expr().alias("weighted_f1"), churn_f1_expr().alias("churn_f1")))


def score_groups(rows: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """Positive and negative counts per (key, distinct score), with cumulative counts.

    ``tp``/``fp`` count rows scoring at or above the score; ``pos``/``neg`` are
    the class totals of the key.
    """
    ks = list(keys)
    groups = rows.groupBy(*ks, "score").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("q"))
    down = Window.partitionBy(*ks).orderBy(F.col("score").desc())
    total = Window.partitionBy(*ks)
    return groups.select(
        *ks, "score", "p", "q",
        F.sum("p").over(down).alias("tp"), F.sum("q").over(down).alias("fp"),
        F.sum("p").over(total).alias("pos"), F.sum("q").over(total).alias("neg"),
        F.row_number().over(down).alias("point"))


def roc_auc_from_groups(groups: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """Exact AUC: P(score of a positive > score of a negative), ties counting half.

    With ``tp_before`` the positives strictly above a score group,
    AUC = sum(q * (2 * tp_before + p)) / (2 * pos * neg); the numerator is an
    integer sum, so the result does not depend on summation order.
    """
    ks = list(keys)
    term = F.col("q") * (2 * (F.col("tp") - F.col("p")) + F.col("p"))
    agg = groups.groupBy(*ks).agg(F.sum(term).alias("num"), F.max("pos").alias("pos"),
                                  F.max("neg").alias("neg"))
    auc = F.when((F.col("pos") > 0) & (F.col("neg") > 0),
                 F.col("num") / (2.0 * F.col("pos") * F.col("neg")))
    return agg.select(*ks, auc.alias("auc"))


def roc_auc(rows: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    return roc_auc_from_groups(score_groups(rows, keys), keys)


def roc_curve(rows: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """The origin, then (fpr, tpr) at each distinct score in descending order."""
    ks = list(keys)
    g = score_groups(rows, ks)
    points = g.select(*ks, F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
                      F.try_divide(F.col("fp"), F.col("neg")).alias("fpr"),
                      F.try_divide(F.col("tp"), F.col("pos")).alias("tpr"))
    origin = (g.groupBy(*ks).agg(F.max("pos").alias("pos"), F.max("neg").alias("neg"))
              .select(*ks, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.when(F.col("neg") > 0, F.lit(0.0)).alias("fpr"),
                      F.when(F.col("pos") > 0, F.lit(0.0)).alias("tpr")))
    return origin.unionByName(points)


def pr_curve(rows: DataFrame, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """(recall, precision) at each distinct score in descending order."""
    ks = list(keys)
    g = score_groups(rows, ks)
    return g.select(*ks, F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
                    F.try_divide(F.col("tp"), F.col("pos")).alias("recall"),
                    F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def threshold_metrics(rows: DataFrame, thresholds: Iterable[float] = (0.5,),
                      keys: Iterable[str] = (RUN,)) -> DataFrame:
    """Confusion counts and rates at each threshold (churn when score > threshold).

    Thresholds are a short literal array exploded beside each row, so all of
    them are evaluated in one pass.
    """
    ks = list(keys)
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    pred = (rows.withColumn("threshold", F.explode(ts))
            .withColumn("prediction", (F.col("score") > F.col("threshold")).cast("int")))
    c = confusion_counts(pred, ks + ["threshold"])
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return c.select(
        *ks, "threshold", "tp", "fp", "fn", "tn",
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(tn, tn + fp).alias("specificity"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("churn_f1"),
        weighted_f1_expr().alias("weighted_f1"))


def binned_roc_auc(rows: DataFrame, bins: int = 1000, keys: Iterable[str] = (RUN,)) -> DataFrame:
    """AUC from scores grouped into ``bins`` equal-width bins over [0, 1].

    Rows in one bin count as tied, so the window input per run is at most
    ``bins`` rows whatever the data size. The error is bounded by the share
    of positive-negative pairs that fall into the same bin.
    """
    ks = list(keys)
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1))
    binned = rows.withColumn("score", b.cast("double"))
    return roc_auc(binned, ks).withColumnRenamed("auc", "auc_estimate")


def select_risk_band(scores: DataFrame, run_id: int, low: float = 0.5, high: float = 1.0) -> DataFrame:
    """Users of one run whose latest score lies in [low, high], bounds included."""
    latest = latest_scores(scores.where(F.col(RUN) == F.lit(run_id)))
    return (latest.where(F.col("score").isNotNull() & F.col("score").between(low, high))
            .select("user_id", "score", "scored_at"))


def evaluate_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per model run with its hold-out metrics (NULL when it has no scores)."""
    rows = scored_rows(scores)
    pred = with_predictions(rows, runs)
    conf = confusion_counts(pred)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    metrics = conf.select(
        RUN, n.alias("n_users"), (tp + fn).alias("n_churned"),
        F.greatest((tp + fn) / n, 1 - (tp + fn) / n).alias("null_accuracy"),
        ((tp + tn) / n).alias("accuracy"),
        weighted_f1_expr().alias("weighted_f1"),
        churn_f1_expr().alias("churn_f1"))
    auc = roc_auc(rows)
    out = (runs.select(RUN, "model_kind")
           .join(metrics, RUN, "left").join(auc, RUN, "left"))
    return out.select(
        RUN, "model_kind",
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce("n_churned", F.lit(0)).cast("bigint").alias("n_churned"),
        "null_accuracy", "accuracy", "weighted_f1", "auc", "churn_f1")
