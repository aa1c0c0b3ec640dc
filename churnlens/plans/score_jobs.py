"""Jobs over stored model runs and their per-user churn scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import evaluation
from churnlens.plans.duckdb_sql import SCORED_CTES
from churnlens.session import join_path, run_folder, use_utc
from churnlens.sources.sinks import export_ids, read_ids
from churnlens.sources.tables import read_table

#: Run whose scores the risk-band jobs select from by default.
DEFAULT_RUN = 1004


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "model_scores")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_runs")


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.scored_rows(_scores(spark, base_dir))


def null_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority-class accuracy of each run's scored users."""
    return evaluation.null_accuracy(scored_rows(spark, base_dir))


NULL_ACCURACY_SQL = f"""
WITH {SCORED_CTES}
SELECT run_id, COUNT(*) AS n, AVG(label) AS churned_share, GREATEST(AVG(label), 1 - AVG(label)) AS null_accuracy
FROM scored GROUP BY run_id
"""


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of correct predictions per run at the run's own threshold."""
    pred = evaluation.with_predictions(scored_rows(spark, base_dir), _runs(spark, base_dir))
    return evaluation.accuracy(pred)


_PRED = """
pred AS (
    SELECT s.run_id, s.user_id, s.label, s.score, CAST(s.score > r.threshold AS INTEGER) AS prediction
    FROM scored s JOIN model_runs r ON r.run_id = s.run_id
),
conf AS (
    SELECT run_id, COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
    FROM pred GROUP BY run_id
)
"""

ACCURACY_SQL = f"""
WITH {SCORED_CTES}, {_PRED}
SELECT run_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE prediction = label) AS correct,
       COUNT(*) FILTER (WHERE prediction = label) / COUNT(*) AS accuracy
FROM pred GROUP BY run_id
"""


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted F1 and churn-class F1 per run at the run's threshold."""
    pred = evaluation.with_predictions(scored_rows(spark, base_dir), _runs(spark, base_dir))
    return evaluation.weighted_f1(pred)


def _f1_sql(tp, fp, fn):
    return f"(CASE WHEN 2 * {tp} + {fp} + {fn} = 0 THEN 0.0 ELSE 2.0 * {tp} / (2 * {tp} + {fp} + {fn}) END)"


_WF1 = (f"(((tp + fn) * {_f1_sql('tp', 'fp', 'fn')} + (tn + fp) * {_f1_sql('tn', 'fn', 'fp')}) "
        f"/ (tp + fp + fn + tn))")

WEIGHTED_F1_SQL = f"""
WITH {SCORED_CTES}, {_PRED}
SELECT run_id, {_WF1} AS weighted_f1, {_f1_sql('tp', 'fp', 'fn')} AS churn_f1 FROM conf
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under the ROC curve of each run's scores."""
    return evaluation.roc_auc(scored_rows(spark, base_dir))


ROC_AUC_SQL = f"""
WITH {SCORED_CTES},
pairs AS (
    SELECT p.run_id,
           SUM(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS wins,
           COUNT(*) AS n
    FROM scored p JOIN scored q ON p.run_id = q.run_id AND p.label = 1 AND q.label = 0
    GROUP BY p.run_id
)
SELECT r.run_id, wins / n AS auc
FROM (SELECT DISTINCT run_id FROM scored) r LEFT JOIN pairs USING (run_id)
"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points per run: the origin, then one per distinct score."""
    return evaluation.roc_curve(scored_rows(spark, base_dir))


_GROUPS = """
groups AS (
    SELECT run_id, score, COUNT(*) FILTER (WHERE label = 1) AS p, COUNT(*) FILTER (WHERE label = 0) AS q
    FROM scored GROUP BY run_id, score
),
cum AS (
    SELECT run_id, score,
           SUM(p) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
           SUM(q) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp,
           SUM(p) OVER (PARTITION BY run_id) AS pos, SUM(q) OVER (PARTITION BY run_id) AS neg,
           ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY score DESC) AS point
    FROM groups
)
"""

ROC_CURVE_SQL = f"""
WITH {SCORED_CTES}, {_GROUPS}
SELECT run_id, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN MAX(neg) > 0 THEN 0.0 END AS fpr, CASE WHEN MAX(pos) > 0 THEN 0.0 END AS tpr
FROM cum GROUP BY run_id
UNION ALL
SELECT run_id, CAST(point AS INTEGER), score, fp / NULLIF(neg, 0), tp / NULLIF(pos, 0) FROM cum
"""


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall points per run, one per distinct score."""
    return evaluation.pr_curve(scored_rows(spark, base_dir))


PR_CURVE_SQL = f"""
WITH {SCORED_CTES}, {_GROUPS}
SELECT run_id, CAST(point AS INTEGER) AS point, score AS threshold, tp / NULLIF(pos, 0) AS recall,
       tp / (tp + fp) AS precision
FROM cum
"""


def threshold_metrics(spark: SparkSession, base_dir: str, thresholds=(0.5,)) -> DataFrame:
    """Confusion counts and rates per run at fixed decision thresholds."""
    return evaluation.threshold_metrics(scored_rows(spark, base_dir), thresholds)


THRESHOLD_METRICS_SQL = f"""
WITH {SCORED_CTES},
conf AS (
    SELECT run_id, 0.5 AS threshold,
           COUNT(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
           COUNT(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
           COUNT(*) FILTER (WHERE label = 1 AND NOT score > 0.5) AS fn,
           COUNT(*) FILTER (WHERE label = 0 AND NOT score > 0.5) AS tn
    FROM scored GROUP BY run_id
)
SELECT run_id, threshold, tp, fp, fn, tn, (tp + tn) / NULLIF(tp + fp + fn + tn, 0) AS accuracy,
       tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall,
       tn / NULLIF(tn + fp, 0) AS specificity, 2 * tp / NULLIF(2 * tp + fp + fn, 0) AS churn_f1,
       {_WF1} AS weighted_f1
FROM conf
"""


def binned_roc_auc(spark: SparkSession, base_dir: str, bins: int = 1000) -> DataFrame:
    """Approximate AUC per run from scores grouped into fixed-width bins."""
    return evaluation.binned_roc_auc(scored_rows(spark, base_dir), bins)


def select_risk_band(spark: SparkSession, base_dir: str, run_id: int = DEFAULT_RUN,
                     low: float = 0.5, high: float = 1.0) -> DataFrame:
    """Users of one run whose latest score lies in [low, high]."""
    return evaluation.select_risk_band(_scores(spark, base_dir), run_id, low, high)


SELECT_RISK_BAND_SQL = f"""
WITH ranked AS (
    SELECT user_id, score, scored_at, ROW_NUMBER() OVER (
        PARTITION BY user_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM model_scores WHERE run_id = {DEFAULT_RUN}
)
SELECT user_id, score, scored_at FROM ranked
WHERE rn = 1 AND score IS NOT NULL AND score BETWEEN 0.5 AND 1.0
"""


def export_risk_band(spark: SparkSession, base_dir: str, run_id: int = DEFAULT_RUN,
                     low: float = 0.5, high: float = 1.0, path: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Write the band's user ids as delimited text with a header, and read them back."""
    band = evaluation.select_risk_band(_scores(spark, base_dir), run_id, low, high)
    target = path or join_path(run_folder(spark, "risk_band"), "user_ids")
    export_ids(band, target, overwrite=overwrite)
    return read_ids(spark, target)


EXPORT_RISK_BAND_SQL = f"""
WITH ranked AS (
    SELECT user_id, score, ROW_NUMBER() OVER (
        PARTITION BY user_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM model_scores WHERE run_id = {DEFAULT_RUN}
)
SELECT user_id FROM ranked WHERE rn = 1 AND score IS NOT NULL AND score BETWEEN 0.5 AND 1.0
"""


def evaluate_model_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored run with its hold-out metrics against observed outcomes."""
    return evaluation.evaluate_runs(_scores(spark, base_dir), _runs(spark, base_dir))


EVALUATE_MODEL_RUNS_SQL = f"""
WITH {SCORED_CTES}, {_PRED},
pairs AS (
    SELECT p.run_id,
           SUM(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END)
               / COUNT(*) AS auc
    FROM scored p JOIN scored q ON p.run_id = q.run_id AND p.label = 1 AND q.label = 0
    GROUP BY p.run_id
)
SELECT r.run_id, r.model_kind, COALESCE(c.tp + c.fp + c.fn + c.tn, 0) AS n_users,
       COALESCE(c.tp + c.fn, 0) AS n_churned,
       GREATEST((c.tp + c.fn) / (c.tp + c.fp + c.fn + c.tn), 1 - (c.tp + c.fn) / (c.tp + c.fp + c.fn + c.tn))
           AS null_accuracy,
       (c.tp + c.tn) / (c.tp + c.fp + c.fn + c.tn) AS accuracy,
       {_WF1.replace('tp', 'c.tp').replace('fp', 'c.fp').replace('fn', 'c.fn').replace('tn', 'c.tn')}
           AS weighted_f1,
       a.auc,
       {_f1_sql('c.tp', 'c.fp', 'c.fn')} AS churn_f1
FROM model_runs r LEFT JOIN conf c ON c.run_id = r.run_id LEFT JOIN pairs a ON a.run_id = r.run_id
"""

