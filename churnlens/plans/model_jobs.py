"""Jobs that encode the user matrix, split it, train, tune, explain and score.

The user matrix is written once per job because encoders and several
model fits read it repeatedly.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import drift, evaluation, modeling
from churnlens.plans.log_jobs import clean_listen_log_frame, user_features_frame
from churnlens.plans.duckdb_sql import USER_FEATURES_CTES, clean_ctes, with_features
from churnlens.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from churnlens.session import join_path, run_folder
from churnlens.sources.sinks import export_ids, write_table

DEFAULT_GRID = ((20, 5),)


def _matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature matrix, written once for the job's several passes."""
    path = join_path(run_folder(spark, "model_matrix"), "matrix")
    write_table(user_features_frame(spark, base_dir), path)
    return spark.read.parquet(path)


def _split_frame(matrix: DataFrame, seed: int = 0) -> DataFrame:
    return modeling.train_test_split(modeling.model_frame(matrix), seed=seed)


def model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The matrix as model input: no location columns, target named label."""
    return modeling.model_frame(user_features_frame(spark, base_dir))


MODEL_FRAME_SQL = with_features("""
SELECT user_id, churned AS label, avg_songs_week, avg_sessions_week, avg_session_duration, cohort,
       avg_length, gender, level, browser, os, device, is_phone, is_tablet, is_computer
FROM user_features
""")


def index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index of every categorical value, most frequent first."""
    return modeling.index_table(user_features_frame(spark, base_dir))


def _index_sql_ctes() -> str:
    union = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM user_features "
        f"WHERE {c} IS NOT NULL" for c in CATEGORICAL_FEATURES)
    return f"""
cat_counts AS (SELECT column_name, value, COUNT(*) AS users FROM ({union}) GROUP BY 1, 2),
cat_index AS (
    SELECT column_name, value, users,
           CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY users DESC, value ASC) - 1 AS INTEGER)
               AS idx
    FROM cat_counts
)"""


INDEX_CATEGORIES_SQL = with_features("SELECT column_name, value, users, idx FROM cat_index",
                                     extra_ctes=_index_sql_ctes())


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's feature vector per user, flattened to (user_id, position) rows."""
    matrix = user_features_frame(spark, base_dir)
    encoded, model = modeling.encode_features(matrix)
    return modeling.flatten_features(encoded, modeling.feature_names(model))


def _encode_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    numeric = " UNION ALL ".join(
        f"SELECT user_id, {i} AS position, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM complete"
        for i, c in enumerate(NUMERIC_FEATURES))
    blocks, offset_terms = [], []
    for c in CATEGORICAL_FEATURES:
        prior = " + ".join(offset_terms) if offset_terms else "0"
        blocks.append(f"""
SELECT u.user_id, CAST({len(NUMERIC_FEATURES)} + ({prior}) + i.idx AS INTEGER) AS position,
       '{c}=' || i.value AS feature,
       CASE WHEN CAST(u.{c} AS VARCHAR) = i.value THEN 1.0 ELSE 0.0 END AS value
FROM complete u JOIN cat_index i ON i.column_name = '{c}'
WHERE i.idx < (SELECT n FROM cat_sizes WHERE column_name = '{c}') - 1""")
        offset_terms.append(f"(SELECT n - 1 FROM cat_sizes WHERE column_name = '{c}')")
    body = f"SELECT user_id, CAST(position AS INTEGER) AS position, feature, value FROM ({numeric}) " \
           f"UNION ALL " + " UNION ALL ".join(blocks)
    extra = _index_sql_ctes() + f""",
cat_sizes AS (SELECT column_name, COUNT(*) AS n FROM cat_index GROUP BY 1),
complete AS (SELECT * FROM user_features WHERE {complete})"""
    return with_features(body, extra_ctes=extra)


ENCODE_FEATURES_SQL = _encode_sql()


def train_test_split(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Training or test membership and fold of every matrix user."""
    matrix = user_features_frame(spark, base_dir)
    return modeling.train_test_split(matrix.select("user_id"), seed=seed)


TRAIN_TEST_SPLIT_SQL = with_features("""
SELECT user_id, h, CASE WHEN h % 100 < 80 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN h % 100 < 80 THEN CAST((h // 100) % 3 AS INTEGER) END AS fold
FROM (SELECT user_id, CAST('0x' || substr(md5('0:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) AS h
      FROM user_features)
""")


def train_logistic_baseline(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """One-iteration logistic regression on training users, scored on test users."""
    matrix = _matrix(spark, base_dir)
    encoded, _ = modeling.encode_features(matrix)
    split = modeling.train_test_split(encoded, seed=seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = modeling.logistic(max_iter=1).fit(train)
    scored = model.transform(test)
    p1 = F.col("_p")
    return (scored.withColumn("_p", modeling.vector_to_array("probability").getItem(1))
            .select("user_id", F.col("label").cast("int").alias("label"), p1.alias("churn_probability"),
                    (p1 > 0.5).cast("int").alias("prediction")))


def train_random_forest(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """The churn forest fitted on training users and scored on test users."""
    split = _split_frame(_matrix(spark, base_dir), seed)
    model = modeling.train_model(split.where(F.col("split") == "train"), modeling.forest())
    return modeling.score_users(model, split.where(F.col("split") == "test"))


def _cross_validated(spark: SparkSession, base_dir: str, grid=DEFAULT_GRID, metric: str = "f1",
                     seed: int = 0):
    split = _split_frame(_matrix(spark, base_dir), seed)
    train = split.where(F.col("split") == "train")
    cv_model, summary = modeling.cross_validate(train, grid, metric)
    return split, cv_model, summary


def cross_validate_forest(spark: SparkSession, base_dir: str, grid=DEFAULT_GRID,
                          metric: str = "f1") -> DataFrame:
    """Mean 3-fold metric of each grid point, with the winner marked (and refitted)."""
    _, _, summary = _cross_validated(spark, base_dir, grid, metric)
    return summary


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named importances of the cross-validated forest, largest first."""
    _, cv_model, _ = _cross_validated(spark, base_dir)
    return modeling.feature_importances(spark, cv_model.bestModel)


def train_churn_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Split, cross-validate, save the whole model and report hold-out quality.

    The fitted pipeline (imputer, encoders and forest) is written with an
    explicit overwrite, beside a table of the grid's mean fold metrics and
    the chosen parameters.
    """
    split, cv_model, summary = _cross_validated(spark, base_dir)
    target = model_dir or join_path(run_folder(spark, "churn_model"), "model")
    modeling.save_model(cv_model.bestModel, target, overwrite=True)
    write_table(summary, target.rstrip("/") + "_cv_summary", mode="overwrite")
    test = split.where(F.col("split") == "test")
    scored = modeling.score_users(cv_model.bestModel, test)
    return holdout_report(split, scored)


def holdout_report(split: DataFrame, scored: DataFrame) -> DataFrame:
    """One row of training and test sizes and hold-out metrics."""
    sizes = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                F.count_if(F.col("split") == "test").alias("n_test"))
    rows = scored.select(F.lit(0).alias("run_id"), "label", F.col("churn_probability").alias("score"),
                         "prediction")
    conf = evaluation.confusion_counts(rows)
    # The evaluator sorts the scores across tasks; without bins it is exact.
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(rows)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    both = (tp + fn > 0) & (tn + fp > 0)
    metrics = conf.select(
        "run_id", F.when(both, F.lit(auc)).alias("auc"),
        F.when(both, evaluation.weighted_f1_expr()).alias("test_weighted_f1"),
        F.when(both, (tp + tn) / n).alias("test_accuracy"),
        F.when(both, F.greatest((tp + fn) / n, (tn + fp) / n)).alias("null_accuracy"))
    out = sizes.withColumn("run_id", F.lit(0)).join(metrics, "run_id", "left")
    return out.select(F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
                      F.col("auc").alias("test_auc"), "test_weighted_f1", "test_accuracy",
                      "null_accuracy")


def save_and_reload_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every matrix user from the model in memory and after a save and load."""
    split, cv_model, _ = _cross_validated(spark, base_dir)
    model = cv_model.bestModel
    target = join_path(run_folder(spark, "churn_model"), "model")
    modeling.save_model(model, target, overwrite=False)
    reloaded = modeling.load_model(target)
    frame = split.drop("h", "split", "fold")
    before = modeling.score_users(model, frame).select("user_id", F.col("churn_probability").alias("before"))
    after = modeling.score_users(reloaded, frame).select("user_id", F.col("churn_probability").alias("after"))
    return before.join(after, "user_id", "inner")


def score_at_risk_users(spark: SparkSession, base_dir: str, low: float = 0.5, high: float = 1.0,
                        model_dir: str | None = None) -> DataFrame:
    """Score every matrix user with the saved model and export the in-band ids.

    Without ``model_dir`` a model is trained and saved first, so the job
    always loads the model from storage before scoring.
    """
    target = model_dir
    if target is None:
        target = join_path(run_folder(spark, "churn_model"), "model")
        train_churn_model(spark, base_dir, target).collect()
    model = modeling.load_model(target)
    frame = modeling.model_frame(_matrix(spark, base_dir))
    scored = modeling.score_users(model, frame).withColumn(
        "in_band", F.col("churn_probability").between(low, high))
    export_ids(scored.where("in_band"), target.rstrip("/") + "_at_risk_ids", overwrite=True)
    return scored.select("user_id", "churn_probability", "prediction", "in_band")


def compare_feature_sets(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Hold-out quality of the churn forest trained on the small and on the full feature set.

    Both forests use the same seeded split; each row reports the set's
    training and test sizes, test AUC, weighted F1, accuracy at 0.5 and the
    majority-class accuracy of the test users.
    """
    split = _split_frame(_matrix(spark, base_dir), seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    reports = []
    for name in ("small", "full"):
        model = modeling.train_model(train, modeling.forest(seed=seed), feature_set=name)
        report = holdout_report(split, modeling.score_users(model, test))
        reports.append(report.select(F.lit(name).alias("feature_set"), "*"))
    return reports[0].unionByName(reports[1])


def feature_drift_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of every model feature's values from those of the month before: large ones call for a new model."""
    return drift.feature_drift(clean_listen_log_frame(spark, base_dir))


def _drift_sql() -> str:
    numbers = " UNION ALL ".join(f"SELECT month, '{c}' AS feature, round({c}, 6) AS x FROM monthly" for c in drift.AVERAGES)
    texts = " UNION ALL ".join(f"SELECT month, '{c}' AS feature, CAST({c} AS VARCHAR) AS x FROM monthly" for c in drift.CATEGORIES)
    return f"""WITH {clean_ctes(prefix="all_")},
clean_log AS (SELECT * REPLACE (strftime(ts, '%Y-%m') || ':' || userId AS userId) FROM all_clean_log),
{USER_FEATURES_CTES},
monthly AS MATERIALIZED (SELECT CAST(left(user_id, 7) || '-01' AS DATE) AS month, * FROM user_features),
sizes AS (SELECT month, COUNT(*) AS users FROM monthly GROUP BY month),
pairs AS (SELECT n.month, n.users, b.month AS month_before, b.users AS users_before
          FROM sizes n JOIN sizes b ON n.month = b.month + INTERVAL 1 MONTH),
numbers AS MATERIALIZED ({numbers}),
texts AS ({texts}),
steps AS (
    SELECT p.month, n.feature, n.x, COUNT(*) FILTER (WHERE n.month = p.month) AS a, COUNT(*) FILTER (WHERE n.month < p.month) AS b
    FROM pairs p JOIN numbers n ON n.month IN (p.month, p.month_before) WHERE n.x IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT month, feature, abs(SUM(a) OVER (up_to) / NULLIF(SUM(a) OVER (whole), 0) - SUM(b) OVER (up_to) / NULLIF(SUM(b) OVER (whole), 0)) AS gap
    FROM steps WINDOW up_to AS (PARTITION BY month, feature ORDER BY x), whole AS (PARTITION BY month, feature)),
shares AS (
    SELECT p.month, t.feature, t.x, abs(COUNT(*) FILTER (WHERE t.month = p.month) / p.users
                                        - COUNT(*) FILTER (WHERE t.month < p.month) / p.users_before) AS gap
    FROM pairs p JOIN texts t ON t.month IN (p.month, p.month_before) GROUP BY p.month, t.feature, t.x, p.users, p.users_before),
drifts AS (SELECT month, feature, MAX(gap) AS drift FROM gaps GROUP BY ALL
           UNION ALL SELECT month, feature, SUM(gap) / 2 FROM shares GROUP BY ALL),
features AS (SELECT DISTINCT feature FROM numbers UNION SELECT DISTINCT feature FROM texts)
SELECT strftime(p.month, '%Y-%m') AS month, f.feature, p.users, p.users_before, d.drift
FROM pairs p CROSS JOIN features f LEFT JOIN drifts d ON d.month = p.month AND d.feature = f.feature"""


FEATURE_DRIFT_MONTHLY_SQL = _drift_sql()
