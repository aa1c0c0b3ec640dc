"""The retention campaign against a plain search over runs and thresholds."""

import os

from pyspark.sql import functions as F

from churnlens.plans import retention_jobs
from churnlens.schema import RAW_LOG_SCHEMA


def test_campaign_takes_the_best_run_and_threshold(spark, tables_root):
    base = os.path.join(tables_root, "sf0.01")
    latest = {}
    for r in spark.read.parquet(f"{base}/model_scores.parquet").collect():
        if (r.run_id, r.user_id) not in latest or latest[r.run_id, r.user_id].scored_at < r.scored_at:
            latest[r.run_id, r.user_id] = r

    def known(run):
        return [(x.score, x.outcome == 1) for (i, _), x in latest.items() if i == run and None not in (x.score, x.outcome)]

    def auc(run):
        up, down = ([s for s, left in known(run) if left == side] for side in (True, False))
        return sum((a > b) + (a == b) / 2 for a in up for b in down) / (len(up) * len(down)) if up and down else -1

    def f1(run, cut):
        tp = sum(left and s > cut for s, left in known(run))
        wrong = sum(left != (s > cut) for s, left in known(run))
        return 2 * tp / (2 * tp + wrong)
    run = max({i for i, _ in latest}, key=lambda i: (round(auc(i), 12), -i))
    cut = max({s for s, _ in known(run)}, key=lambda t: (f1(run, t), t))
    want = {u for (i, u), x in latest.items() if i == run and x.score is not None and x.score > cut and x.outcome != 1}
    got = retention_jobs.plan_retention_campaign(spark, base).collect()
    assert {r.user_id for r in got} == want and {(r.run_id, r.threshold) for r in got} == {(run, cut)}


def table_of(spark, scratch, events, users=((1, 0), (2, 0))):
    """A raw log of made-up events (user, day, page, level), with each user's registration day."""
    day = 86_400_000
    since = dict(users)
    rows = [(str(u), 1, i, int((17_000 + d) * day), page, level, (17_000 + since[u]) * day if since.get(u) is not None else None)
            for i, (u, d, page, level) in enumerate(events)]
    log = spark.createDataFrame(rows, "userId string, sessionId long, itemInSession long, ts long, page string, level string, registration long")
    for field in RAW_LOG_SCHEMA.fields:
        if field.name not in log.columns:
            log = log.withColumn(field.name, F.lit(None).cast(field.dataType))
    log.write.parquet(f"{scratch}/listen_log.parquet")
    return scratch


CANCEL = "Cancellation Confirmation"


def test_hazard_and_survival_by_tenure(spark, scratch):
    events = [(1, 1, "Home", "free"), (1, 8, CANCEL, "free"), (2, 9, "Home", "free"), (2, 20, "Home", "free"), (3, 5, "Home", "free")]
    got = retention_jobs.churn_by_tenure(spark, table_of(spark, scratch, events, [(1, 0), (2, 0), (3, None)]))
    assert [tuple(r) for r in got.orderBy("tenure_week").collect()] == [(0, 1, 0, 0.0, 1.0), (1, 2, 1, 0.5, 0.5), (2, 1, 0, 0.0, 0.5)]


def test_tier_changes(spark, scratch):
    events = [(1, 0, "Home", "paid"), (1, 1, "Home", None), (1, 2, "Home", "free"), (1, 40, "Home", "paid"), (1, 41, CANCEL, "paid"),
              (2, 0, "Home", "free"), (2, 1, "Home", "paid")]
    got = retention_jobs.level_transitions(spark, table_of(spark, scratch, events)).drop("month")
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1, 1, 1, 1.0), (1, 1, 0, 1, 1, 1.0), (2, 1, 0, 0, 0, 1.0)]


def test_activity_by_weeks_before_the_end(spark, scratch):
    events = [(1, 0, "NextSong", "free"), (1, 7.5, "NextSong", "free"), (1, 14, CANCEL, "free"), (1, 15, "NextSong", "free"),
              (2, 0, "Thumbs Down", "free"), (2, 3, "Roll Advert", "free")]
    got = retention_jobs.activity_before_churn(spark, table_of(spark, scratch, events))
    assert sorted(map(tuple, got.collect())) == [(0, 0, 1, 0.0, 1.0, 1.0, 1.0), (1, 0, 1, 1.0, 1.0, 0.0, 0.0),
                                                 (1, 1, 1, 0.0, 0.0, 0.0, 0.0), (1, 2, 1, 1.0, 1.0, 0.0, 0.0)]
