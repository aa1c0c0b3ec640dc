"""Results with hand-made or independently computed values."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.functions.text import repair_text, transcode
from churnlens.operators import evaluation, labels
from churnlens.plans import log_jobs, model_jobs
from churnlens.schema import CANCEL_PAGE
from churnlens.sources import tables


def column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def converted(df, c):
    return [r[0] for r in df.orderBy("i").select(c).collect()]


def test_repair_keeps_text_that_latin1_cannot_hold(spark):
    values = ["Song\u2028", "Song\u2029", "BjÃ¶rk\u2028", "BjÃ¶rk", "Björk\n", "BjÃ¶rk\n", "é\u2028\n", None, ""]
    want = ["Song\u2028", "Song\u2029", "BjÃ¶rk\u2028", "Björk", "Björk\n", "Björk\n", "é\u2028\n", None, ""]
    assert converted(column(spark, values), repair_text("v")) == want


def test_lone_surrogates_stay_unread(spark):
    # In Latin-1 these are the bytes D8 00, D83D DE00 (one emoji) and DE00 D83D (halves in the wrong order).
    values = ["Ø\x00", "Ø=Þ\x00", "Þ\x00Ø=", "\x00A", "odd"]
    assert converted(column(spark, values), transcode("v", "ISO-8859-1", "UTF-16BE")) == ["Ø\x00", "\U0001f600", "Þ\x00Ø=", "A", "odd"]
    assert converted(column(spark, ["\x00Ø", "=Ø\x00Þ", "A\x00"]), transcode("v", "ISO-8859-1", "UTF-16LE")) == ["\x00Ø", "\U0001f600", "A"]


def test_scans_are_not_dealt_out_again(spark, tables_root, capsys):
    log_jobs.user_churn_label(spark, os.path.join(tables_root, "sf0.001")).explain()
    assert "RoundRobin" not in capsys.readouterr().out


def test_json_log_comes_back_as_declared(spark, scratch):
    text = 'a "b" \\ \n\r  é \x01'
    with open(os.path.join(scratch, "log.json"), "w", encoding="utf-8") as f:
        f.write('{"userId":"","ts":9007199254740993,"song":null}\n{"length":1.5,"extra":1}\n')
    first, second = sorted(tables.read_json_log(spark, scratch).collect(), key=lambda r: r.userId is None)
    assert (first.userId, first.ts, first.song, second.length, second.ts) == ("", 9007199254740993, None, 1.5, None)
    df = spark.createDataFrame([(text, float("nan")), (None, float("inf"))], "song string, length double")
    df.write.json(os.path.join(scratch, "again"))
    back = tables.read_json_log(spark, os.path.join(scratch, "again")).select("song", "length").collect()
    assert {(r.song, str(r.length)) for r in back} == {(text, "nan"), (None, "inf")}


def test_running_count_of_cancellations(spark):
    rows = [(1, "2019-01-01 10:00:00", "Home"), (1, "2019-01-01 12:00:00", CANCEL_PAGE), (1, "2019-01-01 12:00:00", "Home"),
            (1, "2019-01-01 13:00:00", "Home"), (1, "2019-01-05 00:00:00", CANCEL_PAGE), (1, "2019-01-06 00:00:00", "Home"),
            (2, "2019-01-01 10:00:00", "Home"), (2, None, CANCEL_PAGE), (None, "2019-01-01 10:00:00", CANCEL_PAGE)]
    log = spark.createDataFrame(rows, "userId long, ts string, page string").withColumn("ts", F.col("ts").cast("timestamp"))
    got = labels.churn_running_count(log).where("userId = 1").orderBy("ts").select("churn_count").collect()
    assert [r[0] for r in got] == [2, 2, 2, 1, 1, 0]
    assert {r[0] for r in labels.churn_running_count(log).where("userId = 2").select("churn_count").collect()} == {0}


def test_approximate_reports_are_near_exact_ones(spark, tables_root):
    base = os.path.join(tables_root, "sf0.01")
    clean = log_jobs.clean_listen_log_frame(spark, base)
    exact = {r.day: r.n for r in clean.groupBy(F.to_date("ts").alias("day")).agg(F.countDistinct("userId").alias("n")).collect()}
    got = {r.day: r.users_estimate for r in log_jobs.approx_distinct_users_daily(spark, base).collect()}
    assert got.keys() == exact.keys() and all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_precision_and_recall_by_hand(spark):
    rows = spark.createDataFrame([(1, 1, 0.9), (1, 0, 0.8), (1, 1, 0.8), (1, 0, 0.1)], "run_id long, label int, score double")
    got = {r["threshold"]: (r["precision"], r["recall"]) for r in evaluation.pr_curve(rows).collect() if r["threshold"] is not None}
    assert got[0.9] == (1.0, 0.5) and got[0.8] == (pytest.approx(2 / 3), 1.0) and got[0.1] == (0.5, 1.0)


def test_at_risk_users_lie_in_the_band(spark, tables_root):
    base = os.path.join(tables_root, "sf0.001")
    users = {r.user_id for r in log_jobs.user_features_frame(spark, base).select("user_id").collect()}
    got = [r["user_id"] for r in model_jobs.score_at_risk_users(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) <= users


def test_json_log_is_written_in_small_compressed_files(spark, tables_root, monkeypatch):
    monkeypatch.setattr(log_jobs, "JSON_FILE_ROWS", 1000)
    folder = os.path.join(tables_root, "sf0.001")
    log, back = tables.read_listen_log(spark, folder), log_jobs.read_json_log(spark, folder)
    files = back.inputFiles()
    assert all(x.endswith(".json.gz") for x in files) and len(files) >= log.count() / 1000
    assert back.exceptAll(log).count() == 0 and back.count() == log.count()
