"""Small made-up rows that pin tie-breaking, labels and NULL handling."""

from datetime import datetime

from pyspark.sql import functions as F

from churnlens.operators import features, profiling, segments

LOG = ("userId bigint, sessionId bigint, itemInSession bigint, ts timestamp, level string, "
       "location string, gender string, userAgent string, page string")


def test_latest_value_ties(spark):
    t = datetime(2018, 12, 1, 10, 0, 0)
    rows = [
        # user 1: two rows share the latest (ts, session, item); NULL level wins the tie.
        (1, 5, 3, t, "free", "A, X", "F", None, "Home"),
        (1, 5, 3, t, None, "B, Y", "F", None, "Home"),
        (1, 4, 9, t, "paid", "C, Z", "M", None, "Home"),
        # user 2: a NULL position ranks below any number.
        (2, 5, None, t, "paid", "D, W", "M", None, "Home"),
        (2, 5, 0, t, "free", "E, V", "F", None, "Home"),
    ]
    log = spark.createDataFrame(rows, LOG)
    level = {r.user_id: r.level for r in features.latest_value(log, "level").collect()}
    metro = {r.user_id: r.metropolitan_area for r in features.latest_value(log, "metropolitan_area").collect()}
    assert level == {1: None, 2: "free"}
    assert metro == {1: "A", 2: "E"}


def test_most_frequent_ties_to_smallest(spark):
    chrome = "Mozilla/5.0 (Windows NT 10.0) Chrome/70.0 Safari/537.36"
    firefox = "Mozilla/5.0 (X11; Linux x86_64; rv:63.0) Gecko/20100101 Firefox/63.0"
    t = datetime(2018, 12, 1)
    rows = [(1, 1, i, t, "free", None, None, ua, "Home") for i, ua in enumerate([firefox, chrome])]
    log = spark.createDataFrame(rows, LOG)
    assert features.most_frequent(log, "browser").first().browser == "Chrome"
    assert features.most_frequent(log, "is_computer").first().is_computer == 1


def test_top_category_labels(spark):
    long_value = "A" * 25
    exact = "B" * 20
    df = spark.createDataFrame([(v,) for v in [long_value, long_value, exact, None, "short"]], "v string")
    got = {r.rank: (r.value, r.label, r["count"]) for r in profiling.top_categories(df, "v", 10, 20).collect()}
    assert got[1] == (long_value, "A" * 20 + "...", 2)
    assert got[2] == (None, "None", 1)
    assert got[3] == (exact, "B" * 20 + "...", 1)
    assert got[4] == ("short", "short", 1)


def test_null_segment_is_its_own_row(spark):
    matrix = spark.createDataFrame([(1, 1, None), (2, 0, None), (3, 0, "paid"), (4, 1, "paid"), (5, 0, "free")],
                                   "user_id bigint, churned int, level string")
    rows = {r.value: (r.churned, r.stayed) for r in segments.churn_by_segment(matrix, "level").collect()}
    assert rows == {None: (1, 1), "paid": (1, 1), "free": (0, 1)}
    shares = segments.churn_share_by_segment(segments.churn_by_segment(matrix, "level"))
    assert all(abs(r.churned_pct + r.stayed_pct - 100) < 1e-9 for r in shares.collect())
    ranked = segments.rank_segments(shares).where(F.col("order_by") == "label").orderBy("position")
    assert [r.value for r in ranked.collect()] == [None, "free", "paid"]
