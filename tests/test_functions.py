"""Column expressions: text repair, agents, locations and time keys."""

from datetime import datetime

from pyspark.sql import functions as F

from churnlens.functions.agents import agent_attributes
from churnlens.functions.location import metropolitan_area, state
from churnlens.functions.text import repair_text, transcode
from churnlens.functions.timefns import cohort_month, epoch_ms_to_timestamp, year_week

# Mis-encoded inputs are made up for the test: UTF-8 bytes read as Latin-1, once and twice.
REPAIR_CASES = [
    ("Bj\xc3\x83\xc2\xb6rk", "Björk"),
    ("Bj\xc3\xb6rk", "Björk"),
    ("Björk", "Björk"),
    ("日本", "日本"),
    ("", ""),
    (None, None),
    ("plain ascii", "plain ascii"),
]


def test_repair_restores_once_and_twice_mis_encoded_text(spark):
    df = spark.createDataFrame([(a,) for a, _ in REPAIR_CASES], "s string")
    got = [r[0] for r in df.select(repair_text("s")).collect()]
    assert got == [b for _, b in REPAIR_CASES]


def test_single_pass_and_unchanged_values(spark):
    df = spark.createDataFrame([("Bj\xc3\x83\xc2\xb6rk",), ("日本",), ("abc",)], "s string")
    got = [r[0] for r in df.select(transcode("s")).collect()]
    assert got == ["Bj\xc3\xb6rk", "日本", "abc"]


def test_repair_undoes_corruption_roundtrip(spark):
    # Made-up names with Latin-1 letters, corrupted by encoding as UTF-8 and reading as Latin-1.
    names = ["Björk", "Sigur Rós", "Beyoncé", "Mötley Crüe", "Zoë"]
    once = [n.encode("utf-8").decode("latin-1") for n in names]
    twice = [n.encode("utf-8").decode("latin-1") for n in once]
    df = spark.createDataFrame([(x,) for x in names + once + twice], "s string")
    got = [r[0] for r in df.select(repair_text("s")).collect()]
    assert got == names * 3


AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 Chrome/70.0 Safari/537.36",
     "Chrome", "Windows", "Other", 0, 0, 1),
    ("Mozilla/5.0 (X11; Ubuntu; Linux x86_64; rv:63.0) Gecko/20100101 Firefox/63.0",
     "Firefox", "Ubuntu", "Other", 0, 0, 1),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_14) AppleWebKit/605.1 Version/12.0 Safari/605.1",
     "Safari", "Mac OS X", "Mac", 0, 0, 1),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 12_0 like Mac OS X) Version/12.0 Mobile/15E148 Safari/604.1",
     "Mobile Safari", "iOS", "iPhone", 1, 0, 0),
    ("Mozilla/5.0 (iPad; CPU OS 12_0 like Mac OS X) Version/12.0 Mobile/15E148 Safari/604.1",
     "Mobile Safari", "iOS", "iPad", 0, 1, 0),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "IE", "Windows", "Other", 0, 0, 1),
    ("Mozilla/5.0 (Linux; Android 9; SM-T820) AppleWebKit/537.36 Chrome/70.0 Safari/537.36",
     "Chrome", "Android", "Other", 0, 1, 0),
    ("Mozilla/5.0 (Linux; Android 9) AppleWebKit/537.36 Chrome/70.0 Mobile Safari/537.36",
     "Chrome", "Android", "Other", 1, 0, 0),
    ("unknown-client/1.0", "Other", "Other", "Other", 0, 0, 0),
    ("", "Other", "Other", "Other", 0, 0, 0),
    (None, "Other", "Other", "Other", 0, 0, 0),
]


def test_agent_rules(spark):
    df = spark.createDataFrame([(a[0],) for a in AGENTS], "ua string")
    attrs = agent_attributes(F.col("ua"))
    names = ["browser", "os", "device", "is_phone", "is_tablet", "is_computer"]
    got = [tuple(r) for r in df.select("ua", *[attrs[n].alias(n) for n in names]).collect()]
    assert got == AGENTS


def test_location_split(spark):
    df = spark.createDataFrame([("Redvale, CA",), ("Northport-Lakeside, NY-NJ",), ("Nowhere",),
                                ("A, B, C",), (None,)], "loc string")
    got = [tuple(r) for r in df.select(metropolitan_area("loc"), state("loc")).collect()]
    assert got == [("Redvale", " CA"), ("Northport-Lakeside", " NY-NJ"), ("Nowhere", None),
                   ("A", " B"), (None, None)]


def test_epoch_floor_and_week_keys(spark):
    ms = [1546300799999, 1545645600900, 1546300740000, 1546300860000, 1545645900100]
    df = spark.createDataFrame([(m,) for m in ms], "ms bigint").select(epoch_ms_to_timestamp("ms").alias("t"))
    rows = df.select("t", year_week(F.col("t")).alias("wk"), year_week(F.col("t"), iso=True).alias("iso"),
                     cohort_month(F.col("t")).alias("m")).collect()
    assert rows[0].t == datetime(2018, 12, 31, 23, 59, 59)
    assert rows[1].t == datetime(2018, 12, 24, 10, 0, 0)
    assert [r.wk for r in rows] == ["2018-1", "2018-52", "2018-1", "2019-1", "2018-52"]
    assert rows[0].iso == "2019-1"
    assert rows[0].m == "2018-12"
