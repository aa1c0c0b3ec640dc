import gzip
import hashlib

from pyspark.sql import functions as F

from churnlens.llm import warc
from churnlens.llm.storage import resolved

BIG = "<p>" + "é" * 60 + "</p>"
ROWS = [(1, "http://A.example.com/x?q=1", BIG), (2, "http://b.example.com/", BIG), (3, None, BIG), (4, None, None),
        (5, "no scheme", ""), (6, "http://a.example.com/x?q=1", "short"), (7, "http://é.org/\r\n\x00 z", "short"),
        (8, "http://b.example.com/", "x" * 100), (9, "http://b.example.com/", "x" * 99), (10, "", "x" * 99),
        (11, "http://c.org/", "\r\n\r\nWARC/1.1\r\n\r\n" * 9000), (0, "http://z.org", "x" * 100)]


def pages(spark):
    return spark.createDataFrame([(*r, "t", 1) for r in ROWS],
                                 "page_id long, url string, html string, record_type string, offset int").repartition(3)


def expected():
    first, rows = {}, []
    for page, _, html in sorted(ROWS, key=lambda r: r[0]):
        data = (html or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        whole = first.setdefault(digest, page) if len(data) >= 100 else page
        rows.append((page, len(data), digest, *(("response", None) if whole == page else ("revisit", whole))))
    return rows


def test_pages_come_back(spark, monkeypatch):
    assert sorted(tuple(r) for r in warc.archived_pages(pages(spark)).collect()) == expected()
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    assert sorted(tuple(r) for r in warc.archived_pages(pages(spark)).collect()) == expected()
    assert warc.archived_pages(pages(spark).limit(0)).count() == 0


def test_look_up_reads_only_the_wanted_pages(spark, scratch):
    captures = warc.write_archives(pages(spark), scratch)
    directory = warc.write_index(captures, scratch)
    keys = spark.createDataFrame([("com,example,b)/",), ("com,example,bb)/",), ("zz",)], "url_key string")
    records = warc.read_records(warc.look_up(keys, directory)).collect()
    assert {r.page_id for r in records} == {2, 8, 9}
    assert bytes(next(r.payload for r in records if r.page_id == 9)) == b"x" * 99


def test_archives_are_plain_warc_files(spark, scratch):
    names = [r.file for r in warc.write_archives(pages(spark), scratch).select("file").distinct().collect()]
    text = b""
    for name in names:
        system, path = resolved(name)
        text += gzip.decompress(system.open_input_file(path).read())
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(ROWS)


def test_url_keys_sort_by_domain(spark):
    got = [r[0] for r in pages(spark).orderBy("page_id").select(warc.url_key(F.col("url"))).collect()]
    assert got[1] == "com,example,a)/x?q=1" and got[3] == "" and got[0] == "org,z)"


def test_rows_that_share_an_id(spark):
    rows = [(1, None, BIG), (2, None, BIG), (2, None, BIG), (2, None, "y" * 200), (3, None, "z" * 100), (3, None, "z" * 100)]
    got = warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.payload_bytes, r.refers_to or 0) for r in got) == \
        [(1, 127, 0), (2, 127, 1), (2, 127, 1), (2, 200, 0), (3, 100, 0), (3, 100, 0)]
