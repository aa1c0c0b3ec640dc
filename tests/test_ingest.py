"""Exactly-once ingestion: repeated files, quarantine, and a run that stops part way."""

import re

import pytest

from churnlens.operators import ingest
from churnlens.schema import LOG_LINES_SCHEMA
from churnlens.sources.json_lines import parse_log_lines, quarantined_lines

# Made-up deliveries: two files, one line truncated, one empty, one with an unknown field.
GOOD = ('{"ts":1546300800000,"userId":"%d","sessionId":%d,"page":"NextSong","itemInSession":%d,'
        '"level":"free","artist":"Bj\\u00c3\\u00b6rk","length":"200.5","status":200}')
FILE_A = [("incoming/2019-01-01/00/c0-events.jsonl", i + 1, GOOD % (7, 1, i)) for i in range(4)]
FILE_A.append(("incoming/2019-01-01/00/c0-events.jsonl", 5, '{"ts":15463008'))
FILE_B = [("incoming/2019-01-02/00/c1-events.jsonl", 1, GOOD % (8, 2, 0)),
          ("incoming/2019-01-02/00/c1-events.jsonl", 2, ""),
          ("incoming/2019-01-02/00/c1-events.jsonl", 3, '{"userId":9,"sessionId":"3","appVersion":"1"}'),
          ("incoming/2019-01-02/00/c1-events.jsonl", 4, '{"userId":"","sessionId":3}')]


def lines(spark, rows):
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def test_parse_and_clean_values(spark):
    clean, quarantine, parsed = ingest.ingest_lines(lines(spark, FILE_A + FILE_B))
    rows = clean.orderBy("file_name", "line_no").collect()
    assert len(rows) == 6
    assert rows[0].artist == "Björk" and rows[0].length == 200.5 and rows[0].status == "200"
    assert rows[-1].userId == 9 and rows[-1].sessionId == 3
    assert quarantine.count() == 2
    report = ingest.ingest_report(parsed).first()
    assert (report.lines_read, report.lines_parsed, report.lines_quarantined, report.rows_dropped) == (9, 7, 2, 1)


def keys(df):
    return sorted((r.file_name, r.line_no) for r in df.collect())


def test_a_stopped_attempt_is_done_again(spark, scratch):
    ledger = ingest.DeliveryLedger(spark, scratch)
    ledger.apply(lines(spark, FILE_A), ingest.ingest_tables)

    def stopped(fresh):
        tables = ingest.ingest_tables(fresh)
        return {"clean": tables["clean"], "quarantine": tables["quarantine"], "report": fresh.selectExpr("raise_error('stop')")}
    with pytest.raises(Exception, match="stop"):
        ledger.apply(lines(spark, FILE_B), stopped)
    assert len(keys(ledger.table("clean"))) == 4
    # Another file comes first, then the one that stopped, then everything again.
    file_c = [("incoming/2019-01-03/00/c0-events.jsonl", 1, GOOD % (3, 3, 0))]
    for rows in (file_c, FILE_B + FILE_A, FILE_A + FILE_B + FILE_B + file_c):
        ledger.apply(lines(spark, rows), ingest.ingest_tables)
    found = keys(ledger.table("clean"))
    assert len(found) == len(set(found)) == 7
    assert keys(ledger.table("quarantine")) == [(FILE_A[0][0], 5), (FILE_B[0][0], 2)]


def test_a_file_that_comes_again_with_more_lines_adds_those(spark, scratch):
    ledger = ingest.DeliveryLedger(spark, scratch)
    ledger.apply(lines(spark, FILE_A[:2]), ingest.ingest_tables)
    ledger.apply(lines(spark, FILE_A), ingest.ingest_tables)
    assert [k[1] for k in keys(ledger.table("clean"))] == [1, 2, 3, 4]


def test_only_the_lines_own_days_are_looked_up(spark, scratch, capsys):
    ledger = ingest.DeliveryLedger(spark, scratch)
    ledger.apply(lines(spark, FILE_A + FILE_B), ingest.ingest_tables)
    ledger.unseen(lines(spark, FILE_B)).explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ = 2019-01-02", plan)


def test_json_white_space_and_trailing_content(spark):
    one = GOOD % (7, 1, 0)
    rows = [one + "\r", "\t" + one + " \r\n", one + one, one + " " + one, one + "," + one, one + "x", "\r", "[]", "null", None]
    parsed = parse_log_lines(lines(spark, [("f", i, x) for i, x in enumerate(rows)]))
    assert sorted(r.line_no for r in parsed.where("_ok").collect()) == [0, 1]
    reasons = {r.line_no: r.reason for r in quarantined_lines(parsed).collect()}
    assert {i for i, x in reasons.items() if x == "empty"} == {6, 9} and len(reasons) == 8
