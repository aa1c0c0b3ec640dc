"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

import os

from churnlens.operators import ingest, upserts
from churnlens.schema import LOG_LINES_SCHEMA
from churnlens.streaming import pipelines as sp

# Made-up delivered lines; the third delivery repeats the first file in full.
ROW = ('{"ts":%d,"userId":"%d","sessionId":%d,"page":"%s","itemInSession":%d,"level":"paid",'
       '"artist":"Artist %d","length":180.0,"registration":1530403200000}')


def delivery(file_name, users, base_ts, page="NextSong"):
    return [(file_name, i + 1, ROW % (base_ts + 1000 * i, u, u * 10, page, i, u % 3))
            for i, u in enumerate(users)]


def write_delivery(spark, folder, name, rows):
    spark.createDataFrame(rows, LOG_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_stream_resumes_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    first = delivery("incoming/2019-01-01/00/a.jsonl", [1, 2, 3], 1546300800000)
    second = delivery("incoming/2019-01-01/01/b.jsonl", [2, 4], 1546304400000, page="Cancellation Confirmation")
    write_delivery(spark, landing, "d1", first)
    sp.start_ingest(spark, landing + "/*", out).awaitTermination()
    write_delivery(spark, landing, "d2", second)
    write_delivery(spark, landing, "d3", first)
    sp.start_ingest(spark, landing + "/*", out).awaitTermination()
    got = sorted((r.file_name, r.line_no) for r in sp.ingested_rows(spark, out).collect())
    batch, _, _ = ingest.ingest_lines(spark.createDataFrame(first + second, LOG_LINES_SCHEMA))
    assert got == sorted((r.file_name, r.line_no) for r in batch.collect())


def test_aggregate_stream_updates_late_keys(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folder = os.path.join(scratch, "agg")
    early = delivery("incoming/2019-01-01/00/a.jsonl", [1, 1, 2], 1546300800000)
    late = delivery("incoming/2019-01-03/00/c.jsonl", [1], 1546300900000)
    write_delivery(spark, landing, "d1", early)

    def run():
        sp.start_partials(spark, landing + "/*", folder, sp.session_span_aggregate).awaitTermination()

    run()
    write_delivery(spark, landing, "d2", late)
    write_delivery(spark, landing, "d3", early)
    run()
    table = sp.merged_session_spans(sp.read_partials(spark, folder))
    got = {(r.user_id, r.session_id): r.events for r in table.collect()}
    assert got == {(1, 10): 3, (2, 20): 1}


def test_alerts_are_emitted_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folder = os.path.join(scratch, "alerts")
    rows = delivery("incoming/2019-01-01/00/a.jsonl", [5], 1546300800000, page="Cancellation Confirmation")
    again = [("incoming/2019-01-02/00/b.jsonl", 9, rows[0][2])]
    write_delivery(spark, landing, "d1", rows)
    sp.start_alerts(spark, landing + "/*", folder).awaitTermination()
    write_delivery(spark, landing, "d2", again)
    sp.start_alerts(spark, landing + "/*", folder).awaitTermination()
    alerts = sp.alerts_table(spark, folder).collect()
    assert len(alerts) == 1 and alerts[0].tenure_days == 184
    assert alerts[0].user_id == 5 and alerts[0].cancelled_at is not None


def test_replayed_batch_adds_nothing(spark, scratch):
    ledger = ingest.DeliveryLedger(spark, scratch)
    batch = spark.createDataFrame(delivery("incoming/2019-01-01/00/a.jsonl", [1, 2], 1546300800000), LOG_LINES_SCHEMA)
    for _ in range(2):
        ledger.apply(batch, ingest.ingest_tables)
    assert ledger.table("clean").count() == 2


def test_labels_are_upserted_and_never_go_back(spark, scratch):
    landing, folder, target = (os.path.join(scratch, x) for x in ("landing", "stream", "labels"))
    cancel = delivery("incoming/2019-01-01/00/a.jsonl", [1, 2], 1546300800000, page="Cancellation Confirmation")
    later = delivery("incoming/2019-01-02/00/b.jsonl", [1, 3], 1546387200000)
    for name, rows in (("d1", cancel), ("d2", later), ("d3", cancel)):
        write_delivery(spark, landing, name, rows)
        sp.start_label_updates(spark, landing + "/*", folder, target).awaitTermination()
    rows = {r.user_id: r for r in upserts.read_keyed(spark, target).collect()}
    assert {u: r.churned for u, r in rows.items()} == {1: 1, 2: 1, 3: 0}
    assert rows[1].last_event_ts > rows[1].first_cancel_ts and rows[3].first_cancel_ts is None
    assert upserts.read_keyed(spark, target).count() == 3
