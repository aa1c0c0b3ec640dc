"""Streams that keep per-user tables current: batches, repeats, stops and late events do not change the result."""

import os
from collections import defaultdict
from datetime import timedelta, timezone

import pytest
from small_log import SCHEMA, small_log
from test_streaming import ROW, write_delivery

from churnlens.operators import upserts
from churnlens.plans import log_jobs, stream_jobs
from churnlens.streaming import pipelines as sp

CANCEL, IDLE = "Cancellation Confirmation", timedelta(days=7)


def plain_silences(history, delivered):
    """Silences from all events of each user, which are (user, time, page)."""
    times, gone = defaultdict(set), {}
    for user in {x[0] for x in history}:
        times[user].add(max(t for u, t, _ in history if u == user))
    for user, t, _ in delivered:
        times[user].add(t)
    for user, t, page in history + delivered:
        if page == CANCEL:
            gone[user] = min(t, gone.get(user, t))
    now, found = max(t for _, t, _ in history + delivered), set()
    for user, own in times.items():
        own = sorted(own)
        for since, back in zip(own, [*own[1:], None]):
            if (back or now) - since >= IDLE and not (user in gone and since >= gone[user]):
                found.add((user, since, back))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_silences_in_any_batches(spark, scratch, seed):
    landing, folder = os.path.join(scratch, "landing"), os.path.join(scratch, "silences")
    history = small_log(seed, users=10, events=60, days=30)
    events = [(x.userId, x.ts + timedelta(days=20), x.page) for x in small_log(seed + 10, users=14, events=70, days=60)]
    lines = [("incoming/2019-01-01/00/a.jsonl", i + 1, ROW % (t.timestamp() * 1000, user, 1, page, i, 1))
             for i, (user, t, page) in enumerate(events)]
    log = spark.createDataFrame(history, SCHEMA)
    for k, some in enumerate((lines[::3], lines[1::3], lines[::2], lines)):  # repeats, and late events
        write_delivery(spark, landing, f"d{k}", some)
        if k != 1:  # the second and third delivery come in one run
            sp.start_silence_alerts(spark, landing + "/*", folder, log, max_files_per_trigger=1).awaitTermination()
            seen = {x[1] for d in (lines[::3], lines[1::3], lines[::2], lines)[:k + 1] for x in d}
            want = plain_silences([(x.userId, x.ts, x.page) for x in history], [events[i - 1] for i in seen])
            got = {(r.user_id, *(x and x.astimezone(timezone.utc) for x in (r.silent_since, r.returned_at)))
                   for r in sp.silence_alerts(spark, folder).collect()}
            assert got == want and len(want) > 3


def test_a_seed_that_stopped_part_way_is_written_again(spark, scratch, tables_root):
    base = f"{tables_root}/sf0.001"
    whole = stream_jobs.stream_churn_label_updates(spark, base, os.path.join(scratch, "whole"))
    labels = os.path.join(scratch, "stopped", "labels")
    some = sp.churn_label_aggregate(log_jobs.clean_listen_log_frame(spark, base)).limit(2)
    upserts.write_keyed(spark, some, labels)  # a part of the table, without the mark that it is whole
    again = stream_jobs.stream_churn_label_updates(spark, base, os.path.join(scratch, "stopped"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    os.makedirs(os.path.join(scratch, "empty", "labels"))
    assert stream_jobs.stream_churn_label_updates(spark, base, os.path.join(scratch, "empty")).count() == whole.count()
