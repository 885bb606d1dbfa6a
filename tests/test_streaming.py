"""Streaming jobs driven by a scripted sequence of micro-batches.

Each batch is one small file of made-up topic records; the source reads one
file per trigger, so batch boundaries are fixed. Rows are ``visitor@second``
views, with a 20 s watermark and 10 s windows.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from cartflow.operators.metrics import event_rate, event_totals
from cartflow.schema import  TOPIC_RECORD
from cartflow.session import new_run_dir
from cartflow.sources.topic import file_records_stream
from cartflow.sources.views import ViewStore
from cartflow.streaming import pipelines

EPOCH = dt.datetime(1970, 1, 1)

# visitor, event second (None: no time in the message)
SCRIPT = [
    [("a", 100), ("a", 100), ("b", 105), ("n", None)],
    [("a", 100), ("c", 200)],
    [("d", 101)],
    [("e", 102), ("g", 180), ("h", 181), ("f", 300)],
]


def _payload(visitor, second):
    msg = {"itemid": "1", "visitorid": visitor, "event": "view"}
    if second is not None:
        msg["timestamp"] = second * 1000
    return json.dumps(msg).encode()


def _drop_batch(spark, folder, index, rows):
    records = [(None, _payload(v, s), "t", 0, index * 100 + i, EPOCH, 0)
               for i, (v, s) in enumerate(rows)]
    spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.parquet(f"{folder}/b{index}")
    time.sleep(1.1)


def _stream(spark, folder):
    return file_records_stream(spark, f"{folder}/*", max_files_per_trigger=1)


@pytest.fixture()
def run(spark):
    return new_run_dir(spark, "test")


def _store(spark, run, name="views"):
    return ViewStore(spark, f"{run}/{name}", database=f"t_{run.rsplit('-', 1)[-1]}_{name}")


def test_split_window_is_counted_once_and_late_rows_drop(spark, run):
    for i, rows in enumerate(SCRIPT):
        _drop_batch(spark, f"{run}/in", i, rows)
    store = _store(spark, run)
    clean = pipelines.clean_events(_stream(spark, f"{run}/in"))
    q = pipelines.start_view_sink(event_rate(clean), store, "event_rate", f"{run}/ck", None,
                                  "update")
    q.awaitTermination()
    got = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): r.n_view
           for r in store.resolve("event_rate").collect()}
    assert got == {100: 3, 180: 1, 200: 1, 300: 1}
    # e@102 and g@180 (exactly on the watermark) are dropped by dedup.
    assert pipelines.rows_dropped_as_late(q) >= 2


def _totals(spark, run, batches_per_run):
    store = _store(spark, run)
    done = 0
    for count in batches_per_run:
        for i in range(done, done + count):
            _drop_batch(spark, f"{run}/in", i, SCRIPT[i])
        done += count
        clean = pipelines.clean_events(_stream(spark, f"{run}/in"))
        q = pipelines.start_view_sink(event_totals(clean), store, "event_totals", f"{run}/ck",
                                      None, "complete")
        q.awaitTermination()
    return {r.event: r.event_count for r in store.resolve("event_totals").collect()}


def test_restart_from_checkpoint_equals_one_run(spark):
    # Stop after the third batch, when the watermark is steady. Stopping right
    # after a watermark jump would add a no-data batch, which moves the late
    # cut-off one batch earlier: d@101, 99 s behind, would then count as late.
    once = _totals(spark, new_run_dir(spark, "once"), [4])
    restarted = _totals(spark, new_run_dir(spark, "twice"), [3, 1])
    # a, b, c, d, h, f survive; the row without a time is rejected by decode.
    assert once == restarted == {"view": 6}


def test_retried_snapshot_batch_adds_nothing(spark, run):
    store = _store(spark, run)
    totals = spark.createDataFrame([("view", 5), ("addtocart", 2)], "event string, event_count long")
    store.write_batch("event_total_snapshots", pipelines.snapshot_rows(totals, 0), 0)
    first = sorted(r.id for r in store.log("event_total_snapshots").collect())
    store.write_batch("event_total_snapshots", pipelines.snapshot_rows(totals, 0), 0)
    again = sorted(r.id for r in store.log("event_total_snapshots").collect())
    assert first == again and len(set(first)) == 2
    store.write_batch("event_total_snapshots", pipelines.snapshot_rows(totals, 1), 1)
    assert store.log("event_total_snapshots").select("id").distinct().count() == 4


def test_late_rows_are_counted_over_the_whole_run(spark, run):
    # Each batch is 100 s ahead of the one before and brings two late events; only the last report is kept.
    for i in range(4):
        _drop_batch(spark, f"{run}/topic", i, [("a", 1000 + 100 * i), ("b", 10 + i), ("c", 20 + i)])
    late, kept = pipelines.LateRows(), "spark.sql.streaming.numRecentProgressUpdates"
    spark.streams.addListener(late)
    spark.conf.set(kept, "1")
    try:
        q = pipelines.start_parquet_sink(pipelines.clean_events(_stream(spark, f"{run}/topic")), f"{run}/out", f"{run}/ck", None)
        q.awaitTermination()
        # The watermark that follows from a batch holds from the next but one on, unless an empty batch lies between.
        arrived = spark.read.parquet(f"{run}/out").count()
        assert late.of(q) == 12 - arrived > pipelines.rows_dropped_as_late(q)
    finally:
        spark.conf.unset(kept)
        spark.streams.removeListener(late)
