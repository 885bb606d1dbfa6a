"""Streaming building blocks shared by the live jobs.

The cleaned event stream is decode -> valid events -> one event-time
watermark -> stateful dedup on visitor and event time. The watermark bounds
the dedup state: a key older than the watermark can no longer repeat, so its
state is evicted, and rows at or before the watermark are dropped as late.
Every aggregate the jobs start is a single aggregate on top of that stream,
so a window split over micro-batches is updated in state, never summed twice.
"""

from __future__ import annotations

import threading
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from cartflow.functions.columns import stable_uuid
from cartflow.operators.decode import decode_messages, valid_events
from cartflow.sources.views import ViewStore

DEFAULT_WATERMARK = "20 seconds"
DEDUP_KEYS = ("visitor_id", "event_ts")


def clean_events(records: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Topic records -> valid, deduplicated events, with the watermark set.

    Rejected records are not here; :func:`cartflow.operators.decode.quarantine`
    over the same records gives them. The watermark comes after the validity
    filter, so it is driven by valid event times only.
    """
    events = valid_events(decode_messages(records))
    return (events.withWatermark("event_ts", watermark)
            .dropDuplicates(list(DEDUP_KEYS)))


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger`` is an interval such as ``"10 seconds"``; ``None`` processes
    all available input and stops (backfills and tests)."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_parquet_sink(rows: DataFrame, path: str, checkpoint: str, trigger: str | None,
                       partition_by: tuple[str, ...] = (), name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet at ``path``; the file sink's log makes each
    micro-batch visible exactly once, also after a restart."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def start_view_sink(rows: DataFrame, store: ViewStore, view: str, checkpoint: str,
                    trigger: str | None, output_mode: str,
                    name: str | None = None) -> StreamingQuery:
    """Log each micro-batch of ``rows`` into ``view`` under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(view, batch, batch_id)

    writer = (rows.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def snapshot_rows(totals: DataFrame, batch_id: int,
                  view: str = "event_total_snapshots") -> DataFrame:
    """Stamp one micro-batch's running totals as snapshot rows.

    Ids derive from the view, the batch id and the event type, so a retried
    batch reproduces the ids it wrote before.
    """
    return totals.select(
        stable_uuid(F.lit(view), F.lit(int(batch_id)), F.col("event")).alias("id"),
        "event", F.col("event_count").cast("long").alias("event_count"),
        F.current_timestamp().alias("snapshot_ts"))


def start_snapshot_sink(totals: DataFrame, store: ViewStore, checkpoint: str,
                        trigger: str | None, view: str = "event_total_snapshots",
                        name: str | None = None) -> StreamingQuery:
    """Append each micro-batch's complete totals to the snapshot view.

    Every batch with records adds a snapshot, even if no total changed. The
    batches that Spark runs without data, to advance the watermark, are
    turned off for this query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(view, snapshot_rows(batch, batch_id, view), batch_id)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return start_without_idle_batches(totals.sparkSession, with_trigger(writer, trigger))


def start_without_idle_batches(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that runs no batches without data."""
    conf, key = spark.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(key)
    conf.set(key, "false")  # the query copies the settings as it starts
    try:
        return writer.start()
    finally:
        conf.set(key, before)


def run_until_done(queries: list[StreamingQuery], poll_seconds: int = 5) -> None:
    """Wait for all ``queries``; when one fails, stop the others and re-raise."""
    try:
        while True:
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                for q in queries:  # one may have failed since it was looked at
                    if q.exception() is not None:
                        raise q.exception()
                return
            active[0].awaitTermination(poll_seconds)
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def _dropped(progress: StreamingQueryProgress) -> int:
    return sum(int(op.numRowsDroppedByWatermark or 0) for op in progress.stateOperators or [])


def rows_dropped_as_late(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent batches.

    Spark drops rows at or before the watermark silently; this surfaces the
    count from the progress reports that the query still keeps.
    :class:`LateRows` counts over a whole run.
    """
    return sum(map(_dropped, query.recentProgress))


class LateRows(StreamingQueryListener):
    """Counts the rows that queries drop as late, from their first batch on.

    Add it before the queries start: ``spark.streams.addListener(late)``.
    """

    def __init__(self) -> None:
        self._dropped: Counter = Counter()
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._dropped[str(event.progress.runId)] += _dropped(event.progress)

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def of(self, query: StreamingQuery, wait_seconds: float = 30) -> int:
        """The count of one run of ``query``. Once it has stopped, its last reports are waited for."""
        if not query.isActive:
            self._ended[str(query.runId)].wait(wait_seconds)
        return self._dropped[str(query.runId)]
