"""Every cartflow job as one call over a folder of tables.

Each function takes a session and a tables folder (``<dir>/<name>.parquet``
per table) and returns a DataFrame. Batch reports read the archive
(``shop_events``), the topic export (``event_messages``), the producer input
(``seed_events``) or the stored views (``total_snapshots``,
``rate_updates``). Streaming reports read a table as a stream that
processes all available input and stops, write to real sinks below the
session's shared checkpoint folder, and return what those sinks hold.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartflow.operators import cohorts, decode, dedup, metrics, mining, recommend, serving, sessions
from cartflow.plans.batch_refresh import refresh_batch_views
from cartflow.plans.migration import migrate_archive
from cartflow.schema import ARCHIVED_EVENT, LEGACY_ARCHIVE_PARTITIONED, LEGACY_ARCHIVE_ROW, SEED_EVENT
from cartflow.session import new_run_dir
from cartflow.sources import archive, topic
from cartflow.sources.tables import read_table, spread, stream_table, table_path
from cartflow.sources.views import ViewStore, latest_by_batch
from cartflow.streaming import jobs, pipelines, shop

SHOP_EVENTS = "shop_events"
EVENT_MESSAGES = "event_messages"


# --- inputs -----------------------------------------------------------------

def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHOP_EVENTS, LEGACY_ARCHIVE_ROW)


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.legacy_events(archive_rows(spark, tables_dir))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported topic, spread over the cluster before decoding."""
    return spread(topic.file_records(spark, table_path(tables_dir, EVENT_MESSAGES)))


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported topic as a stream, in the splits of its files."""
    return topic.file_records_stream(spark, table_path(tables_dir, EVENT_MESSAGES))


def run_store(spark: SparkSession, run_dir: str) -> ViewStore:
    """A view store of its own for one run, in a catalog database of its own."""
    return ViewStore(spark, f"{run_dir}/views", database=f"cartflow_{uuid.uuid4().hex[:12]}")


# --- counts and rankings ----------------------------------------------------

def item_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.item_event_counts(archive_events(spark, tables_dir))


def event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.event_totals(archive_events(spark, tables_dir))


def item_event_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.item_event_matrix(archive_events(spark, tables_dir))


def open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.open_carts(archive_events(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cart_abandonment(archive_events(spark, tables_dir))


def top_abandoned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_abandoned(cart_abandonment(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str,
                      as_of: Column | str | None = None) -> DataFrame:
    """The event funnel, stamped with ``as_of`` (default: the run time)."""
    return metrics.conversion_funnel(archive_events(spark, tables_dir), as_of)


def visitor_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.visitor_funnel(archive_events(spark, tables_dir))


def clean_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.clean_conversion_funnel(archive_events(spark, tables_dir),
                                           as_of=metrics.LATEST_EVENT)


def heavy_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.heavy_viewers(archive_events(spark, tables_dir))


def item_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.item_conversion(archive_events(spark, tables_dir))


def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_funnel(archive_events(spark, tables_dir))


def purchase_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.purchase_latency(archive_events(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.visitor_retention(archive_events(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.visitor_sessions(archive_events(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_items(archive_events(spark, tables_dir))


def sql_top_items(spark: SparkSession, tables_dir: str, event_type: str = "view",
                  n: int = 10) -> DataFrame:
    return metrics.top_items_for_type(archive_events(spark, tables_dir), event_type, n)


def window_counts(spark: SparkSession, tables_dir: str, width: str = "30 seconds") -> DataFrame:
    return metrics.window_counts(archive_events(spark, tables_dir), width)


def event_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.event_rate(archive_events(spark, tables_dir))


# --- dedup ------------------------------------------------------------------

def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_events(archive_rows(spark, tables_dir),
                              keys=("visitorid", "timestamp"),
                              order=("event", "itemid", "transactionid"))


def dedup_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_collisions(archive_events(spark, tables_dir))


# --- mining -----------------------------------------------------------------

def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.baskets(archive_events(spark, tables_dir))


def baskets_capped(spark: SparkSession, tables_dir: str, max_events: int = 100) -> DataFrame:
    return mining.capped_baskets(archive_events(spark, tables_dir), max_events)


def _miner(spark: SparkSession, tables_dir: str, min_support: float = 0.005,
           min_confidence: float = 0.2) -> mining.BasketMiner:
    return mining.BasketMiner(baskets(spark, tables_dir), min_support, min_confidence)


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def frequent_itemsets(spark: SparkSession, tables_dir: str,
                      min_support: float = 0.005) -> DataFrame:
    with _miner(spark, tables_dir, min_support) as miner:
        return _written(miner.itemsets(), "frequent_itemsets")


def association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.005,
                      min_confidence: float = 0.2) -> DataFrame:
    with _miner(spark, tables_dir, min_support, min_confidence) as miner:
        return _written(miner.rules(), "association_rules")


def basket_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buyers of the same things also buy, per visitor with purchases."""
    return recommend.from_rules(baskets(spark, tables_dir), association_rules(spark, tables_dir))


def visitor_recommendations_job(spark: SparkSession, tables_dir: str,
                                cutoff: dt.datetime = dt.datetime(2024, 5, 22, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Ten new items for every visitor, learned from the events before ``cutoff``."""
    return recommend.for_visitors(archive_events(spark, tables_dir).where(F.col("event_ts") < F.lit(cutoff)))


# --- decode -----------------------------------------------------------------

def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_messages(topic_records(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.quarantine(topic_records(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.late_events(topic_records(spark, tables_dir))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the producer's input as messages, write them to a text folder,
    and return the published messages."""
    out = f"{new_run_dir(spark, 'publish_events')}/messages"
    topic.publish_to_folder(topic.encode_messages(read_table(spark, tables_dir, "seed_events",
                                                             SEED_EVENT)), out)
    return spark.read.text(out)


# --- archive ----------------------------------------------------------------

def archive_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive rows date-partitioned and scan them back."""
    path = f"{new_run_dir(spark, 'archive_roundtrip')}/archive"
    archive.write_archive(archive_rows(spark, tables_dir), path, mode="errorifexists")
    return archive.read_archive(spark, path, LEGACY_ARCHIVE_PARTITIONED)


def archive_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "archive_migration_job")
    return migrate_archive(archive_rows(spark, tables_dir), f"{run}/archive", f"{run}/rejected")


# --- serving views ----------------------------------------------------------

def view_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish top items to their view twice and read the view."""
    store = run_store(spark, new_run_dir(spark, "view_replace"))
    rows = top_items(spark, tables_dir)
    store.replace("top_items", rows)
    store.replace("top_items", rows)
    return store.read("top_items")


def _rate_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "rate_updates")
            .withColumnsRenamed({"addtocart": "n_addtocart", "transaction": "n_transaction"}))


def view_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rate view's upsert log by batch id, compact it, read the view."""
    store = run_store(spark, new_run_dir(spark, "view_upsert"))
    store.import_log("event_rate", _rate_log(spark, tables_dir))
    store.compact("event_rate")
    return store.read("event_rate")


def batch_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = run_store(spark, new_run_dir(spark, "batch_views"))
    events = archive_events(spark, tables_dir)
    return refresh_batch_views(events, store)


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "total_snapshots")


def serve_latest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.latest_totals(_snapshots(spark, tables_dir))


def serve_total_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.total_history(_snapshots(spark, tables_dir))


def serve_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = latest_by_batch(_rate_log(spark, tables_dir), ("window_start",),
                              ["window_start", "window_end", "n_view", "n_addtocart",
                               "n_transaction"])
    return serving.rate_series(current.select(
        "window_start", *[F.col(c).cast("long").alias(c)
                          for c in ("n_view", "n_addtocart", "n_transaction")]))


def serve_leaderboard(spark: SparkSession, tables_dir: str, event_type: str = "view") -> DataFrame:
    return serving.leaderboard(top_items(spark, tables_dir), event_type)


def serve_funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.funnel_rates(conversion_funnel(spark, tables_dir))


def serve_funnel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.funnel_totals(conversion_funnel(spark, tables_dir))


def serve_abandoned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.abandoned_for_display(top_abandoned(spark, tables_dir))


def serve_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.top_itemsets_text(frequent_itemsets(spark, tables_dir))


def serve_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.top_rules_text(association_rules(spark, tables_dir))


# --- streaming --------------------------------------------------------------

def _sink(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    q = pipelines.start_parquet_sink(rows, f"{run}/out", f"{run}/checkpoint", None)
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{run}/out")


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sink(spark, decode.record_text(topic_stream(spark, tables_dir)), "stream_source")


def stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic stream into a valid-events sink and a quarantine sink."""
    run = new_run_dir(spark, "stream_decode")
    records = topic_stream(spark, tables_dir)
    valid = decode.valid_events(decode.decode_messages(records), keep=decode.POSITION_COLUMNS)
    queries = [
        pipelines.start_parquet_sink(valid, f"{run}/events", f"{run}/checkpoints/events", None),
        pipelines.start_parquet_sink(decode.quarantine(records), f"{run}/quarantine",
                                     f"{run}/checkpoints/quarantine", None),
    ]
    pipelines.run_until_done(queries)
    return spark.read.schema(valid.schema).parquet(f"{run}/events")


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sink(spark, pipelines.clean_events(topic_stream(spark, tables_dir)), "stream_dedup")


def _view_stream(spark: SparkSession, rows: DataFrame, view: str, mode: str,
                 name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    store = run_store(spark, run)
    q = pipelines.start_view_sink(rows, store, view, f"{run}/checkpoint", None, mode)
    q.awaitTermination()
    return store.resolve(view)


def stream_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = pipelines.clean_events(topic_stream(spark, tables_dir))
    return _view_stream(spark, metrics.event_totals(clean), "event_totals", "complete",
                        "stream_event_totals")


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = pipelines.clean_events(topic_stream(spark, tables_dir))
    return _view_stream(spark, metrics.window_counts(clean, "10 seconds"), "window_counts",
                        "update", "stream_window_counts")


def stream_event_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = pipelines.clean_events(topic_stream(spark, tables_dir))
    return _view_stream(spark, metrics.event_rate(clean), "event_rate", "update",
                        "stream_event_rate")


def stream_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_snapshots")
    store = run_store(spark, run)
    totals = metrics.event_totals(pipelines.clean_events(topic_stream(spark, tables_dir)))
    q = pipelines.start_snapshot_sink(totals, store, f"{run}/checkpoint", None)
    q.awaitTermination()
    return store.log("event_total_snapshots").drop("batch_id")


def archive_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "archive_events_job")
    paths = jobs.ArchivePaths(f"{run}/archive", f"{run}/quarantine", f"{run}/checkpoints")
    pipelines.run_until_done(jobs.start_archive_job(spark, topic_stream(spark, tables_dir),
                                                    paths, trigger=None))
    return spark.read.schema(ARCHIVED_EVENT).parquet(paths.archive)


def _live_views(spark: SparkSession, tables_dir: str, name: str) -> ViewStore:
    """A store with both live views, fed with the whole topic."""
    run = new_run_dir(spark, name)
    store = run_store(spark, run)
    pipelines.run_until_done(jobs.start_live_views(
        spark, topic_stream(spark, tables_dir), store, f"{run}/checkpoints",
        trigger=None))
    return store


def live_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live_views(spark, tables_dir, "live_views_job").resolve("event_rate")


def live_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live job, then read the dashboard's live panels from its views."""
    store = _live_views(spark, tables_dir, "live_dashboard_job")
    return serving.live_panels(store.recent("event_total_snapshots", serving.FIVE_MINUTES), store.read("event_rate"))


def cart_reminders_job(spark: SparkSession, tables_dir: str, wait: str = "1 hour") -> DataFrame:
    """The reminders that the topic's events call for, as the job leaves them for the mailer."""
    run = new_run_dir(spark, "cart_reminders_job")
    rows = shop.start_cart_reminders(topic_stream(spark, tables_dir), f"{run}/reminders", f"{run}/checkpoint", None, wait)
    rows.awaitTermination()
    return spark.read.schema("visitor_id string, item_id string, carted_at timestamp, due_at timestamp").parquet(f"{run}/reminders")


def live_trending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the trending job on the topic and rank its view, as the dashboard does."""
    run = new_run_dir(spark, "live_trending_job")
    store = run_store(spark, run)
    shop.start_trending(topic_stream(spark, tables_dir), store, f"{run}/checkpoint", None).awaitTermination()
    return shop.trending(store.read("item_viewers"))


def merged_totals_job(spark: SparkSession, tables_dir: str,
                      cutoff: dt.datetime = dt.datetime(2024, 5, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Event totals from the archive up to ``cutoff`` and from the topic after it."""
    run = new_run_dir(spark, "merged_totals_job")
    return jobs.merge_totals(archive_events(spark, tables_dir), topic_stream(spark, tables_dir),
                             run_store(spark, run), f"{run}/checkpoint", cutoff)


def rate_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "rate_backfill")
    store = run_store(spark, run)
    stream = stream_table(spark, tables_dir, SHOP_EVENTS, LEGACY_ARCHIVE_ROW)
    jobs.backfill_rate_view(spark, stream, store, f"{run}/checkpoint")
    return store.read("event_rate")
