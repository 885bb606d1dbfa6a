"""Command-line entry points: ``python -m cartflow <job> [options]``.

Jobs:
  archive        stream topic records into the deduplicated event archive
  recover-archive  replay the topic after a lost checkpoint, adding what the archive lacks, then stop
  merged-totals  add up the event totals of the archive and, from a cutoff on, of the topic
  live-views     feed the running-totals snapshots and the event-rate view
  cart-reminders  write a reminder for each item left in a cart for a while
  trending       keep the hourly viewers of each item, from which the dashboard ranks what takes off
  migrate-archive  move an old, unvalidated archive into the clean layout
  batch-views    refresh the five batch serving views from the archive
  compact        rewrite an archive table's date partitions into fewer files
  backfill-rate  rebuild the event-rate view from the archive, then stop
  compact-view   fold a streaming view's per-batch log into its published version
  publish        turn producer input (JSON array files or Parquet) into topic messages
  report         run one report of cartflow.plans.reports over a tables folder

Topic input comes from Kafka (``--kafka-servers``) or from a folder of
exported topic records (``--records``). Checkpoints and views must live on
storage every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from cartflow.session import build_session


def _records(spark, args):
    from cartflow.sources import topic
    if args.kafka_servers:
        options = {"minPartitions": str(args.min_partitions)} if args.min_partitions else {}
        return topic.kafka_stream(spark, args.kafka_servers, args.topic,
                                  starting_offsets=args.starting_offsets,
                                  max_offsets_per_trigger=args.max_offsets_per_trigger,
                                  **options)
    return topic.file_records_stream(spark, args.records, args.max_files_per_trigger)


def _add_topic_args(p: argparse.ArgumentParser) -> None:
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    src.add_argument("--records", help="folder of exported topic records (Parquet)")
    p.add_argument("--topic", default="event_message")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--max-offsets-per-trigger", type=int, default=None,
                   help="cap on Kafka records per micro-batch")
    p.add_argument("--min-partitions", type=int, default=None,
                   help="spread Kafka partitions over at least this many tasks")
    p.add_argument("--once", action="store_true",
                   help="process what is available, then stop")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartflow")
    jobs_ = parser.add_subparsers(dest="job", required=True)

    for name in ("archive", "recover-archive"):
        p = jobs_.add_parser(name)
        _add_topic_args(p)
        p.add_argument("--archive", required=True)
        p.add_argument("--quarantine", required=True)
        p.add_argument("--checkpoints", required=True)
        p.add_argument("--trigger", default="30 seconds")
    p.add_argument("--archived", required=True, help="the archive whose checkpoint was lost; the others are new folders")
    p.set_defaults(starting_offsets="earliest")

    p = jobs_.add_parser("merged-totals")
    _add_topic_args(p)
    p.set_defaults(starting_offsets="earliest")
    p.add_argument("--archive", required=True)
    p.add_argument("--views", required=True)
    p.add_argument("--database", default="serving")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--cutoff", required=True, type=dt.datetime.fromisoformat,
                   help="the full hour from which on the topic counts, such as 2024-05-15T00:00:00+00:00")

    p = jobs_.add_parser("live-views")
    _add_topic_args(p)
    p.add_argument("--views", required=True, help="root folder of the serving views")
    p.add_argument("--database", default="serving")
    p.add_argument("--checkpoints", required=True)

    p = jobs_.add_parser("cart-reminders")
    _add_topic_args(p)
    p.add_argument("--out", required=True, help="folder for the reminders")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--wait", default="1 hour")

    p = jobs_.add_parser("trending")
    _add_topic_args(p)
    p.add_argument("--views", required=True)
    p.add_argument("--database", default="serving")
    p.add_argument("--checkpoint", required=True)

    p = jobs_.add_parser("migrate-archive")
    p.add_argument("--old", required=True)
    p.add_argument("--archive", required=True, help="folder for the clean archive")
    p.add_argument("--rejected", required=True, help="folder for rows that lack a value")

    p = jobs_.add_parser("batch-views")
    p.add_argument("--archive", required=True)
    p.add_argument("--views", required=True)
    p.add_argument("--database", default="serving")

    p = jobs_.add_parser("compact")
    p.add_argument("--archive", required=True)
    p.add_argument("--table", default="event_archive")
    p.add_argument("--rewrite-root", required=True)
    p.add_argument("--target-rows-per-file", type=int, default=5_000_000)

    p = jobs_.add_parser("backfill-rate")
    p.add_argument("--archive", required=True)
    p.add_argument("--views", required=True)
    p.add_argument("--database", default="serving")
    p.add_argument("--checkpoint", required=True)

    p = jobs_.add_parser("compact-view")
    p.add_argument("--views", required=True)
    p.add_argument("--database", default="serving")
    p.add_argument("--view", default="event_rate")

    p = jobs_.add_parser("publish")
    p.add_argument("--seed", required=True, help="producer input: JSON array files or Parquet")
    p.add_argument("--format", choices=("json", "parquet"), default="json")
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--kafka-servers")
    target.add_argument("--out", help="folder for the messages as text, one per line")
    p.add_argument("--topic", default="event_message")

    p = jobs_.add_parser("report")
    p.add_argument("--name", required=True, help="a function of cartflow.plans.reports")
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet entries")
    p.add_argument("--out", required=True, help="new Parquet folder for the result")

    args = parser.parse_args(argv)
    spark = build_session(f"cartflow-{args.job}", streaming=args.job in
                          ("archive", "recover-archive", "merged-totals", "live-views", "backfill-rate", "cart-reminders", "trending"))

    if args.job in ("archive", "recover-archive"):
        from cartflow.schema import ARCHIVED_EVENT
        from cartflow.sources.archive import read_archive
        from cartflow.streaming import jobs, pipelines
        paths = jobs.ArchivePaths(args.archive, args.quarantine, args.checkpoints)
        if args.job == "recover-archive":
            jobs.recover_archive(spark, _records(spark, args), paths, read_archive(spark, args.archived, ARCHIVED_EVENT))
        else:
            late = pipelines.LateRows()
            spark.streams.addListener(late)
            queries = jobs.start_archive_job(spark, _records(spark, args), paths, trigger=None if args.once else args.trigger)
            try:
                pipelines.run_until_done(queries)
            finally:
                print(f"rows dropped as late: {late.of(queries[0])}")
                spark.streams.removeListener(late)
    elif args.job == "merged-totals":
        from cartflow.sources.archive import as_events
        from cartflow.sources.views import ViewStore
        from cartflow.streaming import jobs
        jobs.merge_totals(as_events(spark.read.parquet(args.archive)), _records(spark, args),
                          ViewStore(spark, args.views, args.database), args.checkpoint, args.cutoff).show()
    elif args.job == "live-views":
        from cartflow.sources.views import ViewStore
        from cartflow.streaming import jobs, pipelines
        store = ViewStore(spark, args.views, args.database)
        pipelines.run_until_done(jobs.start_live_views(
            spark, _records(spark, args), store, args.checkpoints,
            trigger=None if args.once else "5 seconds"))
    elif args.job in ("cart-reminders", "trending"):
        from cartflow.sources.views import ViewStore
        from cartflow.streaming import pipelines, shop
        trigger = None if args.once else "30 seconds"
        if args.job == "trending":
            query = shop.start_trending(_records(spark, args), ViewStore(spark, args.views, args.database), args.checkpoint, trigger)
        else:
            query = shop.start_cart_reminders(_records(spark, args), args.out, args.checkpoint, trigger, args.wait)
        pipelines.run_until_done([query])
    elif args.job == "migrate-archive":
        from cartflow.plans.migration import migrate_archive
        from cartflow.schema import LEGACY_ARCHIVE_ROW
        print(f"{migrate_archive(spark.read.schema(LEGACY_ARCHIVE_ROW).parquet(args.old), args.archive, args.rejected).count()} events")
    elif args.job == "batch-views":
        from cartflow.plans.batch_refresh import refresh_batch_views
        from cartflow.sources.archive import as_events
        from cartflow.sources.views import ViewStore
        events = as_events(spark.read.parquet(args.archive))
        refresh_batch_views(events, ViewStore(spark, args.views, args.database)).show()
    elif args.job == "compact":
        from cartflow.schema import ARCHIVED_EVENT
        from cartflow.sources import archive
        source = archive.read_archive(spark, args.archive, ARCHIVED_EVENT)
        result = archive.compact_archive(spark, args.table, args.rewrite_root,
                                         args.target_rows_per_file, source=source)
        print(f"rewrote {len(result.dates)} date partitions; "
              f"{len(result.superseded)} old partition folders are no longer read")
    elif args.job == "backfill-rate":
        from cartflow.schema import ARCHIVED_EVENT
        from cartflow.sources.tables import stream_parquet
        from cartflow.sources.views import ViewStore
        from cartflow.streaming import jobs
        stream = stream_parquet(spark, args.archive, ARCHIVED_EVENT)
        store = ViewStore(spark, args.views, args.database)
        jobs.backfill_rate_view(spark, stream, store, args.checkpoint)
    elif args.job == "compact-view":
        from cartflow.sources.views import ViewStore
        rows = ViewStore(spark, args.views, args.database).compact(args.view)
        print(f"{args.view}: {rows} rows published")
    elif args.job == "publish":
        from cartflow.schema import SEED_EVENT
        from cartflow.sources import jsonfile, topic
        if args.format == "parquet":
            seed = spark.read.schema(SEED_EVENT).parquet(args.seed)
        else:
            seed = jsonfile.read_seed_files(spark, args.seed)
        messages = topic.encode_messages(seed)
        if args.kafka_servers:
            topic.publish_to_kafka(messages, args.kafka_servers, args.topic)
        else:
            topic.publish_to_folder(messages, args.out)
    elif args.job == "report":
        from cartflow.plans import reports
        run = getattr(reports, args.name, None)
        if (run is None or args.name.startswith("_") or not callable(run)
                or getattr(run, "__module__", "") != reports.__name__):
            parser.error(f"unknown report {args.name!r}")
        run(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
