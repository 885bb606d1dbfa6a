"""The event archive: append-only Parquet, partitioned by the UTC event date.

Layout: ``<root>/event_date=YYYY-MM-DD/part-*.parquet``; rows without a time
land in Spark's default (null) partition. Registered as a partitioned catalog
table, the archive lets a one-day read list and open only that day's folder,
and lets compaction swap a day's files atomically by moving the partition's
catalog location (see :func:`compact_archive`).
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from cartflow.functions.columns import utc_date, utc_midnight
from cartflow.schema import LEGACY_ARCHIVE_PARTITIONED
from cartflow.sources import fs

PARTITION_COLUMN = "event_date"

_ADD_PARTITIONS_PER_STATEMENT = 500


def legacy_events(rows: DataFrame) -> DataFrame:
    """Archive rows with wire names -> the operators' event columns.

    Pure renames: Catalyst pushes filters on the new names down to the
    Parquet scan and prunes the columns a query does not use.
    """
    return rows.select(
        F.col("visitorid").alias("visitor_id"),
        F.col("itemid").alias("item_id"),
        F.col("event"),
        F.col("transactionid").alias("transaction_id"),
        F.col("timestamp").alias("event_ts"))


def as_events(rows: DataFrame) -> DataFrame:
    """Archive rows in either layout -> the operators' event columns.

    The streaming archive already uses the event names; the legacy layout
    uses the wire names and is renamed by :func:`legacy_events`.
    """
    if "visitorid" in rows.columns:
        return legacy_events(rows)
    return rows.select("visitor_id", "item_id", "event", "transaction_id", "event_ts")


def with_event_date(rows: DataFrame, ts_col: str) -> DataFrame:
    """Add ``event_date``, the UTC date of ``ts_col`` (null when it is null)."""
    return rows.withColumn(PARTITION_COLUMN, utc_date(ts_col))


def write_archive(rows: DataFrame, path: str, ts_col: str = "timestamp",
                  mode: str = "append") -> None:
    """Write rows to the archive at ``path``, partitioned by event date."""
    (with_event_date(rows, ts_col).write.mode(mode)
     .partitionBy(PARTITION_COLUMN).parquet(path))


def append_archive(rows: DataFrame, table: str, ts_col: str = "timestamp") -> None:
    """Append rows to a registered archive, each to the current folder of its date.

    Use this instead of :func:`write_archive` once an archive has been
    compacted: the dates' folders have moved, and readers follow the table.
    """
    with_event_date(rows, ts_col).select(*rows.sparkSession.table(table).columns).write.insertInto(table)


def read_archive(spark: SparkSession, path: str,
                 schema: StructType = LEGACY_ARCHIVE_PARTITIONED) -> DataFrame:
    """Scan the archive at ``path`` with a fixed schema (no footer inference)."""
    return spark.read.schema(schema).parquet(path)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_archive(spark: SparkSession, table: str, path: str,
                     schema: StructType = LEGACY_ARCHIVE_PARTITIONED) -> DataFrame:
    """Register the archive at ``path`` as a partitioned catalog table.

    Date folders without a partition are added. Dates that are registered keep
    their folder, which compaction may have moved. Returns the table.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet "
              f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{path}'")
    folders = {n.split("=", 1)[1]: n for n in fs.list_dirs(spark, path) if n.startswith(f"{PARTITION_COLUMN}=")}
    known = _registered_partitions(spark, table)
    _add_partitions(spark, table, [(value, f"{path.rstrip('/')}/{n}") for text, n in folders.items()
                                   if (value := _partition_value(text)) not in known])
    return spark.table(table)


def _partition_value(text: str) -> dt.date | None:
    return None if text == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(text)


def _add_partitions(spark: SparkSession, table: str, places: list[tuple]) -> None:
    """Register (date, folder) pairs, many per statement."""
    added = [f"PARTITION ({_partition_spec(value)}) LOCATION '{folder}'" for value, folder in places]
    for start in range(0, len(added), _ADD_PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added[start:start + _ADD_PARTITIONS_PER_STATEMENT])}")


def scan_day(archive: DataFrame, day: dt.date, ts_col: str = "timestamp") -> DataFrame:
    """Rows whose time falls on UTC ``day``, reading only that day's partition.

    The partition filter prunes every other date before any file is listed;
    the time range is the exact definition and is pushed to the Parquet scan
    as a data filter.
    """
    ts = F.col(ts_col)
    start, end = utc_midnight(day), utc_midnight(day + dt.timedelta(days=1))
    return (archive.where((F.col(PARTITION_COLUMN) == F.lit(day)) & (ts >= start) & (ts < end))
            .drop(PARTITION_COLUMN))


# Reference SQL (DuckDB): the archive rows with their UTC event date.
ARCHIVE_ROWS_SQL = """
SELECT itemid, visitorid, event, transactionid, "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM shop_events
"""


def _partition_spec(value) -> str:
    if value is None:
        return f"{PARTITION_COLUMN}=NULL"
    return f"{PARTITION_COLUMN}='{value.isoformat()}'"


def _registered_partitions(spark: SparkSession, table: str) -> set:
    return {_partition_value(spec.split("=", 1)[1]) for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _files_by_date(rows: DataFrame) -> dict:
    """Per date: its number of files and rows, and a mark that changes with its set of files.

    Only file footers are read, by tasks; no list of files reaches the driver.
    """
    per_file = rows.groupBy(PARTITION_COLUMN, F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    per_date = per_file.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_rows").alias("rows"),
        F.sum(F.xxhash64("_file").cast("decimal(38,0)")).alias("mark"))
    return {r[PARTITION_COLUMN]: r for r in per_date.collect()}


def _of_dates(rows: DataFrame, dates: list) -> DataFrame:
    """The rows of ``dates``, by a filter that prunes all other partitions."""
    keep = F.col(PARTITION_COLUMN).isin([d for d in dates if d is not None])
    return rows.where(keep | F.col(PARTITION_COLUMN).isNull() if None in dates else keep)


@dataclass
class Compaction:
    """What a compaction rewrote: the partition values (``None`` for the null
    date) and the partition folders readers no longer use, which a retention
    job may remove once running readers have finished. ``changed`` are the dates
    that got new files meanwhile; they stay as they are until the next run."""

    dates: list
    superseded: list[str]
    changed: list = field(default_factory=list)


def _partition_location(spark: SparkSession, table: str, spec: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({spec})") \
        .where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def compact_archive(spark: SparkSession, table: str, rewrite_root: str,
                    target_rows_per_file: int = 5_000_000,
                    source: DataFrame | None = None, dates: list | None = None) -> list:
    """Rewrite date partitions into fewer, larger files and publish them in ``table``.

    A date is rewritten only if it has more files than it needs, or less than half
    of them, so a second run finds nothing to do. ``source`` holds the archive rows with ``event_date`` (default: the table
    itself); read a streaming archive by its path, so only files its sink log
    committed are used. Then the dates are rewritten of which ``source``, to which rows are only ever added,
    has other row counts than the table. ``dates`` limits the rewrite, for example to closed
    days. One Spark job rewrites every chosen partition: each date gets
    ``ceil(rows / target_rows_per_file)`` output files, so a hot date is
    split over many tasks instead of landing in one, whether its rows differ or
    not. A date of the table that gets new files during the rewrite is left
    alone, so that no appended row is lost. The new files go to a
    fresh folder below ``rewrite_root``; then each partition's catalog
    location is set to its new folder in one ``ALTER TABLE`` statement, so a
    reader of the table sees either all old or all new files of a partition.
    Old files stay where they are for readers that are still running.

    Returns a :class:`Compaction`: the rewritten partition values and the
    folders they superseded.
    """
    exists = spark.catalog.tableExists(table)
    if exists:
        spark.catalog.refreshTable(table)
    rows = source if source is not None else spark.table(table)
    if dates is not None:
        rows = _of_dates(rows, dates)
    before = _files_by_date(rows)
    wanted = {d: max(1, -(-r["rows"] // target_rows_per_file)) for d, r in before.items()}
    if source is None:
        before = {d: r for d, r in before.items() if r["files"] > wanted[d] or 2 * r["files"] < wanted[d]}
    elif exists:
        have = dict(spark.table(table).groupBy(PARTITION_COLUMN).count().collect())
        before = {d: r for d, r in before.items() if r["rows"] != have.get(d)}
    if not before:
        return Compaction([], [])
    ends = list(itertools.accumulate(wanted[d] for d in before))
    plan = spark.createDataFrame([(d, wanted[d], end) for d, end in zip(before, ends)], "_date date, _wanted int, _end int")
    data_cols = [c for c in rows.columns if c != PARTITION_COLUMN]
    chosen = _of_dates(rows, list(before))
    bucketed = (chosen.join(F.broadcast(plan), chosen[PARTITION_COLUMN].eqNullSafe(plan["_date"]))
                .withColumn("_file", (F.col("_end") - 1 - F.pmod(F.monotonically_increasing_id(), F.col("_wanted"))).cast("int"))
                .repartitionById(ends[-1], "_file")
                .select(*data_cols, PARTITION_COLUMN))
    target = f"{rewrite_root.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    bucketed.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(target)
    if not spark.catalog.tableExists(table):
        schema = spark.read.parquet(target).schema
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet "
                  f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{target}'")
    registered = _registered_partitions(spark, table)
    superseded, added = [], []
    now = before
    if source is None:
        spark.catalog.refreshTable(table)
        now = _files_by_date(_of_dates(spark.table(table), list(before)))
    changed = [d for d, r in before.items() if d not in now or now[d]["mark"] != r["mark"]]
    found = [d for d in before if d not in changed]
    for value in found:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value.isoformat()
        location = f"{target}/{PARTITION_COLUMN}={folder}"
        spec = _partition_spec(value)
        if value in registered:
            superseded.append(_partition_location(spark, table, spec))
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{location}'")
        else:
            added.append((value, location))
    _add_partitions(spark, table, added)
    spark.sql(f"REFRESH TABLE {table}")
    return Compaction(found, superseded, changed)
