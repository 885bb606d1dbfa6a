"""Serving views: typed, keyed tables that a dashboard reads.

Two write patterns cover every view:

* **Replace** (batch views). Rows are conformed to the view's declared
  schema and written to a new version folder. The written rows are then
  checked for null or repeated keys; only a clean version is published, by
  moving the view's catalog table to the new folder in one ``ALTER TABLE``.
  The folder's name also says which logged batches the version stands for.
  Readers see the old or the new content, never a mix, wherever a write stops.
* **Per-batch log** (streaming views). Each micro-batch writes its rows,
  stamped with its batch id and an attempt stamp, to a new folder below
  ``_log``. Readers keep the latest attempt of each batch id, so a retried
  batch replaces its earlier attempt instead of adding rows, and nothing is
  ever deleted. Upsert views are resolved on read: per key, the row of the
  highest batch id wins. Snapshot views read the whole log. ``compact``
  folds an upsert log into a published version, so later reads combine that
  version with the newer batch folders only.

Version and log folders sit below ``root``; old versions are left for
readers that are still running.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartflow.schema import VIEWS, ViewSpec
from cartflow.sources import fs

_PUBLISHED = "_PUBLISHED"
_MARK = "-upto-"
_LOG = "_log"


def _written_ms(folder: str) -> int:
    """Write time (epoch ms) of a log folder, from its attempt stamp."""
    return int(folder.split("-")[-2])


class ViewKeyError(ValueError):
    """A write would give a view null or repeated keys."""


def conform(rows: DataFrame, spec: ViewSpec) -> DataFrame:
    """Reorder, cast and project ``rows`` to the view's declared schema."""
    return rows.to(spec.schema)


def key_problems(rows: DataFrame, key: tuple[str, ...]) -> tuple[int, int, int]:
    """``(rows, rows with a null key column, keys held by more than one row)``.

    One aggregate over the rows: a hash aggregate on the key, then a global
    sum of its partial counts.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(any_null.cast("int")).alias("_null"))
    total = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col("_n") > 1).alias("dups")).first()
    return int(total["rows"]), int(total["nulls"]), int(total["dups"])


def latest_by_batch(log: DataFrame, key: tuple[str, ...], columns: list[str],
                    batch_col: str = "batch_id") -> DataFrame:
    """Per key, the ``columns`` of the row with the highest ``batch_col``.

    Rows a retried batch wrote twice are identical, so which copy wins does
    not matter; comparing whole structs keeps the choice deterministic.
    Plan: one hash aggregate on the key, with a map-side partial step.
    """
    rest = [c for c in columns if c not in key]
    latest = F.max(F.struct(batch_col, *rest)).alias("_w")
    return (log.groupBy(*key).agg(latest)
            .select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in columns]))


class ViewStore:
    """The serving views below ``root``, registered in catalog ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "serving"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
                  f"LOCATION '{self.root}/_catalog/{database}.db'")

    # -- replace ---------------------------------------------------------

    def table(self, view: str) -> str:
        return f"{self.database}.{view}"

    def _new_version_dir(self, view: str, mark: int | None = None) -> str:
        stands_for = "" if mark is None else f"{_MARK}{int(mark)}"
        return f"{self.root}/{view}/v-{self._attempt()}{stands_for}"

    def _location(self, view: str) -> str | None:
        """The folder of the version that readers of ``view`` see, if there is one."""
        if not self.spark.catalog.tableExists(self.table(view)):
            return None
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(view)}") \
            .where("col_name = 'Location'").first()["data_type"].rstrip("/")

    def _latest_published(self, view: str) -> str | None:
        base = f"{self.root}/{view}"
        for name in reversed(fs.list_dirs(self.spark, base)):
            if name.startswith("v-") and fs.exists(self.spark, f"{base}/{name}/{_PUBLISHED}"):
                return f"{base}/{name}"
        return None

    def _register(self, spec: ViewSpec, location: str) -> None:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(spec.name)} ({ddl}) "
                       f"USING parquet LOCATION '{location}'")

    def ensure(self, view: str) -> None:
        """Create the view if absent: register its latest published version,
        or publish an empty one."""
        if self.spark.catalog.tableExists(self.table(view)):
            return
        spec = VIEWS[view]
        latest = self._latest_published(view)
        if latest is None:
            latest = self._new_version_dir(view)
            self.spark.createDataFrame([], spec.schema).write.parquet(latest)
            fs.touch(self.spark, f"{latest}/{_PUBLISHED}")
        self._register(spec, latest)

    def replace(self, view: str, rows: DataFrame) -> int:
        """Replace the whole view with ``rows``; returns the row count.

        The rows also stand for every batch logged so far. Raises
        :class:`ViewKeyError`, leaving the view unchanged, when the rows hold
        a null or repeated key.
        """
        return self._publish(view, rows, self._top_batch(view))

    def _publish(self, view: str, rows: DataFrame, mark: int | None) -> int:
        """Publish ``rows`` as the view's state after batch ``mark`` of its log."""
        spec = VIEWS[view]
        version = self._new_version_dir(view, mark)
        conform(rows, spec).write.mode("errorifexists").parquet(version)
        written = self.spark.read.schema(spec.schema).parquet(version)
        n, nulls, dups = key_problems(written, spec.key)
        if nulls or dups:
            raise ViewKeyError(f"view {view}: {nulls} rows with a null key and {dups} "
                               f"repeated keys in {spec.key}; view left unchanged")
        if self.spark.catalog.tableExists(self.table(view)):
            self.spark.sql(f"ALTER TABLE {self.table(view)} SET LOCATION '{version}'")
            self.spark.sql(f"REFRESH TABLE {self.table(view)}")
        else:
            self._register(spec, version)
        fs.touch(self.spark, f"{version}/{_PUBLISHED}")
        return n

    def read(self, view: str) -> DataFrame:
        """The view's current rows: the published ones, updated by any batches logged since."""
        return self.resolve(view) if self.has_log(view) else self._published(view)

    def _published(self, view: str) -> DataFrame:
        self.ensure(view)
        return self.spark.table(self.table(view))

    def has_log(self, view: str) -> bool:
        return bool(fs.list_dirs(self.spark, self._log_dir(view)))

    def _top_batch(self, view: str) -> int | None:
        """The highest batch id in the view's log, if it has one.

        Folder names tell it; only imported logs, which hold many batches, are read.
        """
        folders = fs.list_dirs(self.spark, self._log_dir(view))
        found = [int(n.split("-")[1]) for n in folders if n.startswith("batch-")]
        imports = [f"{self._log_dir(view)}/{n}" for n in folders if not n.startswith("batch-")]
        if imports:
            top = self.spark.read.schema(self._log_schema(view)).parquet(*imports).agg(F.max("batch_id")).first()[0]
            found += [] if top is None else [top]
        return max(found, default=None)

    # -- per-batch log ---------------------------------------------------

    def _log_dir(self, view: str) -> str:
        return f"{self.root}/{view}/{_LOG}"

    def _attempt(self) -> str:
        """A stamp that sorts later attempts after earlier ones."""
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def _log_schema(self, view: str) -> StructType:
        return StructType(VIEWS[view].schema.fields + [StructField("batch_id", LongType()),
                                                      StructField("attempt", StringType())])

    def write_batch(self, view: str, rows: DataFrame, batch_id: int) -> str:
        """Log one micro-batch's rows in a folder of their own; returns the folder.

        A retried batch writes a new attempt instead of replacing the old
        one; readers keep only the latest attempt of each batch id, so a
        retry adds no rows and nothing written earlier is deleted.
        """
        attempt = self._attempt()
        logged = conform(rows, VIEWS[view]).withColumns(
            {"batch_id": F.lit(int(batch_id)).cast("long"), "attempt": F.lit(attempt)})
        folder = f"{self._log_dir(view)}/batch-{int(batch_id):020d}-{attempt}"
        logged.write.mode("errorifexists").parquet(folder)
        return folder

    def import_log(self, view: str, rows: DataFrame, batch_col: str = "batch_id") -> None:
        """Load an existing upsert log (rows with a batch id column) in one job.

        Rows land in one new folder, whatever the number of batches, so a
        long log does not turn into thousands of tiny folders. Importing the
        same batches again adds a newer attempt of each, which replaces the
        older one on read.
        """
        spec = VIEWS[view]
        attempt = self._attempt()
        logged = rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields],
                             F.col(batch_col).cast("long").alias("batch_id"),
                             F.lit(attempt).alias("attempt"))
        logged.write.mode("errorifexists").parquet(f"{self._log_dir(view)}/import-{attempt}")

    def log(self, view: str, after: int | None = None,
            written_since_ms: int | None = None) -> DataFrame:
        """Logged rows with their ``batch_id``, from the latest attempt of each batch.

        With ``after``, only batches with a higher id are read; with
        ``written_since_ms`` (epoch milliseconds), only folders written since
        then, such as the last five minutes of snapshots a dashboard shows.
        Folders are picked by name, so older ones are not even listed for
        files, and so is the latest attempt of each batch. Only imported logs,
        whose folders hold many batches, need an aggregate per batch id and a join.
        """
        schema = self._log_schema(view)
        base = self._log_dir(view)
        folders = [n for n in fs.list_dirs(self.spark, base)
                   if (after is None or not n.startswith("batch-")
                       or int(n.split("-")[1]) > after)
                   and (written_since_ms is None or _written_ms(n) >= written_since_ms)]
        newest = {n.split("-")[1]: n for n in sorted(folders) if n.startswith("batch-")}
        imports = [n for n in folders if not n.startswith("batch-")]
        folders = [*newest.values(), *imports]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("attempt")
        rows = self.spark.read.schema(schema).parquet(*[f"{base}/{n}" for n in folders])
        if after is not None:
            rows = rows.where(F.col("batch_id") > F.lit(after))
        if imports:
            latest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
            rows = rows.join(latest, ["batch_id", "attempt"], "left_semi").select(*schema.names)
        return rows.drop("attempt")

    def batch(self, view: str, batch_id: int) -> DataFrame:
        """The rows that the latest attempt of one batch logged; none if it logged nothing."""
        name = f"batch-{int(batch_id):020d}-"
        folders = [n for n in fs.list_dirs(self.spark, self._log_dir(view)) if n.startswith(name)] if batch_id >= 0 else []
        if not folders:
            return self.spark.createDataFrame([], VIEWS[view].schema)
        return self.spark.read.schema(VIEWS[view].schema).parquet(f"{self._log_dir(view)}/{max(folders)}")

    def recent(self, view: str, span: dt.timedelta) -> DataFrame:
        """Rows logged in the last ``span`` before the newest batch, as a live panel shows them.

        Only the folders of that time are opened, and those of the minute before,
        since a folder is named a moment before its rows are stamped.
        """
        written = [_written_ms(n) for n in fs.list_dirs(self.spark, self._log_dir(view))]
        since = max(written, default=0) - int((span + dt.timedelta(minutes=1)).total_seconds() * 1000)
        return self.log(view, written_since_ms=since)

    def superseded(self, view: str) -> list[str]:
        """Folders no reader of ``view`` uses any more, for a retention job.

        Unpublished or replaced versions, and log folders that a newer
        attempt of the same batch replaced or that compaction folded into
        the published version. cartflow deletes nothing itself; remove these
        once running readers have finished.
        """
        base = f"{self.root}/{view}"
        current = self._location(view)
        old_versions = [f"{base}/{n}" for n in fs.list_dirs(self.spark, base)
                        if n.startswith("v-") and not (current or "").endswith(n)]
        hw = self.high_water(view)
        latest: dict[int, str] = {}
        stale = []
        for n in fs.list_dirs(self.spark, self._log_dir(view)):
            if not n.startswith("batch-"):
                continue
            batch = int(n.split("-")[1])
            if hw is not None and batch <= hw:
                stale.append(n)
            elif batch in latest:
                stale.append(min(n, latest[batch]))
                latest[batch] = max(n, latest[batch])
            else:
                latest[batch] = n
        return old_versions + [f"{self._log_dir(view)}/{n}" for n in sorted(stale)]

    def high_water(self, view: str) -> int | None:
        """The last batch id folded into the view's published version, if any."""
        version = (self._location(view) or "").rsplit("/", 1)[-1]
        return int(version.split(_MARK)[1]) if _MARK in version else None

    def _current_rows(self, view: str) -> tuple[DataFrame, DataFrame]:
        """(published rows stamped with the high-water batch id, newer log rows)."""
        spec = VIEWS[view]
        hw = self.high_water(view)
        newer = self.log(view, after=hw)
        if hw is None and not self.spark.catalog.tableExists(self.table(view)):
            return newer.limit(0), newer
        hw = -1 if hw is None else hw  # published before anything was logged
        published = self._published(view).withColumn("batch_id", F.lit(hw).cast("long"))
        return published.select(*spec.schema.names, "batch_id"), newer

    def resolve(self, view: str) -> DataFrame:
        """Current rows of an upsert view: per key, the row of the latest batch.

        The published version stands for every batch up to its high-water
        mark, so only newer log folders are read. Rows a retried batch wrote
        again are identical, so any of them may win. Plan: one aggregate on
        the key with a partial step.
        """
        spec = VIEWS[view]
        published, newer = self._current_rows(view)
        return latest_by_batch(published.unionByName(newer), spec.key, spec.schema.names)

    def compact(self, view: str) -> int:
        """Fold the log into a new published version and move the high-water mark.

        The mark and the folded rows come from one listing of the log, so a
        batch that lands meanwhile is either folded in or read from the log
        later; reading a folded batch again changes nothing.
        """
        spec = VIEWS[view]
        folded = self.high_water(view)
        published, newer = self._current_rows(view)
        top = newer.agg(F.max("batch_id")).first()[0]
        top = folded if top is None else top
        return self._publish(view, latest_by_batch(published.unionByName(newer), spec.key,
                                                   spec.schema.names), top)
