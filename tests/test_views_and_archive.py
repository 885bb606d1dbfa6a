"""Serving-view writes and the date-partitioned archive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartflow.plans import reports
from cartflow.schema import LEGACY_ARCHIVE_PARTITIONED, LEGACY_ARCHIVE_ROW
from cartflow.session import new_run_dir
from cartflow.sources import archive, fs
from cartflow.sources.views import ViewKeyError, ViewStore, latest_by_batch
from tests.conftest import rows_of


@pytest.fixture()
def store(spark):
    run = new_run_dir(spark, "views")
    return ViewStore(spark, f"{run}/views", database=f"t_{run.rsplit('-', 1)[-1]}")


def _top(spark, rows):
    return spark.createDataFrame(rows, "event string, item_rank int, item_id string, total_count long")


def test_replace_twice_keeps_one_copy(spark, store):
    rows = _top(spark, [("view", 1, "A", 5), ("view", 2, "B", 3)])
    assert store.replace("top_items", rows) == 2
    assert store.replace("top_items", rows) == 2
    assert rows_of(store.read("top_items")) == rows_of(rows)
    assert [f.dataType.simpleString() for f in store.read("top_items").schema.fields] == \
        ["string", "int", "string", "bigint"]


@pytest.mark.parametrize("bad", [
    [("view", 1, "A", 5), ("view", 1, "B", 3)],
    [("view", None, "A", 5)],
])
def test_bad_keys_leave_previous_content(spark, store, bad):
    good = _top(spark, [("view", 1, "A", 5)])
    store.replace("top_items", good)
    with pytest.raises(ViewKeyError):
        store.replace("top_items", _top(spark, bad))
    assert rows_of(store.read("top_items")) == rows_of(good)


def test_empty_replace_empties_and_new_store_finds_latest(spark, store):
    store.replace("top_items", _top(spark, [("view", 1, "A", 5)]))
    reopened = ViewStore(spark, store.root, database=store.database + "_again")
    assert reopened.read("top_items").count() == 1
    store.replace("top_items", _top(spark, []))
    assert store.read("top_items").count() == 0


def test_upsert_log_resolves_latest_batch_and_is_idempotent(spark, store):
    w = dt.datetime(2024, 5, 1)
    rows0 = spark.createDataFrame([(w, w, 1, 0, 0)], "window_start timestamp, window_end "
                                  "timestamp, n_view long, n_addtocart long, n_transaction long")
    rows1 = spark.createDataFrame([(w, w, 4, 1, 0)], rows0.schema)
    store.write_batch("event_rate", rows0, 0)
    store.write_batch("event_rate", rows1, 1)
    store.write_batch("event_rate", rows1, 1)
    got = store.resolve("event_rate").collect()
    assert [(r.n_view, r.n_addtocart) for r in got] == [(4, 1)]
    assert store.log("event_rate").count() == 2


def test_view_upsert_law_holds_on_reimport(spark, data_dir):
    folder = f"{data_dir}/odd"
    once = rows_of(reports.view_upsert(spark, folder))
    store = reports.run_store(spark, new_run_dir(spark, "reimport"))
    log = reports._rate_log(spark, folder)
    store.import_log("event_rate", log)
    store.import_log("event_rate", log)
    assert rows_of(store.resolve("event_rate")) == once


def test_archive_round_trip_keeps_every_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    back = reports.archive_roundtrip(spark, folder)
    src = spark.read.schema(LEGACY_ARCHIVE_ROW).parquet(f"{folder}/shop_events.parquet")
    five = back.drop("event_date")
    assert five.exceptAll(src).count() == 0 and src.exceptAll(five).count() == 0
    assert back.where(F.col("timestamp").isNull() != F.col("event_date").isNull()).count() == 0
    assert back.where(F.isnan("transactionid")).count() == src.where(F.isnan("transactionid")).count()


def test_empty_archive_reads_back_empty(spark):
    path = f"{new_run_dir(spark, 'empty')}/archive"
    archive.write_archive(spark.createDataFrame([], LEGACY_ARCHIVE_ROW), path)
    assert archive.read_archive(spark, path, LEGACY_ARCHIVE_PARTITIONED).count() == 0


@pytest.fixture(scope="module")
def odd_archive(spark, data_dir):
    run = new_run_dir(spark, "odd_archive")
    rows = spark.read.schema(LEGACY_ARCHIVE_ROW).parquet(f"{data_dir}/odd/shop_events.parquet")
    archive.write_archive(rows.repartition(6), f"{run}/archive")
    table = "odd_archive_" + run.rsplit("-", 1)[-1]
    archive.register_archive(spark, table, f"{run}/archive")
    return run, table, rows


def test_day_scan_reads_one_partition(spark, odd_archive):
    _, table, rows = odd_archive
    day = dt.date(2024, 5, 10)
    got = archive.scan_day(spark.table(table), day)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "InMemoryFileIndex(1 paths)" in plan
    assert got.inputFiles() and all("event_date=2024-05-10" in f for f in got.inputFiles())
    start = dt.datetime(2024, 5, 10, tzinfo=dt.timezone.utc)
    want = rows.where((F.col("timestamp") >= F.lit(start))
                      & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compaction_keeps_rows_and_cuts_files(spark, odd_archive):
    run, table, _ = odd_archive
    before = spark.table(table)
    before_rows = before.collect()
    files_before = fs.count_files(spark, f"{run}/archive")
    result = archive.compact_archive(spark, table, f"{run}/compacted")
    after = spark.table(table)
    assert sorted(map(repr, after.collect())) == sorted(map(repr, before_rows))
    assert fs.count_files(spark, f"{run}/compacted") < files_before
    assert len(result.dates) == after.select("event_date").distinct().count()
    assert len(result.superseded) == len(result.dates)
    assert all("/archive/event_date=" in p for p in result.superseded)
    locations = {r[0] for r in spark.sql(f"SELECT input_file_name() FROM {table}").collect()}
    assert all("/compacted/" in loc for loc in locations)


def test_compaction_into_a_new_table_adds_partitions_in_chunks(spark, odd_archive, monkeypatch):
    run, _, rows = odd_archive
    monkeypatch.setattr(archive, "_ADD_PARTITIONS_PER_STATEMENT", 2)
    source = archive.read_archive(spark, f"{run}/archive")
    table = "odd_fresh_" + run.rsplit("-", 1)[-1]
    result = archive.compact_archive(spark, table, f"{run}/fresh", source=source)
    assert result.superseded == []
    assert len(result.dates) > 2
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == len(result.dates)
    got = spark.table(table)
    assert sorted(map(repr, got.select(*source.columns).collect())) == \
        sorted(map(repr, source.collect()))
    assert got.count() == rows.count()


def test_compaction_high_water_limits_log_reads(spark, store):
    w0, w1 = dt.datetime(2024, 5, 1, 0, 0, 0), dt.datetime(2024, 5, 1, 0, 0, 10)
    schema = ("window_start timestamp, window_end timestamp, n_view long, "
              "n_addtocart long, n_transaction long")

    def rows(*counts):
        return spark.createDataFrame([(w, w, c, 0, 0) for w, c in counts], schema)

    store.write_batch("event_rate", rows((w0, 1)), 0)
    store.write_batch("event_rate", rows((w0, 2), (w1, 1)), 1)
    assert store.compact("event_rate") == 2
    assert store.high_water("event_rate") == 1
    store.write_batch("event_rate", rows((w1, 5)), 2)
    newer = store.log("event_rate", after=store.high_water("event_rate"))
    assert {r.batch_id for r in newer.collect()} == {2}
    assert all("batch-00000000000000000002" in f for f in newer.inputFiles())
    got = {r.window_start: r.n_view for r in store.resolve("event_rate").collect()}
    assert got == {w0: 2, w1: 5}
    full = {r.window_start: r.n_view for r in
            latest_by_batch(store.log("event_rate"), ("window_start",),
                            ["window_start", "window_end", "n_view", "n_addtocart",
                             "n_transaction"]).collect()}
    assert got == full


def test_recent_log_reads_and_superseded_folders(spark, store):
    import time as _time
    w = dt.datetime(2024, 5, 1)
    schema = ("window_start timestamp, window_end timestamp, n_view long, "
              "n_addtocart long, n_transaction long")
    rows = spark.createDataFrame([(w, w, 1, 0, 0)], schema)
    store.write_batch("event_rate", rows, 0)
    store.write_batch("event_rate", rows, 0)
    _time.sleep(0.05)
    since = int(_time.time() * 1000)
    store.write_batch("event_rate", rows, 1)
    assert {r.batch_id for r in store.log("event_rate", written_since_ms=since).collect()} == {1}
    stale = store.superseded("event_rate")
    assert len(stale) == 1 and "batch-00000000000000000000-" in stale[0]
    store.compact("event_rate")
    store.compact("event_rate")
    stale = store.superseded("event_rate")
    assert sum("/v-" in p for p in stale) == 1
    assert sum("batch-" in p for p in stale) == 3


def test_appends_and_compaction_lose_nothing(spark, monkeypatch):
    run = new_run_dir(spark, "appends")
    path, table = f"{run}/archive", "appends_" + run.rsplit("-", 1)[-1]
    # Identical rows, as messages that could not be decoded leave them.
    rows = lambda n: spark.range(n).selectExpr("cast(null as string) itemid", "'v' visitorid", "'view' event",
                                               "cast(null as double) transactionid", "timestamp '2024-05-01 10:00:00' timestamp")
    archive.write_archive(rows(1000), path)
    archive.register_archive(spark, table, path)
    archive.compact_archive(spark, table, f"{run}/one", target_rows_per_file=100)
    assert len(spark.table(table).inputFiles()) >= 5
    archive.append_archive(rows(7), table)
    assert archive.register_archive(spark, table, path).count() == 1007

    seen = archive._files_by_date

    def and_append(*args):
        found = seen(*args)
        monkeypatch.setattr(archive, "_files_by_date", seen)
        archive.append_archive(rows(5), table)
        return found
    monkeypatch.setattr(archive, "_files_by_date", and_append)
    assert archive.compact_archive(spark, table, f"{run}/two").changed == [dt.date(2024, 5, 1)]
    assert spark.table(table).count() == 1012
    archive.compact_archive(spark, table, f"{run}/three")
    assert spark.table(table).count() == 1012 and len(spark.table(table).inputFiles()) == 1


class _Stops:
    """A session that fails at its n-th catalog statement, as if the process had ended there."""

    def __init__(self, spark, after):
        self._spark, self._left = spark, after

    def __getattr__(self, name):
        return getattr(self._spark, name)

    def sql(self, text):
        if text.startswith(("ALTER", "REFRESH", "CREATE TABLE")):
            self._left -= 1
            if self._left < 0:
                raise InterruptedError(text)
        return self._spark.sql(text)


@pytest.mark.parametrize("published_before", [True, False])
def test_a_replace_that_stops_leaves_the_old_or_the_new_view(spark, store, published_before):
    w = "timestamp '2024-05-01 00:00:00'"
    rows = lambda n: spark.sql(f"SELECT {w} window_start, {w} window_end, {n}L n_view, 0L n_addtocart, 0L n_transaction")
    store.write_batch("event_rate", rows(1), 0)
    if published_before:
        store.compact("event_rate")
    store.write_batch("event_rate", rows(2), 1)
    old, seen = 2, []
    for stop in range(4):
        broken = ViewStore(spark, store.root, store.database)
        broken.spark = _Stops(spark, stop)
        try:
            broken.replace("event_rate", rows(100 + stop))
        except InterruptedError:
            pass
        now = [r.n_view for r in store.read("event_rate").collect()]
        assert now in ([old], [100 + stop])
        seen.append(now != [old])
        old = now[0]
    assert seen[0] is False and seen[-1] is True
    assert ViewStore(spark, store.root, store.database + "_new_catalog").high_water("event_rate") is None


def test_live_panels_open_recent_folders_only(spark, store, monkeypatch):
    rows = spark.sql("SELECT 'a' id, 'view' event, 1L event_count, current_timestamp() snapshot_ts")
    import cartflow.sources.views as views
    now = views.time.time()
    for batch, age in enumerate((7200, 400, 290, 0)):
        monkeypatch.setattr(views.time, "time", lambda at=now - age: at)
        store.write_batch("event_total_snapshots", rows, batch)
    opened = store.recent("event_total_snapshots", dt.timedelta(minutes=5)).inputFiles()
    assert sorted({int(f.split("/batch-")[1][:20]) for f in opened}) == [2, 3]


def test_compaction_rewrites_only_the_dates_that_need_it(spark):
    run = new_run_dir(spark, "again")
    path, table, fresh = f"{run}/archive", *(f"{n}_{run.rsplit('-', 1)[-1]}" for n in ("again", "fresh"))
    rows = lambda day, n: spark.range(n).selectExpr("'i' itemid", "'v' visitorid", "'view' event", "cast(null as double) transactionid",
                                                    f"timestamp '2024-05-0{day} 10:00:00' timestamp")
    for day in (1, 1, 2, 2, 3):
        archive.write_archive(rows(day, 10).coalesce(1), path)
    archive.register_archive(spark, table, path)
    first, second = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    assert sorted(archive.compact_archive(spark, table, f"{run}/one").dates) == [first, second]
    assert archive.compact_archive(spark, table, f"{run}/two").dates == []
    archive.append_archive(rows(2, 5), table)
    assert archive.compact_archive(spark, table, f"{run}/three").dates == [second]
    # The same from an archive that a stream goes on writing to.
    source = lambda: archive.read_archive(spark, path)
    assert len(archive.compact_archive(spark, fresh, f"{run}/four", source=source()).dates) == 3
    assert archive.compact_archive(spark, fresh, f"{run}/five", source=source()).dates == []
    archive.write_archive(rows(1, 5), path)
    assert archive.compact_archive(spark, fresh, f"{run}/six", source=source()).dates == [first]
    assert spark.table(fresh).count() == 55 and spark.table(table).count() == 55
