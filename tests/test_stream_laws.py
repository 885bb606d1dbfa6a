"""Streaming queries against brute-force batch answers over the odd tables.

Which row of a repeated (visitor, time) key survives dedup is open, so the
counts are checked against bounds: per window and type, at least the keys
whose rows all have that type and at most the keys with any such row.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.operators import decode
from cartflow.plans import reports
from cartflow.schema import KNOWN_EVENTS


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def keys(spark, folder):
    """Per valid (visitor, time) key: its window and the set of its event values."""
    valid = decode.valid_events(decode.decode_messages(reports.topic_records(spark, folder)))
    return (valid.groupBy("visitor_id", "event_ts")
            .agg(F.collect_set("event").alias("types"))
            .withColumn("window_start", F.window("event_ts", "10 seconds").start)
            .persist())


def _bounds(keys, group_cols, event_type):
    only = F.count_if((F.size("types") == 1) & F.array_contains("types", event_type))
    some = F.count_if(F.array_contains("types", event_type))
    return keys.groupBy(*group_cols).agg(only.alias("lo"), some.alias("hi"),
                                         F.count(F.lit(1)).alias("keys"))


def _check_rate(result, keys):
    assert result.count() == keys.select("window_start").distinct().count()
    for t in KNOWN_EVENTS:
        b = _bounds(keys, ["window_start"], t)
        j = result.join(b, "window_start", "full")
        bad = j.where(F.col(f"n_{t}").isNull() | F.col("lo").isNull()
                      | (F.col(f"n_{t}") < F.col("lo")) | (F.col(f"n_{t}") > F.col("hi")))
        assert bad.count() == 0
    sums = result.select((F.col("n_view") + F.col("n_addtocart") + F.col("n_transaction"))
                         .alias("s"), "window_start")
    over = sums.join(_bounds(keys, ["window_start"], "view"), "window_start") \
        .where(F.col("s") > F.col("keys"))
    assert over.count() == 0


def test_stream_dedup_has_one_row_per_key(spark, folder, keys):
    got = reports.stream_dedup(spark, folder)
    assert got.count() == keys.count()
    assert got.select("visitor_id", "event_ts").exceptAll(
        keys.select("visitor_id", "event_ts")).count() == 0
    valid = decode.valid_events(decode.decode_messages(reports.topic_records(spark, folder)))
    assert got.exceptAll(valid).count() == 0


def test_archive_job_matches_stream_dedup(spark, folder, keys):
    got = reports.archive_events_job(spark, folder)
    assert got.count() == keys.count()
    assert got.where(F.col("event_date") != F.to_date("event_ts")).count() == 0


def test_stream_event_totals_obey_bounds(spark, folder, keys):
    got = reports.stream_event_totals(spark, folder)
    assert got.agg(F.sum("event_count")).first()[0] == keys.count()
    exploded = keys.select(F.explode("types").alias("event"), "types")
    bounds = exploded.groupBy("event").agg(
        F.count_if(F.size("types") == 1).alias("lo"), F.count(F.lit(1)).alias("hi"))
    bad = got.join(bounds, "event", "left").where(
        F.col("lo").isNull() | (F.col("event_count") < F.col("lo"))
        | (F.col("event_count") > F.col("hi")))
    assert bad.count() == 0


def test_stream_snapshots_stamp_totals(spark, folder, keys):
    got = reports.stream_snapshots(spark, folder)
    assert got.select("id").distinct().count() == got.count()
    assert got.agg(F.sum("event_count")).first()[0] == keys.count()
    assert got.select("snapshot_ts").distinct().count() == 1


def test_stream_window_counts_sum_to_keys(spark, folder, keys):
    got = reports.stream_window_counts(spark, folder)
    per_window = got.groupBy("window_start").agg(F.sum("event_count").alias("n"))
    want = keys.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))
    assert per_window.exceptAll(want).count() == 0 and want.exceptAll(per_window).count() == 0
    assert got.where(F.col("event_count") < 1).count() == 0


@pytest.mark.parametrize("name", ["stream_event_rate", "live_views_job"])
def test_rate_views_obey_bounds(spark, folder, keys, name):
    _check_rate(getattr(reports, name)(spark, folder), keys)


def test_rate_backfill_obeys_bounds(spark, folder):
    rows = reports.archive_rows(spark, folder).where(
        "itemid IS NOT NULL AND visitorid IS NOT NULL AND event IS NOT NULL "
        "AND timestamp IS NOT NULL")
    archive_keys = (rows.groupBy("visitorid", "timestamp")
                    .agg(F.collect_set("event").alias("types"))
                    .withColumn("window_start", F.window("timestamp", "10 seconds").start))
    _check_rate(reports.rate_backfill(spark, folder), archive_keys)


def test_stream_source_and_decode_match_batch(spark, folder):
    records = reports.topic_records(spark, folder)
    src = reports.stream_source(spark, folder)
    assert src.exceptAll(decode.record_text(records)).count() == 0
    assert src.count() == records.count()
    valid = decode.valid_events(decode.decode_messages(records), keep=decode.POSITION_COLUMNS)
    got = reports.stream_decode(spark, folder)
    assert got.exceptAll(valid).count() == 0 and valid.exceptAll(got).count() == 0


def test_dashboard_shows_the_live_views(spark, folder, keys):
    rows = reports.live_dashboard_job(spark, folder).collect()
    rate = [r for r in rows if r["panel"] == "rate"]
    windows = keys.select("window_start").distinct().count()
    assert len(rate) == 3 * windows and len({(r["event"], r["window_start"]) for r in rate}) == len(rate)
    totals = {r["event"]: r["event_count"] for r in rows if r["panel"] == "total"}
    for event in KNOWN_EVENTS:
        lo, hi, _ = _bounds(keys, [], event).first()
        assert lo <= totals.get(event, 0) <= hi
        assert lo <= sum(r["event_count"] for r in rate if r["event"] == event) <= hi


def test_merged_totals_count_each_event_in_one_layer(spark, folder, keys):
    rows = {r["event"]: r for r in reports.merged_totals_job(spark, folder).collect()}
    late = keys.where("event_ts >= '2024-05-15'")
    assert sum(r["live_count"] for r in rows.values()) == late.count()
    early = reports.archive_events(spark, folder).where("event_ts < '2024-05-15' and event is not null")
    assert {e: r["batch_count"] for e, r in rows.items() if r["batch_count"]} == \
        {r["event"]: r["count"] for r in early.groupBy("event").count().collect()}
    for event, row in rows.items():
        lo, hi, _ = _bounds(late, [], event).first()
        assert lo <= row["live_count"] <= hi and row["total_count"] == row["live_count"] + row["batch_count"] > 0
