"""The batch refresh replaces every view whole and is repeatable."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartflow.plans import reports
from cartflow.plans.batch_refresh import BATCH_VIEWS, refresh_batch_views
from cartflow.session import new_run_dir
from tests.conftest import rows_of


def test_refreshing_twice_gives_the_same_views(spark, data_dir):
    events = reports.archive_events(spark, f"{data_dir}/odd")
    store = reports.run_store(spark, new_run_dir(spark, "refresh"))
    as_of = F.lit("2024-05-30 00:00:00").cast("timestamp")
    first = rows_of(refresh_batch_views(events, store, as_of=as_of))
    views = {v: rows_of(store.read(v)) for v in BATCH_VIEWS}
    second = rows_of(refresh_batch_views(events, store, as_of=as_of))
    assert first == second
    assert {v: rows_of(store.read(v)) for v in BATCH_VIEWS} == views
    counts = dict(first)
    assert counts["funnel"] == 1 and counts["itemsets"] <= 10 and counts["rules"] <= 10
    assert counts["top_items"] == len(views["top_items"])
    assert all(r[0].split(",") == sorted(r[0].split(",")) for r in views["itemsets"])
