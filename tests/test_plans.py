"""The physical plans have the shape the design relies on."""

from __future__ import annotations

import pytest

from cartflow.plans import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


QUERIES = ["item_event_counts", "event_totals", "item_event_matrix", "cart_abandonment",
           "top_abandoned", "conversion_funnel", "top_items", "sql_top_items", "window_counts",
           "event_rate", "dedup_events", "dedup_collisions", "baskets", "baskets_capped",
           "decode_events", "quarantine_messages", "late_messages", "serve_latest_totals",
           "serve_rate_series", "visitor_funnel", "clean_conversion_funnel", "heavy_viewers",
           "item_conversion", "visitor_sessions", "purchase_latency",
           "daily_funnel"]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, folder, name):
    plan = plan_of(getattr(reports, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_top_items_limits_before_the_shuffle(spark, folder):
    plan = plan_of(reports.top_items(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<itemid:string,event:string>" in plan


def test_baskets_push_the_purchase_filter_to_the_scan(spark, folder):
    plan = plan_of(reports.baskets(spark, folder))
    assert "EqualTo(event,transaction)" in plan
    assert "partial_collect_set" in plan


def test_funnel_scans_one_column_once(spark, folder):
    plan = plan_of(reports.conversion_funnel(spark, folder))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<event:string>" in plan


def test_collisions_pre_aggregate_before_shuffling(spark, folder):
    plan = plan_of(reports.dedup_collisions(spark, folder))
    first_exchange = plan.rindex("Exchange")
    assert "partial_count" in plan[first_exchange:]


def test_abandoned_top_k_is_a_take_ordered(spark, folder):
    plan = plan_of(reports.top_abandoned(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_heavy_viewer_exclusion_is_a_broadcast_anti_join(spark, folder):
    plan = plan_of(reports.clean_conversion_funnel(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_purchase_latency_reads_only_views_and_purchases(spark, folder):
    plan = plan_of(reports.purchase_latency(spark, folder))
    assert "In(event, [transaction,view])" in plan
    assert "partial_min" in plan.split("Exchange hashpartitioning")[-1]


def test_item_conversion_pre_aggregates_at_both_steps(spark, folder):
    plan = plan_of(reports.item_conversion(spark, folder))
    steps = plan.split("Exchange hashpartitioning")
    assert len(steps) == 3
    assert "partial_max" in steps[2]
    assert "partial_count" in steps[1]
    assert "ReadSchema: struct<itemid:string,visitorid:string,event:string>" in plan
    assert "PushedFilters: [IsNotNull(itemid), IsNotNull(visitorid)]" in plan
