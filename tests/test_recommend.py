"""Recommendations on hand-written purchases."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cartflow.operators import metrics, recommend
from cartflow.plans import reports
from cartflow.schema import EVENT


def _events(spark, *rows):
    return spark.createDataFrame([(v, i, e, None, None) for v, i, e in rows], EVENT)


def test_rules_need_the_whole_antecedent_and_a_new_item(spark):
    baskets = spark.createDataFrame([("a", ["1", "2"]), ("b", ["1"]), ("c", ["1", "2", "3"]), ("d", ["9"])],
                                    "visitor_id string, items array<string>")
    rules = spark.createDataFrame([(["1", "2"], ["3"], 0.5, 2.0), (["2"], ["3"], 0.75, 3.0), (["1"], ["2"], 0.4, 1.5)],
                                  "antecedent array<string>, consequent array<string>, confidence double, lift double")
    found = {tuple(r) for r in recommend.from_rules(baskets, rules).collect()}
    assert found == {("a", "3", 0.75, 3.0), ("b", "2", 0.4, 1.5)}


def test_own_interest_outranks_popularity_and_bought_items_stay_out(spark):
    buys = [(f"v{i}", "hit", "transaction") for i in range(5)] + [("v0", "next", "transaction"), ("v1", "next", "transaction")]
    events = _events(spark, *buys, ("x", "rare", "addtocart"), ("x", "seen", "view"), ("x", "next", "view"), ("x", "hit", "wishlist"),
                     ("all", "hit", "transaction"), ("all", "next", "transaction"), ("all", "rare", "transaction"), ("all", "seen", "transaction"),
                     (None, "hit", "view"), ("y", None, "view"))
    found = {}
    for r in recommend.for_visitors(events, n=3).orderBy("item_rank").collect():
        found.setdefault(r["visitor_id"], []).append((r["item_rank"], r["item_id"], r["score"]))
    # Buyers: hit 6, next 3, rare 1, seen 1.
    assert found["x"] == [(1, "rare", 24.0), (2, "next", 7.0), (3, "hit", 6.5)]
    assert [i for _, i, _ in found["v0"]] == ["rare", "seen"]
    assert "all" not in found and "y" not in found


def test_first_places_and_much_seen_items_are_joined_without_a_shuffle(spark):
    draw = random.Random(5)  # made-up visits: a few items are seen by most
    kinds = ("view", "view", "addtocart", "transaction")
    events = _events(spark, *((f"v{draw.randrange(60)}", f"i{int(40 * draw.random() ** 3)}", draw.choice(kinds)) for _ in range(900)))
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        found = recommend.for_visitors(events)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert len(re.findall(r"BroadcastHashJoin \[place", plan)) == 1
        assert len(re.findall(r"BroadcastHashJoin \[item_id", plan)) == 2
        # With few common items, most come by the shuffled joins.
        assert rows(found) == rows(recommend.for_visitors(events, common=3))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_nobody_gets_anything_from_no_events(spark):
    assert recommend.for_visitors(spark.createDataFrame([], EVENT)).collect() == []


def test_more_later_purchases_are_hit_than_by_popularity(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    events = reports.archive_events(spark, folder)
    early = (F.col("event_ts") < "2024-05-22") & F.col("event").isin("view", "addtocart", "transaction")
    given = reports.visitor_recommendations_job(spark, folder).persist()
    assert given.groupBy("visitor_id").count().agg(F.min("count"), F.max("count")).first()[:] == (10, 10)
    bought = events.where("event = 'transaction' and visitor_id is not null and item_id is not null")
    pairs = (bought.where("event_ts >= '2024-05-22'").select("visitor_id", "item_id").distinct()
             .join(bought.where(early), ["visitor_id", "item_id"], "left_anti").persist())
    assert given.join(bought.where(early), ["visitor_id", "item_id"], "left_semi").count() == 0
    plain = recommend.for_visitors(events.where(early), viewed=1.0, carted=1.0)
    hits = lambda rows: rows.join(pairs, ["visitor_id", "item_id"]).count()
    assert hits(given) > hits(plain) > 0


def test_merged_totals_fill_missing_layers_with_zero(spark):
    table = lambda *rows: spark.createDataFrame(rows, "event string, event_count bigint")
    merged = metrics.merged_totals(table(("view", 3), ("x", 1)), table(("view", 4), ("", 2)))
    assert {tuple(r) for r in merged.collect()} == {("view", 3, 4, 7), ("x", 1, 0, 1), ("", 0, 2, 2)}
