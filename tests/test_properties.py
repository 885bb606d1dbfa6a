"""Laws that hold for any input: itemset closure, stream equals batch."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest
from pyspark.sql import functions as F

from cartflow.operators import metrics, mining
from cartflow.plans import reports
from cartflow.schema import TOPIC_RECORD
from cartflow.session import new_run_dir
from cartflow.sources.topic import file_records_stream
from cartflow.sources.views import ViewStore
from cartflow.streaming import pipelines
from tests.conftest import rows_of


def test_every_subset_of_a_frequent_itemset_is_frequent(spark, data_dir):
    sets = {tuple(r.items): r.freq
            for r in reports.frequent_itemsets(spark, f"{data_dir}/sf0.001").collect()}
    assert sets
    for items, freq in sets.items():
        for drop in range(len(items)):
            subset = items[:drop] + items[drop + 1:]
            if subset:
                assert subset in sets and sets[subset] >= freq


def test_rules_follow_from_itemsets(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sets = {tuple(r.items): r.freq for r in reports.frequent_itemsets(spark, folder).collect()}
    n = reports.baskets(spark, folder).count()
    for r in reports.association_rules(spark, folder).collect():
        whole = tuple(sorted(r.antecedent + r.consequent))
        assert r.confidence == pytest.approx(sets[whole] / sets[tuple(r.antecedent)])
        assert r.lift == pytest.approx(r.confidence / (sets[tuple(r.consequent)] / n))
        assert r.confidence >= 0.2


def _in_order_events(seed: int, n: int = 300):
    """Made-up events in time order with distinct (visitor, time) keys, plus
    exact repeats of some, so dedup has work but no choice to make."""
    rng = random.Random(seed)
    t = 1_714_521_600_000
    rows = []
    for i in range(n):
        t += rng.randint(1, 4000)
        rows.append({"itemid": str(rng.randint(1, 20)), "visitorid": str(rng.randint(1, 15)),
                     "event": rng.choice(["view", "view", "addtocart", "transaction", "x"]),
                     "timestamp": t})
        if rng.random() < 0.1:
            rows.append(dict(rows[-1]))
    return rows


@pytest.mark.parametrize("seed,splits", [(1, 1), (2, 3), (3, 5)])
def test_in_order_stream_equals_batch(spark, seed, splits):
    rows = _in_order_events(seed)
    run = new_run_dir(spark, "stream_vs_batch")
    cut = [len(rows) * k // splits for k in range(splits + 1)]
    for b in range(splits):
        part = rows[cut[b]:cut[b + 1]]
        records = [(None, json.dumps(r).encode(), "t", 0, cut[b] + i, dt.datetime(2024, 5, 1), 0)
                   for i, r in enumerate(part)]
        spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.parquet(f"{run}/in/b{b}")
        time.sleep(1.1)
    store = ViewStore(spark, f"{run}/views", database=f"p_{run.rsplit('-', 1)[-1]}")
    clean = pipelines.clean_events(file_records_stream(spark, f"{run}/in/*",
                                                       max_files_per_trigger=1))
    q = pipelines.start_view_sink(metrics.event_rate(clean), store, "event_rate",
                                  f"{run}/ck", None, "update")
    q.awaitTermination()
    batch_events = spark.createDataFrame(
        [(r["visitorid"], r["itemid"], r["event"], r["timestamp"]) for r in rows],
        "visitor_id string, item_id string, event string, ms long") \
        .select("visitor_id", "item_id", "event", F.timestamp_millis("ms").alias("event_ts")) \
        .dropDuplicates()
    assert rows_of(store.resolve("event_rate")) == rows_of(metrics.event_rate(batch_events))


def test_capped_baskets_are_a_subset_of_baskets(spark, data_dir):
    folder = f"{data_dir}/odd"
    full = {r.visitor_id: set(r.items) for r in reports.baskets(spark, folder).collect()}
    capped = reports.baskets_capped(spark, folder).collect()
    assert sum(len(r.items) for r in capped) <= 100
    assert all(set(r.items) <= full[r.visitor_id] for r in capped)
    assert mining.min_count(len(full), 0.005) >= 1
