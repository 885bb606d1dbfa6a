"""Dashboard panels on small hand-built views, with every expected row written out.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartflow.operators import metrics, mining, serving
from cartflow.schema import EVENT

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
FUNNEL = """batch_ts timestamp, n_view bigint, n_addtocart bigint, n_transaction bigint,
            view_to_cart_rate double, cart_to_transaction_rate double, view_to_transaction_rate double"""


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def listed(df) -> list[tuple]:
    """Rows in their order, with times as seconds since ``T0``."""
    start = int(T0.timestamp() * 1000)
    plain = df.select(*[((F.unix_millis(c) - start) / 1000).alias(c) if t == "timestamp" else F.col(c)
                        for c, t in df.dtypes])
    return [tuple(r) for r in plain.collect()]


@pytest.fixture(scope="module")
def snapshots(spark):
    """Totals up to second 600; the default range begins at second 300."""
    rows = [("view", 90, 299.999), ("view", 100, 300), ("transaction", 2, 300),
            ("view", 500, 400), ("addtocart", 7, 450), ("addtocart", 9, 450),
            # The job restarted, so totals fell; this batch was written twice.
            ("view", 3, 500), ("view", 3, 500),
            ("transaction", None, 550), ("search", 50, 600)]
    return spark.createDataFrame([(str(i), e, n, at(s)) for i, (e, n, s) in enumerate(rows)],
                                 "id string, event string, count int, time_stamp timestamp")


def test_latest_totals(snapshots):
    assert sorted(listed(serving.latest_totals(snapshots))) == [
        ("addtocart", 9, 450), ("transaction", 2, 300), ("view", 3, 500)]
    assert sorted(listed(serving.latest_totals(snapshots, at(300), at(400)))) == [
        ("transaction", 2, 300), ("view", 500, 400)]
    assert listed(serving.latest_totals(snapshots.limit(0))) == []


def test_total_history(snapshots):
    assert listed(serving.total_history(snapshots)) == [
        ("transaction", 300, 2), ("view", 300, 100), ("view", 400, 500),
        ("addtocart", 450, 7), ("addtocart", 450, 9), ("view", 500, 3)]
    assert listed(serving.total_history(snapshots, at(400), at(450))) == [
        ("view", 400, 500), ("addtocart", 450, 7), ("addtocart", 450, 9)]
    assert listed(serving.total_history(snapshots.limit(0))) == []


def test_rate_series_runs_by_window(spark):
    view = spark.createDataFrame([(at(20), at(30), 0, 0, 1), (at(0), at(10), 4, 2, 0)],
                                 "window_start timestamp, window_end timestamp, n_view bigint, n_addtocart bigint, n_transaction bigint")
    assert listed(serving.rate_series(view)) == [(0, 4, 2, 0), (20, 0, 0, 1)]
    assert listed(serving.rate_series(view.limit(0))) == []


def test_leaderboard_of_one_type_by_rank(spark):
    view = spark.createDataFrame([("view", 2, "b", 5), ("addtocart", 1, "c", 9), ("view", 1, "a", 5)],
                                 "event string, item_rank int, item_id string, total_count bigint")
    assert listed(serving.leaderboard(view)) == [(1, "a", 5), (2, "b", 5)]
    assert listed(serving.leaderboard(view, "addtocart")) == [(1, "c", 9)]
    assert listed(serving.leaderboard(view, "transaction")) == []


def test_funnel_tiles_take_the_latest_value_of_each_column(spark):
    view = spark.createDataFrame([(at(60), 20, None, 4, None, 50.0, 20.0), (at(0), 10, 5, 1, 50.0, 20.0, 10.0)], FUNNEL)
    assert listed(serving.funnel_totals(view)) == [(20, 5, 4)]
    assert listed(serving.funnel_rates(view)) == [(50.0, 50.0, 20.0)]
    assert listed(serving.funnel_totals(view.limit(0))) == [(0, 0, 0)]
    assert listed(serving.funnel_rates(view.limit(0))) == [(None, None, None)]


def test_abandoned_items_by_count_then_item(spark):
    view = spark.createDataFrame([("b", 5, 0, 5, 1.0), ("a", 6, 1, 5, 5 / 6), ("c", 9, 2, 7, 7 / 9)],
                                 "item_id string, n_addtocart bigint, n_transaction bigint, abandoned_count bigint, abandon_rate double")
    shown = serving.abandoned_for_display(view).orderBy("display_rank").select("display_rank", "item_id", "abandoned_count")
    assert listed(shown) == [(1, "c", 7), (2, "a", 5), (3, "b", 5)]
    assert listed(serving.abandoned_for_display(view.limit(0))) == []


def test_itemsets_as_text_by_frequency_then_text(spark):
    view = spark.createDataFrame([(["b"], 3), (["b", "a"], 3), (["c"], 8), (["d"], 1)], "items array<string>, freq bigint")
    assert listed(mining.top_itemsets_text(view, 3)) == [("c", 8), ("a,b", 3), ("b", 3)]
    assert listed(mining.top_itemsets_text(view.limit(0))) == []


def test_strongest_rules_are_shown_by_ascending_lift(spark):
    view = spark.createDataFrame([(["a"], ["b"], 0.9, 2.0), (["z", "c"], ["b"], 0.8, 1.5), (["d"], ["b"], 0.8, 1.5), (["e"], ["b"], 0.8, 1.2)],
                                 "antecedent array<string>, consequent array<string>, confidence double, lift double")
    shown = mining.top_rules_text(view, 3).orderBy("display_rank")
    assert listed(shown) == [("c,z", "b", 0.8, 1.5, 1), ("d", "b", 0.8, 1.5, 2), ("a", "b", 0.9, 2.0, 3)]
    assert listed(mining.top_rules_text(view.limit(0))) == []


@pytest.fixture(scope="module")
def visits(spark):
    """Ten events with a visitor: ``crawler`` has half, ``buyer`` three, ``reader`` two; two have none."""
    rows = [("crawler", "view")] * 5 + [("buyer", "view")] * 2 + [("buyer", "addtocart")] + [("reader", "view")] * 2
    rows += [(None, "view"), (None, "transaction")]
    return spark.createDataFrame([(v, "i", e, None, at(n)) for n, (v, e) in enumerate(rows)], EVENT)


def test_heavy_viewers_from_exactly_the_least_share(visits):
    assert sorted(listed(metrics.heavy_viewers(visits, 0.2))) == [("crawler", 5, 5, 0.5), ("reader", 2, 2, 0.2)]
    assert listed(metrics.heavy_viewers(visits, 0.3)) == [("crawler", 5, 5, 0.5)]
    assert listed(metrics.heavy_viewers(visits.limit(0))) == []


@pytest.mark.parametrize("min_share, views, to_cart", [(0.2, 3, 33.33), (0.3, 5, 20.0), (1e-9, 3, 33.33)])
def test_funnel_without_heavy_viewers(visits, min_share, views, to_cart):
    row = metrics.clean_conversion_funnel(visits, min_share).first()
    assert (row["n_view"], row["n_addtocart"], row["n_transaction"]) == (views, 1, 1)
    assert (row["view_to_cart_rate"], row["cart_to_transaction_rate"], row["view_to_transaction_rate"]) == (to_cart, 100.0, to_cart)
