"""Visitor sessions: independent of the bucket size, spread by bucket."""

from __future__ import annotations

from cartflow.operators.sessions import visitor_sessions
from cartflow.plans import reports
from tests.conftest import rows_of


def test_buckets_do_not_change_sessions(spark, data_dir):
    events = reports.archive_events(spark, f"{data_dir}/odd")
    fine = rows_of(visitor_sessions(events, bucket="1 minute"))
    assert fine == rows_of(visitor_sessions(events, bucket="1 day"))
    assert fine == rows_of(visitor_sessions(events, bucket="7 days"))


def test_sessions_split_on_the_gap(spark):
    # Made-up events: a 29-minute pause stays in one session, 30 minutes splits.
    rows = [("v", "i", "view", None, f"2024-05-01 10:{m:02d}:00") for m in (0, 29)] + \
           [("v", "i", "transaction", 1, "2024-05-01 11:00:00")] + \
           [("v", "i", "view", None, "2024-05-01 11:00:00")]
    events = spark.createDataFrame(rows, "visitor_id string, item_id string, event string, "
                                         "transaction_id long, event_ts string") \
        .selectExpr("visitor_id", "item_id", "event", "transaction_id",
                    "to_timestamp(event_ts) AS event_ts")
    got = sorted((r.n_events, r.n_view, r.n_transaction)
                 for r in visitor_sessions(events, bucket="1 minute").collect())
    assert got == [(2, 1, 1), (2, 2, 0)]


def test_hot_visitor_is_spread_by_bucket(spark, data_dir):
    plan = reports.visitor_sessions(spark, f"{data_dir}/sf0.001") \
        ._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.split("Exchange")[-1]
    assert "hashpartitioning(visitor_id" in first_shuffle
    assert "_groupingexpression" in first_shuffle.split("ENSURE_REQUIREMENTS")[0]


def test_one_long_session_is_stitched_across_buckets(spark):
    # Made-up events: one visitor active every 10 minutes for three days, a
    # single session crossing 72 hour buckets, plus a second visitor's visit.
    start = 1_714_521_600
    rows = [("hot", "i", "view", None, start + 600 * k) for k in range(432)]
    rows += [("other", "i", "transaction", 1, start + 3600)]
    events = spark.createDataFrame(rows, "visitor_id string, item_id string, event string, "
                                         "transaction_id long, s long") \
        .selectExpr("visitor_id", "item_id", "event", "transaction_id",
                    "timestamp_seconds(s) AS event_ts")
    got = sorted((r.visitor_id, r.n_events) for r in visitor_sessions(events).collect())
    assert got == [("hot", 432), ("other", 1)]


def test_hot_visitor_time_key_collapses_before_the_shuffle(spark):
    # Made-up events: one (visitor, time) key holds a third of all rows, as
    # repeated deliveries of a crawler's event would; the rest are ordinary
    # visitors with a few visits each.
    import duckdb
    import pandas as pd

    from cartflow.operators.sessions import VISITOR_SESSIONS_SQL
    from tests.conftest import duck_rows

    start = 1_714_521_600
    hot = [("bot", "i0", "view", start)] * 3000
    rest = [(f"v{k % 300}", f"i{k % 17}", ("view", "addtocart", "transaction")[k % 3],
             start + 60 * k + 7200 * (k % 5)) for k in range(6000)]
    frame = pd.DataFrame(hot + rest, columns=["visitor_id", "item_id", "event", "s"])
    events = (spark.createDataFrame(frame).repartition(8)
              .selectExpr("visitor_id", "item_id", "event", "timestamp_seconds(s) AS event_ts"))
    sessions = visitor_sessions(events)

    plan = sessions._jdf.queryExecution().executedPlan().toString()
    below_first_shuffle = plan.split("Exchange hashpartitioning")[-1]
    assert "partial_count" in below_first_shuffle

    frame["timestamp"] = pd.to_datetime(frame["s"], unit="s")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.register("shop_events", frame.rename(columns={"visitor_id": "visitorid"}))
    expected = duck_rows(con, VISITOR_SESSIONS_SQL)
    got = rows_of(sessions.select("visitor_id", "session_start", "session_end", "n_events",
                                  "n_view", "n_addtocart", "n_transaction"))
    assert got == expected
    assert ("bot", 3000) in {(r[0], r[3]) for r in got}


def test_an_exact_gap_splits_within_one_bucket_too(spark):
    events = spark.sql("""SELECT 'v' visitor_id, 'i' item_id, 'view' event, timestamp '2024-05-01 10:05:00' event_ts
                          UNION ALL SELECT 'v', 'i', 'view', timestamp '2024-05-01 10:35:00'""")
    assert visitor_sessions(events).count() == visitor_sessions(events, bucket="1 minute").count() == 2
