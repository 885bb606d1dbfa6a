"""Dashboard queries over the serving views.

Each function takes a view as a DataFrame and returns what one dashboard
panel shows. They are small reads; the heavy work happened when the view was
built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartflow.schema import KNOWN_EVENTS

FIVE_MINUTES = dt.timedelta(minutes=5)


def _time_range(snapshots: DataFrame, start, end) -> tuple[Column, Column]:
    """``[start, end]`` as columns; ``end`` defaults to the latest snapshot time."""
    end_col = F.lit(end) if end is not None else \
        snapshots.agg(F.max("time_stamp")).scalar()
    start_col = F.lit(start) if start is not None else \
        end_col - F.expr(f"INTERVAL {int(FIVE_MINUTES.total_seconds())} SECONDS")
    return start_col, end_col


def _recent_known(snapshots: DataFrame, start, end) -> DataFrame:
    if "snapshot_ts" in snapshots.columns:  # the live job's own view
        snapshots = snapshots.withColumnsRenamed({"snapshot_ts": "time_stamp", "event_count": "count"})
    lo, hi = _time_range(snapshots, start, end)
    return snapshots.where(F.col("event").isin(*KNOWN_EVENTS) & F.col("count").isNotNull()
                           & (F.col("time_stamp") >= lo) & (F.col("time_stamp") <= hi))


def latest_totals(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    """Per known event type, the running total of its latest snapshot in range.

    ``snapshots`` has ``event``, ``count`` and ``time_stamp``, or the live
    job's names for the latter two, ``event_count`` and ``snapshot_ts``. When several
    rows share the latest time, the larger count wins; retried rows (same
    values, new id) change nothing. The range defaults to the five minutes
    up to the latest snapshot, both ends inclusive.
    """
    latest = F.max(F.struct("time_stamp", "count")).alias("_l")
    return (_recent_known(snapshots, start, end).groupBy("event").agg(latest)
            .select("event", F.col("_l.count").cast("long").alias("event_count"),
                    F.col("_l.time_stamp").alias("snapshot_ts")))


def total_history(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    """The running totals of known event types in range, one row per distinct
    (event, time, count), ordered by time for charting."""
    return (_recent_known(snapshots, start, end)
            .select("event", F.col("time_stamp").alias("snapshot_ts"),
                    F.col("count").cast("long").alias("event_count"))
            .distinct()
            .orderBy("snapshot_ts", "event", "event_count"))


def rate_series(rate_view: DataFrame) -> DataFrame:
    """The three per-window counts of the rate view as one series, by window."""
    return (rate_view.select("window_start", "n_view", "n_addtocart", "n_transaction")
            .orderBy("window_start"))


def live_panels(snapshots: DataFrame, rate_view: DataFrame) -> DataFrame:
    """What the dashboard shows of the live views, as one table.

    Panel ``total`` has the latest running total of each known event type,
    panel ``rate`` the count of each known type per window, zeros included.
    """
    totals = latest_totals(snapshots).select(
        F.lit("total").alias("panel"), "event", F.lit(None).cast("timestamp").alias("window_start"),
        "event_count")
    counts = F.array(*[F.struct(F.lit(e).alias("event"), F.col(f"n_{e}").alias("event_count"))
                       for e in KNOWN_EVENTS])
    rates = (rate_series(rate_view).select("window_start", F.inline(counts))
             .select(F.lit("rate").alias("panel"), "event", "window_start", "event_count"))
    return totals.unionByName(rates)


def leaderboard(top_items_view: DataFrame, event_type: str = "view") -> DataFrame:
    """The ranked items of one event type from the top-items view."""
    return (top_items_view.where(F.col("event") == F.lit(event_type))
            .select("item_rank", "item_id", "total_count")
            .orderBy("item_rank"))


def _latest_non_null(name: str) -> Column:
    return F.max_by(F.col(name), F.when(F.col(name).isNotNull(), F.col("batch_ts"))).alias(name)


def funnel_rates(funnel_view: DataFrame) -> DataFrame:
    """The three conversion percentages, each from the latest row that has it."""
    return funnel_view.agg(*[_latest_non_null(c) for c in
                             ("view_to_cart_rate", "cart_to_transaction_rate",
                              "view_to_transaction_rate")])


def funnel_totals(funnel_view: DataFrame) -> DataFrame:
    """The three funnel counts, each from the latest row that has it; zeros when empty."""
    return funnel_view.agg(*[F.coalesce(_latest_non_null(c), F.lit(0)).cast("long").alias(c)
                             for c in ("n_view", "n_addtocart", "n_transaction")])


def abandoned_for_display(top_abandoned_view: DataFrame) -> DataFrame:
    """The abandoned-items view re-sorted by abandoned count, with a display rank.

    The view holds at most ten rows, so the single-partition window is cheap.
    """
    order = Window.orderBy(F.desc("abandoned_count"), F.asc("item_id"))
    return top_abandoned_view.withColumn("display_rank", F.row_number().over(order).cast("int"))


# --- Reference SQL (DuckDB) -------------------------------------------------

LATEST_TOTALS_SQL = """
WITH r AS (
  SELECT * FROM total_snapshots
  WHERE event IN ('view', 'addtocart', 'transaction') AND "count" IS NOT NULL
    AND time_stamp <= (SELECT max(time_stamp) FROM total_snapshots)
    AND time_stamp >= (SELECT max(time_stamp) FROM total_snapshots) - INTERVAL 5 MINUTE)
SELECT event, CAST(arg_max("count", (time_stamp, "count")) AS BIGINT) AS event_count,
       max(time_stamp) AS snapshot_ts
FROM r
GROUP BY event
"""

TOTAL_HISTORY_SQL = """
SELECT DISTINCT event, time_stamp AS snapshot_ts, CAST("count" AS BIGINT) AS event_count
FROM total_snapshots
WHERE event IN ('view', 'addtocart', 'transaction') AND "count" IS NOT NULL
  AND time_stamp <= (SELECT max(time_stamp) FROM total_snapshots)
  AND time_stamp >= (SELECT max(time_stamp) FROM total_snapshots) - INTERVAL 5 MINUTE
"""

RESOLVED_RATE_VIEW_SQL = """
SELECT window_start, window_end, CAST(n_view AS BIGINT) AS n_view,
       CAST(addtocart AS BIGINT) AS n_addtocart, CAST("transaction" AS BIGINT) AS n_transaction
FROM rate_updates
QUALIFY row_number() OVER (PARTITION BY window_start
                           ORDER BY batch_id DESC, window_end DESC, n_view DESC,
                                    addtocart DESC, "transaction" DESC) = 1
"""

RATE_SERIES_SQL = """
SELECT window_start, n_view, n_addtocart, n_transaction
FROM (""" + RESOLVED_RATE_VIEW_SQL + """) AS v
"""

# Dashboard panels over views built from the archive table ``shop_events``.
LEADERBOARD_VIEW_SQL = """
SELECT item_rank, item_id, total_count FROM (
  SELECT event, itemid AS item_id, count(*) AS total_count,
         CAST(row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, itemid ASC) AS INTEGER)
           AS item_rank
  FROM shop_events
  WHERE itemid IS NOT NULL AND event IS NOT NULL
  GROUP BY event, itemid) AS r
WHERE item_rank <= 10 AND event = 'view'
"""

FUNNEL_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE event = 'view') AS n_view,
       count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
       count(*) FILTER (WHERE event = 'transaction') AS n_transaction
FROM shop_events
"""

FUNNEL_RATES_SQL = """
WITH c AS (""" + FUNNEL_TOTALS_SQL + """)
SELECT CASE WHEN n_view > 0 THEN ((20000 * n_addtocart + n_view) // (2 * n_view)) / 100.0 ELSE 0.0 END
         AS view_to_cart_rate,
       CASE WHEN n_addtocart > 0 THEN ((20000 * n_transaction + n_addtocart) // (2 * n_addtocart)) / 100.0
            ELSE 0.0 END AS cart_to_transaction_rate,
       CASE WHEN n_view > 0 THEN ((20000 * n_transaction + n_view) // (2 * n_view)) / 100.0 ELSE 0.0 END
         AS view_to_transaction_rate
FROM c
"""

ABANDONED_DISPLAY_SQL = """
WITH m AS (
  SELECT itemid AS item_id,
         count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
         count(*) FILTER (WHERE event = 'transaction') AS n_transaction
  FROM shop_events WHERE itemid IS NOT NULL GROUP BY itemid),
t AS (
  SELECT item_id, n_addtocart, n_transaction, n_addtocart - n_transaction AS abandoned_count,
         CAST(n_addtocart - n_transaction AS DOUBLE) / n_addtocart AS abandon_rate
  FROM m WHERE n_addtocart > 0
  ORDER BY abandon_rate DESC, abandoned_count DESC, item_id ASC
  LIMIT 10)
SELECT *, CAST(row_number() OVER (ORDER BY abandoned_count DESC, item_id ASC) AS INTEGER)
         AS display_rank
FROM t
"""
