"""Visitor sessions: runs of a visitor's events separated by less than a gap.

A new session starts when an event comes at least ``gap`` after the
visitor's previous event (Spark's ``session_window`` rule). Each session
reports its first and last event time and its event counts, so conversion
can be read per visit rather than per visitor or per event.

Plan, built for a visitor holding a large share of all events (a crawler):
sessionizing per visitor would send all of that visitor's events to one
task. Instead, sessions are first formed inside (visitor, time bucket)
groups, which spreads a hot visitor over as many tasks as it has buckets;
the few session fragments per visitor are then stitched across bucket
boundaries with a running window over fragments, not events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cartflow.schema import KNOWN_EVENTS

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
           "day": 86_400_000_000}


def _micros(duration: str) -> int:
    """``"30 minutes"`` -> microseconds."""
    amount, unit = duration.split()
    return int(amount) * _MICROS[unit.lower().rstrip("s")]


def visitor_sessions(events: DataFrame, gap: str = "30 minutes",
                     bucket: str = "1 hour") -> DataFrame:
    """One row per visitor session, with its time span and event counts.

    Events without a visitor or time are left out. ``bucket`` only shapes the
    plan (smaller buckets spread a hot visitor further); the result does not
    depend on it.
    """
    gap_us, bucket_us = _micros(gap), _micros(bucket)
    # Spark's session window also joins events exactly one gap apart.
    within = f"{gap_us - 1} microseconds"
    present = events.where(F.col("visitor_id").isNotNull() & F.col("event_ts").isNotNull())
    counts = [F.count_if(F.col("event") == F.lit(t)).alias(f"n_{t}") for t in KNOWN_EVENTS]
    fragments = (present
                 .groupBy("visitor_id",
                          F.floor(F.unix_micros("event_ts") / bucket_us).alias("_bucket"),
                          F.session_window("event_ts", within).alias("_w"))
                 .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
                      F.count(F.lit(1)).alias("n_events"), *counts))
    order = Window.partitionBy("visitor_id").orderBy("first_ts", "last_ts")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.max("last_ts").over(before)
    starts = prev_last.isNull() | (
        F.unix_micros("first_ts") - F.unix_micros(prev_last) >= F.lit(gap_us))
    numbered = (fragments.withColumn("_starts", starts.cast("int"))
                .withColumn("_session", F.sum("_starts").over(
                    order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("visitor_id", "_session")
            .agg(F.min("first_ts").alias("session_start"),
                 F.max("last_ts").alias("session_end"),
                 F.sum("n_events").alias("n_events"),
                 *[F.sum(f"n_{t}").alias(f"n_{t}") for t in KNOWN_EVENTS])
            .drop("_session"))


# --- Reference SQL (DuckDB, over the archive table ``shop_events``) ---------

# Gaps and islands over every event, ordered per visitor: the brute-force form
# of the same sessions.
VISITOR_SESSIONS_SQL = """
WITH e AS (
  SELECT visitorid, "timestamp" AS ts, event
  FROM shop_events
  WHERE visitorid IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY visitorid ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY visitorid ORDER BY ts) >= INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM e),
g AS (
  SELECT *, sum(starts) OVER (PARTITION BY visitorid ORDER BY ts
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f)
SELECT visitorid AS visitor_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS n_events,
       count(*) FILTER (WHERE event = 'view') AS n_view,
       count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
       count(*) FILTER (WHERE event = 'transaction') AS n_transaction
FROM g
GROUP BY visitorid, session
"""
