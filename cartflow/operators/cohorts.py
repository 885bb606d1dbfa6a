"""How visitors come back: weekly cohorts of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def visitor_retention(events: DataFrame) -> DataFrame:
    """Per cohort and week, how many of the cohort's visitors came, and their share of it.

    Weeks run from Monday 00:00 UTC. A visitor belongs to the cohort of their
    first week. Any event counts; rows without visitor or time are left out.
    Plan: one aggregate per visitor over the weeks they came in, which tasks
    collect before the shuffle, so a visitor with many events costs no more than one row per task and week.
    """
    day = F.floor(F.unix_seconds("event_ts") / 86400)
    monday = F.floor((day + 3) / 7) * 7 - 3  # the epoch began on a Thursday
    visits = (events.where(F.col("visitor_id").isNotNull() & F.col("event_ts").isNotNull())
              .groupBy("visitor_id").agg(F.collect_set(monday.cast("int")).alias("weeks")))
    came = (visits.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
            .groupBy("first", ((F.col("week") - F.col("first")) / 7).cast("int").alias("weeks_later"))
            .agg(F.count(F.lit(1)).alias("n_visitors")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("n_visitors"))).over(Window.partitionBy("first"))
    return (came.withColumn("cohort_size", size)
            .select(F.date_from_unix_date("first").alias("cohort_week"), "weeks_later", "n_visitors", "cohort_size",
                    (F.col("n_visitors") / F.col("cohort_size")).alias("retention")))


# Reference SQL (DuckDB).
VISITOR_RETENTION_SQL = """
WITH v AS (
  SELECT DISTINCT visitorid, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
  FROM shop_events
  WHERE visitorid IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (
  SELECT visitorid, min(week) AS cohort_week FROM v GROUP BY visitorid),
s AS (
  SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS n_visitors,
       cohort_size, count(*) / cohort_size AS retention
FROM v JOIN c USING (visitorid) JOIN s USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""
