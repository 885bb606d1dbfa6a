"""Event counts, rankings, cart abandonment, the funnel and window counts.

Every function takes events with the columns ``visitor_id``, ``item_id``,
``event`` and ``event_ts`` (see :func:`cartflow.sources.archive.legacy_events`
for the archive's wire-named layout) and returns a DataFrame. Event values
match exactly: case and white space count, so ``'View'`` is not ``'view'``.
Unknown values are kept in long-form results and get no pivot column.

Plans: every aggregate is a hash aggregate with a map-side partial step, so a
hot item or visitor is pre-counted in each task before the shuffle. Pivots use
``count_if`` inside one aggregate, so no distinct-value discovery pass runs.
The per-type top-n keeps its rank filter directly on ``row_number``, which
Spark turns into a partial ``WindowGroupLimit`` before the shuffle: only n
rows per type and task cross the network, however many items there are.

The ``*_SQL`` constants state the same results in DuckDB SQL over the
``shop_events`` table; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartflow.functions.columns import percent_half_up, safe_ratio, utc_date
from cartflow.schema import KNOWN_EVENTS


def _count_of(event_type: str) -> Column:
    return F.count_if(F.col("event") == F.lit(event_type))


def item_event_counts(events: DataFrame) -> DataFrame:
    """Rows per (item, event type); rows with a null item or type are left out."""
    return (events
            .where(F.col("item_id").isNotNull() & F.col("event").isNotNull())
            .groupBy("item_id", "event")
            .agg(F.count(F.lit(1)).alias("total_count")))


def event_totals(events: DataFrame) -> DataFrame:
    """Rows per event type, unknown types and the empty string included."""
    return (events.where(F.col("event").isNotNull())
            .groupBy("event")
            .agg(F.count(F.lit(1)).alias("event_count")))


def merged_totals(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Event totals of the batch and the live layer, side by side and summed.

    Both have ``event`` and ``event_count`` and must count different events.
    """
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return (batch.withColumnRenamed("event_count", "batch_count")
            .join(live.withColumnRenamed("event_count", "live_count"), "event", "full_outer")
            .select("event", count("batch_count"), count("live_count"))
            .withColumn("total_count", F.col("batch_count") + F.col("live_count")))


def item_event_matrix(events: DataFrame,
                      types: tuple[str, ...] = ("addtocart", "transaction")) -> DataFrame:
    """One row per item with a zero-filled count column ``n_<type>`` per type."""
    return (events.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(*[_count_of(t).alias(f"n_{t}") for t in types]))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per item: carts, purchases, carts minus purchases and its share of carts.

    Visitors are not matched, so a purchase without a cart still counts and
    the difference can be negative; it is not clamped. The rate is 0.0 for an
    item without carts.
    """
    m = item_event_matrix(events)
    abandoned = F.col("n_addtocart") - F.col("n_transaction")
    return m.select(
        "item_id", "n_addtocart", "n_transaction",
        abandoned.alias("abandoned_count"),
        safe_ratio(abandoned, F.col("n_addtocart")).alias("abandon_rate"))


def top_abandoned(abandonment: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with carts that are most abandoned, by rate then count.

    Ties fall to ``item_id`` ascending. ``orderBy`` directly followed by
    ``limit`` plans as a per-task top-n and one small merge.
    """
    return (abandonment.where(F.col("n_addtocart") > 0)
            .orderBy(F.desc("abandon_rate"), F.desc("abandoned_count"), F.asc("item_id"))
            .limit(n))


# ``as_of`` value that stamps the funnel with the latest event time of its
# input, found in the same aggregate as the counts.
LATEST_EVENT = "latest_event"


def conversion_funnel(events: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """One row: views, carts, purchases and the three conversion percentages.

    Rates divide event counts, ignoring visitors and order, so they may pass
    100. Each is rounded half up to 2 decimals, and is 0.0 on a zero
    denominator. A global aggregate always yields one row, so empty input
    gives zeros. ``as_of`` stamps the row: a timestamp column,
    :data:`LATEST_EVENT` for the input's latest event time (the run time
    when the input is empty), or by default the run time.
    """
    aggs = [_count_of(t).alias(f"n_{t}") for t in KNOWN_EVENTS]
    if isinstance(as_of, str):
        if as_of != LATEST_EVENT:
            raise ValueError(f"as_of must be a column or {LATEST_EVENT!r}")
        aggs.append(F.max("event_ts").alias("_latest"))
        stamp = F.coalesce(F.col("_latest"), F.current_timestamp())
    else:
        stamp = as_of if as_of is not None else F.current_timestamp()
    return events.agg(*aggs).select(
        stamp.cast("timestamp").alias("batch_ts"),
        "n_view", "n_addtocart", "n_transaction",
        percent_half_up("n_addtocart", "n_view").alias("view_to_cart_rate"),
        percent_half_up("n_transaction", "n_addtocart").alias("cart_to_transaction_rate"),
        percent_half_up("n_transaction", "n_view").alias("view_to_transaction_rate"))


def daily_funnel(events: DataFrame) -> DataFrame:
    """The funnel per UTC event date: a conversion trend instead of one total.

    Same counts and half-up rates as :func:`conversion_funnel`, one row per
    date that has events; events without a time form the row with a null
    date. The date is the archive's partition rule (UTC calendar day of
    ``event_ts``), so over a date-partitioned archive a date filter prunes
    partitions. Plan: one hash aggregate on the date with a map-side partial
    step; a hot day is pre-counted in every task.
    """
    return (events.groupBy(utc_date("event_ts").alias("event_date"))
            .agg(*[_count_of(t).alias(f"n_{t}") for t in KNOWN_EVENTS])
            .select("event_date", "n_view", "n_addtocart", "n_transaction",
                    percent_half_up("n_addtocart", "n_view").alias("view_to_cart_rate"),
                    percent_half_up("n_transaction", "n_addtocart")
                    .alias("cart_to_transaction_rate"),
                    percent_half_up("n_transaction", "n_view").alias("view_to_transaction_rate")))


def visitor_funnel(events: DataFrame) -> DataFrame:
    """One row: the funnel counted in visitors instead of events.

    A visitor is a viewer, carter or buyer when it has at least one event of
    that exact type. Rates are matched per visitor, so they never pass 100:
    ``view_to_cart_rate`` is the share of viewers who also carted,
    ``cart_to_transaction_rate`` the share of carters who also bought, and
    ``view_to_transaction_rate`` the share of viewers who also bought; each
    is rounded half up to 2 decimals and 0.0 without viewers or carters.

    Plan: one hash aggregate per visitor with a map-side partial step (a
    crawler with millions of views collapses inside each task), then a
    global count over one row per visitor.
    """
    flags = (events.where(F.col("visitor_id").isNotNull())
             .groupBy("visitor_id")
             .agg(*[F.max((F.col("event") == F.lit(t)).cast("int")).alias(t)
                    for t in KNOWN_EVENTS]))
    has = {t: F.coalesce(F.col(t), F.lit(0)) == 1 for t in KNOWN_EVENTS}
    counts = flags.agg(
        F.count(F.lit(1)).alias("n_visitors"),
        F.count_if(has["view"]).alias("n_viewers"),
        F.count_if(has["addtocart"]).alias("n_carters"),
        F.count_if(has["transaction"]).alias("n_buyers"),
        F.count_if(has["view"] & has["addtocart"]).alias("_viewed_carted"),
        F.count_if(has["addtocart"] & has["transaction"]).alias("_carted_bought"),
        F.count_if(has["view"] & has["transaction"]).alias("_viewed_bought"))
    return counts.select(
        "n_visitors", "n_viewers", "n_carters", "n_buyers",
        percent_half_up("_viewed_carted", "n_viewers").alias("view_to_cart_rate"),
        percent_half_up("_carted_bought", "n_carters").alias("cart_to_transaction_rate"),
        percent_half_up("_viewed_bought", "n_viewers").alias("view_to_transaction_rate"))


def item_conversion(events: DataFrame) -> DataFrame:
    """Per item: distinct visitors who viewed, carted and bought it, and the
    share of its viewers who went on to buy it.

    Unlike :func:`cart_abandonment`, visitors are matched: a visitor counts
    once per item and type however many events it sent. ``view_to_buy_rate``
    is ``100 * viewers who also bought / viewers``, rounded half up to 2
    decimals, 0.0 without viewers.

    Plan: a hash aggregate per (item, visitor) with a map-side partial step
    (a crawler's repeated views collapse in each task), then one per item,
    also pre-aggregated, so a hot item is counted in parts before its final
    merge.
    """
    flags = (events.where(F.col("item_id").isNotNull() & F.col("visitor_id").isNotNull())
             .groupBy("item_id", "visitor_id")
             .agg(*[F.max((F.col("event") == F.lit(t)).cast("int")).alias(t)
                    for t in KNOWN_EVENTS]))
    has = {t: F.coalesce(F.col(t), F.lit(0)) == 1 for t in KNOWN_EVENTS}
    per_item = flags.groupBy("item_id").agg(
        F.count_if(has["view"]).alias("n_viewers"),
        F.count_if(has["addtocart"]).alias("n_carters"),
        F.count_if(has["transaction"]).alias("n_buyers"),
        F.count_if(has["view"] & has["transaction"]).alias("_viewed_bought"))
    return per_item.select(
        "item_id", "n_viewers", "n_carters", "n_buyers",
        percent_half_up("_viewed_bought", "n_viewers").alias("view_to_buy_rate"))


def purchase_latency(events: DataFrame) -> DataFrame:
    """Per bought item: how long its buyers took from first view to first purchase.

    For each (item, visitor) that bought the item, the first view and the
    first purchase of that item are compared. ``n_buyers`` counts the
    visitors who bought it; ``n_viewed_first`` those whose first view came
    at or before their first purchase, and only those give a latency:
    ``min_seconds``, ``avg_seconds`` and ``max_seconds`` (null when no buyer
    viewed first). Rows without an item, visitor or time are ignored.

    Plan: one aggregate per (item, visitor) with a map-side partial step (a
    crawler's repeats collapse in each task), then one per item, also
    pre-aggregated, so a hot item is merged in parts. Cart rows cannot change
    the result, so the event filter reaches the scan and they are never
    shuffled. The latency sum is a
    38-digit decimal, which no item's buyer count can overflow.
    """
    first = (events.where(F.col("item_id").isNotNull() & F.col("visitor_id").isNotNull()
                          & F.col("event_ts").isNotNull()
                          & F.col("event").isin("view", "transaction"))
             .groupBy("item_id", "visitor_id")
             .agg(F.min(F.when(F.col("event") == F.lit("view"), F.col("event_ts")))
                  .alias("first_view"),
                  F.min(F.when(F.col("event") == F.lit("transaction"), F.col("event_ts")))
                  .alias("first_buy"))
             .where(F.col("first_buy").isNotNull()))
    waited = F.when(F.col("first_view") <= F.col("first_buy"),
                    F.unix_micros("first_buy") - F.unix_micros("first_view"))
    per_item = (first.select("item_id", waited.alias("_us"))
                .groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("n_buyers"),
                     F.count("_us").alias("n_viewed_first"),
                     F.min("_us").alias("_min"), F.max("_us").alias("_max"),
                     F.sum(F.col("_us").cast("decimal(38,0)")).alias("_sum")))
    million = F.lit(1_000_000.0)
    return per_item.select(
        "item_id", "n_buyers", "n_viewed_first",
        (F.col("_min") / million).alias("min_seconds"),
        (F.col("_sum").cast("double") / (F.col("n_viewed_first").cast("double") * million))
        .alias("avg_seconds"),
        (F.col("_max") / million).alias("max_seconds"))


#: Visitors that may be broadcast: a few megabytes of ids.
BROADCAST_VISITORS = 100_000


def heavy_viewers(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Visitors with at least ``min_share`` of all events and no cart or purchase.

    Such traffic (crawlers, monitors) inflates view counts and deflates
    conversion; this lists it so it can be excluded or watched. ``share`` is
    the visitor's events over all events with a visitor.

    Plan: one aggregate per visitor with a map-side partial step (the heavy
    visitors collapse inside each task), and a plain count for the total.
    """
    per_visitor = (events.where(F.col("visitor_id").isNotNull())
                   .groupBy("visitor_id")
                   .agg(F.count(F.lit(1)).alias("n_events"),
                        *[_count_of(t).alias(f"n_{t}") for t in KNOWN_EVENTS]))
    total = events.agg(F.count("visitor_id")).scalar()
    return (per_visitor
            .withColumn("share", F.col("n_events") / total)
            .where((F.col("share") >= F.lit(min_share))
                   & (F.col("n_addtocart") == 0) & (F.col("n_transaction") == 0))
            .select("visitor_id", "n_events", "n_view", "share"))


def without_heavy_viewers(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Events minus those of :func:`heavy_viewers`; rows without a visitor stay.

    At most ``1 / min_share`` visitors can each hold ``min_share`` of all
    events (200 at the default). While that bound is at most
    ``BROADCAST_VISITORS``, the list is broadcast to a left anti join, so the
    events are not shuffled for it; beyond, Spark chooses the join.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    heavy = heavy_viewers(events, min_share).select("visitor_id")
    if 1 / min_share <= BROADCAST_VISITORS:
        heavy = F.broadcast(heavy)
    return events.join(heavy, on="visitor_id", how="left_anti")


def clean_conversion_funnel(events: DataFrame, min_share: float = 0.005,
                            as_of: Column | str | None = None) -> DataFrame:
    """:func:`conversion_funnel` over the events of all but the heavy viewers."""
    return conversion_funnel(without_heavy_viewers(events, min_share), as_of)


def rank_items(counts: DataFrame, n: int = 10) -> DataFrame:
    """Number the items of each type 1, 2, ... by count, keeping the first ``n``.

    Ties in count fall to ``item_id`` ascending, so ranks are unique and
    gap-free.
    """
    order = Window.partitionBy("event").orderBy(F.desc("total_count"), F.asc("item_id"))
    ranked = counts.withColumn("item_rank", F.row_number().over(order))
    return (ranked.where(F.col("item_rank") <= n)
            .select("event", F.col("item_rank").cast("int").alias("item_rank"),
                    "item_id", "total_count"))


def top_items(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with the most events for each event type."""
    return rank_items(item_event_counts(events), n)


def event_counts(events: DataFrame) -> DataFrame:
    """Rows per (item, event type), null items and types kept as groups.

    The one heavy aggregate of a batch refresh: every count-based view can
    be derived from it, so the archive is scanned and shuffled once.
    """
    return events.groupBy("item_id", "event").agg(F.count(F.lit(1)).alias("total_count"))


def top_items_from_counts(counts: DataFrame, n: int = 10) -> DataFrame:
    """:func:`top_items` from :func:`event_counts` output."""
    return rank_items(counts.where(F.col("item_id").isNotNull() & F.col("event").isNotNull()), n)


def abandonment_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`cart_abandonment` from :func:`event_counts` output."""
    def total_of(event_type: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("event") == F.lit(event_type), F.col("total_count"))),
                          F.lit(0)).cast("long")

    m = (counts.where(F.col("item_id").isNotNull()).groupBy("item_id")
         .agg(total_of("addtocart").alias("n_addtocart"),
              total_of("transaction").alias("n_transaction")))
    abandoned = F.col("n_addtocart") - F.col("n_transaction")
    return m.select("item_id", "n_addtocart", "n_transaction",
                    abandoned.alias("abandoned_count"),
                    safe_ratio(abandoned, F.col("n_addtocart")).alias("abandon_rate"))


def funnel_from_counts(counts: DataFrame, as_of: Column | None = None) -> DataFrame:
    """:func:`conversion_funnel` from :func:`event_counts` output."""
    totals = counts.agg(*[
        F.coalesce(F.sum(F.when(F.col("event") == F.lit(t), F.col("total_count"))), F.lit(0))
        .cast("long").alias(f"n_{t}") for t in KNOWN_EVENTS])
    stamp = as_of if as_of is not None else F.current_timestamp()
    return totals.select(
        stamp.cast("timestamp").alias("batch_ts"),
        "n_view", "n_addtocart", "n_transaction",
        percent_half_up("n_addtocart", "n_view").alias("view_to_cart_rate"),
        percent_half_up("n_transaction", "n_addtocart").alias("cart_to_transaction_rate"),
        percent_half_up("n_transaction", "n_view").alias("view_to_transaction_rate"))


# Ad-hoc query over the archive. ``{events}`` is bound to a DataFrame and the
# markers to values, so no text is spliced into the statement.
TOP_ITEMS_FOR_TYPE_STATEMENT = """
SELECT item_id, count(*) AS event_count
FROM {events}
WHERE event = :event_type AND item_id IS NOT NULL
GROUP BY item_id
ORDER BY event_count DESC, item_id ASC
LIMIT :n
"""


def top_items_for_type(events: DataFrame, event_type: str = "view", n: int = 10) -> DataFrame:
    """The ``n`` most frequent items for one event type, through Spark SQL."""
    spark = events.sparkSession
    return spark.sql(TOP_ITEMS_FOR_TYPE_STATEMENT,
                     args={"event_type": event_type, "n": int(n)}, events=events)


def window_counts(events: DataFrame, width: str = "30 seconds") -> DataFrame:
    """Rows per event type and tumbling event-time window.

    Windows are ``width`` long, aligned to the epoch and half-open. Rows with
    a null time or type are left out; empty windows give no row.
    """
    return (events.where(F.col("event_ts").isNotNull() & F.col("event").isNotNull())
            .groupBy(F.window("event_ts", width).alias("w"), "event")
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select("event", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "event_count"))


def event_rate(events: DataFrame, width: str = "10 seconds") -> DataFrame:
    """One row per window with any event, and a zero-filled count per known type.

    A window holding only other event values (null included) still gets a
    row, with all three counts 0.
    """
    return (events.where(F.col("event_ts").isNotNull())
            .groupBy(F.window("event_ts", width).alias("w"))
            .agg(*[_count_of(t).alias(f"n_{t}") for t in KNOWN_EVENTS])
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    "n_view", "n_addtocart", "n_transaction"))


# --- Reference SQL (DuckDB, over the archive table ``shop_events``) ---------

ITEM_EVENT_COUNTS_SQL = """
SELECT itemid AS item_id, event, count(*) AS total_count
FROM shop_events
WHERE itemid IS NOT NULL AND event IS NOT NULL
GROUP BY itemid, event
"""

EVENT_TOTALS_SQL = """
SELECT event, count(*) AS event_count
FROM shop_events
WHERE event IS NOT NULL
GROUP BY event
"""

ITEM_EVENT_MATRIX_SQL = """
SELECT itemid AS item_id,
       count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
       count(*) FILTER (WHERE event = 'transaction') AS n_transaction
FROM shop_events
WHERE itemid IS NOT NULL
GROUP BY itemid
"""

CART_ABANDONMENT_SQL = """
SELECT item_id, n_addtocart, n_transaction,
       n_addtocart - n_transaction AS abandoned_count,
       CASE WHEN n_addtocart > 0
            THEN CAST(n_addtocart - n_transaction AS DOUBLE) / n_addtocart
            ELSE 0.0 END AS abandon_rate
FROM (""" + ITEM_EVENT_MATRIX_SQL + """) AS m
"""

TOP_ABANDONED_SQL = """
SELECT * FROM (""" + CART_ABANDONMENT_SQL + """) AS a
WHERE n_addtocart > 0
ORDER BY abandon_rate DESC, abandoned_count DESC, item_id ASC
LIMIT 10
"""

# The funnel stamped with the latest event time of its input.
CONVERSION_FUNNEL_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE event = 'view') AS n_view,
         count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
         count(*) FILTER (WHERE event = 'transaction') AS n_transaction,
         max("timestamp") AS batch_ts
  FROM shop_events)
SELECT batch_ts, n_view, n_addtocart, n_transaction,
       CASE WHEN n_view > 0 THEN ((20000 * n_addtocart + n_view) // (2 * n_view)) / 100.0 ELSE 0.0 END
         AS view_to_cart_rate,
       CASE WHEN n_addtocart > 0 THEN ((20000 * n_transaction + n_addtocart) // (2 * n_addtocart)) / 100.0 ELSE 0.0 END
         AS cart_to_transaction_rate,
       CASE WHEN n_view > 0 THEN ((20000 * n_transaction + n_view) // (2 * n_view)) / 100.0 ELSE 0.0 END
         AS view_to_transaction_rate
FROM c
"""

TOP_ITEMS_SQL = """
SELECT event, item_rank, item_id, total_count FROM (
  SELECT event, itemid AS item_id, count(*) AS total_count,
         CAST(row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, itemid ASC) AS INTEGER)
           AS item_rank
  FROM shop_events
  WHERE itemid IS NOT NULL AND event IS NOT NULL
  GROUP BY event, itemid) AS r
WHERE item_rank <= 10
"""

TOP_VIEWED_ITEMS_SQL = """
SELECT itemid AS item_id, count(*) AS event_count
FROM shop_events
WHERE event = 'view' AND itemid IS NOT NULL
GROUP BY itemid
ORDER BY event_count DESC, item_id ASC
LIMIT 10
"""

WINDOW_COUNTS_30S_SQL = """
SELECT event,
       to_timestamp((epoch_ms("timestamp") // 30000) * 30) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 30000) * 30 + 30) AS window_end,
       count(*) AS event_count
FROM shop_events
WHERE "timestamp" IS NOT NULL AND event IS NOT NULL
GROUP BY 1, 2, 3
"""

EVENT_RATE_10S_SQL = """
SELECT to_timestamp((epoch_ms("timestamp") // 10000) * 10) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 10000) * 10 + 10) AS window_end,
       count(*) FILTER (WHERE event = 'view') AS n_view,
       count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
       count(*) FILTER (WHERE event = 'transaction') AS n_transaction
FROM shop_events
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

VISITOR_FUNNEL_SQL = """
WITH v AS (
  SELECT visitorid,
         bool_or(event = 'view') AS viewed,
         bool_or(event = 'addtocart') AS carted,
         bool_or(event = 'transaction') AS bought
  FROM shop_events
  WHERE visitorid IS NOT NULL
  GROUP BY visitorid),
c AS (
  SELECT count(*) AS n_visitors,
         count(*) FILTER (WHERE viewed) AS n_viewers,
         count(*) FILTER (WHERE carted) AS n_carters,
         count(*) FILTER (WHERE bought) AS n_buyers,
         count(*) FILTER (WHERE viewed AND carted) AS vc,
         count(*) FILTER (WHERE carted AND bought) AS cb,
         count(*) FILTER (WHERE viewed AND bought) AS vb
  FROM v)
SELECT n_visitors, n_viewers, n_carters, n_buyers,
       CASE WHEN n_viewers > 0 THEN ((20000 * vc + n_viewers) // (2 * n_viewers)) / 100.0 ELSE 0.0 END
         AS view_to_cart_rate,
       CASE WHEN n_carters > 0 THEN ((20000 * cb + n_carters) // (2 * n_carters)) / 100.0 ELSE 0.0 END
         AS cart_to_transaction_rate,
       CASE WHEN n_viewers > 0 THEN ((20000 * vb + n_viewers) // (2 * n_viewers)) / 100.0 ELSE 0.0 END
         AS view_to_transaction_rate
FROM c
"""

ITEM_CONVERSION_SQL = """
WITH f AS (
  SELECT itemid, visitorid,
         bool_or(event = 'view') AS viewed,
         bool_or(event = 'addtocart') AS carted,
         bool_or(event = 'transaction') AS bought
  FROM shop_events
  WHERE itemid IS NOT NULL AND visitorid IS NOT NULL
  GROUP BY itemid, visitorid),
c AS (
  SELECT itemid,
         count(*) FILTER (WHERE viewed) AS n_viewers,
         count(*) FILTER (WHERE carted) AS n_carters,
         count(*) FILTER (WHERE bought) AS n_buyers,
         count(*) FILTER (WHERE viewed AND bought) AS vb
  FROM f
  GROUP BY itemid)
SELECT itemid AS item_id, n_viewers, n_carters, n_buyers,
       CASE WHEN n_viewers > 0 THEN ((20000 * vb + n_viewers) // (2 * n_viewers)) / 100.0 ELSE 0.0 END
         AS view_to_buy_rate
FROM c
"""

DAILY_FUNNEL_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
         count(*) FILTER (WHERE event = 'view') AS n_view,
         count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
         count(*) FILTER (WHERE event = 'transaction') AS n_transaction
  FROM shop_events
  GROUP BY 1)
SELECT event_date, n_view, n_addtocart, n_transaction,
       CASE WHEN n_view > 0 THEN ((20000 * n_addtocart + n_view) // (2 * n_view)) / 100.0 ELSE 0.0 END
         AS view_to_cart_rate,
       CASE WHEN n_addtocart > 0 THEN ((20000 * n_transaction + n_addtocart) // (2 * n_addtocart)) / 100.0 ELSE 0.0 END
         AS cart_to_transaction_rate,
       CASE WHEN n_view > 0 THEN ((20000 * n_transaction + n_view) // (2 * n_view)) / 100.0 ELSE 0.0 END
         AS view_to_transaction_rate
FROM c
"""

PURCHASE_LATENCY_SQL = """
WITH f AS (
  SELECT itemid, visitorid,
         min("timestamp") FILTER (WHERE event = 'view') AS first_view,
         min("timestamp") FILTER (WHERE event = 'transaction') AS first_buy
  FROM shop_events
  WHERE itemid IS NOT NULL AND visitorid IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY itemid, visitorid),
w AS (
  SELECT itemid,
         CASE WHEN first_view <= first_buy THEN epoch_us(first_buy) - epoch_us(first_view) END AS us
  FROM f
  WHERE first_buy IS NOT NULL)
SELECT itemid AS item_id, count(*) AS n_buyers, count(us) AS n_viewed_first,
       CAST(min(us) AS DOUBLE) / 1e6 AS min_seconds,
       CAST(sum(us) AS DOUBLE) / (CAST(count(us) AS DOUBLE) * 1e6) AS avg_seconds,
       CAST(max(us) AS DOUBLE) / 1e6 AS max_seconds
FROM w
GROUP BY itemid
"""

HEAVY_VIEWERS_SQL = """
WITH v AS (
  SELECT visitorid AS visitor_id, count(*) AS n_events,
         count(*) FILTER (WHERE event = 'view') AS n_view,
         count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
         count(*) FILTER (WHERE event = 'transaction') AS n_transaction
  FROM shop_events
  WHERE visitorid IS NOT NULL
  GROUP BY visitorid)
SELECT visitor_id, n_events, n_view, CAST(n_events AS DOUBLE) / (SELECT sum(n_events) FROM v) AS share
FROM v
WHERE CAST(n_events AS DOUBLE) / (SELECT sum(n_events) FROM v) >= 0.005
  AND n_addtocart = 0 AND n_transaction = 0
"""

CLEAN_CONVERSION_FUNNEL_SQL = """
WITH heavy AS (SELECT visitor_id FROM (""" + HEAVY_VIEWERS_SQL + """) AS h),
e AS (
  SELECT * FROM shop_events
  WHERE visitorid IS NULL OR visitorid NOT IN (SELECT visitor_id FROM heavy)),
c AS (
  SELECT count(*) FILTER (WHERE event = 'view') AS n_view,
         count(*) FILTER (WHERE event = 'addtocart') AS n_addtocart,
         count(*) FILTER (WHERE event = 'transaction') AS n_transaction,
         max("timestamp") AS batch_ts
  FROM e)
SELECT batch_ts, n_view, n_addtocart, n_transaction,
       CASE WHEN n_view > 0 THEN ((20000 * n_addtocart + n_view) // (2 * n_view)) / 100.0 ELSE 0.0 END
         AS view_to_cart_rate,
       CASE WHEN n_addtocart > 0 THEN ((20000 * n_transaction + n_addtocart) // (2 * n_addtocart)) / 100.0 ELSE 0.0 END
         AS cart_to_transaction_rate,
       CASE WHEN n_view > 0 THEN ((20000 * n_transaction + n_view) // (2 * n_view)) / 100.0 ELSE 0.0 END
         AS view_to_transaction_rate
FROM c
"""


def open_carts(events: DataFrame) -> DataFrame:
    """The items that visitors carted and have not bought since, for reminder mails.

    One row per visitor and item whose latest cart event has no purchase at
    or after it. Rows without a visitor, item or time are left out. One
    aggregate with a partial step, so a hot item or visitor is reduced first.
    """
    latest = lambda event: F.max(F.when(F.col("event") == event, F.col("event_ts")))
    return (events.where(F.col("visitor_id").isNotNull() & F.col("item_id").isNotNull()
                         & F.col("event_ts").isNotNull() & F.col("event").isin("addtocart", "transaction"))
            .groupBy("visitor_id", "item_id")
            .agg(latest("addtocart").alias("carted_at"), latest("transaction").alias("_bought"))
            .where(F.col("carted_at").isNotNull()
                   & (F.col("_bought").isNull() | (F.col("_bought") < F.col("carted_at"))))
            .drop("_bought"))


# Reference SQL (DuckDB): cart events without a later purchase, latest first.
OPEN_CARTS_SQL = """
WITH carted AS (
  SELECT visitorid, itemid, max("timestamp") AS carted_at
  FROM shop_events
  WHERE event = 'addtocart' AND visitorid IS NOT NULL AND itemid IS NOT NULL
  GROUP BY visitorid, itemid)
SELECT visitorid AS visitor_id, itemid AS item_id, carted_at
FROM carted AS c
WHERE carted_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM shop_events AS b
  WHERE b.event = 'transaction' AND b.visitorid = c.visitorid
    AND b.itemid = c.itemid AND b."timestamp" >= c.carted_at)
"""
