"""Refresh the five batch serving views from the event archive.

Plan: the archive is scanned once for ``event_counts`` (rows per item and
event type), which is persisted and feeds the top-items, abandonment and
funnel views; a second, pruned scan reads only purchase rows for the
baskets that FP-growth mines. Each view is replaced whole, so a dashboard
never sees a half-written view, and a failed key check leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cartflow.operators.metrics import (
    TOP_ABANDONED_SQL, TOP_ITEMS_SQL, abandonment_from_counts, event_counts,
    funnel_from_counts, top_abandoned, top_items_from_counts,
)
from cartflow.operators.mining import (
    TOP_ITEMSETS_SQL, TOP_RULES_SQL, BasketMiner, baskets, top_itemsets_text, top_rules_text,
)
from cartflow.sources.views import ViewStore

BATCH_VIEWS = ("top_items", "top_abandoned", "funnel", "itemsets", "rules")


def refresh_batch_views(events: DataFrame, store: ViewStore, as_of: Column | None = None,
                        top_n: int = 10, min_support: float = 0.005,
                        min_confidence: float = 0.2) -> DataFrame:
    """Rebuild every batch view from ``events``; returns ``(view, row_count)``.

    ``as_of`` stamps the funnel row (default: the run time).
    """
    spark = events.sparkSession
    counts = event_counts(events).persist()
    miner = BasketMiner(baskets(events), min_support, min_confidence)
    try:
        written = {
            "top_items": store.replace("top_items", top_items_from_counts(counts, top_n)),
            "top_abandoned": store.replace("top_abandoned",
                                           top_abandoned(abandonment_from_counts(counts), top_n)),
            "funnel": store.replace("funnel", funnel_from_counts(counts, as_of)),
            "itemsets": store.replace("itemsets", top_itemsets_text(miner.itemsets(), top_n)),
            "rules": store.replace("rules", top_rules_text(miner.rules(), top_n)
                                   .drop("display_rank")),
        }
    finally:
        counts.unpersist()
        miner.close()
    return spark.createDataFrame([(v, int(written[v])) for v in BATCH_VIEWS],
                                 "view string, row_count bigint")


# Reference SQL (DuckDB): the manifest of a refresh over ``shop_events``.
BATCH_VIEWS_MANIFEST_SQL = (
    "SELECT 'top_items' AS view, count(*) AS row_count FROM (" + TOP_ITEMS_SQL + ") AS a "
    "UNION ALL SELECT 'top_abandoned', count(*) FROM (" + TOP_ABANDONED_SQL + ") AS b "
    "UNION ALL SELECT 'funnel', 1 "
    "UNION ALL SELECT 'itemsets', count(*) FROM (" + TOP_ITEMSETS_SQL + ") AS c "
    "UNION ALL SELECT 'rules', count(*) FROM (" + TOP_RULES_SQL + ") AS d")
