"""cartflow: clickstream analytics for a shop, built on Spark.

Visitors view items, add them to a cart and buy them. cartflow decodes and
deduplicates those events, archives them as date-partitioned Parquet, keeps
live totals and per-window event rates with Structured Streaming, and computes
batch views (top items, cart abandonment, the conversion funnel, frequent
itemsets and association rules) that a dashboard reads.

Every operator is a plain ``DataFrame -> DataFrame`` function. The same
functions serve batch and streaming input wherever Spark allows.
"""

__version__ = "0.1.0"
