"""Record schemas and the declared schema and key of every serving view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DoubleType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)

# The three event types the views break out; other values are kept and
# counted in long-form results but get no column of their own.
KNOWN_EVENTS = ("view", "addtocart", "transaction")

# A record of the event topic, as Spark's Kafka source exposes it.
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# A decoded event: the one schema used by every operator.
EVENT = StructType([
    StructField("visitor_id", StringType()),
    StructField("item_id", StringType()),
    StructField("event", StringType()),
    StructField("transaction_id", LongType()),
    StructField("event_ts", TimestampType()),
])

# An archived event as the streaming archive job writes it.
ARCHIVED_EVENT = StructType(EVENT.fields + [StructField("event_date", DateType())])

# The legacy archive layout that batch jobs read: the wire names, with the
# purchase id kept as a double (it may hold NaN).
LEGACY_ARCHIVE_ROW = StructType([
    StructField("itemid", StringType()),
    StructField("visitorid", StringType()),
    StructField("event", StringType()),
    StructField("transactionid", DoubleType()),
    StructField("timestamp", TimestampType()),
])

LEGACY_ARCHIVE_PARTITIONED = StructType(
    LEGACY_ARCHIVE_ROW.fields + [StructField("event_date", DateType())])

# The producer's input file: one JSON array of these objects per file.
SEED_EVENT = StructType([
    StructField("timestamp", LongType()),
    StructField("visitorid", LongType()),
    StructField("event", StringType()),
    StructField("itemid", LongType()),
    StructField("transactionid", DoubleType()),
])

@dataclass(frozen=True)
class ViewSpec:
    """A serving view: its declared columns and the key a reader looks up."""

    name: str
    schema: StructType
    key: tuple[str, ...]


def _fields(*pairs) -> StructType:
    return StructType([StructField(n, t) for n, t in pairs])


VIEWS = {
    v.name: v for v in [
        ViewSpec("top_items", _fields(
            ("event", StringType()), ("item_rank", IntegerType()),
            ("item_id", StringType()), ("total_count", LongType())),
            ("event", "item_rank")),
        ViewSpec("top_abandoned", _fields(
            ("item_id", StringType()), ("n_addtocart", LongType()),
            ("n_transaction", LongType()), ("abandoned_count", LongType()),
            ("abandon_rate", DoubleType())),
            ("item_id",)),
        ViewSpec("funnel", _fields(
            ("batch_ts", TimestampType()), ("n_view", LongType()),
            ("n_addtocart", LongType()), ("n_transaction", LongType()),
            ("view_to_cart_rate", DoubleType()),
            ("cart_to_transaction_rate", DoubleType()),
            ("view_to_transaction_rate", DoubleType())),
            ("batch_ts",)),
        ViewSpec("itemsets", _fields(
            ("items", StringType()), ("freq", LongType())),
            ("items",)),
        ViewSpec("rules", _fields(
            ("antecedent", StringType()), ("consequent", StringType()),
            ("confidence", DoubleType()), ("lift", DoubleType())),
            ("antecedent", "consequent")),
        ViewSpec("window_counts", _fields(
            ("event", StringType()), ("window_start", TimestampType()),
            ("window_end", TimestampType()), ("event_count", LongType())),
            ("event", "window_start")),
        ViewSpec("live_counts", _fields(
            ("event", StringType()), ("window_start", TimestampType()),
            ("window_end", TimestampType()), ("event_count", LongType()),
            ("changed", BooleanType())),
            ("event", "window_start")),
        ViewSpec("event_rate", _fields(
            ("window_start", TimestampType()), ("window_end", TimestampType()),
            ("n_view", LongType()), ("n_addtocart", LongType()),
            ("n_transaction", LongType())),
            ("window_start",)),
        ViewSpec("item_viewers", _fields(
            ("window_start", TimestampType()), ("item_id", StringType()),
            ("n_visitors", LongType())),
            ("window_start", "item_id")),
        ViewSpec("event_totals", _fields(
            ("event", StringType()), ("event_count", LongType())),
            ("event",)),
        ViewSpec("event_total_snapshots", _fields(
            ("id", StringType()), ("event", StringType()),
            ("event_count", LongType()), ("snapshot_ts", TimestampType())),
            ("id",)),
    ]
}
