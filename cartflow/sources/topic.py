"""The event topic: reading records and publishing event messages.

Records have the columns of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).
They come either from Kafka itself or from Parquet files holding exported
records, which is how tests and backfills replay a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartflow.functions.columns import double_to_long_id
from cartflow.schema import TOPIC_RECORD
from cartflow.sources.tables import stream_parquet

DEFAULT_TOPIC = "event_message"


def kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 **options: str) -> DataFrame:
    """Subscribe to ``topic``. Spark assigns each query its own consumer group,
    so two queries on the same topic never steal each other's partitions."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def file_records_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None,
                        spread_to: int | None = None) -> DataFrame:
    """Exported topic records under ``path`` as a stream (earliest first).

    ``spread_to`` deals each micro-batch round-robin over that many tasks
    before decoding, for exports written as a few large files; Kafka's
    ``minPartitions`` option plays the same role for the Kafka source.
    """
    records = stream_parquet(spark, path, TOPIC_RECORD, max_files_per_trigger)
    return records.repartition(spread_to) if spread_to else records


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """Exported topic records under ``path`` as a batch table."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def encode_messages(seed: DataFrame) -> DataFrame:
    """Producer input rows -> one unkeyed UTF-8 JSON message per row (``value``).

    The object has exactly the five wire fields. Ids and the time stay JSON
    numbers, the purchase id becomes an integer (NaN and null give null), and
    nulls are written out as ``null`` rather than dropped.
    """
    payload = F.struct(
        F.col("itemid").alias("itemid"),
        F.col("visitorid").alias("visitorid"),
        F.col("event").alias("event"),
        double_to_long_id("transactionid").alias("transactionid"),
        F.col("timestamp").alias("timestamp"))
    return seed.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish_to_kafka(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC,
                     **options: str) -> None:
    """Write messages (a ``value`` column) to a Kafka topic, unkeyed."""
    writer = (messages.select(F.col("value").cast("binary").alias("value"))
              .write.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write messages as UTF-8 text files, one message per line."""
    messages.select("value").write.mode("errorifexists").text(path)


# Reference SQL (DuckDB): the message each producer input row becomes, in the
# field order and compact form ``encode_messages`` writes.
PUBLISHED_MESSAGES_SQL = """
SELECT '{"itemid":' || coalesce(CAST(itemid AS VARCHAR), 'null')
       || ',"visitorid":' || coalesce(CAST(visitorid AS VARCHAR), 'null')
       || ',"event":' || coalesce(CAST(to_json(event) AS VARCHAR), 'null')
       || ',"transactionid":' || coalesce(CAST(CASE WHEN isnan(transactionid) THEN NULL
                                                   ELSE CAST(transactionid AS BIGINT) END AS VARCHAR),
                                          'null')
       || ',"timestamp":' || coalesce(CAST("timestamp" AS VARCHAR), 'null') || '}' AS value
FROM seed_events
"""
