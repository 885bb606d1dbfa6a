"""Decode topic records into typed events, and split off what cannot be decoded.

A record's ``value`` must be UTF-8 text holding one JSON object with
``itemid``, ``visitorid``, ``event``, ``timestamp`` (epoch milliseconds) and
optionally ``transactionid``. Every field is read as text first and then
converted with ``try_cast``-style expressions, so ids sent as numbers or as
quoted strings agree, ``4.0`` is purchase 4, and a bad value yields null or a
rejection instead of failing the batch (ANSI mode is on). Numbers count by
their value however they are written: ``12345678.0`` is 12345678.

Records are never dropped here: each one comes out once, either valid or with
an ``error``. The functions work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cartflow.functions.columns import epoch_ms_text_to_ts, integral_text_to_long

WIRE_FIELDS = ("itemid", "visitorid", "event", "transactionid", "timestamp")
# Each payload is parsed as the first element of ``[payload,{"_end":"<hash>"}]``;
# the hash of the payload keeps a payload from holding the marker itself.
# Spark's parser stops after the first complete JSON value and ignores what
# follows; inside the array, trailing text either breaks the array or
# displaces the end marker, so "exactly two elements, the second being the
# marker" holds only for a payload that is one JSON object.
_END = "_end"
_WRAPPED = ArrayType(StructType([StructField(f, StringType()) for f in WIRE_FIELDS]
                                + [StructField(_END, StringType())]))

EVENT_COLUMNS = ("visitor_id", "item_id", "event", "transaction_id", "event_ts")
POSITION_COLUMNS = ("topic", "partition", "offset")

# Default lateness allowance of the pipeline, in milliseconds.
LATENESS_MS = 20_000


def _parse(records: DataFrame, value_col: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus the payload text and its parsed fields.

    The parse sits inside a one-element ``inline``. Catalyst pushes filters
    on derived columns (validity, lag) below projections by substituting
    their expressions, which would run the JSON parser again inside every
    filter; it does not push them below a generator, so each payload is
    parsed exactly once.
    """
    text = F.col(value_col).cast("string")
    mark = F.xxhash64(text).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')), _WRAPPED,
                          {"allowSingleQuotes": "false"})
    parsed = F.struct(text.alias("_text"), mark.alias("_mark"), wrapped.alias("_arr"))
    return (records.select(*keep, F.inline(F.array(parsed)))
            .withColumn("_json", F.col("_arr")[0]))


def _value(field: str, unclear: str = r"\A-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z") -> F.Column:
    """A field of the payload as text: strings as sent, numbers as plain decimals.

    Spark's parser gives numbers with a fraction or an exponent in the form of a double,
    such as ``1.2345678E7``, which a string may hold as well. Only such text,
    which is rare, is looked up in the payload again: read as a double, a string gives null.
    """
    text = F.col("_json")[field]
    again = lambda kind: F.from_json(F.col("_text"), f"{field} {kind}")[field]
    plain = F.regexp_replace(again("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.rlike(unclear) & again("double").isNotNull(), F.coalesce(plain, text)).otherwise(text)


def _one_object() -> F.Column:
    arr = F.col("_arr")
    return F.coalesce((F.size(arr) == 2) & (arr[1][_END] == F.col("_mark")) & arr[0].isNotNull(),
                      F.lit(False))


def _error(ts: F.Column) -> F.Column:
    j = F.col("_json")
    text = F.col("_text")
    return (F.when(text.isNull(), F.lit("null payload"))
            .when(~F.is_valid_utf8(text), F.lit("payload is not UTF-8"))
            .when(F.trim(text) == "", F.lit("empty payload"))
            .when(~_one_object(), F.lit("not a JSON object"))
            .when(j["visitorid"].isNull(), F.lit("missing visitorid"))
            .when(j["itemid"].isNull(), F.lit("missing itemid"))
            .when(j["event"].isNull(), F.lit("missing event"))
            .when(j["timestamp"].isNull(), F.lit("missing timestamp"))
            .when(ts.isNull(), F.lit("timestamp is not epoch milliseconds in range")))


def decode_messages(records: DataFrame, value_col: str = "value",
                    keep: tuple[str, ...] = POSITION_COLUMNS) -> DataFrame:
    """Topic records -> ``keep`` columns, the five event columns, ``valid``, ``error``.

    Rejected records keep their position, have all event columns null, and
    carry a reason in ``error``; accepted ones have ``error`` null.
    """
    parsed = _parse(records, value_col, keep)
    ts = epoch_ms_text_to_ts(_value("timestamp"))
    parsed = parsed.withColumn("_error", _error(ts))
    ok = F.col("_error").isNull()
    return parsed.select(
        *keep,
        F.when(ok, _value("visitorid")).alias("visitor_id"),
        F.when(ok, _value("itemid")).alias("item_id"),
        F.when(ok, _value("event")).alias("event"),
        F.when(ok, integral_text_to_long(_value("transactionid", "E"))).alias("transaction_id"),
        F.when(ok, ts).alias("event_ts"),
        ok.alias("valid"),
        F.col("_error").alias("error"))


def valid_events(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records, as plain events (plus any ``keep`` columns)."""
    return decoded.where(F.col("valid")).select(*keep, *EVENT_COLUMNS)


def quarantine(records: DataFrame, value_col: str = "value",
               keep: tuple[str, ...] = POSITION_COLUMNS) -> DataFrame:
    """Records that cannot become valid events, with their payload as text."""
    parsed = _parse(records, value_col, keep)
    ts = epoch_ms_text_to_ts(_value("timestamp"))
    return (parsed.withColumn("error", _error(ts))
            .where(F.col("error").isNotNull())
            .select(*keep, F.col("_text").alias("payload"), "error"))


def late_events(records: DataFrame, allowance_ms: int = LATENESS_MS,
                broker_ts_col: str = "timestamp") -> DataFrame:
    """Valid events that reached the topic more than ``allowance_ms`` after their time.

    ``lag_ms`` is the broker time minus the event time in whole milliseconds;
    events stamped ahead of the broker have a negative lag and never qualify.
    """
    decoded = decode_messages(records, keep=(*POSITION_COLUMNS, broker_ts_col))
    lag = F.unix_millis(F.col(broker_ts_col)) - F.unix_millis(F.col("event_ts"))
    return (decoded.where(F.col("valid"))
            .withColumn("lag_ms", lag)
            .where(F.col("lag_ms") > allowance_ms)
            .select(*POSITION_COLUMNS, "visitor_id", "item_id", "event", "event_ts",
                    F.col(broker_ts_col).alias("broker_ts"), "lag_ms"))


def record_text(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Each record's payload as UTF-8 text, with its position and broker time."""
    return records.select(*POSITION_COLUMNS, F.col(value_col).cast("string").alias("value"),
                          F.col("timestamp").alias("broker_ts"))


# --- Reference SQL (DuckDB, over the topic table ``event_messages``) --------

# The same decoding with DuckDB's JSON functions. NaN and Infinity, which
# Spark's parser accepts as numbers, become null first, since DuckDB's JSON
# is strict.
DECODED_MESSAGES_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, try(decode(value)) AS txt
  FROM event_messages),
p AS (
  SELECT *, regexp_replace(txt, '(:[ \t\r\n]*)-?(NaN|Infinity)', '\\1null', 'g') AS clean
  FROM r),
q AS (
  SELECT *, coalesce(json_valid(clean), false) AS parsed FROM p),
f AS (
  SELECT *,
         parsed AND CASE WHEN parsed THEN json_type(clean) = 'OBJECT' END
           AND regexp_full_match(txt, '\\s*\\{.*\\}\\s*', 's') AS is_object,
         CASE WHEN parsed AND json_type(clean, '$.visitorid') = 'DOUBLE'
              THEN regexp_replace(CAST(TRY_CAST(json_extract_string(clean, '$.visitorid') AS DECIMAL(38,18)) AS VARCHAR), '\\.?0+$', '')
              WHEN parsed THEN json_extract_string(clean, '$.visitorid') END AS v,
         CASE WHEN parsed AND json_type(clean, '$.itemid') = 'DOUBLE'
              THEN regexp_replace(CAST(TRY_CAST(json_extract_string(clean, '$.itemid') AS DECIMAL(38,18)) AS VARCHAR), '\\.?0+$', '')
              WHEN parsed THEN json_extract_string(clean, '$.itemid') END AS i,
         CASE WHEN parsed AND json_type(clean, '$.event') = 'DOUBLE'
              THEN regexp_replace(CAST(TRY_CAST(json_extract_string(clean, '$.event') AS DECIMAL(38,18)) AS VARCHAR), '\\.?0+$', '')
              WHEN parsed THEN json_extract_string(clean, '$.event') END AS e,
         CASE WHEN parsed AND json_type(clean, '$.transactionid') = 'DOUBLE'
              THEN regexp_replace(CAST(TRY_CAST(json_extract_string(clean, '$.transactionid') AS DECIMAL(38,18)) AS VARCHAR), '\\.?0+$', '')
              WHEN parsed THEN json_extract_string(clean, '$.transactionid') END AS t,
         CASE WHEN parsed AND json_type(clean, '$.timestamp') = 'DOUBLE'
              THEN regexp_replace(CAST(TRY_CAST(json_extract_string(clean, '$.timestamp') AS DECIMAL(38,18)) AS VARCHAR), '\\.?0+$', '')
              WHEN parsed THEN json_extract_string(clean, '$.timestamp') END AS ts_text
  FROM q),
g AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_text, '0*[0-9]{1,15}')
                   AND CAST(ts_text AS BIGINT) <= 253402300799999
              THEN CAST(ts_text AS BIGINT) END AS ms,
         CASE WHEN regexp_full_match(t, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(38,18)) END AS t_dec
  FROM f),
h AS (
  SELECT *,
         CASE WHEN txt IS NULL THEN 'null payload'
              WHEN trim(txt) = '' THEN 'empty payload'
              WHEN NOT is_object THEN 'not a JSON object'
              WHEN v IS NULL THEN 'missing visitorid'
              WHEN i IS NULL THEN 'missing itemid'
              WHEN e IS NULL THEN 'missing event'
              WHEN ts_text IS NULL THEN 'missing timestamp'
              WHEN ms IS NULL THEN 'timestamp is not epoch milliseconds in range'
         END AS error
  FROM g)
SELECT topic, "partition", "offset",
       CASE WHEN error IS NULL THEN v END AS visitor_id,
       CASE WHEN error IS NULL THEN i END AS item_id,
       CASE WHEN error IS NULL THEN e END AS event,
       CASE WHEN error IS NULL AND t_dec = floor(t_dec) THEN TRY_CAST(t_dec AS BIGINT) END
         AS transaction_id,
       CASE WHEN error IS NULL
            THEN to_timestamp(ms // 1000) + (ms % 1000) * INTERVAL 1 MILLISECOND END AS event_ts,
       error IS NULL AS valid,
       error,
       txt AS payload,
       broker_ts
FROM h
"""

DECODE_EVENTS_SQL = """
SELECT topic, "partition", "offset", visitor_id, item_id, event, transaction_id, event_ts,
       valid, error
FROM (""" + DECODED_MESSAGES_SQL + """) AS d
"""

QUARANTINE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", payload, error
FROM (""" + DECODED_MESSAGES_SQL + """) AS d
WHERE NOT valid
"""

LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", visitor_id, item_id, event, event_ts, broker_ts,
       epoch_ms(broker_ts) - epoch_ms(event_ts) AS lag_ms
FROM (""" + DECODED_MESSAGES_SQL + """) AS d
WHERE valid AND epoch_ms(broker_ts) - epoch_ms(event_ts) > 20000
"""

RECORD_TEXT_SQL = """
SELECT topic, "partition", "offset", try(decode(value)) AS value, "timestamp" AS broker_ts
FROM event_messages
"""

VALID_EVENTS_WITH_POSITION_SQL = """
SELECT topic, "partition", "offset", visitor_id, item_id, event, transaction_id, event_ts
FROM (""" + DECODED_MESSAGES_SQL + """) AS d
WHERE valid
"""
