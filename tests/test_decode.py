"""Decoding topic records: one change at a time to an otherwise valid message.

Every payload below is made up for the test; several are deliberately
corrupted.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cartflow.operators import decode
from cartflow.schema import SEED_EVENT, TOPIC_RECORD
from cartflow.sources import topic

BASE = {"itemid": "7", "visitorid": "42", "event": "view", "transactionid": None,
        "timestamp": 1704067200000}
T0 = dt.datetime(2024, 1, 1)


def _records(spark, payloads):
    rows = [(None, None if p is None else (p if isinstance(p, bytes) else p.encode()),
             "t", 0, i, T0, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _decode_one(spark, payload):
    return decode.decode_messages(_records(spark, [payload])).first()


def _with(**changes):
    msg = dict(BASE)
    for k, v in changes.items():
        if v is _ABSENT:
            msg.pop(k)
        else:
            msg[k] = v
    return json.dumps(msg)


_ABSENT = object()


@pytest.mark.parametrize("payload,item,txn", [
    (_with(itemid=7), "7", None),
    (_with(transactionid=4), "7", 4),
    (_with(transactionid=4.0), "7", 4),
    (_with(transactionid="4"), "7", 4),
    (_with(transactionid=4.5), "7", None),
    (_with(transactionid=None), "7", None),
    (_with(transactionid=_ABSENT), "7", None),
    (_with(transactionid="x"), "7", None),
    (_with(timestamp="1704067200000"), "7", None),
    (_with(extra="é" * 50), "7", None),
    (_with(event="wishlist"), "7", None),
    (json.dumps(BASE).replace("null", "NaN"), "7", None),
])
def test_accepted(spark, payload, item, txn):
    r = _decode_one(spark, payload)
    assert r.valid and r.error is None
    assert (r.item_id, r.visitor_id, r.transaction_id) == (item, "42", txn)
    assert r.event_ts == T0


def test_text_is_kept_as_sent(spark):
    r = _decode_one(spark, _with(itemid=" 12", event="View "))
    assert (r.item_id, r.event) == (" 12", "View ")


@pytest.mark.parametrize("payload", [
    _with(timestamp=_ABSENT), _with(timestamp="x"), _with(timestamp=-5),
    _with(timestamp=253402300800000), _with(timestamp=1.5),
    _with(visitorid=_ABSENT), _with(itemid=None), _with(event=_ABSENT),
    "{bad", "", "   ", None, "[1, 2]", "42", b"\xff\xfe{}", _with() + " trailing",
    _with() + " }", _with() + _with(), _with() + ", {}", "{}], [{}", "null",
])
def test_rejected_with_reason(spark, payload):
    r = _decode_one(spark, payload)
    assert not r.valid and r.error
    assert (r.visitor_id, r.item_id, r.event, r.transaction_id, r.event_ts) == (None,) * 5


def test_quarantine_keeps_payload_and_position(spark):
    q = decode.quarantine(_records(spark, [json.dumps(BASE), "{bad", None])).orderBy("offset")
    assert [(r.offset, r.payload, bool(r.error)) for r in q.collect()] == \
        [(1, "{bad", True), (2, None, True)]


def test_every_record_comes_out_once(spark, data_dir):
    records = spark.read.schema(TOPIC_RECORD).parquet(f"{data_dir}/odd/event_messages.parquet")
    decoded = decode.decode_messages(records)
    assert decoded.count() == records.count()
    rejected = decoded.where(~F.col("valid")).count()
    assert rejected == decode.quarantine(records).count()
    assert decoded.where(F.col("valid") & F.col("error").isNotNull()).count() == 0


def test_late_events_need_lag_over_allowance(spark):
    ms = BASE["timestamp"]
    rows = [(None, _with(timestamp=ms).encode(), "t", 0, i, T0 + dt.timedelta(milliseconds=lag), 0)
            for i, lag in enumerate([20000, 20001, -3000, 600000])]
    late = decode.late_events(spark.createDataFrame(rows, TOPIC_RECORD))
    assert sorted(r.lag_ms for r in late.collect()) == [20001, 600000]


def test_publish_then_decode_gives_back_the_rows(spark, data_dir):
    seed = spark.read.schema(SEED_EVENT).parquet(f"{data_dir}/odd/seed_events.parquet")
    messages = topic.encode_messages(seed)
    records = messages.select(F.lit(None).cast("binary").alias("key"),
                              F.col("value").cast("binary").alias("value"),
                              F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                              F.monotonically_increasing_id().alias("offset"),
                              F.current_timestamp().alias("timestamp"),
                              F.lit(0).alias("timestampType"))
    decoded = decode.decode_messages(records)
    back = decoded.where("valid").select(
        "visitor_id", "item_id", "event", "transaction_id", F.unix_millis("event_ts").alias("ms"))
    expected = seed.where(F.col("itemid").isNotNull()).select(
        F.col("visitorid").cast("string"), F.col("itemid").cast("string"), "event",
        F.when(~F.isnan("transactionid"), F.col("transactionid").cast("long")),
        F.col("timestamp"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert decoded.where(~F.col("valid")).count() == seed.where(F.col("itemid").isNull()).count()


@pytest.mark.parametrize("payload", [
    # Made-up malformed payloads.
    "{'itemid':'7','visitorid':'42','event':'view','timestamp':1704067200000}",
    json.dumps(BASE) + ',{"_end":"1"}] junk',
    json.dumps({**BASE, "timestamp": "1704067200000\n"}),
    json.dumps({**BASE, "timestamp": "17040672000000000000000000"}),
])
def test_malformed_payloads_are_rejected(spark, payload):
    assert not _decode_one(spark, payload).valid


def test_long_digit_strings_in_range_are_times(spark):
    assert _decode_one(spark, json.dumps({**BASE, "timestamp": "0001704067200000"})).event_ts == T0


@pytest.mark.parametrize("text, want", [("4", 4), ("4.0", 4), (" 4", None), ("1e3", None), ("4.5", None), ("4\n", None)])
def test_purchase_ids_are_digits(spark, text, want):
    row = _decode_one(spark, json.dumps({**BASE, "transactionid": text}))
    assert row.valid and row.transaction_id == want


@pytest.mark.parametrize("number, want", [("12345678.0", "12345678"), ("1e7", "10000000"), ("1704067200000.0", "1704067200000"),
                                          ("1.704067200000E12", "1704067200000"), ("12345678901234567.0", "12345678901234567")])
def test_numbers_count_by_value_and_strings_as_sent(spark, number, want):
    fields = ("itemid", "visitorid", "event", "transactionid")
    text = "{" + ", ".join(f'"{f}": {number}' for f in fields) + ', "timestamp": 1704067200000.0}'
    row = _decode_one(spark, text)
    assert (row.item_id, row.visitor_id, row.event, row.transaction_id, row.event_ts) == (want, want, want, int(want), T0)
    quoted = _decode_one(spark, json.dumps({**BASE, "itemid": "1.2E7", "transactionid": "1.2E7"}))
    assert quoted.valid and (quoted.item_id, quoted.transaction_id) == ("1.2E7", None)
    assert not _decode_one(spark, json.dumps({**BASE, "timestamp": "1.7040672E12"})).valid
