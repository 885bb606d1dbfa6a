"""Spark's decoder against the DuckDB reference decoder on generated payloads.

Every payload is made up for the test: field values of every kind, missing
fields, and deliberately corrupted messages.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import duckdb

from cartflow.operators import decode
from cartflow.schema import TOPIC_RECORD
from cartflow.session import new_run_dir
from tests.conftest import duck_rows, rows_of

_ABSENT = object()

IDS = [7, 123456, "42", " 12", "ünï", "", True, None, _ABSENT, 7.5, "007", 12345678.0, "1.2E7"]
EVENTS = ["view", "addtocart", "transaction", "View ", "", "wishlist", None, _ABSENT, 3]
TXNS = [4, 4.0, 4.5, "4", "4.0", "x", None, _ABSENT, "NaN-token", -2, 10 ** 20, "", True, 12345678.0, "1.2345678E7"]
TIMES = [1714521600000, 0, 253402300799999, 253402300800000, -5, "1714521600000", "x",
         "17145216000.5", None, _ABSENT, 1714521600000.0, "0001714521600000", 10 ** 16]


def _payload(rng: random.Random) -> bytes | None:
    msg = {}
    for field, pool in (("itemid", IDS), ("visitorid", IDS), ("event", EVENTS),
                        ("transactionid", TXNS), ("timestamp", TIMES)):
        value = rng.choice(pool)
        if value is not _ABSENT:
            msg[field] = value
    if rng.random() < 0.2:
        msg["extra"] = rng.choice(["é" * 30, 5, [1, 2], {"a": 1}])
    text = json.dumps(msg, ensure_ascii=rng.random() < 0.5)
    text = text.replace('"NaN-token"', "NaN")
    roll = rng.random()
    if roll < 0.04:
        return None
    if roll < 0.08:
        return b""
    if roll < 0.12:
        text = text[: rng.randint(0, len(text) - 1)]
    elif roll < 0.15:
        text = "[" + text + "]"
    elif roll < 0.18:
        text = text + rng.choice([" trailing", " }", text, ", {}", "]"])
    elif roll < 0.22:
        text = "  \n" + text + "\n "
    return text.encode()


def test_spark_and_reference_decoders_agree(spark):
    rng = random.Random(20240501)
    broker = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(None, _payload(rng), "t", rng.randint(0, 3), i,
             broker + dt.timedelta(milliseconds=rng.randint(-10_000, 3_600_000)), 0)
            for i in range(3000)]
    folder = f"{new_run_dir(spark, 'fuzz')}/event_messages"
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(folder)
    records = spark.read.schema(TOPIC_RECORD).parquet(folder)

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql("CREATE VIEW event_messages AS SELECT * FROM read_parquet('"
            + folder.replace("file:", "") + "/*.parquet')")

    got = rows_of(decode.decode_messages(records))
    want = duck_rows(con, decode.DECODE_EVENTS_SQL)
    assert len(got) == len(want) == 3000
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:5]
    assert rows_of(decode.late_events(records)) == duck_rows(con, decode.LATE_MESSAGES_SQL)
    assert rows_of(decode.quarantine(records)) == duck_rows(con, decode.QUARANTINE_MESSAGES_SQL)
