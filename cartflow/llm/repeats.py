"""Remove passages that repeat earlier text.

A window is a run of ``WINDOW`` words. The words of every window that also
occurs earlier, in a smaller document or further up in the same one, are
removed. Windows are hashed and their first occurrences found by a distributed
aggregate. Most text never repeats, so windows are screened first: each is
represented by the smallest hash among the ``PART``-word runs inside it, and
only windows whose representative occurs twice are compared. Equal windows have
equal representatives, so the screen loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import document_key, stored

WINDOW, PART = 20, 10
#: Bits of the screen, a set of hashes that every task holds: 16 MB. It may let
#: through a window that does not repeat, which is then found to be its own first occurrence.
SCREEN_BITS = 27

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, the same wherever the run stands."""
    n = len(hashes)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, np.uint64(_FACTOR))]))
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - length, np.uint64(_INVERSE))]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers, dtype=np.uint64)])
    return _mixed((sums[length:] - sums[:-length]) * back)


def _sliding(values: np.ndarray, width: int, of=np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = of(values[:-step], values[step:])
        done += step
    return values


def representatives(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's words, and the representative of each window, by its first word."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if len(words) < WINDOW:
        return hashes, np.empty(0, np.uint64)
    return hashes, _sliding(_runs(hashes, PART), WINDOW - PART + 1)


def _chosen(hashes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The hashes of the runs that represent a window, one for each place."""
    if not len(least):
        return least
    span = WINDOW - PART
    padded = np.concatenate([np.zeros(span, np.uint64), least, np.zeros(span, np.uint64)])
    parts = _runs(hashes, PART)
    return parts[parts == _sliding(padded, span + 1, np.maximum)]


def _screen(docs: DataFrame) -> np.ndarray:
    """A bit for each representative that occurs in two places or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_chosen(*representatives(t.split())) for t in batch.column(0).to_pylist()]
            values, n = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n > 1)], names=["run", "again"])

    runs = docs.select("_text").mapInArrow(run, "run bigint, again boolean")
    twice = runs.groupBy("run").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    place = F.shiftrightunsigned("run", 64 - SCREEN_BITS) + 1
    bits = twice.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    screen = np.zeros((1 << SCREEN_BITS) // 8, np.uint8)
    for bucket, piece in bits.toLocalIterator():
        screen[(bucket - 1) * len(piece):bucket * len(piece)] = np.frombuffer(piece, np.uint8)
    return screen


def _suspects(hashes: np.ndarray, least: np.ndarray, screen: np.ndarray) -> np.ndarray:
    place = (least >> np.uint64(64 - SCREEN_BITS)).astype(np.int64)
    return np.flatnonzero(screen[place >> 3] >> (place & 7).astype(np.uint8) & 1)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """(key, n_words, n_removed, kept): each whole text without its repeated passages.

    ``kept`` has the remaining words, joined by one space. All windows are judged
    on the input. ``key`` is the document's id, or a hash of the text where it
    has none; rows that repeat an id are read as one document and do not repeat
    each other at the same place. Null texts have no words; texts shorter
    than a window lose none.
    """
    texts = docs.select(document_key(docs).alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    screen = docs.sparkSession.sparkContext.broadcast(_screen(texts))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, values = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes, least = representatives(text.split())
                at = _suspects(hashes, least, screen.value)
                if len(at):
                    keys.append(np.full(len(at), key))
                    places.append(at)
                    values.append(_runs(hashes, WINDOW)[at])
            if keys:
                keys, places, values = map(np.concatenate, (keys, places, values))
                first = np.unique(values[order := np.lexsort((places, keys))], return_index=True)[1]
                one = order[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[one].view(np.int64)), pa.array(keys[one].astype(np.int64)), pa.array(places[one].astype(np.int32))],
                    names=["window", "key", "place"])

    firsts = (texts.mapInArrow(windows, "window bigint, key bigint, place int")
              .groupBy("window").agg(F.min(F.struct("key", "place")).alias("first")).select("first.*"))
    own = stored(firsts.groupBy("key").agg(F.collect_list("place").alias("firsts")), "first_windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, firsts in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = text.split()
                hashes, least = representatives(words)
                again = np.zeros(len(words) + 1, np.int64)
                at = _suspects(hashes, least, screen.value)
                if firsts.is_valid:
                    at = np.setdiff1d(at, firsts.values.to_numpy(), assume_unique=True)
                again[at] += 1
                again[at + WINDOW] -= 1
                gone = np.cumsum(again)[:-1] > 0
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if len(at) else words
                rows.append((len(words), int(gone.sum()), b" ".join(kept).decode("utf-8", "replace")))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                names=["key", "n_words", "n_removed", "kept"])

    return texts.join(own, "key", "left").mapInArrow(cut, "key bigint, n_words bigint, n_removed bigint, kept string")
