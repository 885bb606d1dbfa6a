"""Quality scores by a vote of the most similar labelled documents.

A document is described by how often each pair of character shapes occurs
(letters by case, digits, every punctuation mark), how often a word follows
itself, and which words it has, hashed. Latent-semantic analysis of labelled documents turns these counts into
short vectors. Every document is compared with all labelled vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import held_out, map_texts, packed, unpacked

#: Labelled documents compared with at most, dimensions, and neighbours that vote.
SAMPLE, DIMENSIONS, NEIGHBOURS = 4000, 32, 15
#: Score from which a document is accepted.
ACCEPT = 0.7

_SHAPES = bytes(
    1 if chr(b).islower() and b < 128 else 2 if chr(b).isupper() and b < 128 else 3 if chr(b).isdigit() and b < 128
    else 4 if b >= 128 else 5 if b in b"\n\r" else 6 if b <= 32 or b == 127 else 0 for b in range(256))
_MARKS = [b for b in range(256) if not _SHAPES[b]]
_SHAPES = bytes(_SHAPES[b] or 7 + _MARKS.index(b) for b in range(256))
_WIDTH = 7 + len(_MARKS)
#: Buckets for words in lower case, without punctuation.
WORDS = 1024
#: Pairs of shapes, then words that repeat the one before, then other words, then the buckets.
TERMS = _WIDTH * _WIDTH + 2 + WORDS


def describe(text: bytes) -> np.ndarray:
    """Square roots of the shares of each term in a whole UTF-8 text; all 0 if it is empty."""
    shapes = np.frombuffer(text.translate(_SHAPES), np.uint8).astype(np.int64)
    pairs = np.bincount(shapes[:-1] * _WIDTH + shapes[1:], minlength=_WIDTH * _WIDTH)
    words = text.split()
    again = sum(map(eq, words, words[1:]))
    plain = text.lower().translate(None, bytes(_MARKS)).split()
    buckets = np.fromiter(map(xxhash.xxh64_intdigest, plain), np.uint64, len(plain)) % WORDS
    return np.sqrt(np.concatenate([
        pairs / max(1, len(shapes) - 1), np.array([again, len(words) - again]) / max(1, len(words)),
        np.bincount(buckets.astype(np.int64), minlength=WORDS) / max(1, len(plain))])).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _main_axes(rows: np.ndarray, count: int, steps: int = 20) -> np.ndarray:
    """The ``count`` directions along which ``rows`` spread most, as columns.

    Subspace iteration needs only products with thin matrices, so memory stays
    near that of ``rows``.
    """
    turn = np.random.default_rng(1).normal(size=(rows.shape[1], min(2 * count, rows.shape[1]))).astype(np.float32)
    for _ in range(steps):
        turn = np.linalg.qr(rows.T @ (rows @ turn))[0]
    flat = rows @ turn
    return turn @ np.linalg.eigh(flat.T @ flat)[1][:, : -count - 1: -1]


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors, and how a document's terms become such a vector."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(terms: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Neighbours:
        """Learn from one row of terms per labelled document; ``terms`` is overwritten, to hold it in memory once."""
        weights = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + 1
        terms *= weights
        axes = _main_axes(terms, dimensions)
        return Neighbours(weights, axes, _unit(terms @ axes), labels.astype(np.float32))

    def vector(self, terms: np.ndarray) -> np.ndarray:
        return _unit((terms * self.weights) @ self.axes)

    def score(self, terms: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of label 1 among the nearest by cosine, weighted by it; without any, over all labels."""
        prior = float(self.labels.mean()) if len(self.labels) else 1.0
        k = min(neighbours, len(self.labels))
        if not k:
            return np.full(len(terms), prior)
        close = self.vector(terms) @ self.vectors.T
        best = np.argpartition(close, -k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(close, best, 1), 0).astype(float)
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[best]).sum(1) / np.where(total > 0, total, 1), prior).clip(0, 1)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Neighbours:
    """Learn from ``sample`` labelled documents at most, chosen by a hash of their id.

    Documents held out for evaluation, those without a label, and labels
    without a document are never used. Without any labelled document, every score is 1.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"), 4))
              .groupBy("doc_id").agg(F.max("quality").alias("_quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    made = map_texts(known, _used_terms, "places binary, shares binary", ["doc_id", "_quality"]).toArrow().sort_by("doc_id")
    if not made.num_rows:
        return Neighbours(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    terms = np.zeros((made.num_rows, TERMS), np.float32)
    for row, places, shares in zip(terms, made["places"], made["shares"]):
        row[np.frombuffer(places.as_py(), np.uint16)] = np.frombuffer(shares.as_py(), np.float32)
    return Neighbours.fit(terms, made["_quality"].to_numpy())


def _used_terms(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
    """The terms each text has, and their values: few of all, so little reaches the driver."""
    found = [describe(t) for t in texts]
    return [pa.array([np.flatnonzero(f).astype(np.uint16).tobytes() for f in found], pa.binary()),
            pa.array([f[f != 0].tobytes() for f in found], pa.binary())]


def score(docs: DataFrame, model: Neighbours, keep: tuple[str, ...] = ("doc_id",), block: int = 256) -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1: how likely a whole text has label 1.

    Only the text counts. Null and empty texts get the share of label 1 among all labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        scores = [shared.value.score(np.stack([describe(t) for t in texts[i:i + block]])) for i in range(0, len(texts), block)]
        return [pa.array(np.concatenate([*scores, np.empty(0)]), pa.float64())]

    return map_texts(docs, judge, "score double", list(keep))


def accepted(docs: DataFrame, model: Neighbours, least: float = ACCEPT) -> DataFrame:
    """``docs`` without the rows that score below ``least``; all columns stay."""
    rows = packed(docs)
    return unpacked(score(rows, model, tuple(rows.columns)).where(F.col("score") >= least), docs)
