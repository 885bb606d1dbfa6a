"""Hard negatives for contrastive training: other labels' vectors that look almost like a positive.

Scores are exact inner products of integer vectors, computed as matrix products
in a residue number system: the components modulo each of a few small primes
are multiplied in float32, where such products are exact and fast, and the
Chinese remainder theorem gives the signed score back. The norms in the table say how
many primes that takes.

Anchors meet all rows in groups of bounded size: each group is broadcast, and
one pass over the table keeps, in every task, only the best rows per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.common import stored

#: Anchors that are broadcast at once, and those multiplied with a batch of rows at once.
ANCHORS, STEP = 32_768, 128
#: Size from which a scaled component takes no part, so that scores fit into 64 bits.
LARGEST = float(1 << 20)

_NONE = np.iinfo(np.int64).min


def primes(dimensions: int, largest: int) -> list[int]:
    """Primes whose products tell all scores from -``largest`` to ``largest`` apart.

    They are as large as float32 allows: centred residues of ``dimensions``
    components must have an inner product below 2**24.
    """
    found, n = [], 2 * math.isqrt((1 << 24) // max(1, dimensions)) + 1
    while math.prod(found) <= 2 * largest + 1:
        if n < 3:
            raise ValueError(f"vectors of {dimensions} dimensions are too long for exact float32 products")
        if all(n % d for d in range(2, math.isqrt(n) + 1)) and dimensions * (n // 2) ** 2 < 1 << 24:
            found.append(n)
        n -= 1
    return found


def residues(rows: np.ndarray, prime: int) -> np.ndarray:
    """Components modulo ``prime``, centred around 0."""
    return ((rows + prime // 2) % prime - prime // 2).astype(np.float32)


def products(left: list[np.ndarray], right: list[np.ndarray], moduli: list[int]) -> np.ndarray:
    """The exact inner products of integer rows, from their residues modulo each prime."""
    total, step = None, 1
    for a, b, p in zip(left, right, moduli):
        part = (a @ b.T).astype(np.float64)  # digit by digit: what is still missing, in units of the primes before
        if total is not None:
            part -= np.remainder(total, p)
            part *= pow(step, -1, p)
        part -= p * np.rint(part / p)
        total = part.astype(np.int64) if total is None else total + step * part.astype(np.int64)
        step *= p
    return total


class Best:
    """Per slot, the ``k`` rows with the highest score, then the smallest id."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.scores = np.full((slots, k), _NONE)
        self.ids = np.full((slots, k), np.iinfo(np.int64).max)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(slots):
            return
        used = np.unique(slots)
        slots = np.concatenate([slots, np.repeat(used, self.k)])
        scores, ids = (np.concatenate([new, old[used].ravel()]) for new, old in ((scores, self.scores), (ids, self.ids)))
        order = np.lexsort((ids, ~scores, slots))  # unlike the negative, the complement of the lowest integer is the highest
        slots = slots[order]
        first = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
        place = np.arange(len(slots)) - np.repeat(first, np.diff(np.r_[first, len(slots)]))
        kept = place < self.k
        self.scores[slots[kept], place[kept]] = scores[order][kept]
        self.ids[slots[kept], place[kept]] = ids[order][kept]


@dataclass(frozen=True)
class _Ask:
    """A group of anchors, and per anchor the windows of scores that are looked for."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def _search(rows: DataFrame, ask: _Ask, moduli: list[int], same: bool, k: int) -> DataFrame:
    """(anchor_id, window, vec_id, score): the first ``k`` rows per anchor and window, of its own label or of all others."""
    shared = rows.sparkSession.sparkContext.broadcast(ask)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        windows = a.lows.shape[1]
        best = Best(a.lows.size, k)
        own = [residues(a.rows, p) for p in moduli]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            have = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
            other = [residues(have, p) for p in moduli]
            for i in range(0, len(a.ids), STEP):
                scores = products([m[i:i + STEP] for m in own], other, moduli)
                wanted = (a.labels[i:i + STEP, None] == labels) == same
                if same:
                    wanted &= a.ids[i:i + STEP, None] != ids
                for w in range(windows):
                    slots = np.arange(i, i + len(scores)) * windows + w
                    least = np.maximum(a.lows[i:i + STEP, w], best.scores[slots, -1])  # less can't get in any more
                    at, row = np.nonzero(wanted & (scores >= least[:, None]) & (scores <= a.highs[i:i + STEP, w, None]))
                    best.add(slots[at], scores[at, row], ids[row])
        slot, place = np.nonzero(best.scores != _NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.ids[slot // windows]), pa.array((slot % windows).astype(np.int32)), pa.array(best.ids[slot, place]),
             pa.array(best.scores[slot, place])], names=["anchor_id", "window", "vec_id", "score"])

    found = rows.select("vec_id", "label", "v").mapInArrow(run, "anchor_id bigint, window int, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def whole(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, v) of the rows that can be compared, with components floor(``scale`` * x)."""
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))  # NaN sorts above all numbers
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("embedding", fits), F.lit(False)))
    return usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of all hard negatives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``
    chooses the anchors among its rows. An anchor's positives are the first
    ``positives`` other rows of its label, its negatives per positive the first
    ``negatives`` rows of other labels whose score is from ``low`` to ``high``
    percent of the positive's. Higher scores come first, ties by smaller id.

    Rows take no part if id, label or vector is null, if a component is null, non-finite
    or too large, or if they differ in length from most others. An id should stand in one row only: an
    anchor whose id repeats is taken once, and rows with its id are never its
    positives. Without usable rows, there is no result.
    """
    rows = stored(whole(vectors, scale), "whole_vectors")
    size = rows.agg(F.mode(F.size("v"), True)).first()[0] or 0
    rows = rows.where(F.size("v") == size)
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    moduli = primes(size, int((rows.agg(F.max(square)).first()[0] or 0) * 1.001) + 1)
    chosen = rows.where(is_anchor).dropDuplicates(["vec_id"])
    groups = max(1, math.ceil(chosen.count() / ANCHORS * 1.1))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    found = None
    for group in range(groups):
        asked = chosen.where(part == group).orderBy("vec_id").toArrow()
        n = asked.num_rows
        matrix = asked["v"].combine_chunks().flatten().to_numpy().reshape(n, size) if n else np.zeros((0, size), np.int64)
        ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        every = _Ask(ids, labels, matrix, np.full((n, 1), _NONE), np.full((n, 1), np.iinfo(np.int64).max))
        close = stored(_search(rows, every, moduli, True, positives), "positives")
        known = close.toArrow()
        at, place = np.searchsorted(ids, known["anchor_id"].to_numpy()), known["rank"].to_numpy() - 1
        lows, highs = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64)  # no score fits where no positive is
        score = known["score"].to_numpy()
        lows[at, place], highs[at, place] = -(-score * low // 100), score * high // 100
        far = _search(rows, _Ask(ids, labels, matrix, lows, highs), moduli, False, negatives)
        pairs = far.select("anchor_id", (F.col("window") + 1).alias("_place"), F.col("rank"), F.col("vec_id").alias("negative_id"),
                           F.col("score").alias("negative_score"))
        told = close.select("anchor_id", F.col("rank").alias("_place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        made = stored(pairs.join(told, ["anchor_id", "_place"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard_negatives")
        found = made if found is None else found.unionByName(made)
    return found
