"""Nearest neighbours by inner product, through binary codes.

Vectors are turned by several learned rotations; the signs of the turned
coordinates are their code. Codes are cut into bytes, and each block of the
index keeps, per byte of the code, which vectors hold which value. Two codes
within ``radius`` bits have a byte that differs in at most ``radius // bytes``
bits, so probing the values that near finds every code within the radius.
What is found is ranked by the exact inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the codes are learned from at most, rotations, and their learning steps.
SAMPLE, ROTATIONS, STEPS = 4000, 4, 15
#: Share of the true neighbours, within the sample, that the radius has to reach.
REACH = 0.99
#: Blocks of the index at least, vectors in a block, and queries that meet it at once.
BLOCKS, BLOCK, QUERIES = 32, 16_384, 4096

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Codes:
    """Rotations of vectors that were made equally long by one more coordinate."""

    longest: float
    turns: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """The codes, as rows of bytes. A query's extra coordinate is 0, so inner products decide."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.packbits(np.column_stack([vectors, rest]) @ self.turns > 0, axis=1)

    @staticmethod
    def fit(vectors: np.ndarray, longest: float, near: int) -> Codes:
        """Iterative quantisation from several random starts, and the radius that reaches the sample's neighbours."""
        draw = np.random.default_rng(1)
        x = np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))])
        turns = []
        for _ in range(ROTATIONS):
            turn = np.linalg.qr(draw.normal(size=(x.shape[1], x.shape[1])))[0]
            for _ in range(STEPS):
                left, _, right = np.linalg.svd(np.sign(x @ turn).T @ x)
                turn = (left @ right).T
            turns.append(turn)
        codes = Codes(longest, np.column_stack(turns), 0)
        own, asked = codes.of(vectors), vectors[:500]
        products = asked @ vectors.T
        products[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        best = np.argpartition(-products, min(near, len(vectors) - 1), axis=1)[:, :near]
        far = np.bitwise_count(codes.of(asked, True)[:, None] ^ own[best]).sum(2)
        return Codes(longest, codes.turns, int(np.quantile(far, REACH)))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product per query.

    Both tables have ``vec_id`` and ``embedding``. A query never finds its own
    id. Ties go to the smaller id. Vectors that are null, zero, hold null or
    non-finite components, or differ in length from most others take no part.
    Codes and radius are learned from ``SAMPLE`` vectors at most, chosen by a
    hash of their id; all vectors are indexed. Queries and vectors
    meet in blocks of bounded size. No usable vectors or queries: no rows.
    """
    clean = lambda rows: rows.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(F.col("vec_id").isNotNull() & _usable(F.col("v")))
    base, asked = clean(vectors), clean(queries)
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x, F.sqrt)
    size, n, longest = base.agg(F.mode(F.size("v"), True), F.count("*"), F.max(length)).first()
    base, asked = (rows.where(F.size("v") == F.lit(size)) for rows in (base, asked))
    sample = [r[0] for r in base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").collect()]
    codes = Codes.fit(np.array(sample), longest, k) if len(sample) > 1 else None
    blocks, turns = max(BLOCKS, math.ceil(n / BLOCK)), max(1, math.ceil(asked.count() / QUERIES))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("vec_id", "v", part(turns).alias("turn"), every(blocks).alias("block"))
    right = base.select("vec_id", "v", part(blocks).alias("block"), every(turns).alias("turn"))

    def search(ask: pa.Table, have: pa.Table) -> pa.Table:
        found = []
        if ask.num_rows and have.num_rows:
            ids, own = have["vec_id"].to_numpy(), ask["vec_id"].to_numpy()
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            order = np.argsort(ids, kind="stable")
            ids, x, q = ids[order], matrix(have)[order], matrix(ask)
            index = codes.of(x) if codes else np.zeros((len(x), 1), np.uint8)
            probes = codes.of(q, True) if codes else np.zeros((len(q), 1), np.uint8)
            radius = codes.radius if codes else 0
            step = _DISTANCE <= radius // index.shape[1]
            for i in range(0, len(q), 256):
                probe = probes[i:i + 256]
                hit = np.zeros((len(probe), len(x)), bool)
                for b in range(index.shape[1]):
                    hit |= step[probe[:, b]][:, index[:, b]]
                for j, row in enumerate(hit):
                    at = np.flatnonzero(row)
                    at = at[np.bitwise_count(index[at] ^ probe[j]).sum(1) <= radius]
                    if len(at) <= k:  # the radius grows until the block yields enough
                        far = np.bitwise_count(index ^ probe[j]).sum(1)
                        at = np.flatnonzero(far <= np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)])
                    at = at[ids[at] != own[i + j]]
                    scores = np.einsum("ij,j->i", x[at], q[i + j])
                    best = np.argsort(-scores, kind="stable")[:k]
                    found.append((np.full(len(best), own[i + j]), ids[at[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    met = left.groupBy("turn", "block").cogroup(right.groupBy("turn", "block")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
