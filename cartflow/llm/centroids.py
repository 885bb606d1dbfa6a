"""Exact centroid clustering of integer vectors through subvector dictionaries.

Vectors are cut into blocks of a few dimensions. Each stored chunk of some
thousand vectors keeps, per block, a dictionary of the distinct subvectors in
it, and every vector as its codes in these dictionaries. Nothing is lost by
that. In each round the distances from the centroids are computed once per
distinct subvector, and a vector's distance is the sum of those its codes name.
New centroids follow from how often each cluster uses each code. So a round
reads the small coded table, and shuffles only sums per cluster and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import stored

#: Dimensions in a block, and the size from which a component can't be squared and summed in 64 bits.
BLOCK, LARGEST = 2, float(1 << 22)

_CODED = "ids array<bigint>, codes binary, entries binary, sizes array<int>"


@dataclass(frozen=True)
class Clusters:
    """``members`` is (vec_id, cluster, distance); ``centroids`` has one row of integers per cluster."""

    members: DataFrame
    centroids: np.ndarray


def whole(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, v): the components as integers, floor(``scale`` * x), of all vectors that can be clustered.

    Left out are vectors without id, those with other than ``dimensions``
    components, and those with a null, non-finite or, after scaling, too large one.
    """
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))  # NaN sorts above all numbers
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & F.forall("embedding", fits)
    return vectors.where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("v"))


def coded(vectors: DataFrame, dimensions: int, block: int = BLOCK) -> DataFrame:
    """One row per chunk of vectors: their ids, their codes, and the dictionary of each block of dimensions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            rows = batch.column(1).flatten().to_numpy().reshape(n, dimensions)
            made = [np.unique(rows[:, i:i + block], axis=0, return_inverse=True) for i in range(0, dimensions, block)]
            codes = np.stack([c.ravel() for _, c in made]).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0).to_numpy()], pa.list_(pa.int64())), pa.array([codes.tobytes()], pa.binary()),
                 pa.array([np.concatenate([d.ravel() for d, _ in made]).tobytes()], pa.binary()),
                 pa.array([[len(d) for d, _ in made]], pa.list_(pa.int32()))], names=["ids", "codes", "entries", "sizes"])

    return vectors.select("vec_id", "v").mapInArrow(run, _CODED)


def _chunks(batch: pa.RecordBatch, dimensions: int, block: int) -> Iterator[tuple[pa.Scalar, np.ndarray, list[np.ndarray]]]:
    """(ids, codes by block, dictionary by block) of each coded chunk."""
    for ids, codes, entries, sizes in zip(*batch.columns):
        widths = [min(block, dimensions - i) for i in range(0, dimensions, block)]
        flat, at, parts = np.frombuffer(entries.as_py(), np.int64), 0, []
        for size, width in zip(sizes.as_py(), widths):
            parts.append(flat[at:at + size * width].reshape(size, width))
            at += size * width
        yield ids, np.frombuffer(codes.as_py(), np.uint32).reshape(len(widths), -1), parts


def _nearest(codes: np.ndarray, parts: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and squared distance of each vector; of equally near centroids, the first."""
    total, at = np.zeros((codes.shape[1], len(centroids)), np.int64), 0
    for code, entries in zip(codes, parts):
        width = entries.shape[1]
        total += ((entries[:, None] - centroids[None, :, at:at + width]) ** 2).sum(2)[code]
        at += width
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _moved(chunks: DataFrame, centroids: np.ndarray, block: int) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dimensions + 1), np.int64)
        for batch in batches:
            for _, codes, parts in _chunks(batch, dimensions, block):
                cluster, at = _nearest(codes, parts, centroids)[0], 0
                sums[:, -1] += np.bincount(cluster, minlength=count)
                for code, entries in zip(codes, parts):
                    uses = np.bincount(cluster * len(entries) + code, minlength=count * len(entries)).reshape(count, -1)
                    sums[:, at:at + entries.shape[1]] += uses @ entries
                    at += entries.shape[1]
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], names=["place", "total"])

    totals = chunks.mapInArrow(run, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect()
    sums = np.zeros(count * (dimensions + 1), np.int64)
    for place, total in totals:
        sums[place] = total
    sums = sums.reshape(count, -1)
    members = sums[:, -1:]
    return np.where(members > 0, sums[:, :-1] // np.maximum(members, 1), centroids)


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
            block: int = BLOCK) -> Clusters:
    """Group the rows of ``vectors`` (vec_id, embedding) around ``count`` centroids.

    The first centroids are the vectors whose id has the smallest SHA-256.
    Each round assigns every vector to the nearest centroid, by squared
    distance, and moves each centroid to the floor of its vectors' mean. After the last
    round, all are assigned once more. All arithmetic is exact.

    See :func:`whole` for the rows that take no part. Rows that repeat count
    each time and may start several centroids. With fewer vectors than
    ``count`` there are fewer centroids; an empty table gives no rows.
    """
    usable = whole(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r[0] for r in usable.orderBy(order, "v").limit(count).select("v").collect()], np.int64)
    if not len(centroids):
        return Clusters(usable.selectExpr("vec_id", "0 as cluster", "0L as distance").limit(0), centroids.reshape(0, dimensions))
    chunks = stored(coded(usable, dimensions, block), "coded_vectors")
    for _ in range(rounds):
        centroids = _moved(chunks, centroids, block)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, codes, parts in _chunks(batch, dimensions, block):
                near, distance = _nearest(codes, parts, centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(near.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return Clusters(stored(chunks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters"), centroids)


def with_inertia(found: Clusters) -> DataFrame:
    """The members, with the summed distances of their cluster and of all, and a hash of their centroid."""
    spark = found.members.sparkSession
    inertia = {r[0]: r[1] for r in found.members.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(k, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, found.centroids[k].tolist())).encode()).hexdigest())
            for k, total in inertia.items()]
    told = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.members.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
