"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, per bit, the majority over the XXH64 hashes of a text's
word shingles, so texts that share most shingles differ in few bits. Cut into
``(bits + 1) // 2`` segments, two fingerprints within ``bits`` differing bits
have a segment that differs in at most one bit. Each segment is therefore
indexed once per position with that position masked, and an equality join on
the masked segments finds every link; the full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import document_key, map_texts, packed, small, stored, unpacked
from cartflow.llm.components import connected

#: Fingerprints of one index entry that are compared in one piece.
BLOCK = 1024

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of one UTF-8 text, as a signed 64-bit number; without words, 0.

    A-Z are lower-cased. Shingles are ``words`` consecutive words, repeats
    included; a shorter text is one shingle.
    """
    found = text.lower().split()
    if not found:
        return 0
    shingles = list(map(b" ".join, zip(*(islice(found, i, None) for i in range(words))))) or [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    ones = np.einsum("lv,vb->lb", np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256), _BITS)
    return int(np.packbits(2 * ones.ravel() > len(shingles), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``fp``, the fingerprint of the whole text (null: empty)."""
    return map_texts(docs, lambda texts, _: [pa.array([fingerprint(t, words) for t in texts], pa.int64())],
                     "fp bigint", list(keep))


def _stars(fps: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Edges from the least of each linked set of ``fps`` to its others.

    Sets that meet in several index entries so tend to share their centre.
    """
    fps = np.sort(fps)
    near = np.bitwise_count((fps[:, None] ^ fps).view(np.uint64)) <= bits
    todo, edges = np.ones(len(fps), bool), []
    for first in range(len(fps)):
        if not todo[first]:
            continue
        todo[first], stack = False, [first]
        while stack:
            at = stack.pop()
            new = np.flatnonzero(near[at] & todo)
            todo[new] = False
            stack += new.tolist()
            edges += zip(repeat(int(fps[first])), fps[new].tolist())
    return edges


def links(fps: DataFrame, bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Edges (a, b) whose connected components are those of links of at most ``bits`` bits.

    ``fps`` has distinct values in ``fp``. An index entry that many
    fingerprints share is cut into blocks, and every two blocks are compared in
    a task of their own. Each comparison returns one edge per fingerprint at most,
    never all pairs.
    """
    parts = (bits + 1) // 2 or 1
    cuts = [(64 * i // parts, 64 * (i + 1) // parts) for i in range(parts)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    variants = F.array(*(
        F.struct(F.lit(at).cast("short").alias("bit"),
                 F.col("fp").bitwiseAND(F.lit(signed(((1 << high) - (1 << low)) & ~(1 << at)))).alias("part"))
        for low, high in cuts for at in range(low, high)))
    # Each fingerprint becomes 64 entries, so they are spread out before, however few files hold them.
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = fps.repartition(tasks, "fp").select("fp", F.explode(variants).alias("v")).select("fp", "v.bit", "v.part")
    shared = stored(index.groupBy("bit", "part").count().where("count > 1"), "shared")
    blocks = (index.join(small(shared), ["bit", "part"])
              .withColumn("n", F.ceil(F.col("count") / block).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("n")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .groupBy("bit", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list("fp").alias("fps")).select("fps"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            edges = {e for start, end in zip(ends[:-1], ends[1:]) for e in _stars(values[start:end], bits)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return blocks.mapInArrow(compare, "a bigint, b bigint")


def _merged(rows: DataFrame, bits: int) -> DataFrame:
    """(fp, group): the smallest ``key`` among near-duplicates, for each ``fp`` of ``rows`` that has any."""
    each = stored(rows.groupBy("fp").agg(F.min("key").alias("first"), F.count("*").alias("n")), "distinct")
    roots = connected(links(each.select("fp"), bits))
    linked = each.join(small(stored(roots.withColumnRenamed("node", "fp"), "roots")), "fp")
    merged = linked.groupBy("root").agg(F.min("first").alias("group"))
    joined = linked.join(merged, "root").select("fp", "group")
    copies = each.where("n > 1").join(joined.select("fp"), "fp", "left_anti").select("fp", F.col("first").alias("group"))
    return stored(joined.unionByName(copies), "groups")


def groups(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """(key, fp, group) per row of ``docs``: near-duplicates share ``group``, their smallest key.

    ``key`` is the document's id, or a hash of the text where it has none.
    Documents are linked if their fingerprints differ in at most ``bits`` bits,
    and grouped with all they reach over links. Equal fingerprints are merged
    before any comparison, so many copies cost no more than one. Texts without
    words have fingerprint 0 and are linked like any other. An empty table
    gives no rows.
    """
    rows = stored(fingerprints(docs.select(document_key(docs).alias("key"), "text"), words, ("key",)), "fingerprints")
    return rows.join(small(_merged(rows, bits)), "fp", "left").select("key", "fp", F.coalesce("group", "key").alias("group"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    All columns stay. Rows are numbered in a stored copy, so that each is judged
    by its own text even if it has no id or shares it with others.
    """
    own = packed(docs)
    place = F.struct(document_key(own).alias("key"), F.monotonically_increasing_id().alias("row"))
    rows = stored(own.withColumn("_place", place), "numbered")
    found = stored(fingerprints(rows.select(F.col("_place").alias("key"), "text"), words, ("key",)), "fingerprints")
    gone = stored(found.join(small(_merged(found, bits)), "fp").where("key != group").select(F.col("key.row").alias("_row")), "duplicates")
    return unpacked(rows.join(small(gone), F.col("_place.row") == F.col("_row"), "left_anti"), docs)
