"""Score texts with a language model trained on the corpus itself.

The model is a hashed maximum-entropy model with a class-factored softmax. A
word's ending gives its class, its hash its group within the class; the class,
then the group, follow from the words before. Their features are the word one
back, the word two back (a skip feature), both together, and the classes of
both, each hashed into a row of one table that grows with the corpus. A row holds how
often each class or group followed it in all training texts, as log ratios.
Gradient updates learn how far to trust the rows of each kind, by how often they were seen.
Within a group, words follow their counts in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import map_texts, stored

#: Classes of words, and groups in each class. Class 0 holds the end of a text alone.
WAYS = 16
#: Kinds of features; each has one region of the table for classes and one for groups.
KINDS = 4
#: Bytes of text for each row of the table, and the power of two at which it stops growing, since
#: every task holds it (64 bytes a row). All features count at any size; in a fuller table more of them share a row.
ROW_BYTES, TABLE_BITS = 256, 19
#: Counts of this many frequent tokens at most are held by every task, in ``SLOTS`` places;
#: all others are joined.
FREQUENT, SLOTS = 400_000, 1 << 20
#: Gradient updates. Each reads another part of the training texts, and together they read all.
ROUNDS = 6
#: Bands of how often a row was seen, and the weight of the prior in a row's log ratios.
BANDS, PRIOR = 16, 2.0
#: Tokens that are worked on at once.
BLOCK = 1 << 13

_MIX, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_ONES = np.ones(WAYS, np.float32)


class _Tokens(dict):
    """The token of each word met of late: a hash whose last four bits are the word's class."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        kind = 1 + (int.from_bytes(word[-2:], "big") * 2654435761 >> 12) % (WAYS - 1)
        self[word] = token = xxhash.xxh64_intdigest(word) & -WAYS | kind
        return token


_TOKENS = _Tokens()
_END = np.uint64(xxhash.xxh64_intdigest(b"\n") & -WAYS)


def tokens(text: bytes) -> np.ndarray:
    """The tokens of a UTF-8 text, A-Z lower-cased: its words, then its end."""
    words = text.lower().split()
    found = np.empty(len(words) + 1, np.uint64)
    found[:-1] = np.fromiter(map(_TOKENS.__getitem__, words), np.uint64, len(words))
    found[-1] = _END
    return found


def classes(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(WAYS)).astype(np.int64)


def groups(found: np.ndarray) -> np.ndarray:
    """The group of each token within its class."""
    return (found >> np.uint64(40)).astype(np.int64) % WAYS


def blocks(found: np.ndarray, bits: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``BLOCK`` tokens at a time: where they are, their classes and groups, and the table's rows that bear on either.

    ``found`` holds whole texts, one after the other. Rows have one line for each
    kind of feature. The last four bits of a group's row are the class.
    """
    before = np.concatenate([np.zeros(2, np.uint64), found])
    before[before == _END] = 0  # a text's end is no context for the next text
    region = bits - 3
    start = np.arange(KINDS)[:, None] << region
    for i in range(0, len(found), BLOCK):
        now = found[i:i + BLOCK]
        two, one = before[i:i + len(now)], before[i + 1:i + 1 + len(now)]
        two = np.where(one == 0, np.uint64(0), two)
        keys = np.stack([one, two + np.uint64(1), one * np.uint64(31) + (two ^ (two >> np.uint64(29))),
                         one % np.uint64(WAYS) * np.uint64(WAYS) + two % np.uint64(WAYS) + np.uint64(1)])
        keys ^= keys >> np.uint64(32)
        keys *= _MIX
        of_class = (keys >> np.uint64(64 - region)).astype(np.int64) + start
        kind = classes(now)
        keys ^= kind.astype(np.uint64) * _TURN
        keys *= _MIX
        of_group = (keys >> np.uint64(68 - region)).astype(np.int64) * WAYS + (start + (KINDS << region) + kind)
        yield slice(i, i + len(now)), kind, groups(now), of_class, of_group


def _slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(4)).astype(np.int64) % SLOTS


@dataclass(frozen=True)
class Model:
    """What scoring needs: totals, the table of weights, and the frequent tokens' counts."""

    train_tokens: int
    distinct: int
    bits: int
    table: np.ndarray
    class_prior: np.ndarray
    group_prior: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    logs: np.ndarray

    def context_scores(self, found: np.ndarray) -> np.ndarray:
        """Per token of whole texts: log10 chance of its class and group, less the log10 size of the group."""
        total = np.empty(len(found))
        for where, kind, group, of_class, of_group in blocks(found, self.bits):
            each, score = np.arange(len(kind)), -self.sizes[kind, group]
            for prior, rows, out in ((self.class_prior, of_class, kind), (self.group_prior[kind], of_group, group)):
                scores = self.table.take(rows[0], 0, mode="clip")
                for k in range(1, KINDS):
                    scores += self.table.take(rows[k], 0, mode="clip")
                scores += prior
                np.clip(scores, -80, 80, scores)
                score += scores[each, out]
                score -= np.log(np.exp(scores) @ _ONES)
            total[where] = score
        return total / np.log(10)


def token_texts(docs: DataFrame, parts: int) -> DataFrame:
    """The tokens of each text as (part, tokens), 8 bytes a token. A text's hash gives its part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([tokens(t).tobytes() for t in batch.column(1).to_pylist()], pa.binary())],
                                             names=["part", "tokens"])

    return docs.select(F.pmod(F.xxhash64("text"), F.lit(parts)).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, "part bigint, tokens binary")


def _found(batch: pa.RecordBatch) -> np.ndarray:
    """All tokens of a batch of texts, one text after the other."""
    return np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)


def corpus_counts(texts: DataFrame, bits: int) -> DataFrame:
    """What each task counts in its texts: tokens as (class, token, n), and the table's rows.

    A row has class -1, its number as ``token``, and in ``c0`` to ``c15`` how often each class or group followed.
    """
    names = [f"c{i}" for i in range(WAYS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << bits) * WAYS, np.int32)
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _found(batch)
            for _, kind, group, of_class, of_group in blocks(found, bits):
                np.add.at(table, (of_class * WAYS + kind).ravel(), np.int32(1))
                np.add.at(table, (of_group * WAYS + group).ravel(), np.int32(1))
            hashes, n = np.unique(found, return_counts=True)
            kinds = classes(hashes).astype(np.int16)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(hashes.view(np.int64)), pa.array(n)]
                                             + [pa.nulls(len(n), pa.int32())] * WAYS, names=["class", "token", "n", *names])
        table = table.reshape(-1, WAYS)
        used = np.flatnonzero(table.any(1))
        for i in range(0, len(used), BLOCK):
            some = used[i:i + BLOCK]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), -1, np.int16)), pa.array(some), pa.nulls(len(some), pa.int64())]
                                             + [pa.array(table[some, k]) for k in range(WAYS)], names=["class", "token", "n", *names])

    return texts.select("tokens").mapInArrow(run, "class smallint, token bigint, n bigint, " + ", ".join(f"{c} int" for c in names))


def _bands(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1).astype(np.int64), BANDS - 1)


def _trusted(texts: DataFrame, ratios: np.ndarray, bands: np.ndarray, bits: int, class_prior: np.ndarray, group_prior: np.ndarray,
             rounds: int) -> np.ndarray:
    """The weight of a row's log ratios by (for classes or groups, kind, band), after ``rounds`` gradient updates.

    Each update reads another part of the texts, so that every text counts once.
    It adds the slope and curvature of its part to those of the parts before and
    solves for the weights, so that all parts bear on them alike. Each task sums
    over its texts; only these sums reach the driver. A token is left out of the
    counts that predict it: ``bands`` are those of the table's rows without it.
    """
    shared = texts.sparkSession.sparkContext.broadcast((ratios, bands))
    size = KINDS * BANDS
    weights = np.full((2, size), 0.3)
    slopes, curves = weights.copy(), np.stack([np.eye(size)] * 2)
    for i in range(rounds):
        def slope(batches: Iterator[pa.RecordBatch], now: np.ndarray = weights.astype(np.float32)) -> Iterator[pa.RecordBatch]:
            (table, without), total = shared.value, np.zeros((2, size + size * size))

            def learn(level: int, rows: np.ndarray, out: np.ndarray, prior: np.ndarray) -> None:
                each = np.arange(len(out))
                ratio = table.take(rows, 0, mode="clip")
                scale = PRIOR * np.exp(prior[each, out])
                others = np.maximum(np.rint(np.expm1(ratio[:, each, out]) * scale) - 1, 0)
                ratio[:, each, out] = own = np.log1p(others / scale)
                at = without.take(rows) + np.arange(KINDS)[:, None] * BANDS
                chance = np.exp(np.clip(prior + np.einsum("kn,knj->nj", now[level].take(at), ratio), -80, 80))
                chance /= (chance @ _ONES)[:, None]
                mean = np.einsum("nj,knj->kn", chance, ratio)
                up = own - mean
                total[level, :size] += np.bincount(at.ravel(), up.ravel(), size)
                for k in range(KINDS):  # on average, the products of slopes are the curvature
                    total[level, size:] += np.bincount((at[k] * size + at[:k + 1]).ravel(), (up[k] * up[:k + 1]).ravel(), size * size)

            for batch in batches:
                if batch.num_rows:
                    for _, kind, group, of_class, of_group in blocks(_found(batch), bits):
                        learn(0, of_class, kind, np.broadcast_to(class_prior, (len(kind), WAYS)))
                        learn(1, of_group, group, group_prior[kind])
            used = np.flatnonzero(total)
            sums = np.rint(total.ravel()[used] * 1e4).astype(np.int64)  # whole numbers add up alike in any order
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums)], names=["place", "total"])

        sums = np.zeros(2 * (size + size * size))
        for at, total in texts.where(F.col("part") == i).select("tokens").mapInArrow(slope, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect():
            sums[at] = total / 1e4
        for level, found in enumerate(sums.reshape(2, -1)):
            half = found[size:].reshape(size, size)
            curve = half + np.tril(half, -1).T
            curves[level] += curve
            slopes[level] += found[:size] + curve @ weights[level]
        weights = np.clip(np.stack([np.linalg.solve(c, s) for c, s in zip(curves, slopes)]), 0, 1.5)
    return weights.reshape(2, KINDS, BANDS)


def train(docs: DataFrame, rounds: int = ROUNDS, table_bits: int = TABLE_BITS) -> tuple[Model, DataFrame]:
    """The model of all ``docs``, and the table (token, n) of all its counts.

    ``table_bits`` bounds the table of features, which tasks and the driver hold in memory.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(12, (size // ROW_BYTES).bit_length()), table_bits)
    texts = stored(token_texts(docs, max(rounds, 1)), "token_texts")
    raw = stored(corpus_counts(texts, bits), "task_counts")
    words = stored(raw.where("class >= 0").groupBy("class", "token").agg(F.sum("n").alias("n")), "token_counts")
    sizes = np.zeros((2, WAYS, WAYS))
    group = F.shiftrightunsigned("token", 40).bitwiseAND(WAYS - 1)
    for kind, part, n, distinct in words.groupBy("class", group.alias("part")).agg(F.sum("n"), F.count("*")).collect():
        sizes[:, kind, part] = n, distinct
    mass = sizes.sum(0) + 1
    mass[0] = np.maximum(sizes[0, 0], 1e-9)  # no word but the end has class 0
    class_prior = np.log(mass.sum(1) / mass.sum())
    group_prior = np.log(mass / mass.sum(1, keepdims=True))

    counts = np.zeros((1 << bits, WAYS), np.float32)
    followed = raw.where("class = -1").groupBy("token").agg(*(F.sum(f"c{i}").cast("float").alias(f"c{i}") for i in range(WAYS))).toArrow()
    at = followed.column(0).to_numpy()
    for i in range(WAYS):
        counts[at, i] = followed.column(i + 1).to_numpy()
    del followed
    region = 1 << (bits - 3)
    seen = counts.sum(1)
    for level in range(2):
        prior = np.tile(np.exp(group_prior), (region // WAYS, 1)) if level else np.exp(class_prior)
        for start in range(level * KINDS * region, (level + 1) * KINDS * region, region):
            part = counts[start:start + region]
            part[:] = np.log1p(part / (PRIOR * prior))
    weights = _trusted(texts, counts, _bands(np.maximum(seen - 1, 0)).astype(np.int8), bits, class_prior.astype(np.float32),
                       group_prior.astype(np.float32), rounds)
    for trust, part, n in zip(weights.reshape(-1, BANDS), counts.reshape(-1, region, WAYS), seen.reshape(-1, region)):
        part *= trust[_bands(n)][:, None]

    bands = sorted(words.groupBy(F.floor(F.log2("n")).alias("band")).count().collect(), reverse=True)
    room, least = FREQUENT, 1 << 62
    for band, n in bands:
        room -= n
        if room < 0:
            break
        least = 1 << band
    common = words.where(F.col("n") >= least).select("token", "n").toPandas().sort_values(["n", "token"])
    keys, logs = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS)
    hashes = common["token"].to_numpy().view(np.uint64)
    slots = _slots(hashes)
    keys[slots], logs[slots] = hashes, np.log10(common["n"].to_numpy() + 1.0)  # of two in one place, the more frequent stays
    logs[keys == 0] = 0
    model = Model(int(sizes[0].sum()), int(sizes[1].sum()), bits, counts, class_prior.astype(np.float32), group_prior.astype(np.float32),
                  np.log(sizes.sum(0) + 1), keys, logs)
    return model, words.select("token", "n")


def score(docs: DataFrame, model: Model, counts: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each whole text.

    ``score`` is the model's log10 probability of the text and its end,
    ``base_score`` that of an add-one unigram model. Null texts count as empty.
    Counts of rare tokens come by a join, so none is left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        m = shared.value
        parts = [tokens(t) for t in texts]
        if not parts:
            return [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))]
        found, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        first = np.cumsum(lengths) - lengths
        slots = _slots(found)
        known = m.keys[slots] == found
        common = np.add.reduceat(known.astype(np.int64), first)
        logs = np.add.reduceat(np.where(known, m.logs[slots], 0.0), first)
        ends = np.concatenate([[0], np.cumsum(lengths - common)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[~known].view(np.int64)))
        return [pa.array(lengths), pa.array(common), pa.array(logs), pa.array(np.add.reduceat(m.context_scores(found), first)), lists]

    rows = stored(map_texts(docs, rate, "n_tokens bigint, common bigint, logs double, classes double, rare array<bigint>", list(keep))
                  .withColumn("_row", F.monotonically_increasing_id()), "text_scores")
    found = (rows.select("_row", F.explode("rare").alias("token")).groupBy("_row", "token").agg(F.count("*").alias("times"))
             .join(counts, "token").groupBy("_row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    floor = float(np.log10(model.train_tokens + model.distinct + 1))
    return rows.join(found, "_row", "left").select(
        *keep, "n_tokens", (F.col("common") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * floor).alias("base_score"), (logs + F.col("classes")).alias("score"))
