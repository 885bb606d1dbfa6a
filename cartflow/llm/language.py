"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import held_out, map_texts

#: Bytes in a window, filter widths, and filters of each width.
WINDOW, WIDTHS, FILTERS = 64, (2, 3, 4), 12
#: Labelled documents to learn from at most, and windows taken of each.
SAMPLE, PER_DOCUMENT = 3000, 6


def windows(text: bytes) -> bytes:
    """The text, filled with zeros up to a whole number of windows, at least one."""
    return text.ljust(max(1, -(-len(text) // WINDOW)) * WINDOW, b"\0")


@dataclass
class ByteNet:
    """Filters of several widths slide over a window; their largest values decide by softmax.

    ``filters[k][j, b]`` is what byte ``b`` at place ``j`` adds to the filters of width ``WIDTHS[k]``.
    """

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per window: each filter's largest value, and where it lies."""
        most, places = [], []
        for width, table in zip(WIDTHS, self.filters):
            span = x.shape[1] - width + 1
            total = table[0][x[:, :span]]
            for j in range(1, width):
                total += table[j][x[:, j:j + span]]
            places.append(total.argmax(1))
            most.append(np.take_along_axis(total, places[-1][:, None], 1)[:, 0])
        return np.concatenate(most, 1) + self.bias, places

    def log_odds(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.out + self.out_bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01) -> ByteNet:
        """Learn by Adam steps from windows ``x`` whose languages are numbered in ``y``."""
        draw = np.random.default_rng(1)
        new = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        net = ByteNet(languages, [new(w, 256, FILTERS) for w in WIDTHS], np.zeros(FILTERS * len(WIDTHS), np.float32),
                      new(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))
        weights = [*net.filters, net.bias, net.out, net.out_bias]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = draw.permutation(len(x))
            for i in range(0, len(x), batch):
                chosen = order[i:i + batch]
                xs, step = x[chosen], step + 1
                pooled, places = net.pooled(xs)
                error = np.exp(net.log_odds(pooled))
                error[np.arange(len(xs)), y[chosen]] -= 1
                error /= len(xs)
                back = (error @ net.out.T) * (pooled > 0)
                slopes = []
                for k, (width, place) in enumerate(zip(WIDTHS, places)):
                    part = back[:, k * FILTERS:(k + 1) * FILTERS].ravel()
                    seen = [np.take_along_axis(xs, place + j, 1).astype(np.int64) * FILTERS + np.arange(FILTERS) for j in range(width)]
                    slopes.append(np.stack([np.bincount(s.ravel(), part, 256 * FILTERS).reshape(256, FILTERS) for s in seen]))
                slopes += [back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)]
                for w, m, v, g in zip(weights, first, second, slopes):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return net

    def identify(self, texts: list[bytes], block: int = 1024) -> np.ndarray:
        """Per text: each language's probability, from the mean over all its windows."""
        parts = [windows(t) for t in texts]
        x = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WINDOW)
        odds = np.concatenate([self.log_odds(self.pooled(x[i:i + block])[0]) for i in range(0, len(x), block)])
        lengths = np.array([len(p) // WINDOW for p in parts])
        mean = np.add.reduceat(odds, np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
        chance = np.exp(mean - mean.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def fit(docs: DataFrame, sample: int = SAMPLE) -> ByteNet | None:
    """Learn from ``sample`` documents at most that have a language, chosen by a hash of their id.

    Documents held out for evaluation are never used. Without any labelled text
    there is no model.
    """
    chosen = (docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"), 4)).groupBy("doc_id")
              .agg(F.min("lang").alias("_lang")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def some(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        """Windows spread evenly over each text."""
        cut = lambda t: b"".join(windows(t[s:s + WINDOW]) for s in sorted({max(0, len(t) - WINDOW) * i // PER_DOCUMENT for i in range(PER_DOCUMENT)}))
        return [pa.array([cut(t) for t in texts], pa.binary())]

    made = map_texts(known, some, "windows binary", ["doc_id", "_lang"]).toPandas().sort_values("doc_id", kind="stable")
    if made.empty:
        return None
    languages = sorted(made["_lang"].unique())
    x = np.frombuffer(b"".join(made["windows"]), np.uint8).reshape(-1, WINDOW)
    y = np.repeat([languages.index(v) for v in made["_lang"]], made["windows"].map(len) // WINDOW)
    return ByteNet.fit(x, y, languages)


def identify(docs: DataFrame, model: ByteNet | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score``, its probability, for every whole text.

    Null texts and those without a letter are ``und`` with score 0, as is every
    text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        net = shared.value
        clear = [net is not None and any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts]
        chance = iter(net.identify([t for t, c in zip(texts, clear) if c]) if any(clear) else ())
        found = [(net.languages[int((p := next(chance)).argmax())], float(p.max())) if c else ("und", 0.0) for c in clear]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return map_texts(docs, name, "lang_pred string, score double", list(keep))
