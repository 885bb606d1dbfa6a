"""Find passages of a benchmark's items in documents.

Windows of a document that are as long as an item and share enough shingles with
it are fingerprinted with SimHash, in whatever order the shingles stand. Windows
and items whose fingerprints differ in at most ``RADIUS`` bits meet through a
multi-index: cut into ``RADIUS + 1`` blocks, two such fingerprints agree in at
least one. What meets is then checked by exact weighted similarity. Windows are
left out only if they cannot reach ``SIMILARITY``, or if a neighbour that is kept
is at least as similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import small, stored

#: Words in a shingle, and the similarity from which a window counts as an item's text.
SHINGLE, SIMILARITY = 5, 0.8
#: Differing bits up to which fingerprints are compared. Texts of similarity 0.8 differ in
#: 10 bits on average, with a deviation of 3.
RADIUS = 20


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")


def _shingles(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``pos`` and ``h`` for each shingle of the word array ``w``; shorter arrays are one shingle."""
    last = F.greatest(F.size("w") - SHINGLE, F.lit(0))
    return (rows.select(*keep, "w", F.posexplode("w").alias("pos", "_word")).where(F.col("pos") <= last)
            .select(*keep, "pos", F.xxhash64(*(F.get("w", F.col("pos") + i) for i in range(SHINGLE))).alias("h")))


def _fingerprint(rows: DataFrame, *keys: str) -> DataFrame:
    """SimHash per group of ``keys`` over the shingle hashes ``h``, each counted ``n`` times."""
    bit = lambda i: F.shiftrightunsigned("h", i).bitwiseAND(1)
    sums = rows.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.sum(bit(i) * F.col("n")).alias(f"b{i}") for i in range(64)))
    fp = F.lit(0).cast("long")
    for i in range(64):
        fp = fp.bitwiseOR(F.when(F.col(f"b{i}") * 2 > F.col("n"), F.lit((1 << i) if i < 63 else -(1 << 63))).otherwise(F.lit(0)))
    return sums.select(*keys, "n", fp.alias("fp"))


def _blocks() -> Column:
    """The blocks of ``fp`` as (number, value)."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.explode(F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fp", a).bitwiseAND((1 << (b - a)) - 1).alias("value"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])))))


def _starts() -> Column:
    """Where to cut windows for an item of ``size`` words whose shingles a text has at the places ``at``.

    ``aligned`` has the starts at which a shingle stands as deep in the window as
    in the item. They miss texts that hold the item's parts in another order.
    In general, if a window's first shingle is not shared, the next window is at
    least as similar; if its last one is not, the window before is. So a best
    window starts at a shared shingle and either ends with one or has none just
    before it, or it is the last window of the text.
    """
    final = F.greatest(F.col("length") - F.col("size"), F.lit(0))
    last = lambda words: F.greatest(words - SHINGLE, F.lit(0))
    span = last(F.least("length", "size"))
    enough = F.ceil((span + last(F.col("size")) + 2) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6).cast("int")
    full = F.filter("at", lambda p, i: (p <= final) & (F.get("at", i + enough - 1) <= p + span))
    heads = F.filter("at", lambda p, i: F.coalesce(F.get("at", i - 1) < p - 1, F.lit(True)))
    ends = F.transform("at", lambda p: p - span)
    return F.when(F.size("at") >= enough, F.array_union(
        F.array_union("aligned", F.array(final)), F.array_intersect(full, F.array_union(heads, ends))))


def row_key(docs: DataFrame) -> Column:
    """Identifies a row by id and text, so that rows that repeat an id are judged by their own text."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, doc_id, item_id, start, words, similarity): the best window per document and item.

    Texts are compared in lower case, as weighted sets of five-word shingles;
    shingles count as often as they occur. ``start`` is the window's first word,
    from 0. A text of fewer than five words is one shingle, so it only matches
    an equally short text as a whole. Null and empty texts match nothing.
    Benchmark rows of equal text count once, under the smallest id; items
    without an id are known by a hash of their text. ``benchmark`` may have any
    size: it is broadcast only if it is small.
    """
    items = (benchmark.select("item_id", _words(F.col("text")).alias("w")).where("w[0] != ''")
             .groupBy("w").agg(F.min("item_id").alias("id"))
             .select(F.coalesce("id", F.xxhash64("w")).alias("item_id"), F.size("w").alias("size"), "w"))
    items = stored(_shingles(items, "item_id", "size"), "benchmark_shingles")
    counts = items.groupBy("item_id", "size", "h").agg(F.count("*").alias("n"))

    texts = docs.select(row_key(docs).alias("key"), "doc_id", "text")
    tokens = texts.select("key", _words(F.col("text")).alias("w")).withColumn("length", F.size("w"))
    start = F.greatest(F.least(F.col("pos") - F.col("depth"), F.col("length") - F.col("size")), F.lit(0))
    hits = _shingles(tokens, "key", "length").join(
        small(items.select("h", "item_id", "size", F.col("pos").alias("depth"))), "h")
    places = hits.groupBy("key", "item_id", "length", "size").agg(
        F.sort_array(F.collect_set("pos")).alias("at"), F.collect_set(start).alias("aligned"))
    windows = stored(places.select("key", "size", F.explode(_starts()).alias("start")).distinct(), "windows")

    cut = (texts.join(small(stored(windows.groupBy("key").agg(F.collect_list(F.struct("size", "start")).alias("cuts")), "cuts")), "key")
           .select("key", "doc_id", "cuts", _words(F.col("text")).alias("all")).select("*", F.explode("cuts").alias("c"))
           .select("key", "doc_id", "c.*", F.slice("all", F.col("c.start") + 1, F.col("c.size")).alias("w")))
    parts = stored(_shingles(cut, "key", "doc_id", "size", "start").distinct()
                   .groupBy("key", "doc_id", "size", "start", "h").agg(F.count("*").alias("n")), "window_shingles")

    window = ["key", "doc_id", "size", "start"]
    near = (_fingerprint(parts, *window).select("*", _blocks().alias("b")).select(*window, "fp", F.col("n").alias("total"), "b.*")
            .join(_fingerprint(counts, "item_id", "size").select("item_id", "size", F.col("fp").alias("item_fp"), F.col("n").alias("item_total"), _blocks().alias("b"))
                  .select("item_id", "size", "item_fp", "item_total", "b.*"), ["size", "block", "value"])
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
            .select(*window, "item_id", "total", "item_total").distinct())
    common = F.sum(F.least("n", "item_n"))
    checked = (near.join(parts, window).join(counts.select("item_id", "h", F.col("n").alias("item_n")), ["item_id", "h"])
               .groupBy(*window, "item_id").agg((common / (F.first("total") + F.first("item_total") - common)).alias("similarity"))
               .where(F.col("similarity") >= SIMILARITY))
    best = F.max_by(F.struct("start", F.col("size").alias("words"), "similarity"), F.struct("similarity", -F.col("start"), "size"))
    return checked.groupBy("key", "doc_id", "item_id").agg(best.alias("b")).select("key", "doc_id", "item_id", "b.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds an item of ``benchmark``; all columns stay."""
    found = stored(leaks(docs, benchmark).select("key").distinct(), "leaks")
    return docs.join(small(found), row_key(docs) == found["key"], "left_anti")
