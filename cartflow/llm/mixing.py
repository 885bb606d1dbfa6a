"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.common import WORD, document_key, packed, small, stored, unpacked

#: Draws compared per source; the one that comes closest to the target is used.
DRAWS = 16


def cycled(*weights: float) -> Callable[[DataFrame], Column]:
    """Weights dealt in turn to the sources in code-point order, null last."""
    def weigh(_: DataFrame) -> Column:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        return F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1).cast("double")
    return weigh


def _drawn(key: Column, draw: Column, part: Column) -> Column:
    """1 with probability ``part``, decided by a hash of the key and the draw's number."""
    return (F.shiftrightunsigned(F.xxhash64(key, draw), 11) / float(1 << 53) < part).cast("int")


def sizes(docs: DataFrame) -> DataFrame:
    """(key, source, size): the words in each whole text; null and empty texts have 0."""
    return docs.select(document_key(docs).alias("key"), "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def rates(sized: DataFrame, weigh: Callable[[DataFrame], Column], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: its size, target, and how often its documents are to be repeated.

    The sources share ``share`` times all words by weight. No target exceeds
    ``most`` times its source's size; what is left over goes to the others, by
    weight again, until none is above. Each document is repeated
    ``whole`` times plus once more with probability ``part``. ``draw`` is the
    hash seed, of ``DRAWS``, under which the source's words come closest to the
    target. Sources without words get the target 0.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(sources.withColumn("weight", weigh(sources)), "sources")
    cap, at_cap = F.col("source_size") * most, None
    total = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    left, weight = share * (total[0] or 0), total[1] or 0.0
    while True:
        level = left / weight if weight else float("inf")
        full = cap <= F.col("weight") * level
        now = sources.agg(F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.sum(F.when(~full, F.col("weight"))),
                          F.count(F.when(full, 1))).first()
        if now[2] == at_cap or not now[1]:
            break
        at_cap, left, weight = now[2], share * total[0] - now[0], now[1]
    target = F.least(cap, F.col("weight") * level)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    aims = sources.select("source", "source_size", target.alias("target"), F.floor(rate).cast("int").alias("whole"),
                          (rate - F.floor(rate)).alias("part"))
    taken = [F.sum(F.col("size") * _drawn(F.col("key"), F.lit(i), F.col("part"))) for i in range(DRAWS)]
    trial = with_rates(sized, stored(aims, "aims")).groupBy("source").agg(
        F.first("part").alias("part"), F.first("source_size").alias("all"), F.array(*taken).alias("taken"))
    miss = F.transform("taken", lambda t, i: F.struct(F.abs(t - F.col("part") * F.col("all")).alias("by"), i.alias("draw")))
    best = trial.select(F.col("source").alias("_source"), F.array_min(miss)["draw"].alias("draw"))
    return stored(aims.join(best, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "rates")


def with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with the other columns of their source's row in ``rates``."""
    rates = small(rates.withColumnRenamed("source", "_source"))
    return rows.join(rates, rows["source"].eqNullSafe(rates["_source"])).drop("_source")


def copies(key: Column) -> Column:
    """How often a document is emitted, given its source's rates in the same row."""
    return F.col("whole") + _drawn(key, F.col("draw"), F.col("part"))


def mix(docs: DataFrame, weigh: Callable[[DataFrame], Column], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with each row repeated or left out so that sources reach their targets.

    Reruns give the same rows. Documents without an id are known by their text;
    repeated rows share one decision. All columns stay, whatever their names.
    """
    found = rates(stored(sizes(docs), "sizes"), weigh, share, most).select("source", F.struct("whole", "part", "draw").alias("_rate"))
    rate = F.col("_rate")
    rows = with_rates(packed(docs), found)
    times = rate["whole"] + _drawn(document_key(rows), rate["draw"], rate["part"])
    return unpacked(rows.select("*", F.explode(F.array_repeat(F.lit(1), times)).alias("_copy")), docs)
