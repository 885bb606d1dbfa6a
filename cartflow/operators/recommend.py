"""Items to recommend to visitors, from mined rules or from what they looked at."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartflow.operators.mining import ASSOCIATION_RULES_SQL, BASKETS_SQL
from cartflow.schema import KNOWN_EVENTS

#: How much more an item counts once the visitor has viewed it or put it in the cart.
VIEWED, CARTED = 2.0, 16.0
#: Items that most visitors meet go to every task, this many at most, and are joined there.
COMMON = 10_000
#: Pairs of visitor and item for each task that compares them.
PAIRS_PER_TASK = 250_000


def from_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Per visitor, the items that buyers of the same things also buy.

    A rule applies when the basket holds its whole antecedent but not its
    consequent. Of several rules for one item the most confident counts.
    Visitors meet a rule through one item of its antecedent and the rest is
    checked in the row, so there is one join, however long the rules are.
    """
    rules = rules.select(F.col("antecedent")[0].alias("item"), "antecedent",
                         F.col("consequent")[0].alias("item_id"), "confidence", "lift")
    return (baskets.select("visitor_id", "items", F.explode("items").alias("item"))
            .join(rules, "item")
            .where((F.size(F.array_except("antecedent", "items")) == 0)
                   & ~F.array_contains("items", F.col("item_id")))
            .groupBy("visitor_id", "item_id")
            .agg(F.max(F.struct("confidence", "lift")).alias("best"))
            .select("visitor_id", "item_id", "best.*"))


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` in ``order``, from 1, without one task seeing them all.

    The rows are split by range and numbered inside each part; the checkpoint
    fixes the split, so that a lost executor can't change it.
    """
    parts = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (parts.withColumn("place", own).join(sizes.select("_part", before.alias("_before")), "_part")
            .withColumn("place", F.col("place") + F.col("_before")).drop("_part", "_before"))


def for_visitors(events: DataFrame, n: int = 10, viewed: float = VIEWED,
                 carted: float = CARTED, common: int = COMMON) -> DataFrame:
    """The ``n`` items that suit each visitor best and that it has not bought.

    An item's score is its number of buyers plus a half, times ``viewed`` or
    ``carted`` if the visitor viewed it or put it in the cart. Ties go to the
    smaller id. Visitors get fewer items only if they have bought the others.
    Rows without a visitor, an item or a known event type are ignored.

    Besides its own items, a visitor with ``b`` purchases needs only the
    ``n + b`` most bought ones, so the candidates grow with the events, not
    with visitors times items. Nearly all visitors share the first places and
    a few much seen items; these are joined without a shuffle, so that no task
    gets all visitors.
    """
    known = events.where(F.col("event").isin(*KNOWN_EVENTS) & F.col("visitor_id").isNotNull()
                         & F.col("item_id").isNotNull())
    weight = F.when(F.col("event") == "addtocart", carted).otherwise(viewed)
    pairs = known.groupBy("visitor_id", "item_id").agg(
        F.max(weight).alias("weight"), F.max(F.col("event") == "transaction").alias("bought"))
    items = _numbered(pairs.groupBy("item_id").agg(F.count_if("bought").alias("buyers"), F.count("*").alias("visitors")),
                      F.desc("buyers"), F.asc("item_id"))
    total = items.agg(F.sum("visitors")).first()[0] or 0

    needed = pairs.groupBy("visitor_id").agg((F.count_if("bought") + n).alias("needed"))

    def places(first: int, last: Column) -> DataFrame:
        return needed.where(last >= first).select("visitor_id", F.explode(F.sequence(F.lit(first).cast("long"), last)).alias("place"))

    top = F.col("place") <= common
    popular = (places(1, F.least("needed", F.lit(common))).join(F.broadcast(items.where(top)), "place")
               .unionByName(places(common + 1, F.col("needed")).join(items.where(~top), "place"))
               .select("visitor_id", "item_id", F.lit(1.0).alias("weight"), F.lit(False).alias("bought"), "buyers"))

    often = F.col("visitors") * common > total
    met = pairs.join(F.broadcast(items.where(often).select("item_id", "buyers")), "item_id", "left")
    own = (met.where("buyers is not null")
           .unionByName(met.where("buyers is null").drop("buyers").join(items.where(~often).select("item_id", "buyers"), "item_id"))
           .select(*popular.columns))
    scored = (own.unionByName(popular).repartition(total // PAIRS_PER_TASK + 1, "visitor_id", "item_id")
              .groupBy("visitor_id", "item_id")
              .agg(F.max("bought").alias("bought"), ((F.max("buyers") + 0.5) * F.max("weight")).alias("score"))
              .where(~F.col("bought")))
    rank = F.row_number().over(Window.partitionBy("visitor_id").orderBy(F.desc("score"), "item_id"))
    return (scored.withColumn("item_rank", rank).where(F.col("item_rank") <= n)
            .select("visitor_id", "item_rank", "item_id", "score"))


# Reference SQL (DuckDB, over the archive table ``shop_events``).
BASKET_RECOMMENDATIONS_SQL = """
SELECT b.visitor_id, r.consequent[1] AS item_id, max(r.confidence) AS confidence,
       arg_max(r.lift, r.confidence) AS lift
FROM (""" + BASKETS_SQL + """) AS b
JOIN (""" + ASSOCIATION_RULES_SQL + """) AS r
  ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent[1])
GROUP BY ALL
"""
