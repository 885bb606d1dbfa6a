"""Market-basket mining: baskets, frequent itemsets and association rules.

A basket is the set of distinct items a visitor bought. Itemsets and rules
come from Spark MLlib's parallel FP-growth (Han, Pei and Yin, SIGMOD 2000;
Li et al., RecSys 2008), which runs on the executors.

Scale notes. Baskets are one row per visitor, built by one hash aggregate
whose ``collect_set`` de-duplicates inside each task before the shuffle.
FP-growth first counts single items and keeps the frequent ones on the
driver; there are at most ``sum(basket sizes) / min_count``, that is at most
``mean basket size / min_support`` of them, whatever the data volume. The
conditional trees are then built per item group on the executors.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType,
)

from cartflow.functions.columns import sorted_text

ITEMSET_SCHEMA = StructType([
    StructField("items", ArrayType(StringType())),
    StructField("freq", LongType()),
    StructField("support", DoubleType()),
])

RULE_SCHEMA = StructType([
    StructField("antecedent", ArrayType(StringType())),
    StructField("consequent", ArrayType(StringType())),
    StructField("confidence", DoubleType()),
    StructField("lift", DoubleType()),
    StructField("support", DoubleType()),
])


def baskets(events: DataFrame, types: tuple[str, ...] = ("transaction",)) -> DataFrame:
    """Per visitor, the distinct items of its events of ``types``, sorted.

    Rows without a visitor or item are ignored; ids compare exactly, so
    ``' 12'`` and ``'12'`` are different items.
    """
    return (events.where(F.col("event").isin(*types) & F.col("visitor_id").isNotNull()
                         & F.col("item_id").isNotNull())
            .groupBy("visitor_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def capped_baskets(events: DataFrame, max_events: int = 100,
                   types: tuple[str, ...] = ("transaction",)) -> DataFrame:
    """Baskets from only the first ``max_events`` purchase events.

    Events are ordered by time (nulls first), visitor, item and purchase id,
    so the sample is the same on every run. ``orderBy`` plus ``limit`` plans
    as a per-task top-n, so only ``max_events`` rows per task are shuffled.
    """
    first = (events.where(F.col("event").isin(*types) & F.col("visitor_id").isNotNull()
                          & F.col("item_id").isNotNull())
             .orderBy(F.asc_nulls_first("event_ts"), "visitor_id", "item_id",
                      F.asc_nulls_first("transaction_id"))
             .limit(max_events))
    return baskets(first, types)


def min_count(n_baskets: int, min_support: float) -> int:
    """Baskets an itemset must appear in: ``max(1, ceil(min_support * n))``, exactly."""
    need = (Decimal(str(min_support)) * n_baskets).to_integral_value(rounding=ROUND_CEILING)
    return max(1, int(need))


class BasketMiner:
    """Frequent itemsets and rules from one FP-growth fit over ``baskets``.

    ``baskets`` has ``visitor_id`` and ``items`` (distinct ids). The basket
    count fixes the exact minimum count, which is handed to MLlib as a support
    half a basket below it, so float error cannot move MLlib's ceiling.

    The itemsets are mined once and kept for the rules. Use the miner in a
    ``with`` block, which releases what it keeps.
    """

    def __init__(self, baskets_df: DataFrame, min_support: float = 0.005,
                 min_confidence: float = 0.2, num_partitions: int | None = None):
        self.spark = baskets_df.sparkSession
        self.baskets = baskets_df.select("items").persist()
        self.n_baskets = self.baskets.count()
        self.min_support = min_support
        self.min_confidence = min_confidence
        self.min_count = min_count(self.n_baskets, min_support)
        self._model = None
        if self.n_baskets >= self.min_count > 0 and self.n_baskets > 0:
            fp = FPGrowth(itemsCol="items",
                          minSupport=(self.min_count - 0.5) / self.n_baskets,
                          minConfidence=min_confidence)
            if num_partitions:
                fp = fp.setNumPartitions(num_partitions)
            self._model = fp.fit(self.baskets)
            self._mined = self._model.freqItemsets.persist()

    def itemsets(self) -> DataFrame:
        """Every frequent itemset (singletons included), sorted, with freq and support."""
        if self._model is None:
            return self.spark.createDataFrame([], ITEMSET_SCHEMA)
        return self._mined.select(
            F.array_sort("items").alias("items"),
            F.col("freq").cast("long").alias("freq"),
            (F.col("freq") / F.lit(float(self.n_baskets))).alias("support"))

    def rules(self) -> DataFrame:
        """Rules ``X -> y`` with confidence at least ``min_confidence``, and their lift."""
        if self._model is None:
            return self.spark.createDataFrame([], RULE_SCHEMA)
        return self._model.associationRules.select(
            F.array_sort("antecedent").alias("antecedent"),
            F.col("consequent"),
            F.col("confidence").cast("double"),
            F.col("lift").cast("double"),
            F.col("support").cast("double"))

    def __enter__(self) -> BasketMiner:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        self.baskets.unpersist()
        if self._model is not None:
            self._mined.unpersist()


def top_itemsets_text(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent itemsets as comma-joined text, ties by text."""
    return (itemsets.select(sorted_text("items").alias("items"), "freq")
            .orderBy(F.desc("freq"), F.asc("items"))
            .limit(n))


def top_rules_text(rules: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` strongest rules as text, numbered for display by ascending lift.

    Strength is confidence, then lift, both descending, then antecedent and
    consequent text. ``display_rank`` orders the kept rules by lift
    ascending, ties in strength order. The window runs over ``n`` rows only.
    """
    strongest = (rules.select(sorted_text("antecedent").alias("antecedent"),
                              sorted_text("consequent").alias("consequent"),
                              "confidence", "lift")
                 .orderBy(F.desc("confidence"), F.desc("lift"), "antecedent", "consequent")
                 .limit(n))
    display = Window.orderBy(F.asc("lift"), F.desc("confidence"), "antecedent", "consequent")
    return strongest.withColumn("display_rank", F.row_number().over(display).cast("int"))


# --- Reference SQL (DuckDB, over the archive table ``shop_events``) ---------

BASKETS_SQL = """
SELECT visitorid AS visitor_id, list_sort(list(DISTINCT itemid)) AS items
FROM shop_events
WHERE event = 'transaction' AND visitorid IS NOT NULL AND itemid IS NOT NULL
GROUP BY visitorid
"""

CAPPED_BASKETS_SQL = """
WITH first_rows AS (
  SELECT visitorid, itemid
  FROM shop_events
  WHERE event = 'transaction' AND visitorid IS NOT NULL AND itemid IS NOT NULL
  ORDER BY "timestamp" ASC NULLS FIRST, visitorid, itemid, transactionid ASC NULLS FIRST
  LIMIT 100)
SELECT visitorid AS visitor_id, list_sort(list(DISTINCT itemid)) AS items
FROM first_rows
GROUP BY visitorid
"""

# Every subset of every basket, grown one larger item at a time, then kept
# when enough baskets hold it. Baskets here are small, so listing subsets is
# a fair oracle.
FREQUENT_ITEMSETS_SQL = """
WITH RECURSIVE b AS (""" + BASKETS_SQL + """),
n AS (SELECT count(*) AS baskets FROM b),
s(visitor_id, items, last_item) AS (
  SELECT visitor_id, [item], item FROM b, unnest(b.items) AS t(item)
  UNION ALL
  SELECT s.visitor_id, list_append(s.items, t.item), t.item
  FROM s JOIN b USING (visitor_id), unnest(b.items) AS t(item)
  WHERE t.item > s.last_item)
SELECT items, count(*) AS freq, count(*) / any_value(n.baskets) AS support
FROM s, n
GROUP BY items
HAVING count(*) >= greatest(1, ceil(0.005 * any_value(n.baskets)))
"""

ASSOCIATION_RULES_SQL = """
WITH f AS (""" + FREQUENT_ITEMSETS_SQL + """),
n AS (SELECT count(*) AS baskets FROM (""" + BASKETS_SQL + """) AS b2),
r AS (
  SELECT f.items, f.freq, y.item AS consequent_item,
         list_filter(f.items, lambda x: x <> y.item) AS antecedent
  FROM f, unnest(f.items) AS y(item)
  WHERE len(f.items) >= 2)
SELECT r.antecedent, [r.consequent_item] AS consequent,
       CAST(r.freq AS DOUBLE) / fx.freq AS confidence,
       (CAST(r.freq AS DOUBLE) / fx.freq) / (CAST(fy.freq AS DOUBLE) / n.baskets) AS lift,
       CAST(r.freq AS DOUBLE) / n.baskets AS support
FROM r
JOIN f AS fx ON fx.items = r.antecedent
JOIN f AS fy ON fy.items = [r.consequent_item]
CROSS JOIN n
WHERE CAST(r.freq AS DOUBLE) / fx.freq >= 0.2
"""

TOP_ITEMSETS_SQL = """
SELECT array_to_string(items, ',') AS items, freq
FROM (""" + FREQUENT_ITEMSETS_SQL + """) AS f
ORDER BY freq DESC, array_to_string(items, ',') ASC
LIMIT 10
"""

TOP_RULES_SQL = """
WITH t AS (
  SELECT array_to_string(antecedent, ',') AS antecedent,
         array_to_string(consequent, ',') AS consequent, confidence, lift
  FROM (""" + ASSOCIATION_RULES_SQL + """) AS r
  ORDER BY confidence DESC, lift DESC, antecedent ASC, consequent ASC
  LIMIT 10)
SELECT *, CAST(row_number() OVER (ORDER BY lift ASC, confidence DESC, antecedent ASC, consequent ASC)
               AS INTEGER) AS display_rank
FROM t
"""
