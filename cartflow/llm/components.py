"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a`` and ``b``, long).

    Nodes share a root exactly if a path joins them. Each round ranks the nodes,
    first by value and then by new random draws. Every node points to the
    lowest-ranked node of its own neighbourhood, moves three pointers ahead, and
    the edges are merged accordingly. At least a fixed share of the nodes is
    expected to disappear per random round, so the number of rounds grows with
    the logarithm of the largest component, for chains as for stars. A node with
    very many edges is reduced to one row per task before any shuffle. No edges:
    no rows.
    """
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"),
                                                F.greatest("a", "b").alias("b")).distinct(), "edges")
    roots = None
    turn = 0
    while not edges.isEmpty():
        draw = F.xxhash64("near", F.lit(turn)) if turn else F.col("near")
        rank = F.struct(draw.alias("rank"), "near")
        pointers = stored(
            edges.select(F.explode(F.expr(
                "array(struct(a as node, b as near), struct(b as node, a as near),"
                " struct(a as node, a as near), struct(b as node, b as near))")).alias("e"))
            .select("e.*").groupBy("node").agg(F.min(rank)["near"].alias("to")), "pointers")
        ahead = [pointers.select(F.col("node").alias(at), F.col("to").alias(to)) for at, to in (("to", "second"), ("second", "third"))]
        moved = stored(pointers.join(ahead[0], "to").join(ahead[1], "second").select("node", F.col("third").alias("to")), "moved")
        if roots is None:
            roots = moved.select("node", F.col("to").alias("root"))
        else:
            now = moved.select(F.col("node").alias("root"), "to")
            roots = stored(roots.join(now, "root", "left")
                           .select("node", F.coalesce("to", "root").alias("root")), "roots")
        edges = stored(
            edges.join(moved.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(), "edges")
        turn += 1
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
