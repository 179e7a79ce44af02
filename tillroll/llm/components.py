"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources import checkpoint_root

EDGES_PER_TASK = 500_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node next to it."""
    both = edges.union(edges.select("b", "a"))
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return both.select("a", "b", least.alias("least")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them; edges lead downwards."""
    least = F.min("b").over(Window.partitionBy("a"))
    joined = edges.select("a", "b", least.alias("least"))
    moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(joined.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, as ``node, root``; the root is its smallest node.

    ``edges`` has two columns of numbers. Stars are drawn around smallest neighbours until each
    component is one star, which takes few rounds even for long chains. Every round is
    checkpointed, so a lost executor costs no more than that round.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    given = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    current, summary = given.where("a > b"), None
    while True:
        # Equal tables of distinct edges have equal counts and equal sums of hashes.
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == summary:
            break
        summary = found
        # As many tasks as the edges need: each round shuffles them several times.
        current = current.coalesce(1 + found[0] // EDGES_PER_TASK)
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
