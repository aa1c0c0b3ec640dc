"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import saved


def _linked_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node.

    With ``larger_only`` only the larger neighbours are moved (edges must list
    both directions); otherwise the smaller neighbours and the node itself.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")) \
        .select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    moved = edges.join(smallest, edges.a == smallest.node)
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(smallest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Rows (node, root) for every linked node, where root is the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter. Edges are moved to ever smaller neighbours until
    every component is a star, which takes a number of steps that grows with
    the logarithm of the graph. Each step is written to ``folder``. A node with
    very many neighbours is reduced by partial minima, and its join is split by
    adaptive execution. No links: no rows.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where("a <> b").distinct(), folder, "edges-0")
    before, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_smallest(both, larger_only=True)
        step += 1
        edges = saved(_linked_to_smallest(large, larger_only=False), folder, f"edges-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
