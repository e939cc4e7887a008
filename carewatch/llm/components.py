"""Connected components of a graph by joins, for graphs of any size.

Each round lets every node point its neighbours to the smallest node it
knows (large and small stars in turn). Minima are combined before the
shuffle, so a node with very many links costs no single task its whole
neighbourhood. Each round is written to shared storage and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch import session


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link nodes to the smallest neighbour of the node between them.

    A large star (``both_ways``) moves a node's larger neighbours; a small star
    moves the smaller ones and the node itself. ``links`` run from ``node`` to a
    smaller ``near``.
    """
    if both_ways:
        around = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        moved = links.select(F.col("near").alias("middle"), F.col("node").alias("far")).join(
            least.withColumnRenamed("node", "middle"), "middle")
        return moved.select(F.col("far").alias("node"), F.col("least").alias("near")).distinct()
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    moved = links.join(least, "node").where(F.col("near") != F.col("least")).select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.unionByName(least.withColumnRenamed("least", "near")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has pairs ``a``, ``b`` of long ids, in any order and repeated or
    not. Links with a null end and links of a node to itself are ignored, and
    nodes without another link don't appear.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    links = session.materialize(links.where(F.col("node") != F.col("near")).distinct(), "links")
    before = None
    while True:
        links = session.materialize(_star(links, both_ways=True), "links")
        links = session.materialize(_star(links, both_ways=False), "links")
        # The links are stars once no round changes them: every node then has one link, to its smallest.
        state = links.agg(F.count("*").alias("links"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)")).alias("digest")).first()
        if state == before:
            break
        before = state
    ends = links.select("node", F.col("near").alias("component"))
    return ends.unionByName(links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
