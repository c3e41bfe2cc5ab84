"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for nodes that have a link.

    ``links`` has columns a and b.  Returns node and component.  Each pass
    hangs the neighbours of every node on the smallest of them, first the
    larger neighbours and then the smaller ones, until nothing moves; the
    number of passes grows with the logarithm of a component's size.  Every
    pass is written out, so that a lost executor costs one pass.
    """
    edges = stored(_star(links.where("a <> b").select("a", "b"), larger=True), "components")
    while True:
        after = stored(_star(_star(edges, larger=False), larger=True), "components")
        if _signature(after) == _signature(edges):
            break
        edges = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only larger ones, or smaller ones and itself) to the smallest of them and it."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    roots = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = both.join(roots, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            roots.select("a", F.col("root").alias("b")))
    return hung.where("a <> b").distinct()
