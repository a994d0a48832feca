"""Connected components of an undirected graph held as an edge DataFrame.

Edges are rewritten until every node points straight at the smallest node of its
component. One pass first links each node's larger neighbours to the smallest
node it sees, then links its smaller neighbours to that node. The distance to the
smallest node shrinks by a constant factor each pass, so a chain of a thousand
nodes takes about ten passes. Every pass is a few joins and aggregations on
Spark; its edges are checkpointed to the shared folder, which keeps lineage short
and costs at most one pass when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for the cell part of a combined (rnc, cell) node id.
_CELL_BITS = 32


def node_id(rnc: str, cell: str) -> Column:
    """Combine (rnc, cell) into one long that orders by rnc, then cell."""
    return F.shiftleft(F.col(rnc).cast("long"), _CELL_BITS) + F.col(cell).cast("long")


def node_rnc(col: str) -> Column:
    return F.shiftright(F.col(col), _CELL_BITS).cast("int")


def node_cell(col: str) -> Column:
    return (F.col(col) - F.shiftleft(F.shiftright(F.col(col), _CELL_BITS), _CELL_BITS)).cast("int")


def _fingerprint(links: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.hash("low", "high"))).first()
    return tuple(row)


def _link_larger(links: DataFrame) -> DataFrame:
    """Give each node's larger neighbours an edge to the smallest node it sees."""
    smallest = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("root"))
    return links.join(smallest, "low", "left").select("high", F.coalesce("root", "low").alias("low"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Give each node and its smaller neighbours an edge to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "high").where(F.col("low") != F.col("root")).select(
        F.col("low").alias("high"), F.col("root").alias("low")
    )
    return moved.unionByName(smallest.select("high", F.col("root").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; component = smallest node id.

    Direction and repeated edges do not matter; a self-loop only adds its node.
    The passes go on until no edge changes, however long the longest chain is.
    """
    ends = edges.select("src", "dst").checkpoint(eager=True)
    links = (
        ends.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint(eager=True)
    )
    before, now = None, _fingerprint(links)
    while now != before:
        larger = _link_larger(links).distinct()
        links = _link_smaller(larger).distinct().checkpoint(eager=True)
        before, now = now, _fingerprint(links)
    nodes = ends.select(F.col("src").alias("node")).union(ends.select("dst")).distinct()
    return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )
