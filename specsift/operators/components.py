"""Distributed connected components for graphs too large for one machine.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and the number of
iterations is logarithmic in a component's size, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from specsift.operators import skew
from specsift.sources.storage import ScratchTable


def connected_components(input_edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Edges are undirected. Roots, including isolated nodes, are omitted from the output. Each
    iteration writes one table and checks for convergence using metrics collected during the write.
    """
    edges = input_edges.select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    edges = edges.filter(col("node") != col("root")).distinct()
    current = ScratchTable(edges, edges=count("*"), moved=count("*"))
    while current.totals["moved"]:
        previous = current
        edges = current.rows.select("node", "root")
        hot_nodes = _find_hot_nodes(current)
        updated_edges = _large_star(_small_star(edges, hot_nodes), hot_nodes)
        current = ScratchTable(updated_edges, edges=count("*"), moved=count_if("moved"))
        previous.release()
    return current.rows.select("node", "root")


def _find_hot_nodes(edges: ScratchTable) -> DataFrame:
    """Find high-degree nodes. With too few edges for any to exist, the optimizer skips the count."""
    endpoints = edges.rows.select(explode(array("node", "root")).alias("end"))
    return skew.find_hot_keys(
        endpoints.filter(lit(edges.totals["edges"] > skew.SLICE_ROWS)), ["end"]
    )


def _small_star(edges: DataFrame, hot_nodes: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    moved = col("root") != col("lowest")
    joined = skew.skew_aware_lookup(
        edges, _get_min_neighbours(edges), ["node"], hot=hot_nodes
    )
    node = when(moved, col("root")).otherwise(col("node"))
    return _deduplicate_edges(joined.select(node, "lowest", moved))


def _large_star(edges: DataFrame, hot_nodes: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew.skew_aware_lookup(edges, min_neighbours, ["root"], "left", hot_nodes)
    moved = col("moved") | col("lowest").isNotNull()
    return _deduplicate_edges(joined.select("node", coalesce("lowest", "root"), moved))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    renamed = edges.toDF("node", "root", "moved")
    return renamed.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
