"""Compute connected components of any diameter in a logarithmic number of iterations.

Every iteration is staged, so losing an executor recomputes one iteration rather than the full lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gleanery.operators.joins import skew_aware_join
from gleanery.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the minimum node in its component (`least`).

    The minimum node of a component has no row of its own. This is the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
    the edge count never exceeds that of the input, and only each node's minimum neighbour is
    needed, never its full adjacency list.
    """
    edges = stage(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "least")


def _orient_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    oriented_df = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return oriented_df.where(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = skew_aware_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = skew_aware_join(edges, _min_neighbours(edges, "high"), "high")
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _orient_edges(joined_df.select(relinked_node.alias("moved"), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("down"), count("*").alias("edges")
    )
    return degrees_df.where((col("down") == 1) & (col("edges") > 1)).isEmpty()
