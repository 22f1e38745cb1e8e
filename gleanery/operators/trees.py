"""Cycle detection, root paths and subtree aggregates for hierarchies stored as parent links.

Traversal uses pointer doubling, so the number of joins is logarithmic in the depth, and each join
has at most one row per node. Every iteration is staged, so losing an executor recomputes only one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    least,
    lit,
    when,
)

from gleanery.operators.joins import skew_aware_join, fits_broadcast, lookup, measure
from gleanery.operators.ordered import with_previous, with_preceding_sum
from gleanery.session import run_concurrently, stage

# Trees with at most this many jump tables are under 64 levels deep, where exploding ancestors is cheapest.
SHALLOW_JUMPS = 6
# Iterations that need no shuffle are cheap, so several run concurrently.
_SMALL_PASSES_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class Forest:
    """A resolved hierarchy with cycle information and ancestor jump tables.

    `nodes` holds each `node`, its `parent`, the `loop` (cycle) its ancestors lead into, identified by
    the cycle's smallest node, and an `in_loop` flag for cycle members. `jumps[k]` maps each `node` to
    its ancestor `top`, `2 ** k` levels up, if any. `size` is an upper bound in bytes for each jump table.
    """

    nodes: DataFrame
    jumps: list[DataFrame]
    size: int


def build_forest(edges: DataFrame) -> Forest:
    """Build a forest from unique `node`s and their `parent`. Dangling parent references become null."""
    edges = stage(edges.select("node", "parent", "parent").toDF("node", "top", "least"))
    size_bytes = measure(edges)
    valid_edges = skew_aware_join(
        edges, edges.select("node").toDF("top"), "top", size=size_bytes
    )
    walks, previous_stats = [], None
    for walk, stats in _iter_doubled_walks(valid_edges, size_bytes):
        walks.append(walk)
        if stats == previous_stats:
            break
        previous_stats = stats
    # Only walks that enter a cycle remain, and their endpoints cover every node of every cycle.
    cyclic_walks = walks[-1]
    node_attributes = (
        edges.select("node")
        .unionByName(
            walks[0].select("node", col("top").alias("parent")),
            allowMissingColumns=True,
        )
        .unionByName(cyclic_walks.select("node", "loop"), allowMissingColumns=True)
        .unionByName(
            cyclic_walks.select(col("top").alias("node"), "top"),
            allowMissingColumns=True,
        )
    )
    nodes = node_attributes.groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.max("loop").alias("loop"),
        (count("top") > 0).alias("in_loop"),
    )
    return Forest(
        stage(nodes), [walk.select("node", "top") for walk in walks[:-2]], size_bytes
    )


def _iter_doubled_walks(
    walks: DataFrame, size_bytes: int
) -> Iterator[tuple[DataFrame, Row]]:
    """Yield staged upward walks of length 1, 2, 4, ... with their convergence statistics."""
    batch_size = (
        _SMALL_PASSES_PER_CHECKPOINT if fits_broadcast(walks, size_bytes) else 1
    )
    while True:
        batch = [walks]
        while len(batch) < batch_size:
            batch.append(_double_walks(batch[-1], size_bytes))
        results = run_concurrently(
            walks.sparkSession,
            *(partial(_stage_with_convergence_stats, df) for df in batch)
        )
        yield from results
        walks = _double_walks(results[-1][0], size_bytes)


def _double_walks(walks: DataFrame, size_bytes: int) -> DataFrame:
    """Extend each walk with the walk starting at its `top`. `least` tracks the smallest node visited."""
    next_walks = walks.select("node", "top", "least").toDF("top", "further", "loop")
    return skew_aware_join(
        walks.drop("loop"), next_walks, "top", size=size_bytes
    ).select(
        "node",
        col("further").alias("top"),
        least("least", "loop").alias("least"),
        "loop",
    )


def _stage_with_convergence_stats(walks: DataFrame) -> tuple[DataFrame, Row]:
    """Stage `walks` and compute three statistics that decrease until every walk ends or completes its cycle."""
    walks = stage(walks)
    min_node = col("least").cast("decimal(28,0)")
    return (
        walks,
        walks.agg(count("*"), count_distinct("top"), F.sum(min_node)).collect()[0],
    )


def root_paths(forest: Forest) -> DataFrame:
    """Return the nodes with their root-to-node `path`, which is null for nodes in or below a cycle.

    Each node keeps one row, and each iteration doubles its path by prepending that of `top`, the next
    ancestor. Paths can be far larger than the edges, so rows are first repartitioned across all cores.
    """
    node_columns = forest.nodes.columns
    top = col("top")
    rooted_nodes = forest.nodes.where(col("loop").isNull())
    paths = rooted_nodes.repartition(
        rooted_nodes.sparkSession.sparkContext.defaultParallelism
    )
    paths = paths.withColumns({"top": col("parent"), "path": array("node")})
    for level in range(len(forest.jumps)):
        size_bytes = forest.size * 2 ** max(level - 1, 0)
        if level % _SMALL_PASSES_PER_CHECKPOINT == 0 or not fits_broadcast(
            paths, size_bytes
        ):
            paths = stage(paths)
        ancestor_paths = paths.select("node", "top", "path").toDF(
            "top", "further", "upper"
        )
        path = when(top.isNull(), col("path")).otherwise(concat("upper", "path"))
        joined = skew_aware_join(paths, ancestor_paths, "top", "left", size_bytes)
        paths = joined.select(
            *node_columns, col("further").alias("top"), path.alias("path")
        )
    unrooted_nodes = forest.nodes.where(col("loop").isNotNull())
    return paths.drop("top").unionByName(unrooted_nodes, allowMissingColumns=True)


def _with_ancestors(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per `node` and `ancestor` of a shallow forest, counting each node as its own ancestor."""
    closure = nodes.select("node", col("node").alias("ancestor"))
    for jump in forest.jumps:
        closure = lookup(
            closure, jump.toDF("ancestor", "top"), "ancestor", size=forest.size
        )
        closure = closure.select(
            "node", explode(array("ancestor", "top")).alias("ancestor")
        ).dropna()
    return closure


def subtree_totals(
    forest: Forest,
    amounts: DataFrame,
    node_items: DataFrame,
    max_shallow_jumps: int = SHALLOW_JUMPS,
) -> DataFrame:
    """Aggregate over each `node` and all its descendants. Members of a cycle share the same totals.

    Returns the count of `nodes`, the sum of each integer column of `amounts`, and the count of distinct
    `items` in `node_items`. `amounts` must have one row per `node`, and `node_items` must have distinct
    (`node`, `item`) pairs. Both inputs should be staged.
    """
    in_cycle = col("in_loop")
    cycle_id = col("loop")
    metrics = forest.nodes.select("node", lit(1).alias("nodes")).join(
        amounts, "node", "left"
    )
    cycle_nodes = forest.nodes.where(in_cycle).select(col("node").alias("top"))
    jumps = (
        skew_aware_join(jump, cycle_nodes, "top", "left_anti", forest.size)
        for jump in forest.jumps
    )
    trees = Forest(
        forest.nodes.where(~in_cycle),
        [jump.select("node", "top") for jump in jumps],
        forest.size,
    )
    cycles = forest.nodes.where(cycle_id.isNotNull()).select(
        "node", cycle_id.alias("ancestor")
    )
    if len(trees.jumps) <= max_shallow_jumps:
        ancestors = _with_ancestors(trees.nodes, trees)
        totals = _totals_by_ancestor(
            stage(ancestors.union(cycles)), metrics, node_items
        )
    else:
        totals = _deep_subtree_totals(trees, metrics, node_items).unionByName(
            _totals_by_ancestor(cycles, metrics, node_items)
        )
    lookup_keys = forest.nodes.select(
        "node", when(in_cycle, cycle_id).otherwise(col("node")).alias("owner")
    )
    return (
        lookup(lookup_keys, totals.withColumnRenamed("node", "owner"), "owner")
        .drop("owner")
        .fillna(0)
    )


def _totals_by_ancestor(
    ancestors: DataFrame, metrics: DataFrame, node_items: DataFrame
) -> DataFrame:
    sums = _sums(
        ancestors.join(metrics, "node")
        .drop("node")
        .withColumnRenamed("ancestor", "node")
    )
    grouped_items = skew_aware_join(node_items, ancestors, "node").groupBy(
        col("ancestor").alias("node")
    )
    return sums.join(
        grouped_items.agg(count_distinct("item").alias("items")), "node", "left"
    )


def _deep_subtree_totals(
    trees: Forest, metrics: DataFrame, node_items: DataFrame
) -> DataFrame:
    """Compute subtree totals for an acyclic forest, at a cost driven by its size rather than its depth.

    The distinct item count is rewritten as a sum: add 1 at each node that has the item, and subtract 1
    at the lowest common ancestor (LCA) of each consecutive pair of those nodes in preorder.
    """
    positions = _preorder_positions(trees)
    occurrences = with_previous(
        skew_aware_join(node_items, positions, "node"), "item", ["place"], ["place"]
    )
    item_counts = stage(
        occurrences.groupBy("node", "previous.place").agg(count("*").alias("items"))
    )
    frontier = item_counts.dropna(subset="place")
    for jump in reversed(trees.jumps):
        ancestors = skew_aware_join(
            jump, positions.toDF("top", "top_place"), "top", size=trees.size
        )
        next_node = when(col("top_place") > col("place"), col("top")).otherwise(
            col("node")
        )
        frontier = lookup(frontier, ancestors, "node").select(
            next_node.alias("node"), "place", "items"
        )
    lca_counts = lookup(frontier, trees.jumps[0], "node", "inner", trees.size)
    item_deltas = item_counts.select("node", "items").union(
        lca_counts.select("top", -col("items"))
    )
    values = metrics.unionByName(item_deltas, allowMissingColumns=True)
    return _propagate_values(values, trees, "node", "top").join(
        trees.nodes, "node", "left_semi"
    )


def _preorder_positions(trees: Forest) -> DataFrame:
    """Compute each `node`'s preorder index `place`: its parent's index + 1 + earlier siblings' subtree sizes."""
    subtree_sizes = _propagate_values(
        trees.nodes.select("node", lit(1).alias("nodes")), trees, "node", "top"
    )
    siblings = with_preceding_sum(
        subtree_sizes.join(trees.jumps[0], "node", "left"), "top", ["node"], "nodes"
    )
    return _propagate_values(
        siblings.select("node", (col("total_before") + 1).alias("place")),
        trees,
        "top",
        "node",
    )


def _propagate_values(
    values: DataFrame, trees: Forest, source: str, target: str
) -> DataFrame:
    """Add each node's values to all its ancestors, or to its descendants if `source` and `target` are swapped."""
    values = stage(_sums(values))
    for jump in trees.jumps:
        propagated = skew_aware_join(
            values,
            jump.select(source, target).toDF("node", "to"),
            "node",
            size=trees.size,
        )
        values = stage(
            _sums(
                values.unionByName(
                    propagated.drop("node").withColumnRenamed("to", "node")
                )
            )
        )
    return values


def _sums(values: DataFrame) -> DataFrame:
    return values.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in values.columns if name != "node")
    )
