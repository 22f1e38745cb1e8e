"""Tests for tree operators against a naive traversal, and on chains too long to traverse naively."""

from random import Random

import pytest
from pyspark.sql.functions import col, when

from gleanery.operators import trees
from gleanery.session import stage
from tests.comparing import assert_rows_equal, normalized_rows


def generate_cyclic_parent_map(depth: int) -> dict[int, int | None]:
    """Build a parent map with a chain, two cycles and a separate root, plus random branches and one skewed parent."""
    rng = Random(depth)
    parents = {n: n - 1 for n in range(depth)} | {
        100 + n: 100 + (n + 1) % 5 for n in range(5)
    }
    parents |= {200: 102, 300: 300, 400: None}
    for node in rng.sample(range(-300, -1), 90):
        parents[node] = rng.choice([3, *rng.choices(list(parents), k=2)])
    return parents


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    """Return the node followed by its ancestors, stopping before any node repeats."""
    path = [node]
    while parents[path[-1]] in parents.keys() - path:
        path.append(parents[path[-1]])
    return path


def test_root_paths_follow_long_chains_and_detect_cycles(table):
    parents = generate_cyclic_parent_map(70)
    expected = []
    for node, parent in parents.items():
        ancestors = get_ancestor_path(parents, node)
        cycle = (
            ancestors[ancestors.index(parents[ancestors[-1]]) :]
            if parents[ancestors[-1]] in ancestors
            else []
        )
        known_parent = parent if parent in parents else None
        path = None if cycle else ancestors[::-1]
        expected.append(
            (node, known_parent, min(cycle, default=None), node in cycle, path)
        )
    forest = trees.build_forest(table(parents.items(), "node parent"))
    assert_rows_equal(normalized_rows(trees.root_paths(forest)), expected)


@pytest.mark.parametrize("shallow_jumps", [trees.SHALLOW_JUMPS, 0])
def test_subtree_totals_count_each_node_and_item_once(table, shallow_jumps):
    parents = generate_cyclic_parent_map(12)
    rng = Random(1)
    amounts = {node: rng.randrange(9) for node in [*rng.sample(list(parents), 60), 999]}
    node_items = {
        (rng.choice([*parents, 999]), rng.choice([0, n % 40])) for n in range(400)
    }
    expected = []
    for root in parents:
        subtree = {node for node in parents if root in get_ancestor_path(parents, node)}
        items = {item for node, item in node_items if node in subtree}
        expected.append(
            (
                root,
                len(subtree),
                sum(amounts.get(node, 0) for node in subtree),
                len(items),
            )
        )
    forest = trees.build_forest(table(parents.items(), "node parent"))
    input_dfs = table(amounts.items(), "node amount"), table(node_items, "node item")
    assert_rows_equal(
        normalized_rows(trees.subtree_totals(forest, *input_dfs, shallow_jumps)),
        expected,
    )


def test_large_chain_and_cycle_are_not_expanded_into_ancestor_pairs(spark):
    component_size, node = 30_000, col("node")
    nodes_df = spark.range(2 * component_size).toDF("node")
    parent = when(node == component_size, 2 * component_size - 1).otherwise(node - 1)
    forest = trees.build_forest(nodes_df.withColumn("parent", parent))
    totals_df = trees.subtree_totals(
        forest, nodes_df, stage(nodes_df.withColumn("item", node % 20_000))
    )
    subtree_sizes = [*range(component_size, 0, -1), *[component_size] * component_size]
    assert sorted(normalized_rows(totals_df)) == [
        (n, size, min(size, 20_000)) for n, size in enumerate(subtree_sizes)
    ]


def test_long_chain_paths_are_balanced_across_partitions(spark):
    edges_df = spark.range(4000, numPartitions=1).selectExpr(
        "id AS node", "id - 1 AS parent"
    )
    paths_df = trees.root_paths(trees.build_forest(edges_df))
    valid_lengths_df = paths_df.selectExpr(
        "spark_partition_id() AS task",
        "if(path = sequence(0L, node), node + 1, 0) AS steps",
    )
    partition_loads = [
        steps
        for _, steps in normalized_rows(valid_lengths_df.groupBy("task").sum("steps"))
    ]
    assert (
        sum(partition_loads) == 4000 * 4001 // 2
        and max(partition_loads)
        <= 2 * sum(partition_loads) / spark.sparkContext.defaultParallelism
    )
