"""Measure the overlap between document filters and what each filter ordering would remove.

The corpus is scanned once. Each document maps to one cell of a contingency tensor with one pass/fail
axis per filter. Every count for every ordering is a contraction of that tensor that selects pass, fail
or both along each axis, so auditing all orderings takes no more scans than auditing one.

Null text is treated as empty. Rows with a null `doc_id` are dropped, and duplicate ids keep the maximum
text. Other columns are ignored, texts are never truncated, and empty input produces no rows.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    col,
    count,
    count_if,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    unhex,
    when,
)

from gleanery.llm.corpus import deduplicate_by_key
from gleanery.session import repartition_if_small, stage

_PASS, _FAIL, _EITHER = np.array([[1, 0], [0, 1], [1, 1]])
# Eight filters already have 40,320 permutations.
_MAX_FILTERS = 8


def compute_text_metrics(docs: DataFrame, part: Column) -> DataFrame:
    """Return one narrow row per document with its `part` (empty if null) and the metrics used by filters.

    The metrics are `n_words` and `n_distinct` (case-sensitive, split on ASCII whitespace), `n_chars` (code
    points), `n_capitals` (A to Z), `has_symbol` (any of `#$%&*|`) and `is_copy` (a lower `doc_id` in
    any part has the same text). Texts are compared by SHA-256 digest to avoid shuffling them.
    """
    projected_df = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        part.cast("string").alias("part"),
    )
    text = col("text")
    words = array_remove(split("text", r"[\x20\x09-\x0D]"), "")
    metrics_df = stage(
        repartition_if_small(deduplicate_by_key(projected_df).fillna(""))
        .withColumn("words", words)
        .select(
            *("doc_id", "part"),
            size("words").cast("long").alias("n_words"),
            size(array_distinct("words")).cast("long").alias("n_distinct"),
            length(text).cast("long").alias("n_chars"),
            length(regexp_replace(text, "[^A-Z]+", ""))
            .cast("long")
            .alias("n_capitals"),
            text.rlike("[#$%&*|]").alias("has_symbol"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    # Duplicates are aggregated before the shuffle and joined back on doc_id, so no text becomes a hot key.
    originals_df = metrics_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(False).alias("is_copy")
    )
    flagged_df = metrics_df.drop("digest").join(
        originals_df.drop("digest").hint("merge"), "doc_id", "left"
    )
    return flagged_df.fillna({"is_copy": True})


def standard_filters() -> dict[str, Column]:
    """Return failure conditions for `compute_text_metrics` rows: short, repetitive, excess caps, markup, duplicate."""
    return {
        "A": col("n_words") < 200,
        "B": 100 * col("n_distinct") < 50 * col("n_words"),
        "C": 100 * col("n_capitals") > 3 * col("n_chars"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }


def with_labels(rows: DataFrame, labels: DataFrame, **flags: Column) -> DataFrame:
    """Add one column per flag: whether any of the document's `labels` satisfies it, or null if it has no labels."""
    grouped_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    flags_df = grouped_labels.agg(
        *(bool_or(flag).alias(name) for name, flag in flags.items())
    )
    return rows.join(flags_df.hint("merge"), "doc_id", "left")


def audit_filter_interactions(
    rows: DataFrame,
    filters: Mapping[str, Column],
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return counts per `part`, `filter_order` (names joined by `separator`) and 1-based `step`, including zeros.

    `filters` are failure conditions and `losses` select rows to count separately; both treat null as false.
    The counts are `kept` (remaining after the step), `removed` (dropped by it), `redundant` (fail its filter
    but were already dropped), `unique_fails` (fail only its filter), one per loss (dropped by the step), and
    `shapley` (the filter's removals summed over all orderings; divide by their number for its Shapley value).
    """
    if not 1 <= len(filters) <= _MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {_MAX_FILTERS} filters")
    losses = losses or {}
    failure_mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(reversed(filters.values()))
    )
    counts = array(count("*"), *map(count_if, losses.values()))
    cells_df = rows.groupBy("part", failure_mask.alias("cell")).agg(
        counts.alias("tallies")
    )
    filter_names = list(filters)
    loss_names = list(losses)

    def audit_part(part_cells: pa.Table) -> pa.Table:
        return _audit_filter_orders(part_cells, filter_names, loss_names, separator)

    count_columns = ("kept", "removed", "redundant", "unique_fails", *losses, "shapley")
    schema = "part string, filter_order string, step int" + "".join(
        f", `{name}` long" for name in count_columns
    )
    return cells_df.groupBy("part").applyInArrow(audit_part, schema)


def _audit_filter_orders(
    cells: pa.Table,
    filter_names: Sequence[str],
    loss_names: Sequence[str],
    separator: str,
) -> pa.Table:
    num_filters = len(filter_names)
    counts = np.zeros((2**num_filters, 1 + len(loss_names)), np.int64)
    counts[cells["cell"].to_numpy()] = cells["tallies"].to_pylist()
    contract = partial(_contract_tensor, counts.reshape(*[2] * num_filters, -1))

    orders = np.array(list(permutations(range(num_filters))))
    steps = np.tile(np.arange(num_filters), len(orders))
    # Position of each filter relative to each step: negative if already applied, 0 for the current filter.
    offsets = (np.repeat(orders.argsort(axis=1), num_filters, axis=0) - steps[:, None])[
        :, :, None
    ]
    removed, *loss_counts = contract(
        np.select([offsets < 0, offsets == 0], [_PASS, _FAIL], _EITHER)
    )
    failing = contract(np.where(offsets == 0, _FAIL, _EITHER))[0]
    shapley = np.zeros(num_filters, np.int64)
    np.add.at(shapley, orders.ravel(), removed)
    order_labels = [separator.join(filter_names[i] for i in order) for order in orders]
    return pa.table(
        {
            "part": pa.repeat(cells["part"][0], len(steps)),
            "filter_order": np.repeat(order_labels, num_filters),
            "step": (steps + 1).astype(np.int32),
            "kept": contract(np.where(offsets <= 0, _PASS, _EITHER))[0],
            "removed": removed,
            "redundant": failing - removed,
            "unique_fails": contract(np.where(offsets == 0, _FAIL, _PASS))[0],
            **dict(zip(loss_names, loss_counts)),
            "shapley": shapley[orders.ravel()],
        }
    )


def _contract_tensor(tensor: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Sum each count per step over the cells that match the step's selector on every axis."""
    num_filters = selectors.shape[1]
    count_axis = num_filters
    step_axis = num_filters + 1
    operands = [
        operand
        for axis in range(num_filters)
        for operand in (selectors[:, axis], [step_axis, axis])
    ]
    return np.einsum(
        tensor, [*range(num_filters), count_axis], *operands, [count_axis, step_axis]
    )
