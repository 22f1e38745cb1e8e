"""Measure term distribution divergence between the sources of a language and find overrepresented terms.

A *group* is the documents of one `lang` and `source`. It assigns every term in the language's vocabulary a
*cost*, its smoothed relative frequency scaled to an integer. Divergence is the L1 distance between cost vectors.

A group uses few of the terms, so it is stored as a sparse vector of sorted term ids and counts. Each unordered
pair of groups is merged once, using galloping search in the longer vector to find the shared terms. All other
terms have the zero-count cost on one or both sides, and are summed without being visited individually.

No task holds a whole group or language. The vocabulary is partitioned into *blocks* and the sources into *tiles*,
and each task merges the pairs from two tiles within one block.

Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A null text, lang or
source is treated as empty, rows with a null `doc_id` are dropped, and duplicate ids keep the greatest text.
Other columns are ignored, texts are never truncated, and empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from gleanery.llm import batches as flat
from gleanery.llm.corpus import prepare_for_python_tasks, deduplicate_by_key
from gleanery.operators.joins import skew_aware_join
from gleanery.session import stage, stage_result

_GROUP_COLUMNS = ("lang", "source")
_COUNT_BATCH_BYTES = 4 << 20
# Number of consecutive needles handled by each lane of the vectorised galloping search.
_LANE_SIZE = 16


@dataclass(frozen=True)
class TermCostModel:
    """A term that occurs `count` times in a group costs `1 + floor(scale * (count + prior) / mass)`.

    The group's `mass` is the sum of `count + prior` over the vocabulary: the terms with a document frequency of
    at least `least_documents` in the language. Both implementations are exact, however large the counts.
    """

    least_documents: int = 30
    prior: int = 5
    scale: int = 1_000_000_000

    def of_column(self, count_col: str, mass_col: str) -> Column:
        return expr(
            f"1 + (CAST({count_col} AS DECIMAL(19)) + {self.prior}) * {self.scale} DIV NULLIF({mass_col}, 0)"
        )

    def of_array(self, counts: np.ndarray, mass: int) -> np.ndarray:
        unique_counts, inverse = np.unique(counts, return_inverse=True)
        return (
            1 + (unique_counts.astype(object) + self.prior) * self.scale // max(mass, 1)
        ).astype(np.int64)[inverse]


def audit_sources(
    docs: DataFrame,
    cost_model: TermCostModel = TermCostModel(),
    top_terms: int = 50,
    block_terms: int = 1 << 15,
    tile_sources: int = 32,
) -> DataFrame:
    """Report each group's divergence from the other sources of its language, and its overrepresented terms.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (from 1 per group and part, by descending
    value and then by item). In part 'pair' the item is another source and the value is their divergence,
    which is 0 if the vocabulary is empty. Part 'term' has the `top_terms` in the group whose cost most
    exceeds the language-wide cost. A task holds at most about `2 * tile_sources * block_terms` counts;
    neither parameter affects the result.
    """
    projected_df = docs.select(
        col("doc_id").cast("long"),
        *(col(name).cast("string") for name in ("text", *_GROUP_COLUMNS)),
    )
    deduped_df = deduplicate_by_key(projected_df).fillna("").drop("doc_id")
    counts = stage_result(
        docs.sparkSession,
        lambda: _vocabulary_counts(deduped_df, cost_model.least_documents),
    )
    groups = stage(
        _build_group_stats(deduped_df, counts, cost_model, block_terms, tile_sources)
    )
    term_stats = skew_aware_join(
        counts.withColumn("group", struct(*_GROUP_COLUMNS)), groups, "group"
    )

    excess = cost_model.of_column("count", "mass") - cost_model.of_column(
        "lang_count", "lang_mass"
    )
    overrepresented_df = term_stats.select(
        *_GROUP_COLUMNS, col("term").alias("item"), excess.alias("value")
    ).where("value > 0")
    divergences = _compute_divergences(
        _build_sparse_vectors(term_stats, groups), cost_model
    )
    return _rank_items(divergences, "pair").union(
        _rank_items(overrepresented_df, "term").where(col("rank") <= top_terms)
    )


def galloping_search(haystack: np.ndarray, needles: np.ndarray) -> np.ndarray:
    """Return the left insertion index of each needle in the sorted `haystack`. Needles come in ascending runs.

    Each search starts where the previous one ended, doubles its stride until it passes the needle and
    then bisects, so it takes O(log distance) time. The search is vectorised across lanes of needles.
    """
    padded = np.append(haystack, np.iinfo(np.int64).max)
    positions = np.zeros(len(needles), np.int64)
    for lane_offset in range(_LANE_SIZE):
        targets = needles[lane_offset::_LANE_SIZE]
        low = np.zeros(len(targets), np.int64)
        if lane_offset:
            previous = slice(lane_offset - 1, len(needles) - 1, _LANE_SIZE)
            low = np.where(needles[previous] <= targets, positions[previous], 0)
        high, stride = low.copy(), 1
        to_expand = np.flatnonzero(padded[high] < targets)
        while len(to_expand):
            low[to_expand] = high[to_expand] + 1
            high[to_expand] = np.minimum(high[to_expand] + stride, len(haystack))
            to_expand = to_expand[padded[high[to_expand]] < targets[to_expand]]
            stride = 2 * stride
        to_bisect = np.flatnonzero(low < high)
        while len(to_bisect):
            middle = (low[to_bisect] + high[to_bisect]) >> 1
            is_below = padded[middle] < targets[to_bisect]
            low[to_bisect[is_below]], high[to_bisect[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            to_bisect = to_bisect[low[to_bisect] < high[to_bisect]]
        positions[lane_offset::_LANE_SIZE] = low
    return positions


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each group's term frequencies (`count`) and document frequencies (`documents`), a few MB at a time."""
    for batch in flat.split_batches(batches, _COUNT_BATCH_BYTES):
        words = flat.TokenizedTexts(batch["text"], flat.SPLIT_ON_NON_LETTERS)
        terms = words.array().dictionary_encode()
        lang, source = (
            batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_COLUMNS
        )
        _, first_rows, group_ids = np.unique(
            lang << 32 | source, return_index=True, return_inverse=True
        )
        doc_term_keys, counts = np.unique(
            words.owners() << 32 | terms.indices.to_numpy(), return_counts=True
        )
        keys = group_ids[doc_term_keys >> 32] << 32 | doc_term_keys & 0xFFFFFFFF
        order = np.argsort(keys)
        run_starts = np.flatnonzero(flat.run_start_mask(keys[order]))
        keys = keys[order[run_starts]]
        term_strings = pc.binary_slice(terms.dictionary, 0, -1).view(pa.string())
        yield pa.record_batch(
            {name: batch[name].take(first_rows[keys >> 32]) for name in _GROUP_COLUMNS}
            | {
                "term": term_strings.take(keys & 0xFFFFFFFF),
                "count": np.add.reduceat(counts[order], run_starts),
                "documents": np.diff(run_starts, append=len(order)),
            }
        )


def _vocabulary_counts(docs: DataFrame, min_doc_freq: int) -> DataFrame:
    """Return each group's `count` of the vocabulary terms it uses, with their `term_id` and `lang_count`.

    Exactly one row per term has `is_first` set. A term has at most one row per source, all in the same task,
    so a retried task can safely assign different term ids.
    """
    schema = "lang string, source string, term string, count long, documents long"
    totals = (F.sum(name).alias(name) for name in ("count", "documents"))
    term_window = Window.partitionBy("lang", "term")
    indexed_df = (
        prepare_for_python_tasks(docs)
        .mapInArrow(_count_terms, schema)
        .groupBy(*_GROUP_COLUMNS, "term")
        .agg(*totals)
        .select(
            "*",
            F.sum("count").over(term_window).alias("lang_count"),
            F.sum("documents").over(term_window).alias("spread"),
        )
        .where(col("spread") >= min_doc_freq)
        .withColumn("row", monotonically_increasing_id())
        .withColumn("term_id", F.min("row").over(term_window))
    )
    is_first = col("row") == col("term_id")
    return indexed_df.select(
        *_GROUP_COLUMNS,
        "term",
        "term_id",
        "count",
        "lang_count",
        is_first.alias("is_first"),
    )


def _build_group_stats(
    docs: DataFrame,
    counts: DataFrame,
    cost_model: TermCostModel,
    block_terms: int,
    tile_sources: int,
) -> DataFrame:
    """Return the smoothed total counts and tile assignment of every `group`, including groups with no terms."""
    placeholder_df = docs.select(
        *_GROUP_COLUMNS, lit(0).alias("count"), lit(False).alias("is_first")
    )
    lang_window = Window.partitionBy("lang")
    totals = (
        counts.select(*placeholder_df.columns)
        .union(placeholder_df)
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("count").alias("count"), count_if("is_first").alias("firsts"))
        .withColumn("vocabulary", F.sum("firsts").over(lang_window))
        .withColumn("tiles", ceil(count("*").over(lang_window) / tile_sources))
    )
    smoothing = cost_model.prior * col("vocabulary")
    return totals.select(
        struct(*_GROUP_COLUMNS).alias("group"),
        *("vocabulary", "tiles"),
        (col("count") + smoothing).alias("mass"),
        (F.sum("count").over(lang_window) + smoothing).alias("lang_mass"),
        greatest(ceil(col("vocabulary") / block_terms), lit(1)).alias("blocks"),
        (row_number().over(lang_window.orderBy("source")) % col("tiles")).alias("tile"),
    )


def _build_sparse_vectors(term_stats: DataFrame, groups: DataFrame) -> DataFrame:
    """Collect sorted `terms` (`term_id`, `count`) per group and block, empty if the group has none in that block."""
    term_entries = term_stats.select(
        *groups.columns, pmod(F.hash("term_id"), "blocks"), struct("term_id", "count")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    entries = term_entries.toDF(*groups.columns, "block", "term").union(
        groups.select("*", block_ids, lit(None))
    )
    return stage(
        entries.groupBy(*groups.columns, "block").agg(
            sort_array(collect_list("term")).alias("terms")
        )
    )


def _compute_divergences(vectors: DataFrame, cost_model: TermCostModel) -> DataFrame:
    """Return each group's divergence (`value`) from every other source (`item`), computed once per unordered pair."""

    def compare_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
        return _compute_tile_divergences(left, right, cost_model)

    def group_by_tile_pair(low: Column, high: Column):
        keyed_df = vectors.select(
            "group.*",
            "block",
            "vocabulary",
            "mass",
            "terms",
            low.alias("low"),
            high.alias("high"),
        )
        return keyed_df.groupBy("lang", "block", "low", "high")

    tile = col("tile")
    tiles = sequence(lit(0), col("tiles") - 1)
    left_grouped = group_by_tile_pair(
        tile, explode(F.filter(tiles, lambda other: other >= tile))
    )
    right_grouped = group_by_tile_pair(
        explode(F.filter(tiles, lambda other: other < tile)), tile
    )
    partials = left_grouped.cogroup(right_grouped).applyInArrow(
        compare_tiles, "lang string, one string, other string, value long"
    )
    directions = (
        struct(col(a).alias("source"), col(b).alias("item"))
        for a, b in (("one", "other"), ("other", "one"))
    )
    symmetric_df = partials.select("lang", inline(array(*directions)), "value")
    return symmetric_df.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


class _TermProfile:
    """One group's sorted term `ids` in a block, their costs (`prices`), and the zero-count cost (`absent`)."""

    def __init__(
        self,
        source: str,
        ids: np.ndarray,
        counts: np.ndarray,
        mass: int,
        cost_model: TermCostModel,
    ):
        costs = cost_model.of_array(np.append(counts, 0), mass)
        self.source = source
        self.ids = ids
        self.prices = costs[:-1]
        self.absent = costs[-1]

    def beyond_absence(self, other_absent_costs: np.ndarray) -> np.ndarray:
        """Return the divergence these terms add against groups that lack them all, relative to being absent in both."""
        sorted_costs = np.sort(self.prices)
        prefix_sums = flat.sizes_to_offsets(sorted_costs)
        num_below = np.searchsorted(sorted_costs, other_absent_costs)
        one_sided = (
            prefix_sums[-1]
            - 2 * prefix_sums[num_below]
            + other_absent_costs * (2 * num_below - len(sorted_costs))
        )
        return one_sided - len(sorted_costs) * abs(self.absent - other_absent_costs)


def _iter_term_profiles(
    table: pa.Table, cost_model: TermCostModel
) -> Iterator[_TermProfile]:
    for source, mass, terms in zip(
        table["source"].to_pylist(), table["mass"].to_pylist(), table["terms"]
    ):
        yield _TermProfile(
            source,
            *(field.to_numpy() for field in terms.values.flatten()),
            mass,
            cost_model,
        )


def _compute_tile_divergences(
    left: pa.Table, right: pa.Table, cost_model: TermCostModel
) -> pa.Table:
    """Compute one block's partial divergence for each pair across two tiles, or within one if `right` is empty.

    Block 0 adds a baseline that treats the whole vocabulary as absent from both groups. Every block then
    corrects it for the terms present in either group, and again for the terms present in both.
    """
    groups = [
        *_iter_term_profiles(left, cost_model),
        *_iter_term_profiles(right, cost_model),
    ]
    sizes, absent_costs = np.array(
        [(len(group.ids), group.absent) for group in groups]
    ).T
    values = np.array([group.beyond_absence(absent_costs) for group in groups])
    values = values + values.T
    if left["block"][0].as_py() == 0:
        values += left["vocabulary"][0].as_py() * abs(
            absent_costs[:, None] - absent_costs
        )

    is_right = np.arange(len(groups)) >= len(left)
    size_ranks = sizes.argsort().argsort()
    is_pair = (size_ranks[:, None] > size_ranks) & (
        (is_right[:, None] != is_right) | (len(right) == 0)
    )
    for longer in np.flatnonzero(is_pair.any(axis=1)):
        shorter = np.flatnonzero(is_pair[longer])
        values[longer, shorter] += _overlap_corrections(
            groups[longer], [groups[i] for i in shorter]
        )
    sources, (rows, cols) = pa.array([group.source for group in groups]), np.nonzero(
        is_pair
    )
    key_columns = {
        "lang": pa.repeat(left["lang"][0], len(rows)),
        "one": sources.take(rows),
        "other": sources.take(cols),
    }
    return pa.table(key_columns | {"value": values[rows, cols]})


def _overlap_corrections(
    longer: _TermProfile, shorter: list[_TermProfile]
) -> np.ndarray:
    """Return each shorter group's correction for terms shared with `longer`, which both sides counted as unshared."""
    sizes = [len(group.ids) for group in shorter]
    needles = np.concatenate([group.ids for group in shorter])
    positions = galloping_search(longer.ids, needles)
    shared = np.flatnonzero(np.append(longer.ids, -1)[positions] == needles)
    longer_costs = longer.prices[positions[shared]]
    shorter_costs = np.concatenate([group.prices for group in shorter])[shared]
    shorter_absent = np.repeat([group.absent for group in shorter], sizes)[shared]
    baseline = (
        abs(longer_costs - shorter_absent)
        + abs(shorter_costs - longer.absent)
        - abs(longer.absent - shorter_absent)
    )
    return np.diff(
        flat.sizes_to_offsets(abs(longer_costs - shorter_costs) - baseline)[
            np.searchsorted(shared, flat.sizes_to_offsets(sizes))
        ]
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
