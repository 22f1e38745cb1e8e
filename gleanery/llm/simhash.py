"""Near-duplicate document grouping using SimHash and the generalised pigeonhole principle.

The 64 bits are split into partitions, each with a threshold of at least -1, such that
sum(threshold + 1) == distance + 1. Two fingerprints within that Hamming distance are then within the
threshold in at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such
allocation gives exact results, so each fingerprint uses the one with the fewest estimated candidates.

Bit partitions stay narrow regardless of corpus size, so a fingerprint emits at most about twenty probes.
The buckets grow instead, so they are split into *tiles* of bounded size. Applying the pigeonhole principle
again within each tile prunes all but one in 150 of its pairs.

Rows with a null `doc_id` are dropped, and duplicate ids are resolved by keeping the maximum text. Other
columns are ignored, texts are never truncated, and empty input produces an empty result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gleanery.llm.batches import (
    SPLIT_ON_WHITESPACE,
    TokenizedTexts,
    sizes_to_offsets,
    run_start_mask,
    coalesce_batches,
    hash_spans,
    concat_ranges,
    split_batches,
    rebatch_by_key,
)
from gleanery.llm.corpus import select_texts, exclude_documents
from gleanery.operators.graph import connected_components
from gleanery.operators.joins import skew_aware_join, broadcast_if_small
from gleanery.session import stage, stage_result

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
_HISTOGRAM_BITS = 16
# Approximate cost of shuffling one probe, measured in candidate comparisons.
_PROBE_COST = 30
# Bounds on tile capacity, which applies separately to probes and fingerprints.
_SMALLEST_TILE, _LARGEST_TILE = 256, 1 << 19
_PROBES_PER_STEP = _PAIRS_PER_STEP = 1 << 19
_EDGES_PER_TASK = 1 << 20


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the `doc_id` and 64-bit SimHash `fingerprint` of each document.

    Text is split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. Text shorter than a shingle is treated
    as a single shingle. Null text and text without words get the fingerprint 0.
    """
    return select_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words), "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`; see `group_fingerprints`."""
    return group_fingerprints(
        stage(compute_fingerprints(docs, shingle_words)), distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, distance)
    return exclude_documents(docs, groups.where(col("doc_id") != col("component_id")))


def group_fingerprints(
    fingerprints: DataFrame, distance: int = 4, parts: int = 4
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in the connected component, to materialized fingerprints.

    Two fingerprints are connected if their Hamming distance is at most `distance`. Identical fingerprints
    are deduplicated before the search. `parts`, the number of bit partitions, only affects performance.
    """
    min_doc_id = F.min("doc_id").alias("first")
    has_duplicates = (F.count("*") > 1).alias("has_copies")
    distinct_df = stage(
        fingerprints.groupBy("fingerprint").agg(min_doc_id, has_duplicates)
    )
    components = stage_result(
        fingerprints.sparkSession,
        lambda: find_connected_components(
            stage(_build_edges(distinct_df, distance, parts))
        ),
    )
    component_lookup = stage(
        distinct_df.join(
            broadcast_if_small(components.toDF("first", "least")), "first", "left"
        )
        .where(col("has_copies") | col("least").isNotNull())
        .select("fingerprint", coalesce("least", "first").alias("least"))
    )
    joined_df = skew_aware_join(fingerprints, component_lookup, "fingerprint", "left")
    return joined_df.select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], SPLIT_ON_WHITESPACE)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        doc_indices = np.repeat(np.arange(len(batch)), shingle_counts)
        first_words = concat_ranges(words.bounds[:-1], shingle_counts)
        starts = words.offsets[first_words]
        ends = (
            words.offsets[
                np.minimum(first_words + shingle_words, words.bounds[doc_indices + 1])
            ]
            - 1
        )
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for start in range(0, len(doc_indices), _SHINGLES_PER_STEP):
            chunk = slice(start, start + _SHINGLES_PER_STEP)
            bits = _unpack_bits(
                hash_spans(words.joined, starts[chunk], ends[chunk], _SEED)
            )
            doc_starts = np.flatnonzero(run_start_mask(doc_indices[chunk]))
            bit_counts[doc_indices[chunk][doc_starts]] += np.add.reduceat(
                bits, doc_starts, dtype=np.uint16
            )
        majority_bits = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": majority_bits.view("<i8").ravel(),
            }
        )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _pack_bits(bits: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _bit_mask(positions: Sequence[int]) -> int:
    return int.from_bytes(
        sum(1 << position for position in positions).to_bytes(8), signed=True
    )


@dataclass(frozen=True)
class _BitPartition:
    """A subset of the fingerprint's bit positions, split into fields.

    `near[f][v, d]` is the fraction of fingerprints whose field `f` is at Hamming distance `d` from `v`.
    """

    fields: list[list[int]]
    near: list[np.ndarray]

    @property
    def places(self) -> list[int]:
        return [position for field in self.fields for position in field]

    def costs(self, bits: np.ndarray, count: int) -> np.ndarray:
        """Each fingerprint's work at the thresholds -1, 0, 1 ..., taking the fields as independent."""
        pmf, *other_pmfs = (
            table[_pack_bits(bits, field)]
            for field, table in zip(self.fields, self.near)
        )
        radii = range(pmf.shape[1])
        for other_pmf in other_pmfs:
            pmf = np.column_stack(
                [(pmf[:, : d + 1] * other_pmf[:, d::-1]).sum(axis=1) for d in radii]
            )
        probe_counts = np.array([math.comb(len(self.places), d) for d in radii], float)
        return np.pad(
            np.cumsum(count * pmf + _PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds, with one row per fingerprint and one column per bit partition.

    `costs[part][row, units]` is the cost of threshold `units - 1`. The units across all partitions must sum
    to the last column index. This knapsack problem is solved by dynamic programming over the partitions.
    """
    num_rows, num_choices = costs[0].shape
    min_costs, best_choices = costs[0], []
    for part_costs in costs[1:]:
        totals = [
            part_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(num_choices)
        ]
        best_choices.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    remaining = np.full(num_rows, num_choices - 1)
    units = []
    for choice in reversed(best_choices):
        units.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - units[-1]
    return np.column_stack([remaining, *reversed(units)]) - 1


def partition_correlated_bits(
    distinct_df: DataFrame, count: int, parts: int
) -> list[list[int]]:
    """Split the bit positions into equal-sized partitions, greedily grouping correlated bits.

    A fingerprint with a common value in one partition is then rare in the others, and probes those instead.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((64, 64), np.int64)
        for batch in batches:
            bits = _unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
            cooccurrence += (bits.T @ bits).astype(np.int64)
        yield _to_sparse_counts(cooccurrence)

    cooccurrence = (
        _sum_sparse_counts(
            distinct_df.mapInArrow(count_cooccurrences, "cell long, rows long"),
            (64, 64),
        )
        / count
    )
    abs_covariance = np.abs(
        cooccurrence - np.outer(cooccurrence.diagonal(), cooccurrence.diagonal())
    )
    np.fill_diagonal(abs_covariance, 0)
    unassigned, bit_groups = list(range(64)), []
    for remaining in range(parts, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_covariance[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_covariance[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        bit_groups.append(group)
    return bit_groups


def _to_sparse_counts(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"cell": np.flatnonzero(counts), "rows": counts[counts != 0]}
    )


def _sum_sparse_counts(sparse_counts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-task sparse counts into a dense, fixed-size array on the driver."""
    totals = sparse_counts.groupBy("cell").agg(F.sum("rows").alias("rows")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["rows"].to_numpy()
    return counts


def _estimate_neighbour_counts(
    distinct_df: DataFrame, count: int, bit_groups: list[list[int]], distance: int
) -> list[_BitPartition]:
    """Build a histogram of each field's values and derive neighbour frequencies by Hamming distance."""
    fields_by_part = [
        np.array_split(positions, math.ceil(len(positions) / _HISTOGRAM_BITS))
        for positions in bit_groups
    ]
    fields = [field for part_fields in fields_by_part for field in part_fields]
    shape = (len(fields), 1 << _HISTOGRAM_BITS)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            bits = _unpack_bits(batch["fingerprint"].to_numpy())
            counts += [
                np.bincount(_pack_bits(bits, field), minlength=shape[1])
                for field in fields
            ]
        yield _to_sparse_counts(counts)

    def build_neighbour_table(frequencies: np.ndarray, width: int) -> np.ndarray:
        values = np.arange(1 << width)
        table = np.pad(
            frequencies[values, None].astype(np.float32), ((0, 0), (0, distance))
        )
        for bit in range(width):
            table[:, 1:] += table[values ^ 1 << bit, :-1]
        return table

    frequencies = iter(
        _sum_sparse_counts(
            distinct_df.mapInArrow(count_values, "cell long, rows long"), shape
        )
        / count
    )
    return [
        _BitPartition(
            [field.tolist() for field in part_fields],
            [
                build_neighbour_table(next(frequencies), len(field))
                for field in part_fields
            ],
        )
        for part_fields in fields_by_part
    ]


def _build_edges(distinct_df: DataFrame, distance: int, parts: int) -> DataFrame:
    """Build edges between `first` document ids with the same connectivity as the full set of matching pairs."""
    count = max(distinct_df.count(), 2)
    fingerprints = distinct_df.select("fingerprint")
    bit_groups = partition_correlated_bits(fingerprints, count, parts)
    generate_probes = partial(
        _generate_probes,
        _estimate_neighbour_counts(fingerprints, count, bit_groups, distance),
        count,
    )
    probes = stage(
        distinct_df.mapInArrow(generate_probes, "bucket long, probe long, first long")
    )
    buckets = array(
        *(
            col("fingerprint").bitwiseAND(_bit_mask(positions))
            for positions in bit_groups
        )
    )
    entries = distinct_df.select(
        explode(array_distinct(buckets)).alias("bucket"), "fingerprint", "first"
    )
    entries_and_probes = entries.withColumn("is_probe", lit(False)).union(
        probes.select("*", lit(True))
    )

    shuffle_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiled_df = _tile_buckets(
        entries_and_probes,
        min(max(parts * count // shuffle_partitions, _SMALLEST_TILE), _LARGEST_TILE),
    )
    block_masks = [
        _bit_mask(list(chain(*bit_groups))[i :: distance + 1])
        for i in range(distance + 1)
    ]

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            _find_close_pairs(tiles, block_masks, distance)
            for tiles in rebatch_by_key(batches, "tile")
        )
        return _compact_edges(chain.from_iterable(pairs))

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_tiles, "high long, low long")
    )


def _tile_buckets(entries_and_probes: DataFrame, size: int) -> DataFrame:
    """Replace `bucket` with a salted `tile` key, so each probe-fingerprint pair in a bucket shares one tile."""
    is_probe = col("is_probe")
    salt_counts = (
        ceil(count_if(condition) / size).alias(name)
        for name, condition in (("across", is_probe), ("down", ~is_probe))
    )
    skewed_buckets = stage(
        entries_and_probes.groupBy("bucket")
        .agg(*salt_counts)
        .where(greatest("across", "down") > 1)
    )
    num_salts, num_replicas = (
        when(is_probe, col(a)).otherwise(col(b))
        for a, b in (("across", "down"), ("down", "across"))
    )
    salt = pmod(xxhash64("fingerprint"), num_salts)
    tile_coords = when(is_probe, array(salt, "met")).otherwise(array("met", salt))
    return (
        skew_aware_join(entries_and_probes, skewed_buckets, "bucket", "left")
        .fillna(1, ["across", "down"])
        .where(num_replicas > 0)
        .withColumn("met", explode(sequence(lit(0), num_replicas - 1)))
        .select(
            xxhash64("bucket", tile_coords).alias("tile"),
            "fingerprint",
            "first",
            "is_probe",
        )
    )


def _generate_probes(
    parts: list[_BitPartition], count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        doc_ids = batch["first"].to_numpy()
        bits = _unpack_bits(fingerprints)
        thresholds = allocate_thresholds([part.costs(bits, count) for part in parts])
        for part, part_thresholds in zip(parts, thresholds.T):
            for radius in range(part_thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        _bit_mask(positions)
                        for positions in combinations(part.places, radius)
                    ]
                )
                query_rows = np.flatnonzero(part_thresholds >= radius)
                for chunk in np.array_split(
                    query_rows,
                    math.ceil(len(query_rows) * len(flip_masks) / _PROBES_PER_STEP),
                ):
                    buckets = (fingerprints[chunk, None] ^ flip_masks) & _bit_mask(
                        part.places
                    )
                    rows = np.repeat(chunk, len(flip_masks))
                    yield pa.record_batch(
                        {
                            "bucket": buckets.ravel(),
                            "probe": fingerprints[rows],
                            "first": doc_ids[rows],
                        }
                    )


def _find_close_pairs(
    tiles: pa.Table, block_masks: list[int], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs within Hamming distance `distance` from a table of complete tiles.

    Matching fingerprints are equal under at least one of `block_masks`; only the first such mask emits the pair.
    """
    tile_ids, fingerprints, doc_ids, is_probe = (
        column.to_numpy() for column in tiles.columns
    )
    probes = np.flatnonzero(is_probe)
    entries = np.flatnonzero(~is_probe)
    for i, mask in enumerate(block_masks):
        join_keys = tile_ids ^ fingerprints & mask
        sorted_entries = entries[np.argsort(join_keys[entries])]
        lower, upper = (
            np.searchsorted(join_keys[sorted_entries], join_keys[probes], side)
            for side in ("left", "right")
        )
        chunk_starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(upper - lower)[:-1] // _PAIRS_PER_STEP)
        )
        for chunk_probes, starts, counts in np.split(
            np.array([probes, lower, upper - lower]), chunk_starts[1:], axis=1
        ):
            probe_rows = np.repeat(chunk_probes, counts)
            entry_rows = sorted_entries[concat_ranges(starts, counts)]
            diff_bits = fingerprints[probe_rows] ^ fingerprints[entry_rows]
            matches = np.flatnonzero(
                np.bitwise_count(diff_bits.view(np.uint64)) <= distance
            )
            matches = matches[
                doc_ids[entry_rows[matches]] < doc_ids[probe_rows[matches]]
            ]
            for previous_mask in block_masks[:i]:
                matches = matches[diff_bits[matches] & previous_mask != 0]
            yield pa.record_batch(
                {
                    "high": doc_ids[probe_rows[matches]],
                    "low": doc_ids[entry_rows[matches]],
                }
            )


def _compact_edges(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each bounded chunk of edges to at most one per document, to avoid emitting all pairs in a group."""
    for chunk in coalesce_batches(filter(len, edges), _EDGES_PER_TASK):
        nodes, endpoints = np.unique(
            np.append(chunk["high"], chunk["low"]), return_inverse=True
        )
        yield _build_star_edges(nodes, endpoints.reshape(2, -1))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of materialized (`high`, `low`) edges.

    Each task first compacts its edges in bounded chunks, to reduce the number of shuffle rounds.
    """
    num_partitions = max(math.ceil(edges.count() / _EDGES_PER_TASK), 1)
    return connected_components(
        edges.coalesce(num_partitions).mapInArrow(_compact_edges, edges.schema)
    )


def _build_star_edges(nodes: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Link each node to the first node in its component. `ends` holds edge endpoints as indices into `nodes`."""
    parent = np.arange(len(nodes), dtype=ends.dtype)
    while ends.size:
        np.minimum.at(parent, ends.max(axis=0), ends.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        ends = parent[ends]
        ends = ends[:, ends[0] != ends[1]]
    return pa.record_batch({"high": nodes, "low": nodes[parent]}).filter(
        nodes != nodes[parent]
    )
