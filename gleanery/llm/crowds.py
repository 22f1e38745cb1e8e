"""Exact similarity join for passages that cannot be resolved by linking to a signature's first occurrence.

1. Prefix filtering: shingles are ordered by ascending frequency. Similar passages differ in few shingles, so their
   rarest shared shingle is in a short prefix of both (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008). A passage is assigned to the *bucket* of each prefix shingle that occurs more than once.
2. Grouping: within a bucket, a passage is represented by its *suffix*, the bucket's shingle and all ordered after it.
   Passages with the same set size and suffix have the same matches and form one *group*. Edits produce rare
   shingles, so any number of near duplicates collapse into a few groups.
3. Verification: the groups in a bucket are compared pairwise. Each passage is paired with its earliest match, and
   also with its latest if it has no earlier one. Additional pairs connect all documents that have similar passages.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log,
    sequence,
    shiftleft,
    transform,
)

from gleanery.llm import batches as flat
from gleanery.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    addresses_for,
    shuffle_and_map,
    pack_shuffle_blocks,
)
from gleanery.llm.sieves import Sieve
from gleanery.llm.verification import MATCH_SCHEMA, SPAN_SCHEMA
from gleanery.llm.windows import (
    STANDALONE,
    SHINGLE_CODE_DTYPE,
    SimilarityConfig,
    Sets,
    coverage_depths,
    sliding_counts,
    sliding_max,
)
from gleanery.session import stage

# A shingle reaches tier 1 at two occurrences and moves up a tier each time its count grows by this factor.
_FREQUENCY_TIER_BASE = 4.0
_NUM_FREQUENCY_TIERS = 16
_SIEVE_INVERSE_FPP = 32
_GROUPS_PER_STEP = 64
_PAIRS_PER_STEP = 4096
_COMPARISON_BATCH_BYTES = 1 << 18
_SHINGLE_COUNT_DTYPE = np.dtype(
    [("code", SHINGLE_CODE_DTYPE), ("uses", "<u4"), ("is_thin", "?")]
)


def find_matches_in_spans(
    spans: DataFrame, grades: Sieve, likeness: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `MATCH_SCHEMA` for runs of minimum-length passages in staged spans, which may overlap."""
    entries = spans.mapInArrow(
        partial(_build_bucket_entries, likeness, grades), f"key long, {SPAN_SCHEMA}"
    )
    buckets = entries.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(
        partial(_match_within_buckets, likeness), f"doc_id long, {MATCH_SCHEMA}"
    )


def departures(
    likeness: SimilarityConfig, grades: Sieve, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `OCCURRENCE_DTYPE` rows for repeated shingles in `SPAN_SCHEMA` batches that are rarer than a nearby one.

    Such a shingle marks a shared edit or splice point. Its keys combine it with later shingles, since the same
    splice point may be followed by many different lines.
    """
    radius = max(likeness.shingle_words // 2, 1)
    max_offset = likeness.shingles - 1
    for batch in flat.split_batches(batches, column="codes"):
        codes, bounds = flat.unpack_binary_array(batch["codes"], SHINGLE_CODE_DTYPE)
        tiers = _rank_shingles(codes, grades) >> 32
        positions = np.flatnonzero(
            (tiers > 0) & (tiers < sliding_max(np.pad(tiers, radius), 2 * radius + 1))
        )
        rows = np.searchsorted(bounds, positions, "right") - 1
        doc_offsets = batch["start"].to_numpy()[rows] + positions - bounds[rows]
        columns = {"at": doc_offsets.astype("i4")} | dict.fromkeys(
            ["before", "after"], np.full(len(doc_offsets), max_offset, "i4")
        )
        columns |= {
            "votes": np.full(len(doc_offsets), STANDALONE, "i1"),
            "doc_id": batch["doc_id"].take(rows),
        }
        for offset in (0, max_offset // 2, max_offset):
            lookahead = np.minimum(positions + offset, len(codes) - 1)
            keys = (
                flat.splitmix64(codes[positions].astype(np.uint64), offset)
                + codes[lookahead]
            )
            in_bounds = (positions - radius >= bounds[rows]) & (
                positions + max(radius, offset) < bounds[rows + 1]
            )
            yield pa.record_batch({"key": keys.view(np.int64)} | columns).filter(
                in_bounds & (tiers[lookahead] > 0)
            )


def build_frequency_tiers(spans: DataFrame, likeness: SimilarityConfig) -> Sieve:
    """Build a membership filter of `tier << 32 | code` for the frequency tiers of repeated shingles.

    Tier 0 marks the shingles of *thin* passages, meaning passages that contain duplicate shingles.
    A false positive changes the shingle order consistently for all passages, so no match is lost.
    """
    codes = spans.select("codes")
    counts = codes.mapInArrow(
        partial(_count_shingles, likeness.shingles, addresses_for(codes)),
        SHUFFLE_BLOCK_SCHEMA,
    )
    repeated_df = shuffle_and_map(
        counts, _find_repeated_shingles, "code long, uses long, is_thin boolean"
    )
    tiers = sequence(
        (~col("is_thin")).cast("long"),
        floor(log(_FREQUENCY_TIER_BASE, col("uses") / 2)) + 1,
    )
    tier_keys = explode(
        transform(tiers, lambda tier: shiftleft(tier, 32) + col("code"))
    )
    return Sieve.of(
        stage(repeated_df.select(tier_keys.alias("mark"))), "mark", _SIEVE_INVERSE_FPP
    )


def _rank_shingles(codes: np.ndarray, grades: Sieve) -> np.ndarray:
    """Return each code with its highest frequency tier packed into the upper 32 bits."""
    ranks = codes.astype(np.int64)
    active = np.arange(len(codes))
    for _ in range(_NUM_FREQUENCY_TIERS):
        active = active[grades.passes(ranks[active] + (1 << 32))]
        ranks[active] += 1 << 32
    return ranks


def _unpack_spans(
    packed: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Sets]:
    """Return the shingle codes, span boundaries, passage start offsets and passage shingle sets."""
    codes, bounds = flat.unpack_binary_array(packed, SHINGLE_CODE_DTYPE)
    return (
        codes,
        bounds,
        flat.concat_ranges(bounds[:-1], np.diff(bounds) - width + 1),
        Sets(codes, width),
    )


def _sums(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = flat.sizes_to_offsets(values)
    return prefix_sums[starts + width] - prefix_sums[starts]


def _count_shingles(
    width: int, addresses: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in flat.split_batches(batches, 4 << 20, "codes"):
        codes, _, starts, sets = _unpack_spans(batch["codes"], width)
        thin_starts = starts[sets.sizes[starts] < width]
        flagged_codes = codes.astype(np.int64) << 1 | (
            coverage_depths(thin_starts, thin_starts + width, len(codes)) > 0
        )
        flagged_codes, frequencies = np.unique(flagged_codes, return_counts=True)
        counts = np.empty(len(flagged_codes), _SHINGLE_COUNT_DTYPE)
        counts["code"], counts["uses"], counts["is_thin"] = (
            flagged_codes >> 1,
            frequencies,
            flagged_codes & 1,
        )
        yield pack_shuffle_blocks(counts, (flagged_codes >> 1) * addresses >> 32)


def _find_repeated_shingles(parcels: pa.Table) -> Iterator[pa.RecordBatch]:
    counts, _ = flat.unpack_binary_array(parcels["records"], _SHINGLE_COUNT_DTYPE)
    codes, inverse = np.unique(counts["code"], return_inverse=True)
    totals, thin_counts = (
        np.bincount(inverse, counts[name]).astype(np.int64)
        for name in ("uses", "is_thin")
    )
    yield pa.record_batch(
        {"code": codes.astype(np.int64), "uses": totals, "is_thin": thin_counts > 0}
    ).filter(totals > 1)


def _build_bucket_entries(
    likeness: SimilarityConfig, grades: Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passage spans assigned to each bucket `key`. Codes ranked before the suffix have their low bit cleared."""
    width = likeness.shingles
    for batch in flat.split_batches(batches, column="codes"):
        codes, bounds, starts, sets = _unpack_spans(batch["codes"], width)
        ranks = _rank_shingles(codes, grades)
        is_thin = grades.passes(codes.astype(np.int64))
        sizes, is_repeated = sets.sizes[starts], ranks >> 32 > 0
        min_overlap_any = likeness.least_shared(sizes)
        min_overlap_full = likeness.least_shared(sizes, width)
        min_overlap = np.where(
            sliding_counts(is_thin, width)[starts] >= min_overlap_any,
            min_overlap_any,
            min_overlap_full,
        )
        is_candidate = (
            np.minimum(sliding_counts(is_repeated, width)[starts], sizes) >= min_overlap
        )
        prefixes = sets.least(
            ranks, starts[is_candidate], (sizes - min_overlap + 1)[is_candidate]
        )
        positions, first_starts, last_starts = (
            column[is_repeated[prefixes[0]]] for column in prefixes
        )

        rows = np.searchsorted(bounds, positions, "right") - 1
        sizes = last_starts - first_starts + width
        code_indices = flat.concat_ranges(first_starts, sizes)
        flagged_codes = codes[code_indices] ^ (
            ranks[code_indices] < np.repeat(ranks[positions], sizes)
        )
        yield pa.record_batch(
            {
                "key": codes[positions].astype(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "start": batch["start"].to_numpy()[rows] + first_starts - bounds[rows],
                "codes": flat.to_binary_array(
                    flagged_codes,
                    flat.sizes_to_offsets(sizes) * SHINGLE_CODE_DTYPE.itemsize,
                ),
            }
        )


def _match_within_buckets(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in flat.rebatch_by_key(
        flat.split_batches(batches, _COMPARISON_BATCH_BYTES, "codes"), "key"
    ):
        is_bucket_start = flat.run_start_mask(entries["key"].to_numpy())
        if candidates := entries.filter(
            ~(is_bucket_start & np.roll(is_bucket_start, -1))
        ):
            yield _BucketBatch(candidates, likeness).matches()


class _BucketBatch:
    """A batch of complete buckets. *Members* are the passages assigned to them, sorted by document and position."""

    def __init__(self, entries: pa.Table, likeness: SimilarityConfig):
        self.likeness = likeness
        self.width = likeness.shingles
        keys = entries["key"].to_numpy()
        self.codes, bounds, starts, self.sets = _unpack_spans(
            entries["codes"], self.width
        )
        self.doc_ids, doc_indices = np.unique(
            entries["doc_id"].to_numpy(), return_inverse=True
        )
        # Per-shingle arrays. Each bucket's suffix shingles are dictionary-encoded, starting at 1.
        entry_indices = np.repeat(np.arange(len(keys)), np.diff(bounds))
        in_suffix = self.codes & 1
        buckets = (np.cumsum(flat.run_start_mask(keys)) - 1)[entry_indices]
        self.numbers = (
            pa.array(buckets << 32 | self.codes).dictionary_encode().indices.to_numpy()
            + 1
        ) * in_suffix
        # Per-member arrays.
        positions = flat.concat_ranges(
            doc_indices << 32 | entries["start"].to_numpy(),
            np.diff(bounds) - self.width + 1,
        )
        order = np.argsort(positions)
        self.places = positions[order]
        self.cells = starts[order]
        self.buckets = buckets[starts[order]]
        suffix_hashes = _sums(
            flat.splitmix64((self.codes * in_suffix).astype(np.uint64)).view(np.int64),
            self.cells,
            self.width,
        )
        group_keys = suffix_hashes + (
            self.sets.sizes[self.cells] << 32 | keys[entry_indices[self.cells]]
        )
        # First and last member of each group. `kinds` maps each member to its group.
        _, self.firsts, self.kinds = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        self.lasts = np.zeros_like(self.firsts)
        np.maximum.at(self.lasts, self.kinds, np.arange(len(order)))

    def matches(self) -> pa.RecordBatch:
        pairs = self._chosen_pairs()
        passage_words = self.likeness.passage_words
        later, earlier = pairs.max(axis=0), pairs.min(axis=0)
        distances = self.places[later] - self.places[earlier]
        order = np.lexsort([later, distances, self.buckets[later]])
        later, earlier, distances = (
            column[order[distances[order] >= passage_words]]
            for column in (later, earlier, distances)
        )
        is_run_start = flat.run_start_mask(self.buckets[later], distances) | (
            np.diff(self.places[later], prepend=0) > 1
        )
        positions = self.places[later[is_run_start]]
        source_positions = self.places[earlier[is_run_start]]
        lengths = (
            self.places[later[np.roll(is_run_start, -1)]] - positions + passage_words
        )
        starts = positions & 0xFFFFFFFF
        source_starts = source_positions & 0xFFFFFFFF
        return pa.record_batch(
            {
                "doc_id": self.doc_ids[positions >> 32],
                "start": starts,
                "end": starts + lengths,
            }
            | {
                "source_id": self.doc_ids[source_positions >> 32],
                "source_start": source_starts,
            }
            | {"source_end": source_starts + lengths}
            | {
                "similarity": np.minimum.reduceat(
                    self._similarities(later, earlier), np.flatnonzero(is_run_start)
                )
            }
        )

    def _chosen_pairs(self) -> np.ndarray:
        """Select a subset of similar member pairs with the same coverage and connectivity as the full set."""
        earliest = np.full_like(self.firsts, len(self.places))
        latest = np.full_like(self.firsts, -1)
        doc_nodes = np.unique(
            self.buckets << 32 | self.places >> 32, return_inverse=True
        )[1]
        roots, pairs = np.arange(doc_nodes.max() + 1), []
        for group_pairs in self._alike_kinds():
            for left, right in (group_pairs, group_pairs[::-1]):
                np.minimum.at(earliest, left, self.firsts[right])
                np.maximum.at(latest, left, self.lasts[right])
            pairs += _select_spanning_edges(self.firsts[group_pairs], doc_nodes, roots)
        members = np.flatnonzero(latest[self.kinds] >= 0)
        earliest = earliest[self.kinds[members]]
        latest = latest[self.kinds[members]]
        is_duplicate = (
            self.places[members] - self.places[earliest] >= self.likeness.passage_words
        )
        return np.hstack(
            [
                *pairs,
                np.array([members, earliest]),
                np.array([members, latest])[:, ~is_duplicate],
            ]
        )

    def _alike_kinds(self) -> Iterator[np.ndarray]:
        """Yield, in batches, all pairs of groups in the same bucket whose suffixes meet the overlap threshold.

        A *tight* group has no slack above the threshold, so it cannot match another tight group. Most groups in a
        large near-duplicate cluster are tight.
        """
        width = self.width
        min_overlap = self.likeness.least_shared
        group_starts = self.cells[self.firsts]
        buckets = self.buckets[self.firsts]
        sizes = self.sets.sizes[group_starts]
        slack = _sums(self.numbers > 0, group_starts, width) - min_overlap(width, width)
        yield np.tile(np.flatnonzero((sizes == width) & (slack == 0)), (2, 1))

        min_sizes = np.full(buckets.max() + 1, width)
        np.minimum.at(min_sizes, buckets, sizes)
        count_dtype = np.min_scalar_type(width)
        thresholds = np.maximum(
            min_overlap(sizes), min_overlap(sizes, min_sizes[buckets])
        ).astype(count_dtype)
        slack_groups = np.flatnonzero((sizes < width) | (slack > 0))
        slack_groups = slack_groups[np.argsort(buckets[slack_groups], kind="stable")]
        counts = np.bincount(buckets[slack_groups], minlength=len(min_sizes))
        offsets = flat.sizes_to_offsets(counts)
        columns = flat.concat_ranges(np.zeros_like(counts), counts)
        incidence = np.zeros((self.numbers.max() + 1, _GROUPS_PER_STEP), count_dtype)
        for chunk_start in range(0, counts.max(), _GROUPS_PER_STEP):
            in_chunk = (columns >= chunk_start) & (
                columns < chunk_start + _GROUPS_PER_STEP
            )
            coords = (
                self.numbers[
                    group_starts[slack_groups[in_chunk], None] + np.arange(width)
                ],
                columns[in_chunk, None] - chunk_start,
            )
            incidence[coords] = coords[0] > 0
            groups = np.flatnonzero(counts[buckets] > chunk_start)
            overlaps = np.zeros((len(groups), _GROUPS_PER_STEP), count_dtype)
            starts = group_starts[groups]
            for step in range(width):
                overlaps += incidence.take(
                    self.numbers[step:][starts]
                    * (self.sets.gaps[step:][starts] > step),
                    axis=0,
                )
            incidence[coords] = 0
            row, column = np.divmod(
                np.flatnonzero(overlaps >= thresholds[groups, None]), _GROUPS_PER_STEP
            )
            pairs = np.array(
                [
                    groups[row],
                    slack_groups[offsets[buckets[groups[row]]] + chunk_start + column],
                ]
            )
            yield pairs[:, overlaps[row, column] >= min_overlap(*sizes[pairs])]

    def _similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        starts = self.cells[np.column_stack([left, right])]
        union_sizes = np.zeros(len(left), np.int64)
        for offset in range(0, len(left), _PAIRS_PER_STEP):
            codes = sliding_window_view(self.codes, self.width)[
                starts[offset : offset + _PAIRS_PER_STEP]
            ]
            codes = np.sort(codes.reshape(len(codes), -1))
            union_sizes[offset : offset + _PAIRS_PER_STEP] = (
                np.count_nonzero(codes[:, 1:] != codes[:, :-1], axis=1) + 1
            )
        return (self.sets.sizes[starts].sum(axis=1) - union_sizes) / union_sizes


def _select_spanning_edges(
    pairs: np.ndarray, nodes: np.ndarray, roots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a minimal subset of `pairs` that connects their `nodes`, updating the union-find `roots` in place."""
    while (pairs := pairs[:, np.not_equal(*roots[nodes[pairs]])]).size:
        endpoint_roots = roots[nodes[pairs]]
        max_roots, selected = np.unique(endpoint_roots.max(axis=0), return_index=True)
        roots[max_roots] = endpoint_roots.min(axis=0)[selected]
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
        yield pairs[:, selected]
