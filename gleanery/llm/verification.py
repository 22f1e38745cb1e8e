"""Verify a batch of texts against the aligned excerpts of earlier texts.

Texts are encoded as arrays of shingle codes. Every *patch* (a fixed-size chunk) that is not requested is masked.

A candidate, or *trial*, pairs a span of a text with an excerpt of the same length. All candidates in a batch are
concatenated into flat arrays with one *cell* per shingle and verified with vectorized operations.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gleanery.llm import batches as flat
from gleanery.llm.sieves import Sieve
from gleanery.llm.windows import (
    SHINGLE_CODE_DTYPE,
    SimilarityConfig,
    Sets,
    ShingledTexts,
    count_overlaps,
    sliding_counts,
    sliding_max,
)

MATCH_SCHEMA = "start long, end long, source_id long, source_start long, source_end long, similarity double"
SPAN_SCHEMA = "doc_id long, start long, codes binary"
_SPAN_ARRAY_TYPE = f"array<struct<{SPAN_SCHEMA}>>"
VERIFICATION_SCHEMA = f"doc_id long, matches array<struct<{MATCH_SCHEMA}>>, unsettled {_SPAN_ARRAY_TYPE}, counterparts {_SPAN_ARRAY_TYPE}"
EXCERPT_SCHEMA = "doc_id long, block long, first long, codes binary"

PATCH_SHINGLES = 16

# Sentinel codes for out-of-bounds positions and for positions in a masked patch.
_OUTSIDE, _BLANK = 0, 2
_COMPARISON_BATCH_BYTES = 1 << 18


def coded(
    likeness: SimilarityConfig, patches: Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's `doc_id` and `codes`, masking all but `patches`. A text's patch IDs start at its `origin`."""
    for batch in flat.split_batches(batches):
        text = ShingledTexts(batch["text"], likeness)
        sizes = np.maximum(text.ends - text.starts, 0)
        patch_counts = -(-sizes // PATCH_SHINGLES)
        offsets = flat.sizes_to_offsets(sizes)
        rows = np.repeat(np.arange(len(batch)), patch_counts)
        patch_indices = flat.concat_ranges(np.zeros_like(patch_counts), patch_counts)
        is_requested = patches.passes(batch["origin"].to_numpy()[rows] + patch_indices)
        rows = rows[is_requested]
        starts = patch_indices[is_requested] * PATCH_SHINGLES
        patch_sizes = np.minimum(sizes[rows] - starts, PATCH_SHINGLES)
        codes = np.full(offsets[-1], _BLANK, SHINGLE_CODE_DTYPE)
        requested_codes = text.codes_at(
            flat.concat_ranges(text.starts[rows] + starts, patch_sizes)
        )
        codes[flat.concat_ranges(offsets[rows] + starts, patch_sizes)] = requested_codes
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "codes": flat.to_binary_array(
                    codes, offsets * SHINGLE_CODE_DTYPE.itemsize
                ),
            }
        )


class _EncodedTexts:
    """A batch of encoded texts. Text `t` occupies the positions from `starts[t]` to `ends[t]` (exclusive)."""

    def __init__(self, packed: pa.Array, likeness: SimilarityConfig):
        self.codes, offsets = flat.unpack_binary_array(packed, SHINGLE_CODE_DTYPE)
        self.likeness = likeness
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.rows = np.repeat(np.arange(len(packed)), np.diff(offsets))


def excerpts(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an `EXCERPT_SCHEMA` row for each (block, first shingle, exclusive end) struct in a text's `wanted` list."""
    for batch in flat.split_batches(batches, column="codes"):
        rows, blocks, starts, ends = flat.explode_struct_lists(batch["wanted"])
        _, codes = _gather_shingle_codes(
            _EncodedTexts(batch["codes"], likeness), rows, starts, ends - starts
        )
        packed = flat.to_binary_array(
            codes, flat.sizes_to_offsets(ends - starts) * SHINGLE_CODE_DTYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "block": blocks,
                "first": starts,
                "codes": packed,
            }
        )


def verdicts(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify `trials` and yield a `VERIFICATION_SCHEMA` row per text: its matches and the spans that need an exact join.

    Rows must be contiguous by `doc_id`. One row holds the `codes`; each other holds a candidate or a `crowded` span.
    """
    for batch in flat.split_batches(
        map(_group_by_document, flat.rebatch_by_key(batches, "doc_id")),
        _COMPARISON_BATCH_BYTES,
        "codes",
    ):
        text = _EncodedTexts(batch["codes"], likeness)
        verifier = _CandidateVerifier(text, batch["trials"])
        passage_matches = verifier.passage_matches()
        all_matches = _Matches(
            *map(
                np.concatenate,
                zip(passage_matches, verifier.longer_matches(passage_matches)),
            )
        )
        all_matches = all_matches.taken(np.argsort(all_matches.start))
        rows = text.rows[all_matches.start]
        match_structs = flat.to_struct_array(
            start=all_matches.start - text.starts[rows],
            end=all_matches.end - text.starts[rows],
            source_id=verifier.source_ids[all_matches.trial],
            **{
                name: getattr(all_matches, name)
                for name in ("source_start", "source_end", "similarity")
            },
        )
        ambiguous_cells = verifier.doubtful(passage_matches)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "matches": flat.to_list_array(match_structs, rows, len(batch)),
                "unsettled": verifier.unsettled(
                    ambiguous_cells, batch["crowded"], batch["doc_id"].to_numpy()
                ),
                "counterparts": verifier.counterparts(ambiguous_cells),
            }
        )


def _group_by_document(rows: pa.Table) -> pa.RecordBatch:
    """Return one row per text, collecting its `trials` and `crowded` spans into lists."""
    doc_ids = rows["doc_id"].to_numpy()
    list_columns = {}
    is_doc_start = flat.run_start_mask(doc_ids)
    for name in ("trials", "crowded"):
        doc_indices = (np.cumsum(is_doc_start) - 1)[rows[name].is_valid().to_numpy()]
        list_columns[name] = flat.to_list_array(
            rows[name].combine_chunks().drop_null(), doc_indices, is_doc_start.sum()
        )
    return pa.record_batch(
        {
            "doc_id": doc_ids[is_doc_start],
            "codes": rows["codes"].combine_chunks().drop_null(),
            **list_columns,
        }
    )


class _Matches(NamedTuple):
    """Matched spans as word offsets with exclusive ends. `start` and `end` are relative to the batch."""

    trial: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source_start: np.ndarray
    source_end: np.ndarray
    similarity: np.ndarray

    def taken(self, indexer: np.ndarray) -> "_Matches":
        return _Matches(*(column[indexer] for column in self))


class _CandidateVerifier:
    def __init__(self, text: _EncodedTexts, candidate_lists: pa.Array):
        self.text = text
        self.likeness = text.likeness
        self.width = text.likeness.shingles
        candidates = candidate_lists.flatten()
        rows = np.repeat(
            np.arange(len(candidate_lists)), candidate_lists.value_lengths().to_numpy()
        )
        starts, self.source_ids, source_starts = (
            field.to_numpy() for field in candidates.flatten()[:3]
        )
        self.other, offsets = flat.unpack_binary_array(
            candidates.field("codes"), SHINGLE_CODE_DTYPE
        )
        sizes = np.diff(offsets)

        # Per-candidate arrays. Adding the shift to a batch position gives the position in the source.
        self.origins = text.starts[rows]
        self.shifts = source_starts - starts - text.starts[rows]
        self.rows = rows
        self.is_lone = candidates.field("is_lone").to_numpy(zero_copy_only=False)
        self.is_own_text = candidates.field("is_own_text").to_numpy(
            zero_copy_only=False
        )
        self.is_apart = ~self.is_own_text | (
            starts - source_starts >= self.likeness.passage_words
        )
        source_indices = np.unique(self.source_ids, return_inverse=True)[1]
        self.pairs = np.unique(rows << 32 | source_indices, return_inverse=True)[1]
        # Per-cell arrays, and the cells where a passage can start.
        self.trial = np.repeat(np.arange(len(sizes)), sizes)
        self.places, self.own = _gather_shingle_codes(text, rows, starts, sizes)
        self.is_same = (
            (self.own == self.other)
            & (self.own != _OUTSIDE)
            & self.is_apart[self.trial]
        )
        self.own_sets, self.other_sets = Sets(self.own, self.width), Sets(
            self.other, self.width
        )
        self.own_sizes, self.other_sizes = self.own_sets.sizes, self.other_sets.sizes
        self.passages = flat.concat_ranges(offsets[:-1], sizes - self.width + 1)

    def passage_matches(self) -> _Matches:
        """Return runs of minimum-length passages that match the aligned source, with each run's lowest exact similarity."""
        cells = self.passages
        candidate_ids = self.trial[self.passages]
        union_sizes = self.own_sets.union_sizes(self.other_sets, cells)
        similarity = (
            (self.own_sizes + self.other_sizes)[cells] - union_sizes
        ) / union_sizes
        in_bounds = self._fits(self.own, cells) & self._fits(self.other, cells)
        is_match = (
            (similarity >= self.likeness.similarity)
            & in_bounds
            & self.is_apart[candidate_ids]
        )
        run_starts = np.flatnonzero(flat.run_start_mask(candidate_ids, is_match))
        candidate_ids = candidate_ids[run_starts]
        starts = self.places[cells[run_starts]]
        ends = (
            starts
            + np.diff(run_starts, append=len(cells))
            + self.likeness.passage_words
            - 1
        )
        shifts = self.shifts[candidate_ids]
        runs = _Matches(
            candidate_ids,
            starts,
            ends,
            starts + shifts,
            ends + shifts,
            np.minimum.reduceat(similarity, run_starts),
        )
        return runs.taken(is_match[run_starts])

    def longer_matches(self, passage_matches: _Matches) -> _Matches:
        """Chain exact runs across edits, insertions and deletions to cover words that `passage_matches` miss.

        In the worst case every shingle in the gaps is distinct, so `shared / (shared + gaps)` is a lower bound
        on a chain's similarity. Prefix sums then give the longest qualifying chain starting at each run.
        """
        candidate_ids, starts, ends = self._equal_runs()
        pairs = self.pairs[candidate_ids]
        shifts = self.shifts[candidate_ids]
        sizes = ends - starts
        run_ids = np.repeat(np.arange(len(candidate_ids)), sizes)
        shingle_keys = (
            pairs[run_ids] << 32 | self.text.codes[flat.concat_ranges(starts, sizes)]
        )
        shared = flat.sizes_to_offsets(
            np.bincount(
                run_ids[np.unique(shingle_keys, return_index=True)[1]],
                minlength=len(candidate_ids),
            )
        )
        text_gaps = starts - np.roll(ends, 1)
        source_gaps = starts + shifts - np.roll(ends + shifts, 1)
        threshold = Fraction(str(self.likeness.similarity))
        break_penalty = (shared[-1] + 1) * threshold.denominator
        gaps = np.cumsum(
            np.where(
                flat.run_start_mask(pairs) | (source_gaps < 0),
                break_penalty,
                text_gaps + source_gaps,
            )
        )

        gain = (threshold.denominator - threshold.numerator) * shared
        loss = threshold.numerator * gaps
        suffix_max = np.maximum.accumulate((gain[1:] - loss)[::-1])
        last_runs = (
            len(candidate_ids) - 1 - np.searchsorted(suffix_max, gain[:-1] - loss)
        )
        first_runs = np.flatnonzero(
            flat.run_start_mask(np.maximum.accumulate(last_runs))
            & (gaps[last_runs] > gaps)
        )
        last_runs = last_runs[first_runs]
        trailing_words = self.likeness.shingle_words - 1
        shared_counts = shared[last_runs + 1] - shared[first_runs]
        ends = ends[last_runs] + trailing_words
        similarity = shared_counts / (
            shared_counts + gaps[last_runs] - gaps[first_runs]
        )
        source_bounds = (
            starts[first_runs] + shifts[first_runs],
            ends + shifts[last_runs],
        )
        chains = _Matches(
            candidate_ids[first_runs],
            starts[first_runs],
            ends,
            *source_bounds,
            similarity,
        )

        length = chains.end - chains.start
        source_length = chains.source_end - chains.source_start
        is_disjoint = ~self.is_own_text[chains.trial] | (
            chains.source_end <= chains.start - self.origins[chains.trial]
        )
        covered_pairs, *covered_bounds = flat.merge_spans(
            self.pairs[passage_matches.trial],
            passage_matches.start,
            passage_matches.end,
        )
        chain_starts, chain_ends = (
            self.pairs[chains.trial] << 32 | positions
            for positions in (chains.start, chains.end)
        )
        covered_starts, covered_ends = (
            covered_pairs << 32 | positions for positions in covered_bounds
        )
        is_covered = np.searchsorted(
            covered_starts, chain_starts, "right"
        ) > np.searchsorted(covered_ends, chain_ends)
        meets_min_length = (
            np.minimum(length, source_length) >= self.likeness.passage_words
        )
        return chains.taken(
            meets_min_length & is_disjoint & (~is_covered | (source_length > length))
        )

    def doubtful(self, passage_matches: _Matches) -> np.ndarray:
        """Return passages of `is_lone` candidates around any unmatched one that shares enough shingles with the other side.

        Its match may be offset from the aligned passage, for example when lines are reordered or a text ends.
        """
        width = self.width
        min_shared = self.likeness.least_shared
        num_cells = len(self.trial)
        is_lone = self.is_lone[self.trial]
        ambiguous_cells = []
        cells = self.passages[is_lone[self.passages]]
        mismatches = np.flatnonzero(is_lone & (self.own != self.other))
        text_side = self.own, self.own_sizes, self.places, passage_matches.start
        source_side = (
            self.other,
            self.other_sizes,
            self.places + self.shifts[self.trial],
            passage_matches.source_start,
        )
        for (codes, sizes, positions, match_starts), (other_codes, other_sizes, *_) in (
            (text_side, source_side),
            (source_side, text_side),
        ):
            other_keys = np.sort(self.trial[is_lone] << 32 | other_codes[is_lone])
            is_shared = codes == other_codes
            probe_keys = self.trial[mismatches] << 32 | codes[mismatches]
            is_shared[mismatches] = (
                other_keys.take(np.searchsorted(other_keys, probe_keys), mode="clip")
                == probe_keys
            )
            cells_with_duplicates = cells[
                self._fits(other_codes, cells) & (other_sizes[cells] < width)
            ]
            has_duplicates = (
                np.bincount(
                    self.trial[cells_with_duplicates], minlength=len(self.rows)
                )[self.trial[cells]]
                > 0
            )
            required_shared = np.where(
                has_duplicates,
                min_shared(sizes[cells]),
                min_shared(sizes[cells], width),
            )
            eligible_cells = cells[
                self._fits(codes, cells)
                & (sliding_counts(is_shared, width)[cells] >= required_shared)
            ]
            probe_keys = (
                self.pairs[self.trial[eligible_cells]] << 32 | positions[eligible_cells]
            )
            first_keys = self.pairs[passage_matches.trial] << 32 | match_starts
            last_keys = (
                first_keys
                + passage_matches.end
                - passage_matches.start
                - self.likeness.passage_words
            )
            ambiguous_cells.append(
                eligible_cells[
                    count_overlaps(first_keys, last_keys, probe_keys, probe_keys) == 0
                ]
            )
        is_ambiguous = np.zeros(num_cells, bool)
        is_ambiguous[np.concatenate(ambiguous_cells)] = True
        return cells[sliding_max(np.pad(is_ambiguous, width - 1), 2 * width - 1)[cells]]

    def unsettled(
        self, ambiguous_cells: np.ndarray, crowded_spans: pa.Array, doc_ids: np.ndarray
    ) -> pa.Array:
        """Return each text's spans of ambiguous passages and of `crowded` passages not represented by a source."""
        text, (rows, starts, shingle_counts) = self.text, flat.explode_struct_lists(
            crowded_spans
        )
        is_unresolved = np.zeros(len(text.codes), bool)
        is_unresolved[
            flat.concat_ranges(
                text.starts[rows] + starts, shingle_counts - self.width + 1
            )
        ] = True
        is_unresolved[self.places[self._folded()]] = False
        is_unresolved[
            self.places[ambiguous_cells[self._fits(self.own, ambiguous_cells)]]
        ] = True
        positions = np.flatnonzero(is_unresolved)
        rows, span_starts, span_ends = flat.merge_spans(
            text.rows[positions], positions, positions + 1
        )
        return self._stretches(
            rows,
            doc_ids[rows],
            span_starts - text.starts[rows],
            self._packed(text.codes, span_starts, span_ends),
        )

    def counterparts(self, ambiguous_cells: np.ndarray) -> pa.Array:
        """Return the source spans aligned with each text's ambiguous passages."""
        cells = ambiguous_cells[self._fits(self.other, ambiguous_cells)]
        candidate_ids, span_starts, span_ends = flat.merge_spans(
            self.trial[cells], cells, cells + 1
        )
        source_starts = self.places[span_starts] + self.shifts[candidate_ids]
        codes = self._packed(self.other, span_starts, span_ends)
        return self._stretches(
            self.rows[candidate_ids],
            self.source_ids[candidate_ids],
            source_starts,
            codes,
        )

    def _folded(self) -> np.ndarray:
        """Return the passages that are exact duplicates, and so have the same matches as their sources.

        A source cannot match a passage that it overlaps. The duplicate is needed in its place only if it has
        repeated shingles or its text ends before the source text does.
        """
        cells, width = self.passages, self.width
        is_truncated = (self.own == _OUTSIDE) & (self.other != _OUTSIDE)
        cells = cells[
            (
                (sliding_counts(self.is_same, width) == width)
                & (self.own_sizes == width)
            )[cells]
        ]
        for offset in (-1, width):
            adjacent = np.clip(cells + offset, 0, len(is_truncated) - 1)
            cells = cells[
                ~is_truncated[adjacent] | (self.trial[adjacent] != self.trial[cells])
            ]
        return cells

    def _fits(self, codes: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return ~sliding_max(codes == _OUTSIDE, self.width)[cells]

    def _packed(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        sizes = ends - starts + self.width - 1
        return flat.to_binary_array(
            codes[flat.concat_ranges(starts, sizes)],
            flat.sizes_to_offsets(sizes) * SHINGLE_CODE_DTYPE.itemsize,
        )

    def _stretches(
        self, rows: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, codes: pa.Array
    ) -> pa.Array:
        return flat.to_list_array(
            flat.to_struct_array(doc_id=doc_ids, start=starts, codes=codes),
            rows,
            len(self.text.starts),
        )

    def _equal_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate, start and end of each run of equal shingles, sorted and disjoint per (text, source) pair."""
        run_starts = np.flatnonzero(flat.run_start_mask(self.trial, self.is_same))
        sizes = np.diff(run_starts, append=len(self.trial))[self.is_same[run_starts]]
        candidate_ids, starts = (
            column[run_starts[self.is_same[run_starts]]]
            for column in (self.trial, self.places)
        )
        starts = self.pairs[candidate_ids] << 32 | starts
        order = np.lexsort([self.shifts[candidate_ids], -sizes, starts])
        candidate_ids, starts, ends = (
            candidate_ids[order],
            starts[order],
            (starts + sizes)[order],
        )
        starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(ends)[:-1])
        return (
            candidate_ids[starts < ends],
            starts[starts < ends] & 0xFFFFFFFF,
            ends[starts < ends] & 0xFFFFFFFF,
        )


def _gather_shingle_codes(
    text: _EncodedTexts, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch positions and codes of `sizes` shingles from each start. `starts` are relative to their texts."""
    positions = flat.concat_ranges(text.starts[rows] + starts, sizes)
    offsets = flat.sizes_to_offsets(sizes)
    left_pad, right_pad = (
        np.clip(excess, 0, sizes)
        for excess in (-starts, starts + sizes - (text.ends - text.starts)[rows])
    )
    codes = text.codes.take(positions, mode="clip")
    codes[flat.concat_ranges(offsets[:-1], left_pad)] = codes[
        flat.concat_ranges(offsets[1:] - right_pad, right_pad)
    ] = _OUTSIDE
    return positions, codes
