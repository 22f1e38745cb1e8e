"""Compute the compact windows of texts, and generate candidates from linked windows with an interval join.

All spans of a text that contain a given shingle and none with a smaller hash have the same min-hash. They form one
*compact window*, a node in the Cartesian tree of the hashes. Only nodes at least one passage wide matter (Peng
et al., "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023).

Min-hashes from multiple hash functions match only probabilistically. Instead, a passage's *signatures* are its
bottom-k hashes under one function, each with its window (Wang et al., "TxtAlign", 2022). k is one more than the
number of shingles a similar passage can lack, so similar passages are guaranteed to share a signature.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from gleanery.llm import batches as flat

# An occurrence of a key `at` a shingle. It represents the spans that contain that shingle and extend at most `before`
# and `after` shingles around it. Its passages share at least `votes` signatures with any larger matching passage.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("at", "<i4"),
        ("before", "<i4"),
        ("after", "<i4"),
        ("votes", "i1"),
        ("doc_id", "<i8"),
    ]
)
# Sentinel for `votes`: the key is not a signature, and its link is verified independently.
STANDALONE = 0
# A span and its aligned source span. `is_lone` is true if they share a signature that occurs nowhere else. A span
# without a source is *crowded*: its passages have enough signatures that occur at least three times.
CANDIDATE_SCHEMA = "doc_id long, start long, shingles long, source_id long, source_start long, is_lone boolean"
# Shingles are compared as odd 32-bit codes.
SHINGLE_CODE_DTYPE = np.dtype("<u4")

_PASSAGES_PER_CANDIDATE = 512
# A key collision only costs an extra comparison, so a short key is sufficient.
_KEY_BITS = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Passages of at least `passage_words` words match if their shingle sets reach this Jaccard `similarity`.

    Longer passages may differ in length. Each must begin and end with a shared shingle, so a long match
    excludes the unrelated text around it.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8

    @property
    def shingles(self) -> int:
        return self.passage_words - self.shingle_words + 1

    @property
    def signatures(self) -> int:
        return self.shingles - self.least_shared(self.shingles) + 1

    def least_shared(
        self, size: np.ndarray | int, other_size: np.ndarray | int | None = None
    ) -> np.ndarray | int:
        """Return the minimum overlap between a set of `size` and a similar set of `other_size` (any size if None)."""
        numerator, denominator = Fraction(str(self.similarity)).as_integer_ratio()
        return (
            -(-size * numerator // denominator)
            if other_size is None
            else -(-(size + other_size) * numerator // (numerator + denominator))
        )

    def votes(self) -> np.ndarray:
        """Return, by set size, the minimum number of signatures shared with any similar set at least as large."""
        size, other_size = np.ogrid[: self.shingles + 1, : self.shingles + 1]
        min_shared = self.least_shared(size, other_size)
        shared_signatures = np.minimum(
            *(
                np.minimum(n, self.signatures) - (n - min_shared)
                for n in (size, other_size)
            )
        )
        return shared_signatures.min(
            axis=1, where=(min_shared <= size) & (size <= other_size), initial=127
        ).astype(np.int8)


class Sets:
    """The sets of codes in a sliding window of length `width`, one per start position.

    `sizes` holds the distinct counts; a size below `width` means the window has duplicates. `gaps` holds the
    distance to each code's previous occurrence, capped at `width`.
    """

    def __init__(self, codes: np.ndarray, width: int):
        self.codes = codes
        self.width = width
        self.gaps = _last_occurrence_gaps(codes, codes, width)
        self.sizes = _sliding_set_sizes(self.gaps, width).astype(np.int64)

    def union_sizes(self, other: "Sets", passages: np.ndarray) -> np.ndarray:
        """Count the distinct codes in the union of each passage and the passage at the same position in `other`."""
        width = self.width
        self_gaps = np.minimum(
            self.gaps, _last_occurrence_gaps(self.codes, other.codes, width)
        )
        other_gaps = np.minimum(
            other.gaps, _last_occurrence_gaps(other.codes, self.codes, width)
        ) * _view_as_int(self.codes != other.codes)
        return (
            _sliding_set_sizes(self_gaps, width)[passages].astype(np.int64)
            + _sliding_set_sizes(other_gaps, width)[passages]
        )

    def least(
        self, ranks: np.ndarray, passages: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the positions of each passage's bottom-k distinct codes, and each position's first and last passage.

        `counts` gives k, and codes are ordered by `ranks`. A code repeated in a passage counts at its first occurrence.
        The window slides over all positions at once, each keeping a running count as smaller codes enter and leave.
        """

        def shift(padded: np.ndarray, offset: int) -> np.ndarray:
            return padded[width + offset : width + offset + len(ranks)]

        width = self.width
        count_type = self.gaps.dtype.type
        max_rank = np.iinfo(ranks.dtype).max
        padded_ranks = np.pad(ranks, width, constant_values=max_rank)
        gaps = np.pad(self.gaps, width, constant_values=width)
        entering = padded_ranks.copy()
        leaving = padded_ranks.copy()
        duplicates = np.flatnonzero(gaps < width)
        entering[duplicates] = leaving[duplicates - gaps[duplicates]] = max_rank
        limits, (smaller_counts, before, after) = np.zeros_like(gaps), np.zeros(
            (3, len(ranks)), count_type
        )
        limits[passages + width] = counts
        for lag in range(1, width):
            smaller_counts += _view_as_int(
                (shift(padded_ranks, -lag) < ranks) & (shift(gaps, -lag) >= width - lag)
            )
        for lag in reversed(range(width)):
            is_selected = _view_as_int(
                (smaller_counts < shift(limits, -lag)) & (self.gaps > lag)
            )
            np.maximum(before, is_selected * count_type(lag + 1), out=before)
            np.maximum(after, is_selected * count_type(width - lag), out=after)
            smaller_counts -= _view_as_int(shift(leaving, -lag) < ranks)
            smaller_counts += _view_as_int(shift(entering, width - lag) < ranks)
        positions = np.flatnonzero(before > 0)
        return (
            positions,
            positions + 1 - before[positions],
            positions - width + after[positions],
        )


def _view_as_int(mask: np.ndarray) -> np.ndarray:
    """View a boolean mask as integers, avoiding the copy that arithmetic on booleans would make."""
    return mask.view(np.uint8)


def _last_occurrence_gaps(
    codes: np.ndarray, other_codes: np.ndarray, width: int
) -> np.ndarray:
    """Return the distance from each code to its previous occurrence in `other_codes`, capped at `width`."""
    count_type = np.min_scalar_type(width).type
    proximity = np.zeros(len(codes), count_type)
    for gap in range(1, width):
        np.maximum(
            proximity[gap:],
            _view_as_int(codes[gap:] == other_codes[:-gap]) * count_type(width - gap),
            out=proximity[gap:],
        )
    return width - proximity


def _sliding_set_sizes(gaps: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct codes in each sliding window: those with no earlier occurrence inside the window."""
    padded = np.pad(gaps, (0, width), constant_values=width)
    sizes = np.zeros_like(gaps)
    for offset in range(width):
        sizes += _view_as_int(padded[offset : offset + len(gaps)] > offset)
    return sizes


class ShingledTexts:
    """The shingles of a batch of texts. Like words, shingles are indexed by their position in the whole batch.

    Text `t` occupies the positions from `starts[t]` to `ends[t]` (exclusive).
    """

    def __init__(self, texts: pa.Array, likeness: SimilarityConfig):
        self._words = words = flat.TokenizedTexts(texts, flat.SPLIT_ON_PUNCTUATION)
        self.likeness = likeness
        self.rows = words.owners()
        self.starts = words.bounds[:-1]
        self.ends = words.bounds[1:] - likeness.shingle_words + 1

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._hashed(self._words.array())

    @cached_property
    def codes(self) -> np.ndarray:
        return self.hashes.astype(SHINGLE_CODE_DTYPE) | 1

    def codes_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the codes at the given ascending positions, hashing only the words in those shingles."""
        shingle_words = self.likeness.shingle_words
        is_requested = np.zeros(len(self.rows), bool)
        is_requested[positions] = True
        word_mask = sliding_max(
            np.pad(is_requested, (shingle_words - 1, 0)), shingle_words
        )
        return (
            self._hashed(self._words.array().filter(word_mask))[
                is_requested[word_mask]
            ].astype(SHINGLE_CODE_DTYPE)
            | 1
        )

    def contents(self, positions: np.ndarray) -> np.ndarray:
        """Return a hash of the shingles in the minimum-length passage starting at each position."""
        return self._sums[positions + self.likeness.shingles] - self._sums[positions]

    def folded_passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of passages to search by signature, and of those to search by content hash.

        Periodic text would produce a window at every word, so a passage's first and last occurrences in a text represent
        the repeats between them. In a run of repeats, enough are searched by content hash to cover all their words.
        """
        width = self.likeness.shingles
        size = len(self.hashes)
        positions = flat.concat_ranges(
            self.starts, np.maximum(self.ends - self.starts - width + 1, 0)
        )
        sorted_keys = np.sort(
            self.contents(positions).view(np.int64) + self.rows[positions]
            << size.bit_length()
            | positions
        )
        is_first = flat.run_start_mask(sorted_keys >> size.bit_length())
        sorted_positions = sorted_keys & (1 << size.bit_length()) - 1
        first_seen = np.arange(size + 1)
        is_last = np.zeros(size, bool)
        first_seen[sorted_positions], is_last[sorted_positions] = sorted_positions[
            is_first
        ][np.cumsum(is_first) - 1], np.roll(is_first, -1)
        is_repeat = np.arange(size + 1) - first_seen >= self.likeness.passage_words
        repeats = np.flatnonzero(is_repeat)
        is_sampled = (repeats - self.starts[self.rows[repeats]]) % width == 0
        selected_repeats = repeats[
            is_sampled | ~is_repeat[repeats - 1] | ~is_repeat[repeats + 1]
        ]
        return positions[~is_repeat[positions] | is_last[positions]], np.union1d(
            selected_repeats, first_seen[selected_repeats]
        )

    def _hashed(self, words: pa.Array) -> np.ndarray:
        return flat.splitmix64(
            flat.shingle_hashes(flat.hash_words(words), self.likeness.shingle_words)
        )

    @cached_property
    def _sums(self) -> np.ndarray:
        return np.cumsum(np.append(np.uint64(0), self.hashes))


def coverage_depths(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open spans `[starts, ends)` that cover each of `size` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def count_overlaps(
    starts: np.ndarray,
    ends: np.ndarray,
    query_starts: np.ndarray,
    query_ends: np.ndarray,
) -> np.ndarray:
    """Count the intervals `[starts, ends]` that overlap each query interval. All bounds are inclusive."""
    return np.searchsorted(np.sort(starts), query_ends, "right") - np.searchsorted(
        np.sort(ends), query_starts
    )


def cartesian_extents(values: list[int]) -> tuple[list[int], list[int]]:
    """Return the exclusive left and right bounds of each node's Cartesian subtree. The leftmost value wins ties."""
    left_bounds = []
    right_bounds = [len(values)] * len(values)
    stack = []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            right_bounds[stack.pop()] = i
        left_bounds.append(stack[-1] if stack else -1)
        stack.append(i)
    return left_bounds, right_bounds


def compact_windows(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each compact window as an occurrence of its signature (see `OCCURRENCE_DTYPE`).

    The windows of the smallest signatures extend beyond one passage. They form the top of the Cartesian tree, so a
    tree built from them alone has the same extents.
    """

    def build_occurrences(
        keys: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        votes: np.ndarray,
    ):
        rows = text.rows[positions]
        extent = {
            "at": positions - text.starts[rows],
            "before": positions - starts,
            "after": ends - positions,
        }
        columns = {"key": keys.view(np.int64)} | {
            name: values.astype(np.int32) for name, values in extent.items()
        }
        return pa.record_batch(
            columns | {"votes": votes, "doc_id": batch["doc_id"].take(rows)}
        )

    width = likeness.shingles
    votes_by_size = likeness.votes()
    for batch in flat.split_batches(batches, 1 << 19):
        text = ShingledTexts(batch["text"], likeness)
        passages, standalone = text.folded_passages()
        yield build_occurrences(
            text.contents(standalone),
            standalone,
            standalone,
            standalone + width - 1,
            np.full(len(standalone), STANDALONE, np.int8),
        )

        sets = Sets(text.codes, width)
        size = len(text.codes)
        positions, starts, last_passages = sets.least(
            text.codes, passages, np.full(len(passages), likeness.signatures)
        )
        min_positions = flat.sliding_argmin(
            text.codes.astype(np.uint64) << np.uint64(32), width
        )[passages]
        centres, ends = (
            min_positions[flat.run_start_mask(min_positions)],
            last_passages + width - 1,
        )
        left_bounds, right_bounds = cartesian_extents(text.codes[centres].tolist())
        centre_indices, rows = np.searchsorted(positions, centres), text.rows[centres]
        starts[centre_indices] = np.clip(
            np.append(centres, -1)[left_bounds] + 1,
            text.starts[rows],
            starts[centre_indices],
        )
        ends[centre_indices] = np.clip(
            np.append(centres, size)[right_bounds] - 1,
            ends[centre_indices],
            text.ends[rows] - 1,
        )

        votes = np.full(size + width, 127, np.int8)
        votes[passages + width - 1] = votes_by_size[sets.sizes[passages]]
        keys = text.hashes[positions] >> np.uint64(64 - _KEY_BITS)
        yield build_occurrences(
            keys, positions, starts, ends, -sliding_max(-votes, width)[positions]
        )


def join_intervals(
    likeness: SimilarityConfig, links: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield `CANDIDATE_SCHEMA` rows from the linked occurrences of complete documents.

    Similar passages share a minimum number of signatures, so links of passages that reach it become candidates. If
    one of those signatures occurs nowhere else, its link joins the two passages. Otherwise both are crowded.
    """
    columns = {name: links[name].to_numpy() for name in links.column_names}
    width = likeness.shingles
    is_doc_start = flat.run_start_mask(columns["doc_id"])
    positions = columns["at"].astype(np.int64)
    is_window = columns["votes"] != STANDALONE
    rows, is_crowded = np.cumsum(is_doc_start) - 1, is_window & columns["is_crowded"]
    pairs = np.unique(
        rows << 32 | np.unique(columns["source_id"], return_inverse=True)[1],
        return_inverse=True,
    )[1]
    min_starts = positions - columns["before"]
    max_starts = positions + columns["after"] - width + 1
    passage_bounds = np.maximum(min_starts, positions - width + 1), np.minimum(
        max_starts, positions
    )

    def find_quorum(mask: np.ndarray) -> np.ndarray:
        return _find_quorum_spans(
            *((rows << 32 | bound)[mask] for bound in passage_bounds),
            columns["votes"][mask]
        )

    is_lone = is_window & ~is_crowded
    shifts = columns["source_at"] - positions
    is_candidate = ~is_window | (
        count_overlaps(
            *find_quorum(is_window), rows << 32 | min_starts, rows << 32 | max_starts
        )
        > 0
    )
    is_candidate &= (
        is_lone
        | (columns["source_id"] != columns["doc_id"])
        | (shifts <= -likeness.passage_words)
    )
    first_passages = np.maximum(
        np.where(is_window, positions - width + 1, min_starts), np.minimum(-shifts, 0)
    )
    yield _merge_aligned_passages(
        width,
        np.array(
            [
                pairs,
                shifts,
                columns["doc_id"],
                columns["source_id"],
                first_passages,
                positions,
                is_lone,
            ]
        )[:, is_candidate],
    )

    first_passages, last_passages = find_quorum(is_crowded)
    rows, starts, ends = flat.merge_spans(
        first_passages >> 32,
        first_passages & 0xFFFFFFFF,
        (last_passages & 0xFFFFFFFF) + 1,
    )
    span_columns = {
        "doc_id": columns["doc_id"][is_doc_start][rows],
        "start": starts,
        "shingles": ends - starts + width - 1,
    }
    null_source_columns = dict.fromkeys(
        ["source_id", "source_start"], pa.nulls(len(rows), pa.int64())
    )
    yield pa.record_batch(
        span_columns | null_source_columns | {"is_lone": np.zeros(len(rows), bool)}
    )


def _find_quorum_spans(
    starts: np.ndarray, ends: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Return the inclusive bounds of spans covered by at least n intervals that each require at most n `votes`."""
    spans = [np.zeros((2, 0), np.int64)]
    for quorum in np.unique(votes).tolist():
        span_starts = np.sort(starts[votes <= quorum])[quorum - 1 :]
        span_ends = np.sort(ends[votes <= quorum])[: len(span_starts)]
        spans.append(np.array([span_starts, span_ends])[:, span_starts <= span_ends])
    return np.hstack(spans)


def _merge_aligned_passages(width: int, links: np.ndarray) -> pa.RecordBatch:
    """Merge passages with the same source and alignment into one candidate, regardless of their number of links.

    A candidate starts before its text if its source does. Long candidates are split into chunks, which overlap so
    that all passages around any link fall in a single chunk.
    """
    pairs, shifts, doc_ids, source_ids, first_passages, last_passages, is_lone = links[
        :, np.lexsort(links[:2])
    ]
    is_new_alignment = flat.run_start_mask(pairs, shifts)
    alignment_ids = np.cumsum(is_new_alignment) - 1
    span_alignments, starts, ends = flat.merge_spans(
        alignment_ids, first_passages + width, last_passages + width + 1
    )
    chunk_counts = np.maximum(
        -((starts + width - 1 - ends) // _PASSAGES_PER_CANDIDATE), 1
    )
    starts = (
        np.repeat(starts - width, chunk_counts)
        + flat.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        * _PASSAGES_PER_CANDIDATE
    )
    sizes = np.minimum(
        np.repeat(ends - width, chunk_counts) - starts,
        _PASSAGES_PER_CANDIDATE + width - 1,
    )
    span_alignments = np.repeat(span_alignments, chunk_counts)
    lone_keys = ((alignment_ids << 32) + last_passages)[is_lone == 1]
    has_lone = (
        count_overlaps(
            lone_keys,
            lone_keys,
            (span_alignments << 32) + starts,
            (span_alignments << 32) + starts + sizes - 1,
        )
        > 0
    )
    link_indices = np.flatnonzero(is_new_alignment)[span_alignments]
    span_columns = {
        "doc_id": doc_ids[link_indices],
        "start": starts,
        "shingles": sizes + width - 1,
    }
    source_columns = {
        "source_id": source_ids[link_indices],
        "source_start": starts + shifts[link_indices],
    }
    return pa.record_batch(span_columns | source_columns | {"is_lone": has_lone})


def sliding_counts(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in the window of length `width` starting at each position."""
    block_sums = np.pad(mask, (0, width)).astype(np.min_scalar_type(width))
    counts = np.zeros(len(mask), block_sums.dtype)
    covered = 0
    for size in (1 << bit for bit in range(width.bit_length())):
        if width & size:
            counts += block_sums[covered : covered + len(mask)]
            covered += size
        block_sums = block_sums[:-size] + block_sums[size:]
    return counts


def sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum of each sliding window of length `width`."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[:-step], values[step:])
        covered += step
    return values
