"""Detect long exact repeats by finding the left-diverse LCP intervals of an enhanced suffix array.

A maximal repeat is a substring whose occurrences cannot all be extended to the left or to the right.
In a suffix array it is an interval of suffixes that share a prefix and are left-diverse, i.e. not all
preceded by the same byte (Abouelhoda et al., "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).

A full suffix array would be many times larger than the corpus, so only the suffixes that can start
such an interval are sorted:

1. Every *window* of the minimum repeat length has an *anchor* (minimizer), its substring with the
   smallest hash. Identical windows have identical anchors. Consecutive windows with the same anchor
   form a *segment*, and only a few integers per segment are shuffled.
2. An anchor that occurs once cannot be part of a repeat, and an anchor that is always preceded by the
   same bytes cannot start one.
3. The remaining segments are extracted as candidate *strings*, which extend for as long as anchors
   keep repeating. Strings are deduplicated before sorting. The suffixes of each anchor form one bucket
   of the suffix array.

This module removes the repeats, and `repeat_tree` lists them as groups.

Texts are processed as UTF-8 bytes, and null is treated as empty. A repeat never crosses a document
boundary, but its occurrences may overlap.

Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the greatest
text. Other columns are ignored, texts are never truncated, and empty input produces an empty result.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from gleanery.llm import batches as flat
from gleanery.llm.corpus import select_texts, join_texts
from gleanery.llm.sieves import Sieve
from gleanery.operators.bloom import BloomFilter
from gleanery.operators.joins import skew_aware_join
from gleanery.session import stage, stage_result

# Sentinel byte value for a text boundary, or for bytes that differ between occurrences.
DIVERSE = -1

_STRING_SCHEMA = "doc_id long, bucket long, start int, windows int, lead int, is_hot boolean, before binary, text binary"
_WINDOWS_PER_STEP = 1 << 15
_ROWS_PER_BATCH = 4096
_STRINGS_PER_ROW = 1 << 17


@dataclass(frozen=True)
class RepeatLimits:
    """The minimum repeat `length` in bytes, and two limits on bucket size.

    Strings are split where repeated text is longer than `reach` bytes or occurs more than `crowd`
    times. Neither limit affects the results.
    """

    length: int = 200
    reach: int = 8192
    crowd: int = 2048

    @property
    def anchor_bytes(self) -> int:
        return 1 << max(self.length // 3, 1).bit_length() - 1

    @property
    def anchors_per_window(self) -> int:
        return self.length - self.anchor_bytes + 1


def remove_repeats(docs: DataFrame, limits: RepeatLimits = RepeatLimits()) -> DataFrame:
    """Remove every occurrence of each repeat from the documents, including the first.

    Returns `doc_id`, `n_bytes`, the merged removed ranges as `spans` (`start`, exclusive `end`), and
    `kept`, the remaining bytes. A span may split a multi-byte character, so `kept` is binary.
    """
    texts = select_texts(docs)

    def find_repeat_spans() -> DataFrame:
        candidates = stage_result(
            texts.sparkSession,
            lambda: _find_candidate_strings(
                _find_repeated_segments(texts, limits), limits
            ),
        )
        strings = _split_skewed_buckets(
            stage(_with_string_hash(_extract_strings(texts, candidates))), limits
        )
        matches = _scan_strings(strings, limits, _covered_spans, "offset", "end")
        start = col("start") + col("offset")
        end = col("start") + col("end")
        # Spans that start within one minimum length overlap. Merging them limits the span count for short-period text.
        overlapping = matches.groupBy("doc_id", floor(start / limits.length))
        spans = overlapping.agg(
            struct(F.min(start).alias("start"), F.max(end).alias("end")).alias("span")
        )
        return spans.groupBy("doc_id").agg(collect_list("span").alias("spans"))

    texts_with_spans = join_texts(
        texts, stage_result(docs.sparkSession, find_repeat_spans)
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts_with_spans.mapInArrow(_remove_repeat_spans, schema)


def maximal_intervals(
    lcp: Sequence[int], prev_bytes: Sequence[int | None]
) -> Iterator[tuple[int, int, int]]:
    """Yield the left-diverse intervals of a suffix array as (`low`, exclusive `high`, length), innermost first.

    `lcp[i]` is the length of the longest common prefix of suffixes `i` and `i + 1`. `prev_bytes[i]` is
    the byte preceding suffix `i`; None is treated as distinct from every value. The stack holds the current
    path in the interval tree. Each node stores the byte that precedes all its suffixes, or None if they differ.
    """
    stack: list[tuple[int, int, int | None]] = []
    for i, (depth, byte) in enumerate(zip([*lcp, 0], prev_bytes)):
        low = i
        while stack and stack[-1][0] >= depth:
            length, low, node_byte = stack.pop()
            byte = byte if byte == node_byte else None
            if length > depth and byte is None:
                yield low, i + 1, length
        stack.append((depth, low, byte))


def interval_starts(texts: DataFrame, limits: RepeatLimits) -> DataFrame:
    """Return the positions where left-diverse intervals start: `doc_id`, `start` and `rest` (bytes remaining).

    `window` is the hash of the window at that position and `byte` is the preceding byte. If a window is
    preceded by different bytes, all its occurrences are returned. The full repeat length is not needed here,
    so each string covers only its segment and is extracted map-side, without shuffling the documents.
    """
    anchors = _find_repeated_anchors(
        _segment_texts(texts, limits), limits
    ).withColumnRenamed("anchor", "bucket")
    diverse_anchors = stage_result(
        texts.sparkSession, lambda: anchors.where("is_diverse")
    )
    anchor_filters = Sieve.of(diverse_anchors, "bucket"), Sieve.of(
        diverse_anchors.where("is_hot"), "bucket"
    )
    candidates = texts.mapInArrow(
        partial(_filter_segments_by_anchor, limits, *anchor_filters),
        f"{_STRING_SCHEMA}, n_bytes int",
    )
    strings = stage(
        _with_string_hash(
            BloomFilter.of(diverse_anchors, ["bucket"]).passing(candidates)
        )
    )
    report = partial(_windows_in_intervals, limits.length)
    matches = _scan_strings(
        _split_skewed_buckets(strings, limits, keep_before=True),
        limits,
        report,
        "offset",
        "window",
        "byte",
    )
    start = col("start") + col("offset")
    return matches.select(
        "doc_id",
        start.alias("start"),
        (col("n_bytes") - start).alias("rest"),
        "window",
        "byte",
    )


def _filter_segments_by_anchor(
    limits: RepeatLimits, wanted: Sieve, hot: Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a string for each segment whose anchor passes `wanted`, with its document's length as `n_bytes`."""
    for batch in flat.split_batches(batches):
        data, text_starts = flat.flatten(batch["text"])
        fields = _find_segments(data, text_starts, limits)
        selected = np.flatnonzero(wanted.passes(fields[-1]))
        for offset in range(0, len(selected), _ROWS_PER_BATCH):
            rows, starts, ends, positions, anchors = (
                field[selected[offset : offset + _ROWS_PER_BATCH]] for field in fields
            )
            doc_starts = text_starts[rows]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "bucket": anchors,
                    "start": (starts - doc_starts).astype(np.int32),
                    "windows": (ends - starts).astype(np.int32),
                    "lead": (positions - starts).astype(np.int32),
                    "is_hot": hot.passes(anchors),
                    "before": pa.array(
                        flat.iter_span_bytes(
                            data, np.maximum(starts - 1, doc_starts), starts
                        ),
                        pa.binary(),
                    ),
                    "text": pa.array(
                        flat.iter_span_bytes(data, starts, ends + limits.length - 1),
                        pa.binary(),
                    ),
                    "n_bytes": (text_starts[rows + 1] - 1 - doc_starts).astype(
                        np.int32
                    ),
                }
            )


def _scan_strings(
    strings: DataFrame, limits: RepeatLimits, report: Callable, *columns: str
) -> DataFrame:
    """Run `report` on each bucket and join its output `columns` to the location of every string occurrence."""
    # Only hot anchors can have too many duplicates for one task. The rest are deduplicated in the task that sorts them.
    fields = _BucketString._fields[:-1]
    deduplicated_hot = (
        strings.where("is_hot")
        .groupBy(*fields)
        .agg((F.count("*") > 1).alias("has_copies"))
    )
    non_hot = strings.where(~col("is_hot")).select(*fields, lit(False))
    names = ["bucket", "string", *columns]
    results = (
        deduplicated_hot.union(non_hot)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_scan_buckets, report, limits.length, names),
            ", ".join(f"{n} long" for n in names),
        )
    )
    join_key = struct("bucket", "string").alias("sorted_as")
    occurrences = strings.select(join_key, *strings.drop(*fields, "is_hot").columns)
    return skew_aware_join(
        occurrences, stage(results.select(join_key, *columns)), "sorted_as"
    )


def _with_string_hash(strings: DataFrame) -> DataFrame:
    """Add `string`, a content hash that lets later steps match identical strings without reading their bytes."""
    return strings.withColumn("string", xxhash64("text", "before", "lead", "windows"))


def _segment_texts(texts: DataFrame, limits: RepeatLimits) -> DataFrame:
    schema = "doc_id long, start int, windows int, lead int, anchor long, context long"
    return texts.mapInArrow(partial(_segment_batches, limits), schema)


def _find_repeated_anchors(segments: DataFrame, limits: RepeatLimits) -> DataFrame:
    """Return each repeated `anchor` with the flags `is_diverse` (left-diverse) and `is_hot` (skewed)."""
    is_diverse = (F.min("context") != F.max("context")) | bool_or(col("start") == 0)
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("uses"), is_diverse.alias("is_diverse")
    )
    return (
        anchors.where(col("uses") > 1)
        .withColumn("is_hot", col("uses") > limits.crowd)
        .drop("uses")
    )


def _find_repeated_segments(texts: DataFrame, limits: RepeatLimits) -> DataFrame:
    segments = stage(_segment_texts(texts, limits))
    repeated_anchors = stage(_find_repeated_anchors(segments, limits))
    candidates = BloomFilter.of(repeated_anchors, ["anchor"]).passing(
        segments.drop("context")
    )
    return stage(skew_aware_join(candidates, repeated_anchors, "anchor"))


def _find_candidate_strings(segments: DataFrame, limits: RepeatLimits) -> DataFrame:
    """Find each document's segments that may start a maximal repeat, and how far that repeat could extend.

    A string ends at a boundary anchor (`is_fence`), where the next one starts with no preceding byte.
    Boundaries are defined by anchor rather than position, so all occurrences of a text are split the same way.
    """

    def map_by_document(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        sorted_df = df.repartition("doc_id").sortWithinPartitions("doc_id", "start")
        return sorted_df.mapInArrow(
            lambda batches: map(func, flat.rebatch_by_key(batches, "doc_id")), schema
        )

    projected = segments.select("doc_id", "start", "windows", "anchor")
    boundary_anchors = map_by_document(
        projected, partial(_find_boundary_anchors, limits.reach), "anchor long"
    ).distinct()
    flagged = skew_aware_join(
        segments,
        stage(boundary_anchors.withColumn("is_fence", lit(True))),
        "anchor",
        "left",
    )
    string_fields = "anchor: long, start: int, windows: int, lead: int, size: int, is_first: boolean, is_hot: boolean"
    schema = f"doc_id long, strings array<struct<{string_fields}>>"
    return map_by_document(
        flagged.fillna({"is_fence": False}),
        partial(_segments_to_strings, limits.length),
        schema,
    )


def _segment_extents(segments: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of each sorted segment's window range, and whether it follows a gap."""
    starts = segments["start"].to_numpy()
    ends = starts + segments["windows"].to_numpy()
    return (
        starts,
        ends,
        flat.run_start_mask(segments["doc_id"].to_numpy())
        | (starts != np.roll(ends, 1)),
    )


def _find_boundary_anchors(reach: int, segments: pa.Table) -> pa.RecordBatch:
    """Return the anchors at which a contiguous run of segments crosses a multiple of `reach`."""
    starts, ends, after_gap = _segment_extents(segments)
    run_offsets = starts - starts[after_gap][np.cumsum(after_gap) - 1]
    crosses_boundary = run_offsets % reach + (ends - starts) >= reach
    return pa.record_batch(
        {"anchor": np.unique(segments["anchor"].to_numpy()[crosses_boundary])}
    )


def _segments_to_strings(length: int, segments: pa.Table) -> pa.RecordBatch:
    starts, ends, after_gap = _segment_extents(segments)
    cols = {name: segments[name].to_numpy() for name in segments.column_names}
    cols["is_first"] = (
        cols["is_fence"]
        | cols["is_hot"]
        | ~after_gap & np.roll(cols["is_hot"], 1)
        | (starts == 0)
    )
    is_run_start = cols["is_first"] | after_gap
    cols["size"] = (
        ends[np.roll(is_run_start, -1)][np.cumsum(is_run_start) - 1]
        - starts
        + np.int32(length - 1)
    )
    selected = np.flatnonzero(cols["is_diverse"] | cols["is_first"])
    fields = ("anchor", "start", "windows", "lead", "size", "is_first", "is_hot")
    strings = flat.to_struct_array(**{name: cols[name][selected] for name in fields})
    is_row_start = flat.run_start_mask(
        cols["doc_id"][selected], np.arange(len(selected)) // _STRINGS_PER_ROW
    )
    doc_ids = cols["doc_id"][selected[is_row_start]]
    string_lists = flat.to_list_array(
        strings, np.cumsum(is_row_start) - 1, len(doc_ids)
    )
    return pa.record_batch({"doc_id": doc_ids, "strings": string_lists})


def _extract_strings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Extract the `wanted` strings in Arrow, since Spark's `substring` would copy a binary text once per string."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.split_batches(batches):
            data, text_starts = flat.flatten(batch["text"])
            fields = flat.explode_struct_lists(batch["strings"])
            for offset in range(0, len(fields[0]), _ROWS_PER_BATCH):
                chunk = (field[offset : offset + _ROWS_PER_BATCH] for field in fields)
                (
                    rows,
                    anchors,
                    starts,
                    windows,
                    anchor_offsets,
                    sizes,
                    is_first,
                    is_hot,
                ) = chunk
                positions = text_starts[rows] + starts
                binary_columns = (
                    pa.array(flat.iter_span_bytes(data, *span), pa.binary())
                    for span in (
                        (positions - ~is_first, positions),
                        (positions, positions + sizes),
                    )
                )
                columns = [
                    batch["doc_id"].take(rows),
                    anchors,
                    starts,
                    windows,
                    anchor_offsets,
                    is_hot,
                    *binary_columns,
                ]
                yield pa.record_batch(
                    columns, [field.split()[0] for field in _STRING_SCHEMA.split(",")]
                )

    return join_texts(texts, wanted, "inner").mapInArrow(
        extract_batches, _STRING_SCHEMA
    )


def _split_skewed_buckets(
    strings: DataFrame, limits: RepeatLimits, keep_before: bool = False
) -> DataFrame:
    """Split the strings in skewed buckets into strings with fewer windows until no bucket exceeds the limit.

    Fewer windows have more bytes in common, and those bytes determine the new bucket. At one window per
    string, all strings in a bucket are identical. With `keep_before`, each split records its preceding byte.
    """
    balanced_parts = []
    width = limits.anchors_per_window
    while width > 1:
        bucket_sizes = (
            strings.where("is_hot")
            .groupBy("bucket")
            .agg(count_distinct("string").alias("strings"))
        )
        skewed_buckets = stage(
            bucket_sizes.where(col("strings") > limits.crowd).select("bucket")
        )
        if skewed_buckets.isEmpty():
            break
        width = math.ceil(width / 4)
        balanced_parts.append(
            skew_aware_join(strings, skewed_buckets, "bucket", "left_anti")
        )
        skewed_strings = skew_aware_join(strings, skewed_buckets, "bucket", "left_semi")
        strings = stage(
            _split_by_anchor_offset(skewed_strings, width, limits.length, keep_before)
        )
    return reduce(DataFrame.unionByName, balanced_parts, strings)


def _split_by_anchor_offset(
    strings: DataFrame, width: int, length: int, keep_before: bool
) -> DataFrame:
    """Split each string by the offset of the anchor within its windows, in bins of size `width`."""
    anchor_offset = col("lead")
    min_offset = col("lead") - col("windows") + 1
    bin_start = col("edge")
    max_bin_offset = least(anchor_offset, bin_start + width - 1)
    windows = max_bin_offset - greatest(min_offset, bin_start) + 1

    def slice_text(distance: Column, size: Column) -> Column:
        return substring("text", anchor_offset - distance + 1, size)

    bin_starts = sequence(min_offset - min_offset % width, anchor_offset, lit(width))
    updates = {
        "bucket": xxhash64(
            "bucket", bin_start, slice_text(bin_start, lit(length - width + 1))
        ),
        "start": col("start") + anchor_offset - max_bin_offset,
        "windows": windows,
        "lead": max_bin_offset,
        "text": slice_text(max_bin_offset, windows + length - 1),
    }
    if keep_before:
        updates["before"] = when(
            max_bin_offset < anchor_offset, slice_text(max_bin_offset + 1, lit(1))
        ).otherwise(col("before"))
    return _with_string_hash(
        strings.withColumn("edge", explode(bin_starts))
        .withColumns(updates)
        .drop("edge")
    )


def _segment_batches(
    limits: RepeatLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in flat.split_batches(batches):
        data, text_starts = flat.flatten(batch["text"])
        rows, starts, ends, positions, anchors = _find_segments(
            data, text_starts, limits
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": (starts - text_starts[rows]).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "lead": (positions - starts).astype(np.int32),
                "anchor": anchors,
                "context": flat.hash_spans(
                    data, np.maximum(starts - 1, 0), positions
                ).view(np.int64),
            }
        )


def _find_segments(
    data: bytes, text_starts: np.ndarray, limits: RepeatLimits
) -> list[np.ndarray]:
    """Segment flattened texts into arrays of row index, window range start and end, anchor position and hash."""
    chunk_starts = range(0, len(data) - limits.length + 1, _WINDOWS_PER_STEP)
    if not chunk_starts:
        return [np.zeros(0, np.int64)] * 5
    starts, positions = map(
        np.concatenate,
        zip(*(_select_anchors(data, offset, limits) for offset in chunk_starts)),
    )
    starts, positions = (
        values[flat.run_start_mask(positions)] for values in (starts, positions)
    )
    rows = np.searchsorted(text_starts, positions, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), text_starts[rows + 1] - limits.length
    )
    starts = np.maximum(starts, text_starts[rows])
    anchors = _anchor_hashes(data, positions, limits.anchor_bytes).view(np.int64)
    return [field[starts < ends] for field in (rows, starts, ends, positions, anchors)]


def _select_anchors(
    data: bytes, offset: int, limits: RepeatLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows in one chunk at which the anchor changes, and the new anchor positions.

    Any hash selects identical anchors in identical windows, so a short, cheap one is sufficient. It is
    packed into 32 bits together with the position, which breaks ties in favour of the leftmost.
    """
    chunk = np.frombuffer(data, np.uint8)[
        offset : offset + _WINDOWS_PER_STEP + limits.length - 1
    ]
    num_levels = limits.anchor_bytes.bit_length() - 1
    multipliers = flat.splitmix64(np.arange(num_levels + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    hashes = chunk.astype(np.uint32) * multipliers[-1]
    for level in range(num_levels):
        hashes = hashes[: -(1 << level)] * multipliers[level] + hashes[1 << level :]
    positions = flat.sliding_argmin(
        hashes,
        limits.anchors_per_window,
        (_WINDOWS_PER_STEP + limits.length).bit_length(),
    )
    change_indices = np.flatnonzero(flat.run_start_mask(positions))
    return offset + change_indices, offset + positions[change_indices].astype(np.int64)


def _anchor_hashes(data: bytes, positions: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of the `size` bytes at each position. `size` must be a power of two."""
    words = sliding_window_view(np.frombuffer(data, np.uint8), size)[positions].view(
        f"<u{min(size, 8)}"
    )
    return reduce(
        lambda acc, word: flat.splitmix64(acc + word),
        words.T,
        np.zeros(len(positions), np.uint64),
    )


class _BucketString(NamedTuple):
    """A string whose first `windows` suffixes belong to the bucket. `lead` is the anchor's byte offset in `text`."""

    bucket: int
    string: int
    text: bytes
    before: bytes
    lead: int
    windows: int
    has_copies: bool


def _scan_buckets(
    report: Callable, length: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    strings = chain.from_iterable(
        zip(*map(flat.values_of, batch.columns)) for batch in batches
    )
    rows = (
        (string.bucket, string.string, *values)
        for _, bucket in groupby(strings, itemgetter(0))
        for string, *values in report(
            _build_enhanced_suffix_arrays(_cap_duplicates(bucket), length)
        )
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), names)


def _cap_duplicates(bucket: Iterable[tuple]) -> list[_BucketString]:
    """Return a bucket's distinct strings, listing duplicated ones twice. A third copy would add no interval."""
    string_counts = [
        (_BucketString._make(row), count) for row, count in Counter(bucket).items()
    ]
    return [string for string, _ in string_counts] + [
        string for string, count in string_counts if count > 1 or string.has_copies
    ]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def _build_enhanced_suffix_arrays(
    strings: list[_BucketString], length: int
) -> Iterator[tuple[list, list]]:
    """Yield a bucket's sorted suffixes as (string, offset) with their maximal intervals, per distance to the anchor.

    Suffixes that share a window start at the same distance before the anchor, so each distance gets its
    own array. It can be left-diverse only at distances where strings start or diverge. The bytes from the
    anchor onward are sorted and compared once, and reused for all distances.
    """
    strings.sort(key=lambda string: string.text[string.lead :])
    anchor_suffixes = [string.text[string.lead :] for string in strings]
    anchor_lcp = cache(
        lambda i, j: _common_prefix_length(anchor_suffixes[i], anchor_suffixes[j])
    )
    prefixes = [string.before + string.text[: string.lead] for string in strings]
    distances = {
        _common_prefix_length(*pair)
        for pair in pairwise(sorted(prefix[::-1] for prefix in prefixes))
    }
    for distance in distances | {
        string.lead for string in strings if not string.before
    }:
        suffix_order = sorted(
            (prefix[len(prefix) - distance :], i)
            for i, (string, prefix) in enumerate(zip(strings, prefixes))
            if 0 <= string.lead - distance < string.windows
        )
        lcp = [
            distance + anchor_lcp(i, j) if prefix == next_prefix else 0
            for (prefix, i), (next_prefix, j) in pairwise(suffix_order)
        ]
        if max(lcp, default=0) < length:
            continue
        prev_bytes = [
            prefixes[i][-distance - 1] if len(prefixes[i]) > distance else None
            for _, i in suffix_order
        ]
        intervals = list(
            maximal_intervals(
                [size if size >= length else 0 for size in lcp], prev_bytes
            )
        )
        if intervals:
            yield [
                (strings[i], strings[i].lead - distance) for _, i in suffix_order
            ], intervals


def _windows_in_intervals(
    length: int, arrays: Iterator[tuple[list, list]]
) -> Iterator[tuple]:
    """Yield the suffixes of the outermost intervals with their window hash and preceding byte.

    Each suffix is yielded once, even though a duplicated string appears twice in the suffix array.
    """
    for suffixes, intervals in arrays:
        prev_low = len(suffixes)
        for low, high, _ in reversed(intervals):
            if high <= prev_low:
                string, offset = suffixes[low]
                window_hash = int.from_bytes(
                    xxhash.xxh64_digest(string.text[offset : offset + length]),
                    signed=True,
                )
                for string, offset in dict.fromkeys(suffixes[low:high]):
                    prev_byte = (
                        string.text[offset - 1 : offset] if offset else string.before
                    )
                    yield string, offset, window_hash, (
                        prev_byte[0] if prev_byte else DIVERSE
                    )
                prev_low = low


def _covered_spans(arrays: Iterator[tuple[list, list]]) -> Iterator[tuple]:
    """Return the span of each string covered by repeats. They all contain the anchor, so the span is contiguous."""
    spans: dict[_BucketString, tuple[int, int]] = {}
    for suffixes, intervals in arrays:
        max_lengths = [0] * len(suffixes)
        for low, high, length in reversed(intervals):
            max_lengths[low:high] = [length] * (high - low)
        for (string, offset), length in zip(suffixes, max_lengths):
            if length:
                start, end = spans.get(string, (offset, 0))
                spans[string] = min(start, offset), max(end, offset + length)
    return ((string, start, end) for string, (start, end) in spans.items())


def _remove_repeat_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in flat.split_batches(batches):
        data, text_starts = flat.flatten(batch["text"])
        rows, starts, ends = flat.merge_spans(
            *flat.explode_struct_lists(batch["spans"])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(text_starts) - 1,
                "spans": flat.to_list_array(
                    flat.to_struct_array(start=starts, end=ends), rows, len(batch)
                ),
                "kept": flat.remove_spans(
                    data,
                    text_starts,
                    text_starts[rows] + starts,
                    text_starts[rows] + ends,
                ),
            }
        )
