"""Helpers for vectorized processing of Arrow text batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_split_table(separators: Iterable[int], lower: bool = True) -> bytes:
    """Build a `TokenizedTexts` translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256)).lower() if lower else bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE = b" \t\n\v\f\r"
SPLIT_ON_WHITESPACE = build_split_table(WHITESPACE)
SPLIT_ON_PUNCTUATION = build_split_table(
    code for code in range(128) if not chr(code).isalnum()
)
SPLIT_ON_NON_LETTERS = build_split_table(
    code for code in range(128) if not chr(code).isalpha()
)


class TokenizedTexts:
    """A batch of texts tokenized into words, indexed consecutively across the batch.

    Text `t` covers word indices `bounds[t]` to `bounds[t + 1]` (exclusive). `starts` and `ends` are the
    words' byte offsets in `data`, where the texts begin at `text_starts`. `offsets` are the words' byte
    offsets in `joined`, where each word is followed by one space.
    """

    def __init__(self, texts: pa.Array, split_table: bytes):
        self.data, self.text_starts = flatten(texts)
        normalized = np.frombuffer(self.data.translate(split_table), np.uint8)
        keep_mask = normalized != _SPACE
        word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        keep_mask[self.ends] = True
        self.joined = normalized[keep_mask].tobytes()
        self.offsets = sizes_to_offsets(self.ends - self.starts + 1)

    def array(self) -> pa.Array:
        """Return all words as a binary array, each with its trailing space."""
        return to_binary_array(self.joined, self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_words(self.array())


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, values_of(encoded.dictionary)), np.uint64
    )
    return dictionary_hashes[encoded.indices.to_numpy()]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split on row boundaries into non-empty batches with about `target_bytes` bytes in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_points = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // target_bytes)
        )
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables, flushing once `target_rows` rows are buffered."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.Table]:
    """Yield non-empty tables that keep consecutive rows with the same numeric key in `column` together.

    Each table holds at most one input batch plus one run of equal keys.
    """
    buffer = []
    for batch in filter(len, batches):
        last_run_start = np.flatnonzero(run_start_mask(batch[column].to_numpy()))[-1]
        if last_run_start or buffer and buffer[-1][column][0] != batch[column][0]:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_run_start)])
            buffer = []
        buffer.append(batch.slice(last_run_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def sum_by_key(
    batches: Iterable[pa.RecordBatch], max_rows: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Sum the last column grouped by the other columns, buffering about `max_rows` rows at a time.

    A key can be emitted more than once only if there are more than `max_rows / 2` distinct keys.
    """

    def aggregate(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        *key_cols, value_col = columns = buffer[0].schema.names
        table = (
            pa.Table.from_batches(buffer)
            .group_by(key_cols, use_threads=False)
            .aggregate([(value_col, "sum")])
        )
        return (
            table.select([*key_cols, f"{value_col}_sum"])
            .rename_columns(columns)
            .to_batches()
        )

    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows > max_rows:
            buffer = aggregate(buffer)
            num_rows = sum(map(len, buffer))
            if 2 * num_rows > max_rows:
                yield from buffer
                buffer, num_rows = [], 0
    if buffer:
        yield from aggregate(buffer)


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by a space, and return the bytes and the text offsets."""
    byte_strings = values_of(texts.cast(pa.large_binary()).fill_null(b""))
    return b" ".join([*byte_strings, b""]), sizes_to_offsets(
        [len(text) + 1 for text in byte_strings]
    )


def values_of(array: pa.Array) -> list:
    """Convert a flat array with no nulls to a list, several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between consecutive byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_array(
    array: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into a flat array of `dtype` values and the row offsets into it."""
    sizes = pc.binary_length(array).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(values_of(array)), dtype), sizes_to_offsets(sizes)


def to_list_array(values: pa.Array, row_indices: np.ndarray, num_rows: int) -> pa.Array:
    """Group `values` into `num_rows` lists by `row_indices`, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def explode_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Explode lists of numeric structs into an array of parent row indices followed by one array per field."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row, returning them sorted by row and start."""
    row_prefix = row_indices.astype(np.int64) << 32
    starts = np.sort(row_prefix + starts)
    ends = np.sort(row_prefix + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_span] >> 32,
        starts[is_new_span] & 0xFFFFFFFF,
        ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def remove_spans(
    data: bytes, text_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts in flattened `data` with the given spans removed. Spans must be sorted and disjoint."""
    keep_mask = np.ones(len(data), bool)
    keep_mask[text_starts[1:] - 1] = False
    for start, end in zip(starts.tolist(), ends.tolist()):
        keep_mask[start:end] = False
    bytes_removed = sizes_to_offsets(ends - starts)[
        np.searchsorted(starts, text_starts)
    ] + np.arange(len(text_starts))
    return to_binary_array(
        np.frombuffer(data, np.uint8)[keep_mask], text_starts - bytes_removed
    )


def iter_span_bytes(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each span of `data`."""
    hashes = map(
        xxhash.xxh64_intdigest, iter_span_bytes(data, starts, ends), repeat(seed)
    )
    return np.fromiter(hashes, np.uint64, len(starts))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixing function to uint64 values. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * int(_HASH_MULTIPLIER) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size`-word shingle starting at each word. Callers must skip shingles that cross a text boundary."""
    shingles = hashes.copy()
    for step in range(1, size):
        shingles *= _HASH_MULTIPLIER
        shingles[:-step] += hashes[step:]
    return shingles


def sliding_argmin(
    hashes: np.ndarray, window_size: int, index_bits: int = 32
) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `window_size` unsigned hashes.

    The lowest `index_bits` bits of each hash are ignored and must be wide enough to hold any index.
    """
    index_mask = hashes.dtype.type((1 << index_bits) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=hashes.dtype)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & index_mask).view(f"i{hashes.itemsize}")
