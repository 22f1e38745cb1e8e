"""Detect benchmark contamination in a corpus using suffix arrays of the training documents.

The corpus is read in shards of a few megabytes and never shuffled. Each shard gets a suffix array
over its words, in which every suffix of every benchmark item is binary-searched. The benchmark
is sent to the tasks in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null
text has no words. Benchmark rows that share an `item_id` belong to one item; a null id is treated as "".

Rows with a null `doc_id` are dropped, and duplicate ids keep the greatest text. Other columns
are ignored, texts are never truncated, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from gleanery.llm.batches import (
    SPLIT_ON_PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    merge_spans,
    concat_ranges,
    split_batches,
    to_struct_array,
)
from gleanery.llm.corpus import iter_broadcast_blocks, select_texts, exclude_documents
from gleanery.session import stage

BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 4 << 20
# Sentinels: `_STOP` marks the end of a text or an out-of-vocabulary word in a shard; `_ITEM_END` ends a benchmark item.
_STOP, _ITEM_END = 0, -1


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document describing its overlap with the benchmark (`item_id`, `text`).

    A match is `window` or more consecutive words of an item, or the whole of a shorter item. Returns
    `doc_id`, `n_words`, `n_hit` (words inside a match), `longest_match` (in words), `items` (their ids
    as sorted strings) and `spans` (`start` and exclusive `end` of the matched words).
    """
    schema = (
        "doc_id long, n_words long, longest_match long, items array<string>,"
        "spans array<struct<start: long, end: long>>"
    )
    matches = _search_benchmark_blocks(
        docs, benchmark, block_bytes, partial(_matches_per_document, window), schema
    )
    merged_df = matches.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in ("n_words", "longest_match")),
        *(_sorted_union(name).alias(name) for name in ("items", "spans")),
    )
    n_hit = _covered_length(col("spans")).alias("n_hit")
    return merged_df.select(
        "doc_id", "n_words", n_hit, "longest_match", "items", "spans"
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return the documents with no benchmark match, preserving all columns."""
    return exclude_documents(
        docs,
        measure_contamination(docs, benchmark, window).where(col("longest_match") > 0),
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact corpus match starting at each word of the benchmark.

    Returns `item_id`, `position`, the match's `length`, and the `doc_id` and `start` of its first
    occurrence. Lengths and zero-based offsets are in words. Words absent from the corpus produce no row.
    """
    schema = "item_id string, position long, length long, doc_id long, start long"
    matches = _search_benchmark_blocks(
        docs, benchmark, block_bytes, _matches_per_suffix, schema
    )
    best = F.min(
        struct((-col("length")).alias("rank"), "length", "doc_id", "start")
    ).alias("best")
    key_cols = ("item_id", "position")
    return (
        matches.groupBy(*key_cols)
        .agg(best)
        .select(*key_cols, "best.length", "best.doc_id", "best.start")
    )


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    search_fn: Callable,
    schema: str,
) -> DataFrame:
    texts = select_texts(docs)
    items = benchmark.select(
        *(col(name).cast("string") for name in ("item_id", "text"))
    ).fillna("")
    row_bytes = octet_length("item_id") + octet_length("text") + 1
    blocks = iter_broadcast_blocks(
        items.distinct(), items.columns, row_bytes, block_bytes
    )
    block_results = (
        stage(texts.mapInArrow(partial(search_fn, _BenchmarkBlock(block)), schema))
        for block in blocks
    )
    return reduce(DataFrame.union, block_results)


def _sorted_union(array_col: str) -> Column:
    return sort_array(array_distinct(flatten(collect_list(array_col))))


def _covered_length(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        total = acc["total"] + end - greatest(acc["end"], span["start"])
        return struct(total.alias("total"), end.alias("end"))

    initial = struct(*(lit(0).cast("long").alias(name) for name in ("total", "end")))
    return aggregate(sorted_spans, initial, add_span)["total"]


class _BenchmarkBlock:
    """A benchmark block encoded as word ids. Suffix `s` starts at `ids[starts[s]]`."""

    def __init__(self, block: pa.Table):
        words = TokenizedTexts(block["text"].combine_chunks(), SPLIT_ON_PUNCTUATION)
        encoded = words.array().dictionary_encode()
        self.names = block["item_id"].combine_chunks().cast(pa.string())
        self.vocabulary = encoded.dictionary
        self.ids = np.insert(
            encoded.indices.to_numpy() + 1, words.bounds[1:], _ITEM_END
        )
        self.owners = words.owners()
        self.starts = np.arange(len(self.owners)) + self.owners
        self.positions = np.arange(len(self.owners)) - words.bounds[self.owners]
        self.lengths = words.counts


class _CorpusShard:
    """A batch of documents sorted by `doc_id`, encoded as word ids and indexed by a suffix array."""

    def __init__(self, batch: pa.RecordBatch, items: _BenchmarkBlock):
        batch = batch.sort_by("doc_id")
        words = TokenizedTexts(batch["text"], SPLIT_ON_PUNCTUATION)
        word_ids = (
            pc.index_in(words.array(), items.vocabulary).fill_null(_STOP - 1).to_numpy()
            + 1
        )
        self.doc_ids = batch["doc_id"].to_numpy()
        self.word_counts = words.counts
        self.text_starts = words.bounds + np.arange(len(words.bounds))
        self.ids = np.insert(word_ids, words.bounds[1:], _STOP)
        self.suffixes = build_suffix_array(self.ids)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in `ids` to row indices and word offsets."""
        rows = np.searchsorted(self.text_starts, positions, "right") - 1
        return rows, positions - self.text_starts[rows]

    def search(
        self, items: _BenchmarkBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length from 1, the benchmark suffixes still matching, and their suffix array ranges."""
        active = np.arange(len(items.starts))
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.suffixes))
        depth = 0
        while len(active):
            targets = items.ids[items.starts[active] + depth]
            low = self._first_from(targets, depth, low, high)
            high = self._first_from(targets + 1, depth, low, high)
            has_match = low < high
            active = active[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            yield depth, active, low, high

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.ids[self.suffixes[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def build_suffix_array(ids: np.ndarray) -> np.ndarray:
    """Build a suffix array over the positions of the positive `ids` using prefix doubling.

    Matches never cross a 0, so each 0 is a unique sentinel that sorts before all words. `ids` must end with 0.
    """
    order = np.flatnonzero(ids)
    rank = np.where(ids > 0, len(ids) + ids.astype(np.int64), np.arange(len(ids)))
    tied, step = np.arange(len(order)), 1
    while len(tied):
        positions = order[tied]
        keys = rank[positions] << 32 | rank[positions + step]
        key_order = np.argsort(keys)
        order[tied] = positions[key_order]
        is_run_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[order[tied]] = len(ids) + np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        step = 2 * step
    return order


def _matches_per_document(
    window: int, items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_lengths = np.minimum(items.lengths, window)[items.owners]
    for batch in split_batches(batches, _SHARD_BYTES):
        shard = _CorpusShard(batch, items)
        match_lengths = np.zeros(len(shard.ids), np.int64)
        pairs = [np.empty(0, np.int64)]
        for length, active, low, high in shard.search(items):
            is_match = min_lengths[active] <= length
            is_window = min_lengths[active] == length
            lows, first_indices = np.unique(low[is_match], return_index=True)
            match_lengths[
                shard.suffixes[
                    concat_ranges(lows, high[is_match][first_indices] - lows)
                ]
            ] = length
            pairs += _find_row_item_pairs(
                shard, low[is_window], high[is_window], items.owners[active[is_window]]
            )
        pairs = np.unique(np.concatenate(pairs))
        rows, starts = shard.locate(np.flatnonzero(match_lengths))
        lengths = match_lengths[match_lengths > 0]
        longest = np.zeros(len(batch), np.int64)
        np.maximum.at(longest, rows, lengths)
        rows, starts, ends = merge_spans(rows, starts, starts + lengths)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "n_words": shard.word_counts,
                "longest_match": longest,
                "items": to_list_array(
                    items.names.take(pairs & 0xFFFFFFFF), pairs >> 32, len(batch)
                ),
                "spans": to_list_array(
                    to_struct_array(start=starts, end=ends), rows, len(batch)
                ),
            }
        )


def _find_row_item_pairs(
    shard: _CorpusShard, low: np.ndarray, high: np.ndarray, item_indices: np.ndarray
) -> list[np.ndarray]:
    """Pair each item with the rows that contain one of its windows, packed as `row << 32 | item`."""
    pairs = []
    for item, start, count in zip(
        *np.unique(item_indices, return_index=True, return_counts=True)
    ):
        lows, first_indices = np.unique(low[start : start + count], return_index=True)
        rows, _ = shard.locate(
            shard.suffixes[concat_ranges(lows, high[start + first_indices] - lows)]
        )
        pairs.append(np.unique(rows) << 32 | item)
    return pairs


def _matches_per_suffix(
    items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    longest, doc_ids, starts = np.zeros((3, len(items.starts)), np.int64)
    for batch in split_batches(batches, _SHARD_BYTES):
        shard = _CorpusShard(batch, items)
        lengths = np.zeros_like(longest)
        ranges = np.zeros((len(longest), 2), np.int64)
        for length, active, low, high in shard.search(items):
            lengths[active], ranges[active, 0], ranges[active, 1] = length, low, high
        unique_ranges, inverse = np.unique(ranges, axis=0, return_inverse=True)
        earliest = np.minimum.reduceat(
            np.append(shard.suffixes, 0), unique_ranges.ravel()
        )[::2]
        rows, offsets = shard.locate(earliest[inverse])
        is_better = (lengths > longest) | (lengths == longest) & (
            shard.doc_ids[rows] < doc_ids
        )
        longest[is_better], doc_ids[is_better], starts[is_better] = (
            lengths[is_better],
            shard.doc_ids[rows][is_better],
            offsets[is_better],
        )
    columns = {
        "item_id": items.names.take(items.owners),
        "position": items.positions,
        "length": longest,
    }
    yield pa.record_batch(columns | {"doc_id": doc_ids, "start": starts}).filter(
        longest > 0
    )
