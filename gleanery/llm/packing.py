"""Pack documents into full training sequences with balanced compute cost.

With attention restricted to each document, a segment of `n` tokens costs `n + n**2 / parity`, where
`parity` is the length at which attention costs as much as all other layers combined. Sequences of equal
length can therefore vary widely in cost, and the most expensive one is the straggler in a training step.

Rows with a null `doc_id` are dropped, and duplicate ids keep the maximum text. Other columns are
ignored, texts are never truncated, and empty input produces no rows.
"""

import heapq
import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit, pmod, xxhash64

from gleanery.llm.batches import to_binary_array, concat_ranges, values_of
from gleanery.llm.corpus import select_texts, with_offsets
from gleanery.llm.tokens import Vocabulary, broadcast_encoder
from gleanery.session import stage


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    parity: float = 12288,
    pool: int = 4096,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per document segment.

    Returns `doc_id`, `start` (the segment's token offset in the document), `length`, `doc_tokens`,
    `sequence_id` (consecutive from 0), `offset` (contiguous from 0), `cost`, `ids` packed as `vocabulary.dtype`,
    and `ids_crc32`, which is computed over 32-bit ids regardless of dtype. Every token belongs to exactly one
    segment; a null or empty text produces only the end-of-document token.

    Documents are split at `capacity`, and the segments are hash-partitioned into pools of about `pool` segments.
    Each pool uses the minimum number of sequences, so it wastes less than one sequence. The result is
    independent of input partitioning.
    """
    segment_schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    split_documents = partial(
        _split_documents, broadcast_encoder(docs.sparkSession, vocabulary), capacity
    )
    segments_df = stage(select_texts(docs).mapInArrow(split_documents, segment_schema))
    num_pools = max(1, math.ceil(segments_df.count() / pool))
    segments_df = segments_df.withColumn(
        "pool", pmod(xxhash64("doc_id", "start"), lit(num_pools))
    )
    pool_sizes_df = segments_df.groupBy("pool").agg(
        ceil(F.sum("length") / capacity).alias("sequences")
    )
    pool_offsets_df = stage(with_offsets(pool_sizes_df, ["pool"], "sequences"))
    dtype = vocabulary.dtype

    def pack_pool(segments: pa.Table, pool_offsets: pa.Table) -> pa.Table:
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        assignments = assign_balanced_sequences(
            values_of(segments["length"]), capacity, parity
        )
        segment_idx, segment_offset, length, sequence_id, offset = np.array(
            list(assignments), np.int64
        ).T
        token_ids = [np.frombuffer(ids, dtype) for ids in values_of(segments["ids"])]
        token_slices = [
            token_ids[row][start:end]
            for row, start, end in zip(
                segment_idx, segment_offset, segment_offset + length
            )
        ]
        return pa.table(
            {
                "doc_id": segments["doc_id"].take(segment_idx),
                "start": segments["start"].to_numpy()[segment_idx] + segment_offset,
                "length": length,
                "ids_crc32": pa.array(
                    [zlib.crc32(ids.astype("<u4")) for ids in token_slices], pa.int64()
                ),
                "doc_tokens": segments["doc_tokens"].take(segment_idx),
                "sequence_id": sequence_id + pool_offsets["total_before"][0].as_py(),
                "offset": offset,
                "cost": sequence_cost(length, parity),
                "ids": pa.array([ids.tobytes() for ids in token_slices], pa.binary()),
            }
        )

    base_schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long"
    cogrouped = segments_df.groupBy("pool").cogroup(pool_offsets_df.groupBy("pool"))
    return cogrouped.applyInArrow(
        pack_pool, f"{base_schema}, offset long, cost double, ids binary"
    )


def sequence_cost(length: int | np.ndarray, parity: float) -> float | np.ndarray:
    return length + length * length / parity


def assign_balanced_sequences(
    lengths: Sequence[int], capacity: int, parity: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily assign each segment, longest first, to the lowest-cost sequence with enough free space.

    A segment that does not fit is split to fill the sequence with the most free space, and the remainder is
    requeued. Yields (segment index, offset in segment, tokens assigned, sequence id, offset in sequence).
    """
    pending = [(-length, segment_idx, 0) for segment_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    by_cost = [
        (0.0, sequence_id, 0)
        for sequence_id in range(math.ceil(sum(lengths) / capacity))
    ]
    too_full: list[tuple[int, float, int]] = []
    while pending:
        neg_length, segment_idx, segment_offset = heapq.heappop(pending)
        length = -neg_length
        while too_full and too_full[0][0] + length <= capacity:
            used, cost, sequence_id = heapq.heappop(too_full)
            heapq.heappush(by_cost, (cost, sequence_id, used))
        while by_cost and by_cost[0][2] + length > capacity:
            cost, sequence_id, used = heapq.heappop(by_cost)
            heapq.heappush(too_full, (used, cost, sequence_id))
        if by_cost:
            cost, sequence_id, used = heapq.heappop(by_cost)
        else:
            used, cost, sequence_id = heapq.heappop(too_full)
            available = capacity - used
            heapq.heappush(
                pending, (available - length, segment_idx, segment_offset + available)
            )
            length = available
        yield segment_idx, segment_offset, length, sequence_id, used
        heapq.heappush(
            by_cost, (cost + sequence_cost(length, parity), sequence_id, used + length)
        )


def _split_documents(
    encode: Callable, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, bounds in encode(batches):
        token_counts = np.diff(bounds)
        segment_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(segment_counts)), segment_counts)
        starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * capacity
        segment_bounds = np.append(bounds[rows] + starts, len(ids))
        columns = {
            "doc_id": doc_ids[rows],
            "start": starts,
            "length": np.diff(segment_bounds),
            "doc_tokens": token_counts[rows],
        }
        yield pa.record_batch(
            columns | {"ids": to_binary_array(ids, segment_bounds * ids.itemsize)}
        )
