"""Shuffle many small records by packing them into binary blocks, one block per row.

Spark takes about as long to shuffle a row of a few numbers as a row of a few hundred. Records bound for the same
bucket (`address`) are therefore packed together, and the receiving task processes the whole bucket at once.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gleanery.llm import batches as flat
from gleanery.operators.joins import measure

SHUFFLE_BLOCK_SCHEMA = "address long, records binary"

# Parquet is read in batches of thousands of rows, so limit each row to a few kilobytes.
_RECORDS_PER_BLOCK = 128
_SOURCE_BYTES_PER_BUCKET = 4 << 20
_BUCKETS_PER_TASK = 4


def addresses_for(source: DataFrame) -> int:
    """Return the number of buckets for records derived from `source`, scaled to keep bucket size bounded."""
    num_partitions = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(measure(source) / _SOURCE_BYTES_PER_BUCKET),
        _BUCKETS_PER_TASK * num_partitions,
    )


def pack_shuffle_blocks(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records, already sorted by bucket id, into `SHUFFLE_BLOCK_SCHEMA` rows."""
    block_starts = np.flatnonzero(
        flat.run_start_mask(bucket_ids, np.arange(len(records)) // _RECORDS_PER_BLOCK)
    )
    byte_offsets = np.append(block_starts, len(records)) * records.itemsize
    columns = {
        "address": bucket_ids[block_starts].astype(np.int64),
        "records": flat.to_binary_array(records.view(np.uint8), byte_offsets),
    }
    return pa.record_batch(columns)


def shuffle_and_map(
    blocks_df: DataFrame,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle blocks by `address` and apply `func`. Each call receives all blocks of a few buckets."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in flat.rebatch_by_key(
            flat.split_batches(batches, column="records"), "address"
        ):
            yield from func(blocks)

    return (
        blocks_df.repartition("address")
        .sortWithinPartitions("address")
        .mapInArrow(map_partition, schema)
    )
