"""Write token sequences to shards in training order.

A keyed permutation assigns each sequence a slot without a lookup table or a global sort. Each shard
stores a range of slots as fixed-size records, so a reader scans the files sequentially and needs only
a slot number to resume.
"""

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from gleanery.errors import DataQualityError, ConcurrentWriteError
from gleanery.functions.binding import evaluate_once
from gleanery.llm.batches import (
    to_binary_array,
    run_start_mask,
    to_list_array,
    splitmix64,
    values_of,
)
from gleanery.llm.files import locate
from gleanery.llm.tokens import Vocabulary
from gleanery.session import stage_result
from gleanery.sources.filesystem import Folder

MANIFEST_FILE = "manifest.json"
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Layout:
    """The shard layout stored in the manifest. Slot `s` is record `s % per_shard` of shard `s // per_shard`."""

    run: str
    sequences: int
    length: int
    dtype: str
    pad_id: int
    per_shard: int

    @property
    def stride(self) -> int:
        return self.length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.per_shard)

    def file_of(self, shard: int) -> str:
        return f"{self.run}/shard-{shard:08d}.bin"


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map `indices` in `[0, count)` to slots using the permutation seeded by `key`.

    A Feistel network permutes a domain sized to the next even power of two, which is under four times
    `count`. Out-of-range results are permuted again until they are in range (cycle-walking).
    """
    half_bits = np.uint64(max(1, math.ceil((count - 1).bit_length() / 2)))
    low_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.blake2b(key.encode(), digest_size=8 * _FEISTEL_ROUNDS).digest(), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & low_mask
        for round_key in round_keys:
            left, right = right, left ^ splitmix64(right ^ round_key) & low_mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


def write_shards(
    chunks: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    key: str,
    length: int = 2048,
    per_shard: int = 4096,
    num_passes: int = 2,
) -> DataFrame:
    """Write the stored output of `packing.pack` to `output_dir`, padding sequences with the end token.

    Returns an index with one row per sequence: `slot`, `sequence_id`, `shard`, `byte_offset`,
    `n_tokens` (excluding padding), the `crc32` of its record and its `doc_ids` in order. Chunks are
    deduplicated, and chunks with a null field are dropped. Empty input produces a manifest with no shards.

    Each shard is committed by a rename, so task retries are idempotent. The manifest is written last, so an
    interrupted run publishes nothing. Raises `ConcurrentWriteError` if a manifest already exists. Each of the
    `num_passes` passes reads all chunks but shuffles only those for its shards, so more passes use less disk.
    """
    target = Folder(chunks.sparkSession, output_dir)
    if target.has(MANIFEST_FILE):
        raise ConcurrentWriteError(f"{target.path} already holds shards")
    chunks = chunks.select("sequence_id", "offset", "doc_id", "ids").dropna()
    distinct_ids = chunks.select("sequence_id").distinct()
    count, min_id, max_id = distinct_ids.agg(
        F.count("*"), F.min("sequence_id"), F.max("sequence_id")
    ).first()
    if count and (min_id, max_id) != (0, count - 1):
        raise DataQualityError("the sequences must be numbered from 0 without gaps")
    layout = Layout(
        uuid.uuid4().hex,
        count,
        length,
        vocabulary.dtype.str,
        vocabulary.end_id,
        per_shard,
    )
    root = target.path

    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), count, key))

    def write_group(shard_chunks: pa.Table) -> pa.Table:
        return _write_shard(root, layout, shard_chunks)

    chunks_with_slot = chunks.withColumn(
        "slot", evaluate_once(assign_slots("sequence_id"))
    )
    chunks_with_shard = chunks_with_slot.withColumn(
        "shard", expr(f"int(slot div {per_shard})")
    )
    schema = "slot long, sequence_id long, shard int, byte_offset long, n_tokens long, crc32 long"
    shards_per_pass = max(math.ceil(layout.shards / num_passes), 1)

    def write_shard_range(first_shard: int) -> DataFrame:
        pass_chunks = chunks_with_shard.where(
            col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        )
        by_shard = pass_chunks.repartitionById(shards_per_pass, "shard").groupBy(
            "shard"
        )
        return by_shard.applyInArrow(write_group, f"{schema}, doc_ids array<long>")

    pass_starts = range(0, max(layout.shards, 1), shards_per_pass)
    indexes = [
        stage_result(chunks.sparkSession, partial(write_shard_range, start))
        for start in pass_starts
    ]
    if not target.create_text(MANIFEST_FILE, json.dumps(asdict(layout))):
        raise ConcurrentWriteError(f"{target.path} already holds shards")
    return reduce(DataFrame.union, indexes)


def read_shards(spark: SparkSession, input_dir: str, first_slot: int = 0) -> DataFrame:
    """Read each `slot` from `first_slot` onward with its padded `ids`. Earlier records are not read."""
    source = Folder(spark, input_dir)
    root = source.path
    layout = Layout(**json.loads(source.read_text(MANIFEST_FILE)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in values_of(batch["id"])):
            shard_start = shard * layout.per_shard
            slots = np.arange(
                max(shard_start, first_slot),
                min(shard_start + layout.per_shard, layout.sequences),
            )
            if len(slots):
                file_system, path = locate(f"{root}/{layout.file_of(shard)}")
                with file_system.open_input_file(path) as file:
                    records = file.read_at(
                        len(slots) * layout.stride,
                        (slots[0] - shard_start) * layout.stride,
                    )
                token_ids = to_binary_array(
                    records, np.arange(len(slots) + 1) * layout.stride
                )
                yield pa.record_batch({"slot": slots, "ids": token_ids})

    return spark.range(first_slot // layout.per_shard, layout.shards).mapInArrow(
        read_partition, "slot long, ids binary"
    )


def _write_shard(root: str, layout: Layout, chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by(
        [("slot", "ascending"), ("offset", "ascending"), ("doc_id", "ascending")]
    )
    chunks = chunks.filter(
        run_start_mask(chunks["slot"].to_numpy(), chunks["offset"].to_numpy())
    )
    rows = chunks["slot"].to_numpy() % layout.per_shard
    records = np.full((rows[-1] + 1, layout.length), layout.pad_id, layout.dtype)
    token_counts = np.zeros(len(records), np.int64)
    for row, offset, token_bytes in zip(
        rows, values_of(chunks["offset"]), values_of(chunks["ids"])
    ):
        token_ids = np.frombuffer(token_bytes, layout.dtype)
        records[row, offset : offset + len(token_ids)] = token_ids
        token_counts[row] += len(token_ids)

    file_system, path = locate(f"{root}/{layout.file_of(chunks['shard'][0].as_py())}")
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path) as file:
        file.write(pa.py_buffer(records))
    file_system.move(temp_path, path)

    sequences = chunks.select(["slot", "sequence_id", "shard"]).filter(
        run_start_mask(rows)
    )
    return pa.table(
        dict(zip(sequences.column_names, sequences.columns))
        | {
            "byte_offset": np.arange(len(records)) * layout.stride,
            "n_tokens": token_counts,
            "crc32": np.fromiter(map(zlib.crc32, records), np.int64),
            "doc_ids": to_list_array(
                chunks["doc_id"].combine_chunks(), rows, len(records)
            ),
        }
    )
