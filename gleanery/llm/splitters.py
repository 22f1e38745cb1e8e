"""Range partitioning of documents into shards of nearly equal size, using sampled splitters.

1. Sample records in proportion to their size and use their keys as *splitters* (range boundaries).
2. Compute the exact size of each *range* between splitters.
3. Resample only the oversized ranges, and repeat until none remain. A range is oversized if it is too
   large for one task or contains a quantile that is too far from both of its boundaries (Harsh, Kale
   and Solomonik, "Histogram Sort with Sampling", 2019).
4. Use the splitter nearest to each quantile as a shard boundary.

Planning uses only keys and sizes, so the texts are shuffled once. Records with the same key stay together
when shard balance allows, and are otherwise split by `doc_id`, so a hot key spans several shards.

Null text is treated as empty, rows with a null `doc_id` are dropped, and duplicate ids are resolved by
keeping the maximum text. Other columns are preserved, except `size`, `shard` and `slot`, which are
overwritten. Texts are never split, and empty input produces an empty result.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    least,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from gleanery.llm import batches as flat
from gleanery.llm.corpus import deduplicate_by_key
from gleanery.session import stage

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD = 8

_LEAST_ID = np.iinfo(np.int64).min
_GREATEST_ID = np.iinfo(np.int64).max
_SAMPLES_PER_QUANTILE = 32
_SAMPLES_PER_FILE = 4
# Files grow beyond their target size to stay within this limit, which also bounds the number of splitters.
_MAX_FILES = 1 << 17


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for the number of shards, their balance and the target file size.

    Each shard is within `tolerance` of the mean shard size, unless individual records exceed that margin.
    Each task, and each output file, covers at most about `file_bytes` of a single shard.
    """

    shards: int
    tolerance: float = 0.01
    file_bytes: int = 256 << 20

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError("there must be at least one shard")


def assign_shards(
    docs: DataFrame, config: ShardingConfig, key: Column | None = None
) -> DataFrame:
    """Add each document's `size`, zero-based `shard` and `slot` (consecutive zero-based position in the shard).

    Shards and slots are ordered by `key`, then `doc_id`. The key is an integer or a string, and nulls sort first.
    It defaults to a hash of the text, which mixes sources and keeps identical texts adjacent. No shard is
    empty unless there are fewer documents than shards. The result is independent of input order.
    """
    docs = deduplicate_by_key(docs).drop("size", "shard", "slot")
    text = coalesce(col("text").cast("string"), lit(""))
    records = docs.select(
        _to_sort_key(docs, xxhash64(text) if key is None else key).alias("key"),
        col("doc_id").cast("long"),
        (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        struct("*").alias("row"),
    )
    splitters, layout = _plan_shard_ranges(stage(records.drop("row")), config)
    assigned_df = records.withColumn("place", splitters.lookup(layout)).select(
        *records.columns, "place.*"
    )
    file_window = Window.partitionBy("shard", "file").orderBy("key", "doc_id")
    slot = col("first_slot") + row_number().over(file_window) - 1
    partitioned_df = assigned_df.repartitionById(int(layout["file"][-1]) + 1, "file")
    return partitioned_df.select("row.*", "size", "shard", slot.alias("slot"))


def write_sharded(
    docs: DataFrame, output_dir: str, config: ShardingConfig, key: Column | None = None
) -> DataFrame:
    """Write the result of `assign_shards` as Parquet and return a DataFrame that reads it back.

    `output_dir` must not exist yet. Each shard is written to a `shard=<n>` partition directory,
    with files numbered in slot order.
    """
    sharded_df = assign_shards(docs, config, key)
    sharded_df.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


@dataclass(frozen=True)
class _Splitters:
    """Ascending (key, id) boundaries. Range `r` spans splitter `r - 1` (inclusive) to splitter `r` (exclusive)."""

    keys: np.ndarray
    ids: np.ndarray

    def ranges_of(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        low, high = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        while len(unresolved := np.flatnonzero(low < high)):
            mid = (low[unresolved] + high[unresolved]) >> 1
            search_right = self.ids[mid] <= ids[unresolved]
            low[unresolved[search_right]], high[unresolved[~search_right]] = (
                mid[search_right] + 1,
                mid[~search_right],
            )
        return low

    def lookup(self, values_by_range: dict[str, np.ndarray]) -> Column:
        """Return a struct column with each array's value for the range containing the row's `key` and `doc_id`."""
        values = flat.to_struct_array(**values_by_range)
        spark_types = {
            np.dtype("i4"): "int",
            np.dtype("i8"): "long",
            np.dtype("f8"): "double",
        }

        @arrow_udf(
            ", ".join(
                f"{name} {spark_types[array.dtype]}"
                for name, array in values_by_range.items()
            )
        )
        def lookup_range_values(keys: pa.Array, ids: pa.Array) -> pa.Array:
            return values.take(
                self.ranges_of(keys.to_numpy(zero_copy_only=False), ids.to_numpy())
            )

        return lookup_range_values("key", "doc_id")

    def around(self, sample: pa.Table, has_one_key: np.ndarray) -> "_Splitters":
        """Return a copy with splitters added before and after each sampled key.

        In ranges with only one key, the splitters are added around the sampled record's id instead.
        """
        keys = sample["key"].to_numpy()
        ids = sample["doc_id"].to_numpy()
        split_by_id = has_one_key[self.ranges_of(keys, ids)]
        lower_ids = np.where(split_by_id, ids, _LEAST_ID)
        upper_ids = np.where(
            split_by_id, np.minimum(ids, _GREATEST_ID - 1) + 1, _GREATEST_ID
        )
        keys = np.concatenate([self.keys, keys, keys])
        ids = np.concatenate([self.ids, lower_ids, upper_ids])
        order = np.lexsort([ids, np.unique(keys, return_inverse=True)[1]])
        order = order[flat.run_start_mask(keys[order], ids[order])]
        return _Splitters(keys[order], ids[order])


@dataclass(frozen=True)
class _Ranges:
    """Per-range statistics: row count, total weight and whether there is only one distinct key."""

    rows: np.ndarray
    weights: np.ndarray
    has_one_key: np.ndarray

    @staticmethod
    def measure(records: DataFrame, splitters: _Splitters) -> "_Ranges":
        range_ids = np.arange(len(splitters.ids) + 1)
        grouped = records.groupBy(splitters.lookup({"range": range_ids})["range"])
        stats = grouped.agg(
            F.count("*"), F.sum("weight"), F.min("key") == F.max("key")
        ).toArrow()
        dense_stats = np.zeros((3, len(range_ids)), np.int64)
        dense_stats[:, stats[0].to_numpy()] = [
            column.to_numpy() for column in stats.columns[1:]
        ]
        return _Ranges(dense_stats[0], dense_stats[1], dense_stats[2] == 1)

    def nearest_cuts(
        self, quantiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each quantile's range index, nearest boundary and distance to that boundary.

        A boundary is identified by the number of ranges that precede it.
        """
        offsets = flat.sizes_to_offsets(self.weights)
        range_ids = np.searchsorted(offsets[1:-1], quantiles, "right")
        lower_gap = quantiles - offsets[range_ids]
        upper_gap = offsets[range_ids + 1] - quantiles
        return (
            range_ids,
            range_ids + (upper_gap < lower_gap),
            np.minimum(lower_gap, upper_gap),
        )


def _to_sort_key(docs: DataFrame, key: Column) -> Column:
    """Cast the key to long or binary, so that Spark and NumPy sort it identically."""
    if isinstance(docs.select(key).schema[0].dataType, IntegralType):
        return coalesce(key.cast("long"), lit(int(_LEAST_ID)))
    return coalesce(key.cast("string"), lit("")).cast("binary")


def _with_weight(records: DataFrame, num_shards: int) -> DataFrame:
    """Add `weight`: `size` capped at the target shard size, so oversized records do not cause empty shards."""
    remaining_size, max_size = records.agg(F.sum("size"), F.max("size")).first()
    if not remaining_size or max_size * num_shards <= remaining_size:
        return records.withColumn("weight", col("size"))
    for (size,) in records.select("size").orderBy(desc("size")).take(num_shards - 1):
        if size * num_shards > remaining_size:
            remaining_size = remaining_size - size
            num_shards = num_shards - 1
    return records.withColumn(
        "weight", least("size", lit(max(remaining_size // num_shards, 1)))
    )


def _plan_shard_ranges(
    records: DataFrame, config: ShardingConfig
) -> tuple[_Splitters, dict[str, np.ndarray]]:
    """Refine the splitters until no range is oversized, and return them with the shard and file layout."""
    records = _with_weight(records, config.shards)
    splitters = _Splitters(np.zeros(0, np.int64), np.zeros(0, np.int64))
    for iteration in count():
        ranges = _Ranges.measure(records, splitters)
        total_weight = int(ranges.weights.sum())
        shard_weight = total_weight / config.shards
        file_weight = max(config.file_bytes, total_weight // _MAX_FILES)
        range_ids, boundaries, errors = ranges.nearest_cuts(
            shard_weight * np.arange(1, config.shards)
        )
        unresolved_counts = np.bincount(
            range_ids[2 * errors > config.tolerance * shard_weight],
            minlength=len(ranges.rows),
        )
        sample_counts = (
            _SAMPLES_PER_QUANTILE * unresolved_counts
            + _SAMPLES_PER_FILE * (2 * ranges.weights // file_weight)
        )
        sample_counts[ranges.rows < 2] = 0
        if not sample_counts.any():
            return splitters, _layout(ranges, boundaries, file_weight)
        sample_rate = splitters.lookup(
            {"rate": sample_counts / np.maximum(ranges.weights, 1)}
        )["rate"]
        uniform_hash = (
            shiftrightunsigned(xxhash64("doc_id", lit(iteration)), 11) / 2.0**53
        )
        sample = records.where(uniform_hash < sample_rate * col("weight")).select(
            "key", "doc_id"
        )
        splitters = splitters.around(sample.toArrow(), ranges.has_one_key)


def _layout(
    ranges: _Ranges, boundaries: np.ndarray, file_weight: int
) -> dict[str, np.ndarray]:
    """Return each range's `shard` and `file`, and that file's `first_slot`.

    Adjacent ranges in a shard are packed into the same file while they fit within `file_weight`.
    """
    shard_ids = np.searchsorted(boundaries, np.arange(len(ranges.rows)), "right")
    is_file_start = flat.run_start_mask(shard_ids)
    current_weight = 0
    for i, weight in enumerate(ranges.weights.tolist()):
        is_file_start[i] |= (
            current_weight > 0 and weight > 0 and current_weight + weight > file_weight
        )
        current_weight = weight if is_file_start[i] else current_weight + weight
    file_ids = np.cumsum(is_file_start) - 1
    row_offsets = flat.sizes_to_offsets(ranges.rows)
    first_slots = (
        row_offsets[:-1][is_file_start][file_ids]
        - row_offsets[np.append(0, boundaries)][shard_ids]
    )
    return {
        "shard": shard_ids.astype(np.int32),
        "file": file_ids.astype(np.int32),
        "first_slot": first_slots,
    }
