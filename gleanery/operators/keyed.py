"""Key-based deduplication, semi and anti joins, and sequential ID generation.

Deduplication by key always uses an aggregation rather than a window, so partial aggregation
reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from gleanery.operators.bloom import BloomFilter
from gleanery.operators.joins import fits_broadcast
from gleanery.session import stage

# `monotonically_increasing_id` stores the row index within its partition in the lower 33 bits.
_ROW_INDEX_BITS = 33


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`. The remaining columns break ties."""
    return _one_per_key(rows, key_cols, order_by, F.min)


def last_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by `order_by`. The remaining columns break ties."""
    return _one_per_key(rows, key_cols, order_by, F.max)


def _one_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = (name for name in rows.columns if name not in (*key_cols, *order_by))
    deduped_df = rows.groupBy(*key_cols).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduped_df.select(*key_cols, "_row.*").select(*rows.columns)


def thin_out_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Unlike the batch version, streaming `dropDuplicates` does no partial aggregation before its
    shuffle. Running this first prevents heavily duplicated rows from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names, False).aggregate(
                []
            ).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def anti_join_null_safe(
    rows: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`, using null-safe equality."""
    existing_keys_df = existing_df.select(
        *(col(name).alias(f"_stored_{name}") for name in key_cols)
    )
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"_stored_{name}")) for name in key_cols)
    )
    return rows.join(existing_keys_df, join_condition, "left_anti")


def semi_join_batch(rows: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in the staged `batch_df`. Few unmatched rows are shuffled at any batch size."""
    keys_df = batch_df.select(key)
    if fits_broadcast(keys_df):
        return rows.join(broadcast(keys_df), key, "left_semi").select(*rows.columns)
    return (
        BloomFilter.of(keys_df, [key])
        .passing(rows)
        .join(keys_df.hint("merge"), key, "left_semi")
        .select(*rows.columns)
    )


def anti_join_batch(rows: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is in the staged `batch_df`. Few unmatched rows are shuffled at any batch size."""
    keys_df = batch_df.select(key)
    if fits_broadcast(keys_df):
        return rows.join(broadcast(keys_df), key, "left_anti").select(*rows.columns)
    bloom = BloomFilter.of(keys_df, [key])
    return bloom.stopped(rows).unionByName(
        bloom.passing(rows).join(keys_df.hint("merge"), key, "left_anti")
    )


def with_row_address(rows: DataFrame) -> DataFrame:
    """Add `address`, a hash of the file path and row index that distinguishes even exact duplicates.

    This lets callers choose among wide rows using only narrow columns and fetch the full row in a later
    scan. Rows not read directly from a single Parquet scan have no row index, so they are staged first.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        metadata = None
    if (
        metadata is None
        or "row_index" not in rows.select(metadata).schema[0].dataType.names
    ):
        return with_row_address(stage(rows))
    return rows.withColumn(
        "address", xxhash64(metadata["file_path"], metadata["row_index"])
    )


def deduplicate_new_wide_rows(
    rows: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate the staged, wide `rows` by key and drop keys already in `existing_df`.

    Duplicate and existing keys are detected from the key columns alone. If they can be broadcast,
    the other rows pass through without a shuffle; otherwise all rows are shuffled once. Among
    duplicates, the row that sorts first is kept.
    """
    keys_df = rows.select(key, lit(False).alias("is_stored")).union(
        existing_df.select(key, lit(True))
    )
    conflicting_keys_df = stage(
        keys_df.groupBy(key)
        .agg(
            count_if(~col("is_stored")).alias("copies"),
            bool_or("is_stored").alias("known"),
        )
        .where(col("copies") > when(col("known"), 0).otherwise(1))
    )
    if not fits_broadcast(conflicting_keys_df):
        return anti_join_null_safe(first_per_key(rows, [key]), existing_df, [key])
    unique_df = rows.join(broadcast(conflicting_keys_df), key, "left_anti")
    duplicate_keys_df = broadcast(conflicting_keys_df.where(~col("known")))
    deduped_df = first_per_key(rows.join(duplicate_keys_df, key, "left_semi"), [key])
    return unique_df.unionByName(deduped_df).select(*rows.columns)


def with_serial_ids(
    rows: DataFrame, order_by: Sequence[str | Column], last_id: int, id_col: str = "id"
) -> DataFrame:
    """Assign sequential IDs from `last_id + 1`, sorted by `order_by`, without a global window.

    The rows are globally sorted and staged, which keeps their positions stable across task retries.
    Only the per-partition row counts are moved to a single partition.
    """
    indexed_df = stage(
        rows.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_task", shiftright("_place", _ROW_INDEX_BITS))
    offset = F.sum("count").over(Window.orderBy("_task")) - col("count")
    offsets_df = (
        indexed_df.groupBy("_task").count().select("_task", offset.alias("_before"))
    )
    serial_id = (
        col("_before")
        + col("_place").bitwiseAND(2**_ROW_INDEX_BITS - 1)
        + (last_id + 1)
    )
    return indexed_df.join(broadcast(offsets_df), "_task").select(
        serial_id.alias(id_col), *rows.columns
    )
