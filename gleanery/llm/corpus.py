"""DataFrame helpers shared by the operators."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, to_json

from gleanery.operators.bloom import BloomFilter
from gleanery.operators.joins import broadcast_if_small
from gleanery.operators.ordered import with_preceding_sum
from gleanery.session import prepare_for_python_tasks, stage


def read(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `content_col` for each non-null `key`.

    Only the key column is shuffled unless there are duplicates.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where(col("count") > 1).isEmpty():
        return df
    packed_df = df.select(key, content_col, struct("*").alias("row"))
    max_row = max_by("row", struct(content_col, to_json("row")))
    return packed_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated by `doc_id`, with null texts replaced by empty strings."""
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    return prepare_for_python_tasks(texts.fillna({"text": ""}))


def join_texts(
    texts: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join texts to a staged table with one row per `doc_id`. Texts are shuffled only if that table is large."""
    return texts.join(broadcast_if_small(annotations), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_df`, preserving all columns.

    Only Bloom filter hits go through the anti join, so most texts are not shuffled.
    """
    docs = deduplicate_by_key(docs)
    ids = stage(excluded_df.select("doc_id"))
    bloom = BloomFilter.of(ids, ["doc_id"])
    false_positives = bloom.passing(docs).join(
        broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], "left_anti"
    )
    return bloom.stopped(docs).union(false_positives)


def with_offsets(df: DataFrame, order_by: Sequence[str], size_col: str) -> DataFrame:
    """Add `total_before`, the sum of `size_col` over all preceding rows. `order_by` must have no ties."""
    return with_preceding_sum(
        df.withColumn("_all", lit(0)), "_all", order_by, size_col
    ).drop("_all")


def iter_broadcast_blocks(
    df: DataFrame, order_by: Sequence[str], row_size: Column, limit: int
) -> Iterator[pa.Table]:
    """Yield query rows in blocks small enough to broadcast. Empty input yields one empty block.

    The total `row_size` of a block, excluding its last row, is at most `limit`.
    """
    sized_df = df.withColumn("_size", row_size.cast("long"))
    total_size = sized_df.agg(F.sum("_size")).first()[0] or 0
    if total_size <= limit:
        yield df.toArrow()
        return
    offsets_df = stage(with_offsets(sized_df, order_by, "_size"))
    for block in range(math.ceil(total_size / limit)):
        in_block = col("total_before").between(block * limit, (block + 1) * limit - 1)
        if table := offsets_df.where(in_block).select(*df.columns).toArrow():
            yield table
