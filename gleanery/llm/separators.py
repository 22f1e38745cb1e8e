"""Count the tokens in each document of flat, unindexed token files.

Files are split into blocks that are read in parallel, so even a single large file uses the whole cluster.
Each block sees only its own document boundaries. A prefix scan over one summary row per block then
supplies the number of preceding documents and the end offset of the last one, which may be many blocks back.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    when,
)

from gleanery.errors import DataQualityError
from gleanery.llm.files import locate
from gleanery.operators.joins import broadcast_if_small
from gleanery.session import stage

_BLOCKS_PER_TASK = 16


def document_lengths(
    spark: SparkSession,
    input_dir: str,
    end_id: int,
    dtype: np.dtype | str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return one row per document for the files in `input_dir` that match `pattern`.

    The columns are `file`, `ordinal` and `start` within the file (both 0-based), `n_tokens` including the
    end token, and `is_ended`. Two consecutive end tokens delimit an empty document. Tokens after a file's
    last end token form an unterminated document. An empty file produces no rows; a file truncated
    mid-token raises `DataQualityError`.
    """
    dtype = np.dtype(dtype)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    files = stage(
        listing.select(col("path").alias("file"), "length").where(col("length") > 0)
    )
    first_truncated = F.min(when(col("length") % dtype.itemsize > 0, col("file")))
    truncated_file, total_bytes = files.agg(first_truncated, F.sum("length")).first()
    if truncated_file:
        raise DataQualityError(f"{truncated_file} ends in the middle of a token")

    num_tokens = expr(f"length div {dtype.itemsize}")
    block_starts = sequence(lit(0).cast("long"), num_tokens - 1, lit(block_tokens))
    blocks = files.select(
        "file", num_tokens.alias("size"), explode(block_starts).alias("first")
    )
    num_tasks = math.ceil(
        (total_bytes or 0) / dtype.itemsize / block_tokens / _BLOCKS_PER_TASK
    )
    block_summaries = stage(
        blocks.repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ).mapInArrow(
            partial(_find_document_ends, end_id, dtype, block_tokens),
            "file string, first long, documents long, last_end long, is_cut boolean, ends array<long>",
        )
    )

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_summaries.select(
        "file",
        "first",
        coalesce(F.sum("documents").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_blocks), lit(0)).alias("end_before"),
    )
    blocks_with_offsets = block_summaries.join(
        broadcast_if_small(stage(block_offsets)), ["file", "first"]
    )
    document_ends = blocks_with_offsets.select(
        "*", posexplode("ends").alias("place", "end")
    )
    start = coalesce(get("ends", col("place") - 1), "end_before")
    return document_ends.select(
        "file",
        (col("documents_before") + col("place")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (~col("is_cut") | (col("end") < col("last_end"))).alias("is_ended"),
    )


def _find_document_ends(
    end_id: int, dtype: np.dtype, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a summary of each block in which a document ends, with exclusive end offsets relative to the file."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        start = block["first"]
        stop = min(block["first"] + block_tokens, block["size"])
        file_system, path = locate(block["file"])
        with file_system.open_input_file(path) as file:
            token_ids = np.frombuffer(
                file.read_at((stop - start) * dtype.itemsize, start * dtype.itemsize),
                dtype,
            )
        is_end = token_ids == end_id
        is_unterminated = stop == block["size"] and not is_end[-1]
        is_end[-1] |= is_unterminated
        ends = start + 1 + np.flatnonzero(is_end)
        if len(ends):
            summary = {
                "file": block["file"],
                "first": start,
                "documents": len(ends),
                "last_end": ends[-1],
            }
            yield pa.RecordBatch.from_pylist(
                [summary | {"is_cut": is_unterminated, "ends": ends}]
            )
