"""Replay a stored table as a file stream, for backfills or testing against historical data."""

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from gleanery.session import estimate_parse_tasks, scratch_folder
from gleanery.sources.filesystem import Folder
from gleanery.streaming.runner import Inbox


def replay(df: DataFrame, arrival: str, num_batches: int = 3) -> Inbox:
    """Return a source that delivers all rows unchanged, ordered by `arrival`, in about `num_batches` batches.

    `df` must be a table scan. Batches are capped at the default size, so a large table produces more of them.
    """
    spark = df.sparkSession
    num_splits = estimate_parse_tasks(df) or max(df.rdd.getNumPartitions(), 1)
    parallelism = spark.sparkContext.defaultParallelism
    files_per_batch = max(
        math.ceil(num_splits / num_batches), min(num_splits, parallelism)
    )
    source_dir = Folder(spark, f"{scratch_folder(spark, 'replay')}/inbox")
    # The secondary sort key lets rows with a heavily skewed arrival value span multiple files.
    ordered_df = df.withColumn("_place", monotonically_increasing_id())
    ordered_df = ordered_df.repartitionByRange(
        files_per_batch * num_batches, arrival, "_place"
    )
    ordered_df.drop("_place").write.parquet(source_dir.path)
    set_sequential_mtimes(source_dir)
    return Inbox(source_dir.path, min(files_per_batch, Inbox.files_per_batch))


def set_sequential_mtimes(folder: Folder) -> None:
    """Set increasing modification times in partition order, since a file stream reads the oldest file first.

    Sorting by file name is not enough: task 100000 sorts lexicographically before task 20000.
    """
    files = sorted(folder.names("part-*"), key=lambda name: int(name.split("-")[1]))
    start_seconds = int(time.time()) - len(files)
    for index, name in enumerate(files):
        folder.set_modified(name, (start_seconds + index) * 1000)
