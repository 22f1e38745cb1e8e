"""Helpers for creating a Spark session, staging intermediate results and running steps concurrently."""

import math
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gleanery.errors import GleaneryError
from gleanery.sources.filesystem import Folder, input_file_sizes

# Spark's minimum file split size is 4 MiB, regardless of how expensive the data is to process.
_MIN_SPLIT_BYTES = 4 << 20
# Approximate amount of compressed HTML or JSON that justifies a separate parsing task.
_PARSE_TASK_BYTES = 192 << 10

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SCOPED_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar(
    "block_scratch", default=None
)

# Reference count of active `setting_default` contexts per session and config key.
_DEFAULT_USERS = Counter()
_DEFAULTS_LOCK = threading.Lock()


def start_session(name: str = "gleanery") -> SparkSession:
    """Get or create the session for the CLI. Master and resources are left to `spark-submit`.

    The Spark UI is disabled. Parquet is read in small batches, since a single row may hold a
    megabyte-sized response body.
    """
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.compression.codec", "zstd")
        .config("spark.sql.parquet.columnarReaderBatchSize", "512")
        .getOrCreate()
    )


@contextmanager
def setting_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config to `value`, unless the user has already set it. Contexts may overlap."""
    with _DEFAULTS_LOCK:
        is_managed = (
            _DEFAULT_USERS[spark, name] > 0 or spark.conf.get(name, None) is None
        )
        if is_managed:
            spark.conf.set(name, value)
            _DEFAULT_USERS[spark, name] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            if is_managed:
                _DEFAULT_USERS[spark, name] -= 1
                if not _DEFAULT_USERS[spark, name]:
                    del _DEFAULT_USERS[spark, name]
                    spark.conf.unset(name)


def _checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder in `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise GleaneryError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder accessible to all executors. It is deleted when the application exits."""
    scoped_dir = _SCOPED_SCRATCH_FOLDER.get()
    parent = Folder(spark, scoped_dir) if scoped_dir else _checkpoint_folder(spark)
    return parent.folder_until_exit(f"gleanery-{label}")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope new scratch folders, including staged tables, to this context and delete them on exit."""
    with _checkpoint_folder(spark).folder_for_block("gleanery-block") as scoped_dir:
        token = _SCOPED_SCRATCH_FOLDER.set(scoped_dir)
        try:
            yield
        finally:
            _SCOPED_SCRATCH_FOLDER.reset(token)


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly materialize `df` to shared scratch storage and return a scan of the result.

    Unlike a cache, the staged copy survives executor loss, truncates the lineage, and allows
    column pruning in later reads.
    """
    return _stage_in(scratch_folder(df.sparkSession, "stage"), df, partition_by)


def stage_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_df` and clean up its intermediate files.

    Intermediate staged tables are deleted at the end. Shuffle files are deleted as soon as each query
    finishes, rather than when its plan is garbage collected.
    """
    staging_dir = scratch_folder(spark, "stage")
    with setting_default(spark, _SHUFFLE_CLEANUP_SETTING, "true"), short_lived_scratch(
        spark
    ):
        return _stage_in(staging_dir, build_df())


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> None:
    """Write Parquet to a new folder. Tasks with few output partitions use concurrent writers to avoid a sort."""
    with (
        setting_default(df.sparkSession, _MAX_WRITERS_SETTING, "8")
        if partition_by
        else nullcontext()
    ):
        df.write.options(**options).parquet(path, partitionBy=partition_by)


def _stage_in(
    staging_dir: str, df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    write_parquet(df, f"{staging_dir}/rows", partition_by, compression="zstd")
    staged_df = df.sparkSession.read.schema(df.schema).parquet(f"{staging_dir}/rows")
    return staged_df.select(*df.columns) if partition_by else staged_df


def estimate_parse_tasks(df: DataFrame) -> int | None:
    """Estimate the task count for parsing HTML or JSON, or return None if the input has enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = input_file_sizes(df, fewer_than=num_cores)
    if not file_sizes:
        return None
    num_splits = sum(math.ceil(size / _MIN_SPLIT_BYTES) for size in file_sizes)
    num_tasks = min(num_cores, sum(file_sizes) // _PARSE_TASK_BYTES)
    return num_tasks if num_tasks >= 2 * num_splits else None


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive parsing.

    Inputs that already have enough splits are returned unchanged, so large tables never incur
    this shuffle.
    """
    num_tasks = estimate_parse_tasks(df)
    return df.repartition(num_tasks) if num_tasks else df


def prepare_for_python_tasks(df: DataFrame) -> DataFrame:
    """Prepare text data for Python workers by capping the Arrow batch size and repartitioning small inputs.

    By default Spark sends up to 10,000 rows per batch, and the executor and each of its workers hold
    several off-heap buffers of that size. An existing limit on the session is preserved.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        conf.set(_ARROW_BATCH_BYTES_SETTING, "4m")
    return repartition_if_small(df)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in argument order.

    Waits for all steps to finish before returning or raising the first error in that order.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
