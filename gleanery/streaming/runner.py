"""Write a file stream to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gleanery.schemas import TABLES
from gleanery.session import setting_default, short_lived_scratch
from gleanery.sources.store import Commit, Store

# By default, Spark ignores files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming Parquet files, read oldest first in bounded micro-batches."""

    path: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of the given landing table."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return reader.schema(TABLES[table_name]).parquet(self.path)


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    apply_batch: Callable[[Commit, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the stream last ran, then return.

    Checkpoints are kept in the store's `_streams/<stream_name>`. Each batch ID is committed atomically with
    the batch's rows, so a batch that Spark replays after a restart is detected and writes nothing.
    State never expires, so it is kept off-heap in RocksDB unless the session already configures a state
    store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = {"query": query_id, "batch": batch_id}
        with short_lived_scratch(store.spark), store.commit() as commit:
            if commit.marks.get(f"stream.{stream_name}") == progress:
                # Stateful operators must still process the batch to save their state.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(commit, batch_df)
                commit.marks[f"stream.{stream_name}"] = progress

    with setting_default(
        stream_df.sparkSession, _STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER
    ):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.path}/_streams/{stream_name}")
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
