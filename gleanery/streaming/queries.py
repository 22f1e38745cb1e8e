"""Query wrappers that run the streaming jobs given a Spark session and a directory of tables.

Each function replays the historical data through its stream into a scratch store and returns the
output table once all input has been processed.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from gleanery.plans.goals.feeds import FEEDS, GOALS
from gleanery.plans.goals.sync import union_raw_tables
from gleanery.schemas import TABLES
from gleanery.session import run_concurrently
from gleanery.sources.tables import read_table, create_scratch_store
from gleanery.streaming import catalog, goals
from gleanery.streaming.replay import replay
from gleanery.streaming.runner import Inbox


def _replay_table(spark: SparkSession, folder: str, table: str) -> Inbox:
    """Replay a table as a streaming source, using its first column as the arrival order."""
    return replay(read_table(spark, folder, table), arrival=TABLES[table].names[0])


def stream_price_ledger(
    spark: SparkSession, folder: str, run_date: date = date(2024, 3, 4)
) -> DataFrame:
    """Return the price ledger, updated incrementally from archived pages."""
    store = create_scratch_store(spark, folder, "ads")
    catalog.stream_ledger(_replay_table(spark, folder, "raw_pages"), store, run_date)
    return store.read("ads", TABLES["ads"])


def stream_new_low_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each incoming page with a new all-time low price for its product."""
    store = create_scratch_store(spark, folder, "ads")
    catalog.stream_low_alerts(_replay_table(spark, folder, "raw_pages"), store)
    return store.read("low_alerts")


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count page fetches by ten-minute window and status category to show throttling and outages."""
    store = create_scratch_store(spark, folder)
    catalog.stream_health(_replay_table(spark, folder, "page_responses"), store)
    return store.read("fetch_health")


def stream_raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally upsert API responses into the four raw tables and return their union."""
    store = create_scratch_store(spark, folder, *(feed.table for feed in FEEDS))
    goals.stream_raw_tables(_replay_table(spark, folder, "api_responses"), store)
    return union_raw_tables(store)


def stream_typed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed metrics, updated incrementally per goal without a full rebuild."""
    store = create_scratch_store(spark, folder, GOALS.table)
    goals.stream_metrics(_replay_table(spark, folder, "api_responses"), store)
    return store.read("live_metrics")
