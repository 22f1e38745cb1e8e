"""Incrementally update the goal tables from API responses, including late and duplicate ones.

Each batch is merged directly into the tables and committed with the stream's progress, so readers see all
completed batches, both during a run and after an interruption. The tables are bucketed by key: a batch
rewrites only the affected buckets and does not shuffle existing rows.

Both streams track the source version of every row, so the result does not depend on arrival order
or batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gleanery.operators.keyed import semi_join_batch, last_per_key
from gleanery.plans.goals import feeds, typed
from gleanery.plans.goals.feeds import FEEDS, GOALS
from gleanery.plans.goals.shapes import stored_records
from gleanery.plans.goals.sync import VERSION_SCHEMA, merge_feed, set_aside_rejects
from gleanery.schemas import BIGINT, TABLES, columns
from gleanery.session import run_concurrently, stage
from gleanery.sources.buckets import KeyedTable
from gleanery.sources.store import Commit, Store
from gleanery.streaming.runner import Inbox, process_available_batches

_APPLIED_VERSIONS_TABLE = "live_goal_versions"


def stream_raw_tables(
    responses: Inbox, store: Store, then_rebuild: bool = True
) -> None:
    """Merge each available batch into the four raw tables, then optionally rebuild the typed tables."""
    store.snapshot().require(*(feed.table for feed in FEEDS))

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        records = stage(feeds.extract_records(batch_df), partition_by="feed")
        merges = (partial(merge_feed, commit, records, feed) for feed in FEEDS)
        run_concurrently(
            store.spark, *merges, partial(set_aside_rejects, commit, records)
        )

    process_available_batches(
        responses.read(store.spark, "api_responses"), store, "raw_tables", apply_batch
    )
    if then_rebuild:
        typed.rebuild(store, store)


def stream_metrics(responses: Inbox, store: Store) -> None:
    """Maintain `live_metrics` by replacing all of a goal's rows with those of its latest version.

    The table is seeded from `goals_raw`. `live_metrics_rejects` holds the invalid metrics and malformed
    lists of the current versions. `live_goal_versions` tracks the current version of every goal,
    including goals that no longer have any metrics.
    """
    with store.commit() as commit:
        if commit.create(
            _APPLIED_VERSIONS_TABLE, columns(goal_id=BIGINT, version=VERSION_SCHEMA)
        ):
            tables = _build_metric_tables(
                stored_records(commit.read(GOALS.table, TABLES[GOALS.table]), GOALS)
            )
            run_concurrently(
                store.spark,
                *(partial(commit.replace, *table) for table in tables.items())
            )

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        versions = feeds.extract_versions(batch_df, GOALS).select(
            col("key").alias("goal_id"), feeds.load_order(), "record"
        )
        latest = stage(last_per_key(versions, ["goal_id"], ["version"]))
        applied = semi_join_batch(
            KeyedTable(commit, _APPLIED_VERSIONS_TABLE, "goal_id").near(latest),
            latest,
            "goal_id",
        )
        is_newer = col("applied").isNull() | (col("version") > col("applied"))
        updates = stage(
            latest.join(applied.toDF("goal_id", "applied"), "goal_id", "left").where(
                is_newer
            )
        )
        tables = _build_metric_tables(updates.withColumnRenamed("goal_id", "key")) | {
            _APPLIED_VERSIONS_TABLE: updates.select(*applied.columns)
        }

        def update_table(name: str) -> None:
            KeyedTable(commit, name, "goal_id").replace_keys(updates, tables[name])

        run_concurrently(store.spark, *(partial(update_table, name) for name in tables))

    goal_responses = responses.read(store.spark, "api_responses").where(
        col("feed") == GOALS.name
    )
    process_available_batches(goal_responses, store, "metrics", apply_batch)


def _build_metric_tables(goal_records: DataFrame) -> dict[str, DataFrame]:
    candidates = typed.staged_candidates(goal_records, [typed.METRICS])[typed.METRICS]
    key_columns = ("goal_id", "position")
    value_columns = [
        name
        for name in candidates.columns
        if name not in (*key_columns, *typed.REJECT_COLUMNS)
    ]
    is_valid = col("reason").isNull()
    return {
        "live_metrics": candidates.where(is_valid).select(*key_columns, *value_columns),
        "live_metrics_rejects": candidates.where(~is_valid).select(
            *key_columns, "reason", "detail"
        ),
    }
