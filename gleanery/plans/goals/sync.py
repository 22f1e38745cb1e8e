"""Upsert API responses into the four raw tables, which hold the latest document per key.

The latest version replaces the whole document; fields are never merged and rows are never deleted.
Each row tracks its source versions, so loads are idempotent and late-arriving responses cannot
overwrite newer documents. The tables are bucketed by key, so only incoming documents are shuffled.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when
from pyspark.sql.types import StructType

from gleanery.functions import json_values as J
from gleanery.operators.constraints import find_orphan_keys
from gleanery.operators.joins import skew_aware_join
from gleanery.operators.tallies import QueryMetrics
from gleanery.plans.goals import feeds
from gleanery.plans.goals.feeds import FEEDS, GOALS, MEMBERS, TEAMS, USERS, Feed
from gleanery.plans.quarantine import quarantine_rows, raise_if_not_empty
from gleanery.schemas import BIGINT, DATE, INT, TABLES, columns
from gleanery.session import run_concurrently, stage
from gleanery.sources.buckets import KeyedTable
from gleanery.sources.store import Commit, Snapshot, Store

# Key of the checkpoint marker that records the latest sync's progress and load counts.
SYNC_MARKER = "sync"
# Zero-copy snapshot of the goals table as it was before the latest sync.
GOALS_BEFORE_SYNC = "goals_raw_before_sync"

VERSION_SCHEMA = columns(
    sync_date=DATE, goal_status=INT, response_id=BIGINT, position=INT
)


def raw_schema(feed: Feed) -> StructType:
    """Return the raw table schema with version columns, which are null for rows written by other means."""
    return columns(
        *TABLES[feed.table], first_version=VERSION_SCHEMA, last_version=VERSION_SCHEMA
    )


def get_latest_versions(records: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate a feed's records into raw table rows with each key's latest version and first-seen time."""
    first = struct(
        feeds.load_order().alias("first_version"),
        col("fetched_at").alias("datetime_load"),
    )
    last = struct(feeds.load_order().alias("last_version"), "record")
    per_key = (
        _filter_feed_versions(records, feed)
        .groupBy(feed.key)
        .agg(F.min(first).alias("first"), F.max(last).alias("last"))
    )
    latest_df = per_key.select(feed.key, "first.*", "last.*").withColumn(
        feed.document, J.as_json(col("record"))
    )
    return latest_df.select(*raw_schema(feed).names)


def upsert(target_df: DataFrame, updates_df: DataFrame, feed: Feed) -> DataFrame:
    """Merge `updates_df` (from `get_latest_versions`) into `target_df`, flagging matched keys as `is_replaced`.

    `datetime_load` is when the key was first seen. Unversioned rows sort before versioned ones, so they
    retain their original `datetime_load`.
    """

    def pack_versions(df: DataFrame, prefix: str) -> DataFrame:
        first = struct("first_version", "datetime_load")
        last = struct("last_version", feed.document)
        return df.select(
            feed.key, first.alias(f"{prefix}_first"), last.alias(f"{prefix}_last")
        )

    keep_existing = col("new_last").isNull() | (
        col("old_last.last_version") >= col("new_last.last_version")
    )
    merged = pack_versions(target_df, "old").join(
        pack_versions(updates_df, "new").hint("merge"), feed.key, "full"
    )
    return merged.select(
        feed.key,
        least("old_first", "new_first").alias("first"),
        when(keep_existing, col("old_last")).otherwise(col("new_last")).alias("last"),
        (col("old_last").isNotNull() & col("new_last").isNotNull()).alias(
            "is_replaced"
        ),
    ).select(feed.key, "first.*", "last.*", "is_replaced")


def merge_feed(commit: Commit, staged_records: DataFrame, feed: Feed) -> dict[str, int]:
    """Upsert a feed's versions into its raw table, rewriting only the affected cells, and return row counts."""
    table = KeyedTable(commit, feed.table, feed.key, raw_schema(feed))
    metrics = QueryMetrics(replaced=col("is_replaced"))
    rows_before = table.rows
    updates_df = table.aligned(get_latest_versions(staged_records, feed))
    table.rewrite(
        _filter_feed_versions(staged_records, feed),
        lambda target_df: metrics.watch(upsert(target_df, updates_df, feed)),
    )
    merge_counts = {
        "inserted": table.rows - rows_before,
        "replaced": metrics["replaced"],
        "untouched": rows_before - metrics["replaced"],
    }
    return {"rows_before": rows_before, **merge_counts, "rows_after": table.rows}


def set_aside_rejects(
    commit: Commit, staged_records: DataFrame
) -> dict[str, QueryMetrics]:
    """Quarantine new rejects in `skipped_records` and `unusable_responses`, and count all rejects per feed."""
    skipped_metrics, failed_metrics = (
        QueryMetrics(**{feed.name: _matches_feed(feed) for feed in FEEDS})
        for _ in range(2)
    )
    record_key_cols = ["response_id", "position"]
    run_concurrently(
        commit.spark,
        lambda: quarantine_rows(
            commit,
            "skipped_records",
            feeds.rejected_records(staged_records),
            record_key_cols,
            skipped_metrics,
        ),
        lambda: quarantine_rows(
            commit,
            "unusable_responses",
            feeds.rejected_responses(staged_records),
            ["response_id"],
            failed_metrics,
        ),
    )
    return {"skipped_records": skipped_metrics, "failed_responses": failed_metrics}


def ingest(
    responses: DataFrame,
    store: Store,
    feed: Feed,
    strict: bool = False,
    goal_status: int | None = None,
) -> None:
    """Load one feed into its raw table, which must exist, and quarantine rejected records and responses.

    With `strict`, an unusable list response fails the job before anything is written; a failed
    request for one team's members never does. Members are loaded only from requests for stored
    teams, so load teams first. `goal_status` restricts goals to the open or closed feed.
    """
    if goal_status is not None:
        if feed != GOALS:
            raise ValueError("goal_status applies to the goals feed only")
        responses = responses.where(col("goal_status") == goal_status)
    with store.commit() as commit:
        commit.require(feed.table, *([TEAMS.table] if feed == MEMBERS else []))
        records = _stage_records(responses, [feed], strict)
        if feed == MEMBERS:
            records = _drop_unknown_team_responses(records, commit)
        _merge_and_quarantine(commit, records, feed)


def sync(
    responses: DataFrame,
    store: Store,
    run_id: str,
    strict: bool = False,
    member_responses: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Load all four feeds, with members after teams, and return change counts per table.

    Users, teams and goals are committed together, followed by members. Retrying an interrupted run with the
    same `run_id` runs only the remaining loads. The store is ready for a rebuild once all four are committed.
    `member_responses` supplies additional responses and is called after teams are stored. Counts are
    collected during the writes.
    """
    store.snapshot().require(*(feed.table for feed in FEEDS))
    records, list_feeds = _stage_records(responses, FEEDS, strict), (
        USERS,
        TEAMS,
        GOALS,
    )
    with store.commit() as commit:
        checkpoint = commit.marks.get(SYNC_MARKER)
        if checkpoint is None or checkpoint["ready"] or checkpoint["id"] != run_id:
            commit.tables[GOALS_BEFORE_SYNC] = commit.tables[GOALS.table]
            merge_counts = run_concurrently(
                store.spark,
                *(partial(merge_feed, commit, records, feed) for feed in list_feeds),
            )
            counts_by_feed = {
                feed.name: counts for feed, counts in zip(list_feeds, merge_counts)
            }
            checkpoint = commit.marks[SYNC_MARKER] = {
                "id": run_id,
                "ready": False,
                "loads": counts_by_feed,
            }
    if member_responses:
        records = records.unionByName(
            _stage_records(member_responses(), [MEMBERS], strict=False)
        )
    with store.commit() as commit:
        counts, reject_metrics = _merge_and_quarantine(
            commit, _drop_unknown_team_responses(records, commit), MEMBERS
        )
        counts_by_feed = checkpoint["loads"] | {MEMBERS.name: counts}
        commit.marks[SYNC_MARKER] = {
            "id": run_id,
            "ready": True,
            "loads": counts_by_feed,
        }
    report = [
        {
            "table_name": feed.table,
            **counts_by_feed[feed.name],
            **{name: metrics[feed.name] for name, metrics in reject_metrics.items()},
        }
        for feed in FEEDS
    ]
    return store.spark.createDataFrame(pa.Table.from_pylist(report))


def union_raw_tables(store: Store) -> DataFrame:
    """Union the four raw tables, including each document's source response ID and position."""
    snapshot = store.snapshot()
    tables = (
        snapshot.read(feed.table, raw_schema(feed)).select(
            lit(feed.name).alias("feed"),
            col(feed.key).alias("record_id"),
            "datetime_load",
            "last_version.response_id",
            "last_version.position",
            col(feed.document).alias("document"),
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.union, tables)


def _matches_feed(feed: Feed) -> Column:
    return col("feed") == feed.name


def _filter_feed_versions(records: DataFrame, feed: Feed) -> DataFrame:
    return records.where(_matches_feed(feed) & col("key").isNotNull()).withColumn(
        feed.key, col("key")
    )


def _merge_and_quarantine(commit: Commit, records: DataFrame, feed: Feed) -> list:
    return run_concurrently(
        commit.spark,
        partial(merge_feed, commit, records, feed),
        partial(set_aside_rejects, commit, records),
    )


def _stage_records(
    responses: DataFrame, selected_feeds: Sequence[Feed], strict: bool
) -> DataFrame:
    """Parse the responses once and stage the records, partitioned by feed."""
    records = stage(
        feeds.extract_records(responses, selected_feeds), partition_by="feed"
    )
    if strict:
        list_records = records.where(col("feed") != MEMBERS.name)
        raise_if_not_empty(
            feeds.rejected_responses(list_records), "an unusable response"
        )
    return records


def _drop_unknown_team_responses(records: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Drop member responses whose requested team is not in the teams table.

    Unknown team IDs are computed first. That set is small, so the anti join avoids shuffling the documents.
    """
    is_member_feed = col("feed") == MEMBERS.name
    member_records = records.where(is_member_feed & col("team_id").isNotNull())
    unknown_teams = find_orphan_keys(
        member_records, "team_id", snapshot.read(TEAMS.table).select("team_id")
    )
    matched_records = skew_aware_join(
        member_records, stage(unknown_teams.select("team_id")), "team_id", "left_anti"
    )
    return records.where(~is_member_feed).unionByName(matched_records)
