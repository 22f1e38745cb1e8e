"""Entry points for the goal jobs and reports, each taking a Spark session and a table directory.

The input directory is never modified. Jobs run as dry runs against a scratch store seeded from its
tables and return what they wrote there. Date parameters have fixed defaults to keep results
deterministic; the CLI passes the current dates.
"""

import uuid
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from gleanery.functions import json_values as J
from gleanery.operators.documents import TEXT, DocumentSchema, parse_documents
from gleanery.operators.joins import broadcast_if_small
from gleanery.plans.goals import (
    changes,
    erasure,
    feed_audits,
    feeds,
    organisation,
    scorecards,
    snapshots,
    sync,
    table_audits,
)
from gleanery.plans.goals.closure_model import train_closure_model
from gleanery.plans.goals.feeds import FEEDS, GOALS, MEMBERS, OPEN, TEAMS, USERS, Feed
from gleanery.plans.goals.shapes import LIST_FIELDS
from gleanery.schemas import TABLES
from gleanery.session import stage
from gleanery.sources.database import Database
from gleanery.sources.store import Store
from gleanery.sources.tables import read_table, create_scratch_store

REPORT_TIME = datetime(2024, 3, 4)

# The API field that holds each feed's last-modified timestamp.
_CHANGE_TIMESTAMP_FIELDS = {
    USERS: "last_visited_at",
    TEAMS: "updated_at",
    GOALS: "goal_modified_at",
}


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def _read_raw_tables(
    spark: SparkSession, folder: str, *chosen: Feed
) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, folder, feed.table) for feed in chosen}


def _raw(spark: SparkSession, folder: str, *chosen: Feed) -> list[DataFrame]:
    return [read_table(spark, folder, feed.table) for feed in chosen]


def _create_feed_store(spark: SparkSession, folder: str, *chosen: Feed) -> Store:
    return create_scratch_store(spark, folder, *(feed.table for feed in chosen))


def _unique_namespace() -> str:
    return f"trial_{uuid.uuid4().hex}"


def _read_with_lineage(
    store: Store, feed: Feed, *text_fields: str, **list_exprs: Column
) -> DataFrame:
    """Read a raw table with each document's source response ID and the given fields as text."""
    raw_df = store.read(feed.table, sync.raw_schema(feed))
    text_schema = DocumentSchema(**dict.fromkeys(text_fields, TEXT))
    list_field = LIST_FIELDS[feed] if list_exprs else None
    return parse_documents(
        raw_df, J.escape_scalars(col(feed.document)), text_schema, list_field
    ).select(
        feed.key,
        "datetime_load",
        feed.document,
        "last_version.response_id",
        *(text_schema.read(col("values"), name).alias(name) for name in text_fields),
        *(column.alias(name) for name, column in list_exprs.items()),
    )


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the user list responses and return the raw user table."""
    store = _create_feed_store(spark, folder, USERS)
    sync.ingest(_read_responses(spark, folder), store, USERS)
    return _read_with_lineage(store, USERS, "email", "status", "last_visited_at")


def ingest_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the team list responses and return the raw team table."""
    store = _create_feed_store(spark, folder, TEAMS)
    sync.ingest(_read_responses(spark, folder), store, TEAMS)
    return _read_with_lineage(store, TEAMS, "team_name", "updated_at", "parent_team_id")


def ingest_team_members(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest teams, then team details, and return the raw member table."""
    store = _create_feed_store(spark, folder, TEAMS, MEMBERS)
    for feed in (TEAMS, MEMBERS):
        sync.ingest(_read_responses(spark, folder), store, feed)
    return _read_with_lineage(
        store, MEMBERS, members=array_size(J.parse_object_array(col("list"), ["id"]))
    )


def ingest_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest open and closed goals and return the raw goal table."""
    store = _create_feed_store(spark, folder, GOALS)
    sync.ingest(_read_responses(spark, folder), store, GOALS)
    return _read_with_lineage(
        store, GOALS, "goal_status", "goal_progress", "goal_permission"
    )


def goals_by_status(
    spark: SparkSession, folder: str, goal_status: int = OPEN
) -> DataFrame:
    """Ingest only the goal feed for `goal_status` and return the raw goal table."""
    store = _create_feed_store(spark, folder, GOALS)
    sync.ingest(_read_responses(spark, folder), store, GOALS, goal_status=goal_status)
    return _read_with_lineage(store, GOALS, "goal_status")


def sync_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Sync all four feeds and return change counts for each raw table."""
    return sync.sync(
        _read_responses(spark, folder),
        _create_feed_store(spark, folder, *FEEDS),
        run_id="trial",
    )


def erase_users(
    spark: SparkSession, folder: str, status: str = "disabled"
) -> DataFrame:
    """Erase users with the given status and return the resulting raw user, member and goal rows."""
    store = _create_feed_store(spark, folder, *erasure.PERSONAL_FIELDS)
    erasure.erase_users(
        store, erasure.users_with_status(store.read(USERS.table), status)
    )
    tables = {
        feed.table: store.read(feed.table, TABLES[feed.table]).toDF(
            "id", "datetime_load", "document"
        )
        for feed in erasure.PERSONAL_FIELDS
    }
    with_counts = _union_tables(tables).join(
        broadcast_if_small(store.read("erasures")), ["table_name", "id"], "left"
    )
    return with_counts.select(
        "table_name", "id", "datetime_load", "removed", "document"
    ).fillna(0, ["removed"])


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return status and schema validation results and record counts for each response."""
    return feed_audits.ingest_counts(_read_responses(spark, folder))


def goals_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Count the goals listed per person in each goal response."""
    return feed_audits.goals_per_person(_read_responses(spark, folder))


def skipped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return records skipped during ingestion for a missing or invalid key, with the reason."""
    return feeds.rejected_records(feeds.extract_records(_read_responses(spark, folder)))


def goal_feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find goals returned as both open and closed in the same sync."""
    return feed_audits.goal_feed_conflicts(_read_responses(spark, folder))


def team_detail_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known team's detail request and whether it is receiving responses."""
    return feed_audits.team_detail_requests(
        _read_responses(spark, folder), *_raw(spark, folder, TEAMS)
    )


def stale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored users, teams and goals that are missing from the latest sync."""
    raw_tables = _read_raw_tables(spark, folder, USERS, TEAMS, GOALS)
    return feed_audits.stale_records(_read_responses(spark, folder), raw_tables)


def sync_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count listed, added and dropped keys per sync and feed to detect partial syncs."""
    return feed_audits.sync_coverage(_read_responses(spark, folder))


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the full JSON of every keyed record from the usable responses."""
    return feed_audits.version_log(_read_responses(spark, folder))


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types observed in API responses."""
    return feed_audits.field_profile(_read_responses(spark, folder))


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored values that fail to cast in the typed rebuild, by table, row and field."""
    return table_audits.cast_failures(_read_raw_tables(spark, folder, *FEEDS))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys in stored goals and metrics."""
    return table_audits.primary_key_violations(*_raw(spark, folder, GOALS))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in stored goals and metrics."""
    return table_audits.foreign_key_violations(
        *_raw(spark, folder, USERS, TEAMS, GOALS)
    )


def copied_field_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find denormalised team names and emails that no longer match their source."""
    return table_audits.copied_field_mismatches(*_raw(spark, folder, *FEEDS))


def goal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each goal's status, owner, team and progress."""
    return changes.write_goal_history(
        _read_responses(spark, folder), _create_feed_store(spark, folder)
    )


def backfill_goal_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill daily goal snapshots and return each team's open goal counts, inflow and outflow."""
    (goals_raw,), responses = _raw(spark, folder, GOALS), _read_responses(spark, folder)
    snapshots_df = snapshots.backfill(
        goals_raw, responses, _create_feed_store(spark, folder)
    )
    return snapshots.open_goal_flows(
        snapshots_df, goals_raw, snapshots.sync_dates(responses)
    )


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field-level changes that ingesting the responses would make to users, teams and goals."""
    raw_tables = _read_raw_tables(spark, folder, USERS, TEAMS, GOALS)
    return changes.document_changes(_read_responses(spark, folder), raw_tables)


def membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return members who joined, left or changed role in each team between consecutive syncs."""
    return changes.membership_changes(
        _read_responses(spark, folder), *_raw(spark, folder, MEMBERS)
    )


def metric_forecast(
    spark: SparkSession, folder: str, horizon: date = date(2024, 3, 31)
) -> DataFrame:
    """Extrapolate each metric's trend across syncs to `horizon`."""
    return changes.metric_forecast(_read_responses(spark, folder), horizon)


def goal_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each goal with its owner, team and metric progress."""
    return scorecards.goal_scorecard(*_raw(spark, folder, USERS, TEAMS, GOALS))


def team_scorecard(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each team's size, counts of open, closed and overdue goals, and goal progress."""
    return scorecards.team_scorecard(*_raw(spark, folder, TEAMS, MEMBERS, GOALS), as_of)


def user_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's teams, open goals and open metrics, and rank by workload within the organisation."""
    return scorecards.user_workload(*_raw(spark, folder, USERS, MEMBERS, GOALS))


def overdue_metrics(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return metrics of open goals that are overdue for an update, with the user to remind."""
    return scorecards.overdue_metrics(*_raw(spark, folder, USERS, GOALS), as_of)


def user_activity_cohorts(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count active, dormant and never-visited users per organisation and sign-up month."""
    return scorecards.activity_cohorts(*_raw(spark, folder, USERS, GOALS), as_of)


def team_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each team's root, depth and path in the hierarchy, and detect cycles."""
    return organisation.team_hierarchy(*_raw(spark, folder, TEAMS))


def team_subtree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up teams, members and goals over each team and its descendants."""
    return organisation.subtree_rollup(*_raw(spark, folder, TEAMS, MEMBERS, GOALS))


def team_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of teams with high membership overlap."""
    return organisation.team_overlap(*_raw(spark, folder, MEMBERS))


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate accounts linked by shared emails and external IDs."""
    return organisation.duplicate_accounts(*_raw(spark, folder, USERS))


def goal_closure_model(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Predict the probability that each open goal closes in subsequent syncs."""
    (goals_raw,) = _raw(spark, folder, GOALS)
    return train_closure_model(
        goals_raw,
        _read_responses(spark, folder),
        _create_feed_store(spark, folder),
        as_of,
    )
