"""Read-only audits of API responses.

Every DataFrame broadcast here has at most one row per feed and sync date.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    map_entries,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.binding import evaluate_once
from gleanery.plans.goals import feeds
from gleanery.plans.goals.feeds import CLOSED, FEEDS, GOALS, MEMBERS, OPEN, TEAMS, Feed
from gleanery.plans.goals.requests import API_URL, team_detail_url
from gleanery.session import repartition_if_small, stage


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Return each response's parse outcome and its entry, record and key counts."""
    keys = transform("records", lambda record: J.as_id(feeds.key_value(record)))
    record_count = array_size("records")
    valid_keys = col("good_keys")
    return (
        feeds.parse_responses(repartition_if_small(responses))
        .select("*", evaluate_once(array_compact(keys)).alias("good_keys"))
        .select(
            "response_id",
            "feed",
            "sync_date",
            "outcome",
            coalesce(array_size("people"), record_count).alias("entries"),
            record_count.alias("records"),
            (record_count - array_size(valid_keys)).alias("skipped"),
            array_size(array_distinct(valid_keys)).alias("distinct_keys"),
        )
        .distinct()
    )


def goals_per_person(responses: DataFrame) -> DataFrame:
    """Count the goals listed for each person in each usable goal response."""
    request_columns = ("sync_date", "goal_status")
    return (
        feeds.parse_responses(
            repartition_if_small(responses.where(col("feed") == GOALS.name)), [GOALS]
        )
        .select(
            "response_id", *request_columns, posexplode("people").alias("at", "entry")
        )
        .select(
            "response_id", (col("at") + 1).alias("person"), *request_columns, "entry.*"
        )
        .distinct()
    )


def goal_feed_conflicts(responses: DataFrame) -> DataFrame:
    """Return goals listed as both open and closed in the same sync. The closed version takes precedence on load."""
    progress = J.parse_fields(col("record"), ["goal_progress"])["goal_progress"]
    versions = (
        feeds.extract_versions(
            responses.where(col("goal_status").isin(OPEN, CLOSED)), GOALS
        )
        .select(
            col("key").alias("goal_id"), *feeds.LOAD_ORDER, progress.alias("progress")
        )
        .distinct()
    )
    is_open = col("goal_status") == OPEN
    version = struct("response_id", "position", "progress")
    status_summary = versions.groupBy("sync_date", "goal_id").agg(
        count_if(is_open).alias("open_versions"),
        count_if(~is_open).alias("closed_versions"),
        F.max(when(is_open, version)).alias("open"),
        F.max(when(~is_open, version)).alias("closed"),
    )
    return status_summary.where(
        (col("open_versions") > 0) & (col("closed_versions") > 0)
    ).select(
        "sync_date",
        "goal_id",
        "open_versions",
        "closed_versions",
        J.as_text(col("open.progress")).alias("open_progress"),
        J.as_text(col("closed.progress")).alias("closed_progress"),
        col("closed.response_id").alias("winner_response_id"),
    )


def team_detail_requests(
    responses: DataFrame, teams_raw: DataFrame, api_url: str = API_URL
) -> DataFrame:
    """Return the detail request URL and attempt statistics for every stored or listed team."""
    listed_teams = feeds.extract_versions(responses, TEAMS).select("key")
    known_teams = teams_raw.select("team_id").union(listed_teams).distinct()
    is_usable = col("outcome") == "ok"
    attempt_stats = (
        feeds.parse_responses(
            repartition_if_small(responses.where(col("feed") == MEMBERS.name)),
            [MEMBERS],
        )
        .select("team_id", "response_id", "sync_date", "status", "outcome")
        .distinct()
        .groupBy("team_id")
        .agg(
            count("*").alias("attempts"),
            count_if(~is_usable).alias("failures"),
            max_by("status", struct("sync_date", "response_id")).alias("last_status"),
            F.max(when(is_usable, col("sync_date"))).alias("last_success"),
        )
    )
    requests = known_teams.withColumn("url", team_detail_url(col("team_id"), api_url))
    return requests.join(attempt_stats, "team_id", "left").fillna(
        0, ["attempts", "failures"]
    )


def stale_records(responses: DataFrame, raw_tables: dict[Feed, DataFrame]) -> DataFrame:
    """Return each feed's known keys that are missing from its latest usable sync."""
    is_usable = col("position").isNotNull() | col("problem").isNull()
    # Keep rows with a null key: they show that the feed returned a usable response on that date.
    observed_keys = stage(
        feeds.extract_records(responses, list(raw_tables))
        .where(is_usable)
        .select("feed", "key", "sync_date")
    )
    sync_dates = observed_keys.groupBy("feed").agg(
        collect_set("sync_date").alias("syncs")
    )
    stored_keys = (
        raw_table.select(lit(feed.name), feed.key, lit(None))
        for feed, raw_table in raw_tables.items()
    )
    known_keys = (
        reduce(
            DataFrame.union, stored_keys, observed_keys.where(col("key").isNotNull())
        )
        .groupBy("feed", col("key").alias("record_id"))
        .agg(
            bool_or(col("sync_date").isNull()).alias("stored"),
            F.max("sync_date").alias("last_seen"),
        )
    )
    last_seen = col("last_seen")
    syncs_missed = array_size(
        F.filter("syncs", lambda day: last_seen.isNull() | (day > last_seen))
    )
    return (
        known_keys.join(broadcast(sync_dates), "feed")
        .select(*known_keys.columns, syncs_missed.alias("syncs_missed"))
        .where(col("syncs_missed") > 0)
    )


def sync_coverage(responses: DataFrame) -> DataFrame:
    """Count the total, new, returning and dropped keys for each feed and sync.

    An incomplete sync appears as a spike in `dropped` keys, followed by a matching spike in `returned`.
    `first_seen` counts keys absent from all earlier syncs. Syncs with no versions for the feed are omitted.
    """
    observed_keys = stage(
        feeds.extract_versions(responses, *FEEDS)
        .select("feed", "key", "sync_date")
        .distinct()
    )
    feed_window = Window.partitionBy("feed").orderBy("sync_date")
    syncs = observed_keys.groupBy("feed", "sync_date").agg(count("*").alias("keys"))
    syncs = syncs.withColumns(
        {
            "previous_sync": lag("sync_date").over(feed_window),
            "before": lag("keys", 1, 0).over(feed_window),
        }
    )
    last_listed = col("last_listed")
    previous_sync = col("previous_sync")
    key_window = Window.partitionBy("feed", "key").orderBy("sync_date")
    return (
        observed_keys.withColumn("last_listed", lag("sync_date").over(key_window))
        .join(broadcast(syncs), ["feed", "sync_date"])
        .groupBy("feed", "sync_date", "keys")
        .agg(
            count_if(last_listed.isNull()).alias("first_seen"),
            count_if(last_listed < previous_sync).alias("returned"),
            (F.max("before") - count_if(last_listed == previous_sync)).alias("dropped"),
        )
    )


def version_log(responses: DataFrame) -> DataFrame:
    """Return every version as a full JSON document with its lineage, deduplicated by response and position."""
    lineage_columns = ("response_id", "position", "feed", "sync_date", "goal_status")
    versions = feeds.extract_versions(responses, *FEEDS).select(
        *lineage_columns,
        col("key").alias("record_id"),
        J.as_json(col("record")).alias("document")
    )
    return versions.dropDuplicates(["response_id", "position"])


def field_profile(responses: DataFrame) -> DataFrame:
    """Profile each feed's top-level fields: JSON types, frequency, and first and last seen dates."""

    def describe_field(entry: Column) -> Column:
        return struct(
            entry["key"].alias("field"), J.json_type(entry["value"]).alias("json_type")
        )

    # There are few distinct record schemas, so aggregate by schema before exploding into fields.
    record_schema = transform(
        map_entries(J.parse_object_as_map(col("record"))), describe_field
    )
    schema_counts = stage(
        feeds.extract_records(responses, FEEDS, every_string=True)
        .where(col("key").isNotNull())
        .groupBy("feed", "sync_date", record_schema.alias("layout"))
        .agg(count_distinct("response_id", "position").alias("versions"))
    )
    totals = schema_counts.groupBy("feed").agg(F.sum("versions").alias("total"))
    return (
        schema_counts.join(broadcast(totals), "feed")
        .select("feed", "total", "sync_date", "versions", inline("layout"))
        .groupBy("feed", "field", "json_type")
        .agg(
            F.sum("versions").alias("records"),
            (F.sum("versions") / F.max("total")).alias("share"),
            F.min("sync_date").alias("first_seen"),
            F.max("sync_date").alias("last_seen"),
        )
    )
