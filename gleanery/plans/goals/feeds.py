"""Parse API responses into records.

A response is *usable* if its status is 200 and its whole body matches the feed's schema. A record with
a valid key is a *version* of that key; other records are *skipped*. Versions are applied in *load order*:
by sync date, then open goals before closed ones, then by response and position.

Duplicate responses are each parsed. Deduplicating the small results is
far cheaper than shuffling every response body to deduplicate up front.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    flatten,
    forall,
    lit,
    nullif,
    posexplode_outer,
    struct,
    transform,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.binding import built_once, let, evaluate_once
from gleanery.operators.keyed import last_per_key
from gleanery.session import repartition_if_small

OPEN, CLOSED = 1, 2

LOAD_ORDER = ("sync_date", "goal_status", "response_id", "position")

_PEOPLE_SCHEMA = "array<struct<user_email:string,people_goals:array<string>>>"


@dataclass(frozen=True)
class Feed:
    """An API response type and the raw table that stores the latest document for each `key`.

    The response body contains a value of `payload_type` at `data.<payload>`.
    """

    name: str
    table: str
    key: str
    document: str
    payload: str
    payload_type: str


USERS = Feed("users", "users_raw", "user_id", "user_data", "user", "array<string>")
TEAMS = Feed("teams", "teams_raw", "team_id", "team_data", "team", "array<string>")
MEMBERS = Feed(
    "members", "team_members_raw", "team_id", "team_member_data", "team", "string"
)
GOALS = Feed("goals", "goals_raw", "goal_id", "goal_data", "goal", _PEOPLE_SCHEMA)
FEEDS = (USERS, TEAMS, MEMBERS, GOALS)


def load_order() -> Column:
    """Return a `version` struct column that sorts versions in load order."""
    return struct(*LOAD_ORDER).alias("version")


def parse_responses(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS, every_string: bool = False
) -> DataFrame:
    """Replace `body` with an `outcome` and, if that is 'ok', the escaped `records`.

    Goal responses also get `people`: each person's `user_email` and number of `goals`. Responses
    from feeds not in `feeds` are treated as having an invalid body.
    """
    metadata_columns = [name for name in responses.columns if name != "body"]
    content, outcome = _response_columns(tuple(feeds), every_string)
    return responses.select(*metadata_columns, content).select(
        *metadata_columns, outcome, "content.*"
    )


@built_once
def _response_columns(
    feeds: tuple[Feed, ...], every_string: bool
) -> tuple[Column, Column]:
    """Build a response's `content` column and the `outcome` column that depends on it."""
    is_http_ok = col("status").eqNullSafe(200)
    body = J.escape_scalars(when(is_http_ok, col("body")), every_string)
    content = let(
        body,
        lambda escaped_body: _by_feed(
            {feed: _parse_content(feed, escaped_body) for feed in feeds}
        ),
    )
    outcome = (
        when(~is_http_ok, "bad_status")
        .when(col("content").isNull(), "bad_body")
        .otherwise("ok")
    )
    return evaluate_once(content).alias("content"), outcome.alias("outcome")


def _by_feed(columns_by_feed: dict[Feed, Column]) -> Column:
    return coalesce(
        *(
            when(col("feed") == feed.name, value)
            for feed, value in columns_by_feed.items()
        )
    )


def _parse_content(feed: Feed, escaped_body: Column) -> Column:
    def unpack_payload(payload: Column) -> Column:
        people = lit(None).cast("array<struct<user_email:string,goals:int>>")
        if feed == MEMBERS:
            is_valid = J.is_object(payload)
            records = array(payload)
        elif feed == GOALS:
            is_valid = forall(
                payload, lambda person: person["people_goals"].isNotNull()
            )
            records = flatten(payload["people_goals"])
            people = transform(payload, _parse_person)
        else:
            is_valid, records = payload.isNotNull(), payload
        return when(is_valid, struct(records.alias("records"), people.alias("people")))

    envelope_schema = f"struct<data:struct<{feed.payload}:{feed.payload_type}>>"
    typed_payload = J.parse_strict(escaped_body, envelope_schema)["data"][feed.payload]
    return let(
        coalesce(typed_payload, _parse_payload_by_level(feed, escaped_body)),
        unpack_payload,
    )


def _parse_payload_by_level(feed: Feed, escaped_body: Column) -> Column:
    """Parse the payload level by level when the typed parse fails, e.g. on a duplicate field with the wrong type."""

    def parse_person_goals(fields: Column) -> Column:
        return fields.withField("people_goals", J.elements_of(fields["people_goals"]))

    def parse_payload(payload: Column) -> Column:
        if feed == GOALS:
            return transform(
                J.parse_object_array(payload, ["user_email", "people_goals"]),
                parse_person_goals,
            )
        return payload if feed == MEMBERS else J.elements_of(payload)

    data = J.parse_strict(escaped_body, J.build_struct_schema(["data"]))["data"]
    return let(
        let(data, lambda value: J.parse_fields(value, [feed.payload])[feed.payload]),
        parse_payload,
    )


def _parse_person(person: Column) -> Column:
    email = J.as_text(person["user_email"])
    goal_count = array_size(person["people_goals"])
    return struct(email.alias("user_email"), goal_count.alias("goals"))


def key_value(record: Column, feeds: Sequence[Feed] = FEEDS) -> Column:
    """Extract the untyped value of a record's key field."""
    return _by_feed(
        {feed: J.parse_fields(record, [feed.key])[feed.key] for feed in feeds}
    )


def extract_records(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS, every_string: bool = False
) -> DataFrame:
    """Explode the feeds' responses into one row per `record`, with its `position`, `key` and any `problem`.

    A response with no records yields one row with a null `position`. If the response is unusable,
    `problem` holds its outcome.
    """
    feed_responses = repartition_if_small(
        responses.where(col("feed").isin([feed.name for feed in feeds]))
    )
    metadata_columns = [name for name in responses.columns if name != "body"]
    raw_key, *derived_columns = _record_columns(tuple(feeds))
    return (
        parse_responses(feed_responses, feeds, every_string)
        .select(
            *metadata_columns,
            "outcome",
            posexplode_outer("records").alias("at", "record"),
        )
        .select("*", raw_key)
        .select(*metadata_columns, "record", "key_value", *derived_columns)
    )


@built_once
def _record_columns(feeds: tuple[Feed, ...]) -> tuple[Column, ...]:
    """Build a record's `key_value` column, and the `position`, `key` and `problem` columns to select after it."""
    record = col("record")
    raw_key = col("key_value")
    key = J.as_id(raw_key)
    problem = (
        when(col("at").isNull(), nullif(col("outcome"), lit("ok")))
        .when(~coalesce(J.is_object(record), lit(False)), "not_object")
        .when(raw_key.isNull(), "missing_key")
        .when(key.isNull(), "bad_key")
    )
    return (
        evaluate_once(key_value(record, feeds)).alias("key_value"),
        (col("at") + 1).alias("position"),
        key.alias("key"),
        problem.alias("problem"),
    )


def extract_versions(responses: DataFrame, *feeds: Feed) -> DataFrame:
    """Return the records from the given feeds that have a valid key."""
    return extract_records(responses, feeds).where(col("key").isNotNull())


def daily_versions(feed_versions: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return `extra_columns` from the latest version for each `key` and `sync_date` of a single feed."""
    projected = feed_versions.select("key", "sync_date", load_order(), *extra_columns)
    return last_per_key(projected, ["key", "sync_date"], ["version"]).drop("version")


def rejected_records(all_records: DataFrame) -> DataFrame:
    """Return the distinct skipped records with their rejection reason and invalid key."""
    rejected = all_records.dropna(subset=["problem", "position"])
    return rejected.select(
        "response_id", "position", "feed", *_reject_columns()
    ).distinct()


@built_once
def _reject_columns() -> tuple[Column, ...]:
    return (
        col("problem").alias("reason"),
        J.as_scalar_text(col("key_value")).alias("key_text"),
        J.as_json(col("record")).alias("record"),
    )


def rejected_responses(all_records: DataFrame) -> DataFrame:
    """Return the distinct unusable responses with their rejection reason."""
    failed = all_records.where(col("problem").isNotNull() & col("position").isNull())
    reason = col("problem").alias("reason")
    return failed.select(
        "response_id", "feed", "sync_date", "team_id", "status", reason
    ).distinct()
