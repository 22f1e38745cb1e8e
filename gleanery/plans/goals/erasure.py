"""Erase users' names and contact details (PII) from raw documents, including denormalized copies.

Keys and references are preserved, so the typed tables can still be rebuilt. Documents with nothing to erase
keep their exact text, even if null or malformed. Redacted documents keep their unknown fields, number formatting
and array order.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    map_filter,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.binding import let, evaluate_once
from gleanery.operators.joins import lookup
from gleanery.operators.keyed import semi_join_batch
from gleanery.plans.goals.feeds import GOALS, MEMBERS, USERS, Feed
from gleanery.plans.goals.shapes import (
    LIST_FIELDS,
    USER_SHAPE,
    parse_records,
    stored_records,
)
from gleanery.plans.goals.sync import GOALS_BEFORE_SYNC, raw_schema
from gleanery.session import short_lived_scratch, run_concurrently, stage
from gleanery.sources.buckets import KeyedTable
from gleanery.sources.store import Commit, Store
from gleanery.sources.tables import superseded_folders

# PII fields in a user's own document, in their member list entries, and in the goals they own.
PERSONAL_FIELDS = {
    USERS: ("email", "external_id", "profile"),
    MEMBERS: ("email", "first_name", "last_name"),
    GOALS: ("goal_owner_full_name",),
}


def users_with_status(users_raw: DataFrame, status: str) -> DataFrame:
    """Return the `user_id` of every stored user with exactly this status, including invalid records."""
    parsed_users = parse_records(stored_records(users_raw, USERS), USERS)
    return parsed_users.where(
        USER_SHAPE.read(col("values"), "status") == status
    ).select(col("key").alias("user_id"))


def erase_users(store: Store, people: DataFrame) -> list[str]:
    """Erase the PII of each `user_id` in `people` from the three raw tables and return the folders to delete.

    The tables are committed atomically, so an interrupted run is safe to retry. `erasures` logs the `table_name`, `id`
    and `removed` field count of each changed row, but no values. Only storage cells containing those rows are rewritten.

    Afterwards, no table in the store references an earlier copy of a changed document. This function never deletes
    files, so the erasure is only complete once the returned folders and any adopted files have been removed.
    Landed responses and previously derived tables are not modified.
    """
    with short_lived_scratch(store.spark), store.commit() as commit:
        commit.require(*(feed.table for feed in PERSONAL_FIELDS))
        people = stage(people.select(col("user_id").cast("long")).dropna().distinct())
        audit_logs = run_concurrently(
            store.spark,
            *(partial(_erase_from, commit, people, feed) for feed in PERSONAL_FIELDS)
        )
        commit.append("erasures", reduce(DataFrame.union, audit_logs), rebalance=True)
        commit.forget(GOALS_BEFORE_SYNC)
    return superseded_folders(store, *(feed.table for feed in PERSONAL_FIELDS))


def _erase_from(commit: Commit, people: DataFrame, feed: Feed) -> DataFrame:
    """Redact one raw table and return its audit rows. IDs are matched first, so only matching documents are fully parsed."""
    records = stored_records(commit.read(feed.table), feed)
    user_refs = records.select(
        "key", explode(_referenced_user_ids(feed)).alias("user_id")
    ).dropna()
    matched_ids = stage(
        lookup(user_refs, people, "user_id", "left_semi")
        .groupBy("key")
        .agg(collect_set("user_id"))
    )
    candidates = semi_join_batch(
        commit.read(feed.table).select(feed.key, feed.document).toDF("key", "document"),
        matched_ids,
        "key",
    )
    redacted = _redact_document(
        feed, J.escape_scalars(col("document"), every_string=True), col("named")
    )
    changes = stage(
        candidates.join(matched_ids.toDF("key", "named"), "key")
        .select(col("key").alias(feed.key), evaluate_once(redacted).alias("erased"))
        .select(feed.key, "erased.*")
        .where(col("removed") > 0)
    )
    table = KeyedTable(commit, feed.table, feed.key, raw_schema(feed))

    def apply_changes(stored: DataFrame) -> DataFrame:
        joined = stored.join(table.aligned(changes).hint("merge"), feed.key, "left")
        return joined.withColumn(feed.document, coalesce("json", feed.document))

    table.rewrite(changes, apply_changes)
    return changes.select(
        lit(feed.table).alias("table_name"), col(feed.key).alias("id"), "removed"
    )


def _referenced_user_ids(feed: Feed) -> Column:
    """Return the IDs of users whose PII may appear in the escaped `record`."""
    if feed == USERS:
        return array("key")
    field_name = LIST_FIELDS[MEMBERS] if feed == MEMBERS else "goal_owner"
    value = J.parse_strict(col("record"), J.build_struct_schema([field_name]))[
        field_name
    ]
    return (
        transform(let(value, J.elements_of), _member_id)
        if feed == MEMBERS
        else array(let(value, J.as_id))
    )


def _member_id(member: Column) -> Column:
    return let(J.parse_fields(member, ["id"])["id"], J.as_id)


def _redact_document(feed: Feed, document: Column, user_ids: Column) -> Column:
    """Redact an escaped document, returning a struct of the new `json` and the `removed` field count."""
    if feed != MEMBERS:
        return _drop_json_fields(document, PERSONAL_FIELDS[feed])

    def redact_member(member: Column) -> Column:
        should_redact = array_contains(user_ids, _member_id(member))
        return when(
            should_redact, _drop_json_fields(member, PERSONAL_FIELDS[feed])
        ).otherwise(_redaction_result(J.as_json(member), 0))

    def redact_team(fields: Column) -> Column:
        def replace_members(members: Column) -> Column:
            members_json = concat(lit("["), array_join(members["json"], ","), lit("]"))
            serialized_fields = transform_values(
                fields,
                lambda name, value: when(
                    name == LIST_FIELDS[feed], members_json
                ).otherwise(J.as_json(value)),
            )
            return _redaction_result(
                J.to_json_object(serialized_fields),
                aggregate(members["removed"], lit(0).cast("long"), _add),
            )

        return let(
            transform(J.elements_of(fields[LIST_FIELDS[feed]]), redact_member),
            replace_members,
        )

    return let(J.parse_object_as_map(document), redact_team)


def _drop_json_fields(escaped_object: Column, names: Sequence[str]) -> Column:
    def drop_fields(fields: Column) -> Column:
        remaining_fields = map_filter(fields, lambda name, _: ~name.isin(*names))
        serialized_fields = transform_values(
            remaining_fields, lambda _, value: J.as_json(value)
        )
        return _redaction_result(
            J.to_json_object(serialized_fields), size(fields) - size(remaining_fields)
        )

    return let(J.parse_object_as_map(escaped_object), drop_fields)


def _redaction_result(json: Column, removed: Column | int) -> Column:
    return struct(json.alias("json"), lit(removed).cast("long").alias("removed"))


def _add(total: Column, number: Column) -> Column:
    return total + number
