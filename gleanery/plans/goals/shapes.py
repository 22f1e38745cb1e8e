"""API document schemas and helpers for parsing the raw tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    transform,
    try_divide,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.binding import let, evaluate_once
from gleanery.functions.numbers import precise_difference
from gleanery.operators.documents import (
    EPOCH,
    ID,
    INT,
    NAME,
    NUMBER,
    TEXT,
    DocumentSchema,
    parse_documents,
    explode_elements,
)
from gleanery.plans.goals.feeds import GOALS, MEMBERS, TEAMS, USERS, Feed
from gleanery.session import repartition_if_small

# Schemas for each API object type. Field order matches the column order of the typed tables.
USER_SHAPE = DocumentSchema(
    email=TEXT,
    org_id=ID,
    status=TEXT,
    create_at=EPOCH,
    external_id=TEXT,
    created_from=TEXT,
    last_visited_at=EPOCH,
)
TEAM_SHAPE = DocumentSchema(
    team_name=TEXT,
    team_type=TEXT,
    created_at=EPOCH,
    team_owner=ID,
    updated_at=EPOCH,
    external_id=TEXT,
    created_from=TEXT,
    parent_team_id=TEXT,
)
MEMBER_SHAPE = DocumentSchema(
    id=ID, email=TEXT, last_name=TEXT, team_role=TEXT, first_name=TEXT
)
GOAL_SHAPE = DocumentSchema(
    goal_id=ID,
    goal_name=TEXT,
    goal_type=NAME,
    goal_owner=ID,
    goal_status=INT,
    goal_team_id=ID,
    goal_progress=TEXT,
    goal_create_at=EPOCH,
    goal_narrative=TEXT,
    goal_team_name=TEXT,
    goal_created_by=ID,
    goal_permission=TEXT,
    goal_start_date=EPOCH,
    goal_updated_by=ID,
    goal_modified_at=EPOCH,
    goal_target_date=EPOCH,
    goal_owner_full_name=TEXT,
)
METRIC_SHAPE = DocumentSchema(
    metric_id=ID,
    metric_name=TEXT,
    metric_unit=NAME,
    metric_owner=ID,
    metric_target=NUMBER,
    metric_create_at=EPOCH,
    metric_created_by=ID,
    metric_updated_by=ID,
    metric_last_update=EPOCH,
    metric_next_update=EPOCH,
    metric_source_from=TEXT,
    metric_initial_data=NUMBER,
    metric_progress_type=NAME,
    metric_achieve_target=NUMBER,
    metric_update_interval=NAME,
    metric_update_interval_day=TEXT,
)

DOCUMENT_SHAPES = {
    USERS: USER_SHAPE,
    TEAMS: TEAM_SHAPE,
    MEMBERS: DocumentSchema(),
    GOALS: GOAL_SHAPE,
}

# The array field that holds a document's members or metrics, and its element schema.
LIST_FIELDS = {MEMBERS: "team_members", GOALS: "goal_metrics"}
ELEMENT_SHAPES = {MEMBERS: MEMBER_SHAPE, GOALS: METRIC_SHAPE}


def stored_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Project a raw table to `key` and escaped `record`, matching the format of feed versions."""
    df = repartition_if_small(raw_df.select(feed.key, feed.document))
    return df.select(
        col(feed.key).alias("key"), J.escape_scalars(col(feed.document)).alias("record")
    )


def parse_records(records: DataFrame, feed: Feed, with_list: bool = True) -> DataFrame:
    """Replace `record` with its parsed `values`, plus `list` if `with_list` is set and the feed has one."""
    list_field = LIST_FIELDS.get(feed) if with_list else None
    return parse_documents(
        records, col("record"), DOCUMENT_SHAPES[feed], list_field
    ).drop("record")


def valid_documents(
    raw_df: DataFrame, feed: Feed, *fields: str, with_list: bool = False
) -> DataFrame:
    """Return `key` and the given typed fields for each valid stored user, team or goal."""
    schema = DOCUMENT_SHAPES[feed]
    parsed_df = parse_records(stored_records(raw_df, feed), feed, with_list)
    extra_cols = ["list"] if with_list else []
    return parsed_df.where(schema.is_valid()).select(
        "key", *schema.typed(*fields), *extra_cols
    )


def valid_list_elements(
    parsed_df: DataFrame,
    schema: DocumentSchema,
    passthrough_cols: list[str],
    *fields: str
) -> DataFrame:
    """Explode `list` and return `passthrough_cols`, `position` and the given typed fields per valid element."""
    elements = explode_elements(parsed_df, schema, *passthrough_cols).where(
        (col("position") > 0) & schema.is_valid()
    )
    return elements.select(*passthrough_cols, "position", *schema.typed(*fields))


def valid_members(members_raw: DataFrame, *fields: str) -> DataFrame:
    """Return the team `key`, `position` and the given typed fields for each valid stored member."""
    parsed_df = parse_records(stored_records(members_raw, MEMBERS), MEMBERS)
    return valid_list_elements(parsed_df, MEMBER_SHAPE, ["key"], *fields)


def team_member_ids(members_raw: DataFrame) -> DataFrame:
    """Return each `team_id` with its distinct member IDs as `people` (null if the list is malformed)."""
    members = J.parse_object_array(col("list"), ["id"])
    member_ids = array_distinct(array_compact(transform(members["id"], J.as_id)))
    parsed_df = parse_records(stored_records(members_raw, MEMBERS), MEMBERS)
    return parsed_df.select(
        col("key").alias("team_id"), evaluate_once(member_ids).alias("people")
    )


def memberships(members_raw: DataFrame) -> DataFrame:
    """Return distinct (`team_id`, `user_id`) pairs, deduplicated without a shuffle."""
    return team_member_ids(members_raw).select(
        "team_id", explode("people").alias("user_id")
    )


def attainment(metric: Column) -> Column:
    """Compute a metric's progress from its initial value to its target as a ratio in [0, 1].

    The result is exactly 1 only when the target is reached. It is null if the initial, target or current
    value is null, or if the target equals the initial value. Supports increasing and decreasing targets.
    """

    def compute_ratio(operands: Column) -> Column:
        start, target, value = (operands[i] for i in range(3))
        is_reached = when(target > start, value >= target).otherwise(value <= target)
        ratio = try_divide(
            precise_difference(value, start), precise_difference(target, start)
        )
        clamped_ratio = least(greatest(ratio, lit(0.0)), lit(math.nextafter(1.0, 0.0)))
        is_measured = (target != start) & value.isNotNull()
        return when(is_measured, when(is_reached, 1.0).otherwise(clamped_ratio))

    fields = ("metric_initial_data", "metric_target", "metric_achieve_target")
    return let(
        array(*(METRIC_SHAPE.read(metric, name) for name in fields)), compute_ratio
    )
