"""Track changes between syncs. The raw tables keep only the latest version of each document."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    first,
    get,
    lag,
    lit,
    map_from_entries,
    map_zip_with,
    max_by,
    posexplode,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    transform,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.binding import let
from gleanery.functions.numbers import precise_difference
from gleanery.operators.documents import valid_elements
from gleanery.operators.keyed import last_per_key
from gleanery.operators.ordered import build_validity_periods
from gleanery.plans.goals import feeds
from gleanery.plans.goals.feeds import GOALS, MEMBERS, Feed
from gleanery.plans.goals.shapes import (
    GOAL_SHAPE,
    MEMBER_SHAPE,
    METRIC_SHAPE,
    parse_records,
    stored_records,
)
from gleanery.sources.store import Store

# Slopes and forecasts with a magnitude below this are treated as rounding error.
_EPSILON = 1e-6


def goal_history(responses: DataFrame) -> DataFrame:
    """Build validity periods for each goal's status, owner, team and progress. Invalid values become null."""
    tracked_fields = ("goal_status", "goal_owner", "goal_team_id", "goal_progress")
    values = J.parse_fields(col("record"), tracked_fields).alias("values")
    daily_goals = feeds.daily_versions(
        feeds.extract_versions(responses, GOALS), values
    ).select(
        col("key").alias("goal_id"), "sync_date", *GOAL_SHAPE.typed(*tracked_fields)
    )
    return build_validity_periods(
        daily_goals, "goal_id", "sync_date", tracked_fields
    ).drop("dates", "previous")


def write_goal_history(responses: DataFrame, store: Store) -> DataFrame:
    """Overwrite the `goal_history` table and return it."""
    with store.commit() as commit:
        return commit.replace("goal_history", goal_history(responses))


def document_changes(
    responses: DataFrame, raw_tables: dict[Feed, DataFrame]
) -> DataFrame:
    """Return the top-level scalar fields of stored documents that loading `responses` would change."""
    versions = feeds.extract_versions(responses, *raw_tables)
    latest = last_per_key(
        versions.select(
            "feed", "key", feeds.load_order(), col("record").alias("latest")
        ),
        ["feed", "key"],
        ["version"],
    )
    stored = reduce(
        DataFrame.union,
        (
            stored_records(raw_table, feed).withColumn("feed", lit(feed.name))
            for feed, raw_table in raw_tables.items()
        ),
    )
    value_pairs = map_zip_with(
        J.parse_object_as_map(col("record")),
        J.parse_object_as_map(col("latest")),
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    old, new = col("pair.old"), col("pair.new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        stored.join(latest.hint("merge"), ["feed", "key"])
        .select("feed", "key", explode(value_pairs).alias("field", "pair"))
        .where(~old.eqNullSafe(new) & ~J.is_nested(old) & ~J.is_nested(new))
        .select(
            "feed",
            col("key").alias("record_id"),
            "field",
            change_type.alias("change"),
            J.as_text(old).alias("old_value"),
            J.as_text(new).alias("new_value"),
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def membership_changes(responses: DataFrame, members_raw: DataFrame) -> DataFrame:
    """Return users who joined, left or changed role between a team's consecutive parseable member lists."""
    fetched = feeds.extract_versions(responses, MEMBERS).select(
        "key", "record", "sync_date", feeds.load_order()
    )
    # The stored list has a null sync date, so it sorts first and serves as each team's baseline.
    member_lists = fetched.unionByName(
        stored_records(members_raw, MEMBERS), allowMissingColumns=True
    )
    snapshots = parse_records(member_lists, MEMBERS).select(
        "key", "sync_date", "version", _member_roles().alias("roles")
    )
    daily_snapshots = last_per_key(snapshots, ["key", "sync_date"], ["version"]).where(
        col("roles").isNotNull()
    )
    previous_roles = lag("roles").over(Window.partitionBy("key").orderBy("sync_date"))
    role_pairs = map_zip_with(
        map_from_entries("before"),
        map_from_entries("roles"),
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    old, new = col("pair.old"), col("pair.new")
    change_type = (
        when(old.isNull(), "joined")
        .when(new.isNull(), "left")
        .otherwise("role_changed")
    )
    return (
        daily_snapshots.withColumn("before", previous_roles)
        .where(col("before") != col("roles"))
        .select("key", "sync_date", explode(role_pairs).alias("user_id", "pair"))
        .where(~old.eqNullSafe(new))
        .select(
            col("key").alias("team_id"),
            "sync_date",
            "user_id",
            change_type.alias("change"),
            old["role"].alias("old_role"),
            new["role"].alias("new_role"),
        )
    )


def _member_roles() -> Column:
    """Parse the member `list` into (id, (role)) entries sorted by ID, keeping each member's last role."""

    def to_entry(member: Column, index: Column) -> Column:
        role = struct(MEMBER_SHAPE.read(member, "team_role").alias("role"))
        return struct(
            MEMBER_SHAPE.read(member, "id").alias("id"),
            index.alias("at"),
            role.alias("held"),
        )

    def deduplicate_by_id(entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return entry["id"].isNotNull() & ~entry["id"].eqNullSafe(
                get(entries, index + 1)["id"]
            )

        return transform(
            F.filter(entries, is_last), lambda entry: struct(entry["id"], entry["held"])
        )

    members = J.parse_object_array(col("list"), ["id", "team_role"])
    return let(sort_array(transform(members, to_entry)), deduplicate_by_id)


def metric_forecast(
    responses: DataFrame, horizon: date, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line to each metric's daily values and forecast its value on `horizon`."""
    fields = {
        "metric_id": "metric_id",
        "value": "metric_achieve_target",
        "target": "metric_target",
    }

    def parse_reading(values: Column) -> Column:
        return struct(
            *(
                METRIC_SHAPE.read(values, field).alias(name)
                for name, field in fields.items()
            )
        )

    versions = parse_records(feeds.extract_versions(responses, GOALS), GOALS)
    metric_keys = ["goal_id", "metric_id"]
    readings = (
        feeds.daily_versions(
            versions,
            transform(valid_elements(METRIC_SHAPE), parse_reading).alias("readings"),
        )
        .select(col("key").alias("goal_id"), "sync_date", posexplode("readings"))
        .select("goal_id", "sync_date", "pos", "col.*")
        .dropna(subset=["metric_id", "value"])
        .repartition(*metric_keys)
    )
    points = last_per_key(readings, [*metric_keys, "sync_date"], ["pos"])
    # Fit on offsets from the first value to avoid losing precision in the conversion to double.
    first_value = first("value").over(
        Window.partitionBy(*metric_keys).orderBy("sync_date")
    )
    value_offset = precise_difference(col("value"), col("base"))
    day_offset = datediff("sync_date", lit(horizon))
    forecast = F.max("base").cast("double") + regr_intercept(value_offset, day_offset)
    return (
        points.withColumn("base", first_value)
        .groupBy(*metric_keys)
        .agg(
            count("*").cast("int").alias("points"),
            _zero_if_negligible(regr_slope(value_offset, day_offset)).alias("slope"),
            _zero_if_negligible(forecast).alias("forecast"),
            max_by("value", "sync_date").alias("latest_value"),
            max_by("target", "sync_date").alias("target"),
        )
        .where(col("points") >= min_points)
    )


def _zero_if_negligible(number: Column) -> Column:
    return when(F.abs(number) < _EPSILON, 0.0).otherwise(number)
