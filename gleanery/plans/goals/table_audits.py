"""Data quality checks on the raw tables for rebuild-blocking errors and inconsistent denormalised fields."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.text import fold
from gleanery.operators.constraints import find_orphan_keys, find_key_violations
from gleanery.operators.documents import valid_elements
from gleanery.operators.joins import lookup
from gleanery.plans.goals import typed
from gleanery.plans.goals.feeds import GOALS, TEAMS, USERS, Feed
from gleanery.plans.goals.shapes import (
    GOAL_SHAPE,
    METRIC_SHAPE,
    parse_records,
    stored_records,
    valid_documents,
    valid_members,
)
from gleanery.session import run_concurrently, stage


def cast_failures(raw_tables: dict[Feed, DataFrame]) -> DataFrame:
    """Find malformed lists and stored values that cannot be cast to their declared type."""

    def build_error_struct(table: typed.TypedTable) -> Column:
        fields = (f"{table.name}.{name}" for name in ("raw_key", "position", "faults"))
        return struct(lit(table.name).alias("table_name"), *fields)

    failures_per_feed = (
        typed.type_records(stored_records(raw_tables[feed], feed), tables)
        .select(inline(array(*map(build_error_struct, tables))))
        .select("table_name", "raw_key", "position", inline("faults"))
        for feed, tables in typed.by_feed(typed.TYPED_TABLES).items()
    )
    failures = reduce(DataFrame.union, failures_per_feed)
    return failures.withColumn("value", J.as_scalar_text(col("value")))


def _goal_and_metric_keys(goals_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extract the key columns of valid goals and valid metrics in a single pass over the JSON."""
    metric_ids = transform(
        valid_elements(METRIC_SHAPE),
        lambda metric: METRIC_SHAPE.read(metric, "metric_id"),
    )
    keys = stage(
        parse_records(stored_records(goals_raw, GOALS), GOALS).select(
            "key",
            GOAL_SHAPE.is_valid().alias("is_valid"),
            *GOAL_SHAPE.typed("goal_id", "goal_owner", "goal_team_id"),
            metric_ids.alias("metric_ids"),
        )
    )
    return keys.where("is_valid"), keys.select(
        "key", explode("metric_ids").alias("metric_id")
    )


def primary_key_violations(goals_raw: DataFrame) -> DataFrame:
    """Find null and duplicate goal and metric IDs, the two primary keys parsed from documents."""
    goals, metrics = _goal_and_metric_keys(goals_raw)
    raw_key_aggs = F.min("key").alias("first_raw_key"), F.max("key").alias(
        "last_raw_key"
    )

    def find_violations(table_name: str, df: DataFrame, key_col: str) -> DataFrame:
        key = col(key_col)
        return find_key_violations(df, key_col, *raw_key_aggs).select(
            lit(table_name).alias("table_name"),
            coalesce(key.cast("string"), lit("")).alias("key_text"),
            when(key.isNull(), "null").otherwise("repeated").alias("problem"),
            "row_count",
            "first_raw_key",
            "last_raw_key",
        )

    return find_violations("goals", goals, "goal_id").union(
        find_violations("metrics", metrics, "metric_id")
    )


def foreign_key_violations(
    users_raw: DataFrame, teams_raw: DataFrame, goals_raw: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys in valid goals and metrics, grouped by rule and missing ID."""
    goals, metrics = _goal_and_metric_keys(goals_raw)
    rules = {
        "goal_owner": (
            goals,
            "goal_owner",
            valid_documents(users_raw, USERS).select("key"),
        ),
        "goal_team": (
            goals,
            "goal_team_id",
            valid_documents(teams_raw, TEAMS).select("key"),
        ),
        "goal_lineage": (goals, "goal_id", goals_raw.select("goal_id")),
        "metric_goal": (metrics, "key", goals.select("goal_id").distinct()),
    }
    violations = (
        find_orphan_keys(*rule_args, F.min("key").alias("first_raw_key")).select(
            lit(rule), "*"
        )
        for rule, rule_args in rules.items()
    )
    return reduce(DataFrame.union, violations).toDF(
        "rule", "missing_id", "child_rows", "first_raw_key"
    )


def copied_field_mismatches(
    users_raw: DataFrame,
    teams_raw: DataFrame,
    members_raw: DataFrame,
    goals_raw: DataFrame,
) -> DataFrame:
    """Find denormalised goal team names and member emails that differ from their source or have no source row."""

    def find_mismatches(
        rule: str, copied_df: DataFrame, source_df: DataFrame, match_condition: Column
    ) -> DataFrame:
        copied_df = copied_df.toDF(
            "raw_key", "position", "source_id", "copied_value"
        ).dropna()
        source_df = source_df.toDF("source_id", "source_value").withColumn(
            "found", lit(True)
        )
        mismatch_type = when(col("found"), "differs").otherwise("no_source")
        return (
            lookup(copied_df, source_df, "source_id")
            .where(~coalesce(match_condition, lit(False)))
            .select(lit(rule).alias("rule"), "*", mismatch_type.alias("problem"))
            .select(
                "rule",
                "raw_key",
                "position",
                "problem",
                "source_id",
                copied_value,
                source_value,
            )
        )

    copied_value = col("copied_value")
    source_value = col("source_value")
    goals = valid_documents(goals_raw, GOALS, "goal_team_id", "goal_team_name")
    name_mismatches, email_mismatches = run_concurrently(
        goals_raw.sparkSession,
        lambda: find_mismatches(
            "goal_team_name",
            goals.select("key", lit(0), "goal_team_id", "goal_team_name"),
            valid_documents(teams_raw, TEAMS, "team_name"),
            copied_value == source_value,
        ),
        lambda: find_mismatches(
            "member_email",
            valid_members(members_raw, "id", "email"),
            valid_documents(users_raw, USERS, "email"),
            fold(copied_value) == fold(source_value),
        ),
    )
    return name_mismatches.union(email_mismatches)
