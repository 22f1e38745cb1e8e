"""Reports on organisation structure: team hierarchy, membership overlap and duplicate accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.text import fold, strip
from gleanery.operators.graph import connected_components
from gleanery.operators.joins import skew_aware_join
from gleanery.operators.similarity import jaccard_self_join
from gleanery.operators.trees import build_forest, root_paths, subtree_totals
from gleanery.plans.goals.feeds import CLOSED, GOALS, OPEN, TEAMS, USERS
from gleanery.plans.goals.shapes import (
    memberships,
    parse_records,
    stored_records,
    team_member_ids,
    valid_documents,
)
from gleanery.session import run_concurrently, stage


def _parent_links(teams_raw: DataFrame) -> DataFrame:
    parent_id = J.as_id(col("values.parent_team_id"))
    teams = parse_records(stored_records(teams_raw, TEAMS), TEAMS)
    return teams.select(col("key").alias("node"), parent_id.alias("parent"))


def team_hierarchy(teams_raw: DataFrame) -> DataFrame:
    """Return each team's root, depth and path, flagging teams that are in or descend from a cycle."""
    path = col("path")
    state = (
        when(col("in_loop"), "in_loop")
        .when(path.isNull(), "below_loop")
        .otherwise("rooted")
    )
    return root_paths(build_forest(_parent_links(teams_raw))).select(
        col("node").alias("team_id"),
        col("parent").alias("parent_id"),
        state.alias("state"),
        path[0].alias("root_id"),
        (array_size(path) - 1).alias("depth"),
        array_join(path.cast("array<string>"), "/").alias("path"),
    )


def subtree_rollup(
    teams_raw: DataFrame, members_raw: DataFrame, goals_raw: DataFrame
) -> DataFrame:
    """Count the teams, distinct people and goals in each team's subtree, including the team itself."""
    status = col("goal_status")
    direct_goal_counts = (
        valid_documents(goals_raw, GOALS, "goal_team_id", "goal_status")
        .groupBy(col("goal_team_id").alias("node"))
        .agg(
            count_if(status == OPEN).alias("open_goals"),
            count_if(status == CLOSED).alias("closed_goals"),
        )
    )
    forest, direct_goal_counts, direct_members = run_concurrently(
        teams_raw.sparkSession,
        lambda: build_forest(_parent_links(teams_raw)),
        lambda: stage(direct_goal_counts),
        lambda: stage(memberships(members_raw).toDF("node", "item")),
    )
    totals = subtree_totals(forest, direct_goal_counts, direct_members)
    team_totals = totals.withColumnsRenamed(
        {"node": "team_id", "nodes": "teams", "items": "people"}
    )
    return team_totals.select(
        "team_id", "teams", "people", "open_goals", "closed_goals"
    )


def team_overlap(
    members_raw: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return team pairs whose member sets have a Jaccard similarity of at least `threshold`."""
    pairs = jaccard_self_join(
        team_member_ids(members_raw).toDF("item", "tokens"), threshold
    )
    return pairs.withColumnsRenamed({"item_a": "team_a", "item_b": "team_b"})


def duplicate_accounts(users_raw: DataFrame) -> DataFrame:
    """Resolve accounts to people by matching on email, or on external ID within an organisation.

    Each account is linked only to the lowest account ID with the same match key, so the number of
    edges grows linearly rather than quadratically with the number of accounts sharing a key.
    """
    email = fold(col("email"))
    external_id = col("external_id")
    org_id = col("org_id")
    match_keys = array(
        when(email != "", concat(lit("email:"), email)),
        when(
            strip(external_id) != "",
            concat(org_id.cast("string"), lit(":"), external_id),
        ),
    )
    users = valid_documents(users_raw, USERS, "email", "external_id", "org_id")
    users = stage(
        users.select(col("key").alias("node"), array_compact(match_keys).alias("clues"))
    )
    account_keys = users.select("node", explode("clues").alias("clue"))
    key_stats = account_keys.groupBy("clue").agg(
        F.min("node").alias("first"), count("*").alias("holders")
    )
    edges = skew_aware_join(
        account_keys, key_stats.where(col("holders") > 1), "clue"
    ).select("node", "first")
    components = connected_components(edges)
    component_sizes = components.groupBy(col("least").alias("person_id")).agg(
        (count("*") + 1).alias("accounts")
    )
    resolved_users = users.join(components, "node", "left").select(
        col("node").alias("user_id"), coalesce("least", "node").alias("person_id")
    )
    with_counts = skew_aware_join(resolved_users, component_sizes, "person_id", "left")
    return with_counts.select("user_id", "person_id", "accounts").fillna(
        1, ["accounts"]
    )
