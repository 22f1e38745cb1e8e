"""Goal, team and user reports built from valid documents in the raw tables."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    lit,
    posexplode,
    struct,
    transform,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

from gleanery.functions import json_values as J
from gleanery.functions.binding import evaluate_once
from gleanery.operators.documents import valid_elements
from gleanery.operators.joins import skew_aware_join, lookup
from gleanery.plans.goals.feeds import CLOSED, GOALS, OPEN, TEAMS, USERS
from gleanery.plans.goals.shapes import (
    METRIC_SHAPE,
    attainment,
    memberships,
    valid_documents,
    valid_list_elements,
)
from gleanery.session import stage

DAY_SECONDS = 24 * 60 * 60


def epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to Unix epoch seconds, treating naive datetimes as UTC."""
    return int(dt.replace(tzinfo=dt.tzinfo or timezone.utc).timestamp())


def _is_past(deadline_col: str, as_of: datetime) -> Column:
    """Check whether a deadline has passed. The API uses the Unix epoch as a sentinel for 'no deadline'."""
    return (unix_seconds(deadline_col) > 0) & (
        unix_seconds(deadline_col) < epoch_seconds(as_of)
    )


def with_metric_progress(goals: DataFrame) -> DataFrame:
    """Replace `list` with counts of valid, measured and reached metrics, and their mean attainment.

    Metrics are nested in each goal's row, so no shuffle is needed.
    """
    ratios = coalesce(transform(valid_elements(METRIC_SHAPE), attainment), array())
    non_null_ratios = array_compact("shares")
    total = aggregate(non_null_ratios, lit(0.0), lambda acc, ratio: acc + ratio)
    passthrough_cols = [name for name in goals.columns if name != "list"]
    return goals.select(
        *passthrough_cols, evaluate_once(ratios).alias("shares")
    ).select(
        *passthrough_cols,
        array_size("shares").cast("bigint").alias("metrics"),
        array_size(non_null_ratios).cast("bigint").alias("measured"),
        array_size(F.filter("shares", lambda ratio: ratio == 1))
        .cast("bigint")
        .alias("reached"),
        try_divide(total, array_size(non_null_ratios)).alias("attainment"),
    )


def goal_scorecard(
    users_raw: DataFrame, teams_raw: DataFrame, goals_raw: DataFrame
) -> DataFrame:
    """Return each goal with its owner's email, team name and metric progress."""
    fields = ("goal_name", "goal_status", "goal_owner", "goal_team_id")
    goals = with_metric_progress(
        valid_documents(goals_raw, GOALS, *fields, with_list=True)
    )
    owners = valid_documents(users_raw, USERS, "email").toDF(
        "goal_owner", "owner_email"
    )
    teams = valid_documents(teams_raw, TEAMS, "team_name").toDF(
        "goal_team_id", "team_name"
    )
    return lookup(lookup(goals, owners, "goal_owner"), teams, "goal_team_id").select(
        col("key").alias("goal_id"),
        *("goal_name", "goal_status", "owner_email", "team_name"),
        *("metrics", "measured", "reached", "attainment"),
    )


def team_scorecard(
    teams_raw: DataFrame, members_raw: DataFrame, goals_raw: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each team's size, counts of open, closed and overdue goals, and mean open goal progress."""
    fields = (
        "goal_team_id",
        "goal_owner",
        "goal_status",
        "goal_target_date",
        "goal_progress",
    )
    is_open = col("goal_status") == OPEN
    goals = valid_documents(goals_raw, GOALS, *fields).select(
        col("goal_team_id").alias("team_id"),
        col("goal_owner").alias("user_id"),
        "goal_status",
        (is_open & _is_past("goal_target_date", as_of)).alias("is_overdue"),
        when(is_open, J.parse_number(col("goal_progress")).cast("double")).alias(
            "progress"
        ),
    )
    members = memberships(members_raw).withColumn("is_member", lit(True))
    # Aggregate goals and memberships by (team, user) first to avoid skew from large teams.
    per_user = (
        goals.unionByName(members, allowMissingColumns=True)
        .groupBy("team_id", "user_id")
        .agg(
            count("is_member").alias("members"),
            count_if(is_open).alias("open_goals"),
            count_if(col("goal_status") == CLOSED).alias("closed_goals"),
            count_if("is_overdue").alias("overdue_goals"),
            F.sum("progress").alias("progress"),
            count("progress").alias("with_progress"),
        )
    )
    is_non_member = col("user_id").isNotNull() & (col("members") == 0)
    count_cols = [
        "members",
        "open_goals",
        "closed_goals",
        "overdue_goals",
        "outside_owned",
    ]
    per_team = (
        per_user.withColumn("outside_owned", when(is_non_member, col("open_goals")))
        .groupBy("team_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            try_divide(F.sum("progress"), F.sum("with_progress")).alias(
                "mean_progress"
            ),
        )
    )
    teams = valid_documents(teams_raw, TEAMS, "team_name").toDF("team_id", "team_name")
    return teams.join(per_team, "team_id", "left").fillna(0, count_cols)


def user_workload(
    users_raw: DataFrame, members_raw: DataFrame, goals_raw: DataFrame
) -> DataFrame:
    """Count each user's teams, open goals and open metrics, and rank by workload within the organisation."""
    goals = valid_documents(
        goals_raw, GOALS, "goal_status", "goal_owner", with_list=True
    )
    metric_owners = transform(
        valid_elements(METRIC_SHAPE),
        lambda metric: METRIC_SHAPE.read(metric, "metric_owner"),
    )
    owners = concat(array("goal_owner"), coalesce(metric_owners, array()))
    ownership_counts = (
        goals.where(col("goal_status") == OPEN)
        .select(posexplode(owners).alias("at", "user_id"))
        .groupBy("user_id")
        .agg(
            count_if(col("at") == 0).alias("open_goals"),
            count_if(col("at") > 0).alias("open_metrics"),
        )
    )
    team_counts = (
        memberships(members_raw).groupBy("user_id").agg(count("*").alias("teams"))
    )
    count_cols = ["teams", "open_goals", "open_metrics"]
    workload = (col("open_goals") + col("open_metrics")).alias("load")
    users = stage(
        valid_documents(users_raw, USERS, "org_id", "status")
        .withColumnRenamed("key", "user_id")
        .join(team_counts, "user_id", "left")
        .join(ownership_counts, "user_id", "left")
        .fillna(0, count_cols)
        .withColumn("level", struct("org_id", workload))
    )
    # Rank each organisation's distinct workloads instead of its users to keep window partitions small.
    workload_window = Window.partitionBy("level.org_id").orderBy(desc("level.load"))
    rank = F.sum("count").over(workload_window) - col("count") + 1
    ranks = users.groupBy("level").count().select("level", rank.alias("org_rank"))
    ranked = skew_aware_join(users, ranks, "level")
    return ranked.select("user_id", "org_id", "status", *count_cols, "org_rank")


def overdue_metrics(
    users_raw: DataFrame, goals_raw: DataFrame, as_of: datetime
) -> DataFrame:
    """Return metrics of open goals that are overdue for an update, with the user to remind."""
    goals = valid_documents(
        goals_raw, GOALS, "goal_status", "goal_owner", with_list=True
    )
    output_fields = ("metric_id", "metric_name", "metric_update_interval")
    metrics = valid_list_elements(
        goals.where(col("goal_status") == OPEN),
        METRIC_SHAPE,
        ["key", "goal_owner"],
        *(*output_fields, "metric_owner", "metric_next_update"),
    )
    seconds_overdue = epoch_seconds(as_of) - unix_seconds("metric_next_update")
    overdue = metrics.where(_is_past("metric_next_update", as_of)).select(
        col("key").alias("goal_id"),
        "position",
        *output_fields,
        floor(seconds_overdue / DAY_SECONDS).cast("int").alias("days_overdue"),
        coalesce("metric_owner", "goal_owner").alias("remind_user_id"),
    )
    emails = valid_documents(users_raw, USERS, "email").toDF(
        "remind_user_id", "remind_email"
    )
    return lookup(overdue, emails, "remind_user_id").select(
        *overdue.columns, "remind_email"
    )


def activity_cohorts(
    users_raw: DataFrame,
    goals_raw: DataFrame,
    as_of: datetime,
    active_within: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count active, dormant, never-visited and goal-owning users per organisation and sign-up month."""
    owners = (
        valid_documents(goals_raw, GOALS, "goal_owner").select("goal_owner").distinct()
    )
    users = valid_documents(users_raw, USERS, "org_id", "create_at", "last_visited_at")
    # Derive the date from epoch seconds so it is independent of the session time zone.
    signup_date = date_from_unix_date(
        floor(unix_seconds("create_at") / DAY_SECONDS).cast("int")
    )
    last_visit = coalesce(unix_seconds("last_visited_at"), lit(0))
    active_cutoff = epoch_seconds(as_of - active_within)
    return (
        users.dropna(subset=["org_id", "create_at"])
        .join(owners, col("key") == col("goal_owner"), "left")
        .groupBy("org_id", trunc(signup_date, "month").alias("cohort"))
        .agg(
            count("*").alias("users"),
            count_if(last_visit >= active_cutoff).alias("active"),
            count_if((last_visit > 0) & (last_visit < active_cutoff)).alias("dormant"),
            count_if(last_visit <= 0).alias("never_visited"),
            count("goal_owner").alias("goal_owners"),
        )
    )
