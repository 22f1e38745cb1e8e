"""Daily snapshots of goal state after each sync, rebuilt from stored documents and API responses.

Invalid documents are not filtered out; invalid values are read as null.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lead,
    lit,
    posexplode,
    when,
)

from gleanery.functions import json_values as J
from gleanery.operators.documents import (
    ID,
    INT,
    NUMBER,
    DocumentSchema,
    parse_documents,
)
from gleanery.plans.goals import feeds
from gleanery.plans.goals.feeds import GOALS, OPEN
from gleanery.plans.goals.shapes import stored_records
from gleanery.sources.store import Store

SNAPSHOTS_TABLE = "goal_snapshots"

_STATE_SHAPE = DocumentSchema(
    goal_status=INT, goal_team_id=ID, goal_owner=ID, goal_progress=NUMBER
)


def sync_dates(responses: DataFrame) -> list[date]:
    """Return the sorted distinct sync dates across all feeds. Collects at most one row per calendar day."""
    return sorted(
        day for (day,) in responses.select("sync_date").dropna().distinct().collect()
    )


def backfill(
    goals_raw: DataFrame, responses: DataFrame, store: Store, since: date | None = None
) -> DataFrame:
    """Write and return `goal_snapshots`, with one partition per sync date and one row per goal known by then.

    Each goal uses its latest version as of that date, falling back to `goals_raw`, which must predate all
    responses. For late-arriving responses, rerun with `since` set to their date; earlier partitions are preserved.
    """
    snapshot_dates = [
        day for day in sync_dates(responses) if since is None or day >= since
    ]
    values = J.parse_fields(col("record"), _STATE_SHAPE.kinds).alias("values")
    daily_versions = feeds.daily_versions(
        feeds.extract_versions(responses, GOALS), values
    )
    states = daily_versions.select(
        col("key").alias("goal_id"), "sync_date", *_STATE_SHAPE.typed()
    )
    states = states.unionByName(_stored_states(goals_raw), allowMissingColumns=True)

    def is_effective_on(day: Column) -> Column:
        return coalesce(day >= col("sync_date"), lit(True)) & coalesce(
            day < col("next_date"), lit(True)
        )

    goal_window = Window.partitionBy("goal_id").orderBy("sync_date")
    intervals = states.withColumn("next_date", lead("sync_date").over(goal_window))
    snapshots = intervals.select(
        explode(F.filter(_date_array(snapshot_dates), is_effective_on)).alias(
            "snapshot_date"
        ),
        "goal_id",
        *_STATE_SHAPE.kinds
    )
    with store.commit() as commit:
        commit.create(SNAPSHOTS_TABLE, snapshots.schema, partition_by="snapshot_date")
        commit.replace(
            SNAPSHOTS_TABLE,
            snapshots,
            keep=lambda day: bool(since and day and date.fromisoformat(day) < since),
        )
    return store.read(SNAPSHOTS_TABLE)


def open_goal_flows(
    snapshots: DataFrame, goals_raw: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Compute `open_goals`, their inflow (`entered`), outflow (`exited`) and `mean_progress` per date and team.

    Each date in `snapshot_dates` is compared with the previous one; `goals_raw` is the baseline for the first.
    """
    states = snapshots.unionByName(_stored_states(goals_raw), allowMissingColumns=True)
    is_open = (col("goal_status") == OPEN) & col("goal_team_id").isNotNull()
    next_date_index = coalesce(
        array_position(_date_array(snapshot_dates), col("snapshot_date")), lit(0)
    )
    next_date = get(_date_array(snapshot_dates), next_date_index.cast("int"))
    is_current = col("lag") == 0
    transitions = (
        states.where(is_open)
        .select("*", posexplode(array("snapshot_date", next_date)).alias("lag", "day"))
        .where(col("day").isNotNull())
        .groupBy(
            col("day").alias("snapshot_date"),
            col("goal_team_id").alias("team_id"),
            "goal_id",
        )
        .agg(
            bool_or(is_current).alias("is_open"),
            bool_or(~is_current).alias("was_open"),
            F.max(when(is_current, col("goal_progress").cast("double"))).alias(
                "progress"
            ),
        )
    )
    return transitions.groupBy("snapshot_date", "team_id").agg(
        count_if("is_open").alias("open_goals"),
        count_if(~col("was_open")).alias("entered"),
        count_if(~col("is_open")).alias("exited"),
        avg("progress").alias("mean_progress"),
    )


def _stored_states(goals_raw: DataFrame) -> DataFrame:
    parsed_df = parse_documents(
        stored_records(goals_raw, GOALS), col("record"), _STATE_SHAPE
    )
    return parsed_df.select(col("key").alias("goal_id"), *_STATE_SHAPE.typed())


def _date_array(dates: list[date]) -> Column:
    return lit([str(day) for day in dates]).cast("array<date>")
