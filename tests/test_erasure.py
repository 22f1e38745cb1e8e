"""Tests for erasing user PII from raw documents. All users and malformed documents here are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gleanery.plans.goals import erasure, queries, sync
from gleanery.plans.goals.feeds import GOALS
from tests.builders import INITIAL_LOAD_TIME, api_response, raw_row, write_tables
from tests.comparing import assert_rows_equal, normalized_rows
from tests.plain import goals as plain
from tests.plain.basics import Tables

DOCUMENTS = {
    "users_raw": [
        '{"status": "disabled", "email": "a", "email": "b", "external_id": null, "profile": {"x": [1.50]}}',
        r'{"status":"disabled","n":1.50,"s":"12","t":"~[","b":true,"q\"":{"email":"x","n":-0},"email":1,"z":null}',
        '{ "status" : "disabled", "Email": "stays" }',
        '{"status": "Disabled", "email": "stays"}',
        '{"status": "disabled", "email": "cut',
        None,
    ],
    "team_members_raw": [
        '{"team_members": [{"id": " 1 ", "email": "a", "last_name": null, "role": 2e3}, {"id": 3, "email": "b"}]}',
        '{"team_members": [7, "{\\"id\\": 0}", null, [{"id": 0, "email": "c"}], {"id": 0, "first_name": "d"}], "k": 1}',
        '{"team_members": {"id": 0, "email": "not in a list"}}',
        '{"team_members": [{"id": 0.0, "email": "a bad id"}, {"email": "no id"}, {"id": 2}]}',
    ],
    "goals_raw": [
        '{"goal_owner": "0", "goal_owner_full_name": "A B", "goal_metrics": [{"metric_target": 0.10}]}',
        '{"goal_owner": 3, "goal_owner_full_name": "C D"}',
        '{"goal_owner": 1,  "goal_status": "bad"}',
        "[]",
    ],
}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erases_only_pii_fields_of_target_users(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = {
        name: [(key, INITIAL_LOAD_TIME, text) for key, text in enumerate(docs)]
        for name, docs in DOCUMENTS.items()
    }
    folder = write_tables(tmp_path, **rows)
    result = queries.erase_users(spark, folder).toArrow()
    assert_rows_equal(normalized_rows(result), plain.erase_users(Tables(folder)))
    unchanged = [row for row in result.to_pylist() if not row["removed"]]
    assert len(unchanged) == 9 and all(
        row["document"] == DOCUMENTS[row["table_name"]][row["id"]] for row in unchanged
    )


def test_erased_pii_remains_only_in_superseded_folders_after_replay(
    table, frame, store_with, stop_in
):
    store = store_with(
        users_raw=[raw_row(2, email="stays")],
        teams_raw=[],
        team_members_raw=[],
        goals_raw=[],
    )
    goal = {"goal_id": 5, "goal_owner": 1, "goal_owner_full_name": "gone"}
    responses = [
        api_response(1, 0, "users", {"user_id": 1, "email": "gone", "a": 0}),
        api_response(2, 0, "goals", goal),
    ]
    responses_df = frame("api_responses", responses)
    users_df = table([(1,), (1,), (None,)], "user_id")
    for run_id in ("monday", "tuesday"):
        sync.sync(responses_df, store, run_id)
    with stop_in(
        erasure, "_erase_from", when=lambda commit, users_df, feed: feed == GOALS
    ):
        erasure.erase_users(store, users_df)
    superseded = tuple(
        folder.removeprefix("file:") for folder in erasure.erase_users(store, users_df)
    )
    sync.sync(responses_df, store, "a replay")

    files = Path(store.path.removeprefix("file:")).rglob("*.parquet")
    files_with_pii = [
        str(file)
        for file in files
        if "gone" in str(pq.ParquetFile(file).read().to_pylist())
    ]
    assert files_with_pii and all(
        file.startswith(superseded) for file in files_with_pii
    )
    erasure.erase_users(store, users_df)
    assert_rows_equal(
        normalized_rows(store.read("erasures")),
        [("users_raw", 1, 1), ("goals_raw", 5, 1)],
    )
