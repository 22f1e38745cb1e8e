"""Tests for the sync and rebuild jobs: output tables, rejected records and reruns after interruption."""

import json

import pytest

from gleanery.errors import DataQualityError, MissingTableError
from gleanery.plans.goals import closure_model, snapshots, sync
from gleanery.plans.goals.feeds import GOALS, MEMBERS, USERS
from tests.builders import INITIAL_LOAD_TIME, api_response, day, timestamp_at, raw_row
from tests.comparing import assert_rows_equal, normalized_rows

EMPTY_RAW_TABLES = {
    "users_raw": [],
    "teams_raw": [],
    "team_members_raw": [],
    "goals_raw": [],
}
SINGLE_SYNC_RESPONSES = [
    api_response(1, 0, "users", {"user_id": 1}, {"user_id": "x"}),
    api_response(2, 0, "teams", {"team_id": 3}),
    api_response(3, 0, "members", {"team_id": 4, "team_members": [{"id": 1}]}, team=3),
    api_response(4, 0, "members", {"team_id": 9}, team=9),
    api_response(
        5, 0, "goals", {"goal_id": 7, "goal_owner": 1, "goal_team_id": 3}, goal_status=1
    ),
    api_response(6, 0, "goals", goal_status=2, status=500),
]


def read_documents(store, feed) -> dict:
    rows = (
        store.read(feed.table)
        .select(feed.key, "datetime_load", feed.document)
        .collect()
    )
    return {key: (loaded_at, json.loads(document)) for key, loaded_at, document in rows}


def test_upsert_replaces_entire_document_and_preserves_load_timestamp(
    frame, store_with
):
    store = store_with(
        users_raw=[raw_row(1, email="old", status="old"), raw_row(2, email="kept")]
    )
    newer_responses = [
        api_response(
            5,
            1,
            "users",
            {"user_id": "1", "email": "new"},
            {"user_id": 3},
            {"user_id": 1.5},
        ),
        api_response(6, 2, "users", {"user_id": 3, "extra": [0.5]}),
        api_response(7, 2, "users", {"user_id": 2}, status=204),
    ]
    expected = {
        1: (INITIAL_LOAD_TIME, {"user_id": "1", "email": "new"}),
        2: (INITIAL_LOAD_TIME, {"email": "kept"}),
        3: (timestamp_at(1, 5), {"user_id": 3, "extra": [0.5]}),
    }
    for responses in (
        newer_responses,
        [
            *newer_responses,
            api_response(9, 0, "users", {"user_id": 1, "email": "older"}),
        ],
    ):
        sync.ingest(frame("api_responses", responses), store, USERS)
        assert read_documents(store, USERS) == expected
        assert normalized_rows(
            store.read("skipped_records").select("position", "key_text")
        ) == [(3, "1.5")]
        assert normalized_rows(
            store.read("unusable_responses").select("response_id", "reason")
        ) == [(7, "bad_status")]


@pytest.mark.parametrize(("goal_status", "winner"), [(None, "closed"), (1, "open")])
def test_closed_feed_takes_precedence_unless_filtered_by_status(
    frame, store_with, goal_status, winner
):
    responses = [
        api_response(1, 0, "goals", {"goal_id": 1, "from": "closed"}, goal_status=2),
        api_response(2, 0, "goals", {"goal_id": 1, "from": "open"}, goal_status=1),
    ]
    store = store_with(goals_raw=[])
    sync.ingest(
        frame("api_responses", responses), store, GOALS, goal_status=goal_status
    )
    assert read_documents(store, GOALS)[1][1]["from"] == winner


def test_ingest_and_sync_raise_on_missing_tables(frame, store_with):
    store = store_with(team_members_raw=[])
    responses_df = frame("api_responses", SINGLE_SYNC_RESPONSES)
    with pytest.raises(MissingTableError, match="teams_raw"):
        sync.ingest(responses_df, store, MEMBERS)
    with pytest.raises(MissingTableError, match="users_raw"):
        sync.sync(responses_df, store, "monday")
    assert store.snapshot().version == 1


def test_strict_ingest_raises_on_failed_list_request_but_not_failed_team_request(
    frame, store_with
):
    store = store_with(**{**EMPTY_RAW_TABLES, "teams_raw": [raw_row(3)]})
    responses_df = frame(
        "api_responses",
        [*SINGLE_SYNC_RESPONSES, api_response(8, 0, "members", team=3, status=404)],
    )
    with pytest.raises(DataQualityError, match="bad_status"):
        sync.ingest(responses_df, store, GOALS, strict=True)
    sync.ingest(responses_df, store, MEMBERS, strict=True)
    assert (
        list(read_documents(store, GOALS)),
        list(read_documents(store, MEMBERS)),
    ) == ([], [4])


def test_backfill_rewrites_snapshots_from_late_response_date_onward(frame, store):
    goals_df = frame("goals_raw", [raw_row(1, goal_progress=10)])
    responses = [api_response(n, n, "users") for n in range(3)] + [
        api_response(3, 2, "goals", {"goal_id": 2})
    ]
    initial_files = set(
        snapshots.backfill(
            goals_df, frame("api_responses", responses), store
        ).inputFiles()
    )
    late_response = api_response(4, 1, "goals", {"goal_id": 1, "goal_progress": "20"})
    snapshots_df = snapshots.backfill(
        goals_df,
        frame("api_responses", [*responses, late_response, late_response]),
        store,
        since=day(1),
    )
    expected = [(day(0), 1, 10), (day(1), 1, 20), (day(2), 1, 20), (day(2), 2, None)]
    assert_rows_equal(
        normalized_rows(
            snapshots_df.select("snapshot_date", "goal_id", "goal_progress")
        ),
        expected,
    )
    assert (
        initial_files & set(snapshots_df.inputFiles())
        == {file for file in initial_files if f"snapshot_date={day(0)}" in file}
        != set()
    )


def test_holdout_labels_do_not_leak_into_closure_model(frame, store):
    goals_df = frame(
        "goals_raw", [raw_row(n, goal_status=1, goal_progress=n) for n in range(100)]
    )

    def train_and_score(is_closed) -> list[float]:
        responses = [
            api_response(n, 0, "goals", {"goal_id": n}, goal_status=1 + is_closed(n))
            for n in range(90)
        ]
        predictions_df = closure_model.train_closure_model(
            goals_df, frame("api_responses", responses), store, timestamp_at(0)
        )
        return [
            score
            for _, score in sorted(
                normalized_rows(predictions_df.select("goal_id", "score"))
            )
        ]

    baseline_scores = train_and_score(lambda n: n > 50)
    assert (
        baseline_scores == sorted(baseline_scores)
        and baseline_scores[0] < 0.1 < 0.9 < baseline_scores[-1]
    )
    assert train_and_score(lambda n: (n > 50) != (n % 4 == 0)) == pytest.approx(
        baseline_scores
    )
    assert_rows_equal(
        normalized_rows(store.read("closure_model_quality")),
        [(False, 67, 1.0), (True, 23, 0.0)],
    )


def test_auc_distinguishes_nearly_equal_scores(table):
    scores = [
        (False, True, 0.500002),
        (False, False, 0.500001),
        (False, False, 0.500002),
    ]
    assert normalized_rows(
        closure_model.compute_auc(table(scores, "held_out closed score"))
    ) == [(False, 3, 0.75)]
