"""End-to-end CLI tests, from path arguments to output tables."""

import pytest

from gleanery import cli
from tests.builders import (
    api_response,
    day,
    product_page,
    product_url,
    raw_row,
    write_tables,
)
from tests.comparing import normalized_rows


@pytest.fixture
def run(spark, store, capsys):
    """Provide a function that runs a command against the store and returns its exit code and output."""

    def run_command(command: str, *args: str) -> tuple[int, str]:
        exit_code = cli.main([command, "--store", store.path, *args], spark)
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_load_ledger_uses_source_and_date_arguments(run, store, tmp_path):
    pages = [(n, day(n), product_url("A"), product_page(100 + n)) for n in range(3)]
    source = write_tables(tmp_path / "source", raw_pages=pages)
    date_args = "--since", "2024-03-06", "--run-date", "2024-03-09"
    exit_code, output = run("load-ledger", "--source", source, *date_args)
    assert exit_code == 0 and "inserted=1" in output
    assert normalized_rows(store.read("ads").select("load_date", "price")) == [
        (day(5), 102)
    ]


def test_prepare_ingest_rebuild_and_query_end_to_end(spark, run, tmp_path):
    responses = [
        api_response(1, 0, "users", {"user_id": 1, "org_id": 2, "create_at": 0})
    ]
    ingest_args = (
        "ingest",
        "--feed",
        "users",
        "--source",
        write_tables(tmp_path / "in", api_responses=responses),
    )
    exit_code, output = run(*ingest_args)
    assert exit_code == 1 and "has no table users_raw" in output
    assert (
        run("prepare")[0]
        == run(*ingest_args)[0]
        == run("rebuild", "--only", "users", "--strict")[0]
        == 0
    )
    report_path = str(tmp_path / "report")
    assert (
        run("query", "--name", "user_activity_cohorts", "--output", report_path)[0] == 0
    )
    assert normalized_rows(
        spark.read.parquet(report_path).select("org_id", "never_visited")
    ) == [(2, 1)]


def test_closure_model_trains_on_pre_sync_goals(run, store_with):
    statuses = {1: 1, 2: 1, 3: 2, 5: 2}
    store = store_with(
        goals_raw=[
            raw_row(key, goal_status=1, goal_progress=20 * key) for key in statuses
        ],
        api_responses=[
            api_response(
                key,
                0,
                "goals",
                {"goal_id": key, "goal_status": status},
                goal_status=status,
            )
            for key, status in statuses.items()
        ],
    )
    assert run("prepare")[0] == run("sync-feeds")[0] == run("train-closures")[0] == 0
    assert normalized_rows(store.read("closure_model_quality")) == [(False, 4, 1.0)]


def test_sql_resolves_tables_by_name_without_side_effects(spark, run, store_with):
    store = store_with(users_raw=[raw_row(41)], teams_raw=[raw_row(1)])
    databases_before = spark.catalog.listDatabases()
    exit_code, output = run(
        "sql",
        "--statement",
        "SELECT user_id + team_id FROM users_raw NATURAL JOIN teams_raw",
    )
    assert exit_code == 0 and " 42|" in output
    assert (
        spark.catalog.listDatabases() == databases_before
        and store.snapshot().version == 1
    )


def test_fetch_api_requires_token_env_var(run, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    exit_code, output = run("fetch-api", "--api", "https://api.example.com")
    assert exit_code == 1 and cli.TOKEN_ENV_VAR in output


def test_every_query_has_a_description(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.QUERIES.keys() and all(
        text.endswith(".") for text in descriptions.values()
    )
