"""Tests for registering a store's tables in the Spark catalog."""

import uuid
from pathlib import Path

import pytest

from gleanery.errors import GleaneryError
from gleanery.plans.goals import sync
from gleanery.plans.goals.feeds import USERS
from gleanery.sources import names
from gleanery.sources.store import Store
from tests.builders import api_response, day, raw_row
from tests.comparing import assert_rows_equal, normalized_rows


@pytest.fixture
def namespace() -> str:
    return f"shop_{uuid.uuid4().hex}"


def test_catalog_reflects_commits_from_any_job_and_hides_internal_columns(
    spark, frame, store_with, namespace
):
    store = store_with(users_raw=[raw_row(1), raw_row(2)])
    store.name_tables(namespace)
    for user_id in (2, 3):
        responses_df = frame(
            "api_responses", [api_response(user_id, 0, "users", {"user_id": user_id})]
        )
        sync.ingest(responses_df, Store(spark, store.path), USERS)
    users_df = spark.newSession().table(f"{namespace}.users_raw").drop("datetime_load")
    assert_rows_equal(
        normalized_rows(users_df),
        [(1, "{}"), (2, '{"user_id":2}'), (3, '{"user_id":3}')],
    )
    with store.commit() as commit:
        commit.forget("skipped_records")
    assert {table.name for table in spark.catalog.listTables(namespace)} == {
        "users_raw",
        "unusable_responses",
    }
    assert len(spark.catalog.listTables(f"{namespace}_files")) == 2


def test_catalog_table_combines_existing_and_partitioned_pages_with_partition_pruning(
    spark, frame, store_with, namespace, capsys
):
    pages = [(n, day(n // 2), "url", "html") for n in range(6)]
    store = store_with(raw_pages=pages[:1])
    store.name_tables(namespace)
    for batch in (pages[1:3], pages[3:], []):
        with store.commit() as commit:
            commit.append("raw_pages", frame("raw_pages", batch))
    assert_rows_equal(normalized_rows(spark.table(f"{namespace}.raw_pages")), pages)
    spark.sql(
        f"SELECT id FROM {namespace}.raw_pages WHERE crawl_date = '{day(2)}'"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert f"crawl_date={day(2)}" in plan and f"crawl_date={day(1)}" not in plan


def test_reregistering_restores_tables_after_catalog_loss_or_interruption(
    spark, frame, store_with, namespace, stop_in
):
    store = store_with(users_raw=[raw_row(1)])
    store.name_tables(namespace)
    for database in (namespace, f"{namespace}_files"):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    store.name_tables(namespace)
    with stop_in(
        names,
        "create_external_table",
        when=lambda spark, table, *args: table.endswith("_1"),
    ):
        with store.commit() as commit:
            commit.append("users_raw", frame("users_raw", [raw_row(2)]))
    assert spark.table(f"{namespace}.users_raw").count() == 1
    store.name_tables(namespace)
    assert spark.table(f"{namespace}.users_raw").count() == 2


def test_rejects_namespace_that_is_in_use_or_invalid(spark, store, namespace, tmp_path):
    Store(spark, str(tmp_path / "another")).name_tables(namespace)
    for rejected_namespace in (namespace, "default", "no; name"):
        with pytest.raises(GleaneryError, match="namespace"):
            store.name_tables(rejected_namespace)
    assert store.snapshot().version == 0
