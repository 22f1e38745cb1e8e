"""Tests for physical plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gleanery.cli import QUERIES
from gleanery.plans.goals import sync
from gleanery.plans.goals.feeds import FEEDS
from gleanery.sources.buckets import BUCKETS_SETTING
from gleanery.sources.tables import ensure_table, read_table, create_scratch_store
from tests.builders import day


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def all_plans_of(spark, odd_folder, plan_of, monkeypatch):
    """Return a helper that captures the plan of every DataFrame a query stages or writes, then of its result."""
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    return lambda name: plan_of(QUERIES[name](spark, odd_folder))


def find_plan_nodes(plan: str, node_name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {node_name}.*?\n\n", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize(
    "name",
    [
        "parse_product_pages",
        "extract_specs",
        "current_catalog",
        "price_outliers",
        "extraction_health",
        "spec_changes",
        "spec_facets",
    ],
)
def test_html_is_parsed_once_and_never_shuffled(all_plans_of, name):
    plan = all_plans_of(name)
    assert len(find_plan_nodes(plan, "MapInArrow")) == 1
    assert not any(
        re.search(r"\b(html|body)#", exchange)
        for exchange in find_plan_nodes(plan, "Exchange")
    )


@pytest.mark.parametrize("name", ["extract_links_by_selector"])
def test_link_extraction_does_not_shuffle(all_plans_of, name):
    assert not find_plan_nodes(all_plans_of(name), "Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "ingest_counts",
        "skipped_records",
        "goal_feed_conflicts",
        "stale_records",
        "sync_raw_tables",
    ],
)
def test_responses_are_parsed_once_in_jvm_and_never_shuffled(all_plans_of, name):
    plan = all_plans_of(name)
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count(r"\G") == 1
    assert find_plan_nodes(plan, "Exchange") and not any(
        "body#" in exchange for exchange in find_plan_nodes(plan, "Exchange")
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("availability_spells", "raw_pages"),
        ("approx_distinct_products", "raw_pages"),
        ("frequent_urls", "raw_pages"),
    ],
)
def test_url_reports_prune_page_content_columns(
    spark, odd_folder, plan_of, name, table
):
    scans = [
        scan
        for scan in find_plan_nodes(plan_of(QUERIES[name](spark, odd_folder)), "Scan")
        if table in scan
    ]
    assert scans and not any(re.search("(html|body):string", scan) for scan in scans)


def test_ranking_applies_partial_limit_before_shuffle(spark, odd_folder, plan_of):
    limits = find_plan_nodes(
        plan_of(QUERIES["top_price_drops"](spark, odd_folder)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)


def test_crawl_date_filter_prunes_partitions(spark, frame, store, plan_of):
    with store.commit() as commit:
        ensure_table(commit, "raw_pages")
        commit.append(
            "raw_pages",
            frame("raw_pages", [(n, day(n), "url", "html") for n in range(2)]),
        )
    plan = plan_of(read_table(spark, store.path, "raw_pages", since=day(1)))
    assert re.search(r"PartitionFilters: .*crawl_date#\d+ >= 2024-03-05", plan)


def test_sync_avoids_shuffling_stored_documents_and_counts_during_write(
    spark, odd_folder, all_plans_of, plan_of, no_broadcast, configure
):
    # When join sides are partitioned differently, Spark prefers to shuffle the one with fewer partitions.
    configure(BUCKETS_SETTING, 3)
    store = create_scratch_store(spark, odd_folder, *(feed.table for feed in FEEDS))
    responses_df = read_table(spark, odd_folder, "api_responses")
    _, plan = (
        plan_of(sync.sync(responses_df, store, run_id))
        for run_id in ("lays the tables out", "finds them so")
    )
    document_columns = [
        re.search(r"\w+_data#\d+", scan)[0]
        for scan in find_plan_nodes(plan, "Scan")
        if "Bucketed: true" in scan
    ]
    assert len(document_columns) == len(FEEDS) and "old_last#" in plan
    assert not any(
        re.search("|".join([*document_columns, "old_last#"]), exchange)
        for exchange in find_plan_nodes(plan, "Exchange")
    )
    assert sum("users_raw" in scan for scan in find_plan_nodes(plan, "Scan")) == 1
