"""Incrementally update the catalog tables as pages and responses arrive.

Prices, crawls and response IDs never expire, so none of these streams uses a watermark.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length
from pyspark.sql.types import ArrayType

from gleanery.operators.keyed import (
    semi_join_batch,
    anti_join_batch,
    deduplicate_new_wide_rows,
    thin_out_copies,
)
from gleanery.plans.catalog import crawl
from gleanery.plans.catalog.ledger import add_offers
from gleanery.plans.catalog.pages import parse_valid_pages
from gleanery.plans.catalog.prices import record_lows
from gleanery.plans.catalog.shop import DEFAULT_SHOP, Shop
from gleanery.schemas import BIGINT, DATE, INT, STRING, TABLES, TIME, columns
from gleanery.session import run_concurrently, stage
from gleanery.sources.store import Commit, Store
from gleanery.sources.tables import ensure_table
from gleanery.streaming.runner import Inbox, process_available_batches

ALERTS_SCHEMA = columns(
    id=BIGINT, id_num=STRING, crawl_date=DATE, price=INT, previous_low=INT
)
PENDING_CRAWLS_SCHEMA = columns(
    crawl_id=BIGINT, fetched_at=TIME, status=INT, links=ArrayType(STRING)
)


def stream_ledger(
    pages: Inbox, store: Store, run_date: date, shop: Shop = DEFAULT_SHOP
) -> None:
    """Add new products and prices from incoming archived pages to `ads`, reading each page once."""
    with store.commit() as commit:
        ensure_table(commit, "ads")
    process_available_batches(
        pages.read(store.spark, "raw_pages"),
        store,
        "ledger",
        lambda commit, batch_df: add_offers(commit, batch_df, run_date, shop),
    )


def stream_low_alerts(pages: Inbox, store: Store, shop: Shop = DEFAULT_SHOP) -> None:
    """Append an alert to `low_alerts` for each incoming page with a new all-time low price for its product.

    State is stored in the `price_lows` table, which is seeded from the ledger and gains a row per new low.
    Unlike keyed streaming state, this lets multiple tasks process the pages of one heavily crawled product.
    """
    with store.commit() as commit:
        ensure_table(commit, "ads")
        if commit.create("low_alerts", ALERTS_SCHEMA):
            min_prices = (
                commit.read("ads").groupBy("id_num").agg(F.min("price").alias("price"))
            )
            commit.replace("price_lows", min_prices)

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        new_lows = stage(
            record_lows(parse_valid_pages(batch_df, shop), commit.read("price_lows"))
        )
        alerts = new_lows.where(col("previous_low").isNotNull()).select(
            *ALERTS_SCHEMA.names
        )
        run_concurrently(
            store.spark,
            lambda: commit.append("low_alerts", alerts),
            lambda: commit.append("price_lows", new_lows.select("id_num", "price")),
        )

    process_available_batches(
        pages.read(store.spark, "raw_pages"), store, "low_alerts", apply_batch
    )


def stream_archive(
    listings: Inbox, responses: Inbox, store: Store, shop: Shop = DEFAULT_SHOP
) -> None:
    """Append each crawl to `raw_pages` as soon as its listing and all its pages have arrived.

    Incomplete crawls are buffered in `waiting_crawls` and `waiting_pages` with no timeout. Each batch is
    append-only and validates only the crawls it has data for. After all available input is processed,
    completed crawls are removed from both tables and `failed_crawls` is updated.
    """
    with store.commit() as commit:
        ensure_table(commit, "raw_pages")
        commit.create("archived_crawls", crawl.ARCHIVED_CRAWLS)
        commit.create("waiting_crawls", PENDING_CRAWLS_SCHEMA)
        commit.create("waiting_pages", TABLES["page_responses"])

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        batch_crawl_ids = stage(batch_df.select("crawl_id").distinct())
        pending_crawls, pending_pages, archived_crawls = (
            semi_join_batch(commit.read(name), batch_crawl_ids, "crawl_id")
            for name in ("waiting_crawls", "waiting_pages", "archived_crawls")
        )
        listing_responses = batch_df.where("is_listing").select(
            "crawl_id", "fetched_at", "status", "body"
        )
        new_crawls = stage(crawl.read_listings(listing_responses, shop))
        page_responses = batch_df.where(~col("is_listing")).select(
            *TABLES["page_responses"].names
        )
        crawls = (
            pending_crawls.unionByName(new_crawls)
            .distinct()
            .join(archived_crawls, "crawl_id", "left_anti")
        )
        requests = stage(
            crawl.match_answers(crawls, pending_pages.unionByName(page_responses))
        )
        outcomes = stage(crawl.gate(requests))
        completed_ids = (
            outcomes.where(~_is_pending())
            .select("crawl_id")
            .union(archived_crawls.select("crawl_id"))
        )
        pages_to_buffer = deduplicate_new_wide_rows(
            anti_join_batch(page_responses, completed_ids, "crawl_id"),
            pending_pages,
            "response_id",
        )
        run_concurrently(
            store.spark,
            lambda: crawl.append_passing(
                commit, requests, outcomes, pending_pages.unionByName(page_responses)
            ),
            lambda: commit.append(
                "waiting_crawls",
                semi_join_batch(
                    new_crawls, outcomes.where("outcome != 'passed'"), "crawl_id"
                ),
            ),
            lambda: commit.append("waiting_pages", pages_to_buffer),
        )

    successful_responses = responses.read(store.spark, "page_responses").where(
        crawl.succeeded()
    )
    combined_stream = (
        listings.read(store.spark, "listing_responses")
        .withColumn("is_listing", lit(True))
        .unionByName(
            successful_responses.withColumn("is_listing", lit(False)),
            allowMissingColumns=True,
        )
    )
    process_available_batches(combined_stream, store, "archive", apply_batch)
    with store.commit() as commit:
        _release_completed_crawls(commit)


def _is_pending() -> Column:
    return col("outcome") == "missing_pages"


def _release_completed_crawls(commit: Commit) -> None:
    buffers = {name: commit.read(name) for name in ("waiting_crawls", "waiting_pages")}
    _, outcomes = crawl.gate_unarchived(
        commit, buffers["waiting_crawls"].distinct(), buffers["waiting_pages"]
    )
    crawl.record_failures(commit, outcomes)
    permanent_failures = commit.read("failed_crawls").where(~_is_pending())
    completed_ids = permanent_failures.select("crawl_id").union(
        commit.read("archived_crawls").select("crawl_id")
    )
    for name, df in buffers.items():
        ids_to_remove = stage(
            df.select("crawl_id")
            .distinct()
            .join(completed_ids, "crawl_id", "left_semi")
        )
        if not ids_to_remove.isEmpty():
            commit.replace(name, anti_join_batch(df, ids_to_remove, "crawl_id"))


def fetch_health(responses: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Count deduplicated page responses by fetch-time window and status category.

    Supports both batch and streaming input. Bodies are reduced to their length before any shuffle.
    """
    status = col("status")
    status_conditions = {
        "ok": status == 200,
        "throttled": status == 429,
        "server_errors": status.between(500, 599),
        "no_answer": status.isNull(),
        "other_failures": ~status.isin(200, 429) & ~status.between(500, 599),
    }
    body_size = coalesce(octet_length("body"), lit(0)).alias("bytes")
    counts = (
        responses.select("response_id", "fetched_at", "status", body_size)
        .transform(thin_out_copies)
        .dropDuplicates(["response_id"])
        .groupBy(F.window("fetched_at", window))
        .agg(
            count("*").alias("responses"),
            *(
                count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            ),
            F.sum("bytes").alias("body_bytes"),
        )
    )
    return counts.select(col("window.start").alias("window_start"), *counts.columns[1:])


def stream_health(responses: Inbox, store: Store, window: str = "10 minutes") -> None:
    """Maintain the `fetch_health` table. It has only one row per window, so each batch rewrites it in full."""
    counts = fetch_health(responses.read(store.spark, "page_responses"), window)
    with store.commit() as commit:
        commit.create("fetch_health", counts.schema)

    def apply_batch(commit: Commit, batch_df: DataFrame) -> None:
        updated_windows = stage(batch_df)
        unchanged_windows = anti_join_batch(
            commit.read("fetch_health"), updated_windows, "window_start"
        )
        commit.replace(
            "fetch_health",
            unchanged_windows.unionByName(updated_windows),
            rebalance=True,
        )

    process_available_batches(
        counts, store, "health", apply_batch, output_mode="update"
    )
