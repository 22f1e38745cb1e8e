"""Tests for streaming jobs under restarts, replayed batches and out-of-order files."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gleanery.sources import buckets
from gleanery.sources.filesystem import Folder
from gleanery.sources.store import Store
from gleanery.sources.tables import read_table
from gleanery.streaming import catalog, goals
from gleanery.streaming.replay import set_sequential_mtimes, replay
from gleanery.streaming.runner import Inbox
from tests.builders import (
    api_response,
    arrow_table,
    day,
    listing_page,
    timestamp_at,
    product_page,
    product_path,
    product_url,
    raw_row,
)
from tests.comparing import assert_rows_equal, normalized_rows

LEDGER_ROWS = [(50, day(-9), None, "a", 100, None, None, None)]


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that adds a Parquet file to a table's input directory and returns its stream source."""

    def write_input_file(table: str, *rows) -> Inbox:
        input_dir = Path(tmp_path, "inbox", table)
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return Inbox(str(input_dir))

    return write_input_file


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a helper that runs a stream and fails it after a batch is published but before Spark commits it."""

    def run_until_crash(stream_fn, *args, batch: int = 0) -> None:
        original_publish = Store._publish

        def publish_and_fail(store, commit):
            original_publish(store, commit)
            if any(
                name.startswith("stream.") and progress["batch"] == batch
                for name, progress in commit.marks.items()
            ):
                raise OSError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="for the test"
        ):
            patch.setattr(Store, "_publish", publish_and_fail)
            stream_fn(*args)

    return run_until_crash


def make_page_row(page_id: int, price, product_code="A") -> tuple:
    return page_id, day(-page_id), product_url(product_code), product_page(price)


def test_ledger_processes_each_page_exactly_once(
    store_with, deliver, crash_after_writing
):
    store = store_with(ads=LEDGER_ROWS)
    source = deliver(
        "raw_pages",
        make_page_row(1, 100),
        make_page_row(2, 90),
        make_page_row(3, "ask us"),
    )
    crash_after_writing(catalog.stream_ledger, source, store, day(0))
    catalog.stream_ledger(
        deliver("raw_pages", make_page_row(4, 90), make_page_row(5, 80)), store, day(1)
    )
    expected = [(50, day(-9), 100), (51, day(0), 90), (52, day(1), 80)]
    assert_rows_equal(
        normalized_rows(store.read("ads").select("id", "load_date", "price")), expected
    )
    assert normalized_rows(store.read("unreadable_pages")) == [(3, "bad_price")]


def test_new_file_with_old_mtime_is_processed(store, deliver):
    source = deliver("raw_pages", make_page_row(1, 100))
    catalog.stream_ledger(source, store, day(0))
    deliver("raw_pages", make_page_row(2, 90))
    os.utime(f"{source.path}/1.parquet", (10**9, 10**9))
    catalog.stream_ledger(source, store, day(1))
    assert_rows_equal(
        normalized_rows(store.read("ads").select("price")), [(100,), (90,)]
    )


def test_replay_distributes_skewed_keys_across_files(spark):
    source = replay(
        spark.range(3000, numPartitions=1).selectExpr("id DIV 2900 AS id"), arrival="id"
    )
    row_counts = [
        pq.read_table(file).num_rows
        for file in Path(source.path.removeprefix("file:")).glob("part-*")
    ]
    assert sum(row_counts) == 3000 and max(row_counts) < 1500


def test_replay_preserves_order_beyond_five_digit_part_numbers(spark, tmp_path):
    files = [
        tmp_path / f"part-{task_id:05d}-x.parquet" for task_id in (7, 20_000, 100_000)
    ]
    for file in files:
        file.touch()
    set_sequential_mtimes(Folder(spark, str(tmp_path)))
    assert sorted(files, key=os.path.getmtime) == files


def test_low_price_alerts_are_emitted_exactly_once(
    store_with, deliver, crash_after_writing
):
    store = store_with(ads=LEDGER_ROWS)
    source = deliver(
        "raw_pages",
        make_page_row(1, 90),
        make_page_row(2, 80),
        make_page_row(3, 70, "B"),
    )
    crash_after_writing(catalog.stream_low_alerts, source, store)
    catalog.stream_low_alerts(
        deliver(
            "raw_pages",
            make_page_row(4, 80),
            make_page_row(5, 85),
            make_page_row(6, 60, "B"),
        ),
        store,
    )
    alerts_df = store.read("low_alerts").select("id", "price", "previous_low")
    assert_rows_equal(
        normalized_rows(alerts_df), [(1, 90, 100), (2, 80, 90), (6, 60, 70)]
    )


def test_incomplete_crawls_are_buffered_across_restarts(
    store, deliver, crash_after_writing
):
    def make_listing_response(crawl_id, *product_codes):
        return (
            crawl_id,
            timestamp_at(0),
            "aisle",
            200,
            listing_page(*map(product_path, product_codes)),
        )

    def make_page_response(response_id, crawl_id, product_code):
        return (
            response_id,
            crawl_id,
            timestamp_at(0),
            product_url(product_code),
            200,
            f"body {response_id}",
        )

    listing_source = deliver(
        "listing_responses",
        make_listing_response(1, "A"),
        make_listing_response(2, "A", "B"),
        make_listing_response(4, "A"),
    )
    page_source = deliver(
        "page_responses",
        make_page_response(1, 1, "A"),
        make_page_response(2, 2, "A"),
        make_page_response(3, 3, "A"),
    )
    crash_after_writing(catalog.stream_archive, listing_source, page_source, store)
    assert normalized_rows(store.read("raw_pages").select("crawl_id")) == [(1,)]
    assert_rows_equal(
        normalized_rows(store.read("waiting_pages").select("crawl_id")), [(2,), (3,)]
    )

    deliver(
        "listing_responses",
        make_listing_response(3, "A"),
        make_listing_response(1, "A"),
        make_listing_response(2, "A", "B"),
    )
    deliver(
        "page_responses",
        make_page_response(1, 1, "A"),
        make_page_response(4, 2, "A"),
        make_page_response(5, 2, "B"),
        make_page_response(6, 5, "A"),
    )
    catalog.stream_archive(listing_source, page_source, store)
    archive_df = store.read("raw_pages").select("crawl_id", "html")
    assert_rows_equal(
        normalized_rows(archive_df),
        [(1, "body 1"), (2, "body 2"), (2, "body 5"), (3, "body 3")],
    )
    assert normalized_rows(store.read("waiting_crawls").select("crawl_id")) == [(4,)]
    assert normalized_rows(store.read("waiting_pages").select("crawl_id")) == [(5,)]


def test_late_and_duplicate_responses_count_once_in_event_time_window(
    store, deliver, crash_after_writing
):
    first = (1, 1, timestamp_at(0, 9.9), "u", 200, "é")
    second = (2, 1, timestamp_at(3), "u", 429, None)
    crash_after_writing(
        catalog.stream_health, deliver("page_responses", first, second), store
    )
    catalog.stream_health(
        deliver("page_responses", first, (3, 1, timestamp_at(0), "u", None, "x")), store
    )
    expected = [
        (timestamp_at(0), 2, 1, 0, 0, 1, 0, 3),
        (timestamp_at(3), 1, 0, 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(normalized_rows(store.read("fetch_health")), expected)
    assert "RocksDBStateStoreProvider" in Folder(store.spark, store.path).read_text(
        "_streams/health/offsets/0"
    )


def test_older_response_updates_load_timestamp_but_not_document(
    store_with, deliver, crash_after_writing
):
    store = store_with(users_raw=[], teams_raw=[], team_members_raw=[], goals_raw=[])
    newer_response = api_response(1, 5, "users", {"user_id": 1, "email": "new"}, {})
    crash_after_writing(
        goals.stream_raw_tables, deliver("api_responses", newer_response), store
    )
    older_response = api_response(2, 0, "users", {"user_id": 1, "email": "old"})
    goals.stream_raw_tables(
        deliver("api_responses", older_response, newer_response), store
    )
    (user,) = store.read("users_raw").collect()
    assert (user.datetime_load, json.loads(user.user_data)["email"]) == (
        timestamp_at(0, 2),
        "new",
    )
    assert normalized_rows(store.read("skipped_records").select("reason")) == [
        ("missing_key",)
    ]
    assert normalized_rows(store.read("users").select("user_id", "email")) == [
        (1, "new")
    ]


def test_late_version_does_not_restore_deleted_metrics(
    store_with, deliver, crash_after_writing
):
    def make_goal(goal_id, *metric_ids):
        return {
            "goal_id": goal_id,
            "goal_metrics": [{"metric_id": metric_id} for metric_id in metric_ids],
        }

    store = store_with(
        goals_raw=[raw_row(n, **make_goal(n, n * 10, "bad")) for n in (1, 2, 3)]
    )
    source = deliver(
        "api_responses", api_response(1, 5, "goals", make_goal(1), goal_status=1)
    )
    crash_after_writing(goals.stream_metrics, source, store)
    assert_rows_equal(
        normalized_rows(store.read("live_metrics").select("metric_id")), [(20,), (30,)]
    )
    late_response = api_response(
        2, 0, "goals", make_goal(1, 10, 11), make_goal(2, "bad", 21), goal_status=1
    )
    goals.stream_metrics(deliver("api_responses", late_response), store)
    metrics_df = store.read("live_metrics").select("goal_id", "position", "metric_id")
    assert_rows_equal(normalized_rows(metrics_df), [(2, 2, 21), (3, 1, 30)])
    rejects_df = store.read("live_metrics_rejects").select("goal_id", "position")
    assert_rows_equal(normalized_rows(rejects_df), [(2, 1), (3, 2)])


def test_raw_tables_include_all_published_batches_after_crash(
    store_with, deliver, crash_after_writing, configure
):
    configure(buckets.BUCKETS_SETTING, 6)
    configure(buckets.CELL_KEYS_SETTING, 250)
    users = [raw_row(user_id, email="old") for user_id in range(5000)]
    store = store_with(users_raw=users, teams_raw=[], team_members_raw=[], goals_raw=[])
    for batch_id, user_ids in enumerate([(7,), (4000, 9000), (8,)]):
        users_response = api_response(
            2 * batch_id,
            0,
            "users",
            *({"user_id": user_id, "email": "new"} for user_id in user_ids),
        )
        source = deliver(
            "api_responses",
            users_response,
            api_response(2 * batch_id + 1, 0, "teams", {"team_id": batch_id}),
        )
        os.utime(f"{source.path}/{batch_id}.parquet", (10**9 + batch_id,) * 2)
    crash_after_writing(
        goals.stream_raw_tables, Inbox(source.path, files_per_batch=1), store, batch=1
    )

    current_rows = read_table(store.spark, store.path, "users_raw").collect()
    assert len(current_rows) == 5001 and {
        row.user_id for row in current_rows if "new" in row.user_data
    } == {7, 4000, 9000}
    assert_rows_equal(
        normalized_rows(store.read("teams_raw").select("team_id")), [(0,), (1,)]
    )
    # The first batch bucketed the whole table. The second rewrote one cell of about 250 rows and added a new one.
    written_files = Path(store.path.removeprefix("file:")).glob(
        "users_raw/*/*/*.parquet"
    )
    assert sum(pq.read_metadata(file).num_rows for file in written_files) < 5000 + 350
