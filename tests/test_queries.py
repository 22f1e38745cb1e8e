"""Test every query on sample, edge-case and empty datasets against Python or SQL references or error bounds."""

import math
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import cache
from pathlib import Path
from statistics import median

import duckdb
import pyarrow as pa
import pytest

import gleanery
from gleanery.cli import QUERIES
from gleanery.schemas import TABLES
from tests.comparing import assert_rows_equal, normalized_rows
from tests.plain import catalog, fetching, goals
from tests.plain.basics import Tables, group_by
from tests.plain.pages import product

# The edge-case ("odd") dataset runs with automatic broadcast joins disabled to mimic large tables.
DATASETS = ("sample", "odd", "empty")
REFERENCE_QUERIES = {
    name: getattr(module, name)
    for module in (catalog, goals, fetching)
    for name in QUERIES
    if name in dir(module)
}
APPROXIMATE_QUERIES = (
    "approx_distinct_products",
    "approx_price_quantiles",
    "price_model",
)
SQL_FILES = {
    path.stem: path
    for path in sorted(Path(gleanery.__file__).parent.rglob("*.sql"))
    if path.stem in QUERIES
}

# Maps each query that generates IDs to the table whose existing IDs they must exceed.
GENERATED_ID_TABLES = {
    "stream_price_ledger": "ads",
}
NONDETERMINISTIC_COLUMNS = {
    **dict.fromkeys(GENERATED_ID_TABLES, ["id"]),
    "goal_closure_model": ["score"],
}


@pytest.fixture(scope="module")
def tables_of(request):
    return cache(lambda data: Tables(request.getfixturevalue(f"{data}_folder")))


@pytest.fixture(scope="module")
def running(request, spark, tables_of):
    """Submit each (dataset, query) pair the selected tests need to a thread pool once, and yield the futures."""
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def run_query(data: str, folder: str, name: str) -> pa.Table:
        return QUERIES[name](
            no_broadcast_spark if data == "odd" else spark, folder
        ).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    required_runs = dict.fromkeys((case["data"], case["name"]) for case in cases)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (data, name): pool.submit(run_query, data, tables_of(data).folder, name)
        for data, name in required_runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, data, name) -> pa.Table:
    return running[data, name].result()


@pytest.fixture
def tables(tables_of, data) -> Tables:
    return tables_of(data)


def parametrize_queries(query_names, data=DATASETS):
    return pytest.mark.parametrize(
        ("data", "name"), [(dataset, name) for dataset in data for name in query_names]
    )


def test_every_query_has_reference_or_is_approximate():
    assert sorted([*REFERENCE_QUERIES, *APPROXIMATE_QUERIES]) == sorted(QUERIES)


@parametrize_queries(SQL_FILES, data=["sample"])
def test_matches_sql_reference(result, tables, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{tables.folder}/{table}.parquet").create_view(
                table
            )
        expected = pa.table(connection.sql(SQL_FILES[name].read_text(encoding="utf-8")))
    assert_rows_equal(
        normalized_rows(result), normalized_rows(expected.cast(result.schema))
    )


@parametrize_queries(GENERATED_ID_TABLES)
def test_generated_ids_are_unique_and_exceed_existing_ids(result, tables, name):
    rows = result.to_pylist()
    existing_rows = getattr(tables, GENERATED_ID_TABLES[name])
    existing_ids = (
        {(row.id_num, row.price): row.id for row in existing_rows}
        if GENERATED_ID_TABLES[name] == "ads"
        else {}
    )
    max_id = max((row.id for row in existing_rows), default=0)
    assert len({row["id"] for row in rows}) == len(rows)
    for row in rows:
        key = row.get("id_num"), row.get("price")
        assert (
            row["id"] == existing_ids[key]
            if key in existing_ids
            else row["id"] > max_id
        )


@parametrize_queries(["approx_distinct_products"])
def test_distinct_product_estimates_are_within_five_percent(result, tables):
    observations = [(page.crawl_date, product(page.url)) for page in tables.raw_pages]
    observations = [pair for pair in observations if pair[1] is not None]
    assert sorted(result["crawl_date"].to_pylist()) == sorted(
        {day for day, _ in observations}
    )
    for day, page_count, *estimates in normalized_rows(result):
        assert page_count == sum(crawl_date == day for crawl_date, _ in observations)
        for estimate, window_days in zip(estimates, (1, 7, 10_000), strict=True):
            exact_count = len(
                {
                    id_num
                    for crawl_date, id_num in observations
                    if day - timedelta(window_days) < crawl_date <= day
                }
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


@parametrize_queries(["approx_price_quantiles"])
def test_price_quantile_rank_error_is_within_one_percent(result, tables):
    pages = [
        page
        for snapshots in catalog.get_daily_snapshots(tables).values()
        for page in snapshots
    ]
    groups = group_by(pages, lambda page: (page.crawl_date, page.size))
    assert sorted(row[:2] for row in normalized_rows(result)) == sorted(groups)
    for day, size, count, *quantiles in normalized_rows(result):
        prices = sorted(page.price for page in groups[day, size])
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


@parametrize_queries(["price_model"])
def test_price_model_predicts_finite_price_for_every_product(result, tables):
    expected = [
        (p.id_num, p.id_num[-1:] in set("0123456789"), p.price)
        for p in catalog.current(tables)
    ]
    assert_rows_equal(normalized_rows(result, without=["predicted_price"]), expected)
    assert all(map(math.isfinite, result["predicted_price"].to_pylist()))


@parametrize_queries(["price_model"], data=["sample"])
@pytest.mark.parametrize("held_out", [False, True])
def test_price_model_outperforms_median_baseline(result, held_out):
    rows_by_split = group_by(normalized_rows(result), lambda row: row[1])
    baseline_price = median(price for _, _, price, _ in rows_by_split[False])
    median_error = median(
        abs(predicted - price) for _, _, price, predicted in rows_by_split[held_out]
    )
    assert median_error <= 0.6 * median(
        abs(baseline_price - price) for _, _, price, _ in rows_by_split[held_out]
    )


@parametrize_queries(["goal_closure_model"])
def test_closure_scores_are_valid_probabilities(result):
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())


@parametrize_queries(["goal_closure_model"], data=["sample"])
@pytest.mark.parametrize("held_out", [False, True])
def test_closure_model_ranks_closed_goals_above_open_goals(result, held_out):
    groups = group_by(normalized_rows(result), lambda row: row[1:3])
    is_concordant = [
        closed_row[3] > open_row[3]
        for closed_row in groups[held_out, True]
        for open_row in groups[held_out, False]
    ]
    assert sum(is_concordant) >= 0.75 * len(is_concordant) > 0
