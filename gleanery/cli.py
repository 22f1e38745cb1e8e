"""Command-line interface with one subcommand per job, each taking its input and output directories."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gleanery.errors import GleaneryError
from gleanery.plans import exports, fetching, imports, landing, rehearsals
from gleanery.plans.catalog import archive, crawl, ledger, pages
from gleanery.plans.catalog import queries as catalog_queries
from gleanery.plans.catalog.price_model import train_price_model
from gleanery.plans.catalog.requests import (
    crawl_and_archive,
    fetch_crawls,
    fetch_missing_pages,
)
from gleanery.plans.catalog.shop import DEFAULT_SHOP, Shop
from gleanery.plans.goals import changes, erasure, snapshots, sync, typed
from gleanery.plans.goals import queries as goal_queries
from gleanery.plans.goals.closure_model import train_closure_model
from gleanery.plans.goals.feeds import CLOSED, FEEDS, OPEN
from gleanery.plans.goals.requests import fetch_and_sync, fetch_sync, list_requests
from gleanery.session import start_session
from gleanery.sources import names
from gleanery.sources.database import Database
from gleanery.sources.http import AccessToken, Budget, Fetcher
from gleanery.sources.store import Store
from gleanery.sources.tables import copy_tables, read_table, superseded_folders
from gleanery.streaming import catalog as catalog_streams
from gleanery.streaming import goals as goal_streams
from gleanery.streaming import queries as stream_queries
from gleanery.streaming.runner import Inbox

TOKEN_ENV_VAR = "GLEANERY_API_TOKEN"
JDBC_URL_ENV_VAR = "GLEANERY_JDBC_URL"

QUERIES = {
    name: function
    for module in (catalog_queries, goal_queries, stream_queries, rehearsals)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_FEEDS = {feed.name: feed for feed in FEEDS}
_TYPED_TABLES = {table.name: table for table in typed.TYPED_TABLES}
_NOW = datetime.now(timezone.utc)

# Options for all commands. Each command accepts the options that match its function's parameter names.
_OPTIONS = {
    "store": dict(required=True, help="the folder of the store to work on"),
    "source": dict(
        help="a store, or a folder of <table>.parquet, to read from (default: the store)"
    ),
    "output": dict(help="the folder to write to"),
    "path": dict(required=True, help="the folder of the files to read"),
    "listings": dict(
        required=True, help="the folder in which listing responses arrive"
    ),
    "urls": dict(required=True, nargs="+", help="the listing pages to crawl"),
    "origin": dict(
        default=DEFAULT_SHOP.origin, help="what is put in front of a listing's links"
    ),
    "api": dict(
        required=True, help=f"the API's base url; the token comes from {TOKEN_ENV_VAR}"
    ),
    "per_second": dict(
        type=float,
        default=Budget.per_second,
        help="the most requests a second to one host",
    ),
    "at_once": dict(
        type=int, default=Budget.at_once, help="the most open requests to one host"
    ),
    "connections": dict(
        type=int,
        default=Database.connections,
        help="the most database connections at once",
    ),
    "run_date": dict(
        type=date.fromisoformat, default=_NOW.date(), help="default: today, in UTC"
    ),
    "since": dict(
        type=date.fromisoformat,
        help="read only the crawl or sync dates from this one on",
    ),
    "as_of": dict(
        type=datetime.fromisoformat, default=_NOW, help="the report time (default: now)"
    ),
    "horizon": dict(
        type=date.fromisoformat, default=_NOW.date(), help="the date to forecast"
    ),
    "strict": dict(
        action="store_true", help="stop on bad data instead of setting it aside"
    ),
    "feed": dict(required=True, choices=_FEEDS),
    "goal_status": dict(
        type=int, choices=(OPEN, CLOSED), help="only open (1) or closed (2) goals"
    ),
    "only": dict(nargs="+", choices=_TYPED_TABLES, default=list(_TYPED_TABLES)),
    "tables": dict(required=True, nargs="+", help="the names of the tables"),
    "table": dict(
        required=True, choices=landing.KEYS, help="the landing table to add to"
    ),
    "source_table": dict(
        required=True, help=f"a table of the database in {JDBC_URL_ENV_VAR}"
    ),
    "rename": dict(
        nargs="+", default=[], metavar="OLD=NEW", help="columns whose names differ"
    ),
    "namespace": dict(
        help="a database in Spark's catalog in which the store's tables keep their names"
    ),
    "statement": dict(
        required=True, help="a query in Spark SQL that calls the store's tables by name"
    ),
    "name": dict(
        required=True,
        choices=QUERIES,
        metavar="QUERY",
        help="see the command `queries`",
    ),
}
_COMMANDS: list[Callable] = []


def _command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


def _get_secret(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise GleaneryError(f"set the environment variable {env_var}")
    return os.environ[env_var]


def _create_database(store: Store, connections: int) -> Database:
    return Database(store.spark, _get_secret(JDBC_URL_ENV_VAR), connections=connections)


def _create_fetcher(per_second: float, at_once: int, api: str | None = None) -> Fetcher:
    return Fetcher(
        token=api and AccessToken(api, _get_secret(TOKEN_ENV_VAR)),
        budget=Budget(per_second, at_once),
    )


def _create_listing_urls_df(store: Store, urls: list[str]) -> DataFrame:
    return store.spark.createDataFrame([(url,) for url in urls], "url string")


def _get_shop_config(origin: str) -> Shop:
    return replace(DEFAULT_SHOP, origin=origin)


def _read_input_table(
    store: Store, source: str | None, table: str, since: date | None = None
) -> DataFrame:
    return read_table(store.spark, source or store.path, table, since)


def _read_crawl_responses(
    store: Store, source: str | None, since: date | None
) -> list[DataFrame]:
    return [
        _read_input_table(store, source, table, since)
        for table in ("listing_responses", "page_responses")
    ]


@_command
def prepare(store, namespace):
    """Create any missing landing tables and report row counts for all six."""
    return landing.prepare(store, namespace)


@_command
def adopt(store, source, tables):
    """Initialize the store's landing tables by copying them from another directory."""
    copy_tables(source or store.path, store, *tables)


@_command
def import_dump(store, path):
    """Import pages from a CSV dump into the archive."""
    imports.import_archive_dump(path, store)


@_command
def import_responses(store, path):
    """Import API responses from JSON Lines files."""
    imports.import_response_files(path, store)


@_command
def import_table(store, source_table, table, rename, connections):
    """Import rows from a database table into a landing table."""
    column_mapping = dict(pair.split("=", 1) for pair in rename)
    imports.import_database_table(
        _create_database(store, connections), source_table, store, table, column_mapping
    )


@_command
def import_database(store, connections):
    """Import the six landing tables from an existing database into the store."""
    imports.import_database(_create_database(store, connections), store)


@_command
def fetch_requests(store, path, api, origin, run_date, per_second, at_once):
    """Send the listing and API requests in a Parquet table (feed, source_id, url) and record every attempt."""
    requests = store.spark.read.parquet(path)
    fetcher = _create_fetcher(per_second, at_once, api)
    attempts = fetching.land_responses(
        requests, store, fetcher, str(run_date), _get_shop_config(origin)
    )
    return attempts.groupBy("feed", "status").count()


@_command
def fetch_pages(store, urls, origin, run_date, per_second, at_once):
    """Fetch listing pages and the pages they link to."""
    fetch_crawls(
        _create_listing_urls_df(store, urls),
        store,
        _create_fetcher(per_second, at_once),
        run_date,
        _get_shop_config(origin),
    )


@_command
def crawl_shop(store, urls, origin, run_date, per_second, at_once):
    """Fetch listings and their pages, once per run date, and archive the complete crawls."""
    crawl_and_archive(
        _create_listing_urls_df(store, urls),
        store,
        _create_fetcher(per_second, at_once),
        run_date,
        _get_shop_config(origin),
    )
    return store.read("failed_crawls")


@_command
def retry_pages(store, run_date, since, origin, per_second, at_once):
    """Retry the pages missing from incomplete crawls. Defaults to the run date's crawls."""
    attempts = fetch_missing_pages(
        store,
        _create_fetcher(per_second, at_once),
        _get_shop_config(origin),
        since or run_date,
    )
    return attempts.groupBy("status").count()


@_command
def archive_crawls(store, source, since, origin, strict):
    """Append the complete crawls to the page archive."""
    crawl.archive_crawls(
        *_read_crawl_responses(store, source, since),
        store,
        _get_shop_config(origin),
        strict,
    )


@_command
def load_ledger(store, source, run_date, since, strict):
    """Scan the full archive and insert the products and prices missing from the ledger."""
    return ledger.load_ledger(
        _read_input_table(store, source, "raw_pages", since),
        store,
        run_date,
        strict=strict,
    )


@_command
def run_catalog(store, source, run_date, since, origin, strict):
    """Archive the complete crawls, then load the newly archived pages into the ledger."""
    return ledger.run_catalog(
        *_read_crawl_responses(store, source, since),
        store,
        run_date,
        _get_shop_config(origin),
        strict,
    )


@_command
def write_specs(store, source):
    """Rebuild the specifications table from all archived pages."""
    pages.write_specs(_read_input_table(store, source, "raw_pages"), store)


@_command
def compact_archive(store, source):
    """Write a copy of the archive with consecutive unchanged page versions deduplicated."""
    archive.compact_archive(_read_input_table(store, source, "raw_pages"), store)


@_command
def train_prices(store, source):
    """Train and save the price model, and score every product."""
    train_price_model(
        pages.parse_valid_pages(
            _read_input_table(store, source, "raw_pages"), with_specs=True
        ),
        store,
    )
    return store.read("price_model_quality")


@_command
def publish_ledger(store, connections):
    """Insert the ledger rows that are missing from the database."""
    ledger.publish_ledger(store.read("ads"), _create_database(store, connections))


@_command
def publish_raw(store, source, since, connections):
    """Insert missing pages and documents into the database and upsert the API responses."""
    exports.publish_raw_layer(
        store,
        _read_input_table(store, source, "api_responses", since),
        _create_database(store, connections),
    )


@_command
def fetch_api(store, api, run_date, per_second, at_once):
    """Fetch the users, teams, members and goals for one sync."""
    fetch_sync(
        list_requests(store.spark, api),
        store,
        _create_fetcher(per_second, at_once, api),
        run_date,
        api,
    )


@_command
def sync_api(store, api, run_date, strict, per_second, at_once):
    """Fetch and load the list endpoints, then the members of every stored team, once per run date."""
    requests = list_requests(store.spark, api)
    fetcher = _create_fetcher(per_second, at_once, api)
    return fetch_and_sync(requests, store, fetcher, run_date, api, strict)


@_command
def ingest(store, source, feed, goal_status, since, strict):
    """Load one feed into its raw table."""
    responses = _read_input_table(store, source, "api_responses", since)
    sync.ingest(responses, store, _FEEDS[feed], strict, goal_status)


@_command
def sync_feeds(store, source, run_date, since, strict):
    """Load all four feeds. Rerun with the same run date to resume an interrupted sync."""
    return sync.sync(
        _read_input_table(store, source, "api_responses", since),
        store,
        str(run_date),
        strict,
    )


@_command
def rebuild(store, output, only, strict):
    """Rebuild the typed tables from the raw tables, in the same store or in `output`."""
    target = Store(store.spark, output or store.path)
    tables = [_TYPED_TABLES[name] for name in only]
    typed.rebuild(store, target, tables, strict)
    return typed.rebuild_report(target, tables)


@_command
def run_goals(store, source, run_date, since, strict):
    """Load all four feeds, then rebuild the typed tables."""
    typed.run_goals(
        _read_input_table(store, source, "api_responses", since),
        store,
        str(run_date),
        strict,
    )
    return typed.rebuild_report(store)


@_command
def write_history(store, source):
    """Rebuild the history table of each goal's validity periods."""
    changes.write_goal_history(_read_input_table(store, source, "api_responses"), store)


@_command
def backfill_snapshots(store, source, since):
    """Backfill a snapshot of all goals after each sync, starting from `since` if given."""
    snapshots.backfill(
        _read_input_table(store, source, "goals_raw"),
        _read_input_table(store, source, "api_responses"),
        store,
        since,
    )


@_command
def erase_users(store, path):
    """Erase the users in a Parquet table (user_id) from the raw documents and list the directories to delete."""
    return "\n".join(erasure.erase_users(store, store.spark.read.parquet(path)))


@_command
def train_closures(store, source, since, as_of):
    """Train a model on pre-sync goal state to predict which goals the latest sync reports as closed."""
    use_pre_sync_goals = not source and store.snapshot().has(sync.GOALS_BEFORE_SYNC)
    goals = (
        store.read(sync.GOALS_BEFORE_SYNC)
        if use_pre_sync_goals
        else _read_input_table(store, source, "goals_raw")
    )
    train_closure_model(
        goals, _read_input_table(store, source, "api_responses", since), store, as_of
    )
    return store.read("closure_model_quality")


@_command
def publish_goals(store, connections):
    """Replace the five typed tables in the database, in one transaction."""
    typed.publish_typed_tables(store, _create_database(store, connections))


@_command
def stream_archive(store, listings, path, origin):
    """Archive each crawl once its listing and the page responses in `path` have arrived."""
    catalog_streams.stream_archive(
        Inbox(listings), Inbox(path), store, _get_shop_config(origin)
    )


@_command
def stream_ledger(store, path, run_date):
    """Add the prices from incoming pages to the ledger."""
    catalog_streams.stream_ledger(Inbox(path), store, run_date)


@_command
def stream_alerts(store, path):
    """Emit an alert for each incoming page with a record low price."""
    catalog_streams.stream_low_alerts(Inbox(path), store)


@_command
def stream_health(store, path):
    """Count incoming page responses per ten-minute window."""
    catalog_streams.stream_health(Inbox(path), store)


@_command
def stream_feeds(store, path):
    """Merge incoming API responses into the raw tables, then rebuild the typed tables."""
    goal_streams.stream_raw_tables(Inbox(path), store)


@_command
def stream_metrics(store, path):
    """Update the live metrics from incoming goal responses."""
    goal_streams.stream_metrics(Inbox(path), store)


@_command
def compact_tables(store, tables):
    """Compact tables into evenly sized files."""
    with store.commit() as commit:
        for table in tables:
            commit.replace(table, commit.read(table), rebalance=True)


@_command
def unused_folders(store):
    """List the data directories that the store no longer needs. Nothing is deleted."""
    return "\n".join(superseded_folders(store))


@_command
def sql(store, statement, output):
    """Run a Spark SQL query on the store's tables and show the result or write it as Parquet."""
    with names.in_use(store.spark, store.path, store.snapshot().tables):
        result = store.spark.sql(statement)
        return result.write.parquet(output) if output else result.show(truncate=80)


@_command
def query(store, name, output, run_date, as_of, horizon):
    """Run a report on a store or a directory of tables and show the result or write it as Parquet."""
    report = QUERIES[name]
    time_options = {"run_date": run_date, "as_of": as_of, "horizon": horizon}
    kwargs = {
        key: value
        for key, value in time_options.items()
        if key in inspect.signature(report).parameters
    }
    result = report(store.spark, store.path, **kwargs)
    return result.write.parquet(output) if output else result


@_command
def queries():
    """List the reports that `query` can run."""
    return "\n".join(
        f"{name}: {report.__doc__}" for name, report in sorted(QUERIES.items())
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gleanery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        summary = function.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(function.__name__), help=summary, description=summary
        )
        subparser.set_defaults(function=function)
        for name in inspect.signature(function).parameters:
            subparser.add_argument(f"--{_to_kebab_case(name)}", **_OPTIONS[name])
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    if "store" in options:
        options["store"] = Store(spark or start_session(), options["store"])
    try:
        result = function(**options)
    except GleaneryError as error:
        print(f"gleanery: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=80)
    elif result:
        print(result)
    return 0
