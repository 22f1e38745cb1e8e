"""Fetch a combined table of listing and API requests, and record every attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gleanery.plans.catalog import requests as catalog
from gleanery.plans.catalog.shop import DEFAULT_SHOP, Shop
from gleanery.plans.goals import requests as goals
from gleanery.sources.frontier import Frontier
from gleanery.sources.http import Network
from gleanery.sources.store import Store

LISTING_FEED = "listing"

_REQUEST_COLUMNS = ("feed", "source_id", "url")


def build_daily_requests(
    listings: DataFrame,
    lists: DataFrame,
    teams: DataFrame,
    api_url: str = goals.API_URL,
) -> DataFrame:
    """Build a day's seed requests: all previously crawled listings, the API's lists, and each stored team's details.

    `source_id` is the listing's first crawl ID, the list request ID, or the team ID, respectively.
    """
    pages = (
        listings.groupBy("url")
        .agg(F.min("crawl_id").alias("source_id"))
        .withColumn("feed", lit(LISTING_FEED))
    )
    api_lists = goals.known_lists(lists)
    team_details = goals.member_requests(teams, api_url)
    return (
        pages.select(*_REQUEST_COLUMNS)
        .union(api_lists.select(*_REQUEST_COLUMNS))
        .union(team_details.select(*_REQUEST_COLUMNS))
    )


def land_responses(
    requests: DataFrame,
    store: Store,
    network: Network,
    run_id: str,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Fetch each request (`feed`, `source_id`, `url`) using its feed's retry policy and return `fetch_attempts`.

    All attempts, including failures, are appended to that table after each round. Rerunning with the same
    `run_id` resumes without repeating persisted attempts. A different `run_id` resets the table.
    """
    is_listing = col("feed") == LISTING_FEED

    def apply_retry_policy(responses: DataFrame) -> DataFrame:
        with_grid_flag = catalog.until_grid(
            responses, shop, is_listing
        ).withColumnRenamed("settles", "has_grid")
        is_terminal = when(is_listing, col("has_grid")).otherwise(col("settles"))
        return goals.until_usable(with_grid_flag).select(
            *responses.columns, is_terminal.alias("settles")
        )

    max_attempts = when(is_listing, catalog.ATTEMPTS).otherwise(goals.ATTEMPTS)
    return Frontier(store, "fetch_attempts", run_id).fetch(
        requests.select(*_REQUEST_COLUMNS), network, max_attempts, apply_retry_policy
    )
