"""Entry points for the catalog jobs and reports, each taking a session and a folder of tables.

The folder is never modified. Jobs write to a scratch store seeded from its tables and return their
output, so they act as dry runs. Dates have fixed defaults to keep results reproducible; the CLI
passes the current dates.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gleanery.functions.urls import origin_of
from gleanery.operators.html import extract_links
from gleanery.operators.markup import Selector
from gleanery.plans.catalog import archive, pages, prices, specs
from gleanery.plans.catalog.price_index import daily_price_index
from gleanery.plans.catalog.price_model import train_price_model
from gleanery.schemas import TABLES
from gleanery.sources.database import Database
from gleanery.sources.tables import read_table, read_tables, create_scratch_store

log = logging.getLogger(__name__)


def _read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_pages")


def _read_valid_pages(
    spark: SparkSession, folder: str, with_specs: bool = False
) -> DataFrame:
    return pages.parse_valid_pages(_read_archive(spark, folder), with_specs=with_specs)


def _read_crawl_responses(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "listing_responses", "page_responses")


def extract_links_by_selector(
    spark: SparkSession,
    folder: str,
    container: Selector = Selector("nav"),
    origin: str | None = None,
) -> DataFrame:
    """Extract links from `container` on any site's pages, prefixed with `origin` or the page's own origin."""
    prefix = origin_of(col("url")) if origin is None else lit(origin)
    return extract_links(
        read_table(spark, folder, "pages"), "page_id", "html", container, prefix
    )


def parse_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived page's product, price, release, screen and color, or its parse error."""
    return pages.product_pages(_read_archive(spark, folder))


def extract_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each archived page's technical specification as heading and value rows."""
    return pages.write_specs(
        _read_archive(spark, folder), create_scratch_store(spark, folder)
    )


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate consecutive identical pages for each URL."""
    return archive.compact_archive(
        _read_archive(spark, folder), create_scratch_store(spark, folder)
    ).drop("html")


def extraction_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count extraction failures per crawl date and flag likely layout changes."""
    return archive.extraction_health(_read_archive(spark, folder))


def availability_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's availability periods and the length of the gap before each."""
    return archive.availability_spells(_read_archive(spark, folder))


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct product counts."""
    return archive.estimate_distinct_products(_read_archive(spark, folder))


def frequent_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeatedly fetched URLs that make up a large share of the archive."""
    return archive.frequent_urls(_read_archive(spark, folder))


def current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's latest offer with its all-time lowest and highest prices."""
    return prices.current_catalog(
        _read_valid_pages(spark, folder), read_table(spark, folder, "ads")
    )


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's price periods, including price reversions that the ledger cannot represent."""
    return prices.price_history(_read_valid_pages(spark, folder))


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily like-for-like price index that is unaffected by stockouts and restocks."""
    return daily_price_index(_read_valid_pages(spark, folder))


def top_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten products with the largest price drops for each screen size."""
    return prices.top_price_drops(_read_valid_pages(spark, folder))


def price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up current prices by release year, screen size and color, with subtotals."""
    return prices.price_rollup(_read_valid_pages(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages whose price is an outlier for their product."""
    return prices.price_outliers(_read_valid_pages(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily price percentiles for each screen size."""
    return prices.price_quantiles(_read_valid_pages(spark, folder))


def spec_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product count and price range for each specification value."""
    return specs.spec_facets(_read_valid_pages(spark, folder, with_specs=True))


def spec_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect specification changes under the same product ID."""
    return specs.spec_changes(_read_valid_pages(spark, folder, with_specs=True))


def same_configuration_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with identical specifications and each one's premium over the cheapest."""
    return specs.same_configuration_offers(
        _read_valid_pages(spark, folder, with_specs=True)
    )


def comparable_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs with similar specifications and their price difference."""
    return specs.comparable_products(_read_valid_pages(spark, folder, with_specs=True))


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's fair price from its age, screen and specification."""
    return train_price_model(
        _read_valid_pages(spark, folder, with_specs=True),
        create_scratch_store(spark, folder),
    )
