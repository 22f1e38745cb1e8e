"""Import, compaction and monitoring of the page archive.

Inputs to explicit broadcasts and unpartitioned windows here have only one row per crawl date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    length,
    lit,
    row_number,
    sha2,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unhex,
    unix_date,
    xxhash64,
)

from gleanery.functions.binding import evaluate_once
from gleanery.operators.joins import broadcast_if_small
from gleanery.operators.ordered import collapse_runs
from gleanery.plans.catalog.pages import parse_pages
from gleanery.plans.catalog.shop import DEFAULT_SHOP, Shop
from gleanery.session import stage
from gleanery.sources.store import Store

# Pre-aggregate each day's sketches into this many buckets so that no single task receives them all.
_MERGE_BUCKETS = 64


def compact_archive(archive: DataFrame, store: Store) -> DataFrame:
    """Deduplicate consecutive identical pages per URL, then write and return `compact_pages`.

    Pages are compared by SHA-256 digest to keep the HTML out of the sort.
    """
    digests = archive.select(
        "url", "crawl_date", "id", unhex(sha2("html", 256)).alias("digest")
    )
    runs = stage(
        collapse_runs(digests, "url", ["crawl_date", "id"], "digest").select(
            "first.id",
            col("last.crawl_date").alias("last_date"),
            col("length").alias("pages"),
        )
    )
    compacted = archive.join(broadcast_if_small(runs), "id").select(
        "id",
        "url",
        col("crawl_date").alias("first_date"),
        "last_date",
        "pages",
        length("html").alias("html_chars"),
        "html",
    )
    with store.commit() as commit:
        return commit.replace("compact_pages", compacted)


def extraction_health(archive: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Count parse failures and missing fields per crawl date.

    `alert` is true when a date's failure rate is more than twice the rate across all earlier dates.
    """
    pages = parse_pages(
        archive.select("crawl_date", "url", "html"), shop, with_specs=True
    )
    missing_checks = {
        "no_release": col("release_text") == "",
        "no_screen": col("screen") == "",
        "no_color": col("color") == shop.no_color,
        "no_specs": coalesce(array_size("specs"), lit(0)) == 0,
    }
    daily_counts = pages.groupBy("crawl_date").agg(
        count("*").alias("pages"),
        count("error").alias("unreadable"),
        *(
            count_if(col("error").isNull() & is_missing).alias(name)
            for name, is_missing in missing_checks.items()
        ),
    )
    prior_window = Window.orderBy("crawl_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_total = F.sum("pages").over(prior_window)
    prior_failures = F.sum("unreadable").over(prior_window)
    # Cross-multiply the rates as decimals to avoid rounding and overflow.
    failures, total = (
        col(name).cast("decimal(18,0)") for name in ("unreadable", "pages")
    )
    alert = failures * prior_total > total * prior_failures * 2
    return daily_counts.withColumns(
        {
            "earlier_rate": prior_failures / prior_total,
            "alert": coalesce(alert, lit(False)),
        }
    )


def availability_spells(archive: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return each period of consecutive crawl dates on which a product's URL was archived."""
    date_window = Window.orderBy("crawl_date")
    calendar = (
        archive.select("crawl_date")
        .distinct()
        .withColumn("day", row_number().over(date_window))
        .withColumn("is_last", lead("crawl_date").over(date_window).isNull())
    )
    observations = (
        _product_observations(archive, shop)
        .distinct()
        .join(broadcast(calendar), "crawl_date")
    )
    product_window = Window.partitionBy("id_num")
    # Gaps and islands: a product's cumulative count of missed dates is constant within a period.
    missed_dates = col("day") - row_number().over(product_window.orderBy("day"))
    periods = (
        observations.withColumn("missed", missed_dates)
        .groupBy("id_num", "missed")
        .agg(
            F.min("crawl_date").alias("first_date"),
            F.max("crawl_date").alias("last_date"),
            count("*").cast("int").alias("dates_seen"),
            bool_or("is_last").alias("ongoing"),
        )
    )
    gap_length = col("missed") - lag("missed").over(product_window.orderBy("missed"))
    return periods.select(
        "id_num",
        "first_date",
        "last_date",
        "dates_seen",
        gap_length.alias("dates_away"),
        "ongoing",
    )


def estimate_distinct_products(
    archive: DataFrame, shop: Shop = DEFAULT_SHOP, precision: int = 14
) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct product counts from URLs alone.

    Each day gets a theta sketch of `2 ** precision` entries (about 0.8% error by default), and longer
    windows union the daily sketches. The sketches are unaffected by duplicates and row order.
    """
    daily_sketches = (
        _product_observations(archive, shop)
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("crawl_date", "lane")
        .agg(
            count("*").alias("n"),
            theta_sketch_agg(xxhash64("id_num"), precision).alias("part"),
        )
        .groupBy("crawl_date")
        .agg(
            F.sum("n").alias("pages"),
            theta_union_agg("part", precision).alias("sketch"),
        )
    )
    date_window = Window.orderBy(unix_date("crawl_date"))
    sketches = {
        "products_day": col("sketch"),
        "products_week": theta_union_agg("sketch", precision).over(
            date_window.rangeBetween(-6, 0)
        ),
        "products_so_far": theta_union_agg("sketch", precision).over(date_window),
    }
    estimates = (
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    return daily_sketches.select("crawl_date", "pages", *estimates)


def frequent_urls(archive: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Return the URLs that make up at least `min_fraction` of the archive, with exact page counts.

    Only the `url` column is read, and counts are partially aggregated before the shuffle, so frequent
    URLs do not cause skew.
    """
    urls = archive.select("url").where(col("url").isNotNull())
    total_pages = lit(urls.count()).cast("bigint").alias("total_pages")
    url_counts = urls.groupBy("url").agg(count("*").alias("pages"), total_pages)
    return url_counts.where(try_divide("pages", "total_pages") >= min_fraction)


def _product_observations(archive: DataFrame, shop: Shop) -> DataFrame:
    observations = archive.select(
        "crawl_date", evaluate_once(shop.product(col("url"))).alias("id_num")
    )
    return observations.where(col("id_num").isNotNull())
