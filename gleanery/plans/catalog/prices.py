"""Price reports. Each takes the output of `parse_valid_pages`, so several can share one HTML parsing pass."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from gleanery.operators.joins import skew_aware_join
from gleanery.operators.keyed import semi_join_batch, first_per_key
from gleanery.operators.ordered import exact_medians, build_validity_periods
from gleanery.plans.catalog.pages import (
    current_pages,
    latest_daily_pages,
    release_year,
    screen_size,
)
from gleanery.session import stage


def current_catalog(valid_pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each product's latest offer and its price range across the archive and the ledger."""
    offer_columns = ("url", "price", "release_text", "screen", "color")
    pages = valid_pages.select(
        "id_num", "price", struct("crawl_date", "id", *offer_columns).alias("page")
    )
    per_price = (
        pages.unionByName(ledger.select("id_num", "price"), allowMissingColumns=True)
        .groupBy("id_num", "price")
        .agg(F.max("page").alias("page"), F.min("page.crawl_date").alias("first_seen"))
    )
    per_product = per_price.groupBy("id_num").agg(
        F.max("page").alias("page"),
        F.min("first_seen").alias("first_seen"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        count("*").alias("distinct_prices"),
    )
    return per_product.where(col("page").isNotNull()).select(
        "id_num",
        *(f"page.{name}" for name in offer_columns),
        "first_seen",
        col("page.crawl_date").alias("last_seen"),
        "lowest_price",
        "highest_price",
        "distinct_prices",
        (col("page.price") == col("lowest_price")).alias("at_lowest"),
    )


def price_history(valid_pages: DataFrame) -> DataFrame:
    """Return each product's price validity periods, including reversions to an earlier price."""
    return build_validity_periods(
        latest_daily_pages(valid_pages, "price"), "id_num", "crawl_date", ["price"]
    ).select(
        "id_num",
        "valid_from",
        "valid_to",
        "price",
        (col("price").cast("bigint") - col("previous.price")).alias("price_change"),
        col("dates").alias("days_seen"),
    )


def top_price_drops(valid_pages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products per screen size by price drop since their first crawl date."""
    first_day_last_page = struct("crawl_date", bitwise_not("id"))
    products = valid_pages.groupBy("id_num").agg(
        min_by("price", first_day_last_page).alias("first_price"),
        max_by(struct("price", "screen"), struct("crawl_date", "id")).alias("current"),
    )
    price_drop = col("first_price").cast("bigint") - col("price")
    rank_window = Window.partitionBy("size").orderBy(desc("saving"), "id_num")
    return (
        products.select("id_num", "first_price", "current.*")
        .select("*", screen_size(), price_drop.alias("saving"))
        .where(col("saving") > 0)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("size", "place", "id_num", "first_price", "price", "saving")
    )


def price_rollup(valid_pages: DataFrame) -> DataFrame:
    """Roll up current prices by release year, screen size and color, with subtotals labeled 'all'."""
    dimensions = ("year", "size", "color")
    products = current_pages(valid_pages, "price", "release_text", "screen", "color")
    price_counts = (
        products.select("price", release_year(), screen_size(), "color")
        .groupingSets(
            [("price", *dimensions[:depth]) for depth in range(4)], "price", *dimensions
        )
        .agg(count("*").alias("products"))
        .fillna("all", dimensions)
    )
    return exact_medians(price_counts, dimensions, "price", weight="products").toDF(
        *dimensions, "products", "min_price", "max_price", "mean_price", "median_price"
    )


def price_outliers(
    valid_pages: DataFrame, outlier_factor: float = 2.0, min_pages: int = 5
) -> DataFrame:
    """Return pages priced more than `outlier_factor` times above or below their product's median."""
    pages = stage(valid_pages.select("id", "id_num", "crawl_date", "price"))
    median = col("median_price")
    products_with_outliers = (
        exact_medians(pages, ["id_num"], "price")
        .withColumnRenamed("median", "median_price")
        .where((col("count") >= min_pages) & (median > 0))
        .where(
            (col("max") > median * outlier_factor)
            | (col("min") < median / outlier_factor)
        )
    )
    price = col("price")
    direction = when(price > median * outlier_factor, "high").when(
        price < median / outlier_factor, "low"
    )
    return (
        skew_aware_join(
            pages, stage(products_with_outliers.select("id_num", median)), "id_num"
        )
        .select(*pages.columns, median, direction.alias("direction"))
        .where(col("direction").isNotNull())
    )


def price_quantiles(valid_pages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of daily prices per crawl date and screen size.

    Each result is an observed price with a relative rank error of at most `1 / accuracy`.
    """
    quantiles = percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (
        latest_daily_pages(valid_pages, "price", screen_size())
        .groupBy("crawl_date", "size")
        .agg(
            count("*").alias("products"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))),
        )
    )


def record_lows(valid_pages: DataFrame, known_prices: DataFrame) -> DataFrame:
    """Return pages priced below all `known_prices` and all earlier pages for the same product.

    `previous_low` is null for a product's first price. Only the first page at a price can set a new
    low, so pages are deduplicated by product and price before the window. Known prices for products
    absent from `valid_pages` are ignored.
    """
    pages = valid_pages.select("id", "id_num", "crawl_date", "price")
    deduped = stage(first_per_key(pages, ["id_num", "price"], ["id"]))
    known_lows = (
        semi_join_batch(known_prices, deduped, "id_num")
        .groupBy("id_num")
        .agg(F.min("price").alias("price"))
    )
    prior_window = (
        Window.partitionBy("id_num")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_low = col("previous_low")
    return (
        deduped.unionByName(known_lows, allowMissingColumns=True)
        .withColumn("previous_low", F.min("price").over(prior_window))
        .where(
            col("id").isNotNull()
            & (previous_low.isNull() | (col("price") < previous_low))
        )
    )
