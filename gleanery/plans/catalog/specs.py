"""Reports on technical specifications. Each takes the output of `parse_valid_pages(..., with_specs=True)`."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    lag,
    length,
    struct,
    transform,
)

from gleanery.functions.binding import evaluate_once
from gleanery.operators.joins import skew_aware_join
from gleanery.operators.ordered import set_changes
from gleanery.operators.similarity import set_digest, jaccard_self_join
from gleanery.plans.catalog.pages import current_pages, latest_daily_pages, spec_set
from gleanery.session import stage


def configurations(valid_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each product's current `specs` as a sorted set, along with `extra_columns`."""
    current = current_pages(valid_pages, "specs", *extra_columns)
    return current.select(
        "id_num", *extra_columns, evaluate_once(spec_set(col("specs"))).alias("specs")
    )


def spec_facets(valid_pages: DataFrame) -> DataFrame:
    """Aggregate product counts and price statistics by spec heading and value."""
    specs = col("specs")
    # Flag the first value under each heading so that a product is counted once per heading.
    flagged_specs = transform(
        specs,
        lambda spec, index: spec.withField(
            "is_first", ~spec["heading"].eqNullSafe(get(specs, index - 1)["heading"])
        ),
    )
    facets = stage(
        configurations(valid_pages, "price")
        .select("price", inline(flagged_specs))
        .groupBy("heading", "value")
        .agg(
            count("*").alias("products"),
            count_if("is_first").alias("firsts"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg("price").alias("mean_price"),
        )
    )
    heading_totals = facets.groupBy("heading").agg(
        F.sum("firsts").alias("with_heading")
    )
    share = (col("products") / col("with_heading")).alias("share")
    return skew_aware_join(facets, heading_totals, "heading").select(
        "heading", "value", "products", share, "min_price", "max_price", "mean_price"
    )


def spec_changes(valid_pages: DataFrame) -> DataFrame:
    """Return the specs added to or removed from each product between its consecutive crawl dates."""
    daily_pages = latest_daily_pages(
        valid_pages.where(array_size("specs") > 0), "specs"
    )
    product_window = Window.partitionBy("id_num").orderBy("crawl_date")
    old_specs = col("previous_specs")
    new_specs = col("specs")
    return (
        daily_pages.withColumns(
            {
                "previous_specs": lag("specs").over(product_window),
                "previous_date": lag("crawl_date").over(product_window),
            }
        )
        .where(old_specs != new_specs)
        .select(
            "id_num",
            "crawl_date",
            "previous_date",
            set_changes(spec_set(old_specs), spec_set(new_specs)),
        )
        .select("id_num", "crawl_date", "item.*", "change", "previous_date")
    )


def same_configuration_offers(valid_pages: DataFrame) -> DataFrame:
    """Group products with identical specs and compare each price with the lowest in its group."""
    products = stage(
        configurations(valid_pages, "price", "color")
        .where(array_size("specs") > 0)
        .select(
            "id_num", "price", "color", set_digest(col("specs")).alias("configuration")
        )
    )
    groups = (
        products.groupBy("configuration")
        .agg(
            count("*").alias("offers"),
            F.min(struct("price", "id_num")).alias("cheapest"),
        )
        .where(col("offers") > 1)
    )
    return skew_aware_join(products, groups, "configuration").select(
        "id_num",
        "price",
        "color",
        "offers",
        col("cheapest.id_num").alias("cheapest_id_num"),
        (col("price").cast("bigint") - col("cheapest.price")).alias("premium"),
    )


def comparable_products(
    valid_pages: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return product pairs whose specs differ but have a Jaccard similarity of at least `threshold`."""
    products = configurations(valid_pages, "price").select(
        struct("id_num", "price").alias("item"),
        transform("specs", spec_token).alias("tokens"),
    )
    return jaccard_self_join(products, threshold, include_equal=False).select(
        col("item_a.id_num").alias("id_a"),
        col("item_b.id_num").alias("id_b"),
        "similarity",
        (col("item_b.price").cast("bigint") - col("item_a.price")).alias("price_gap"),
    )


def spec_token(spec: Column) -> Column:
    """Encode a spec as a string token, prefixed with the heading's length to prevent collisions."""
    return concat_ws(":", length(spec["heading"]), spec["heading"], spec["value"])
