"""Parse offers and technical specifications from archived product pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from gleanery.functions.binding import built_once, let, evaluate_once
from gleanery.functions.money import parse_money, round_to_int
from gleanery.functions.text import first_match, fold
from gleanery.operators.html import extract
from gleanery.operators.keyed import last_per_key
from gleanery.operators.markup import Sections, Texts
from gleanery.plans.catalog.shop import DEFAULT_SHOP, Shop
from gleanery.session import run_concurrently, stage
from gleanery.sources.store import Store


def parse_pages(
    archive: DataFrame, shop: Shop = DEFAULT_SHOP, with_specs: bool = False
) -> DataFrame:
    """Replace `html` with `id_num`, `price`, `release_text`, `screen`, `color` and `error`.

    `error` identifies the first failed validation check and is null for valid pages.
    `with_specs` also extracts `specs`, the raw headings and values, in the same pass.
    """
    extractors = {
        "spans": Texts(shop.price_box, "span"),
        "paragraphs": Texts(shop.overview, "p"),
    }
    if with_specs:
        extractors["specs"] = _spec_sections(shop)
    key, derived_columns = _offer_columns(shop)
    pages = extract(archive, "html", **extractors).select("*", key).select("*", "key.*")
    return pages.withColumns(derived_columns).drop("key", "spans", "paragraphs")


@built_once
def _offer_columns(shop: Shop) -> tuple[Column, dict[str, Column]]:
    """Build the `key` struct (product ID and price) and the derived columns to add once it is expanded."""
    url = col("url")
    spans = col("spans")
    paragraphs = col("paragraphs")
    price = round_to_int(parse_money(get(spans, 1)))
    key = evaluate_once(
        struct(shop.product(url).alias("id_num"), price.alias("price"))
    ).alias("key")
    error = (
        when(col("id_num").isNull(), "bad_url")
        .when(spans.isNull(), "no_price_box")
        .when(array_size(spans) < 2, "no_price_span")
        .when(col("price").isNull(), "bad_price")
        .when(paragraphs.isNull(), "no_overview")
        .when(array_size(paragraphs) == 0, "no_paragraph")
    )
    return key, {
        "release_text": first_match(paragraphs, lambda text: text.contains("released")),
        "screen": first_match(paragraphs, _is_screen_description),
        "color": shop.color(url),
        "error": error,
    }


def _is_screen_description(text: Column) -> Column:
    return lower(text).contains("-inch") & ~text.startswith("http")


def _spec_sections(shop: Shop) -> Sections:
    return Sections(shop.spec_panel, shop.spec_heading, "div")


def product_pages(archive: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return the parsed offer for each page `id`. Invalid pages have an `error` and null offer columns."""
    offer_columns = ("id_num", "price", "release_text", "screen", "color")
    masked_columns = (
        when(col("error").isNull(), col(name)).alias(name) for name in offer_columns
    )
    return parse_pages(archive.select("id", "url", "html"), shop).select(
        "id", *masked_columns, "error"
    )


def parse_valid_pages(
    archive: DataFrame, shop: Shop = DEFAULT_SHOP, with_specs: bool = False
) -> DataFrame:
    """Return parsed pages that have a product ID, a price and an overview. Most reports take this as input."""
    return (
        parse_pages(archive, shop, with_specs)
        .where(col("error").isNull())
        .drop("error")
    )


def latest_daily_pages(valid_pages: DataFrame, *columns: str | Column) -> DataFrame:
    """Return `columns` from the latest page for each product and crawl date."""
    pages = valid_pages.select("id_num", "crawl_date", "id", *columns)
    return last_per_key(pages, ["id_num", "crawl_date"], ["id"])


def current_pages(valid_pages: DataFrame, *columns: str | Column) -> DataFrame:
    """Return `columns` from each product's latest page, by crawl date and then page ID."""
    pages = valid_pages.select("id_num", "crawl_date", "id", *columns)
    return last_per_key(pages, ["id_num"], ["crawl_date", "id"])


def release_year() -> Column:
    """Extract `year` as the first four consecutive digits in `release_text`, or 'unknown'."""
    return _extract_or_unknown("release_text", "([0-9]{4})").alias("year")


def screen_size() -> Column:
    """Extract `size` as the digits and dots just before the first '-inch' in `screen`, or 'unknown'."""
    return _extract_or_unknown("screen", "(?<![0-9.])([0-9.]*+)-inch").alias("size")


def _extract_or_unknown(column: str, pattern: str) -> Column:
    return coalesce(nullif(regexp_extract(column, pattern, 1), lit("")), lit("unknown"))


def normalize_specs(specs: Column) -> Column:
    """Trim and lowercase each spec's heading and value, preserving page order."""
    return transform(
        specs,
        lambda spec: struct(
            *(fold(spec[name]).alias(name) for name in ("heading", "value"))
        ),
    )


def spec_set(specs: Column) -> Column:
    """Normalize, deduplicate and sort specs so that identical configurations compare equal."""
    return sort_array(array_distinct(normalize_specs(specs)))


def specs_by_heading(specs: Column) -> Column:
    """Map each normalized heading to its values in page order, merging duplicate headings."""

    def group_by_heading(normalized: Column) -> Column:
        headings = array_distinct(normalized["heading"])
        values = transform(
            headings,
            lambda heading: F.filter(
                normalized, lambda spec: spec["heading"] == heading
            )["value"],
        )
        return map_from_arrays(headings, values)

    return let(normalize_specs(specs), group_by_heading)


def page_specs(archive: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return each page's `id` and `specs` grouped by heading. `specs` is null if there is no spec panel."""
    pages = extract(archive.select("id", "html"), "html", specs=_spec_sections(shop))
    return pages.select("id", specs_by_heading(col("specs")).alias("specs"))


def write_specs(
    archive: DataFrame, store: Store, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Overwrite the `specs` (one row per value) and `pages_without_specs` tables, and return `specs`."""
    pages = stage(page_specs(archive, shop))
    spec_values = (
        pages.select("id", explode("specs").alias("heading", "values"))
        .select("id", "heading", posexplode("values").alias("at", "value"))
        .select("id", "heading", (col("at") + 1).alias("position"), "value")
    )
    pages_without_specs = (
        pages.where(col("specs").isNull()).select("id").hint("rebalance")
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.replace("specs", spec_values),
            lambda: commit.replace("pages_without_specs", pages_without_specs),
        )
    return store.read("specs")
