"""HTML selectors and URL parsing settings for a shop."""

from dataclasses import dataclass

from pyspark.sql import Column

from gleanery.functions.urls import first_keyword, url_segment
from gleanery.operators.markup import Selector


@dataclass(frozen=True)
class Shop:
    """A shop's page and URL layout. Pass a modified copy to any catalog job to parse another site."""

    origin: str = "https://shop.example.com"

    # Tag and class selectors for the containers on listing and product pages.
    grid: Selector = Selector("div", "refurbished-category-grid-no-js")
    price_box: Selector = Selector(
        "div", "as-price-currentprice as-pdp-currentprice as-pdp-refurbishedprice"
    )
    overview: Selector = Selector(
        "div", "as-productinfosection-mainpanel column large-9 small-12"
    )
    spec_panel: Selector = Selector(
        "div", "as-productinfosection-panel TechSpecs-panel row"
    )
    spec_heading: Selector = Selector(classes="h3-para-title")

    # Position of the URL segment holding the product ID, and URL color keywords in order of precedence.
    product_piece: int = 6
    colors: tuple[str, ...] = ("space-gray", "silver")
    no_color: str = "N/A"

    def product(self, url: Column) -> Column:
        """Extract the lowercased product ID from a URL, or null if the URL has too few segments."""
        return url_segment(url, self.product_piece)

    def color(self, url: Column) -> Column:
        return first_keyword(url, self.colors, self.no_color)


DEFAULT_SHOP = Shop()
