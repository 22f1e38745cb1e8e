"""Reference page parser that builds a DOM tree using the standard library's HTML tokenizer."""

import re
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from itertools import takewhile
from types import SimpleNamespace

from tests.plain.basics import WHITESPACE, fold

ORIGIN = "https://shop.example.com"
GRID_CLASS = "refurbished-category-grid-no-js"
PRICE_BOX_CLASS = "as-price-currentprice as-pdp-currentprice as-pdp-refurbishedprice"
OVERVIEW_CLASS = "as-productinfosection-mainpanel column large-9 small-12"
SPEC_PANEL_CLASS = "as-productinfosection-panel TechSpecs-panel row"
HEADING_CLASS = "h3-para-title"
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attributes = {name: value or "" for name, value in attributes}
        self.classes = self.attributes.get("class", "").split()

    def children(self):
        return [node for node in self.content if isinstance(node, Element)]

    def all(self, tag=None):
        descendants = [
            element for child in self.children() for element in (child, *child.all())
        ]
        return [element for element in descendants if tag in (None, element.tag)]

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            node if isinstance(node, str) else node.text() for node in self.content
        )

    def box(self, classes):
        return next(
            (div for div in self.all("div") if div.classes == classes.split()), None
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element(None)

    def handle_startendtag(self, tag, attrs):
        self.current.content.append(Element(tag, attrs, self.current))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.current = self.current.content[-1]

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        self.current.content.append(data)


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def extract_hrefs(container):
    return [a.attributes["href"] for a in container.all("a") if "href" in a.attributes]


def extract_links(listing):
    """Return a listing's links, including duplicates, or None if the request failed or the page has no grid."""
    grids = [
        div for div in parse_html(listing.body).all("div") if GRID_CLASS in div.classes
    ]
    if listing.status != 200 or not grids:
        return None
    return [ORIGIN + href.partition("?")[0] for href in extract_hrefs(grids[0])]


def parse_sections(panel):
    pairs = []
    for heading in (
        element for element in panel.all() if HEADING_CLASS in element.classes
    ):
        siblings = heading.parent.children()
        value_divs = takewhile(
            lambda sibling: sibling.tag == "div",
            siblings[siblings.index(heading) + 1 :],
        )
        pairs += [(heading.text(), value.text()) for value in value_divs]
    return pairs


def product(url):
    match = re.match(r"(?:[^/]*/){5}([^/]*)", url or "")
    return match and match[1].lower()


def color(url):
    return next(
        (name for name in ("space-gray", "silver") if name in url.lower()), "N/A"
    )


def parse_amount(text):
    cleaned = re.sub("[\n$,]", "", text).strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", cleaned):
        return None
    rounded = int(Decimal(cleaned).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


def read_page(row):
    """Return a copy of an archived page row with its parsed offer fields, specs and `error`."""
    page = SimpleNamespace(**vars(row))
    root = parse_html(row.html)
    price_box, overview, panel = map(
        root.box, (PRICE_BOX_CLASS, OVERVIEW_CLASS, SPEC_PANEL_CLASS)
    )
    spans = price_box.all("span") if price_box else []
    paragraphs = [p.text() for p in overview.all("p")] if overview else []
    page.id_num, page.price = product(row.url), (
        parse_amount(spans[1].text()) if spans[1:] else None
    )
    page.specs = (
        [(fold(heading), fold(value)) for heading, value in parse_sections(panel)]
        if panel
        else []
    )
    checks = {
        "bad_url": page.id_num is not None,
        "no_price_box": price_box,
        "no_price_span": spans[1:],
        "bad_price": page.price is not None,
        "no_overview": overview,
        "no_paragraph": paragraphs,
    }
    page.error = next((error for error, passed in checks.items() if not passed), None)
    if page.error:
        return page
    releases = [text for text in paragraphs if "released" in text]
    screens = [
        text for text in paragraphs if "-inch" in text.lower() and text[:4] != "http"
    ]
    page.release_text, page.screen = (
        fold("".join(matches[:1]).replace("\n", "")) for matches in (releases, screens)
    )
    page.color = color(row.url)
    page.year = "".join(re.findall("[0-9]{4}", page.release_text)[:1]) or "unknown"
    before_inch = page.screen.partition("-inch")[0]
    page.size = before_inch[len(before_inch.rstrip("0123456789.")) :] or "unknown"
    return page
