"""Helpers for parsing and building URLs. Inputs are not trimmed or percent-encoded."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    split,
    substring_index,
    when,
)


def origin_of(url: Column) -> Column:
    """Return the part of the URL before the third slash, or the whole URL if it has fewer slashes."""
    return substring_index(url, "/", 3)


def canonical_url(origin: Column, href: Column) -> Column:
    """Drop the query string from `href` and prepend `origin`, even if `href` is blank or absolute."""
    return concat(origin, substring_index(href, "?", 1))


def url_segment(url: Column, position: int) -> Column:
    """Return the lowercased slash-delimited segment at the 1-based `position`, or null if out of range."""
    return lower(get(split(url, "/", position + 1), position - 1))


def first_keyword(url: Column, keywords: Sequence[str], default: str) -> Column:
    """Return the first of `keywords` contained in the lowercased URL, or `default` if none matches."""
    lowercase_url = lower(url)
    return coalesce(
        *(when(lowercase_url.contains(keyword), keyword) for keyword in keywords),
        lit(default)
    )
