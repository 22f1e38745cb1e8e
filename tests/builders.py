"""Builders for small test inputs. All pages, people and malformed values are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery.schemas import TABLES
from tests.plain.pages import (
    GRID_CLASS,
    HEADING_CLASS,
    ORIGIN,
    OVERVIEW_CLASS,
    PRICE_BOX_CLASS,
    SPEC_PANEL_CLASS,
)

INITIAL_LOAD_TIME = datetime(2021, 1, 1)


def day(offset: int) -> date:
    return date(2024, 3, 4) + timedelta(days=offset)


def timestamp_at(day_offset: int, minutes: float = 0) -> datetime:
    return datetime(2024, 3, 4, 14) + timedelta(days=day_offset, minutes=minutes)


def arrow_table(name: str, rows) -> pa.Table:
    schema = to_arrow_schema(TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all landing tables to `folder` with the given rows. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def product_path(code: str, finish: str = "Silver") -> str:
    return f"/shop/product/{code}/R/Notebook-{finish}"


def product_url(code: str, finish: str = "Silver") -> str:
    return ORIGIN + product_path(code, finish)


def product_page(
    price, overview="<p>released 2020</p><p>13-inch</p>", specs=None
) -> str:
    """Build a page with a price box, an overview and an optional spec panel from a dict or raw HTML."""
    page = f'<div class="{PRICE_BOX_CLASS}"><span>Now</span><span>{price}</span></div>'
    page += f'<div class="{OVERVIEW_CLASS}">{overview}</div>'
    if isinstance(specs, dict):
        specs = "".join(
            f'<h4 class="{HEADING_CLASS}">{heading}</h4>'
            + "".join(f"<div>{v}</div>" for v in values)
            for heading, values in specs.items()
        )
    return (
        page
        if specs is None
        else f'{page}<div class="{SPEC_PANEL_CLASS}">{specs}</div>'
    )


def listing_page(*hrefs: str) -> str:
    anchors = "".join(f'<a href="{href}">link</a>' for href in hrefs)
    return f'<a href="/cart">cart</a><div class="wide {GRID_CLASS}">{anchors}</div>'


def envelope(feed: str, *records: str) -> str:
    """Wrap JSON-encoded records in a valid response body for the feed."""
    records_json = ", ".join(records)
    payloads = {
        "users": f'"user": [{records_json}]',
        "teams": f'"team": [{records_json}]',
        "members": f'"team": {records_json}',
        "goals": f'"goal": [{{"user_email": "a@example.com", "people_goals": [{records_json}]}}]',
    }
    return f'{{"data": {{{payloads[feed]}}}}}'


def api_response(
    response_id, day_offset, feed, *records, team=None, goal_status=None, status=200
):
    """Build an `api_responses` row from records given as Python values."""
    body = envelope(feed, *map(json.dumps, records))
    fetched_at = timestamp_at(day_offset, response_id)
    return (
        response_id,
        day(day_offset),
        fetched_at,
        feed,
        team,
        goal_status,
        status,
        body,
    )


def raw_row(key: int, **fields):
    return key, INITIAL_LOAD_TIME, json.dumps(fields)
