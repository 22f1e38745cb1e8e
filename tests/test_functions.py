"""Tests for column expressions against hand-written expected values. Invalid inputs are synthetic."""

import json
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    length,
    lit,
    repeat,
    unix_seconds,
)

from gleanery.functions import json_values as J
from gleanery.functions.arrays import value_counts
from gleanery.functions.money import parse_money, round_to_int
from gleanery.functions.numbers import precise_difference
from gleanery.functions.text import clean, fold
from gleanery.functions.urls import canonical_url, origin_of
from gleanery.plans.catalog.shop import DEFAULT_SHOP
from tests.plain.documents import JsonNumber, decode, encode


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of a dict to its value."""

    def check(column_fn, expected: dict) -> None:
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(list(expected), pa.string())})
        )
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    return check


def make_field_reader(parse_fn, every_string=False):
    """Return a column function that embeds JSON text as a document field and applies `parse_fn` to it."""

    def read_field(value):
        document = J.escape_scalars(
            format_string('{"a": 1.0, "f": %s, "z": "["}', value), every_string
        )
        return parse_fn(J.parse_strict(document, "struct<f:string>")["f"])

    return read_field


def test_text_normalization_strips_unicode_whitespace(check):
    check(
        clean,
        {
            "\xa0 Released\nJULY\t\u3000": "releasedjuly",
            "\u200bÉ": "\u200bé",
            None: None,
        },
    )
    check(fold, {" Two\nLines\n": "two\nlines"})


def test_canonical_url_strips_query_and_always_prepends_origin(check):
    links = {
        "/a#f?x=1": "O/a#f",
        "/a?x#f": "O/a",
        "": "O",
        "https://b/c": "Ohttps://b/c",
    }
    check(lambda href: canonical_url(lit("O"), href), links)
    check(origin_of, {"https://a.example/b/c": "https://a.example", "a/b": "a/b"})


def test_value_counts_are_computed_per_row(check):
    counts = {
        '["b", "", null, "b", "a", "b"]': [("", 1), ("a", 1), ("b", 3)],
        "[]": [],
        None: None,
    }
    check(lambda text: value_counts(from_json(text, "array<string>")), counts)


def test_extracts_product_and_color_from_url(check):
    check(
        DEFAULT_SHOP.product,
        {"h://s/a/b/AB12/c/d": "ab12", "h://s/a/b/": "", "h://s/a/b": None, None: None},
    )
    check(
        DEFAULT_SHOP.color,
        {"/Silver-Space-Gray": "space-gray", "/SILVER": "silver", "/Space-Grey": "N/A"},
    )


def test_prices_round_half_away_from_zero(check):
    valid = {
        " $1,234.50\xa0": 1235,
        "-2.5": -3,
        "9\n99.49": 999,
        "+.5": 1,
        "7.": 7,
        "0.49999999999": 0,
    }
    invalid = [
        "From $999",
        "",
        ".",
        "1e3",
        "1 000",
        "٣",
        "NaN",
        "2147483647.5",
        "9" * 60,
        None,
    ]
    check(
        lambda text: round_to_int(parse_money(text)),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_as_text_preserves_number_formatting(check):
    unchanged = {
        text: text
        for text in ("50.0", "50.10", "1E+3", "-0", "123456789012.123456789", "true")
    }
    other_cases = {
        "null": None,
        '""': "",
        '" [x "': " [x ",
        '"~1~"': "~1~",
        '[1.50, "{"]': '[1.50,"{"]',
    }
    check(make_field_reader(J.as_text), unchanged | other_cases)


def test_as_name_requires_json_object(check):
    names = {
        '{"name": "x"}': "x",
        '{"name": 2.50}': "2.50",
        '{"name": 1, "name": 2}': "2",
    }
    names |= {
        json.dumps({"name": text}): text
        for text in ("", 'a "b"', "c\\d", "~", "[e", "é")
    }
    invalid = ['"x"', '[{"name": "x"}]', json.dumps('{"name": "x"}'), "{}"]
    check(make_field_reader(J.as_name), names | dict.fromkeys(invalid))


@pytest.mark.parametrize("every_string", [False, True])
def test_as_id_accepts_only_quoted_or_unquoted_integers(check, every_string):
    valid = {
        "12": 12,
        '"12"': 12,
        '" +012 "': 12,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [
        '""',
        "1.5",
        "12.0",
        "1e3",
        "true",
        '"1 2"',
        '"~1~"',
        '"\\n1"',
        "[1]",
        "9223372036854775808",
    ]
    check(make_field_reader(J.as_id, every_string), valid | dict.fromkeys(invalid))


def test_as_epoch_accepts_only_32_bit_seconds(check):
    seconds = {
        "0": 0,
        '"-1"': -1,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        '"2024-03-04"': None,
    }
    check(make_field_reader(lambda value: unix_seconds(J.as_epoch(value))), seconds)


def test_as_number_preserves_decimal_precision(check):
    valid = {
        "123456789012.1234567895": "123456789012.123456790",
        '" -5e-10 "': "-0.000000001",
        '"1.5E3"': "1500",
        "9" * 29: "9" * 29,
        "1e-99999999": "0",
        "0.0e50": "0",
    }
    invalid = [
        '""',
        '"1,5"',
        '"50%"',
        "1e29",
        '"NaN"',
        "1e99999999",
        "1e99999999999",
        "true",
    ]
    check(
        make_field_reader(J.as_number),
        {text: Decimal(n) for text, n in valid.items()} | dict.fromkeys(invalid),
    )


def test_precise_difference_preserves_precision_for_large_close_values(check):
    def compute_difference(text):
        return precise_difference(
            text.cast("decimal(38,9)"), lit(10**15).cast("decimal(38,9)")
        )

    check(
        compute_difference, {"1000000000000000.000000001": 1e-9, "9" * 29: 1e29 - 1e15}
    )


def test_json_type_distinguishes_quoted_from_unquoted_values(check):
    types = {
        '"1"': "string",
        '"true"': "string",
        '"{}"': "string",
        "1": "number",
        "-1.5": "number",
    }
    types |= {"true": "boolean", "null": "null", "{}": "object", "[]": "array"}
    check(make_field_reader(J.json_type, every_string=True), types)


def test_parse_strict_requires_single_well_formed_object(check):
    invalid = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        '{"a": 1, "b": "\\x"}',
        "",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01.5}',
        '{"a": 1, 1.5: 2}',
        '{"a": 1,',
        '{"a": 1.}',
    ]
    invalid += [
        '{"a": 1},null]} x',
        '{"a": 1},"b":null}} x',
        '{"a": 1},"b":null},"both":{"c":{"a": 2}',
    ]
    valid = {' {"a": 1}\n': "1", '{"a": 1, "\\u0061": 2}': "2", '{"A": 1}': None}
    check(
        lambda text: J.parse_strict(J.escape_scalars(text), "struct<a:string>")["a"],
        valid | dict.fromkeys(invalid),
    )


def test_very_long_string_is_not_truncated(check):
    def get_parsed_length(size):
        text = concat(lit('"'), repeat(lit("x"), size.cast("int")), lit('"'))
        return make_field_reader(length)(text)

    check(get_parsed_length, {"21000000": 21_000_000})


def test_escape_scalars_round_trips_arbitrary_documents(check):
    rng = Random(7)

    def generate_text():
        return "".join(rng.choices('~~~"\\{[:,1. é', k=rng.randrange(5)))

    def generate_value(depth):
        if depth and rng.random() < 0.5:
            items = [generate_value(depth - 1) for _ in range(rng.randrange(4))]
            return rng.choice([items, {generate_text(): item for item in items}])
        return rng.choice(
            [
                generate_text(),
                generate_text(),
                None,
                True,
                *map(JsonNumber, ("7", "-0", "1.50", "2e-3")),
            ]
        )

    def round_trip(document):
        escaped = J.escape_scalars(concat(lit("["), document, lit("]")))
        return J.as_json(J.parse_strict(escaped, "array<string>")[0])

    documents = [encode(generate_value(4)) for _ in range(3000)]
    documents.append(
        encode(
            decode(json.dumps({"long": '\\"' * 200_000, "many": [1.5, 2] * 100_000}))
        )
    )
    check(round_trip, dict(zip(documents, documents)))
