"""Helpers for parsing monetary amounts from page text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, translate

from gleanery.functions.text import strip

# A plain decimal, captured up to its ninth decimal place.
_AMOUNT_PATTERN = r"\A(?=[+-]?\.?[0-9])([+-]?[0-9]*+(?:\.[0-9]{0,9}+)?+)[0-9]*+\z"


def parse_money(text: Column) -> Column:
    """Parse an amount such as ' $1,234.50' as an exact decimal. Return null for invalid input.

    The amount is truncated to nine decimal places to avoid double rounding in `round_to_int`.
    """
    amount_text = strip(translate(text, "\n$,", ""))
    return regexp_extract(amount_text, _AMOUNT_PATTERN, 1).try_cast("decimal(38,9)")


def round_to_int(amount: Column) -> Column:
    """Round half away from zero to a 32-bit integer. Return null on overflow."""
    return F.round(amount, 0).try_cast("int")
