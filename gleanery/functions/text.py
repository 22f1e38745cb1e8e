"""Text normalization and matching helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, get, lit, lower, replace

# Characters with the Unicode White_Space property. Spark's `trim` removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def fold(text: Column) -> Column:
    """Strip and lowercase text for case-insensitive comparison of labels and addresses."""
    return lower(strip(text))


def clean(text: Column) -> Column:
    """Remove line feeds without inserting spaces, then strip and lowercase."""
    return fold(replace(text, lit("\n")))


def first_match(texts: Column, predicate: Callable[[Column], Column]) -> Column:
    """Find the first raw text that satisfies `predicate` and return it cleaned, or '' if none does."""
    return coalesce(clean(get(F.filter(texts, predicate), 0)), lit(""))
