"""Arithmetic on `decimal(38,9)` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce


def precise_difference(value: Column, other: Column) -> Column:
    """Return `value - other` as a double, preserving precision for large, nearly equal operands.

    At precision 38 Spark would round the result to six decimal places, so operands are subtracted
    as `decimal(37,9)` when they fit. Larger operands fall back to double arithmetic.
    """
    exact_diff = value.try_cast("decimal(37,9)") - other.try_cast("decimal(37,9)")
    return coalesce(
        exact_diff.cast("double"), value.cast("double") - other.cast("double")
    )
