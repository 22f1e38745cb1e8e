"""Helpers to build an expensive expression once and evaluate it once per row."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def built_once(build: Callable) -> Callable:
    """Memoize a column-building function per SparkContext. Its arguments must be hashable.

    Building a large expression takes thousands of JVM calls, which a streaming query would otherwise
    repeat for every micro-batch.
    """
    cached_build = cache(lambda context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator expression so that downstream operators do not recompute it.

    The optimizer inlines an ordinary column's expression into every filter on that column, but it
    cannot inline a generator's output. Use at most one such column per `select`.
    """
    return explode(array(value))
