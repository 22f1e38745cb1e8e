"""Collect row metrics during a write, avoiding a second scan for reporting."""

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class QueryMetrics:
    """Named metrics for one query, each an integer sum or a count of rows matching a condition.

    Call `watch` after the last shuffle: in the write stage, Spark counts a retried task only once.
    """

    def __init__(self, **metrics: Column):
        self._amounts, self._observation = metrics, None

    def watch(self, df: DataFrame) -> DataFrame:
        self._observation = Observation()
        totals = (
            F.sum(metric.cast("long")).alias(name)
            for name, metric in self._amounts.items()
        )
        return df.observe(self._observation, *totals)

    def __getitem__(self, name: str) -> int:
        """Return a metric once the observed DataFrame has been written, or 0 if it was empty."""
        return self._totals.get(name) or 0

    @cached_property
    def _totals(self) -> dict[str, int | None]:
        try:
            return self._observation.get if self._observation else {}
        except Py4JJavaError as error:
            # Empty relations are pruned from the plan. Spark then reports a metrics row that PySpark cannot read.
            if error.java_exception.getClass().getName() != "java.lang.AssertionError":
                raise
            return {}
