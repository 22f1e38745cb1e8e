"""Report and flag primary and foreign key violations in tables that cannot enforce constraints.

Every check first aggregates a column to its distinct values, so shuffles are unaffected by hot keys
or by the width of the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from gleanery.operators.joins import skew_aware_join, measure
from gleanery.session import run_concurrently, stage


def find_key_violations(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return the null or duplicate values of `column`, with `row_count` and any extra aggregates."""
    counts_df = df.groupBy(column).agg(count("*").alias("row_count"), *extra_aggs)
    return counts_df.where(col(column).isNull() | (col("row_count") > 1))


def find_orphan_keys(
    df: DataFrame, column: str, parent_keys_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the non-null values of `column` that are missing from the single-column `parent_keys_df`.

    The result includes each value's row count as `child_rows`, plus any extra aggregates.
    """
    grouped = df.where(col(column).isNotNull()).groupBy(column)
    counts_df = grouped.agg(count("*").alias("child_rows"), *extra_aggs)
    return counts_df.join(parent_keys_df.toDF(column), column, "left_anti")


@dataclass(frozen=True)
class PrimaryKey:
    """The column must be non-null and unique. All rows that share a value violate the constraint."""

    column: str
    reason = "bad_key"
    allows_null = False

    def offending_values(self, df: DataFrame) -> DataFrame:
        return find_key_violations(df, self.column).select(self.column)


@dataclass(frozen=True)
class ForeignKey:
    """The column must be null or match a value in the single-column table `parents`."""

    column: str
    parents: DataFrame
    reason = "orphan"
    allows_null = True

    def offending_values(self, df: DataFrame) -> DataFrame:
        return find_orphan_keys(df, self.column, self.parents).select(self.column)


Constraint = PrimaryKey | ForeignKey


def enforce_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Flag each row with the `reason` and column (as `detail`) of the first constraint it violates.

    `df` should be staged and have both columns. Rows that already have a reason keep it and are
    excluded from the checks. Each violated constraint costs a join, so pass only the columns that
    the constraints need. If there are no violations, `df` itself is returned.
    """
    unflagged_df = df.where(col("reason").isNull())

    def find_violations(constraint: Constraint) -> tuple[DataFrame, int]:
        violations_df = stage(constraint.offending_values(unflagged_df)).withColumn(
            "_found", lit(True)
        )
        return violations_df, measure(violations_df)

    results = run_concurrently(
        df.sparkSession,
        *(partial(find_violations, constraint) for constraint in constraints)
    )
    result_df = df
    for constraint, (violations_df, size) in zip(constraints, results):
        if not size:
            continue
        result_df = skew_aware_join(
            result_df, violations_df, constraint.column, "left", size
        )
        is_null_violation = col(constraint.column).isNull() & lit(
            not constraint.allows_null
        )
        is_violation = col("reason").isNull() & (
            col("_found").isNotNull() | is_null_violation
        )
        result_df = result_df.withColumns(
            {
                "reason": when(is_violation, constraint.reason).otherwise(
                    col("reason")
                ),
                "detail": when(is_violation, constraint.column).otherwise(
                    col("detail")
                ),
            }
        ).select(*df.columns)
    return result_df
