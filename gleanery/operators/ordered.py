"""Skew-resistant window operations over the ordered rows of each key.

A window partitioned by key sorts all of a key's rows in one task. When their number is unbounded,
the rows are range-partitioned into *buckets* sized for about one task. Each bucket is processed
independently, and only its boundary rows are combined with those of the key's other buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    transform,
    when,
)

from gleanery.session import stage


def _with_range_buckets(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add the bucket ID `_stretch`, non-decreasing in each key's sort order. Boundaries depend on the data."""
    return (
        stage(df)
        .repartitionByRange(key, *order_by)
        .withColumn("_stretch", spark_partition_id())
    )


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add the struct `previous`: the `lag_cols` of the key's preceding row, or null for its first row."""
    lag_struct = struct(*lag_cols)
    bucket_window = Window.partitionBy(key, "_stretch").orderBy(*order_by)
    lagged_df = _with_range_buckets(df, key, order_by).withColumns(
        {
            "previous": lag(lag_struct).over(bucket_window),
            "_has_next": lead(lit(True)).over(bucket_window),
        }
    )
    is_interior = col("previous").isNotNull() & col("_has_next")
    boundary_window = Window.partitionBy(
        key, when(is_interior, col("_stretch"))
    ).orderBy(*order_by)
    previous = coalesce("previous", lag(lag_struct).over(boundary_window))
    return lagged_df.select(*df.columns, previous.alias("previous"))


def with_preceding_sum(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `total_before`: the sum of `value_col` over the key's preceding rows. `order_by` must have no ties."""
    return _with_totals(df, key, order_by, value_col).drop("_total")


def _with_totals(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the exclusive running sum `total_before` and the per-key total `_total`."""
    bucketed_df = stage(_with_range_buckets(df, key, order_by)).withColumn(
        "_part", struct(key, "_stretch")
    )
    key_window = Window.partitionBy(f"_part.{key}")
    bucket_sums_df = bucketed_df.groupBy("_part").agg(F.sum(value_col).alias(value_col))
    offset = F.sum(value_col).over(key_window.orderBy("_part._stretch")) - col(
        value_col
    )
    offsets_df = bucket_sums_df.select(
        "_part",
        offset.alias("_start"),
        F.sum(value_col).over(key_window).alias("_total"),
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_part").orderBy(*order_by)
    ) - col(value_col)
    return bucketed_df.join(offsets_df, "_part").select(
        *df.columns, (col("_start") + local_sum).alias("total_before"), "_total"
    )


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with equal `value_col` (null-safe) into one row.

    Returns the key, the structs `first` and `last` of the `order_by` columns, and the run's `length`.
    """
    bucket_window = Window.partitionBy(key, "_stretch")
    sort_key = struct(*order_by)
    partial_runs_df = (
        _with_range_buckets(df, key, order_by)
        .withColumn("_piece", _run_number(value_col, bucket_window.orderBy(*order_by)))
        .groupBy(key, "_stretch", "_piece", value_col)
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("n"),
        )
    )
    is_first = col("_piece") == 1
    is_last = col("_piece") == F.max("_piece").over(bucket_window)
    partial_runs_df = partial_runs_df.withColumn(
        "_inner", when(~is_first & ~is_last, col("_stretch"))
    )
    boundary_window = Window.partitionBy(key, "_inner").orderBy("first")
    return (
        partial_runs_df.withColumn(
            "_run", _run_number(value_col, boundary_window, may_continue=is_first)
        )
        .groupBy(key, "_inner", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n").alias("length"),
        )
        .drop("_inner", "_run")
    )


def _run_number(
    value_col: str, window: WindowSpec, may_continue: Column | bool = True
) -> Column:
    is_same_run = (
        struct(value_col).eqNullSafe(lag(struct(value_col)).over(window)) & may_continue
    )
    return count_if(~is_same_run).over(window.rowsBetween(Window.unboundedPreceding, 0))


def build_validity_periods(
    daily_df: DataFrame, key: str, date_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse one row per key and date into SCD Type 2 periods of equal `state_cols` (null-safe).

    Returns the key, `valid_from`, `valid_to` (the next period's start), the state columns, `dates`
    (the period's row count) and the struct `previous` (the prior state). A key has at most one row
    per date, so a plain window is safe.
    """
    date_window = Window.partitionBy(key).orderBy(date_col)
    period_starts_df = daily_df.select(
        key,
        date_col,
        *state_cols,
        lag(struct(*state_cols)).over(date_window).alias("previous"),
        (
            count("*").over(Window.partitionBy(key)) - row_number().over(date_window)
        ).alias("_after"),
    ).where(~struct(*state_cols).eqNullSafe(col("previous")))
    return period_starts_df.select(
        key,
        col(date_col).alias("valid_from"),
        lead(date_col).over(date_window).alias("valid_to"),
        *state_cols,
        (col("_after") - lead("_after", 1, -1).over(date_window)).alias("dates"),
        "previous",
    )


def exact_medians(
    df: DataFrame, key_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the exact `median` of a numeric column per key, along with `count`, `min`, `max` and `mean`.

    Rows are first counted per distinct value, and the values are ranked in range buckets, so no task
    sorts an entire key. If given, the `weight` column holds each row's frequency weight.
    """
    counts_df = df.groupBy(*key_cols, value_col).agg(
        F.sum(weight or lit(1)).alias("_n")
    )
    # Parquet cannot store the empty struct that an empty `key_cols` would produce.
    keyed_df = counts_df.select(
        struct(*key_cols or [lit(0)]).alias("_key"), value_col, "_n"
    )
    ranked_df = _with_totals(keyed_df, "_key", [value_col], "_n").select("_key.*", "*")
    value = col(value_col).cast("double")
    cumulative_count = col("total_before") + col("_n")
    lower = F.min(when(2 * cumulative_count >= col("_total"), value))
    upper = F.min(when(2 * cumulative_count > col("_total"), value))
    return ranked_df.groupBy(*key_cols).agg(
        F.sum("_n").alias("count"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        (F.sum(value * col("_n")) / F.sum("_n")).alias("mean"),
        ((lower + upper) / 2).alias("median"),
    )


def set_changes(before: Column, after: Column) -> Column:
    """Explode the differences between two arrays into `item` and `change` ('added' or 'removed')."""

    def label_difference(left: Column, right: Column, change: str) -> Column:
        return transform(
            array_except(left, right),
            lambda item: struct(item.alias("item"), lit(change).alias("change")),
        )

    return inline(
        concat(
            label_difference(after, before, "added"),
            label_difference(before, after, "removed"),
        )
    )
