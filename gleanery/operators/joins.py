"""Joins that handle skewed join keys.

A DataFrame is broadcast only after its size has been measured against the session's
`spark.sql.autoBroadcastJoinThreshold`. The planner's estimate is unreliable here: it is based on
compressed file sizes and does not account for parsing or exploding the data.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from gleanery.session import stage

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 24


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def measure(df: DataFrame) -> int:
    """Estimate the uncompressed size in bytes with one scan. Returns 0 only if `df` is empty."""
    fixed_bytes = count("*") * (_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    variable_bytes = [
        F.sum(octet_length(column)) for column in _variable_width_columns(df.schema)
    ]
    return sum(filter(None, df.agg(fixed_bytes, *variable_bytes).collect()[0]))


def fits_broadcast(df: DataFrame, size: int | None = None) -> bool:
    """Return whether `df` is within the broadcast threshold, measuring it unless `size` is given."""
    limit = broadcast_limit(df.sparkSession)
    return limit >= 0 and (measure(df) if size is None else size) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the threshold, otherwise a sort-merge join hint."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join on `key`, broadcasting `right_df` if it fits and salting hot keys otherwise.

    Both sides may be read twice, so they should be stored or staged; if not, use `lookup`.
    Pass `size` to reuse an existing result of `measure(right_df)`.
    """
    if fits_broadcast(right_df, size):
        return left_df.join(broadcast(right_df), key, how)
    return salted_join(left_df, right_df, key, how)


def lookup(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join like `skew_aware_join`, but compute each side only once. Use for expensive inputs.

    If `size` (measured or an upper bound) is given, `right_df` is assumed to be staged already.
    """
    right_df = stage(right_df) if size is None else right_df
    if fits_broadcast(right_df, size):
        return left_df.join(broadcast(right_df), key, how)
    return salted_join(stage(left_df), right_df, key, how)


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to balance the tasks.

    For a hot key, one side's rows are split across several salts and the other side's are
    replicated to each. Other keys use a single salt, so they add no overhead. Salts are derived
    deterministically from the row and its partition ID, so a retried task assigns the same salts.
    """
    hot_keys_df = broadcast(
        _hot_keys(left_df, right_df, key, either_side=how == "inner")
    )

    def add_salt(df: DataFrame, is_split_side: Column) -> DataFrame:
        row_salt = pmod(
            xxhash64(spark_partition_id(), *df.columns), col("_salts")
        ).cast("int")
        salts = (
            when(col("_salts").isNull(), array(lit(0)))
            .when(is_split_side, array(row_salt))
            .otherwise(sequence(lit(0), col("_salts") - 1))
        )
        flagged_df = df.join(hot_keys_df, col(key).eqNullSafe(col("_hot_key")), "left")
        return flagged_df.select(*df.columns, explode(salts).alias("_salt"))

    salted_left_df = add_salt(left_df, ~col("_deal_table"))
    salted_right_df = add_salt(right_df.where(col(key).isNotNull()), col("_deal_table"))
    return salted_left_df.join(salted_right_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _hot_keys(
    left_df: DataFrame, right_df: DataFrame, key: str, either_side: bool
) -> DataFrame:
    """Return the keys whose join cost exceeds the per-partition average (fewer keys than partitions)."""
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = left_df.select(
        col(key).alias("_hot_key"), lit(True).alias("is_row")
    ).union(right_df.where(col(key).isNotNull()).select(key, lit(False)))
    left_count = count_if("is_row")
    right_count = count_if(~col("is_row"))
    costs_df = stage(
        keys_df.groupBy("_hot_key").agg(
            (left_count.cast("double") * right_count + left_count + right_count).alias(
                "work"
            ),
            ((right_count > left_count) & lit(either_side)).alias("_deal_table"),
        )
    )
    cost_per_partition = (
        costs_df.agg(F.sum("work")).collect()[0][0] or 1.0
    ) / num_partitions
    num_salts = ceil(4 * col("work") / cost_per_partition).cast("int").alias("_salts")
    return stage(
        costs_df.where(col("work") > cost_per_partition).select(
            "_hot_key", "_deal_table", num_salts
        )
    )


def _variable_width_columns(schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            yield to_json(field.name)
        elif isinstance(field.dataType, (StringType, BinaryType)):
            yield col(field.name)
