"""Per-row array aggregations that avoid a shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from gleanery.functions.binding import let


def value_counts(values: Column) -> Column:
    """Return an array of (`value`, `count`) structs for the distinct non-null values, in ascending order."""

    def run_length_encode(sorted_values: Column) -> Column:
        def index_if_run_end(value: Column, index: Column) -> Column:
            return when(~value.eqNullSafe(get(sorted_values, index + 1)), index)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, index: Column) -> Column:
                length = end - coalesce(get(run_ends, index - 1), lit(-1))
                return struct(sorted_values[end].alias("value"), length.alias("count"))

            return transform(run_ends, encode_run)

        return let(
            array_compact(transform(sorted_values, index_if_run_end)), encode_runs
        )

    return let(sort_array(array_compact(values)), run_length_encode)
