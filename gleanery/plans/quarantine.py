"""Handle invalid rows by quarantining them or failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gleanery.errors import DataQualityError
from gleanery.operators.tallies import QueryMetrics
from gleanery.sources.store import Commit


def quarantine_rows(
    commit: Commit,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    metrics: QueryMetrics | None = None,
) -> None:
    """Append rows to a quarantine table, skipping keys that an earlier run already quarantined.

    `df` must be unique by `key`. `metrics` observes all input rows, including the skipped ones.
    """
    commit.create(table, df.schema)
    existing_keys_df = commit.read(table).select(struct(*key).alias("_known"))
    joined_df = df.join(existing_keys_df, struct(*key) == col("_known"), "left").hint(
        "rebalance"
    )
    commit.append(
        table,
        (metrics.watch(joined_df) if metrics else joined_df)
        .where(col("_known").isNull())
        .drop("_known"),
    )


def raise_if_not_empty(df: DataFrame, description: str) -> None:
    """Raise `DataQualityError` with a sample row if `df` is not empty."""
    for sample_row in df.take(1):
        raise DataQualityError(
            f"found {description}, for example {sample_row.asDict()}"
        )
