"""Daily like-for-like price index, using the time-product-dummy method.

Log prices are regressed on product and date fixed effects by least squares. Product effects are eliminated
by demeaning each product's observations on the executors. That leaves one equation per date, so the size of
the system solved on the driver depends only on the number of dates, not the number of products.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array, struct

from gleanery.plans.catalog.pages import latest_daily_pages
from gleanery.session import stage

_CELLS_PER_STEP = 1 << 20


def daily_price_index(valid_pages: DataFrame, outlier_factor: float = 2.0) -> DataFrame:
    """Compute the count of `products` and the `price_index` per crawl date, with the first date as 100.

    Only positive daily prices within `outlier_factor` of the product's median are used. The index is null for dates
    not connected to the first by a chain of shared products, because their relative level is not identifiable.
    """
    histories = stage(_histories_without_outliers(valid_pages, outlier_factor))
    daily_counts = (
        histories.select(explode("days.crawl_date").alias("crawl_date"))
        .groupBy("crawl_date")
        .count()
    )
    dates = (
        daily_counts.toArrow()
        .sort_by("crawl_date")
        .rename_columns(["crawl_date", "products"])
    )
    date_effects = _solve_date_effects(
        _normal_equations(histories, dates["crawl_date"].to_pylist())
    )
    index = pa.array(100 * np.exp(date_effects), from_pandas=True)
    return valid_pages.sparkSession.createDataFrame(
        dates.append_column("price_index", index)
    )


def _histories_without_outliers(valid_pages: DataFrame, factor: float) -> DataFrame:
    """Return one row per product with a `days` array of (`price`, `crawl_date`), excluding outliers."""
    days = sort_array(collect_list(struct("price", "crawl_date"))).alias("days")
    histories = (
        latest_daily_pages(valid_pages, "price")
        .where(col("price") > 0)
        .groupBy("id_num")
        .agg(days)
    )
    median = expr(
        "(double(days[(size(days) - 1) DIV 2].price) + days[size(days) DIV 2].price) / 2"
    )
    return histories.select(
        F.filter(
            "days", lambda day: day["price"].between(median / factor, median * factor)
        ).alias("days")
    )


def _normal_equations(histories: DataFrame, dates: list[date]) -> np.ndarray:
    """Build the augmented matrix with one row per date: date-effect coefficients, then the right-hand side."""
    calendar = np.array(dates, "datetime64[D]")
    num_dates = len(dates)
    chunk_size = max(_CELLS_PER_STEP // max(num_dates, 1), 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_dates, num_dates + 1))
        for days in (
            batch["days"].slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            prices, crawl_dates = (
                column.to_numpy(zero_copy_only=False)
                for column in days.flatten().flatten()
            )
            lengths = days.value_lengths().to_numpy()
            indices = np.repeat(np.arange(len(days)), lengths), np.searchsorted(
                calendar, crawl_dates
            )
            is_observed, log_prices = np.zeros((2, len(days), num_dates))
            is_observed[indices], log_prices[indices] = 1, np.log(prices)
            weights = is_observed / np.maximum(lengths, 1)[:, None]
            sums[:, :-1] += np.diag(is_observed.sum(axis=0)) - weights.T @ is_observed
            sums[:, -1] += (
                log_prices - weights * log_prices.sum(axis=1, keepdims=True)
            ).sum(axis=0)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "sum": sums[sums != 0]})

    totals = (
        histories.mapInArrow(aggregate_partition, "cell long, sum double")
        .groupBy("cell")
        .agg(F.sum("sum"))
        .toArrow()
    )
    equations = np.zeros((num_dates, num_dates + 1))
    equations.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return equations


def _solve_date_effects(equations: np.ndarray) -> np.ndarray:
    """Solve for each date's effect relative to the first date. Dates not connected to it get NaN."""
    coefficients = equations[:, :-1]
    effects = np.full(len(equations), np.nan)
    is_connected = frontier = np.arange(len(equations)) == 0
    while frontier.any():
        frontier = coefficients[frontier].any(axis=0) & ~is_connected
        is_connected = is_connected | frontier
    free_idx = np.flatnonzero(is_connected)[1:]
    effects[:1], effects[free_idx] = 0, np.linalg.solve(
        coefficients[np.ix_(free_idx, free_idx)], equations[free_idx, -1]
    )
    # Round off floating-point noise so that constant prices give an index of exactly 100.
    return effects.round(12)
