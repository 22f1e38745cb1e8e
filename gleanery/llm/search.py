"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into slices. For a given query, each slice produces a list of partial scores,
and a vector's score is the sum of its partial scores (Cao and Wang, "Efficient Top-K Query Calculation
in Distributed Networks", 2004).

1. Collect the top k of every list. Their k-th best total score is a lower bound for the results.
2. A vector that meets the lower bound must score at least an equal share of it in some list. Send that
   threshold to all tasks, which select the partial scores at or above it.
3. Complete the scores of those vectors from the other lists, and rank the ones that meet the lower bound.

All partial scores of a vector are in the same task, so the last two phases run in a single pass that emits
only the pairs meeting the lower bound. Partial scores can be negative, so a missing one cannot be treated
as 0; the lower bound uses total scores instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    size,
    transform,
)

from gleanery.errors import DataQualityError
from gleanery.llm.corpus import deduplicate_by_key, iter_broadcast_blocks
from gleanery.session import stage

# Scores are clamped to [_LOWEST, _INT64_MAX]. _OWN is a sentinel below that range that marks self-matches.
_INT64_MAX = np.iinfo(np.int64).max
_LOWEST, _OWN = -_INT64_MAX, -_INT64_MAX - 1
_CELLS_PER_STEP = 1 << 20


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, quantising each component `x` of `embedding` to the integer `floor(scale * x)`.

    Drops rows with a null id and vectors that are null or contain a null, NaN or infinity. Rows are
    deduplicated by id, keeping the greatest vector.
    """
    projected = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    valid_embeddings = projected.where(
        forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    vector = transform("embedding", lambda x: floor(x * scale)).alias("vector")
    return deduplicate_by_key(valid_embeddings, "vec_id", "embedding").select(
        "vec_id", vector
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    lists: int = 2,
    block_cells: int = 1 << 20,
) -> DataFrame:
    """Return the top `k` vectors for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must come from `quantise`, and should be stored or staged. A query never matches its own
    id, ties are broken by the lowest id, and shorter vectors are zero-padded. Raises `DataQualityError` only
    if a score in the result overflows 64 bits. The result is empty if there are no queries or no other vectors.

    Queries are broadcast in blocks of about `block_cells` values, so the vectors are not shuffled for scoring.
    Increasing `lists` lowers the per-list threshold. Only the first `k + 1` copies of a duplicated vector can
    appear in any result, so only those are searched.
    """
    vectors = vectors.select("vec_id", "vector")
    queries = queries.select("vec_id", "vector")
    num_dims = vectors.union(queries).agg(F.max(size("vector"))).first()[0] or 0
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = stage(
        vectors.withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
        .drop("copy")
    )
    block_results = []
    for block in iter_broadcast_blocks(
        queries, ["vec_id"], lit(num_dims + k * lists), block_cells
    ):
        block = block.sort_by("vec_id")
        query_block = _QueryBlock(
            block["vec_id"].to_numpy(),
            _to_matrix(block["vector"].combine_chunks(), num_dims),
            lists,
        )
        block_results.append(stage(_search_query_block(vectors, query_block, k)))
    results = reduce(DataFrame.union, block_results)
    if not results.where(F.abs("score") == _INT64_MAX).isEmpty():
        raise DataQualityError(
            "a score does not fit 64 bits; quantise the vectors with a smaller scale"
        )
    return results


@dataclass(frozen=True)
class _QueryBlock:
    ids: np.ndarray
    matrix: np.ndarray
    lists: int

    def scored(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield vector ids, partial scores (indexed by list, query and vector) and total scores in chunks."""
        chunk_size = max(
            1,
            _CELLS_PER_STEP // max(len(self.ids) * self.lists, self.matrix.shape[1], 1),
        )
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            ids = chunk["vec_id"].to_numpy()
            partial_scores, scores = self._products(
                _to_matrix(chunk["vector"], self.matrix.shape[1])
            )
            is_self_match = self.ids[:, None] == ids
            partial_scores[:, is_self_match] = scores[is_self_match] = _OWN
            yield ids, partial_scores, scores

    def _products(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute inner products in the fastest exact type the vector norms allow: float64, int64 or Python int."""
        bounds = np.outer(
            *(np.linalg.norm(matrix, axis=1) for matrix in (self.matrix, vectors))
        )
        exact_type = np.float64 if bounds.max(initial=0) < 2**52 else np.int64
        slices = [
            np.array_split(matrix.astype(exact_type), self.lists, axis=1)
            for matrix in (self.matrix, vectors)
        ]
        partial_scores = np.array(
            [query @ vector.T for query, vector in zip(*slices)], np.int64
        )
        scores = partial_scores.sum(axis=0)
        for row, column in np.argwhere(bounds >= 2**62):
            products = [
                query[row].astype(object) @ vector[column].astype(object)
                for query, vector in zip(*slices)
            ]
            *clamped, scores[row, column] = (
                min(max(value, _LOWEST), _INT64_MAX)
                for value in (*products, sum(products))
            )
            partial_scores[:, row, column] = clamped
        return partial_scores, scores


def _to_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _top_k_per_group(
    df: DataFrame, k: int, order_col: str = "score", *group_cols: str
) -> DataFrame:
    rank_window = Window.partitionBy("query_id", *group_cols).orderBy(
        desc(order_col), "vec_id"
    )
    return df.withColumn("rank", row_number().over(rank_window)).where(col("rank") <= k)


def _search_query_block(vectors: DataFrame, queries: _QueryBlock, k: int) -> DataFrame:
    pair_schema = "query_id long, vec_id long, score long"
    top_entries = _top_k_per_group(
        vectors.mapInArrow(
            partial(_top_entries_per_list, queries, k),
            f"{pair_schema}, list long, entry long",
        ),
        k,
        "entry",
        "list",
    )
    kth_scores = (
        _top_k_per_group(
            top_entries.select("query_id", "vec_id", "score").distinct(), k
        )
        .where(col("rank") == k)
        .toArrow()
    )
    lower_bounds = np.full(len(queries.ids), _LOWEST)
    lower_bounds[np.searchsorted(queries.ids, kth_scores["query_id"])] = kth_scores[
        "score"
    ].to_numpy()
    candidates = vectors.mapInArrow(
        partial(_filter_by_threshold, queries, lower_bounds), pair_schema
    )
    return _top_k_per_group(candidates, k).select("query_id", "rank", "vec_id", "score")


def _top_entries_per_list(
    queries: _QueryBlock, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top `k` partial scores for each list, with the total scores of those vectors."""
    top_entries = np.empty((3, queries.lists, len(queries.ids), 0), np.int64)
    for ids, partial_scores, scores in queries.scored(batches):
        candidates = np.concatenate(
            [top_entries, np.broadcast_arrays(partial_scores, ids, scores)], axis=3
        )
        top_indices = np.argpartition(
            candidates[0], max(candidates.shape[3] - k, 0), axis=2
        )[:, :, -k:]
        top_entries = np.take_along_axis(candidates, top_indices[None], axis=3)
    lists, rows, _ = valid_indices = np.nonzero(top_entries[0] != _OWN)
    partial_scores, ids, scores = (values[valid_indices] for values in top_entries)
    pairs = {"query_id": queries.ids[rows], "vec_id": ids, "score": scores}
    yield pa.record_batch(pairs | {"list": lists, "entry": partial_scores})


def _filter_by_threshold(
    queries: _QueryBlock, floors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    thresholds = -(-floors // queries.lists)
    for ids, partial_scores, scores in queries.scored(batches):
        rows, columns = np.nonzero((partial_scores >= thresholds[:, None]).any(axis=0))
        pairs = {
            "query_id": queries.ids[rows],
            "vec_id": ids[columns],
            "score": scores[rows, columns],
        }
        yield pa.record_batch(pairs).filter(pairs["score"] >= floors[rows])
