import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gleanery.errors import DataQualityError
from gleanery.llm import queries, search

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "vector": pa.string()}
)


def brute_force_top_k(
    embeddings: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * x) for x in embedding]
        for vec_id, embedding in embeddings.items()
    }
    rows = []
    for query_id in query_ids:
        candidates = [
            (-sum(map(math.prod, zip(vectors[query_id], vector))), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(rows)


def make_quantised_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )
    return search.quantise(spark.createDataFrame(table).repartition(3))


def test_nearest_vectors_match_brute_force(spark, sample_folder):
    columns = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pydict()
    embeddings = dict(zip(columns["vec_id"], columns["embedding"]))
    expected = brute_force_top_k(
        embeddings, [vec_id for vec_id in embeddings if vec_id % 100 == 0], 10
    )
    assert (
        sorted(map(tuple, queries.nearest_vectors(spark, sample_folder).collect()))
        == expected
    )


def test_batched_queries_handle_ties_duplicates_and_invalid_vectors(
    spark, no_broadcast
):
    embeddings = dict(
        enumerate(
            np.random.default_rng(1).integers(-1, 2, (90, 5)).astype(float).tolist()
        )
    )
    embeddings |= {n: [1.0, -0.5, 0, 0, 2] for n in range(100, 145)}
    embeddings |= {-10: [0.0] * 5, 150: [], 160: [-3.0], 170: [500_000.3] * 5}
    invalid_rows = [
        (None, [9.0] * 5),
        (200, None),
        (210, [1.0, None]),
        (220, [math.nan]),
        (230, [-math.inf]),
    ]
    vectors_df = make_quantised_df(
        spark, [*embeddings.items(), (0, embeddings[0]), *invalid_rows]
    )
    result_df = search.top_k(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), k=4, lists=3, block_cells=200
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        embeddings, [n for n in embeddings if n % 10 == 0], 4
    )


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_neighbours_when_fewer_than_k(spark, count):
    embeddings = {n: [n - 1.0, 1.0] for n in range(count)}
    vectors_df = make_quantised_df(spark, embeddings.items())
    assert sorted(
        map(tuple, search.top_k(vectors_df, vectors_df).collect())
    ) == brute_force_top_k(embeddings, embeddings, 10)


def test_raises_when_scores_overflow_int64(spark):
    vectors_df = make_quantised_df(spark, [(0, [1e30]), (1, [1e30])])
    with pytest.raises(DataQualityError):
        search.top_k(vectors_df, vectors_df)


def test_accepts_large_norm_vectors_when_top_k_scores_fit_int64(spark):
    embeddings = {
        0: [3e6, 0, 3e6, 0],
        1: [0.5, 0.5],
        2: [0.1, 0.2],
        3: [4e6, 0, 0.25 - 4e6, 1],
        4: [-1e7, 0, -1e7],
    }
    vectors_df = make_quantised_df(spark, embeddings.items())
    result_df = search.top_k(vectors_df, vectors_df.where("vec_id = 0"), k=3)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        embeddings, [0], 3
    )
