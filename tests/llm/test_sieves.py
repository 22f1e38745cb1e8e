import numpy as np

from gleanery.llm.corpus import exclude_documents
from gleanery.llm.sieves import Sieve
from gleanery.operators.bloom import BloomFilter


def test_sieve_matches_only_inserted_and_colliding_keys(table):
    sieve = Sieve.of(table([(-5,), (63,), (2**62,)], "doc_id"), "doc_id")
    assert sieve.passes(np.array([-5, 63, 2**62, 63 + sieve.size, 64])).tolist() == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_exclude_documents_keeps_bloom_filter_false_positives(spark, no_broadcast):
    docs_df = spark.range(60_000).selectExpr("id AS doc_id", "'' AS text")
    excluded_df = docs_df.where("doc_id % 3 = 0")
    assert BloomFilter.of(excluded_df, ["doc_id"]).passing(docs_df).count() > 20_000
    assert sorted(
        exclude_documents(docs_df, excluded_df).toArrow()["doc_id"].to_pylist()
    ) == [n for n in range(60_000) if n % 3]
