import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import divergence, queries
from gleanery.llm.corpus import read
from gleanery.llm.divergence import TermCostModel
from tests.comparing import normalized_rows
from tests.llm import plain


def test_pair_and_term_divergences_match_dense_reference(result_of, corpus):
    expected = plain.compute_source_divergences(list(corpus.rows("documents").values()))
    assert sorted(
        normalized_rows(result_of(queries.source_divergences, corpus))
    ) == sorted(expected)


def test_edge_case_texts_match_reference_with_full_vocabulary(
    spark, awkward, no_broadcast
):
    audit_df = divergence.audit_sources(
        read(spark, awkward.folder, "documents"), TermCostModel(least_documents=1)
    )
    assert sorted(normalized_rows(audit_df)) == sorted(
        plain.compute_source_divergences(list(awkward.rows("documents").values()), 1)
    )


@pytest.mark.parametrize(("block_terms", "tile_sources"), [(7, 1), (40, 3)])
def test_block_and_tile_sizes_do_not_change_result(spark, block_terms, tile_sources):
    # Synthetic data: a skewed source, tied sources, and groups with no terms.
    docs = [
        ("aa", f"s{n % 9}" if n % 3 else "hot", plain.generate_text(n, 3 * n, "abé"))
        for n in range(40)
    ]
    docs += [("aa", tied_source, "ab ab ba") for tied_source in ("é", "z", "Z")] + [
        ("aa", "mute", "12"),
        ("bb", "alone", "x"),
    ] * 3
    docs = [
        dict(zip(("doc_id", "lang", "source", "text"), (n, *doc)))
        for n, doc in enumerate(docs)
    ]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(docs)).repartition(3)
    audit_df = divergence.audit_sources(
        docs_df, TermCostModel(least_documents=3), 4, block_terms, tile_sources
    )
    assert sorted(normalized_rows(audit_df)) == sorted(
        plain.compute_source_divergences(docs, 3, 4)
    )


def test_term_costs_are_exact_when_intermediate_product_exceeds_64_bits(table):
    counts = [0, 1, 10**13 + 7, 4 * 10**17]
    total = 9 * 10**17 + 1
    expected = [1 + 10**9 * (count + 5) // total for count in counts]
    assert TermCostModel().of_array(np.array(counts), total).tolist() == expected
    costs_df = table([(count, total) for count in counts], "count mass").select(
        TermCostModel().of_column("count", "mass")
    )
    assert [cost for (cost,) in normalized_rows(costs_df)] == expected


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 300)),
    st.lists(st.sets(st.integers(0, 300), max_size=50), max_size=4),
)
def test_galloping_search_matches_binary_search(haystack, runs):
    haystack = np.array(sorted(haystack), np.int64)
    needles = np.array([needle for run in runs for needle in sorted(run)], np.int64)
    assert (
        divergence.galloping_search(haystack, needles).tolist()
        == np.searchsorted(haystack, needles).tolist()
    )
