from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import decontamination, queries
from gleanery.llm.corpus import read
from tests.llm import plain
from tests.llm.conftest import collect_by_id


def test_benchmark_overlap_matches_brute_force(result_of, corpus):
    result_df = result_of(queries.benchmark_overlap, corpus)
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert collect_by_id(result_df, *columns) == plain.compute_benchmark_overlap(
        corpus.texts, corpus.items
    )


def test_splitting_benchmark_into_blocks_does_not_change_result(spark, awkward):
    docs_df, benchmark_df = (
        read(spark, awkward.folder, name) for name in ("documents", "benchmark")
    )
    actual = collect_by_id(
        decontamination.measure_contamination(docs_df, benchmark_df, block_bytes=300),
        "n_hit",
        "items",
    )
    expected = plain.compute_benchmark_overlap(awkward.texts, awkward.items)
    assert {d: (n_hit, len(items)) for d, (n_hit, items) in actual.items()} == {
        d: e[1:3] for d, e in expected.items()
    }


def test_finds_longest_match_and_first_location_for_each_benchmark_suffix(
    docs_of, table
):
    texts = {
        9 - n: " ".join(plain.generate_text(n, 12, "abc").replace(" ", ""))
        for n in range(9)
    }
    items = [
        (n, " ".join(plain.generate_text(-n, 4, "abcd").replace(" ", "")))
        for n in range(1, 4)
    ] + [(7, texts[4])]
    expected = set()
    for item_id, item in items:
        for position in range(len(item.split())):
            neg_length, doc_id, start = min(
                (
                    -len(commonprefix([item.split()[position:], text.split()[start:]])),
                    doc_id,
                    start,
                )
                for doc_id, text in texts.items()
                for start in range(len(text.split()))
            )
            expected |= (
                {(str(item_id), position, -neg_length, doc_id, start)}
                if neg_length
                else set()
            )
    matches_df = decontamination.find_longest_matches(
        docs_of(texts).repartition(3), table(items, "item_id text")
    )
    assert set(map(tuple, matches_df.collect())) == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted_up_to_each_sentinel(symbols):
    ids = [*symbols, 0]
    suffix_array = decontamination.build_suffix_array(np.array(ids))
    suffixes = [ids[pos : ids.index(0, pos)] for pos in suffix_array]
    assert sorted(suffix_array) == [pos for pos, symbol in enumerate(ids) if symbol]
    assert suffixes == sorted(suffixes)
