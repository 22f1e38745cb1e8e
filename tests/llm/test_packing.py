import math
import random
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import packing, queries
from gleanery.llm.tokens import Encoder, Vocabulary
from tests.llm import plain


def test_each_token_is_packed_once_and_sequences_have_no_gaps(
    result_of, corpus, tokenizer
):
    chunks = result_of(queries.packed_sequences, corpus).collect()
    ids = {
        d: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for d, text in corpus.texts.items()
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        assert chunk.length > 0 and chunk.ids_crc32 == zlib.crc32(token_ids)
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == sequence_offsets[chunk.sequence_id] <= 2048 - chunk.length
        )
        sequence_offsets[chunk.sequence_id] += chunk.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert sorted(sequence_offsets) == list(
        range(math.ceil(sum(doc_offsets.values()) / 2048))
    )


def test_balanced_packing_has_lower_max_cost_than_concatenation():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(5, 1)) + 1, 1200) for _ in range(3000)]
    balanced = defaultdict(float)
    concatenated = defaultdict(float)
    offset = 0
    for _, _, length, sequence_id, _ in packing.assign_balanced_sequences(
        lengths, 2048, parity=2048
    ):
        balanced[sequence_id] += packing.sequence_cost(length, 2048)
    for length in lengths:
        while length:
            chunk_length = min(length, 2048 - offset % 2048)
            concatenated[offset // 2048] += packing.sequence_cost(chunk_length, 2048)
            offset = offset + chunk_length
            length = length - chunk_length
    assert len(balanced) == len(concatenated)
    assert max(balanced.values()) < max(concatenated.values())


def test_assigns_chunk_to_lowest_cost_sequence_with_capacity_not_emptiest():
    placements = {
        chunk_id: sequence_id
        for chunk_id, _, _, sequence_id, _ in packing.assign_balanced_sequences(
            [6, 4, 3, 1], 10, parity=1
        )
    }
    assert placements == {0: 0, 1: 1, 2: 1, 3: 1}


@pytest.mark.parametrize(
    "file, by_part", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_on_full_texts(file, by_part):
    vocabulary = Vocabulary.load(file, end_id=1, reads_special_tokens=True)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoder = Encoder(vocabulary)
    assert encoder.by_part == by_part

    @settings(deadline=None, max_examples=3)
    @given(
        st.lists(
            st.text() | st.text(" \t\n\v\x1c\x85 'sΣaÉJµ1!.́"), min_size=40, max_size=60
        )
    )
    def assert_token_ids_match(texts):
        texts += [text[:2000] for text in plain.make_edge_case_texts().values() if text]
        ((_, ids, offsets),) = encoder.encode(
            [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_sequence_assignment_matches_brute_force(lengths):
    assert list(
        packing.assign_balanced_sequences(lengths, 16, 8.0)
    ) == plain.pack_cost_balanced(lengths, 16, 8.0)


def test_small_cache_evicts_entries_without_changing_token_ids():
    texts = [plain.generate_text(n, 300) for n in range(20)] + ["a" * 50_000, "the end"]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    vocabulary = queries.packing_vocabulary()
    encoders = Encoder(vocabulary), Encoder(replace(vocabulary, cache_bytes=20_000))
    expected, actual = (
        np.concatenate([ids for _, ids, _ in encoder.encode([batch])])
        for encoder in encoders
    )
    assert (
        np.array_equal(actual, expected) and sum(map(len, encoders[1]._known)) < 20_000
    )
