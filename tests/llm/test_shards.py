import zlib

import numpy as np
import pytest

from gleanery.errors import DataQualityError, ConcurrentWriteError
from gleanery.llm import packing, queries, shards
from gleanery.llm.corpus import read
from gleanery.llm.tokens import Vocabulary
from gleanery.session import stage
from tests.llm import plain


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_slots_are_a_permutation(count):
    assert sorted(shards.permute(np.arange(count), count, "key")) == list(range(count))


@pytest.mark.parametrize("count", [1, 5, 16, 17, 1000, 2**40 + 1])
def test_permute_matches_scalar_reference(count):
    indices = range(0, count, max(count // 300, 1))
    assert shards.permute(np.array(indices), count, "key").tolist() == [
        plain.slot(n, count, "key") for n in indices
    ]


def test_permutation_is_deterministic_and_uncorrelated_across_keys():
    indices = np.arange(5000)
    slots_a, slots_b = (shards.permute(indices, 5000, key) for key in ("one", "other"))
    assert (shards.permute(indices[70:90], 5000, "one") == slots_a[70:90]).all()
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )


def test_shard_index_covers_all_tokens_and_documents(result_of, corpus, tokenizer):
    index = result_of(queries.training_shards, corpus).collect()
    tokenizer.encode_special_tokens = True
    assert (
        sorted(row.slot for row in index)
        == sorted(row.sequence_id for row in index)
        == list(range(len(index)))
    )
    assert all(
        row.slot == plain.slot(row.sequence_id, len(index), "epoch 1") for row in index
    )
    assert sum(row.n_tokens for row in index) == sum(
        len(tokenizer.encode(text or "")) + 1 for text in corpus.texts.values()
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == corpus.texts.keys()


def test_shards_round_trip_and_resume_from_slot(spark, awkward, tmp_path):
    vocabulary = Vocabulary.load(queries.VOCABULARY_FILE, queries.END_OF_TEXT_ID)
    output_dir = tmp_path / "the shards"
    packed_df = stage(
        packing.pack(
            read(spark, awkward.folder, "documents"), vocabulary, capacity=256, pool=50
        )
    )
    index = shards.write_shards(
        packed_df.union(packed_df),
        vocabulary,
        str(output_dir),
        "key",
        256,
        per_shard=100,
    ).collect()
    expected = np.full((len(index), 256), vocabulary.end_id, "<u2")
    for chunk in packed_df.collect():
        expected[chunk.sequence_id, chunk.offset : chunk.offset + chunk.length] = (
            np.frombuffer(chunk.ids, "<u2")
        )
    shard_contents = [path.read_bytes() for path in sorted(output_dir.glob("*/*"))]
    assert (
        [len(content) for content in shard_contents[:-1]]
        == [100 * 512] * ((len(index) - 1) // 100)
        != []
    )
    for row in index:
        record = shard_contents[row.shard][row.byte_offset : row.byte_offset + 512]
        assert record == expected[
            row.sequence_id
        ].tobytes() and row.crc32 == zlib.crc32(record)
    resumed_records = {
        row.slot: bytes(row.ids)
        for row in shards.read_shards(spark, str(output_dir), 137).collect()
    }
    assert resumed_records == {
        row.slot: expected[row.sequence_id].tobytes()
        for row in index
        if row.slot >= 137
    }

    with pytest.raises(ConcurrentWriteError):
        shards.write_shards(packed_df, vocabulary, str(output_dir), "key", 256)
    with pytest.raises(DataQualityError):
        shards.write_shards(
            packed_df.where("sequence_id != 3"),
            vocabulary,
            str(tmp_path / "gap"),
            "key",
            256,
        )
