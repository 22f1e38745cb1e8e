import numpy as np
import pytest

from gleanery.errors import DataQualityError
from gleanery.llm.queries import END_OF_TEXT_ID
from gleanery.llm.separators import document_lengths

END = 9


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 7), ("<u4", 1)])
def test_documents_can_span_multiple_blocks(
    spark, tmp_path, dtype, block_tokens, no_broadcast
):
    tokens_by_file = {
        "random.bin": np.random.default_rng(1).integers(0, 12, 300).tolist(),
        "long 100%.bin": [END, END, *[END << 8] * 60, END, *[1] * 6, END],
        "no end.bin": [1] * 21,
        "empty.bin": [],
    }
    expected = set()
    for name, token_ids in tokens_by_file.items():
        np.array(token_ids, dtype).tofile(tmp_path / name)
        end_offsets = sorted(
            {
                offset + 1
                for offset, token in enumerate(token_ids)
                if token == END or offset == len(token_ids) - 1
            }
        )
        for ordinal, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.add((name, ordinal, start, end - start, token_ids[end - 1] == END))
    (tmp_path / "notes.txt").write_text("not tokens")
    rows = document_lengths(
        spark, str(tmp_path), END, dtype, block_tokens=block_tokens
    ).collect()
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows) == sorted(
        expected
    )


def test_counts_tokens_for_null_empty_duplicate_and_long_texts(
    spark, tmp_path, awkward, tokenizer
):
    tokenizer.encode_special_tokens = True
    documents = [
        [*tokenizer.encode(text or "").ids, END_OF_TEXT_ID]
        for text in awkward.texts.values()
    ]
    np.concatenate(documents).astype("<u2").tofile(tmp_path / "corpus.bin")
    rows = (
        document_lengths(spark, str(tmp_path), END_OF_TEXT_ID, block_tokens=1000)
        .orderBy("ordinal")
        .collect()
    )
    assert [row.n_tokens for row in rows] == list(map(len, documents))


def test_empty_directory_returns_no_rows_and_truncated_file_raises(spark, tmp_path):
    assert document_lengths(spark, str(tmp_path), END).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"\1\0\1")
    with pytest.raises(DataQualityError, match="torn.bin"):
        document_lengths(spark, str(tmp_path), END)
