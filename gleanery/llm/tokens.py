"""Encoding of texts as token ids, using a vocabulary file from the `tokenizers` library.

Many tokenizers drop whitespace, ignore case and split punctuation from words. For these, a text can be
encoded by concatenating the ids of its parts, so workers tokenize each distinct part once and cache the result.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gleanery.llm.batches import (
    WHITESPACE,
    TokenizedTexts,
    to_binary_array,
    sizes_to_offsets,
    split_batches,
    values_of,
    build_split_table,
)

# A batch's `doc_id`s, its concatenated token ids, and each document's offsets into those ids.
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]

_CASED_SPLIT_TABLE = build_split_table(WHITESPACE, lower=False)
# Only words made of these letters, optionally followed by this punctuation, are split into stem and suffix.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = '.,;:!?")]#$%&*'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]* $"
_PROBE_TEXT = (
    f" It's\ta  probe,\n\n 12 OF\v{_LETTERS}{_PUNCTUATION}\fdéjà-vu\r\n"
    + " No".join(_PUNCTUATION)
)
# Python object overhead per cache entry, in addition to the bytes of the part and its token ids.
_BYTES_PER_PART = 120


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that can be sent to executors, and its end-of-document token id.

    Token ids are stored as `dtype`: little-endian, and 16-bit if they fit. `cache_bytes` limits each worker's
    token cache and also scales its input batch size. Lower values use less memory but are slower.
    """

    definition: str
    end_id: int
    dtype: np.dtype
    reads_special_tokens: bool
    cache_bytes: int = 72 << 20

    @staticmethod
    def load(
        filename: str,
        end_id: int,
        directory: str | None = None,
        reads_special_tokens: bool = False,
    ) -> "Vocabulary":
        """Load a tokenizer file from `directory` (default: `$TOKENIZER_DIR`). Executors do not need the file.

        Unless `reads_special_tokens` is set, special tokens in the input are encoded as ordinary text, so a
        document cannot inject an end-of-document token.
        """
        definition = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        max_token_id = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)
        dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        return Vocabulary(definition, end_id, dtype, reads_special_tokens)


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Wrap `Encoder.encode` for use in tasks. Workers cache broadcast values, so each reuses a single encoder."""
    encoder_cache = spark.sparkContext.broadcast([])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        if not encoder_cache.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            # Use the system allocator: NumPy and the tokenizer cannot reuse memory freed in Arrow's default pool.
            pa.default_memory_pool().release_unused()
            pa.set_memory_pool(pa.system_memory_pool())
            encoder_cache.value.append(Encoder(vocabulary))
        return encoder_cache.value[0].encode(batches)

    return encode


class Encoder:
    """Encodes texts as token ids.

    Uses cached per-part encoding (`by_part`) if it matches the tokenizer's output on a test string,
    and otherwise falls back to tokenizing whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._dtype = vocabulary.dtype
        self._end_id = vocabulary.end_id
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._cache_bytes = vocabulary.cache_bytes
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not vocabulary.reads_special_tokens

    @cached_property
    def by_part(self) -> bool:
        if self._tokenizer.pre_tokenizer is None:
            return False
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._of_parts(probe)[0], self._of_texts(probe)[0])

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode (`doc_id`, `text`) rows a few megabytes at a time, appending the end-of-document id to each."""
        for batch in split_batches(
            batches, min(max(self._cache_bytes // 16, 1), 2 << 20)
        ):
            ids, offsets = (self._of_parts if self.by_part else self._of_texts)(
                batch["text"]
            )
            terminated_ids = np.insert(ids, offsets[1:], self._end_id)
            yield batch["doc_id"].to_numpy(), terminated_ids, offsets + np.arange(
                len(offsets)
            )

    def _tokenized(
        self, texts: list[bytes], batch_size: int = 256
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for batch in batched(
            (text.decode(errors="replace") for text in texts), batch_size
        ):
            for encoded in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoded.ids
                counts.append(len(encoded))
        return np.array(ids, self._dtype), sizes_to_offsets(counts)

    def _tokenized_stems(self, stems: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize stems directly with the model. They need no pre-tokenization, and skipping it halves the cost."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for stem in stems:
            ids += [
                token.id for token in tokenize(stem.decode().translate(self._spellings))
            ]
            offsets.append(len(ids))
        return np.array(ids, self._dtype), np.array(offsets)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): "".join(piece for piece, _ in pre_tokenize(letter))
            for letter in _LETTERS
        }

    def _of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._tokenized(values_of(texts.cast(pa.large_binary())), 1)

    def _of_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, _CASED_SPLIT_TABLE)
        dict_encoded = words.array().dictionary_encode()
        distinct_words = dict_encoded.dictionary.view(pa.string())
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, distinct_words, "")
        stem_ids = self._packed(
            pc.utf8_lower(pc.ascii_rtrim(plain_words, f"{_PUNCTUATION} ")),
            self._tokenized_stems,
        )
        remainder_ids = self._packed(
            pc.if_else(is_plain, pc.utf8_ltrim(plain_words, _LETTERS), distinct_words),
            self._tokenized,
        )
        packed_ids = pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            dict_encoded.indices
        )
        offsets = (
            sizes_to_offsets(pc.binary_length(packed_ids).to_numpy())[words.bounds]
            // self._dtype.itemsize
        )
        return np.frombuffer(packed_ids.buffers()[2], self._dtype, offsets[-1]), offsets

    def _packed(self, parts: pa.Array, tokenize: Callable) -> pa.Array:
        """Return each part's token ids packed as bytes, tokenizing only cache misses.

        The cache evicts in LIFO order, because the most recently added parts tend to be the rarest.
        """
        while self._known_bytes > self._cache_bytes:
            self._known_bytes -= _BYTES_PER_PART + sum(map(len, self._known.popitem()))
        dict_encoded = parts.view(pa.binary()).dictionary_encode()
        cached_ids = pa.array(
            map(self._known.get, values_of(dict_encoded.dictionary)), pa.binary()
        )
        cache_misses = values_of(dict_encoded.dictionary.filter(cached_ids.is_null()))
        ids, offsets = tokenize(cache_misses)
        packed_ids = to_binary_array(ids, offsets * ids.itemsize)
        self._known.update(zip(cache_misses, values_of(packed_ids)))
        self._known_bytes += (
            _BYTES_PER_PART * len(cache_misses)
            + sum(map(len, cache_misses))
            + ids.nbytes
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), packed_ids).take(
            dict_encoded.indices
        )
