"""Language identification using bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored together with one bit per language in each slot, so a few lookups return a bitmask of all
languages containing an n-gram. The prediction is the language with the most hits, after correcting
for its filter's false positive rate.

N-grams are 3-byte and 5-byte sequences of the lowercased words, padded with single spaces.

Null text is treated as having no letters. Rows with a null `doc_id` are dropped, and duplicate ids keep the
maximum text. Other columns are ignored, texts are never truncated, and empty input produces no rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
)

from gleanery.errors import DataQualityError
from gleanery.llm.batches import (
    SPLIT_ON_NON_LETTERS,
    TokenizedTexts,
    splitmix64,
    split_batches,
    to_struct_array,
    sum_by_key,
)
from gleanery.llm.corpus import prepare_for_python_tasks, deduplicate_by_key
from gleanery.operators.joins import skew_aware_join
from gleanery.session import stage

UNDETERMINED = "und"

_NGRAM_BYTES = (3, 5)
_NGRAM_BITS = 8 * max(_NGRAM_BYTES)
_MAX_BUFFERED_COUNTS = 1 << 19
_NUM_HASHES = 3
_MIN_SLOTS = 4096
_STEP_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters by descending training text size. Language `l` is bit `l % 8` of each slot in `planes[l // 8]`."""

    languages: list[str]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        fill_ratios = [
            np.mean(self.planes[i // 8] >> i % 8 & 1)
            for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _NUM_HASHES


def train(
    labelled_df: DataFrame,
    least_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    false_positive_rate: float = 0.03,
    most_bytes: int = 256 << 20,
) -> LanguageFilters:
    """Train language filters on all rows with non-null `text` and `lang`.

    An n-gram is added to a language's filter if its frequency in that language is at least `least_rate`, and at
    least `min_relative_rate` times its highest frequency in any language. Presence alone is not enough: in a large
    corpus, quotations and mislabelled rows put nearly every n-gram in every language. Rows are not
    deduplicated. Empty input or a missing `lang` column produces filters with no languages.

    Filters are sized so that the fullest stays at or below roughly `false_positive_rate`. They are sent to every
    task, so `DataQualityError` is raised if they exceed `most_bytes`. With the defaults, 256 languages always fit.
    """
    lang = col("lang") if "lang" in labelled_df.columns else lit(None)
    training_df = prepare_for_python_tasks(
        labelled_df.select(lang.cast("string"), _to_valid_utf8(col("text")))
        .toDF("lang", "text")
        .dropna()
    )
    partial_counts_df = training_df.mapInArrow(
        _count_ngrams, "lang string, gram long, uses long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("uses").alias("total"))
    rate = col("uses") / col("total")
    selected_ngrams_df = stage(
        skew_aware_join(counts_df, stage(totals_df), "lang")
        .where(rate >= least_rate)
        .withColumn("share", rate / F.max(rate).over(Window.partitionBy("gram")))
        .where(col("share") >= min_relative_rate)
        .select("lang", "total", "gram")
    )
    language_stats_df = selected_ngrams_df.groupBy("lang", "total").count()
    num_languages, max_ngrams = language_stats_df.agg(
        count("*"), F.max("count")
    ).first()
    if not num_languages:
        return LanguageFilters([], np.zeros((0, _MIN_SLOTS), np.uint8))
    required_slots = (
        max_ngrams
        * -_NUM_HASHES
        / math.log1p(-(false_positive_rate ** (1 / _NUM_HASHES)))
    )
    shape = math.ceil(num_languages / 8), 1 << math.ceil(
        math.log2(max(required_slots, _MIN_SLOTS))
    )
    if math.prod(shape) > most_bytes:
        raise DataQualityError(
            f"filters for {num_languages} languages take {math.prod(shape)} bytes, more than most_bytes"
        )
    ranked_languages = [
        row.lang for row in language_stats_df.orderBy(desc("total"), "lang").collect()
    ]
    return LanguageFilters(
        ranked_languages,
        _build_bloom_filters(selected_ngrams_df.drop("total"), ranked_languages, shape),
    )


def predict(filters: LanguageFilters, text: Column) -> Column:
    """Return a struct of the whole text's predicted `lang` and `score`, the fraction of its n-grams in that language.

    Returns `und` with score 0 if the text is null or has no letters, or if the filters have no
    languages. Ties are broken in favour of the language with more training text.
    """
    labels = pa.array([*filters.languages, UNDETERMINED])
    fp_rates = filters.false_positive_rates()

    def classify_batch(texts: pa.Array) -> pa.Array:
        hits, ngram_counts = _count_hits(filters, texts)
        scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        scores = np.column_stack(
            [np.where(has_letter[:, None], scores.clip(0, 1), -1), np.zeros(len(texts))]
        )
        return to_struct_array(
            lang=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )

    @arrow_udf("lang string, score double")
    def detect_language(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield classify_batch(batch["text"])

    return detect_language(_to_valid_utf8(text))


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep documents that score at least `min_score` in a trained language, preserving all columns.

    If the filters have no languages, only texts without letters are rejected. Rows with a null `doc_id`
    are dropped, and duplicate ids keep the maximum text.
    """
    if not filters.languages:
        return deduplicate_by_key(docs).where(col("text").rlike(r"\p{L}"))
    prediction = predict(filters, col("text"))
    return prepare_for_python_tasks(deduplicate_by_key(docs)).where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(text.cast("string"))


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded n-grams in bounded chunks, with the text boundaries within each chunk."""
    words = TokenizedTexts(pc.utf8_lower(texts), SPLIT_ON_NON_LETTERS)
    bounds = words.offsets[words.bounds]
    byte_windows = np.ndarray(
        len(words.joined), "<u8", b" " + words.joined + bytes(7), strides=(1,)
    )
    for start in range(0, len(byte_windows), _STEP_BYTES):
        chunk = byte_windows[start : start + _STEP_BYTES]
        for size in _NGRAM_BYTES:
            cross_boundary = np.unique(
                bounds[1:, None] - start - np.arange(1, size - 1)
            )
            cross_boundary = cross_boundary[
                (cross_boundary >= 0) & (cross_boundary < len(chunk))
            ]
            chunk_bounds = (bounds - start).clip(0, len(chunk))
            yield np.delete(
                chunk & np.uint64(256**size - 1), cross_boundary
            ), chunk_bounds - np.searchsorted(cross_boundary, chunk_bounds)


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    hashes = splitmix64(ngrams).view(np.int64)
    stride = hashes >> 32 | 1
    return [hashes + probe * stride & num_slots - 1 for probe in range(_NUM_HASHES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lang in batch["lang"].unique():
            lang_id = lang_to_id.setdefault(lang.as_py(), len(lang_to_id))
            for chunk in split_batches([batch.filter(pc.equal(batch["lang"], lang))]):
                for ngrams, _ in _extract_ngrams(chunk["text"]):
                    unique_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {"key": lang_id << _NGRAM_BITS | unique_ngrams, "uses": counts}
                    )

    lang_to_id: dict[str, int] = {}
    for totals in sum_by_key(
        chain.from_iterable(map(count_batch, batches)), _MAX_BUFFERED_COUNTS
    ):
        lang_ids, ngrams = np.divmod(totals["key"].to_numpy(), 1 << _NGRAM_BITS)
        yield pa.record_batch(
            {
                "lang": pa.array(list(lang_to_id)).take(lang_ids),
                "gram": ngrams,
                "uses": totals["uses"],
            }
        )


def _build_bloom_filters(
    ngrams_df: DataFrame, languages: list[str], shape: tuple[int, int]
) -> np.ndarray:
    """Build partial filters in each task and merge them with bitwise OR, eight slots at a time."""
    partial_filters_df = ngrams_df.mapInArrow(
        partial(_build_partial_filters, languages, shape), "place long, slots long"
    )
    merged = (
        partial_filters_df.groupBy("place")
        .agg(bit_or("slots").alias("slots"))
        .toArrow()
    )
    planes = np.zeros(shape, np.uint8)
    planes.ravel().view(np.int64)[merged["place"].to_numpy()] = merged[
        "slots"
    ].to_numpy()
    return planes


def _build_partial_filters(
    languages: list[str], shape: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    planes = np.zeros(shape, np.uint8)
    for batch in batches:
        lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for slots in _hash_to_slots(batch["gram"].to_numpy().view(np.uint64), shape[1]):
            np.bitwise_or.at(
                planes, (lang_ids // 8, slots), (1 << lang_ids % 8).astype(np.uint8)
            )
    packed = planes.ravel().view(np.int64)
    yield pa.record_batch(
        {"place": np.flatnonzero(packed), "slots": packed[packed != 0]}
    )


def _count_hits(
    filters: LanguageFilters, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    hits = np.zeros((len(texts), len(filters.languages)), np.int64)
    totals = np.zeros(len(texts), np.int64)
    for ngrams, bounds in _extract_ngrams(texts):
        totals += np.diff(bounds)
        nonempty_rows = np.flatnonzero(np.diff(bounds))
        probe_masks = [
            filters.planes.take(slots, axis=1)
            for slots in _hash_to_slots(ngrams, filters.planes.shape[1])
        ]
        masks = np.bitwise_and.reduce(probe_masks)
        for i in range(len(filters.languages)):
            hits[nonempty_rows, i] += np.add.reduceat(
                masks[i // 8] >> i % 8 & 1, bounds[nonempty_rows], dtype=np.int32
            )
    return hits, totals
