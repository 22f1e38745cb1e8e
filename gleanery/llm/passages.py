"""Detect near-duplicate passages using compact MinHash windows.

1. Group the compact windows of all texts by signature and link each to the first in its group. A passage
   shared by a million documents then produces a million links rather than all pairs.
2. Run an interval join over each document's linked windows to keep spans where enough signatures match.
3. Verify those candidates against their aligned source spans, at the minimum passage length and longer.
4. With three or more occurrences, the first may not be the right source: a passage can be an edit of an edit, or a
   mix of common lines. These passages go through an exact self-join in `crowds`. Exact copies are
   deduplicated for this step and represented by their first occurrence.
5. To find longer matches, also link each such passage to the first that deviates from its group in the same way,
   and verify as in step 3.

Every match is verified. Every minimum-length passage that is similar to an earlier one is found, and any two
documents with such passages are connected through matches. Spans that are similar only at a greater length are
searched for along the links from steps 1 and 5, and are missed if no such link connects them.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts that are
null or shorter than a passage are not matched. "Earlier" is ordered by `doc_id`, then by position.

Rows with a null `doc_id` are dropped, and duplicate ids keep the maximum text. Other columns are
ignored, texts are never truncated, and empty input produces no rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from gleanery.llm import batches as flat
from gleanery.llm import crowds, verification, windows
from gleanery.llm.corpus import select_texts, join_texts
from gleanery.llm.links import OccurrenceExtractor, generate_candidates
from gleanery.llm.sieves import Sieve
from gleanery.llm.simhash import find_connected_components
from gleanery.llm.windows import SimilarityConfig
from gleanery.operators.bloom import BloomFilter
from gleanery.operators.joins import skew_aware_join, broadcast_if_small
from gleanery.session import stage, stage_result

# Candidates that start in the same source block of this many shingles share one excerpt.
_BLOCK_SHINGLES = 512


def find_near_duplicate_passages(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find spans that are similar to an earlier span, either in every minimum-length passage or as a whole.

    Returns `doc_id`, `start`, exclusive `end`, `source_id`, `source_start`, `source_end` (offsets in words), and
    `similarity`: the minimum over those passages, or a lower bound for the whole span. The source may be in the
    same document if the passages do not overlap. Spans may overlap, and long spans are split across rows.
    """
    return _find_matches(select_texts(docs), config).distinct()


def passage_stats_per_document(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of match statistics per document, measured in words.

    Returns `doc_id`, `n_repeated` (words matched as either copy or source), `n_copied`, the merged `copied`
    spans (`start`, exclusive `end`), their sorted `source_doc_ids`, and `class_id`: the minimum `doc_id` in the
    document's connected component of matches, including its own.
    """

    def compute_stats_with_components() -> DataFrame:
        stats_df = stage(_collect_match_spans(_find_matches(texts_df, config), config))
        edges_df = stats_df.select("doc_id", explode("source_doc_ids")).toDF(
            "high", "low"
        )
        components_df = find_connected_components(stage(edges_df)).toDF(
            "doc_id", "class_id"
        )
        return stats_df.join(broadcast_if_small(components_df), "doc_id", "left")

    texts_df = select_texts(docs)
    all_docs_df = texts_df.select("doc_id").join(
        broadcast_if_small(
            stage_result(docs.sparkSession, compute_stats_with_components)
        ),
        "doc_id",
        "left",
    )
    array_columns = {
        name: coalesce(name, array()) for name in ("copied", "source_doc_ids")
    }
    return all_docs_df.withColumns(
        array_columns | {"class_id": coalesce("class_id", "doc_id")}
    ).fillna(0)


def remove_near_duplicate_passages(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` and its `text` with near-duplicate passages removed, keeping first occurrences."""
    texts_df = select_texts(docs)
    spans_df = stage_result(
        docs.sparkSession,
        lambda: _collect_match_spans(_find_matches(texts_df, config), config),
    )
    return join_texts(texts_df, spans_df.select("doc_id", "copied")).mapInArrow(
        _remove_copied_spans, "doc_id long, text string"
    )


def _find_matches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def generate_and_verify(
        df: DataFrame, extract_occurrences: OccurrenceExtractor, *extra_columns: str
    ) -> DataFrame:
        candidates_df = stage_result(
            spark, lambda: generate_candidates(df, extract_occurrences, config)
        )
        return stage_result(
            spark,
            lambda: _verify_candidates(texts_df, candidates_df, config).select(
                "doc_id", "matches", *extra_columns
            ),
        )

    spark = texts_df.sparkSession
    first_pass_df = generate_and_verify(
        texts_df, partial(windows.compact_windows, config), "unsettled", "counterparts"
    )
    unresolved_df = first_pass_df.select(inline(concat("unsettled", "counterparts")))
    frequency_tiers = crowds.build_frequency_tiers(unresolved_df, config)
    self_join_matches_df = stage_result(
        spark,
        lambda: crowds.find_matches_in_spans(unresolved_df, frequency_tiers, config),
    )
    variant_matches_df = generate_and_verify(
        _partition_by_document(unresolved_df),
        partial(crowds.departures, config, frequency_tiers),
    )
    verified_df = first_pass_df.select("doc_id", "matches").union(variant_matches_df)
    return verified_df.select("doc_id", inline("matches")).union(self_join_matches_df)


def _partition_by_document(df: DataFrame) -> DataFrame:
    return df.repartition("doc_id").sortWithinPartitions("doc_id")


def _verify_candidates(
    texts_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates against their source excerpts. Frequently copied sources are read once and salted."""
    source_start = col("source_start")
    block = floor(col("source_start") / _BLOCK_SHINGLES).alias("block")
    has_source = col("source_id").isNotNull()
    linked_df = candidates_df.where(has_source).withColumn(
        "excerpt", struct(col("source_id").alias("doc_id"), block)
    )
    ranges_df = linked_df.groupBy("excerpt").agg(
        F.min(source_start).alias("first"),
        F.max(source_start + col("shingles")).alias("end"),
    )
    source_ranges_df = ranges_df.groupBy("excerpt.doc_id").agg(
        collect_list(struct("excerpt.block", "first", "end"))
    )
    source_ranges_df = stage(source_ranges_df.toDF("doc_id", "wanted"))
    sources_df = join_texts(
        _encode_shingles(
            texts_df, linked_df.select("source_id", source_start, "shingles"), config
        ),
        source_ranges_df,
        "inner",
    )
    excerpts_df = sources_df.mapInArrow(
        partial(verification.excerpts, config), verification.EXCERPT_SCHEMA
    )
    excerpts_df = stage(
        excerpts_df.select(struct("doc_id", "block").alias("excerpt"), "first", "codes")
    )

    code_bytes = verification.SHINGLE_CODE_DTYPE.itemsize
    is_same_doc = (col("doc_id") == col("source_id")).alias("is_own_text")
    codes = substring(
        "codes",
        code_bytes * (source_start - col("first")) + 1,
        code_bytes * col("shingles"),
    ).alias("codes")
    comparison = struct(
        "start", "source_id", "source_start", "is_lone", is_same_doc, codes
    ).alias("trials")
    hot_spans_df = candidates_df.where(~has_source).select(
        "doc_id", struct("start", "shingles").alias("crowded")
    )
    checks_df = (
        skew_aware_join(linked_df, excerpts_df, "excerpt")
        .select("doc_id", comparison)
        .unionByName(hot_spans_df, True)
    )
    encoded_docs_df = _encode_shingles(
        texts_df, candidates_df.select("doc_id", "start", "shingles"), config
    )
    verification_input_df = _partition_by_document(
        encoded_docs_df.unionByName(checks_df, True)
    )
    return verification_input_df.mapInArrow(
        partial(verification.verdicts, config), verification.VERIFICATION_SCHEMA
    )


def _encode_shingles(
    texts_df: DataFrame, spans_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return shingle `codes` for texts with spans (id, start, shingles). Other regions stay blank to compress well."""
    spans_df = spans_df.toDF("doc_id", "start", "shingles")
    base_patch_id = shiftright(xxhash64("doc_id"), 1)
    endpoints = col("start"), col("start") + col("shingles") - 1
    patch_ids = explode(
        sequence(
            *(
                base_patch_id + floor(endpoint / verification.PATCH_SHINGLES)
                for endpoint in endpoints
            )
        )
    )
    patch_filter = Sieve.of(spans_df.select(patch_ids.alias("patch")), "patch")
    filtered_df = BloomFilter.of(
        spans_df.select("doc_id").distinct(), ["doc_id"]
    ).passing(texts_df)
    with_origin_df = filtered_df.withColumn("origin", base_patch_id)
    return with_origin_df.mapInArrow(
        partial(verification.coded, config, patch_filter), "doc_id long, codes binary"
    )


def _collect_match_spans(matches_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Aggregate matched spans per document.

    Spans starting within one passage length overlap, so merging them first leaves few even for a heavily copied text.
    """
    source_spans_df = matches_df.select(
        "source_id", "source_start", "source_end", lit(None), lit(False)
    )
    all_spans_df = matches_df.select(
        "doc_id", "start", "end", "source_id", lit(True).alias("is_copy")
    ).union(source_spans_df)
    grouped_spans = all_spans_df.groupBy(
        "doc_id", "is_copy", "source_id", floor(col("start") / config.passage_words)
    )
    merged_spans_df = grouped_spans.agg(
        struct(
            F.min("start").alias("start"), F.max("end").alias("end"), "is_copy"
        ).alias("span")
    )
    source_ids = sort_array(collect_set("source_id")).alias("sources")
    doc_spans_df = merged_spans_df.groupBy("doc_id").agg(
        collect_list("span").alias("spans"), source_ids
    )
    copied_field = "copied array<struct<start: long, end: long>>"
    schema = f"doc_id long, n_repeated long, n_copied long, {copied_field}, source_doc_ids array<long>"
    return doc_spans_df.mapInArrow(_merge_match_spans, schema)


def _merge_match_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *spans, is_copy = flat.explode_struct_lists(batch["spans"])
        repeated, copied = flat.merge_spans(*spans), flat.merge_spans(
            *(column[is_copy] for column in spans)
        )
        counts = {
            name: np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
            for name, (rows, starts, ends) in (
                ("n_repeated", repeated),
                ("n_copied", copied),
            )
        }
        rows, starts, ends = copied
        copied_spans = flat.to_list_array(
            flat.to_struct_array(start=starts, end=ends), rows, len(batch)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **counts,
                "copied": copied_spans,
                "sources": batch["sources"],
            }
        )


def _remove_copied_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in flat.split_batches(batches):
        words = flat.TokenizedTexts(batch["text"], flat.SPLIT_ON_PUNCTUATION)
        rows, starts, ends = flat.explode_struct_lists(batch["copied"])
        byte_ranges = (
            words.starts[words.bounds[rows] + starts],
            words.ends[words.bounds[rows] + ends - 1],
        )
        deduplicated_texts = flat.remove_spans(
            words.data, words.text_starts, *byte_ranges
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": deduplicated_texts.view(pa.string())}
        )
