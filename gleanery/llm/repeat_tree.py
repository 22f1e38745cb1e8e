"""Find all occurrences of a corpus's maximal repeats, as chains in its longest common prefix (LCP) interval tree.

A maximal repeat starts with a *head*, a window whose occurrences are preceded by different bytes, and ends with
a *right-diverse* window, whose occurrences are followed by different bytes. The stack scan in `repeats` finds the
heads, and the same scan over reversed texts finds the right-diverse windows. After that, only numbers are shuffled:

1. After a right-diverse window, the most frequent next byte is the default and any other is a *branch*. The text
   after a head is identified by its branches alone, which are few even in near-duplicate and periodic texts.
2. Occurrences of a head that have taken the same branches form a *family*. They match until each takes its
   next branch, so the family's repeats are prefixes of one another.
3. A family has a maximal repeat at each length where members branch off, provided the members that reach
   that length are preceded by different bytes.

A text with n periods has n repeats with n * n / 2 occurrences, but is stored as a single family of n rows.

Edge cases are handled as in `repeats`: null text is treated as empty, rows are deduplicated by `doc_id`, other
columns are ignored, texts are never truncated, and empty input produces no rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    decode,
    desc,
    encode,
    explode,
    least,
    reverse,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from gleanery.llm import batches as flat
from gleanery.llm.corpus import select_texts
from gleanery.llm.repeats import DIVERSE, RepeatLimits, interval_starts
from gleanery.operators.joins import skew_aware_join
from gleanery.session import stage, stage_result

_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def find_repeat_families(
    docs: DataFrame, limits: RepeatLimits = RepeatLimits()
) -> DataFrame:
    """Return the `length` of the longest repeat for each `family_id` and position (`doc_id`, `start`).

    Each distinct (`family_id`, `length`) pair is one maximal repeat. It occurs at exactly those positions
    in its family that have at least that length.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    heads = stage_result(spark, lambda: _find_repeat_heads(texts, limits))
    branches = stage_result(spark, lambda: _find_branch_points(texts, limits))
    members = stage_result(
        spark, lambda: _assign_family_members(heads, branches, limits.length)
    )
    members_with_longest = skew_aware_join(
        members,
        stage_result(spark, lambda: _find_longest_repeats(members)),
        "family_id",
    )
    return members_with_longest.select(
        "family_id", least("length", "longest").alias("length"), "doc_id", "start"
    )


def expand_occurrences(families: DataFrame) -> DataFrame:
    """Expand complete, materialized families to one row per occurrence: `group_id`, `length`, `doc_id` and `start`."""
    family_lengths = stage(
        families.groupBy("family_id").agg(
            sort_array(collect_set("length")).alias("lengths")
        )
    )
    repeat_length = explode(F.filter("lengths", lambda length: length <= col("length")))
    occurrences = skew_aware_join(families, family_lengths, "family_id").withColumn(
        "length", repeat_length
    )
    return occurrences.select(
        xxhash64("family_id", "length").alias("group_id"), "length", "doc_id", "start"
    )


def find_repeat_groups(
    docs: DataFrame, limits: RepeatLimits = RepeatLimits()
) -> DataFrame:
    """Return all occurrences of every maximal repeat, in the format of `expand_occurrences`.

    The output size is quadratic for near-duplicate and periodic texts.
    """
    return expand_occurrences(
        stage_result(docs.sparkSession, lambda: find_repeat_families(docs, limits))
    )


def _unique_byte_or_diverse(
    byte_column: str, window_spec: WindowSpec | None = None
) -> Column:
    min_byte, max_byte = (
        agg_fn(byte_column).over(window_spec) if window_spec else agg_fn(byte_column)
        for agg_fn in (F.min, F.max)
    )
    return when(min_byte == max_byte, min_byte).otherwise(DIVERSE)


def _find_repeat_heads(texts: DataFrame, limits: RepeatLimits) -> DataFrame:
    """Return the `end` offset of every head occurrence, with its `window` and the preceding `byte`."""
    positions = stage_result(texts.sparkSession, lambda: interval_starts(texts, limits))
    left_diverse = (
        positions.groupBy("window")
        .agg(_unique_byte_or_diverse("byte").alias("byte"))
        .where(col("byte") == DIVERSE)
    )
    heads = skew_aware_join(
        positions, stage(left_diverse.select("window")), "window", "left_semi"
    )
    return heads.select(
        "doc_id", (col("start") + limits.length).alias("end"), "byte", "window"
    )


def _find_branch_points(texts: DataFrame, limits: RepeatLimits) -> DataFrame:
    """Return the `end` offset of every right-diverse window occurrence followed by a non-default `byte`.

    `is_last` marks terminal branches, which no repeat extends past.
    """
    reversed_chars = reverse(decode(col("text").cast("binary"), _SINGLE_BYTE_ENCODING))
    reversed_texts = texts.withColumn(
        "text", encode(reversed_chars, _SINGLE_BYTE_ENCODING)
    )
    positions = stage_result(
        texts.sparkSession, lambda: interval_starts(reversed_texts, limits)
    )
    branch_key = xxhash64("window", "byte").alias("way")
    rank_window = Window.partitionBy("window").orderBy("is_last", desc("count"), "byte")
    branches = (
        positions.groupBy("window", "byte")
        .count()
        .withColumn("is_last", (col("count") == 1) | (col("byte") == DIVERSE))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("is_last") | (col("rank") > 1))
    )
    occurrences = positions.select(
        branch_key, "doc_id", col("rest").alias("end"), "byte"
    )
    return skew_aware_join(
        occurrences, stage(branches.select(branch_key, "is_last")), "way"
    ).drop("way")


def _assign_family_members(
    heads: DataFrame, branches: DataFrame, window_length: int
) -> DataFrame:
    """Return a row for each head occurrence in each family it belongs to.

    Each row has the position, the `length` at which it branches off, and the preceding and following bytes.
    """
    events = heads.unionByName(branches, allowMissingColumns=True)
    sorted_events = events.repartition("doc_id").sortWithinPartitions(
        "doc_id", "end", col("window").isNull()
    )
    schema = (
        "family_id long, length long, doc_id long, start long, before long, after long"
    )
    return sorted_events.mapInArrow(partial(_traverse_branches, window_length), schema)


def _traverse_branches(
    window_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Advance all heads one branch at a time.

    Repeated text always ends at a terminal branch, so traversal never crosses a document boundary.
    """
    for events in flat.rebatch_by_key(batches, "doc_id"):
        is_head = events["window"].is_valid().to_numpy()
        heads, branches = events.filter(is_head), events.filter(~is_head)
        doc_ids, head_ends, prev_bytes, windows = (
            heads[name].to_numpy() for name in ("doc_id", "end", "byte", "window")
        )
        branch_ends, next_bytes, is_last = (
            branches[name].to_numpy() for name in ("end", "byte", "is_last")
        )
        starts = head_ends - window_length
        family_ids = windows.view(np.uint64)
        head_idx = np.arange(len(heads))
        branch_idx = np.cumsum(~is_head)[is_head]
        while len(head_idx):
            lengths = branch_ends[branch_idx] - starts[head_idx]
            yield pa.record_batch(
                {
                    "family_id": family_ids.view(np.int64),
                    "length": lengths,
                    "doc_id": doc_ids[head_idx],
                }
                | {
                    "start": starts[head_idx],
                    "before": prev_bytes[head_idx],
                    "after": next_bytes[branch_idx],
                }
            )
            family_ids = flat.splitmix64(
                family_ids
                + flat.splitmix64(
                    (lengths << 8 | next_bytes[branch_idx]).view(np.uint64)
                )
            )
            is_active = ~is_last[branch_idx]
            head_idx = head_idx[is_active]
            branch_idx = branch_idx[is_active] + 1
            family_ids = family_ids[is_active]


def _find_longest_repeats(members: DataFrame) -> DataFrame:
    """Return the length of the `longest` maximal repeat for each family that has one.

    Members are pre-aggregated by length, so each window partition is bounded by the longest text, not by family size.
    """
    length_stats = members.groupBy("family_id", "length").agg(
        count("*").alias("leaving"),
        _unique_byte_or_diverse("before").alias("before"),
        _unique_byte_or_diverse("after").alias("after"),
    )
    cumulative_window = Window.partitionBy("family_id").orderBy(desc("length"))
    occurrence_count = F.sum("leaving").over(cumulative_window)
    is_right_diverse = (occurrence_count > col("leaving")) | (col("after") == DIVERSE)
    is_maximal = (
        (occurrence_count > 1)
        & is_right_diverse
        & (_unique_byte_or_diverse("before", cumulative_window) == DIVERSE)
    )
    maximal_repeats = length_stats.withColumn("is_maximal", is_maximal).where(
        "is_maximal"
    )
    return maximal_repeats.groupBy("family_id").agg(F.max("length").alias("longest"))
