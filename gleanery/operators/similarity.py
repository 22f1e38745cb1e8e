"""Exact Jaccard similarity self-join that avoids comparing all pairs of sets.

Based on prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With each set's tokens sorted by ascending frequency, two similar sets must share
a token in their prefixes, so only sets that do are compared. Four optimizations prevent quadratic
cost on skewed data:

* Identical sets are deduplicated before comparison.
* Very frequent tokens sort last, where they generate no candidates.
* When many sets still share a prefix token, they must also share a second one, then a third, and
  so on. The tokens required so far form a *signature*, and the sets that share it form a *block*.
* Pairs within a block are first compared by a bit sketch, which prunes most of them before they
  become candidate rows.
"""

import math
from fractions import Fraction
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from gleanery.operators.joins import skew_aware_join, measure
from gleanery.session import stage

# Blocks with more sets than this are split by extending the signature instead of compared pairwise.
MAX_BLOCK_SIZE = 48
# Limit on extended signatures per set, raised to the size of the block being split if that is larger.
_SIGNATURES_PER_SET = 512
_SKETCH_WORDS = 8


def set_digest(tokens: Column) -> Column:
    """Return a SHA-256 digest of the array as a set, ignoring order and duplicates."""
    return unhex(sha2(to_json(sort_array(array_distinct(tokens))), 256))


def jaccard_self_join(
    df: DataFrame,
    threshold: Fraction,
    include_equal: bool = True,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs of rows whose `tokens` arrays have a Jaccard similarity of at least `threshold`.

    `df` must have a unique, sortable column `item`, which may be a struct. Returns `item_a` <
    `item_b`, with `size_a`, `size_b`, `shared` and `similarity`. Empty sets never match.
    """
    tokens = array_distinct("tokens")
    df = stage(
        df.select("item", tokens.alias("tokens"), set_digest(tokens).alias("set"))
    )
    df = df.withColumn("size", array_size("tokens")).where(col("size") > 0)
    sets_df = stage(_build_frequency_ordered_sets(df))
    pairs_df = _verify_candidates(
        _generate_candidates(sets_df, threshold, max_block_size),
        sets_df.drop("sketch"),
        threshold,
    )
    if include_equal:
        duplicate_sets_df = df.groupBy("set", "size").count().where(col("count") > 1)
        pairs_df = pairs_df.union(duplicate_sets_df.select("set", "set", "size"))
    return _expand_to_item_pairs(stage(pairs_df), df.select("set", "item", "size"))


def _build_frequency_ordered_sets(df: DataFrame) -> DataFrame:
    """Return distinct sets with their `size`, `sketch` and the `tokens` shared with other sets, rarest first.

    Each shared token flips one bit of the sketch, so the Hamming distance between two sketches is a
    lower bound on the number of differing tokens.
    """
    set_tokens_df = stage(
        df.select("set", "size", explode("tokens").alias("token")).distinct()
    )
    token_counts_df = set_tokens_df.groupBy("token").count().where(col("count") > 1)
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    bit_index = pmod(F.hash("token"), lit(64 * _SKETCH_WORDS))
    word_exprs = [
        f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(_SKETCH_WORDS)
    ]
    sketch = struct(
        F.count("*").alias("tokens"), array(*map(expr, word_exprs)).alias("words")
    )
    shared_tokens_df = skew_aware_join(
        set_tokens_df, token_counts_df, "token"
    ).withColumn("bit", bit_index)
    return shared_tokens_df.groupBy("set", "size").agg(
        sorted_tokens.alias("tokens"), sketch.alias("sketch")
    )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether sets with these sizes and overlap meet the threshold, using integer arithmetic."""
    union_size = size.cast("bigint") + other_size - overlap
    return (
        overlap.cast("bigint") * threshold.denominator
        >= union_size * threshold.numerator
    )


def _extend_signatures(
    signatures_df: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Extend each signature by one token, in every way that can still reach the minimum overlap.

    `used` is the 1-based position of the signature's last token, and `reach` is the maximum overlap
    with a set whose first common tokens are that signature. `leads` marks probe rows, where that
    overlap is enough to match a set at least as large; each pair is found from its smaller set.
    """
    size = col("size")
    num_remaining = array_size("tokens") - col("used")
    min_overlap = ceil(
        size.cast("bigint") * threshold.numerator / threshold.denominator
    )
    num_extensions = greatest(num_remaining + length - min_overlap, lit(0)).cast("int")
    extensions_df = signatures_df.select(
        *("set", "size", "sketch", "signature", "used", "leads"),
        (num_remaining + length - 1).alias("best"),
        F.slice("tokens", col("used") + 1, num_extensions).alias("next"),
    ).select("*", posexplode("next").alias("skipped", "token"))
    max_overlap = col("best") - col("skipped")
    return extensions_df.select(
        "set",
        "size",
        "sketch",
        xxhash64("signature", "token").alias("signature"),
        (col("used") + col("skipped") + 1).alias("used"),
        max_overlap.alias("reach"),
        (col("leads") & _meets_threshold(max_overlap, size, size, threshold)).alias(
            "leads"
        ),
    )


def _should_extend_signature(size: Column, length: int, threshold: Fraction) -> Column:
    """Check whether signatures of `length` tokens are within budget for a probe set of `size` and its matches.

    A large set produces many signatures, so it is extended only if comparing it with all `count` sets
    in its block would cost more.
    """
    max_skips = ceil(size * float((1 - threshold) / threshold) - 1e-9)
    num_signatures = math.prod(
        (max_skips + step) / step for step in range(1, length + 1)
    )
    return num_signatures <= greatest(lit(_SIGNATURES_PER_SET), "count")


def _generate_candidates(
    sets_df: DataFrame, threshold: Fraction, max_block_size: int
) -> DataFrame:
    """Return the pairs of distinct sets that share a signature and could meet the threshold."""
    pending_df = sets_df.withColumns(
        {"signature": lit(0).cast("bigint"), "used": lit(0), "leads": lit(True)}
    )
    candidate_dfs = []
    for length in count(1):
        signatures_df = stage(_extend_signatures(pending_df, length, threshold))
        # Smaller sets can meet the threshold with fewer shared tokens than a longer signature requires.
        is_large_enough = col("size") > math.floor(
            length * (1 + threshold) / (2 * threshold)
        )
        should_extend = partial(
            _should_extend_signature, length=length + 1, threshold=threshold
        )
        is_extendable = col("leads") & is_large_enough & should_extend(col("size"))
        oversized_blocks_df = (
            signatures_df.where(col("leads") & is_large_enough)
            .groupBy("signature")
            .agg(F.count("*").alias("count"), F.min("size").alias("least"))
            .where((col("count") > max_block_size) & should_extend(col("least")))
            .drop("least")
        )
        if oversized_blocks_df.isEmpty():
            candidate_dfs.append(
                _join_on_signature(
                    signatures_df.where("leads"), signatures_df, threshold
                )
            )
            return reduce(DataFrame.union, candidate_dfs).distinct()
        signatures_df = stage(
            skew_aware_join(signatures_df, oversized_blocks_df, "signature", "left")
        )
        is_oversized = col("count").isNotNull()
        probe_df = signatures_df.where(col("leads") & ~(is_oversized & is_extendable))
        candidate_dfs.append(_join_on_signature(probe_df, signatures_df, threshold))
        to_extend_df = signatures_df.where(
            is_oversized
            & is_large_enough
            & should_extend(floor(col("size") * float(threshold)))
        )
        pending_df = to_extend_df.withColumn("leads", is_extendable).join(
            sets_df.select("set", "tokens"), "set"
        )


def _join_on_signature(
    probe_df: DataFrame, signatures_df: DataFrame, threshold: Fraction
) -> DataFrame:
    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "signature", struct("size", "set", "reach", "sketch.*").alias(alias)
        )

    probe, other = col("one"), col("other")
    hamming_distance = sum(
        bit_count(probe["words"][i].bitwiseXOR(other["words"][i]))
        for i in range(_SKETCH_WORDS)
    )
    max_overlap = least(
        probe["reach"],
        other["reach"],
        shiftright(probe["tokens"] + other["tokens"] - hamming_distance, 1),
    )
    return (
        skew_aware_join(
            prepare_join_side(signatures_df, "other"),
            prepare_join_side(probe_df, "one"),
            "signature",
        )
        .where((probe < other) & (probe["set"] != other["set"]))
        .where(_meets_threshold(max_overlap, probe["size"], other["size"], threshold))
        .select(probe["set"].alias("set_1"), other["set"].alias("set_2"))
    )


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs_df = stage(candidates_df)
    size = measure(sets_df)
    for side in (1, 2):
        renamed_df = sets_df.toDF(f"set_{side}", f"size_{side}", f"tokens_{side}")
        pairs_df = skew_aware_join(pairs_df, renamed_df, f"set_{side}", size=size)
    overlap = array_size(array_intersect("tokens_1", "tokens_2"))
    verified_df = pairs_df.where(
        _meets_threshold(overlap, col("size_1"), col("size_2"), threshold)
    )
    return verified_df.select("set_1", "set_2", overlap.alias("shared"))


def _expand_to_item_pairs(pairs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Join pairs of sets back to their items to produce the final item pairs."""

    def prepare_join_side(key: str, alias: str) -> DataFrame:
        return items_df.select(
            col("set").alias(key), struct("item", "size").alias(alias)
        )

    left, right = col("one"), col("other")
    left_items_df = skew_aware_join(
        prepare_join_side("set_1", "one"), pairs_df, "set_1"
    )
    item_pairs_df = skew_aware_join(
        left_items_df, prepare_join_side("set_2", "other"), "set_2"
    )
    a = least(left, right)
    b = greatest(left, right)
    return item_pairs_df.where((col("set_1") != col("set_2")) | (left < right)).select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        a["size"].alias("size_a"),
        b["size"].alias("size_b"),
        "shared",
        (col("shared") / (left["size"] + right["size"] - col("shared"))).alias(
            "similarity"
        ),
    )
