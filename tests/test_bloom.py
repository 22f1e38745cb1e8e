"""Tests for the Bloom filter that prunes non-matching rows before an exact join."""

from pyspark.sql.functions import col, lit

from gleanery.operators.bloom import BloomFilter
from tests.comparing import assert_rows_equal, normalized_rows


def test_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(0, 200_000, 40), ["id"])
    df = spark.range(200_000).select(
        col("id").cast("int"), lit("a clash").alias("_block")
    )
    candidate_keys, pruned_keys = (
        {key for key, _ in normalized_rows(filter_fn(df))}
        for filter_fn in (bloom.passing, bloom.stopped)
    )
    assert (
        candidate_keys >= set(range(0, 200_000, 40))
        and len(candidate_keys) < 5000 + 600
    )
    assert pruned_keys == set(range(200_000)) - candidate_keys


def test_saturated_filter_respects_size_limit_without_false_negatives(spark):
    bloom = BloomFilter.of(spark.range(5000), ["id"], most_blocks=4)
    assert (
        bloom.blocks.count() == 4 and bloom.passing(spark.range(5000)).count() == 5000
    )


def test_handles_composite_keys_nulls_and_empty_input(table):
    df = table([("a", 1), ("a", None), (None, 1), ("b", 1)], "name price")
    assert_rows_equal(
        normalized_rows(BloomFilter.of(df.limit(3), df.columns).stopped(df)), [("b", 1)]
    )
    assert BloomFilter.of(df.limit(0), ["name"]).passing(df).isEmpty()
