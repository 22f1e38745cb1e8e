"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source table directory. All stages
except the last preserve the input schema. See `gleanery.llm` for null and duplicate handling.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gleanery.llm import decontamination, language, packing, personal_data, simhash
from gleanery.llm.corpus import deduplicate_by_key, read
from gleanery.llm.queries import packing_vocabulary
from gleanery.session import stage_result

# By the last stage the executor heap may be at its maximum, leaving little memory for Python workers.
_TOKEN_CACHE_BYTES = 16 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents in unknown languages."""
    return language.filter_known_languages(
        docs, language.train(deduplicate_by_key(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder naming its type. No documents are dropped."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    return packing.pack(
        docs, replace(packing_vocabulary(), cache_bytes=_TOKEN_CACHE_BYTES)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet and read by the next stage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
