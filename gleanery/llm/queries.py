"""Queries that run each operator on a full table from a data folder, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gleanery.llm import (
    decontamination,
    divergence,
    filter_audit,
    language,
    packing,
    passages,
    personal_data,
    repeat_tree,
    repeats,
    search,
    shards,
    simhash,
    splitters,
)
from gleanery.llm.corpus import deduplicate_by_key, read, select_texts
from gleanery.llm.tokens import Vocabulary
from gleanery.session import scratch_folder, stage, stage_result

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_TEXT_ID = 49407


def packing_vocabulary() -> Vocabulary:
    """Load the tokenizer as defined in its file, with token ID 1 as the end-of-document marker."""
    return Vocabulary.load(VOCABULARY_FILE, end_id=1, reads_special_tokens=True)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, count the words covered by a benchmark 10-gram and summarize the matching benchmark items."""
    contamination = decontamination.measure_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        _array_size("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, count the words in near-duplicate passages and report where copied passages first appeared."""
    return passages.passage_stats_per_document(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into cost-balanced sequences of 2,048 tokens and return the position of each chunk."""
    return packing.pack(read(spark, folder, "documents"), packing_vocabulary()).drop(
        "ids"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, training on three quarters of the documents and holding out the rest."""
    docs = deduplicate_by_key(
        read(spark, folder, "documents").select("doc_id", "text", "lang")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    prediction = language.predict(language.train(docs.where(~is_held_out)), col("text"))
    scored_docs = select_texts(docs).select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored_docs.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbors by inner product for every hundredth embedding, excluding self-matches."""
    vectors = stage(search.quantise(read(spark, folder, "embeddings")))
    return search.top_k(vectors, vectors.where(col("vec_id") % 100 == 0))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, write them to scratch shards in training order, and return the shard index."""
    docs = read(spark, folder, "documents")
    vocabulary = Vocabulary.load(VOCABULARY_FILE, END_OF_TEXT_ID)
    packed_chunks = stage_result(spark, lambda: packing.pack(docs, vocabulary))
    return shards.write_shards(
        packed_chunks, vocabulary, scratch_folder(spark, "shards"), key="epoch 1"
    )


def verbatim_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact repeats of 200 bytes or more and summarize the removed and retained text per document."""
    return repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Find all occurrences of maximal repeats of 200 bytes or more, grouped into families that share start positions."""
    return repeat_tree.find_repeat_families(read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, return counts and a digest of the rule-based PII spans, plus all spans including learned ones."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return personal_data.find_personal_data(read(spark, folder, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_spans_by_kind(kind)).alias(f"n_{kind}")
            for kind in personal_data.RULE_KINDS
        ),
        sha2(
            serialize_spans(filter_spans_by_kind(*personal_data.RULE_KINDS)), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, report what each step removes for every permutation of the five standard filters."""
    metrics = filter_audit.compute_text_metrics(
        read(spark, folder, "documents"), part=col("lang")
    )
    flags = {"good_lost": col("quality") == 1, "toxic_lost": col("toxic") == 1}
    labelled = filter_audit.with_labels(metrics, read(spark, folder, "labels"), **flags)
    return filter_audit.audit_filter_interactions(
        labelled, filter_audit.standard_filters(), {name: col(name) for name in flags}
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and source, rank the other sources by divergence and list its most overrepresented terms."""
    return divergence.audit_sources(read(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 24 scratch shards of nearly equal byte size and return each document's location."""
    output_path = f"{scratch_folder(spark, 'shards')}/documents"
    return splitters.write_sharded(
        read(spark, folder, "documents"), output_path, splitters.ShardingConfig(24)
    ).select(
        *("doc_id", "size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
