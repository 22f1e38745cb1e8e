"""Detect personal data (PII) with fixed rules, then find more by bootstrapping context patterns.

Rule matches are the seeds. A mention's context patterns are the one, two and three words before it
and the two words after it. Patterns and identifiers form a bipartite graph that is scored iteratively.
A pattern is trusted if it mostly occurs with trusted identifiers, and an identifier is trusted if it
occurs with a trusted pattern (Agichtein and Gravano, "Snowball", 2000). For example, "card number" is
learned from the seeds and then detects numbers that no rule matches.

Identifiers are hashed in the task that reads them, so only their hashes are shuffled.

Rows with a null `doc_id` are dropped, and duplicate IDs are resolved by keeping the greatest text. Other
columns are ignored, texts are never truncated, and empty input produces an empty result.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from gleanery.llm import batches as flat
from gleanery.llm.corpus import deduplicate_by_key, select_texts
from gleanery.llm.sieves import Sieve
from gleanery.operators.bloom import BloomFilter
from gleanery.operators.joins import skew_aware_join, broadcast_if_small
from gleanery.session import stage

RULE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"
KINDS = (*RULE_KINDS, LEARNED_KIND)

_LOCAL_PART_CHARS = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
# Candidate identifiers: six or more characters, either digit groups or a token containing a digit or an at sign.
_CANDIDATE_PATTERN = re.compile(
    rb"(?<![\w.@/+-])(?:\(?[0-9](?=[0-9 ().-]{5})(?:[ ().-]*+[0-9][0-9-]*+(?<!-)(?![\w@/]))++"
    rb"|(?=[\w.@/+-]*[0-9@])[\w.@/+-]{5,}\w)"
)
_MIN_CANDIDATE_LENGTH = 6
# Each template is (number of words, whether they follow the mention).
_CONTEXT_TEMPLATES = ((1, False), (2, False), (3, False), (2, True))
# The pattern prefilter is probed at every word in the corpus, so it needs a low false positive rate.
_SIEVE_INVERSE_FPP = 4096
_SCORE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern: minimum `support` (distinct trusted identifiers) and `confidence`.

    Confidence is the trusted fraction of the pattern's occurrences in the corpus. An occurrence with an
    ordinary word counts as a full negative, and one with an unknown identifier as a negative weighted by
    `doubt`. Bootstrapping stops only when an iteration adds no patterns.
    """

    support: int = 3
    confidence: float = 0.7
    doubt: float = 0.1


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each document's `doc_id` and PII `spans`, sorted by kind (in `KINDS` order) and then by start.

    A span has a `kind`, a `start` and an exclusive `end` in code points. Spans from different rules may
    overlap; learned spans never overlap another span. A null or empty text has no spans.
    """
    texts = select_texts(docs)
    doc_spans = texts.select("doc_id").join(
        broadcast_if_small(_detect_spans(texts, config)), "doc_id", "left"
    )
    return doc_spans.withColumn("spans", coalesce("spans", array()))


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`, keeping all columns.

    Overlapping spans are merged. Null text stays null, and a numeric `n_chars` column is updated if the text changes.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    docs = deduplicate_by_key(docs)
    doc_spans = _detect_spans(select_texts(docs), config)
    bloom = BloomFilter.of(doc_spans, ["doc_id"])
    candidate_docs = bloom.passing(docs)
    clean_docs = bloom.stopped(docs)
    joined = candidate_docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(doc_spans), "doc_id", "left"
    )
    redacted_text = redact_udf(
        when(col("spans").isNotNull(), make_valid_utf8("row.text")), "spans"
    )
    output_columns = {name: col("row").getField(name) for name in docs.columns}
    output_columns["text"] = coalesce(redacted_text, output_columns["text"])
    if "n_chars" in output_columns and isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        output_columns["n_chars"] = coalesce(
            length(redacted_text), output_columns["n_chars"]
        )
    return clean_docs.union(joined.select(*output_columns.values()))


def find_rule_spans(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield each rule's leftmost non-overlapping matches, skipping those that fail validation."""
    yield from (("email", *span) for span in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield email spans. Matching the domain first and scanning backward guarantees linear time."""
    scan_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        scan_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            scan_start = domain.end()


def _extract_digits(match: bytes) -> bytes:
    return match.translate(None, b"+ ().-")


def _is_ip(match: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in match.split(b"."))


def _is_card(match: bytes) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        (digit - ord("0")) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone(match: bytes) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _redact_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _detect_spans(texts: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Detect and stage the rule-based and learned `spans`, omitting documents that have none."""
    texts = texts.withColumn("text", make_valid_utf8("text"))
    schema = "doc_id long, kind string, start long, end long, identifier long, patterns array<long>"
    mentions = stage(texts.mapInArrow(_extract_mentions, schema))
    seeds = mentions.where(col("kind") != LEARNED_KIND)
    candidates = mentions.where(col("kind") == LEARNED_KIND)
    trusted_patterns = _learn_trusted_patterns(
        _build_pattern_graph(texts, mentions, config),
        seeds.select("identifier"),
        config,
    )
    columns = ["doc_id", "kind", "start", "end"]
    candidate_patterns = candidates.select(
        *columns, explode("patterns").alias("pattern")
    )
    learned_spans = candidate_patterns.join(
        broadcast_if_small(trusted_patterns), "pattern", "left_semi"
    )

    ranked_span = struct(
        array_position(lit(list(KINDS)), col("kind")).alias("rank"), *columns[1:]
    )
    spans = transform(
        sort_array(collect_set(ranked_span)), lambda span: span.dropFields("rank")
    )
    return stage(
        seeds.select(columns)
        .union(learned_spans.select(columns))
        .groupBy("doc_id")
        .agg(spans.alias("spans"))
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return one edge per (`pattern`, `identifier`) pair, with its co-occurrence count in `uses`.

    `filled` counts the pattern's occurrences with any identifier, and `plain` those with ordinary words.
    Patterns that would miss the thresholds even if every identifier were trusted are pruned.
    """
    mention_patterns = mentions.select(
        "identifier", explode("patterns").alias("pattern")
    )
    edges = stage(
        mention_patterns.groupBy("pattern", "identifier").agg(count("*").alias("uses"))
    )
    pattern_stats = edges.groupBy("pattern").agg(
        count("*").alias("support"), F.sum("uses").alias("filled")
    )
    patterns = stage(pattern_stats.where(col("support") >= config.support))
    sieve = Sieve.of(patterns, "pattern", _SIEVE_INVERSE_FPP)
    partial_counts = texts.mapInArrow(
        partial(_count_patterns, sieve), "pattern long, uses long"
    )
    totals = (
        partial_counts.groupBy("pattern")
        .agg(F.sum("uses").alias("total"))
        .join(patterns.hint("merge"), "pattern")
    )
    eligible_patterns = totals.where(col("filled") >= config.confidence * col("total"))
    plain_count = greatest(col("total") - col("filled"), lit(0)).alias("plain")
    return stage(
        skew_aware_join(
            edges,
            stage(eligible_patterns.select("pattern", "filled", plain_count)),
            "pattern",
        )
    )


def _learn_trusted_patterns(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Propagate trust from the seeds until convergence and return each trusted `pattern`.

    Trust never decreases, so the loop terminates. Scores are decimals, so summation order does not affect them.
    """
    seeds = seeds.withColumn("trust", lit(1).cast(_SCORE_TYPE))
    identifiers, pattern_count = seeds, 0
    if graph.isEmpty():
        return graph.select("pattern")
    while True:
        trusted_identifiers = stage(
            identifiers.groupBy("identifier").agg(F.max("trust").alias("trust"))
        )
        positives = F.sum(col("trust") * col("uses"))
        negatives = F.max("plain") + config.doubt * (F.max("filled") - positives)
        pattern_scores = (
            skew_aware_join(graph, trusted_identifiers, "identifier")
            .groupBy("pattern")
            .agg(
                count("*").alias("support"),
                (positives / (positives + negatives))
                .cast(_SCORE_TYPE)
                .alias("confidence"),
            )
        )
        is_trusted = (col("support") >= config.support) & (
            col("confidence") >= config.confidence
        )
        patterns = stage(pattern_scores.where(is_trusted).drop("support"))
        previous_count = pattern_count
        pattern_count = patterns.count()
        if pattern_count == previous_count:
            return patterns
        identifiers = seeds.union(
            skew_aware_join(graph, patterns, "pattern").select(
                "identifier", "confidence"
            )
        )


def _extract_context_patterns(
    words: flat.TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of `_CONTEXT_TEMPLATES`, yield the n-gram hash at every word and whether the n-gram fits in its text."""
    hashes = words.hashes()
    words_remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(
        words.bounds[-1]
    )
    for seed, (size, _) in enumerate(_CONTEXT_TEMPLATES):
        yield flat.splitmix64(flat.shingle_hashes(hashes, size), seed).view(
            np.int64
        ), words_remaining >= size


def _count_patterns(
    sieve: Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_batch_patterns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for patterns, in_bounds in _extract_context_patterns(
            flat.TokenizedTexts(batch["text"], flat.SPLIT_ON_PUNCTUATION)
        ):
            candidates = patterns[sieve.passes(patterns) & in_bounds]
            yield pa.record_batch(
                list(np.unique(candidates, return_counts=True)), ["pattern", "uses"]
            )

    return flat.sum_by_key(
        counts
        for batch in flat.split_batches(batches)
        for counts in count_batch_patterns(batch)
    )


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rule matches and candidate identifiers, each with its context patterns."""
    filtered_batches = (
        batch.filter(pc.match_substring_regex(batch["text"], "[0-9@]"))
        for batch in batches
    )
    for batch in flat.split_batches(filtered_batches):
        texts = flat.values_of(batch["text"].cast(pa.large_binary()))
        mentions = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in _find_spans_and_candidates(text)
        ]
        if not mentions:
            continue
        words = flat.TokenizedTexts(batch["text"], flat.SPLIT_ON_PUNCTUATION)
        rows, kinds, starts, ends = map(np.array, zip(*mentions))
        starts, ends = starts + words.text_starts[rows], ends + words.text_starts[rows]
        left_context_end = np.searchsorted(words.ends, starts, "right")
        right_context_start = np.searchsorted(words.starts, ends)
        patterns, in_bounds = [], []
        for (size, follows_mention), (ngram_hashes, _) in zip(
            _CONTEXT_TEMPLATES, _extract_context_patterns(words)
        ):
            first_word = (
                right_context_start if follows_mention else left_context_end - size
            )
            patterns.append(np.append(ngram_hashes, 0).take(first_word, mode="clip"))
            in_bounds.append(
                (first_word >= words.bounds[rows])
                & (first_word + size <= words.bounds[rows + 1])
            )
        patterns = np.column_stack(patterns)
        in_bounds = np.column_stack(in_bounds)

        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (words.text_starts[rows], starts, ends)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "kind": kinds,
                "start": start - text_start,
                "end": end - text_start,
                "identifier": flat.hash_spans(words.data, starts, ends).view(np.int64),
                "patterns": flat.to_list_array(
                    pa.array(patterns[in_bounds]), np.nonzero(in_bounds)[0], len(rows)
                ),
            }
        )


def _find_spans_and_candidates(text: bytes) -> Iterator[tuple[str, int, int]]:
    rule_mask = bytearray(len(text))
    for kind, start, end in find_rule_spans(text):
        rule_mask[start:end] = b"\1" * (end - start)
        yield kind, start, end
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        if (
            len(candidate[0]) >= _MIN_CANDIDATE_LENGTH
            and rule_mask.find(1, *candidate.span()) < 0
        ):
            yield LEARNED_KIND, *candidate.span()
