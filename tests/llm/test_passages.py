from collections import Counter, defaultdict
from itertools import chain, combinations, cycle, islice
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from gleanery.llm import passages, queries, windows
from tests.llm import plain
from tests.llm.conftest import collect_by_id


def test_flags_verbatim_passages_but_not_documents_without_shared_text(
    result_of, corpus
):
    actual = collect_by_id(
        result_of(queries.repeated_passages, corpus), "n_repeated", "n_copied", "copied"
    )
    assert actual.keys() == corpus.texts.keys()
    shingles = {
        doc_id: plain.sliding_windows(plain.words(text), 5)
        for doc_id, text in sorted(corpus.texts.items())
    }
    counts = Counter(
        shingle for doc_shingles in shingles.values() for shingle in doc_shingles
    )
    first_seen = {}
    for doc_id, doc_shingles in shingles.items():
        n_repeated, n_copied, spans = actual[doc_id]
        words = plain.words(corpus.texts[doc_id])
        copied = set()
        for pos, passage in enumerate(plain.sliding_windows(words, 50)):
            if first_seen.setdefault(hash(passage), (doc_id, pos)) <= (
                doc_id,
                pos - 50,
            ):
                copied.update(range(pos, pos + 50))
        flagged = {pos for span in spans for pos in range(*span)}
        assert copied <= flagged and len(flagged) == n_copied <= n_repeated <= len(
            words
        )
        if sum(counts[shingle] > 1 for shingle in doc_shingles) < 30:
            assert n_repeated == 0


def test_matches_have_no_false_positives_and_high_recall(docs_of):
    lines = [plain.generate_text(("line", n), 20) for n in range(4)]
    texts = {
        n: f"{plain.generate_text(n, 30)} {line} {plain.generate_text(-n - 1, 30)}"
        for n, line in enumerate(lines)
    }
    texts |= {10: " ".join(lines), 11: "so " + " ".join(lines)}
    for n in range(6):
        base = plain.generate_text(("base", n), 110)
        texts |= {
            20 + n: base,
            30
            + n: f"{plain.generate_text(n + 50, n)} {plain.replace_words(base, 25, 80)}",
        }
    shingle_sets = plain.passages(texts)
    covered = set()
    for row in passages.find_near_duplicate_passages(docs_of(texts)).collect():
        offsets = range(row.end - row.start - 49)
        pairs = (
            (
                shingle_sets[row.doc_id, row.start + n],
                shingle_sets[row.source_id, row.source_start + n],
            )
            for n in offsets
        )
        assert row.similarity == min(plain.jaccard(*pair) for pair in pairs) >= 0.8
        assert (row.source_id, row.source_start) < (row.doc_id, row.start)
        covered |= {(row.doc_id, row.start + n) for n in offsets}
    expected = {
        location
        for location, shingles in shingle_sets.items()
        if any(
            earlier[0] < location[0] and len(shingles & other) > 40
            for earlier, other in shingle_sets.items()
        )
    }
    assert (
        {location for location in expected if location[0] == 11 and location[1] > 0}
        <= covered
        <= expected
    )
    assert len(covered) >= 0.95 * len(expected)


def test_keeps_first_occurrence_and_links_duplicates_only_to_it(docs_of):
    passage = plain.generate_text("passage", 60)
    texts = {n: f"<{passage}>" for n in range(1, 200)}
    actual = collect_by_id(
        passages.passage_stats_per_document(docs_of(texts).repartition(3)),
        "n_repeated",
        "source_doc_ids",
    )
    assert actual == {n: (60, [1]) for n in texts} | {1: (60, [])}
    deduplicated = collect_by_id(
        passages.remove_near_duplicate_passages(docs_of(texts | {0: None})), "text"
    )
    assert deduplicated == {n: ("<>",) for n in texts} | {0: ("",), 1: (texts[1],)}


def test_chained_edits_and_edited_spliced_texts_match_brute_force(docs_of):
    # All texts and edits are synthetic.
    lines = [plain.generate_text(("line", n), 13) for n in range(12)]
    texts = {
        n: f"{plain.generate_text(n, 20)} {line} {plain.generate_text(-n - 1, 20)}"
        for n, line in enumerate(lines)
    }
    for n in range(8):
        base, spliced = plain.generate_text(("chain", n), 50), " ".join(
            lines[n : n + 4]
        )
        texts |= {
            20 + n: base,
            30 + n: plain.replace_words(base, 15),
            40 + n: plain.replace_words(base, 15, 35),
        }
        texts |= {50 + n: spliced, 60 + n: plain.replace_words(spliced, 20)}
    base, fork_base = plain.generate_text("crowd", 50), plain.generate_text("fork", 50)
    texts |= {
        100 + n: plain.replace_words(base, 10, 30).replace("edit", f"edit{n % 40}x")
        for n in range(80)
    }
    texts |= {200: base, 201: plain.replace_words(base, 20), 202: "la " * 120}
    texts |= {
        210: plain.replace_words(fork_base, 10),
        211: plain.replace_words(fork_base, 30),
        212: fork_base,
    }
    copied, repeated = ({doc_id: set() for doc_id in texts} for _ in range(2))
    for ((source_id, source_start), source_shingles), (
        (doc_id, start),
        shingles,
    ) in combinations(plain.passages(texts).items(), 2):
        if (source_id, source_start + 50) <= (doc_id, start) and plain.jaccard(
            shingles, source_shingles
        ) >= 0.8:
            copied[doc_id].update(range(start, start + 50))
            repeated[source_id].update(range(source_start, source_start + 50))
    actual = collect_by_id(
        passages.passage_stats_per_document(docs_of(texts)), "n_repeated", "n_copied"
    )
    assert actual == {
        doc_id: (len(positions | repeated[doc_id]), len(positions))
        for doc_id, positions in copied.items()
    }


def test_finds_passages_that_meet_similarity_threshold_only_at_longer_lengths(docs_of):
    # All texts and edits are synthetic.
    texts, expected = {}, {}
    for size in (60, 70, 80, 90):
        for case_index, (dropped, added) in enumerate([(2, 2), (0, 3), (12, 12)]):
            source_id = 100 * size + 2 * case_index
            mid = size // 2
            words = plain.generate_text(("long", source_id), size).split()
            edited = [
                *words[: mid - 1],
                *(f"new{n}" for n in range(added)),
                *words[mid - 1 + dropped :],
            ]
            for doc_id, passage in ((source_id, words), (source_id + 1, edited)):
                texts[doc_id] = " ".join(
                    [
                        plain.generate_text(doc_id, 30),
                        *passage,
                        plain.generate_text(-doc_id, 30),
                    ]
                )
            # 45 identical words followed by any five form a 50-word passage with Jaccard similarity 41/51.
            extra = 5 if len(words[mid - 1 + dropped :]) >= 45 else 0
            expected[source_id] = (size + extra, 0, []) if added < 12 else (0, 0, [])
            expected[source_id + 1] = (
                (len(edited) + extra, len(edited) + extra, [source_id])
                if added < 12
                else (0, 0, [])
            )
    stats_df = passages.passage_stats_per_document(docs_of(texts))
    assert (
        collect_by_id(stats_df, "n_repeated", "n_copied", "source_doc_ids") == expected
    )


def compute_recall(spans_by_doc: dict[int, tuple], texts: dict) -> float:
    """Return the word-level recall of the `copied` spans against the brute-force reference."""
    expected = plain.find_copied_words(texts)
    flagged = {
        (doc_id, pos)
        for doc_id, (spans,) in spans_by_doc.items()
        for span in spans
        for pos in range(*span)
    }
    return len(flagged & expected) / len(expected)


def test_recall_on_sample_corpus(result_of, sample):
    assert (
        compute_recall(
            collect_by_id(result_of(queries.repeated_passages, sample), "copied"),
            sample.texts,
        )
        >= 0.98
    )


def test_recall_and_precision_on_repeatedly_edited_and_spliced_texts(docs_of):
    # All texts and edits are synthetic.
    rng = Random(1)
    lines = [plain.generate_text(("line", n), 9 + n) for n in range(10)]
    texts = [
        plain.generate_text("crowd", 150),
        *(" ".join(rng.sample(lines, 6)) for _ in range(60)),
    ]
    for n in range(240):
        words = (texts[0] if n % 3 == 0 else rng.choice(texts)).split()
        for pos in rng.sample(range(len(words)), rng.randrange(7)):
            words[pos : pos + rng.randrange(3)] = [
                f"new{rng.randrange(9)}"
            ] * rng.randrange(3)
        texts.append(" ".join(words))
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    shingles = {
        doc_id: plain.sliding_windows(plain.words(text), 5)
        for doc_id, text in texts.items()
    }
    spans = {doc_id: ([],) for doc_id in texts}
    for row in passages.find_near_duplicate_passages(docs_of(texts)).collect():
        duplicate, source = (
            shingles[row.doc_id][row.start : row.end - 4],
            shingles[row.source_id][row[4] : row[5] - 4],
        )
        min_window_similarity = min(
            map(
                plain.jaccard,
                *(
                    map(frozenset, plain.sliding_windows(side, 46))
                    for side in (duplicate, source)
                ),
            )
        )
        assert (
            0.8
            <= row.similarity
            <= max(min_window_similarity, plain.jaccard(set(duplicate), set(source)))
            and row.source_id < row.doc_id
        )
        spans[row.doc_id][0].append((row.start, row.end))
    assert compute_recall(spans, texts) >= 0.9


def brute_force_passage_matches(texts: dict) -> tuple[set, set, dict]:
    """Return the word locations of near-duplicate passages, those of their sources, and each document's cluster ID."""
    shingle_sets = plain.passages(dict(sorted(texts.items())))
    inverted_index = defaultdict(list)
    duplicates, sources, clusters = set(), set(), {doc_id: doc_id for doc_id in texts}
    for (doc_id, start), shingles in shingle_sets.items():
        for candidate, overlap in Counter(
            chain.from_iterable(map(inverted_index.__getitem__, shingles))
        ).items():
            if 9 * overlap >= 4 * (
                len(shingles) + len(shingle_sets[candidate])
            ) and candidate <= (doc_id, start - 50):
                duplicates.add((doc_id, start))
                sources.add(candidate)
                if len(to_merge := {clusters[doc_id], clusters[candidate[0]]}) > 1:
                    clusters = {
                        n: min(to_merge) if cluster in to_merge else cluster
                        for n, cluster in clusters.items()
                    }
        for shingle in shingles:
            inverted_index[shingle].append((doc_id, start))
    return (
        *(
            {(doc_id, start + n) for doc_id, start in locations for n in range(50)}
            for locations in (duplicates, sources)
        ),
        clusters,
    )


def test_near_duplicate_counts_and_clusters_match_brute_force(docs_of):
    # All texts and edits are synthetic.
    texts = []
    for n in range(300):
        base = plain.generate_text(("at the threshold", n), 50)
        texts += [base, plain.replace_words(base, 5 + n % 40)]
    for n in range(10):
        left = plain.generate_text(("one", n), 25)
        right = plain.generate_text(("other", n), 25)
        long_text = plain.generate_text(("long", n), 90)
        texts += [
            f"{left} {right}",
            f"{right} {left}",
            long_text,
            *[" ".join(long_text.split()[20:70])] * (1 + n % 3),
        ]
        base = plain.generate_text(("two families", n), 50)
        texts += [
            plain.replace_words(base, 10),
            plain.replace_words(base, 22),
            plain.replace_words(base, 34),
            base,
        ]
        period = plain.generate_text(("period", n), 1 + 4 * n).split()
        texts += [
            " ".join(islice(cycle(period), start, stop))
            for start, stop in ((0, 80), (3, 58))
        ]
    texts = dict(enumerate(texts))
    duplicates, sources, clusters = brute_force_passage_matches(texts)
    n_copied, n_repeated = (
        Counter(doc_id for doc_id, _ in words)
        for words in (duplicates, duplicates | sources)
    )
    stats_df = passages.passage_stats_per_document(docs_of(texts))
    assert collect_by_id(stats_df, "n_repeated", "n_copied") == {
        n: (n_repeated[n], n_copied[n]) for n in texts
    }
    assert collect_by_id(stats_df, "class_id") == {n: (clusters[n],) for n in texts}


def test_no_false_negatives_when_edits_move_or_repeat_words(docs_of):
    # All texts and edits are synthetic.
    rng = Random(2)
    lines = [plain.generate_text(("line", n), 9 + n) for n in range(8)]
    texts = [plain.generate_text(("base", n), 60 + n) for n in range(40)]
    texts += [" ".join(rng.choices(lines, k=6)) for _ in range(40)]
    for _ in range(220):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            start, end = sorted(rng.choices(range(len(words) + 1), k=2))
            rotated = words[start:] + words[:start]
            repeated = words[:end] + words[max(start, end - 14) :]
            words = rng.choice(
                [
                    rotated,
                    repeated,
                    words[start // 4 :],
                    [*words[:start], "new", *words[start + end % 3 :]],
                ]
            )
        texts.append(" ".join(words))
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    duplicates, sources, clusters = brute_force_passage_matches(texts)
    n_repeated = Counter(doc_id for doc_id, _ in duplicates | sources)
    actual = collect_by_id(
        passages.passage_stats_per_document(docs_of(texts)),
        "copied",
        "n_repeated",
        "class_id",
    )
    assert duplicates <= {
        (n, pos)
        for n, (spans, *_) in actual.items()
        for span in spans
        for pos in range(*span)
    }
    assert all(
        actual[n][1] >= n_repeated[n] and actual[n][2] == actual[clusters[n]][2]
        for n in texts
    )


def test_full_recall_on_sample_corpus(result_of, sample):
    assert (
        compute_recall(
            collect_by_id(result_of(queries.repeated_passages, sample), "copied"),
            sample.texts,
        )
        == 1
    )


def test_long_periodic_texts_yield_few_windows_and_are_flagged_through_last_word(
    docs_of,
):
    texts = {
        n: " ".join(islice(cycle(plain.generate_text(n, n).split()), 20_000))
        for n in (1, 7, 23, 55, 400)
    }
    actual = collect_by_id(
        passages.passage_stats_per_document(docs_of(texts)), "n_repeated", "copied"
    )
    for period, (n_repeated, ((start, end),)) in actual.items():
        assert n_repeated == end == 20_000 and 50 <= start <= -(-50 // period) * period
    batch = pa.record_batch({"doc_id": [1], "text": [texts[1]]})
    assert (
        sum(map(len, windows.compact_windows(windows.SimilarityConfig(), [batch])))
        < 3000
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=20))
def test_compact_windows_cover_every_interval_exactly_once(values):
    left_bounds, right_bounds = windows.cartesian_extents(values)
    for start in range(len(values)):
        for end in range(start, len(values)):
            covering_windows = [
                i
                for i in range(start, end + 1)
                if left_bounds[i] < start and end < right_bounds[i]
            ]
            assert covering_windows == [
                min(range(start, end + 1), key=values.__getitem__)
            ]


def test_passages_are_compared_without_shuffling_text(docs_of, text_shuffles):
    passage = plain.generate_text("passage", 60)
    matches = passages.find_near_duplicate_passages(
        docs_of({1: passage, 2: passage, 3: plain.generate_text(3, 60)})
    ).collect()
    assert list(map(tuple, matches)) == [(2, 0, 60, 1, 0, 60, 1.0)]
    assert text_shuffles() == 0


def test_stages_far_fewer_rows_than_signatures(spark, docs_of, monkeypatch):
    def write_and_count_rows(writer, path, **options):
        original_write(writer, path, **options)
        staged_row_counts.append(spark.read.parquet(path).count())

    original_write = DataFrameWriter.parquet
    staged_row_counts = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    texts = {
        1: plain.generate_text("long", 20_000),
        2: plain.generate_text("long", 20_000),
        3: plain.generate_text("other", 20_000),
    }
    actual = collect_by_id(
        passages.passage_stats_per_document(docs_of(texts)), "n_copied", "class_id"
    )
    assert actual == {1: (0, 1), 2: (20_000, 1), 3: (0, 3)}
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    assert 20 * max(staged_row_counts) < sum(
        map(len, windows.compact_windows(windows.SimilarityConfig(), [batch]))
    )
