from collections import defaultdict

from pyspark.sql.functions import sha2, size

from gleanery.llm import queries, repeat_tree, repeats
from tests.comparing import normalized_rows
from tests.llm import plain
from tests.llm.conftest import collect_by_id
from tests.plain.basics import group_by


def test_repeat_removal_matches_sliding_window_reference(result_of, corpus):
    actual = collect_by_id(
        result_of(queries.verbatim_repeats, corpus),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == plain.find_verbatim_repeats(corpus.texts)


def test_repeat_groups_are_maximal_and_cover_removed_bytes(result_of, corpus):
    texts = {doc_id: (text or "").encode() for doc_id, text in corpus.texts.items()}
    coverage_masks = {doc_id: bytearray(len(text)) for doc_id, text in texts.items()}
    occurrences_df = repeat_tree.expand_occurrences(
        result_of(queries.maximal_repeats, corpus)
    )
    for (_, length), rows in group_by(
        normalized_rows(occurrences_df), lambda row: row[:2]
    ).items():
        contexts = [
            (
                texts[doc_id][start : start + length],
                texts[doc_id][start - 1 : start],
                texts[doc_id][start + length :][:1],
            )
            for *_, doc_id, start in rows
        ]
        substrings, preceding_bytes, following_bytes = map(set, zip(*contexts))
        assert len(substrings) == 1 < len(rows) == len(set(rows))
        assert all(
            len(adjacent) > 1 or b"" in adjacent
            for adjacent in (preceding_bytes, following_bytes)
        )
        for *_, doc_id, start in rows:
            coverage_masks[doc_id][start : start + length] = b"\1" * length
    removed_counts = {
        doc_id: row[1]
        for doc_id, row in plain.find_verbatim_repeats(corpus.texts).items()
    }
    assert {
        doc_id: sum(mask) for doc_id, mask in coverage_masks.items()
    } == removed_counts


def test_repeat_groups_contain_all_occurrences_of_maximal_repeats(docs_of):
    texts = {n: plain.generate_text(n, 20, "ab").replace(" ", "") for n in range(14)}
    texts |= {
        20: texts[0],
        21: texts[1][10:60],
        22: "ab" * 20,
        23: "c" * 30,
        24: texts[0][:40] + "c" + texts[0][41:],
    }
    groups = defaultdict(set)
    for row in repeat_tree.find_repeat_groups(
        docs_of(texts), repeats.RepeatLimits(length=12)
    ).collect():
        assert (row.doc_id, row.start) not in groups[row.group_id, row.length]
        groups[row.group_id, row.length].add((row.doc_id, row.start))
    assert {
        (length, frozenset(occurrences)) for (_, length), occurrences in groups.items()
    } == plain.find_maximal_repeats(texts, 12)


def test_bounded_context_and_bucket_splitting_preserve_repeat_groups(docs_of):
    # All texts, including the edited copy, are synthetic.
    base = plain.generate_text("base", 40)
    line = plain.generate_text("line", 5)
    texts = {
        n: plain.generate_text(n, 2, "ab") + line + plain.generate_text(-n, 2, "ab")
        for n in range(1, 9)
    }
    texts |= {
        20: base,
        21: base,
        22: base[30:170],
        23: plain.replace_words(base, 20),
        24: "z" * 40,
    }
    texts |= {
        30
        + n: f"{n}{plain.generate_text('left', 6)}{line}{plain.generate_text('right', 6)}{n}"
        for n in range(2)
    }
    groups = defaultdict(list)
    for row in repeat_tree.find_repeat_groups(
        docs_of(texts), repeats.RepeatLimits(length=12, reach=32, crowd=3)
    ).collect():
        groups[row.group_id, row.length].append((row.doc_id, row.start))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = sorted(
        (length, sorted(occurrences))
        for length, occurrences in plain.find_maximal_repeats(encoded, 12)
    )
    assert (
        sorted(
            (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
        )
        == expected
    )


def test_repeats_can_start_and_end_inside_multibyte_characters(docs_of):
    texts = {n: plain.generate_text(n, 8, "éèũ").replace(" ", "") for n in range(10)}
    groups = group_by(
        normalized_rows(
            repeat_tree.find_repeat_groups(
                docs_of(texts), repeats.RepeatLimits(length=7)
            )
        ),
        lambda row: row[:2],
    )
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = sorted(
        (length, sorted(occurrences))
        for length, occurrences in plain.find_maximal_repeats(encoded, 7)
    )
    assert (
        sorted(
            (length, sorted(row[2:] for row in rows))
            for (_, length), rows in groups.items()
        )
        == expected
    )


def test_long_periodic_text_yields_one_family_with_one_row_per_period(docs_of):
    rows = normalized_rows(
        repeat_tree.find_repeat_families(docs_of({1: "word " * 20_000}))
    )
    assert len({family_id for family_id, *_ in rows}) == 1
    expected = [(start, min(100_000 - start, 99_995)) for start in range(0, 99_801, 5)]
    assert sorted((start, length) for _, length, _, start in rows) == expected


def test_repeat_removal_matches_reference_with_bounded_context_and_bucket_splitting(
    docs_of,
):
    base = plain.generate_text("base", 150)
    passage = plain.generate_text("passage", 9)
    texts = {n: plain.replace_words(base, 3 * n, 149 - n) for n in range(30)}
    texts |= {
        100
        + n: plain.generate_text(n, 6, "ab")
        + passage
        + plain.generate_text(-n, 6, "ab")
        for n in range(90)
    }
    texts |= {200 + n: plain.generate_text("pair", 200)[17 * n :] for n in range(3)} | {
        300: "z" * 500
    }
    result_df = repeats.remove_repeats(
        docs_of(texts), repeats.RepeatLimits(length=48, reach=64, crowd=3)
    )
    digests_df = result_df.select(
        "doc_id", size("spans").alias("n"), sha2("kept", 256).alias("digest")
    )
    assert collect_by_id(digests_df, "n", "digest") == {
        doc_id: row[2:]
        for doc_id, row in plain.find_verbatim_repeats(texts, 48).items()
    }


def test_skips_intervals_that_are_not_left_maximal():
    lcp = [9, 5, 0, 7]
    assert list(repeats.maximal_intervals(lcp, [1, 1, 2, 3, 3])) == [(0, 3, 5)]
    assert list(repeats.maximal_intervals(lcp, [1, 2, 2, None, None])) == [
        (0, 2, 9),
        (0, 3, 5),
        (3, 5, 7),
    ]


def test_long_single_byte_run_yields_one_span(docs_of):
    row = repeats.remove_repeats(docs_of({1: f"<{'a' * 300_000}>"})).first()
    assert (list(map(tuple, row.spans)), row.kept) == ([(1, 300_001)], b"<>")


def test_find_repeat_families_does_not_shuffle_text(docs_of, text_shuffles):
    passage = plain.generate_text("passage", 60)
    rows = normalized_rows(
        repeat_tree.find_repeat_families(
            docs_of({1: f"<{passage}>", 2: passage, 3: plain.generate_text(3, 60)})
        )
    )
    assert sorted(row[1:] for row in rows) == [
        (len(passage.encode()), 1, 1),
        (len(passage.encode()), 2, 0),
    ]
    assert text_shuffles() == 0
