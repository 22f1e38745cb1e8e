"""All addresses, numbers and identifiers in these tests are synthetic."""

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gleanery.llm import personal_data, queries
from tests.llm import plain
from tests.llm.conftest import collect_by_id

FRAGMENTS = [
    *"a_@.+1 -(",
    "b.c",
    "25",
    "256",
    "007",
    "1.2",
    "4111111111111111",
    "5550100",
]


def test_pii_spans_match_reference(result_of, corpus):
    columns = ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    actual = collect_by_id(result_of(queries.personal_data_spans, corpus), *columns)
    assert actual.keys() == corpus.texts.keys()
    for doc_id, (*counts, digest, spans) in actual.items():
        expected = plain.find_pii_spans(corpus.texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in plain.PII_PATTERNS
        ]
        assert digest == plain.sha256(",".join(expected)) and spans.startswith(
            ",".join(expected)
        )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example(
    "a@b.c_d@e.f @g.h@i.j 999.1.1.1.1.1.1.1 +1 (555) 010-0100. 4111 1111-1111 1111"
)
def test_linear_time_rules_match_reference_patterns(text):
    assert [
        ":".join(map(str, span))
        for span in personal_data.find_rule_spans(text.encode())
    ] == plain.find_pii_spans(text)


def test_long_runs_take_linear_time():
    for text in (
        b"a" * 10**6 + b"@",
        b"1" * 10**6,
        b"+1" + b"(" * 10**6,
        b" @a.b" * 10**5,
        b"1" * 9999 + b".1.1.1",
    ):
        assert not list(personal_data.find_rule_spans(text))


def test_long_grouped_digits_yield_one_candidate_in_linear_time():
    digits = b"12 34-56 " * 10**5 + b"7"
    assert list(personal_data._find_spans_and_candidates(b"no. " + digits + b" x")) == [
        ("identifier", 4, 4 + len(digits))
    ]
    assert not list(personal_data._find_spans_and_candidates(b"1- " * 10**5))


def test_redact_bootstraps_identifiers_and_context_patterns(docs_of):
    texts = {n: f"é🙂 reach me at user{n}@example.com" for n in range(4)}
    texts |= {10 + n: f"é🙂 Reach me at: handle_{n}77" for n in range(4)}
    texts |= {20 + n: f"logged in as handle_{n}77" for n in range(4)}
    texts |= {
        30: "logged in as ZX-90210-Q.",
        31: "logged in as nobody",
        32: "order ZX-90210-Q",
    }
    texts |= {40 + n: f"see the 10.0.0.{n}" for n in range(4)} | {
        50: "see the ISO-8601 " + "see the sea " * 20
    }
    redacted = {
        doc_id: text
        for doc_id, (text,) in collect_by_id(
            personal_data.redact(docs_of(texts)), "text"
        ).items()
    }
    assert redacted == texts | {
        **{n: "é🙂 reach me at [EMAIL]" for n in range(4)},
        **{10 + n: "é🙂 Reach me at: [IDENTIFIER]" for n in range(4)},
        **{20 + n: "logged in as [IDENTIFIER]" for n in range(4)},
        30: "logged in as [IDENTIFIER].",
        **{40 + n: "see the [IP]" for n in range(4)},
    }


def test_bootstrapping_iterates_until_convergence(docs_of):
    contexts = [f"cue{letter} says" for letter in "abcdefg"]
    identifiers = [
        [f"user{n}@example.com" for n in range(3)],
        *([f"id-{step}-{n}00" for n in range(3)] for step in range(7)),
    ]
    texts = dict(
        enumerate(
            f"{context} {value}"
            for step, context in enumerate(contexts)
            for value in identifiers[step] + identifiers[step + 1]
        )
    )
    redacted = personal_data.redact(
        docs_of(texts).withColumn("n_chars", lit("a clash"))
    ).collect()
    assert (
        all(row.text.endswith("]") and row.n_chars == "a clash" for row in redacted)
        and len(redacted) == 42
    )


def test_detects_unknown_identifier_formats_from_context(sample, docs_of):
    contexts = ("reach me at", "account holder", "signed in as")
    texts = dict(sample.texts)
    expected = {}
    for n, doc_id in enumerate(sorted(texts)[::5]):
        identifier = (f"handle_{n:03d}x", f"KD-{n:05d}/Q", f"(020) {n:04d} 7946")[
            n % 7 % 3
        ]
        texts[doc_id] = (
            f"{contexts[n % 3]} {identifier if n % 4 else f'user{n}@example.com'} today. {texts[doc_id]}"
        )
        if n % 4:
            expected[doc_id] = [
                (
                    "identifier",
                    len(contexts[n % 3]) + 1,
                    len(contexts[n % 3]) + 1 + len(identifier),
                )
            ]
    spans_by_doc = collect_by_id(
        personal_data.find_personal_data(docs_of(texts)), "spans"
    )
    identifier_spans = {
        doc_id: [span for span in spans if span.kind == "identifier"]
        for doc_id, (spans,) in spans_by_doc.items()
    }
    assert {
        doc_id: spans for doc_id, spans in identifier_spans.items() if spans
    } == expected
