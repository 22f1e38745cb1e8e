import pytest
from pyspark.sql.functions import col, lit, nullif

from gleanery.llm import filter_audit, queries
from tests.comparing import normalized_rows
from tests.llm import plain
from tests.llm.conftest import collect_by_id


def test_audit_matches_sequential_filtering_for_every_permutation(result_of, corpus):
    docs = corpus.rows("documents")
    labels = corpus.rows("labels")
    failed = plain.get_failed_filters(corpus.texts)
    labelled_id_sets = [
        {doc_id for doc_id, row in labels.items() if row[flag] == 1}
        for flag in ("quality", "toxic")
    ]
    expected = []
    for lang in {row["lang"] or "" for row in docs.values()}:
        lang_failures = {
            doc_id: failed[doc_id]
            for doc_id, row in docs.items()
            if (row["lang"] or "") == lang
        }
        expected += [
            (lang, *row)
            for row in plain.compute_filter_steps(
                lang_failures, "ABCDE", *labelled_id_sets
            )
        ]
    assert sorted(
        normalized_rows(result_of(queries.filter_interactions, corpus))
    ) == sorted(expected)


def test_filters_match_reference_at_threshold_boundaries(docs_of):
    def make_text(num_words: int, num_distinct: int) -> str:
        return "\v".join(f"w{n % num_distinct}" for n in range(num_words))

    texts = [
        make_text(199, 199),
        make_text(200, 100),
        make_text(200, 99),
        make_text(199, 199) + " joined",
        "a A a A a",
    ]
    texts += ["ABC" + "🙂" * 97, "ABC" + "🙂" * 96, "ÀÉÎ", *"#$%&*|@", None, "", " "]
    texts = dict(enumerate(texts))
    filters = filter_audit.standard_filters()
    flagged_df = filter_audit.compute_text_metrics(
        docs_of(texts), part=lit(None)
    ).withColumns(filters)
    expected = {
        doc_id: ("", *(name in failed for name in filters))
        for doc_id, failed in plain.get_failed_filters(texts).items()
    }
    assert collect_by_id(flagged_df, "part", *filters) == expected


def test_duplicate_fails_even_if_original_is_removed_in_another_group(docs_of):
    docs_df = docs_of({n: "short" for n in range(300)}).repartition(4)
    metrics_df = filter_audit.compute_text_metrics(docs_df, part=col("doc_id") > 0)
    audit_df = filter_audit.audit_filter_interactions(
        metrics_df, filter_audit.standard_filters()
    )
    first_steps_df = audit_df.where("filter_order = 'EABCD' AND step = 1").select(
        "part", "kept", "removed"
    )
    assert sorted(normalized_rows(first_steps_df)) == [
        ("false", 1, 0),
        ("true", 0, 299),
    ]


@pytest.mark.parametrize("names", ["x", "xyz"])
def test_audits_custom_filters_and_treats_null_as_passing(spark, names):
    divisors = dict(zip(names, (2, 3, 5)))
    input_df = spark.range(61).select(
        nullif("id", lit(0)).alias("n"), lit("all").alias("part")
    )
    audit_df = filter_audit.audit_filter_interactions(
        input_df, {name: col("n") % divisor == 0 for name, divisor in divisors.items()}
    )
    failed = {
        n: {name for name, divisor in divisors.items() if n and n % divisor == 0}
        for n in range(61)
    }
    assert sorted(normalized_rows(audit_df.drop("part"))) == sorted(
        plain.compute_filter_steps(failed, names)
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit_filter_interactions(
            spark.range(1), dict.fromkeys("abcdefghi", lit(True))
        )
