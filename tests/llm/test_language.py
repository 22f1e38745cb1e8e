import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from gleanery.errors import DataQualityError
from gleanery.llm import language, queries
from gleanery.llm.corpus import read
from tests.llm import plain
from tests.llm.conftest import collect_by_id


def test_predicts_language_of_held_out_documents(spark, result_of, sample):
    predictions = collect_by_id(
        result_of(queries.document_languages, sample), "held_out", "lang_pred", "score"
    )
    labels = collect_by_id(read(spark, sample.folder, "documents"), "lang")
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row[0]} == set(held_out)
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id][0] for doc_id in held_out])
        >= 0.98
    )


def test_only_texts_without_letters_are_undetermined(result_of, awkward, empty):
    predictions = collect_by_id(
        result_of(queries.document_languages, awkward), "lang_pred", "score"
    )
    assert predictions.keys() == awkward.texts.keys()
    for doc_id, (lang, score) in predictions.items():
        has_letter = any(map(str.isalpha, awkward.texts[doc_id] or ""))
        assert (
            (lang == "xx" and 0 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert result_of(queries.document_languages, empty).collect() == []


def test_bloom_filter_false_positives_do_not_bias_predictions(table):
    alphabets = {
        f"l{n}": "".join(chr(0x430 + 3 * n + offset) for offset in range(3))
        for n in range(10)
    }
    alphabets["crowded"] = "abcdefghijklmnopqrstuvwxyz"
    labelled_df = table(
        [
            (plain.generate_text(0, 3000, alphabet), lang)
            for lang, alphabet in alphabets.items()
        ],
        "text lang",
    )
    filters = language.train(labelled_df, false_positive_rate=0.75)
    assert 0.3 < filters.false_positive_rates().max() <= 0.75
    with pytest.raises(DataQualityError, match="most_bytes"):
        language.train(labelled_df, most_bytes=filters.planes.nbytes)

    unseen = [
        (lang, plain.generate_text(1, 400, alphabet))
        for lang, alphabet in (alphabets | {"unknown": "कखगघचछजझटठडढ"}).items()
    ]
    predictions = dict(
        table(unseen, "lang text")
        .select("lang", language.predict(filters, col("text")))
        .collect()
    )
    assert predictions.pop("unknown").score < 0.2
    assert all(prediction.lang == lang for lang, prediction in predictions.items())


def test_bloom_filters_match_exact_sets_without_false_positives(table):
    alphabets = {"one": "abcdé", "two": "cdéfg", "three": "afgh"}
    labelled = [
        (plain.generate_text(lang, 500, alphabet).title(), lang)
        for lang, alphabet in alphabets.items()
    ]
    texts = [
        plain.generate_text(n, 1 + n, "abcdéfgh"[n % 5 :][:4]) + ", 12 AB"
        for n in range(40)
    ]
    filters = language.train(
        table(labelled, "text lang"), least_rate=5e-4, false_positive_rate=1e-9
    )
    predictions = dict(
        table(zip(texts), "text")
        .select("text", language.predict(filters, col("text")))
        .collect()
    )
    for text, shares in zip(
        texts, plain.compute_language_shares(labelled, texts, least_rate=5e-4)
    ):
        assert (
            shares[predictions[text].lang]
            == max(shares.values())
            == pytest.approx(predictions[text].score)
        )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, result_of, sample, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = read(spark, sample.folder, "documents").withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    baseline_df = result_of(queries.document_languages, sample)
    mislabelled_df = queries.document_languages(spark, str(tmp_path))
    assert collect_by_id(mislabelled_df, "lang_pred", "score") == collect_by_id(
        baseline_df, "lang_pred", "score"
    )


def test_keeps_all_texts_with_letters_when_lang_column_is_missing(docs_of):
    docs_df = docs_of({1: "some words", 2: "12", 3: None})
    assert collect_by_id(
        language.filter_known_languages(docs_df, language.train(docs_df))
    ) == {1: ()}
