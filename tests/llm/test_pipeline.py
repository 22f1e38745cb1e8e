import corpus_pipeline
from gleanery.llm.corpus import read
from gleanery.session import stage
from tests.llm import plain
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES, collect_by_id, write_corpus


def test_each_stage_drops_or_redacts_expected_rows_and_preserves_columns(
    spark, tmp_path, no_broadcast
):
    benchmark_item = plain.generate_text("item", 30)
    clean = {n: plain.generate_text(n, 200) for n in range(1, 21)}
    # The email address and phone number are synthetic.
    with_pii = {
        50: f"{plain.generate_text(50, 80)} é jo.1@example.com, +1 555 010 0100"
    }
    low_quality = {
        30: None,
        31: "",
        32: "12 + 34",
        35: plain.generate_text(35, 100, "कखगघचछ"),
    }
    duplicates = {41: clean[1], 42: clean[2].title().replace("É", "é") + "\n"}
    contaminated = {46: f"{plain.generate_text(46, 90)} {benchmark_item}"}
    extra_rows = [(None, clean[3], "xx"), (4, clean[4], "xx")]
    corpus = write_corpus(
        tmp_path,
        clean | with_pii | low_quality | duplicates | contaminated,
        [(1, benchmark_item)],
        extra_rows,
    )

    docs_df, expected = read(spark, corpus.folder, "documents"), dict(corpus.texts)
    stage_changes = [
        (low_quality, {}),
        (duplicates, {}),
        (contaminated, {}),
        ({}, {50: f"{plain.generate_text(50, 80)} é [EMAIL], [PHONE]"}),
    ]
    for (name, transform), (dropped, updated) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        transform(spark, docs_df, corpus.folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        } | updated
        assert output_df.dtypes == docs_df.dtypes
        assert collect_by_id(
            output_df, "text", *map("`{}`".format, CONFLICTING_COLUMN_NAMES)
        ) == {
            doc_id: (text, *CONFLICTING_COLUMN_NAMES)
            for doc_id, text in expected.items()
        }
        docs_df = output_df
    packed_df = stage(corpus_pipeline.pack_sequences(spark, docs_df, corpus.folder))
    assert {row.doc_id for row in packed_df.collect()} == expected.keys()


def test_pipeline_packs_first_document_of_each_group_unless_contaminated(
    result_of, sample
):
    components = plain.find_connected_components(
        {doc_id: plain.compute_simhash(text) for doc_id, text in sample.texts.items()}
    )
    overlap = plain.compute_benchmark_overlap(sample.texts, sample.items)
    packed_ids = {
        row.doc_id
        for row in result_of(corpus_pipeline.run, sample).select("doc_id").collect()
    }
    assert packed_ids == {
        doc_id for doc_id in components.values() if not overlap[doc_id][-1]
    }


def test_edge_case_and_long_texts_are_not_truncated(
    spark, awkward, tmp_path, tokenizer
):
    corpus = write_corpus(tmp_path, awkward.texts)
    token_counts = collect_by_id(
        corpus_pipeline.run(spark, corpus.folder).groupBy("doc_id").sum("length"),
        "sum(length)",
    )
    assert (
        max(corpus.texts, key=lambda doc_id: len(corpus.texts[doc_id] or ""))
        in token_counts
    )
    assert token_counts == {
        doc_id: (len(tokenizer.encode(corpus.texts[doc_id])) + 1,)
        for doc_id in token_counts
    }


def test_empty_corpus_returns_no_rows(result_of, empty):
    assert result_of(corpus_pipeline.run, empty).collect() == []
