"""Tests for the pipeline stages from raw documents to packed sequences, end to end and in isolation."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contentrec.llm.fill_in_middle import fill_in_middle, frame_documents
from contentrec.llm.jaccard import jaccard_components
from contentrec.llm.language_model import TrainingSettings, train_and_score
from contentrec.llm.packing import pack_sequences
from contentrec.llm.queries import production_mix
from contentrec.llm.secret_scan import find_secrets
from contentrec.llm.sharding import shuffle_into_shards
from contentrec.llm.substring_dedup import remove_repeated_passages
from contentrec.llm.tiered_packing import pack_tiered_sequences
from contentrec.sources.scratch import materialize
from tests.llm.support import (
    document,
    frame,
    make_edge_case_documents,
    records,
    read_shared_table,
    words,
)
from tests.support import get_data_dir, rows


def test_pipeline_applies_every_stage(spark):
    data_dir = get_data_dir("sf0.001")
    documents = {row["doc_id"]: row for row in read_shared_table("documents")}
    long_text = max(
        (row["text"] for row in documents.values()),
        key=lambda text: len(set(words(text))),
    )
    # The password is a dummy test value.
    injected_docs = [
        document(500, f"{long_text} one more"),
        document(501, f"{long_text[:400]} password=made-up-value"),
    ]
    df = frame(
        spark, [*documents.values(), *injected_docs, *make_edge_case_documents()]
    )
    input_dtypes, outputs = df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, data_dir))
        outputs[name] = records(df)

    cleaning_outputs = list(outputs.values())[:3]
    language_filtered, deduplicated, redacted = (
        {row["doc_id"]: row["text"] for row in stage_rows}
        for stage_rows in cleaning_outputs
    )
    assert (
        not {9000, 9001, 9002} & set(language_filtered)
        and len(set(documents) - set(language_filtered)) <= 2
    )
    assert (
        500 in language_filtered
        and 500 not in deduplicated
        and len(set(deduplicated.values())) == len(deduplicated)
    )
    assert (
        set(redacted) == set(deduplicated)
        and redacted[501] == f"{long_text[:400]} [REDACTED]"
    )
    words_before_mix, words_after_mix = (
        sum(len(words(row["text"])) for row in outputs[name])
        for name in ("secret_scan", "source_mixing")
    )
    assert (
        words_after_mix
        == pytest.approx(1.5 * words_before_mix, abs=30)
        == sum(row["n_words"] for row in outputs["packing"])
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark):
    df = frame(spark, make_edge_case_documents())
    total_words = sum(len(words(row["text"])) for row in make_edge_case_documents())
    deduplicated_df, redacted_df, mixed_df, packed_df = (
        stage(spark, df, "") for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert deduplicated_df.dtypes == redacted_df.dtypes == mixed_df.dtypes == df.dtypes
    assert rows(deduplicated_df, "doc_id") == sorted(
        zip([-7, *range(9000, 9006), 9005, None]), key=repr
    )
    assert rows(redacted_df) == rows(df)
    assert sum(len(words(text)) for (text,) in rows(mixed_df, "text")) == pytest.approx(
        1.5 * total_words, abs=4
    )
    assert sum(n_words for (n_words,) in rows(packed_df, "n_words")) == total_words


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(
    spark, caplog
):
    df = frame(
        spark,
        [
            document(doc_id, text, lang=None)
            for doc_id, text in enumerate(["a b", "é", "12", "", None])
        ],
    )
    assert rows(corpus_pipeline.keep_clear_languages(spark, df, "")) == rows(
        df.filter("doc_id < 2")
    )
    assert "no document has a language" in caplog.text


def test_redact_updates_n_chars_only_for_modified_texts(spark):
    # The password is a dummy test value.
    df = frame(spark, [document(1, "é password=made-up-value"), document(2, "clean")])
    redacted_df = corpus_pipeline.redact(spark, df.withColumn("n_chars", F.lit(99)), "")
    assert rows(redacted_df, "text", "n_chars") == [("clean", 99), ("é [REDACTED]", 12)]


def test_string_ids_are_preserved_or_fail_fast(spark):
    df = frame(spark, [document(1, "some words")]).withColumn("doc_id", F.lit("key"))
    integer_id_transforms = (
        find_secrets,
        jaccard_components,
        production_mix,
        remove_repeated_passages,
    )
    for transform in (*integer_id_transforms, lambda df: shuffle_into_shards(df, 2)):
        with pytest.raises(TypeError, match="must be an integer"):
            transform(df)
    assert (
        rows(pack_sequences(df), "doc_ids")
        == rows(pack_tiered_sequences(df, 1), "pieces.doc_id")
        == [(["key"],)]
    )
    _, scores_df = train_and_score(
        df, F.lit(True), TrainingSettings(updates=1, table_bits=14)
    )
    assert (
        rows(scores_df, "doc_id")
        == rows(fill_in_middle(frame_documents(df)), "doc_id")
        == [("key",)]
    )
