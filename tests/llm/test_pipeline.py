"""Test the pipeline from raw documents to packed sequences on synthetic low-quality and duplicate texts."""

import pyarrow as pa
import pytest

import corpus_pipeline
from scorehall.sources.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_docs_table,
    replace_random_words,
    prose,
    write_table,
)


def test_each_stage_drops_expected_documents(spark, tmp_path, monkeypatch):
    rows = [
        (0, prose(0, 400), "en"),
        (1, prose(1, language="de"), "de"),
        (2, prose(2, 30_000), None),
        (3, replace_random_words(prose(0, 400), 0, 1), "en"),
        (4, prose(1, language="de"), "de"),
        (5, prose(5).replace(" ", " ### "), "en"),
        (6, "12 345 " * 30, "en"),
        (7, None, "en"),
        (8, "", None),
        (1, prose(1, language="de"), "de"),
    ]
    ids, texts, langs = zip(*rows)
    table = create_docs_table(texts, ids, langs)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array([name, None] * 5))
    stage_outputs = []

    def capture_output(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", capture_output)
    pieces_df = corpus_pipeline.run(spark, write_table(tmp_path, "documents", table))
    input_rows = [tuple(row.values()) for row in table.to_pylist()]
    for output_df, expected_ids in zip(
        stage_outputs, ([0, 1, 1, 2, 3, 4, 5], [0, 1, 1, 2, 3, 4], [0, 1, 2])
    ):
        assert output_df.columns == table.column_names
        assert collect_sorted_rows(output_df) == [
            input_rows[doc_id] for doc_id in expected_ids
        ]
    token_counts_df = pieces_df.groupBy("doc_id", "doc_tokens").sum("length")
    assert [
        (doc_id, n_tokens == n_packed)
        for doc_id, n_tokens, n_packed in collect_sorted_rows(token_counts_df)
    ] == [(doc_id, True) for doc_id in range(3)]


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("language_id", [None, 1, 1]),
        ("quality_rules", [None, 1, 1]),
        ("minhash_near_dedup", [None, 1, 2, 3, 4]),
        ("packing", [None, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, kept_ids
):
    text = prose(0, 100)
    ids = [None, 1, 1, 2, 3, 4, 5]
    texts = [text, text, text, None, None, "", ""]
    docs_df = spark.createDataFrame(
        create_docs_table(texts, ids, [None, "en", "en", "en", None, "en", None])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    ] == kept_ids


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", create_docs_table([]))
    ).isEmpty()
