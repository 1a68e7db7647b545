"""Run the five pipeline stages in order, checking each against a reference on the same input."""

import pytest

import corpus_pipeline
from flightloom.sources.tables import load_table
from tests.helpers import create_df, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    reference_novel_words,
    with_conflicting_columns,
    words_of,
)


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path):
    docs_df = load_table(spark, data_dir, "documents")
    edge_case_rows = [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.limit(2)).union(
            create_df(spark, docs_df.schema, edge_case_rows)
        )
    )
    expected_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    filtered, doc_deduped, span_deduped, decontaminated = (
        {row.doc_id: row.text for row in rows} for rows in results[:4]
    )

    assert len(filtered.keys() & range(200)) >= 199
    assert filtered.keys().isdisjoint([1000, 1001, 1002, 1004])
    assert doc_deduped == {
        group_id: filtered[group_id] for *_, group_id in reference_components(filtered)
    }
    assert len(results[1]) == len(doc_deduped) < len(filtered)
    expected = {
        doc_id: words
        for doc_id, words in reference_novel_words(doc_deduped).items()
        if words
    }
    assert {doc_id: words_of(text) for doc_id, text in span_deduped.items()} == expected
    assert span_deduped != doc_deduped
    assert all(row.n_chars == len(row.text) for row in results[2])
    benchmark_texts = [item["text"] for item in read_table_rows(data_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in span_deduped.items()
        if any(item in text for item in benchmark_texts)
    }
    assert contaminated_ids
    assert decontaminated == {
        doc_id: text
        for doc_id, text in span_deduped.items()
        if doc_id not in contaminated_ids
    }
    assert {piece.doc_id for piece in results[4]} == decontaminated.keys()


def test_handles_empty_corpus(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
