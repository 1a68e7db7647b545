"""Tests for language identification. The small test cases use synthetic languages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm import queries
from flightloom.llm.language import (
    Language,
    identify_languages,
    filter_known_languages,
    train_language_models,
)
from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    read_table_rows,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_diverse_text,
    with_conflicting_columns,
)

SYLLABLES = {"north": ["kra", "sto", "vik", "ørn"], "south": ["la", "mi", "ño", "sta"]}


@pytest.fixture
def languages(spark, rng):
    doc_counts = {"north": 300, "south": 3}
    rows = [
        (generate_diverse_text(rng, 50, SYLLABLES[lang]), lang)
        for lang, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [("unlabelled", None), (None, "north"), ("123", "digits")]
    return train_language_models(create_df(spark, "text string, lang string", rows))


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=100)
)
def test_automaton_finds_longest_matches(sample, text):
    num_phrases, phrase = 0, ""
    for char in text:
        phrase += char
        if phrase not in sample:
            num_phrases, phrase = num_phrases + 1, ""
    input_bytes = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    assert Language.from_sample("x", 1.0, sample.encode()).ended_phrases(
        input_bytes
    ) == [num_phrases]


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(held_out_correct) > 300 and sum(held_out_correct) >= 0.98 * len(
        held_out_correct
    )


def test_uses_full_text_and_can_predict_underrepresented_language(
    spark, rng, languages, capsys
):
    north_text = generate_diverse_text(rng, 9000, SYLLABLES["north"])
    south_text = generate_diverse_text(rng, 30_000, SYLLABLES["south"])
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, f"{north_text} {south_text}"), (1, north_text)]
    )
    predictions_df = identify_languages(docs_df, languages)
    assert [language.name for language in languages] == ["north", "south"]
    expected_scores = {
        "south": len(south_text.encode()) / len((north_text + south_text).encode()),
        "north": 1.0,
    }
    assert dict(predictions_df.select("lang_pred", "score").collect()) == pytest.approx(
        expected_scores, abs=0.001
    )
    assert "Exchange" not in get_physical_plan(predictions_df, capsys)


def test_handles_edge_case_texts(spark, languages):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, "Совсем другой язык", "KRASTO, vikørn!"]
        )
    )
    rows = identify_languages(docs_df, languages).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)] == [
        0,
        1,
        2,
        4,
    ]
    assert (
        rows[-2].score < 0.01
        and rows[-1].lang_pred == "north"
        and rows[-1]["a.b"] == "a.b"
    )
    filtered_df = filter_known_languages(
        docs_df.where("doc_id NOT IN (3, 7)"), languages
    )
    assert_rows_equal(
        filtered_df, [(len(rows) - 1, "KRASTO, vikørn!", *CONFLICTING_COLUMNS)]
    )


def test_handles_empty_training_set(spark):
    languages = train_language_models(create_df(spark, "text string, lang string", []))
    docs_df = create_documents_df(spark, ["words", "1", None])
    assert_rows_equal(
        identify_languages(docs_df, languages).select("lang_pred", "score"),
        [("und", 0)] * 3,
    )
    assert_rows_equal(filter_known_languages(docs_df, languages), [(0, "words")])
