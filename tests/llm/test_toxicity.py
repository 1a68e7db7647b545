"""Tests for weakly supervised toxicity scoring. The abusive texts and slur "zorg" are synthetic."""

import numpy as np
import pytest

from flightloom.llm import queries
from flightloom.llm.label_model import UNKNOWN, fit_label_model
from flightloom.llm.toxicity import train_toxicity_model, score_toxicity
from tests.helpers import create_df, read_table_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_diverse_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def predict_labels(spark, model, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    scored_rows = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    return [row.predicted for row in scored_rows]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(100_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.3], [0.02, 0.05, 0.01, 0.15, 0.3]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(votes)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.full(len(counts), UNKNOWN), counts)

    assert model.accuracies == pytest.approx(
        [toxic[fired].mean() for fired in votes.T], abs=0.04
    )
    correlated_voter = model.correlations.argmax()
    assert {correlated_voter, model.parents[correlated_voter]} == {
        3,
        5,
    } and model.correlations[correlated_voter] > 0.8
    baseline_accuracy = max(
        ((votes.sum(axis=1) >= n) == toxic).mean() for n in range(7)
    )
    assert ((model.posterior(votes) > 0.5) == toxic).mean() > baseline_accuracy


def test_held_out_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.toxic_documents(spark, data_dir).where("held_out").collect()
    pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.doc_id in true_labels
    ]
    predicted, toxic = np.array(pairs).T
    assert predicted[toxic == 1].mean() > 0.85 and toxic[predicted == 1].mean() > 0.9


def test_trains_from_seed_labelling_functions_without_labels(spark, rng):
    abuse = " Shut up, you stupid idiot."
    train_texts = [
        generate_diverse_text(rng, 40) + abuse * (n % 8 == 0) for n in range(400)
    ]
    model = train_toxicity_model(
        create_documents_df(spark, [*train_texts, *EDGE_CASE_TEXTS]),
        create_df(spark, LABEL_SCHEMA, []),
    )
    test_texts = [
        *EDGE_CASE_TEXTS,
        generate_diverse_text(rng, 40),
        abuse + generate_diverse_text(rng, 40),
        generate_diverse_text(rng, 20_000) + abuse * 200,
    ]
    assert predict_labels(spark, model, test_texts) == [0] * (len(test_texts) - 2) + [
        1,
        1,
    ]


def test_mines_unknown_slur_from_few_labels(spark, rng):
    def generate_toxic_text():
        return " ".join(
            [
                generate_diverse_text(rng, 60),
                *(f"zorg{generate_diverse_text(rng, 1)}" for _ in range(3)),
            ]
        )

    docs_df = create_documents_df(
        spark,
        [
            generate_toxic_text() if n % 10 == 0 else generate_diverse_text(rng, 60)
            for n in range(500)
        ],
    )
    docs_df = docs_df.union(docs_df.where("doc_id < 5")).union(
        create_df(spark, DOCUMENT_SCHEMA, [(None, "no id")])
    )
    labels = [(n, int(n % 10 == 0)) for n in range(80)] + [
        (0, 0),
        (90, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels)),
    )
    assert model.voters[-1].name == "zorg-" and model.label_model.accuracies[-1] > 0.9
    assert predict_labels(
        spark,
        model,
        [generate_toxic_text(), f"{generate_diverse_text(rng, 600)} zorgle"],
    ) == [1, 0]


def test_model_trained_on_empty_corpus_flags_nothing(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert predict_labels(spark, model, ["anything", None]) == [0, 0]
    assert predict_labels(spark, model, []) == []
