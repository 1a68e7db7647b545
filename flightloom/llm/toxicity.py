"""Toxicity scoring with weak supervision (Ratner et al., 2017).

Lexicon and regex voters (labelling functions) vote on every document. A label model estimates the
voters' accuracies and correlations from those votes, and assigns each document a probability of
being toxic. A linear classifier is trained on these soft labels. Its features are a text's words
and each voter's match strength, so it gives a graded score where voters can only fire or abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    from_binary_array,
    offsets_to_row_indices,
    mark_run_starts,
    to_binary_array,
)
from flightloom.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from flightloom.llm.runtime import (
    ColumnBatch,
    hash_fraction,
    interim_tables,
    map_texts,
    make_text_udf,
)
from flightloom.llm.voters import (
    MAX_MINED_STEMS,
    SEED_VOTERS,
    Voter,
    cast_votes,
    mine_voters,
)
from flightloom.llm.words import extract_normalised_words

# The label model is fitted on counts of vote patterns, of which there are at most 2 ** MAX_VOTERS.
MAX_VOTERS = 22

_WORD_FEATURES = 1 << 15
_SATURATION_RATE = 0.02
_VOTER_PENALTY = 0.02
_WORD_PENALTY = 2.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class _Features:
    """Per-text features: dense voter features and a sparse unit vector of distinct hashed words."""

    voters: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, voters: Sequence[Voter]) -> "_Features":
        words, _ = extract_normalised_words(texts)
        votes, match_counts = cast_votes(texts, words, voters)
        strength = np.minimum(
            match_counts / np.maximum(_SATURATION_RATE * words.counts, 2)[:, None], 1
        )
        feature_indices = (words.hashes() % np.uint64(_WORD_FEATURES)).view(np.int64)
        flat_indices = np.sort(
            offsets_to_row_indices(words.bounds) * _WORD_FEATURES + feature_indices
        )
        row_indices, feature_indices = np.divmod(
            flat_indices[mark_run_starts(flat_indices)], _WORD_FEATURES
        )
        return cls(
            np.hstack([votes, strength, np.ones((len(texts), 1))]),
            feature_indices.astype(np.uint16),
            np.searchsorted(row_indices, np.arange(len(texts) + 1)),
        )

    def probability(
        self, voter_weights: np.ndarray, word_weights: np.ndarray
    ) -> np.ndarray:
        word_scores = np.bincount(
            offsets_to_row_indices(self.bounds),
            word_weights[self.words],
            len(self.voters),
        )
        logits = self.voters @ voter_weights + word_scores / np.sqrt(
            np.maximum(np.diff(self.bounds), 1)
        )
        return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the voters, the fitted label model and the classifier weights."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    voter_weights: np.ndarray
    word_weights: np.ndarray


def _fit_classifier(
    features: _Features, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge logistic regression on soft labels using Newton's method.

    Word weights are updated with a diagonal approximation of the Hessian.
    """
    voter_features = features.voters
    row_indices = offsets_to_row_indices(features.bounds)
    word_values = 1 / np.sqrt(np.diff(features.bounds)[row_indices])
    voter_weights = np.zeros(voter_features.shape[1])
    word_weights = np.zeros(_WORD_FEATURES)
    # Use a negative prior on the intercept so a text with no evidence is scored as clean.
    prior_mean = np.append(np.zeros(voter_features.shape[1] - 1), -2.0)
    for _ in range(_NEWTON_STEPS):
        probs = features.probability(voter_weights, word_weights)
        penalty_gradient = _VOTER_PENALTY * (voter_weights - prior_mean)
        gradient = (
            voter_features.T @ (sample_weights * (probs - targets)) + penalty_gradient
        )
        hessian = (
            voter_features.T * sample_weights * np.maximum(probs * (1 - probs), 0.01)
        ) @ voter_features
        voter_weights -= np.linalg.solve(
            hessian + _VOTER_PENALTY * np.eye(len(gradient)), gradient
        )

        residuals = sample_weights * (
            features.probability(voter_weights, word_weights) - targets
        )
        gradient = np.bincount(
            features.words, residuals[row_indices] * word_values, _WORD_FEATURES
        )
        hessian = np.bincount(
            features.words, sample_weights[row_indices] / 4, _WORD_FEATURES
        )
        word_weights -= (gradient + _WORD_PENALTY * word_weights) / (
            hessian + _WORD_PENALTY
        )
    return voter_weights, word_weights


def _sample_stratified(
    df: DataFrame, stratum: Column, max_rows: int
) -> tuple[DataFrame, dict[int, float]]:
    """Sample at most ``max_rows`` rows per stratum by hash of ``doc_id``.

    Return the sample and each stratum's weight, which is the inverse of its sampling rate.
    """
    df = df.withColumn("stratum", stratum.cast("int"))
    stratum_weights = {
        key: max(n / max_rows, 1.0)
        for key, n in df.groupBy("stratum").count().collect()
    }
    weight = F.lit(1.0)
    for key, value in stratum_weights.items():
        weight = F.when(F.col("stratum") == key, value).otherwise(weight)
    sample_df = df.withColumn("weight", weight).where(
        hash_fraction("doc_id") * F.col("weight") < 1
    )
    row_number = F.row_number().over(
        Window.partitionBy("stratum").orderBy(hash_fraction("doc_id"))
    )
    return (
        sample_df.withColumn("place", row_number).where(F.col("place") <= max_rows),
        stratum_weights,
    )


def _join_texts(sample_df: DataFrame, texts_df: DataFrame, *columns: str) -> DataFrame:
    """Join one text to each row of a sample, which must be small enough to broadcast."""
    joined_df = texts_df.join(
        F.broadcast(sample_df.select("doc_id", *columns)), "doc_id"
    )
    return joined_df.groupBy("doc_id", *columns).agg(F.max("text").alias("text"))


def _encode_vote_patterns(
    chunk: pa.RecordBatch, voters: Sequence[Voter]
) -> ColumnBatch:
    votes, _ = cast_votes(
        chunk["text"], extract_normalised_words(chunk["text"])[0], voters
    )
    return {"doc_id": chunk["doc_id"], "pattern": votes @ (1 << np.arange(len(voters)))}


def _build_training_rows(chunk: pa.RecordBatch, voters: Sequence[Voter]) -> ColumnBatch:
    features = _Features.of(chunk["text"], voters)
    row_offsets = np.arange(len(chunk) + 1) * features.voters.shape[1]
    return {
        **{name: chunk[name] for name in ("doc_id", "toxic", "weight")},
        "voters": to_binary_array(features.voters.ravel(), row_offsets),
        "words": to_binary_array(features.words, features.bounds),
    }


def _train_on_posteriors(
    train_df: DataFrame, voters: tuple[Voter, ...], label_model: LabelModel
) -> ToxicityModel:
    schema = "doc_id long, toxic int, weight double, voters binary, words binary"
    train_table = map_texts(
        train_df, lambda chunk: _build_training_rows(chunk, voters), schema
    ).toArrow()
    train_table = train_table.sort_by("doc_id")
    voter_features = from_binary_array(train_table["voters"], np.float64)[0].reshape(
        -1, 2 * len(voters) + 1
    )
    features = _Features(
        voter_features, *from_binary_array(train_table["words"], np.uint16)
    )
    labels = train_table["toxic"].to_numpy()
    sample_weights = train_table["weight"].to_numpy()
    targets = np.where(
        labels == UNKNOWN,
        label_model.posterior(voter_features[:, : len(voters)] > 0),
        labels,
    )
    sample_weights = sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)
    return ToxicityModel(
        voters, label_model, *_fit_classifier(features, targets, sample_weights)
    )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    seed_voters: Sequence[Voter] = SEED_VOTERS,
    sample_rows: int = 2000,
) -> ToxicityModel:
    """Train on the texts in ``docs_df`` and any labels in ``labels_df`` (``doc_id, toxic``).

    Additional lexicons are mined from at most ``sample_rows`` labelled texts per class. The label
    model is fitted on vote counts from all documents. The classifier is fitted on at most
    ``sample_rows`` documents on which a voter fires, and at most as many on which none does.

    Without labels, the seed voters are the only supervision. Null labels and rows with a null id
    are ignored. A document with multiple labels is toxic if any of them is toxic.
    """
    if len(seed_voters) + MAX_MINED_STEMS + 1 > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS - MAX_MINED_STEMS - 1} seed voters are possible"
        )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    texts_df = texts_df.where("doc_id IS NOT NULL")
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with interim_tables(docs_df.sparkSession, "votes") as checkpoint:
        doc_labels_df = checkpoint(
            doc_labels_df.dropna().withColumn("toxic", F.col("toxic").cast("int"))
        )
        sample_df, class_weights = _sample_stratified(
            doc_labels_df, F.col("toxic"), sample_rows
        )
        examples_df = checkpoint(
            _join_texts(sample_df, texts_df, "toxic").select("text", "toxic").distinct()
        )
        clean_weight = class_weights.get(0, 1.0) / class_weights.get(1, 1.0)
        voters = (*seed_voters, *mine_voters(examples_df, seed_voters, clean_weight))

        votes_df = map_texts(
            texts_df,
            partial(_encode_vote_patterns, voters=voters),
            "doc_id long, pattern int",
        )
        votes_df = checkpoint(
            votes_df.join(doc_labels_df, "doc_id", "left").fillna(UNKNOWN, "toxic")
        )
        pattern_counts = votes_df.groupBy("pattern", "toxic").count().toArrow()
        pattern_counts = pattern_counts.sort_by(
            [("pattern", "ascending"), ("toxic", "ascending")]
        )
        patterns, labels, counts = (
            column.to_numpy() for column in pattern_counts.columns
        )
        votes = patterns[:, None] >> np.arange(len(voters)) & 1 == 1
        label_model = fit_label_model(votes, labels, counts)

        sample_df, _ = _sample_stratified(votes_df, F.col("pattern") != 0, sample_rows)
        train_df = _join_texts(sample_df, texts_df, "toxic", "weight")
        return _train_on_posteriors(train_df, voters, label_model)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Scoring uses the full ``text`` and no other column, and needs no shuffle. A null text is scored
    like an empty one, on which no voter fires. Duplicate rows are kept.
    """

    def score(texts: pa.Array) -> ColumnBatch:
        features = _Features.of(texts, model.voters)
        scores = features.probability(model.voter_weights, model.word_weights)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    score_udf = make_text_udf(
        docs_df.sparkSession, score, "score double, predicted int"
    )
    prediction = score_udf(F.col("text").cast("string")).alias("found")
    scored_df = docs_df.drop("score", "predicted").select(
        F.struct("*").alias("row"), prediction
    )
    return scored_df.select("row.*", "found.*")
