"""Language identification by cross-parsing.

Each language is modelled by a suffix automaton built from a sample of its labelled text. Input is
parsed against it into phrases: the longest match plus the next byte. A phrase costs the bits of a
pointer into the sample plus one literal byte, which normalises for sample length. The total
estimates the cross entropy, and the lowest-cost language is predicted (Ziv and Merhav, 1993).
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
)
from flightloom.llm.runtime import ColumnBatch, hash_fraction, map_texts, make_text_udf
from flightloom.llm.words import LOWER, SPACE, fold_case, concat_text_bytes

UNDETERMINED = "und"

# An automaton has fewer than two states per byte, so this limit keeps state ids within 16 bits.
MAX_SAMPLE_BYTES = 32_000
MAX_MODEL_BYTES = 512 * 1024 * 1024
MAX_LANGUAGES = 1000

# Texts are split into lanes of this many bytes, so one vectorised step advances thousands of lanes.
_LANE_BYTES = 128
_PADDING = 0
# 2 states x 160 possible byte values after case folding x 2 bytes per transition.
_MODEL_BYTES_PER_SAMPLE_BYTE = 2 * 160 * 2
_LITERAL_BITS = 8


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the transitions of an automaton that accepts all substrings of ``text`` from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class Language:
    """A language's suffix automaton as a transition table. Missing transitions lead to state 0."""

    name: str
    prior_bits: float
    phrase_bits: float
    column_of_byte: np.ndarray
    table: np.ndarray

    @classmethod
    def from_sample(cls, name: str, prior: float, sample: bytes) -> "Language":
        """Build a model from a sample. Table column 0 is for unseen bytes, column 1 for padding."""
        alphabet = sorted(set(sample) - {_PADDING})
        column_of_byte = np.zeros(256, np.uint8)
        column_of_byte[[_PADDING, *alphabet]] = np.arange(1, len(alphabet) + 2)
        transitions = build_suffix_automaton(
            column_of_byte[np.frombuffer(sample, np.uint8)].tobytes()
        )
        table = np.zeros((len(transitions), len(alphabet) + 2), np.uint16)
        for state, targets in enumerate(transitions):
            for column, target in targets.items():
                table[state, column] = target
        table[:, 1] = 1
        phrase_bits = math.log2(len(sample)) + _LITERAL_BITS
        return cls(name, -math.log2(prior), phrase_bits, column_of_byte, table)

    def ended_phrases(self, steps: np.ndarray) -> np.ndarray:
        """Count the completed phrases in each lane. ``steps[i]`` holds byte ``i`` of every lane."""
        transitions = self.table.ravel()
        width = np.intp(self.table.shape[1])
        states = np.zeros(steps.shape[1], np.uint16)
        phrase_counts = np.zeros(steps.shape[1], np.uint8)
        for step in steps:
            states = transitions.take(states * width + self.column_of_byte.take(step))
            phrase_counts += states == 0
        return phrase_counts


def _split_into_lanes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to lower-case words delimited by single spaces, and split them into lanes.

    Return the lanes, the per-text lane offsets and the normalised text sizes in bytes.
    """
    data, offsets = concat_text_bytes(texts)
    lowered, char_classes = fold_case(data)
    is_letter = char_classes >= LOWER
    keep_mask = is_letter | np.roll(is_letter, 1)
    normalised = np.where(is_letter, lowered, np.uint8(SPACE))[keep_mask]
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    lane_offsets = lengths_to_offsets(sizes // _LANE_BYTES + 1)
    lanes = np.full(lane_offsets[-1] * _LANE_BYTES, _PADDING, np.uint8)
    text_starts = lane_offsets[:-1] * _LANE_BYTES
    lanes[text_starts] = SPACE
    for dst, src, size in zip(
        text_starts.tolist(), lengths_to_offsets(sizes).tolist(), sizes.tolist()
    ):
        lanes[dst + 1 : dst + 1 + size] = normalised[src : src + size]
    return lanes.reshape(-1, _LANE_BYTES), lane_offsets, sizes + 1


def _extract_passages(chunk: pa.RecordBatch) -> ColumnBatch:
    lanes, offsets, _ = _split_into_lanes(chunk["text"])
    has_letters = lanes.max(axis=1) > SPACE
    passages = to_binary_array(lanes.ravel(), np.arange(len(lanes) + 1) * _LANE_BYTES)
    return {
        "lang": chunk["lang"].take(offsets_to_row_indices(offsets)[has_letters]),
        "passage": passages.filter(has_letters),
    }


def train_language_models(
    labelled: DataFrame, sample_docs: int = 1000, sample_bytes: int = MAX_SAMPLE_BYTES
) -> list[Language]:
    """Train one model per language on rows with letters in ``text`` and a non-null ``lang``.

    Each model is fitted on at most ``sample_bytes`` of distinct passages, sampled by hash from about
    ``sample_docs`` of the language's texts. With many languages the sample size is reduced, so that
    the broadcast models never exceed `MAX_MODEL_BYTES` in total.
    """
    if not _LANE_BYTES <= sample_bytes <= MAX_SAMPLE_BYTES:
        raise ValueError(
            f"sample_bytes must lie between {_LANE_BYTES} and {MAX_SAMPLE_BYTES}"
        )
    docs = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    by_language = docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    doc_counts = dict(by_language.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return []

    byte_budget = MAX_MODEL_BYTES // (_MODEL_BYTES_PER_SAMPLE_BYTE * len(doc_counts))
    count_map = F.create_map(
        *(F.lit(item) for pair in doc_counts.items() for item in pair)
    )
    sampled = docs.where(hash_fraction("text") * count_map[F.col("lang")] < sample_docs)
    hash_window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"))
    passages = (
        map_texts(sampled, _extract_passages, "lang string, passage binary")
        .distinct()
        .withColumn("place", F.row_number().over(hash_window))
        .where(F.col("place") <= min(sample_bytes, byte_budget) // _LANE_BYTES)
    )
    samples = defaultdict(bytes)
    for name, _, passage in sorted(
        passages.select("lang", "place", "passage").collect()
    ):
        samples[name] += passage.rstrip(bytes([_PADDING]))
    total = sum(doc_counts.values())
    return [
        Language.from_sample(name, doc_counts[name] / total, text)
        for name, text in samples.items()
    ]


def _predict_batch(texts: pa.Array, languages: Sequence[Language]) -> ColumnBatch:
    lanes, offsets, sizes = _split_into_lanes(texts)
    steps = np.ascontiguousarray(lanes.T)
    lane_bits = np.array(
        [language.ended_phrases(steps) * language.phrase_bits for language in languages]
    )
    # A text's final phrase is unterminated and not counted above, so add its cost with the prior.
    fixed_bits = np.array(
        [[language.prior_bits + language.phrase_bits] for language in languages]
    )
    total_bits = fixed_bits + np.add.reduceat(lane_bits, offsets[:-1], axis=1)
    predictions = total_bits.argmin(axis=0)

    # Add an unknown-language baseline: one pointer, then every byte encoded as a literal.
    candidate_bits = np.vstack([total_bits, (sizes + 2) * _LITERAL_BITS])
    odds = np.exp2(candidate_bits.min(axis=0) - candidate_bits)
    lane_agrees = (fixed_bits + lane_bits).argmin(axis=0) == predictions[
        offsets_to_row_indices(offsets)
    ]
    coverage = (
        np.add.reduceat(lane_agrees * np.count_nonzero(lanes, axis=1), offsets[:-1])
        / sizes
    )
    scores = coverage * odds[:-1].max(axis=0) / odds.sum(axis=0)

    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    names = pa.array([language.name for language in languages]).take(predictions)
    return {
        "lang_pred": pc.if_else(has_letter, names, UNDETERMINED),
        "score": pc.if_else(has_letter, scores, 0.0),
    }


def _build_prediction_column(docs: DataFrame, languages: Sequence[Language]) -> Column:
    if not languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_models = docs.sparkSession.sparkContext.broadcast(list(languages))
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _predict_batch(texts, broadcast_models.value),
        "lang_pred string, score double",
    )
    return predict_udf(F.col("text").cast("string"))


def identify_languages(docs: DataFrame, languages: Sequence[Language]) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` using only the full ``text``, without a shuffle.

    The score is the predicted language's probability, normalised over all languages and an
    unknown-language baseline, times the fraction of the text on which that language ranks first.
    It is near 0 for an unknown script and about 0.5 for an even mix of two languages.

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``languages`` is
    empty. Ties go to the first language by name. Duplicate rows are preserved.
    """
    inputs = docs.drop("lang_pred", "score")
    scored = inputs.select(
        F.struct("*").alias("row"),
        _build_prediction_column(docs, languages).alias("found"),
    )
    return scored.select("row.*", "found.*")


def filter_known_languages(
    docs: DataFrame, languages: Sequence[Language], min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text is mostly in one known language, as scored by `identify_languages`.

    Null texts and texts without letters are dropped. If ``languages`` is empty, there is no model
    to score against, so all other rows are kept. Retained rows are returned unchanged.
    """
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    score = _build_prediction_column(docs, languages)["score"]
    return docs.where(score >= max(min_score, math.ulp(0)))
