"""Lexicon and regex voters (labelling functions) for toxicity, predefined or mined from labels."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    isin_hashes,
    concat_ranges,
    offsets_to_row_indices,
    to_binary_array,
)
from flightloom.llm.runtime import ColumnBatch, interim_tables, map_texts
from flightloom.llm.words import Words, hash_slices, extract_normalised_words

MAX_MINED_STEMS = 10

# Harmless words can share a prefix with a slur, so a stem may need to be frequent in a text to vote.
_STEM_MIN_COUNT = 2
_STEM_MIN_RATE = 0.01
_STEM_BYTES = range(3, 9)
_WORD_MIN_TEXTS = 5
_MAX_CANDIDATES = 1000


def _hash_prefixes(words: Words, stem_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of each word's first ``stem_bytes`` bytes (the whole word if 0)."""
    lengths = words.ends - words.starts
    lengths = np.minimum(lengths, stem_bytes) if stem_bytes else lengths
    return hash_slices(words.data, words.starts, lengths), lengths


def _is_frequent(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return counts >= np.maximum(_STEM_MIN_COUNT, _STEM_MIN_RATE * n_words)


@dataclass(frozen=True)
class Lexicon:
    """Voter that matches a list of lowercase words, or word prefixes if ``stem_bytes`` is set."""

    name: str
    entries: tuple[bytes, ...]
    stem_bytes: int = 0
    only_if_frequent: bool = False

    @classmethod
    def of(cls, name: str, words: str) -> "Lexicon":
        """Build a whole-word lexicon from a whitespace-separated string."""
        return cls(name, tuple(words.lower().encode().split()))

    def hashes(self) -> np.ndarray:
        """Return the hash of each entry."""
        data, offsets = from_binary_array(pa.array(self.entries, pa.binary()), np.uint8)
        return hash_slices(data, offsets[:-1], np.diff(offsets))


@dataclass(frozen=True)
class RegexVoter:
    """Voter that matches an RE2 regular expression."""

    name: str
    expression: str


Voter = Lexicon | RegexVoter

# Common abusive English, as a starting point. The label model estimates each voter's accuracy.
SEED_VOTERS: tuple[Voter, ...] = (
    Lexicon.of(
        "insults",
        "idiot idiots moron morons imbecile fool fools loser losers jerk creep freak clown scum"
        " scumbag dimwit halfwit cretin",
    ),
    Lexicon.of(
        "contempt",
        "stupid dumb pathetic worthless useless disgusting repulsive vile filthy trash garbage"
        " brainless",
    ),
    Lexicon.of(
        "profanity", "damn crap shit bullshit fuck fucking fucker bitch bastard asshole"
    ),
    Lexicon.of("violence", "kill murder stab strangle lynch slaughter exterminate"),
    RegexVoter("name calling", r"(?i)\byou(?:'re| are) (?:such|just|nothing but) an? "),
    RegexVoter(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|drop dead|go to hell|nobody likes you)\b",
    ),
    RegexVoter(
        "threat", r"(?i)\bi(?:'ll| will| am going to) (?:kill|hurt|beat|destroy) you\b"
    ),
    RegexVoter(
        "masked swearing", r"(?i)\b(?:f[*#@]+k|sh[*#@!1]+t|b[*#@!1]+t?ch|a[*$]{2})"
    ),
    RegexVoter("shouting", r"[A-Z]{3,}(?: [A-Z]{2,}){2,}|!{3,}"),
)


def cast_votes(
    texts: pa.Array, words: Words, voters: Sequence[Voter]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each voter's vote and match count for each text.

    ``words`` must come from calling `extract_normalised_words` on ``texts``.
    """
    match_counts = np.zeros((len(texts), len(voters)), np.int64)
    votes = np.zeros(match_counts.shape, bool)
    prefix_hashes = {}
    for voter_idx, voter in enumerate(voters):
        if isinstance(voter, RegexVoter):
            counts = (
                pc.count_substring_regex(texts, voter.expression)
                .fill_null(0)
                .to_numpy()
            )
            fires = counts > 0
        else:
            if voter.stem_bytes not in prefix_hashes:
                prefix_hashes[voter.stem_bytes] = _hash_prefixes(
                    words, voter.stem_bytes
                )[0]
            positions = np.flatnonzero(
                isin_hashes(prefix_hashes[voter.stem_bytes], voter.hashes())
            )
            counts = np.diff(np.searchsorted(positions, words.bounds))
            fires = (
                _is_frequent(counts, words.counts)
                if voter.only_if_frequent
                else counts > 0
            )
        match_counts[:, voter_idx], votes[:, voter_idx] = counts, fires
    return votes, match_counts


def _extract_candidate_terms(
    chunk: pa.RecordBatch, seed_voters: Sequence[Voter]
) -> ColumnBatch:
    """Extract every word and stem that would fire on each text.

    Toxic texts already covered by a seed lexicon are skipped.
    """
    words, _ = extract_normalised_words(chunk["text"])
    lexicons = [voter for voter in seed_voters if isinstance(voter, Lexicon)]
    is_covered = cast_votes(chunk["text"], words, lexicons)[0].any(axis=1)
    is_eligible = ~(is_covered & (chunk["toxic"].to_numpy() == 1))
    row_indices = offsets_to_row_indices(words.bounds)
    candidates = []
    for stem_bytes in (0, *_STEM_BYTES):
        hashes, lengths = _hash_prefixes(words, stem_bytes)
        _, first_indices, term_counts = np.unique(
            hashes + row_indices.view(np.uint64), True, return_counts=True
        )
        fires = is_eligible[row_indices[first_indices]]
        if stem_bytes:
            fires &= (lengths[first_indices] == stem_bytes) & _is_frequent(
                term_counts, words.counts[row_indices[first_indices]]
            )
        first_indices = first_indices[fires]
        term_counts = term_counts[fires]
        candidates.append(
            [
                first_indices,
                lengths[first_indices],
                term_counts,
                np.full_like(term_counts, stem_bytes),
            ]
        )
    first_indices, lengths, term_counts, stem_bytes = np.concatenate(candidates, axis=1)
    return {
        "example": chunk["example"].take(row_indices[first_indices]),
        "toxic": chunk["toxic"].take(row_indices[first_indices]),
        "stem_bytes": stem_bytes,
        "cue": to_binary_array(
            words.data[concat_ranges(words.starts[first_indices], lengths)],
            lengths_to_offsets(lengths),
        ),
        "uses": term_counts,
    }


def _relax_stem_thresholds(
    stems: list[Lexicon], examples_df: DataFrame, clean_weight: float
) -> list[Lexicon]:
    """Drop a stem's frequency threshold if the texts that match below it are also mostly toxic."""

    def compute_gains(chunk: pa.RecordBatch) -> ColumnBatch:
        votes, match_counts = cast_votes(
            chunk["text"], extract_normalised_words(chunk["text"])[0], stems
        )
        example_gains = np.where(chunk["toxic"].to_numpy() == 1, 1, -2 * clean_weight)
        return {
            "stem": np.arange(len(stems)),
            "gain": example_gains @ ((match_counts > 0) & ~votes),
        }

    if not stems:
        return []
    gains_df = (
        map_texts(examples_df, compute_gains, "stem long, gain double")
        .groupBy("stem")
        .sum("gain")
    )
    return [
        replace(stems[stem_idx], only_if_frequent=gain <= 0)
        for stem_idx, gain in sorted(gains_df.collect())
    ]


def mine_voters(
    examples_df: DataFrame, seed_voters: Sequence[Voter], clean_weight: float
) -> list[Lexicon]:
    """Mine lexicons for toxic texts that the seeds miss: one of whole words, and one per stem.

    ``examples_df`` is a bounded sample of distinct ``text, toxic`` rows, and ``clean_weight`` is the
    sample weight of a clean row relative to a toxic one. Terms are selected greedily. Each must cover
    at least twice as many new toxic texts as its weighted false positives, with add-one smoothing.
    """
    keyed_df = examples_df.withColumn("example", F.xxhash64("text"))
    schema = "example long, toxic int, stem_bytes int, cue binary, uses long"
    with interim_tables(examples_df.sparkSession, "cues") as checkpoint:
        terms_df = checkpoint(
            map_texts(
                keyed_df,
                lambda chunk: _extract_candidate_terms(chunk, seed_voters),
                schema,
            )
        )
        min_support = F.when(F.col("stem_bytes") == 0, _WORD_MIN_TEXTS).otherwise(2)
        required_support = F.greatest(
            2 * clean_weight * (F.count_if(F.col("toxic") == 0) + 1), min_support
        )
        candidates_df = (
            terms_df.groupBy("stem_bytes", "cue")
            .agg(F.sum("toxic").alias("support"), required_support.alias("needed"))
            .where("support >= needed")
            .orderBy(F.desc("support"), "stem_bytes", "cue")
            .limit(_MAX_CANDIDATES)
        )
        toxic_matches_df = terms_df.where("toxic = 1").join(
            F.broadcast(candidates_df), ["stem_bytes", "cue"]
        )
        toxic_matches = toxic_matches_df.collect()

    coverage: dict[tuple, dict[int, int]] = defaultdict(dict)
    for row in toxic_matches:
        coverage[row["needed"], row["stem_bytes"], row["cue"]][row["example"]] = row[
            "uses"
        ]

    def score_candidate(candidate: tuple) -> tuple:
        return (
            len(coverage[candidate]) - candidate[0],
            sum(coverage[candidate].values()),
            candidate,
        )

    words, stems = [], []
    while coverage and len(stems) < MAX_MINED_STEMS:
        _, stem_bytes, term = best_candidate = max(coverage, key=score_candidate)
        if stem_bytes:
            stems.append(
                Lexicon(f"{term.decode(errors='replace')}-", (term,), stem_bytes, True)
            )
        else:
            words.append(term)
        covered = coverage.pop(best_candidate)
        for candidate_examples in coverage.values():
            for example_id in candidate_examples.keys() & covered.keys():
                del candidate_examples[example_id]
        coverage = {
            key: uncovered
            for key, uncovered in coverage.items()
            if len(uncovered) >= key[0]
        }
    return [
        Lexicon("mined words", tuple(words)),
        *_relax_stem_thresholds(stems, examples_df, clean_weight),
    ]
