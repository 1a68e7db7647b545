"""Synthetic test documents and pure-Python reference implementations of the corpus operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "Élan ÉLAN élan vital   \x1c 東京 タワー 🙂 İ ẞ",
    "nul\0byte " + "w" * 5000,
    "ha " * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "cut",
    "found",
    "score",
    "starts",
    "place",
    "bucket",
    "id",
    "size",
    "own",
    "a.b",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def generate_diverse_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = "bdfgklmnprstaeiou"
) -> str:
    """Generate text from random words, so that n-grams rarely repeat."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def generate_repetitive_text(
    rng: random.Random, num_words: int, vocab_size: int
) -> str:
    """Generate text from a small vocabulary, so that n-grams repeat by chance."""
    return " ".join(map(str, rng.choices(range(vocab_size), k=num_words)))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Delete randomly chosen words or replace them with one or two new words."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = generate_diverse_text(
            rng, rng.randint(len(words) == 1, 2)
        ).split()
    return " ".join(words)


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(text, lower=True)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_similar_pairs(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> dict:
    """Return the Jaccard similarity of each ID pair that meets the threshold, by brute force."""
    shingles = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    similarities = {}
    for left_id, right_id in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        union_size = (
            len(shingles[left_id]) + len(shingles[right_id]) - intersection_size
        )
        if intersection_size > 0 and 100 * intersection_size >= percent * union_size:
            similarities[left_id, right_id] = intersection_size / union_size
    return similarities


def reference_components(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    """Return each document's ID, shingle count and component, using `reference_similar_pairs`."""
    component_ids = components(texts, reference_similar_pairs(texts, width, percent))
    return [
        (doc_id, len(reference_shingles(text, width)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]


def reference_novel_words(
    texts: dict[int, str | None], width: int = 13
) -> dict[int, list[str]]:
    """Return each document's words, excluding those in an n-gram seen in an earlier document."""
    seen, novel_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        novel_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in covered
        ]
        seen.update(ngrams)
    return novel_words
