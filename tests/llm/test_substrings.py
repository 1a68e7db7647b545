"""Tests for substring deduplication, against a reference that tracks all earlier n-grams."""

import hashlib

import pytest

from flightloom.llm import queries
from flightloom.llm.substrings import (
    deduplicate_substrings,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from tests.helpers import assert_rows_equal, create_df, read_table_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_repetitive_text,
    create_documents_df,
    reference_novel_words,
    generate_diverse_text,
    with_conflicting_columns,
    words_of,
)


def assert_matches_reference(spark, texts, width):
    expected = reference_novel_words(dict(enumerate(texts)), width)
    rows = remove_duplicate_spans(create_documents_df(spark, texts), width).collect()
    assert {row.doc_id: words_of(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(words_of(texts[row.doc_id]))
        assert row.n_words == row.n_removed + len(expected[row.doc_id])
    assert sum(0 < row.n_removed < row.n_words for row in rows) > 10


def test_sample_documents_match_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    expected = []
    for doc_id, retained_words in reference_novel_words(texts).items():
        n_words = len(words_of(texts[doc_id]))
        digest = hashlib.sha256(" ".join(retained_words).encode())
        expected.append(
            (doc_id, n_words, n_words - len(retained_words), digest.hexdigest())
        )
    assert_rows_equal(queries.documents_without_repeats(spark, sample_dir), expected)


@pytest.mark.usefixtures("many_buckets")
def test_finds_minimum_length_duplicate_at_every_block_offset(spark, rng):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for offset in range(15):
        for length in (12, 13, 14):
            passage = generate_diverse_text(rng, length)
            texts += [
                f"{generate_diverse_text(rng, offset)} {passage} {generate_diverse_text(rng, offset % 3)}"
            ]
            texts += [
                f"{generate_diverse_text(rng, rng.randrange(9))} {passage}\n{generate_diverse_text(rng, offset % 2)}"
            ]
    long_text = generate_diverse_text(rng, 50_000)
    boilerplate = generate_diverse_text(rng, 55)
    texts += [
        long_text,
        long_text[-300:],
        *(f"{generate_diverse_text(rng, 5)} {boilerplate}" for _ in range(60)),
    ]
    assert_matches_reference(spark, texts, 13)


@pytest.mark.usefixtures("many_buckets")
@pytest.mark.parametrize(("width", "alphabet"), [(1, 9000), (4, 12), (13, 2)])
def test_handles_shared_blocks_with_different_suffixes(spark, rng, width, alphabet):
    texts = [
        generate_repetitive_text(rng, rng.randrange(90), alphabet) for _ in range(300)
    ]
    assert_matches_reference(spark, texts, width)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    original = (-5, "a b c d e f")
    overlapping = (2, " x\ta b c  d e\ny\n\nz d e f ")
    edge_case_rows = [(3, None), (4, ""), (None, "a b c")]
    rows = [original, original, overlapping, overlapping, (9, "b c d"), *edge_case_rows]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    assert_rows_equal(
        find_duplicate_spans(docs_df, 3), [(2, 1, 6), (2, 8, 11), (9, 0, 3)]
    )
    expected = [original, (2, " x\ty\n\nz"), *edge_case_rows]
    assert_rows_equal(
        deduplicate_substrings(docs_df, 3),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )
