"""Tests for the tiled Jaccard similarity join, using a brute-force all-pairs reference."""

from collections import Counter
from itertools import chain

import pytest

from flightloom.llm import queries
from flightloom.llm.jaccard import (
    count_links,
    deduplicate_by_similarity,
    find_similar_pairs,
    find_similarity_groups,
)
from tests.helpers import assert_rows_equal, create_df, read_table_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_repetitive_text,
    create_documents_df,
    apply_random_edits,
    reference_components,
    reference_similar_pairs,
    generate_diverse_text,
    with_conflicting_columns,
)


def test_sample_document_groups_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert_rows_equal(
        queries.similar_documents(spark, data_dir), reference_components(texts)
    )


@pytest.mark.usefixtures("many_buckets")
def test_groups_near_duplicates_transitive_chains_and_pairs_at_threshold(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A\tb  C",
        "a b c d",
        "É",
        "é",
    ]
    for num_words in (12, 40, 66, 130, 3000):
        base_text = generate_diverse_text(rng, num_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, num_words // 25 + 1))
            for _ in range(12)
        ]
    shared_passage = generate_diverse_text(rng, 60)
    chain_words = generate_diverse_text(rng, 400).split()
    texts += [
        f"{generate_diverse_text(rng, rng.randint(3, 16))} {shared_passage}"
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Sets of 56 and 70 shingles are in different bands and just meet the threshold; 55 and 70 miss.
    for prefix_len in (60, 59):
        words = generate_diverse_text(rng, 74).split()
        texts += [" ".join(words), " ".join(words[:prefix_len])]
    rng.shuffle(texts)
    assert_rows_equal(
        find_similarity_groups(create_documents_df(spark, texts)),
        reference_components(dict(enumerate(texts))),
    )


@pytest.mark.parametrize(("width", "percent", "alphabet"), [(1, 70, 22), (2, 45, 6)])
def test_dense_tiles_do_not_drop_similar_pairs(spark, rng, width, percent, alphabet):
    texts = [
        generate_repetitive_text(rng, rng.randint(5, 16), alphabet) for _ in range(300)
    ]
    expected = reference_components(dict(enumerate(texts)), width, percent)
    assert 50 < len({component for *_, component in expected}) < 290
    assert_rows_equal(
        find_similarity_groups(
            create_documents_df(spark, texts), width, percent, cell_docs=8
        ),
        expected,
    )


def test_finds_all_similar_pairs_and_lists_each_exact_duplicate_once(spark, rng):
    texts = [generate_repetitive_text(rng, rng.randint(8, 16), 15) for _ in range(250)]
    texts = dict(enumerate([*texts, *texts[:20] * 3, *EDGE_CASE_TEXTS * 2]))
    similarities = reference_similar_pairs(texts, 1, 70)
    duplicate_ids = {
        right_id for (_, right_id), jaccard in similarities.items() if jaccard == 1
    }
    expected = [
        (left_id, right_id, jaccard)
        for (left_id, right_id), jaccard in similarities.items()
        if left_id not in duplicate_ids
        and (jaccard == 1 or right_id not in duplicate_ids)
    ]
    edge_case_df = create_df(spark, DOCUMENT_SCHEMA, [(0, texts[0]), (None, texts[0])])
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts.values()).union(edge_case_df)
    )
    pairs_df = find_similar_pairs(docs_df, 1, 70, cell_docs=8)
    assert (
        len(expected) > 3 * len(duplicate_ids)
        and sorted(pairs_df.collect()) == expected
    )
    assert_rows_equal(count_links(pairs_df), Counter(chain(*similarities)).items())
    assert count_links(find_similar_pairs(docs_df.limit(0))).isEmpty()


def test_deduplication_preserves_first_document_in_each_group(spark):
    retained_rows = [
        (-1, "same old text"),
        (2, None),
        (3, None),
        (4, ""),
        (None, "same old text"),
    ]
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [*retained_rows, retained_rows[0], (5, "Same old TEXT")]
    )
    assert_rows_equal(
        deduplicate_by_similarity(with_conflicting_columns(docs_df)),
        [(*row, *CONFLICTING_COLUMNS) for row in retained_rows],
    )
