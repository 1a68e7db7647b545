"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import pytest

from flightloom.llm import decontamination, queries
from flightloom.llm.decontamination import find_leaks, drop_contaminated
from tests.helpers import (
    assert_rows_equal,
    create_df,
    read_table_rows,
    to_normalized_tuples,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_diverse_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} rode her bike for {} {} and then met {}. "
    "If {} was {} {} behind, how far did {} ride in all?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Mia", 12, "miles", "Omar", "Omar", 3, "miles", "Mia"
)
SHORT_QUESTION = "which planet has the longest day of them all"


def test_detects_verbatim_copies_and_consistent_substitutions(spark, rng):
    texts = [
        f"{generate_diverse_text(rng, 20_000)} {QUESTION} {generate_diverse_text(rng, 9)}",
        QUESTION.lower().replace(" ", " \n "),
        QUESTION.upper(),
        QUESTION_TEMPLATE.format(
            "Zoë Ann", "7.5", "km", "Li", "Li", "two", "km", "Zoë Ann"
        ),
        f"So, {SHORT_QUESTION}?",
        # Inconsistent substitutions: one name for two people, two names for one, and mixed units.
        QUESTION_TEMPLATE.format("Ida", 9, "km", "Ida", "Ida", 2, "km", "Ida"),
        QUESTION_TEMPLATE.format("Ida", 9, "km", "Li", "Bo", 2, "km", "Ida"),
        QUESTION_TEMPLATE.format("Ida", 9, "km", "Li", "Li", 2, "hours", "Ida"),
        " ".join(QUESTION.split()[:12]),
        " ".join(QUESTION.split()[12:]),
        "too short " * 20,
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (5, QUESTION),
        (4, QUESTION),
        (6, SHORT_QUESTION),
        (7, "too short"),
        (8, None),
        (9, ""),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    num_words = len(QUESTION.split())
    expected = [
        (doc_id, 4, num_words, num_words, doc_id == 3) for doc_id in range(4)
    ] + [(4, 6, 9, 9, False)]
    assert_rows_equal(leaks_df, expected)


def test_detects_shared_boilerplate_without_generating_all_pairs(spark, rng):
    instruction = generate_diverse_text(rng, 15)
    suffix = generate_diverse_text(rng, 9)
    tasks = [
        f"{instruction} {generate_diverse_text(rng, 10 + n)} {suffix}"
        for n in range(20)
    ]
    variants = [
        QUESTION_TEMPLATE.format("Ed", 50 + n, "km", "Al", "Al", 3, "km", "Ed")
        for n in range(20)
    ]
    # This is the only item that uses the same name in every name slot.
    single_name_variant = QUESTION_TEMPLATE.format(
        "Ed", 99, "km", "Ed", "Ed", 3, "km", "Ed"
    )
    texts = [
        f"{tasks[7]} {tasks[9]}",
        " ".join(tasks[3].split()[-13:]),
        QUESTION_TEMPLATE.format("Ida", 9, "miles", "Li", "Li", 2, "miles", "Ida"),
        QUESTION_TEMPLATE.format("Ida", 9, "miles", "Ida", "Ida", 2, "miles", "Ida"),
        f"{suffix} {generate_diverse_text(rng, 5)} {' '.join(instruction.split()[:8])}",
        QUESTION_TEMPLATE.format("Ida", 9, "miles", "Li", "Bo", 2, "miles", "Ida"),
        *(f"{generate_diverse_text(rng, n)} {instruction}" for n in range(10)),
        *(f"{generate_diverse_text(rng, n)} {suffix} {suffix}" for n in range(10)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_documents_df(spark, texts)
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, enumerate([*tasks, *variants, single_name_variant])
    )
    all_pairs = set(
        to_normalized_tuples(find_leaks(docs_df, benchmark_df, stock_items=100))
    )
    leaks = to_normalized_tuples(find_leaks(docs_df, benchmark_df, stock_items=4))
    assert set(leaks) < all_pairs
    assert {leak[0] for leak in leaks} == {leak[0] for leak in all_pairs}
    expected = [
        (0, 7),
        (0, 9),
        (1, 3),
        (2, 20),
        (3, 40),
        (4, 0),
        *((n, 0) for n in range(6, 16)),
    ]
    assert sorted(leak[:2] for leak in leaks) == expected


@pytest.mark.parametrize("stock_items", [0, 32])
def test_slot_heavy_windows_count_only_when_aligned_with_anchor_window(
    spark, stock_items
):
    template = "{} has {} kg, {} has {} kg and {} has {} kg."
    item = template.format("Mia", 3, "Omar", 5, "Li", 9)
    variant = template.format("Al", 4, "Bo", 6, "Ed", 2)
    short_suffix = "How much in all?"
    long_suffix = "What is left when half of it has been sold?"
    texts = [
        f"{variant} {short_suffix}",
        # No anchor window (one with enough literal words), then a misaligned anchor window.
        variant,
        f"{variant} So it went, kg and Ed has 2 kg. {short_suffix}",
        # The anchor windows are sufficient, even though the others use one name for two people.
        f"{template.format('Al', 4, 'Al', 6, 'Ed', 2)} {long_suffix}",
    ]
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(0, f"{item} {short_suffix}"), (1, f"{item} {long_suffix}")],
    )
    leaks_df = find_leaks(
        create_documents_df(spark, texts), benchmark_df, stock_items=stock_items
    )
    assert_rows_equal(leaks_df, [(0, 0, 17, 17, True), (3, 1, 23, 16, True)])


def test_leak_does_not_mask_other_leaks_in_shared_boilerplate(spark, rng):
    instruction = generate_diverse_text(rng, 15)
    baker_template = (
        "a baker sold {} loaves in the morning and twice as many in the evening"
    )
    variants = [
        QUESTION_TEMPLATE.format("Ed", 50 + n, "km", "Al", "Al", 3, "km", "Ed")
        for n in range(33)
    ]
    items = [f"{instruction} {task}" for task in (SHORT_QUESTION, *variants)]
    items += [baker_template.format(n) for n in range(33)]
    texts = [
        items[0],
        f"{items[0]} {instruction} {QUESTION}",
        f"{items[0]} {instruction} {QUESTION} {baker_template.format(77)}",
        f"{instruction} {QUESTION} {baker_template.format(77)}",
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    expected_pairs = [(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (2, 34), (3, 1), (3, 34)]
    word_counts = [len(item.split()) for item in items]
    assert_rows_equal(
        leaks_df,
        [
            (doc_id, item_id, word_counts[item_id], word_counts[item_id], item_id > 0)
            for doc_id, item_id in expected_pairs
        ],
    )


def test_match_signatures_ignore_absolute_offsets_and_specific_values(spark):
    def make_match_rows(doc_id, first_offset, second_offset, slot_values):
        return [
            (doc_id, False, first_offset, 1, slot_values[:2]),
            (doc_id, False, second_offset, 2, slot_values[2:]),
        ]

    rows = [
        *make_match_rows(0, 0, 1, [5, 6, 5]),
        *make_match_rows(1, 70, 71, [9, 8, 9]),
    ]
    rows += [*make_match_rows(2, 0, 1, [5, 6, 6]), *make_match_rows(3, 0, 2, [5, 6, 5])]
    matches_df = create_df(
        spark, "doc_id long, verbatim boolean, at long, key long, now array<long>", rows
    )
    signatures = dict(decontamination._compute_match_signatures(matches_df).collect())
    assert signatures[0] == signatures[1] and len(set(signatures.values())) == 3


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (2, None), (None, "no id")]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*clean_rows, (3, QUESTION), (3, QUESTION)])
    )
    benchmark_df = with_conflicting_columns(
        create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 6


def test_flags_contaminated_sample_documents(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark")
    results = {
        row.doc_id: row
        for row in queries.contaminated_documents(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        flagged_ids = set(results[doc["doc_id"]]["items"].split(","))
        words = set(doc["text"].split())
        for item in items:
            if item["text"] in doc["text"]:
                assert str(item["item_id"]) in flagged_ids
            elif str(item["item_id"]) in flagged_ids:
                assert len(words.intersection(item["text"].split())) >= 8
    assert 10 < sum(row.contaminated for row in results.values()) < 60
