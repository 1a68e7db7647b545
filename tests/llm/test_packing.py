"""Tests for tokenisation and sequence packing. The chat turns are synthetic."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightloom.llm import queries, tokens
from flightloom.llm.packing import (
    SequenceLimits,
    pack_conversations,
    pack_documents,
    plan_pieces,
)
from flightloom.llm.tokens import CachingEncoder
from flightloom.sources.tables import load_table
from tests.helpers import create_df, get_physical_plan, read_table_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns

END = queries.END_OF_DOCUMENT
EDGE_CASE_FRAGMENTS = [*" \n\t\x1c\x85     　aé9.", "'s", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


def group_rows(rows, key: str, order: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]):
        assert row[order] == sum(previous.length for previous in groups[row[key]])
        groups[row[key]].append(row)
    return groups


def concat_token_ids(pieces) -> list[int]:
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    tokenizer_json = (
        Path(queries.get_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected

    assert_token_ids_match()


def test_dot_product_heuristic_pairs_long_answers_with_long_prompts():
    long_answer = [True] * 4 + [False]
    long_prompt = [True] + [False] * 4
    mask = np.array(long_answer * 3 + long_prompt * 3)
    pieces = plan_pieces(
        np.arange(0, 31, 5), mask, SequenceLimits(tokens=10, segments=4, loss_tokens=5)
    )
    assert pieces[:, 2].tolist() == [0, 1, 2, 0, 1, 2]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.booleans(), min_size=1, max_size=40), min_size=1),
    st.builds(SequenceLimits, *[st.integers(1, 20)] * 3, st.none() | st.integers(0, 5)),
)
def test_packs_each_token_once_within_limits(examples, limits):
    mask = np.concatenate(examples)
    bounds = np.cumsum([0, *map(len, examples)])
    starts, ends, sequence_ids, _, loss_tokens = plan_pieces(bounds, mask, limits).T
    assert [0, *ends] == [*starts, len(mask)] and set(bounds[1:]) <= set(ends)
    assert loss_tokens.tolist() == [
        mask[start:end].sum() for start, end in zip(starts, ends)
    ]
    assert np.bincount(sequence_ids, ends - starts).max() <= limits.tokens
    assert np.bincount(sequence_ids).max() <= limits.segments
    assert np.bincount(sequence_ids, loss_tokens).max() <= limits.loss_tokens


def test_packs_sample_documents_losslessly_with_low_padding(
    spark, sample_dir, ids_of, capsys
):
    packed_df = queries.packed_documents(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(packed_df, capsys)
    rows = packed_df.collect()
    by_doc = group_rows(rows, "doc_id", "start")
    by_sequence = group_rows(rows, "sequence_id", "offset")
    for doc in read_table_rows(sample_dir, "documents"):
        ids, pieces = np.array(ids_of(doc["text"]), "<u4"), by_doc[doc["doc_id"]]
        assert sum(piece.length for piece in pieces) == pieces[0].doc_tokens == len(ids)
        assert all(
            p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length]) for p in pieces
        )
    sequence_lengths = [
        sum(piece.length for piece in pieces) for pieces in by_sequence.values()
    ]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )


def test_edge_case_documents_round_trip(spark, ids_of):
    docs_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENT_SCHEMA, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
        )
    )
    rows = pack_documents(
        docs_df, queries.get_tokenizer_path(), END, SequenceLimits(64, 3, 64, 1)
    ).collect()
    actual = {
        doc_id: concat_token_ids(pieces)
        for doc_id, pieces in group_rows(rows, "doc_id", "start").items()
    }
    assert actual == {
        None: ids_of("no id"),
        **dict(enumerate(map(ids_of, EDGE_CASE_TEXTS))),
    }
    assert max(map(len, group_rows(rows, "sequence_id", "offset").values())) <= 3


def test_handles_duplicate_rows_and_empty_input(spark):
    duplicates_df = create_df(spark, DOCUMENT_SCHEMA, [(1, "same"), (1, "same")])
    assert pack_documents(duplicates_df, queries.get_tokenizer_path(), END).count() == 2
    assert (
        pack_documents(
            duplicates_df.limit(0), queries.get_tokenizer_path(), END
        ).count()
        == 0
    )


def test_loss_mask_selects_only_assistant_tokens(spark, ids_of):
    turns = [
        (1, 1, "assistant", "Blue."),
        (1, 0, "user", "Which colour?"),
        (1, 2, None, None),
    ] * 2
    turns_df = create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", turns
    )
    [piece] = pack_conversations(turns_df, queries.get_tokenizer_path(), END).collect()
    question = ids_of("Which colour?")
    answer = ids_of("Blue.")
    assert concat_token_ids([piece]) == [*question, *answer, END]
    assert list(piece.loss_mask) == [0] * len(question) + [1] * len(answer) + [0]


def test_sample_conversations_respect_limits_and_split_only_if_oversized(
    spark, sample_dir
):
    turns_df = load_table(spark, sample_dir, "conversations")
    limits = SequenceLimits(2048, 6, 1400)
    rows = pack_conversations(
        turns_df, queries.get_tokenizer_path(), END, limits
    ).collect()
    for pieces in group_rows(rows, "sequence_id", "offset").values():
        assert len(pieces) <= 6 and len(concat_token_ids(pieces)) <= 2048
        assert sum(sum(piece.loss_mask) for piece in pieces) <= 1400
    conversations = group_rows(rows, "conv_id", "start")
    assert len(conversations) == turns_df.select("conv_id").distinct().count()
    for pieces in conversations.values():
        exceeds_limits = (
            pieces[0].example_tokens > 2048 or sum(p.loss_tokens for p in pieces) > 1400
        )
        assert (len(pieces) > 1) == exceeds_limits
