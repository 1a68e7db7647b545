"""Tests for tokenization, record packing, connected components and intermediate tables."""

import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightloom.llm.buckets import Buckets, RecordCodec, mark_duplicates
from flightloom.llm.components import connected_components
from flightloom.llm.runtime import interim_tables, deduplicate_by_id, aggregate_by_key
from flightloom.llm.words import extract_normalised_words, split_words
from flightloom.session import session_settings
from flightloom.storage import get_shared_dir
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, components, words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\naA\0"))
)


def to_word_lists(words) -> list[list[str]]:
    flat_words = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_words_and_hashes_match_regex_tokenizer(texts, lower):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], lower)
    assert to_word_lists(words) == [words_of(text, lower) for text in texts]
    flat_words = sum(to_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(split_words(pa.array(variants)).hashes())) == len(variants)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_normalised_words_are_alphanumeric_sequences(texts):
    def mask_word_chars(text):
        categories = map(unicodedata.category, text or "")
        return "".join(
            "x" if category[0] in "LM" or category == "Nd" else " "
            for category in categories
        )

    actual = to_word_lists(extract_normalised_words(pa.array(texts, pa.string()))[0])
    assert [list(map(mask_word_chars, words)) for words in actual] == [
        mask_word_chars(t).split() for t in texts
    ]


def test_normalised_words_are_lowercase_in_any_script():
    words, _ = extract_normalised_words(pa.array(["ÉTÉ—Привет, “Ω3”"]))
    assert to_word_lists(words) == [["été", "привет", "ω3"]]


def test_packed_records_round_trip_and_salting_spreads_hot_key():
    codec = RecordCodec(key=np.uint64, doc=np.int64)
    doc_ids = np.arange(9000)
    keys = np.random.default_rng(0).integers(0, 2**64, len(doc_ids), np.uint64)
    keys[::3] = keys[0]
    bucket_ids = Buckets(30).salted(keys, mark_duplicates(keys)[1], doc_ids)
    packed = pa.table(codec.pack(Buckets(30), bucket_ids, key=keys, doc=doc_ids))
    unpacked = codec.unpack(packed)
    assert sorted(zip(unpacked.doc, unpacked.key)) == list(zip(doc_ids, keys))
    assert (
        max(len(blob) // 8 for blob in packed["doc"].to_pylist())
        < 1.3 * len(doc_ids) / 30
    )


def test_packing_is_dense_and_routing_is_order_independent_with_millions_of_buckets():
    codec = RecordCodec(key=np.uint64)
    buckets = Buckets(16_000_000, 4001)
    keys = np.random.default_rng(0).integers(0, 2**64, 300_000, np.uint64)
    packed, packed_reversed = (
        codec.pack(buckets, buckets.of(batch), key=batch)
        for batch in (keys, keys[::-1])
    )
    assert len(keys) / len(packed["bucket"]) > 70
    assert len(set(packed["bucket"] % buckets.span)) > buckets.span / 2
    assert list(packed["bucket"]) == list(packed_reversed["bucket"])
    assert not len(pa.table(codec.pack(buckets, buckets.of(keys[:0]), key=keys[:0])))


@pytest.mark.parametrize("task_links", [60, 10_000])
def test_connected_components_handles_chain_star_and_cycles(spark, rng, task_links):
    ids = rng.sample(range(-500, 500), 400)
    edges = [*zip(ids[:199], ids[1:200]), *((ids[200], leaf) for leaf in ids[201:390])]
    edges += [(ids[390], ids[391]), (ids[391], ids[390]), (ids[391], ids[391])]
    with interim_tables(spark, "test") as save:
        components_df = connected_components(
            create_df(spark, "x bigint, y bigint", edges), save, task_links
        )
        assert_rows_equal(components_df, components(ids[:392], edges).items())


def test_interim_tables_are_cleaned_up_after_failure(spark):
    with pytest.raises(InterruptedError), interim_tables(spark, "doomed") as save:
        assert save(spark.range(3)).count() == 3
        raise InterruptedError
    assert not list(Path(get_shared_dir(spark)).glob("doomed-*"))


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (1, None),
        (2, None),
        (None, "c"),
        (None, "c"),
    ]
    expected = [(1, "b"), (2, None), (None, "c"), (None, "c")]
    assert_rows_equal(
        deduplicate_by_id(create_df(spark, DOCUMENT_SCHEMA, rows)), expected
    )


def test_join_with_aggregate_splits_skewed_partition(spark, capsys):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    skewed_df = spark.range(50_000).selectExpr("IF(id % 50 = 0, id, 0) AS key", "id")
    with session_settings(spark, skew_settings):
        joined_df = skewed_df.join(
            aggregate_by_key(skewed_df, ["key"], F.min("id").alias("first")), "key"
        )
        assert len(joined_df.collect()) == 50_000
        assert "skew=true" in get_physical_plan(joined_df, capsys)
