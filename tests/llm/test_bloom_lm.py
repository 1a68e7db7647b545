"""Tests for the Bloom filter language model, using exact counts as the reference."""

import math
import time
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from flightloom.llm import bloom_lm, queries
from flightloom.llm.arrays import distinct_hashes, mix
from flightloom.llm.bloom_lm import score_texts, train_model
from flightloom.llm.buckets import Buckets
from flightloom.llm.runtime import map_texts
from flightloom.session import session_settings
from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    read_table_rows,
    to_normalized_tuples,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_diverse_text,
    with_conflicting_columns,
    words_of,
)

END = object()


def tokenize(text):
    return [*words_of(text, lower=True), END]


def extract_ngrams(text, order):
    """Yield the n-grams ending at each token, shortest first."""
    tokens = [END, *tokenize(text)]
    for end in range(2, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]


def reference_score(text, counts, order):
    """Compute the model's score using a dictionary of counts instead of the Bloom filter."""
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    log_prob = 0

    def get_quantized_count(ngram):
        return counts[ngram] and 0.75 * 2 ** counts[ngram].bit_length() - 0.5

    for unigram, *higher_order_ngrams in extract_ngrams(text, order):
        prob = (get_quantized_count(unigram) + 0.5) / smoothed_total
        for ngram in higher_order_ngrams:
            if counts[ngram[:-1]]:
                prob = (
                    0.3 * get_quantized_count(ngram) / get_quantized_count(ngram[:-1])
                    + 0.7 * prob
                )
        log_prob += math.log10(prob)
    return log_prob


def test_base_scores_are_exact_and_context_improves_held_out_scores(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    rows = queries.document_likelihoods(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokenize(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.8 * len(
        held_out_ids
    )


@pytest.mark.usefixtures("many_buckets")
@pytest.mark.parametrize("order", [1, 3])
def test_scores_approximate_reference_with_and_without_broadcast(spark, rng, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_diverse_text(rng, 300, "abc") for _ in range(60)),
    ]
    train_texts = texts[:50]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    model = train_model(create_documents_df(spark, train_texts), order)
    assert (
        model.filter_bytes < 8 * len(counts)
        and model.size_bytes < bloom_lm.BROADCAST_BYTES
    )
    scores_df = score_texts(docs_df, model)
    for row in scores_df.where("n_tokens > 100").collect():
        expected = reference_score(texts[row.doc_id], counts, order)
        assert row.score == pytest.approx(expected, rel=0.03, abs=1)
    assert_rows_equal(
        score_texts(docs_df, model, broadcast_bytes=0), to_normalized_tuples(scores_df)
    )


def test_two_stage_shuffle_pre_aggregates_hot_ngrams(spark):
    codec = bloom_lm._NGRAM_RECORDS
    buckets = Buckets(4, span=2)
    texts_df = spark.range(24, numPartitions=24).selectExpr("'the the' AS text")
    count_ngrams = partial(bloom_lm._count_grams, order=1, buckets=buckets)
    shuffled_df = codec.relayed(
        buckets,
        map_texts(texts_df, count_ngrams, codec.schema),
        bloom_lm._sum_ngram_counts,
    )
    records = codec.unpack(shuffled_df.toArrow())
    assert len(records.key) <= 2 * buckets.span and records.count.sum() == 24 * 3


@pytest.mark.parametrize("broadcast_bytes", [0, bloom_lm.BROADCAST_BYTES])
def test_handles_empty_training_set_duplicate_rows_and_null_ids(spark, broadcast_bytes):
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [(1, "a b"), (1, "a b"), (None, None)])
    model = train_model(docs_df.limit(0))
    expected = [(1, 3, 0, 0, 0), (1, 3, 0, 0, 0), (None, 1, 0, 0, 0)]
    assert_rows_equal(
        score_texts(docs_df, model, broadcast_bytes=broadcast_bytes), expected
    )
    assert score_texts(
        docs_df.limit(0), model, broadcast_bytes=broadcast_bytes
    ).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
def test_distinct_hashes_is_exact_when_only_low_bits_differ(size):
    numbers = np.random.default_rng(size).integers(0, 900, size, np.uint64)
    for hashes in (mix(numbers), numbers, ~numbers, mix(numbers // 3) ^ numbers % 3):
        for actual, expected in zip(
            distinct_hashes(hashes), np.unique(hashes, return_inverse=True)
        ):
            assert actual.tolist() == expected.tolist()


def test_distributed_model_scores_are_materialized(spark, capsys):
    docs_df = create_documents_df(spark, ["a b", "b c"])
    scores_df = score_texts(docs_df, train_model(docs_df), broadcast_bytes=0)
    assert (
        "Exchange" not in get_physical_plan(scores_df, capsys)
        and scores_df.count() == 2
    )


def test_unresponsive_worker_fails_task_after_idle_timeout(spark, monkeypatch):
    monkeypatch.setattr(
        bloom_lm, "_count_grams", lambda chunk, order, buckets: time.sleep(30)
    )
    timeout_settings = {"spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "2"}
    with session_settings(spark, timeout_settings), pytest.raises(
        Py4JJavaError, match="Python worker"
    ):
        train_model(create_documents_df(spark, ["a b"]))
