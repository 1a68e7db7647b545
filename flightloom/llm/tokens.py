"""Encode texts as token ids using a pretrained tokenizer from the `tokenizers` library."""

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flightloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    mark_run_starts,
    to_binary_array,
)
from flightloom.llm.words import SPACE, hash_slices, is_whitespace

_MEMORY_BYTES = 40 * 1024 * 1024
_WORDS_PER_RUN = 50
_RUNS_PER_CALL = 4

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _can_split_on_whitespace(definition: dict) -> bool:
    """Return whether splitting a text where whitespace begins leaves its token ids unchanged."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of ASCII whitespace that is guaranteed to follow non-whitespace."""
    positions = np.flatnonzero(is_whitespace(data[2:])) + 2
    prev_bytes = data[positions - 1]
    maybe_unicode_space = np.isin(data[positions - 2], _UNICODE_SPACE_BYTES)
    return positions[
        np.where(prev_bytes < 0x80, prev_bytes > SPACE, ~maybe_unicode_space)
    ]


class _WordTokenCache:
    """Array-backed cache of token ids per word. Words are looked up by hash and verified by bytes."""

    def __init__(self):
        # The empty word is never looked up and acts as a sentinel at the end of the sorted hashes.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)
        self._recurred = np.zeros(1, bool)

    def _forget_rare(self) -> None:
        """Evict words that have had no cache hit since the last eviction."""
        keep_mask = self._recurred
        keep_mask[0] = True
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._hashes = self._hashes[keep_mask[self._places]]
        self._places = (np.cumsum(keep_mask, dtype=np.int32) - 1)[
            self._places[keep_mask[self._places]]
        ]
        self._recurred = np.zeros(len(self._words), bool)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for distinct words. Cache misses are passed to ``encode`` and stored."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget_rare()
        data, offsets = from_binary_array(words, np.uint8)
        hashes = hash_slices(data, offsets[:-1], np.diff(offsets))
        slots = np.searchsorted(self._hashes, hashes)
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        miss_indices = np.flatnonzero(is_miss)[np.argsort(hashes[is_miss])]
        self._recurred[cache_indices[~is_miss]] = True
        self._recurred = np.append(self._recurred, np.zeros(len(miss_indices), bool))
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        self._ids = pa.concat_arrays([self._ids, encode(words.take(miss_indices))])
        self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
        self._hashes = np.insert(
            self._hashes, slots[miss_indices], hashes[miss_indices]
        )
        self._places = np.insert(
            self._places, slots[miss_indices], cache_indices[miss_indices]
        )
        return self._ids.take(cache_indices)


class CachingEncoder:
    """Encoder that returns the same ids as ``Tokenizer.encode``, caching the result for each word."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _can_split_on_whitespace(json.loads(definition))
        self._known = _WordTokenCache()
        # Byte-level tokens have one character per byte; added tokens are plain text.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        if not self._by_word:
            encoded = [self._ids_of([text or ""]) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        data, text_offsets = from_binary_array(texts, np.uint8)
        word_offsets = np.sort(
            np.concatenate([text_offsets, _find_word_boundaries(data)])
        )
        word_offsets = word_offsets[mark_run_starts(word_offsets)]
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._known.ids_of(words.dictionary, self._encode_words)
        token_ids, token_offsets = from_binary_array(encoded.take(words.indices), "<u4")
        return token_ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, segments: list[str]) -> np.ndarray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return np.array(
            self._tokenizer.encode_batch_fast([segments], **options)[0].ids, "<u4"
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in runs, concatenating only where the tokenizer would split them anyway.

        Word boundaries are then recovered from the byte lengths of the tokens.
        """
        data, word_offsets = from_binary_array(words, np.uint8)
        is_run_start = ~np.isin(word_offsets, _find_word_boundaries(data))
        is_run_start[::_WORDS_PER_RUN] = True
        runs = to_binary_array(data, word_offsets[is_run_start]).view(pa.large_string())
        batches = np.array_split(
            runs.to_numpy(zero_copy_only=False), len(runs) // _RUNS_PER_CALL + 1
        )
        token_ids = np.concatenate([self._ids_of(batch.tolist()) for batch in batches])
        return to_binary_array(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), word_offsets
            ),
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> CachingEncoder:
    """One encoder for all tasks of a Python worker, which then share the words it knows."""
    return CachingEncoder(definition)
