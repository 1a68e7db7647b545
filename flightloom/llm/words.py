"""Vectorised word tokenisation and hashing over UTF-8 byte buffers."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flightloom.llm.arrays import from_binary_array, mix, concat_ranges

# Character classes. Caseless letters and combining marks are classified as LOWER.
OTHER, DIGIT, LOWER, UPPER = range(4)

SPACE = ord(" ")

_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_WINDOW_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``k`` is ``data[starts[k]:ends[k]]``. Text boundaries are stored as byte positions in
    ``offsets`` and as word indices in ``bounds``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def where(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Split `concat_text_bytes` output into words, one per run of True in ``word_mask``."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by one space, and return the bytes and text offsets.

    Nulls are treated as empty strings.
    """
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
    return from_binary_array(
        pc.binary_join_element_wise(binary_texts, empty, space), np.uint8
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(9) <= 4)


def split_words(texts: pa.Array, lower_ascii: bool = False) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z first if ``lower_ascii`` is set."""
    data, offsets = concat_text_bytes(texts)
    if lower_ascii:
        data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(32)
    return Words.where(data, offsets, ~is_whitespace(data))


def extract_normalised_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercased alphanumeric words and the original class of each first character."""
    data, offsets = concat_text_bytes(texts)
    lowercased, char_classes = fold_case(data)
    words = Words.where(lowercased, offsets, char_classes != OTHER)
    return words, char_classes[words.starts]


def hash_word_list(text: str) -> np.ndarray:
    """Tokenise a text with `extract_normalised_words` and return its distinct word hashes."""
    return np.unique(extract_normalised_words(pa.array([text]))[0].hashes())


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return UPPER
    return LOWER if category[0] in "LM" else DIGIT if category == "Nd" else OTHER


_ASCII_KINDS = bytes(
    _classify_character(chr(byte)) if byte < 128 else OTHER for byte in range(256)
)


def _fold_character(code: int) -> tuple[int, int]:
    encoded = code.to_bytes(4, "little").rstrip(b"\0")
    character = encoded.decode(errors="replace")[0]
    char_class = _classify_character(character)
    lowercased = character.lower().encode()
    can_fold_in_place = char_class == UPPER and len(lowercased) == len(encoded)
    return (
        int.from_bytes(lowercased, "little") if can_fold_in_place else code
    ), char_class


def fold_case(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased UTF-8 bytes and the original character class of each byte.

    The few letters whose lowercase form has a different byte length are left unchanged.
    """
    buffer = bytearray(data)
    lowercased = np.frombuffer(buffer.lower(), np.uint8)
    char_classes = np.frombuffer(buffer.translate(_ASCII_KINDS), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    codes, inverse = np.unique(
        _sliding_uint64_view(data)[lead_offsets] & _BYTE_MASKS[widths],
        return_inverse=True,
    )
    folded = np.array(
        [_fold_character(code) for code in codes.tolist()], np.int64
    ).reshape(-1, 2)
    new_codes, new_classes = folded[inverse].T
    for byte_index in range(4):
        update_mask = (widths > byte_index) & (new_classes != OTHER)
        lowercased[lead_offsets[update_mask] + byte_index] = (
            new_codes[update_mask] >> 8 * byte_index
        ) & 0xFF
        char_classes[lead_offsets[update_mask] + byte_index] = new_classes[update_mask]
    return lowercased, char_classes


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte slice. Slices must be non-empty."""
    blocks = _sliding_uint64_view(data)
    first_blocks = blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix(first_blocks ^ (lengths.astype(np.uint64) * _WINDOW_FACTORS[0]))
    for offset in range(8, _LONG_WORD_BYTES, 8):
        indices = np.flatnonzero(lengths > offset)
        next_blocks = (
            blocks[starts[indices] + offset]
            & _BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
        )
        hashes[indices] = mix(hashes[indices] ^ next_blocks)
    for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int, variant: int = 0) -> np.ndarray:
    """Hash each sliding window (n-gram) of ``width`` words. Variants 0 and 1 are independent."""
    window_count = max(len(hashes) - width + 1, 0)
    hashes = mix(hashes) if variant else hashes
    combined = hashes[:window_count].copy()
    for offset in range(1, width):
        combined *= _WINDOW_FACTORS[variant]
        combined += hashes[offset : offset + window_count]
    return mix(combined)


def locate_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and global word offset of each window contained in a single text."""
    window_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
        bounds[:-1], window_counts
    )
