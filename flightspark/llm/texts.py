"""Vectorized word tokenization over UTF-8 bytes, with words represented as 64-bit hashes.

Two distinct words, lines or word sequences have a hash collision probability of about 1 in 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightspark.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    owners,
    places,
)

WHITESPACE = b" \t\n\v\f\r"
SPACE_BYTE = ord(" ")
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


# Byte translation tables for tokenization, which map separators to spaces. Lowercasing only applies to A-Z.
WHITESPACE_TABLE = _build_translation_table(WHITESPACE, lower=False)
WHITESPACE_LOWER_TABLE = _build_translation_table(WHITESPACE, lower=True)
ALPHANUMERIC_LOWER_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)


def concat_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate `texts`, wrapping each in `before` and `after`, and return the bytes and each text's bounds."""
    prefix, suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    joined = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )
    _, offsets, content = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return content[: bounds[-1]].to_pybytes(), bounds


def sliding_uint64_view(content: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of zero-padded `content`, including its end."""
    return np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))


def hash_spans(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of `content`, computed over all of its bytes."""
    uint64_view = sliding_uint64_view(content)
    hashes = mix64(
        (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    bounds = lengths_to_bounds((lengths[long_spans] - 1) // 8)
    span_indexes = long_spans[owners(bounds)]
    chunk_offsets = 8 * (places(bounds) + 1)
    tail_chunks = (
        uint64_view[starts[span_indexes] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_indexes] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_chunks - chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        bounds[:-1],
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text `i` spans the word indexes `bounds[i]:bounds[i + 1]`."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize `texts`. `starts` holds byte offsets into the concatenated texts, each followed by a newline."""
        content, text_bounds = concat_text_bytes(texts, after=b"\n")
        content = content.translate(translation_table)
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(content, np.uint8) != SPACE_BYTE, prepend=False)
        )
        starts = word_boundaries[::2].copy()
        return cls(
            content,
            starts,
            word_boundaries[1::2] - starts,
            np.searchsorted(starts, text_bounds),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.content, self.starts, self.lengths)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.bounds)

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each word within its text."""
        return places(self.bounds)

    def ngrams(self, size: int) -> np.ndarray:
        """Return the hash of the `size`-word n-gram ending at each word, truncated at the start of its text."""
        first_word_indexes = self.bounds[:-1][self.counts > 0]
        ngrams = self.hashes
        for _ in range(size - 1):
            prefix_hashes = np.roll(ngrams, 1) * GOLDEN_RATIO_64
            prefix_hashes[first_word_indexes] = 0
            ngrams = prefix_hashes + self.hashes
        return ngrams


def hash_with_text_index(hashes: np.ndarray, text_indexes: np.ndarray) -> np.ndarray:
    """Combine `hashes` with their text indexes into keys that only match for equal hashes within the same text."""
    return mix64(hashes) + text_indexes.view(np.uint64) * GOLDEN_RATIO_64
