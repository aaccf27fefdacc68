"""Vectorized tokenization and hashing of text batches within a task, without allocating a Python object per word."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featureworks.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    flatten_strings,
    offsets_to_segment_ids,
    pad_segments,
    mix64,
)

PIECE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def pieces(column: pa.Array, chunk_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` each to bound working memory. Individual texts are never split."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class TextBatch:
    """A contiguous UTF-8 buffer of texts, each terminated by a line feed. Null texts are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string column."""
        return cls(
            *flatten_strings(
                pc.binary_join_element_wise(
                    column.cast(pa.string()).fill_null(""), "", "\n"
                )
            )
        )

    def char_offsets(
        self, byte_positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets from the start of the corresponding texts."""
        continuation_positions = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.bounds[text_indices]
        return (
            byte_positions
            - starts
            - np.searchsorted(continuation_positions, byte_positions)
            + np.searchsorted(continuation_positions, starts)
        )

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of all bytes in each range."""
        lengths = ends - starts
        hashes = mix64(
            self.leading_bytes(starts, lengths)
            + (lengths + 1).view(np.uint64) * GOLDEN_RATIO
        )
        long_ranges = np.flatnonzero(lengths > 8)
        if len(long_ranges):
            offsets = lengths_to_offsets((lengths[long_ranges] - 1) >> 3)
            range_ids = offsets_to_segment_ids(offsets)
            byte_offsets = (np.arange(1, offsets[-1] + 1) - offsets[range_ids]) << 3
            tail_blocks = self.leading_bytes(
                starts[long_ranges][range_ids] + byte_offsets,
                lengths[long_ranges][range_ids] - byte_offsets,
            )
            hashes[long_ranges] += np.add.reduceat(
                mix64(tail_blocks - byte_offsets.view(np.uint64) * GOLDEN_RATIO),
                offsets[:-1],
            )
        return hashes

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each range as a little-endian uint64."""
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @functools.cached_property
    def _eights(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class WordBatch:
    """The byte ranges of the words in a :class:`TextBatch`. ``bounds`` holds each text's offsets into the words."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, column: pa.Array) -> WordBatch:
        """Tokenize on ASCII whitespace, preserving case and punctuation."""
        texts = TextBatch.of(column)
        return cls._runs(texts, ~is_space(texts.data))

    @classmethod
    def normalised(cls, column: pa.Array) -> WordBatch:
        """Tokenize into lowercase alphanumeric words. Lowercasing preserves the original code point offsets."""
        texts = TextBatch.of(pc.utf8_lower(column))
        data = texts.data
        is_word_byte = (
            in_ascii_range(data, "a", "z")
            | in_ascii_range(data, "0", "9")
            | (data >= 0x80)
        )
        # U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F cover common non-ASCII whitespace and punctuation.
        two_byte_starts = np.flatnonzero(data == 0xC2)
        three_byte_starts = np.flatnonzero(
            (data[:-1] & 0xFE == 0xE2) & (data[1:] == 0x80)
        )
        is_word_byte[
            np.concatenate(
                [
                    two_byte_starts,
                    two_byte_starts + 1,
                    three_byte_starts,
                    three_byte_starts + 1,
                    three_byte_starts + 2,
                ]
            )
        ] = False
        return cls._runs(texts, is_word_byte)

    @classmethod
    def _runs(cls, texts: TextBatch, is_word_byte: np.ndarray) -> WordBatch:
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return self.texts.hash_ranges(self.starts, self.ends)

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        padded, word_positions = pad_segments(self.hashes, self.bounds, width, 0)
        shingle_hashes = padded[:-width].copy()
        for shift in range(1, width):
            shingle_hashes *= GOLDEN_RATIO
            shingle_hashes += padded[shift : shift - width]
        n_words = np.diff(self.bounds)
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        is_shingle_start = np.arange(len(word_positions)) < np.repeat(
            self.bounds[:-1] + n_shingles, n_words
        )
        return shingle_hashes[word_positions[is_shingle_start]], lengths_to_offsets(
            n_shingles
        )


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return in_ascii_range(data, "\t", "\r") | (data == ord(" "))
