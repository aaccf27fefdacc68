"""A Bloom filter over 64-bit hashes, used by tasks to discard most non-matching keys before an exact lookup."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 128
MAX_BITS = 1 << 28
N_PROBES = 6

_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives. Once it reaches ``MAX_BITS``, its false positive rate rises."""

    cells: np.ndarray

    @classmethod
    def of_array(cls, keys: np.ndarray) -> BloomFilter:
        """Build a filter from an in-memory array of keys."""
        bits = np.zeros(_compute_n_bits(len(keys)), bool)
        for probe in range(N_PROBES):
            bits[_bit_indices(keys, probe, len(bits))] = True
        return cls(np.packbits(bits, bitorder="little"))

    @classmethod
    def of_column(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of any size, aggregating the bits without collecting keys to the driver."""
        n_bits = _compute_n_bits(df.count())
        key = F.col(column)
        probes = [
            F.shiftright(key, 32) + probe * key.bitwiseAND(_LOW_32_BITS_MASK)
            for probe in range(N_PROBES)
        ]
        bits_df = df.select(
            F.explode(
                F.array(*(probe.bitwiseAND(n_bits - 1) for probe in probes))
            ).alias("bit")
        )
        merged = (
            bits_df.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, "<i8")
        words[merged[0].to_numpy()] = merged[1].to_numpy()
        return cls(words.view(np.uint8))

    def possible_members(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        indices = np.flatnonzero(self._is_set(keys, 0))
        for probe in range(1, N_PROBES):
            indices = indices[self._is_set(keys[indices], probe)]
        return indices

    def _is_set(self, keys: np.ndarray, probe: int) -> np.ndarray:
        bit_indices = _bit_indices(keys, probe, 8 * len(self.cells))
        return (
            self.cells.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)


def _compute_n_bits(n_keys: int) -> int:
    return min(MAX_BITS, 1 << (BITS_PER_KEY * max(n_keys, 1) - 1).bit_length())


def _bit_indices(keys: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    return (
        (keys >> 32) + probe * (keys & _LOW_32_BITS_MASK) if probe else keys >> 32
    ) & (n_bits - 1)
