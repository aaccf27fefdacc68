"""Similarity digests built from statistically improbable features, based on Roussev (2010).

Each window of ``WINDOW_BYTES`` bytes gets an entropy score, and scores are ranked by their rarity in a corpus. Each run
of ``WINDOW_BYTES`` consecutive windows votes for its rarest window, and windows with enough votes become features.
Features are inserted into a sequence of small Bloom filters in order of appearance, and texts are compared by the bit
overlap of their filters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.cluster import ship_library
from featureworks.llm import arrays
from featureworks.llm.documents import make_text_udf, with_struct_fields
from featureworks.llm.texts import TextBatch, pieces

WINDOW_BYTES = 32
MIN_VOTES = 8
MAX_SCORE = 1000
# Windows below this score consist mostly of one repeated byte. They are rare but uninformative.
MIN_ENTROPY_SCORE = 100
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5
# An overlap counts only if it exceeds the expected random overlap by this many standard deviations.
MIN_SIGNIFICANCE = 4

_COUNTS = np.arange(WINDOW_BYTES + 1)
_COUNT_LOG_COUNT = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_ENTROPY_DELTAS = np.diff(
    np.round(MAX_SCORE * _COUNT_LOG_COUNT / _COUNT_LOG_COUNT[-1])
).astype(np.int16)
_FILTER_PAIRS_PER_BATCH = 1 << 14


def entropy_scores(texts: TextBatch) -> np.ndarray:
    """Return the entropy of the window starting at each byte, scaled from 0 to ``MAX_SCORE``.

    Windows that extend past the end of their text get the sentinel value ``MAX_SCORE + 1``.
    """
    data = texts.data
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    # Update sum(count * log(count)) incrementally: add the byte entering the window and subtract the one leaving.
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-WINDOW_BYTES])
    scores = np.roll(MAX_SCORE - np.cumsum(deltas, dtype=np.int16), 1 - WINDOW_BYTES)
    scores[np.maximum(texts.bounds[1:, None] - _COUNTS[1:], 0)] = MAX_SCORE + 1
    return scores


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints texts using entropy score ranks, rarest first. Comparable fingerprints require identical ranks."""

    ranks: tuple[int, ...]

    @classmethod
    def fit(cls, docs: DataFrame) -> Fingerprinter:
        """Rank entropy scores by their corpus frequency. Ties, as with empty input, go to the lower score."""
        ship_library(docs.sparkSession)
        histogram = (
            docs.select("text")
            .mapInArrow(_count_entropy_scores, "score bigint, n bigint")
            .groupBy("score")
            .sum("n")
        )
        counts = dict(histogram.collect())
        order = sorted(
            range(MAX_SCORE + 1),
            key=lambda score: (score < MIN_ENTROPY_SCORE, counts.get(score, 0)),
        )
        return cls(tuple(np.argsort(order).tolist()))

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add a binary ``fingerprint`` column computed from each row's full text, independently of other rows.

        A text shorter than one window is used as a single feature. Null texts are treated as empty.
        """
        return docs.withColumn(
            "fingerprint",
            make_text_udf(docs.sparkSession, self.digests, "binary")("text"),
        )

    def compare(self, docs: DataFrame, others: Sequence[str]) -> DataFrame:
        """Add ``fingerprint``, plus ``<name>_fingerprint`` and ``<name>_likeness`` for each text column in ``others``.

        Fingerprints are the same as from :meth:`fingerprint`. Texts repeated within a batch slice are hashed only once.
        """
        ship_library(docs.sparkSession)
        fields = "".join(
            f", `{name}_fingerprint`: binary, `{name}_likeness`: double"
            for name in others
        )

        @F.arrow_udf(f"struct<fingerprint: binary{fields}>")
        def compare_udf(*columns: pa.Array) -> pa.Array:
            slices = pieces(columns[0])
            return pa.concat_arrays(
                [
                    self._compare([column[row_slice] for column in columns], others)
                    for row_slice in slices
                ]
            )

        return with_struct_fields(docs, compare_udf("text", *others))

    def digests(self, column: pa.Array) -> pa.Array:
        """Return the digest of each text in an Arrow column as concatenated Bloom filters."""
        doc_indices, hashes = self._features(TextBatch.of(column))
        offsets = np.searchsorted(doc_indices, np.arange(len(column) + 1))
        filter_offsets = arrays.lengths_to_offsets(
            -(-np.diff(offsets) // FEATURES_PER_FILTER)
        )
        filter_ids = (
            filter_offsets[doc_indices]
            + (np.arange(len(doc_indices)) - offsets[doc_indices])
            // FEATURES_PER_FILTER
        )
        bits = np.zeros(filter_offsets[-1] * FILTER_BITS, bool)
        for _ in range(BITS_PER_FEATURE):
            bits[filter_ids * FILTER_BITS + (hashes & FILTER_BITS - 1)] = True
            hashes = hashes >> FILTER_BITS.bit_length() - 1
        return arrays.to_binary_array(
            np.packbits(bits), filter_offsets * (FILTER_BITS // 8)
        )

    def _features(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and hash of each feature, deduplicated per document, in order of appearance."""
        position_bits = len(texts.data).bit_length()
        dtype = np.min_scalar_type(MAX_SCORE + 2 << position_bits)
        keys = (np.array([*self.ranks, MAX_SCORE + 1], dtype) << position_bits).take(
            entropy_scores(texts)
        )
        keys |= np.arange(len(keys), dtype=dtype)
        min_keys = arrays.sliding_minimum(
            np.concatenate([np.full(WINDOW_BYTES, keys[-1]), keys]), WINDOW_BYTES
        )
        run_offsets = arrays.run_offsets(min_keys)
        selected_keys = min_keys[
            run_offsets[:-1][np.diff(run_offsets) >= MIN_VOTES]
        ].astype(np.int64)
        window_starts = (
            selected_keys[selected_keys >> position_bits <= MAX_SCORE]
            & (1 << position_bits) - 1
        )

        starts = np.sort(
            np.concatenate(
                [
                    window_starts,
                    texts.bounds[:-1][np.diff(texts.bounds) <= WINDOW_BYTES],
                ]
            )
        )
        doc_indices = arrays.offsets_to_segment_ids(
            np.searchsorted(starts, texts.bounds)
        )
        ends = np.minimum(starts + WINDOW_BYTES, texts.bounds[doc_indices + 1] - 1)
        hashes = texts.hash_ranges(starts, ends).view(np.int64)
        first_occurrences = np.sort(
            np.unique(hashes + doc_indices, return_index=True)[1]
        )
        return doc_indices[first_occurrences], hashes[first_occurrences]

    def _compare(self, columns: Sequence[pa.Array], others: Sequence[str]) -> pa.Array:
        encoded = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        dictionary_digests = pa.concat_arrays(
            [
                self.digests(encoded.dictionary[row_slice])
                for row_slice in pieces(encoded.dictionary)
            ]
        )
        text_digests, *other_digests = (
            dictionary_digests.take(indices)
            for indices in np.split(encoded.indices.to_numpy(), len(columns))
        )
        fields = {"fingerprint": text_digests}
        for name, digests in zip(others, other_digests):
            fields[f"{name}_fingerprint"] = digests
            fields[f"{name}_likeness"] = likenesses(text_digests, digests)
        return arrays.to_struct_array(fields)


def with_similarity(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add a ``likeness`` column with the similarity of two fingerprint columns, or null if either is null."""
    ship_library(pairs.sparkSession)
    return pairs.withColumn(
        "likeness", F.arrow_udf(likenesses, "double")(left_col, right_col)
    )


def likenesses(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Apply :func:`likeness` element-wise to two arrays of digests."""
    pairs = zip(ones.to_pylist(), others.to_pylist())
    return pa.array(
        [likeness(left, right) if left and right else None for left, right in pairs],
        pa.float64(),
    )


def likeness(left: bytes, right: bytes) -> float:
    """Estimate the containment of the smaller text in the larger, from 0 to 1. Symmetric, and 1 for equal digests.

    Each filter in the smaller digest is scored against its best match in the larger: the shared bits beyond those
    expected by chance, as a fraction of the maximum possible. Scores are averaged, weighted by each filter's set bits.
    """
    smaller, larger = sorted(
        (left, right), key=lambda digest: (int.from_bytes(digest).bit_count(), digest)
    )
    queries, targets = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (smaller, larger)
    )
    fill_ratio = np.bitwise_count(targets).sum(axis=1) / FILTER_BITS
    matched_bits = 0.0
    total_bits = 0
    batch_size = max(1, _FILTER_PAIRS_PER_BATCH // len(targets))
    for start in range(0, len(queries), batch_size):
        filters = queries[start : start + batch_size, None]
        n_bits = np.bitwise_count(filters).sum(axis=2)
        expected_overlap = n_bits * fill_ratio
        excess = np.bitwise_count(filters & targets).sum(axis=2) - expected_overlap
        excess[
            excess < MIN_SIGNIFICANCE * np.sqrt(expected_overlap * (1 - fill_ratio)) + 1
        ] = 0
        matched_bits += (excess / (1 - fill_ratio)).max(axis=1).sum()
        total_bits += n_bits.sum()
    return min(1.0, round(float(matched_bits / total_bits), 9))


def _count_entropy_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(MAX_SCORE + 2, np.int64)
    for batch in batches:
        for row_slice in pieces(batch["text"]):
            counts += np.bincount(
                entropy_scores(TextBatch.of(batch["text"][row_slice])),
                minlength=len(counts),
            )
    yield pa.record_batch({"score": np.flatnonzero(counts), "n": counts[counts > 0]})
