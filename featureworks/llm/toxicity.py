"""Detect toxic spans with a conditional random field (CRF), and use them to score documents.

The tagger is trained on texts annotated with toxic spans. If only document-level labels are available,
:func:`featureworks.llm.toxic_cues.label_toxic_spans` derives the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.cluster import ship_library
from featureworks.llm import arrays
from featureworks.llm.bloom import BloomFilter
from featureworks.llm.boosting import sigmoid
from featureworks.llm.crf import LinearChainCRF, SequenceBatch
from featureworks.llm.documents import make_text_udf, with_struct_fields
from featureworks.llm.texts import WordBatch, pieces

STEM_BYTES = (4, 5, 6, 7, 8)
SEQUENCE_TOKENS = 8
MAX_SEQUENCES = 20_000
MAX_FEATURES = 100_000
SPAN_THRESHOLD = 0.3
# Marginals below this are treated as noise and excluded from a document's score, so that length alone cannot raise it.
BACKGROUND_PROBABILITY = 0.01
PASSAGE_TOKENS = 400
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_TOXIC_SEQUENCE_BOOST = 10
_PROBABILITY_EPSILON = 1e-6
_SEVERITY_PENALTY = 0.3
_NEWTON_STEPS = 25
_EVIDENCE_SCHEMA = "strength double, is_toxic boolean, weight bigint"
_SEQUENCES_SCHEMA = "n_tokens bigint, tags bigint, cells array<bigint>"


def extract_token_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return token indices and 64-bit feature keys: one for the whole word, and one for each stem shorter than it."""
    lengths = words.ends - words.starts
    prefixes = words.texts.leading_bytes(words.starts, lengths)
    token_indices = [np.arange(len(lengths))]
    keys = [words.hashes]
    for n_bytes in STEM_BYTES:
        token_indices.append(np.flatnonzero(lengths > n_bytes))
        keys.append(
            arrays.mix64(
                (prefixes[token_indices[-1]] << np.uint64(64 - 8 * n_bytes))
                + np.uint64(n_bytes)
            )
        )
    return np.concatenate(token_indices), np.concatenate(keys).view(np.int64)


def tags_to_spans(words: WordBatch, is_tagged: np.ndarray) -> pa.Array:
    """Return the code point ranges of the runs of consecutive tagged tokens in each text."""
    tagged_indices = np.flatnonzero(is_tagged)
    run_offsets = arrays.run_offsets(
        tagged_indices + words.owners[tagged_indices] - np.arange(len(tagged_indices))
    )
    first_tokens = tagged_indices[run_offsets[:-1]]
    last_tokens = tagged_indices[run_offsets[1:] - 1]
    byte_offsets = np.array([words.starts[first_tokens], words.ends[last_tokens]])
    starts, ends = words.texts.char_offsets(byte_offsets, words.owners[first_tokens])
    return arrays.to_list_array(
        arrays.to_struct_array({"start": starts, "end": ends}),
        np.searchsorted(first_tokens, words.bounds),
    )


class Vocabulary:
    """A set of feature keys, indexed in ascending order."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.sort(keys)
        self._filter = BloomFilter.of_array(keys)

    def chains(self, words: WordBatch) -> SequenceBatch:
        """Encode the texts as token sequences, dropping out-of-vocabulary features."""
        token_indices, keys = extract_token_features(words)
        candidates = self._filter.possible_members(keys)
        feature_ids = arrays.lookup_sorted(self.keys, keys[candidates])
        return SequenceBatch(
            words.bounds,
            token_indices[candidates[feature_ids >= 0]],
            feature_ids[feature_ids >= 0],
        )


class _Evidence(NamedTuple):
    """Per text: the probability that any token is toxic, and the log-scaled evidence in the most toxic passage."""

    any_toxic: np.ndarray
    strength: np.ndarray

    @classmethod
    def of(cls, marginals: np.ndarray, offsets: np.ndarray) -> _Evidence:
        signal_indices = np.flatnonzero(marginals >= BACKGROUND_PROBABILITY)
        text_offsets = np.searchsorted(signal_indices, offsets)
        surprisals = -np.log(
            np.maximum(1 - marginals[signal_indices], _PROBABILITY_EPSILON)
        )
        text_starts = text_offsets[arrays.offsets_to_segment_ids(text_offsets)]
        passage_starts = np.maximum(
            np.searchsorted(signal_indices, signal_indices - PASSAGE_TOKENS),
            text_starts,
        )
        prefix_sums = np.concatenate([[0], np.cumsum(surprisals)])
        max_passage_sums = arrays.segment_reduce(
            np.maximum, prefix_sums[1:] - prefix_sums[passage_starts], text_offsets, 0
        )
        return cls(
            1 - np.exp(-arrays.segment_sum(surprisals, text_offsets)),
            np.log1p(max_passage_sums),
        )


@dataclass(frozen=True)
class ToxicityTagger:
    """Tags each token (a lower-cased run of letters and digits) in a text as toxic or not.

    A single ambiguous word need not make a document toxic. ``severity`` holds the intercept and slope of a logistic
    model that predicts document toxicity from the evidence in the most toxic passage, so clean text around that
    passage never lowers a score.
    """

    vocabulary: Vocabulary
    field: LinearChainCRF
    severity: tuple[float, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_sequences: int = MAX_SEQUENCES,
        max_features: int = MAX_FEATURES,
    ) -> ToxicityTagger:
        """Train on a DataFrame of ``text`` and ``spans``; a token is toxic if it starts inside one of the spans.

        The vocabulary holds the ``max_features`` most frequent features of toxic tokens. Texts are split into short
        sequences, duplicates are aggregated into counts, and the CRF is fitted on a weighted sample of at most
        ``max_sequences``. Null spans are treated as empty. If there are no toxic tokens, every score is 0.
        """
        ship_library(labelled_df.sparkSession)
        labelled_df = labelled_df.select(
            "text", F.array_compact(F.col("spans").cast(SPANS_SCHEMA)).alias("spans")
        )
        counts_df = (
            labelled_df.mapInArrow(_extract_toxic_features, "key bigint")
            .groupBy("key")
            .count()
        )
        vocabulary = Vocabulary(
            counts_df.orderBy(F.desc("count"), "key")
            .limit(max_features)
            .toArrow()["key"]
            .to_numpy()
        )
        sequences_df = labelled_df.mapInArrow(
            lambda batches: _encode_sequences(batches, vocabulary), _SEQUENCES_SCHEMA
        )
        crf = LinearChainCRF.fit(
            *_priority_sample(sequences_df, max_sequences), len(vocabulary.keys)
        )
        evidence_df = labelled_df.mapInArrow(
            lambda batches: _compute_weighted_evidence(batches, vocabulary, crf),
            _EVIDENCE_SCHEMA,
        )
        evidence_df = evidence_df.groupBy("strength", "is_toxic").agg(
            F.sum("weight").alias("weight")
        )
        return cls(
            vocabulary,
            crf,
            _fit_severity(
                np.array(sorted(evidence_df.collect()), float).reshape(-1, 3)
            ),
        )

    def tag(self, docs: DataFrame, span_threshold: float = SPAN_THRESHOLD) -> DataFrame:
        """Add ``score`` and ``toxic_spans`` columns, computed independently for each row from its full text.

        The score is the probability that any token is toxic, times the probability that the most toxic passage makes
        the document toxic. The spans are the code point ranges of the runs of tokens whose marginal is at least
        ``span_threshold``. A null or empty text scores 0.
        """
        return_type = f"struct<score: double, toxic_spans: {SPANS_SCHEMA}>"
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: self._assess(texts, span_threshold),
            return_type,
        )
        return with_struct_fields(docs, score_udf("text"))

    def _assess(self, texts: pa.Array, span_threshold: float) -> pa.Array:
        words = WordBatch.normalised(texts)
        marginals, _ = self.field.marginals(self.vocabulary.chains(words))
        any_toxic, strength = _Evidence.of(marginals, words.bounds)
        scores = any_toxic * sigmoid(self.severity[0] + self.severity[1] * strength)
        spans = tags_to_spans(words, marginals >= span_threshold)
        return arrays.to_struct_array({"score": scores.round(9), "toxic_spans": spans})


def _iter_tagged_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[WordBatch, np.ndarray]]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            words = WordBatch.normalised(batch["text"][chunk])
            offsets = words.texts.char_offsets(words.starts, words.owners)
            tags = np.zeros(len(words.starts), bool)
            for text_start, text_end, spans in zip(
                words.bounds, words.bounds[1:], batch["spans"][chunk].to_pylist()
            ):
                for span in spans or []:
                    start, end = text_start + np.searchsorted(
                        offsets[text_start:text_end],
                        [span["start"] or 0, span["end"] or 0],
                    )
                    tags[start:end] = True
            yield words, tags


def _extract_toxic_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for words, tags in _iter_tagged_words(batches):
        token_indices, keys = extract_token_features(words)
        yield pa.record_batch({"key": keys[tags[token_indices]]})


def _encode_sequences(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each sequence as its length, a tag bitmask and ``cells`` (``feature_id * SEQUENCE_TOKENS + position``)."""
    for words, tags in _iter_tagged_words(batches):
        positions = (
            np.arange(len(tags)) - words.bounds[words.owners]
        ) % SEQUENCE_TOKENS
        offsets = np.append(np.flatnonzero(positions == 0), len(tags))
        sequences = vocabulary.chains(words)
        order = np.argsort(sequences.tokens, kind="stable")
        token_indices = sequences.tokens[order]
        feature_ids = sequences.features[order]
        yield pa.record_batch(
            {
                "n_tokens": np.diff(offsets),
                "tags": arrays.segment_sum(tags << positions, offsets),
                "cells": arrays.to_list_array(
                    feature_ids * SEQUENCE_TOKENS + positions[token_indices],
                    np.searchsorted(token_indices, offsets),
                ),
            }
        )


def _compute_weighted_evidence(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, crf: LinearChainCRF
) -> Iterator[pa.RecordBatch]:
    """Yield each text's rounded evidence strength, weighted by the probability (in percent) of any toxic token."""
    for words, tags in _iter_tagged_words(batches):
        evidence = _Evidence.of(
            crf.marginals(vocabulary.chains(words))[0], words.bounds
        )
        yield pa.record_batch(
            {
                "strength": evidence.strength.round(2),
                "is_toxic": arrays.segment_sum(tags, words.bounds) > 0,
                "weight": (100 * evidence.any_toxic).round().astype(np.int64),
            }
        )


def _fit_severity(evidence: np.ndarray) -> tuple[float, float]:
    """Fit an L2-regularised logistic regression with Newton's method, and return its intercept and slope."""
    strengths = evidence[:, 0]
    labels = evidence[:, 1]
    weights = evidence[:, 2] / 100
    mean_strength = weights @ strengths / max(weights.sum(), 1e-9)
    design_matrix = np.column_stack([np.ones(len(evidence)), strengths - mean_strength])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (
            weights * probs * (1 - probs)
        ) @ design_matrix + _SEVERITY_PENALTY * np.eye(2)
        coefs += np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (labels - probs)) - _SEVERITY_PENALTY * coefs,
        )
    return float(coefs[0] - coefs[1] * mean_strength), float(coefs[1])


def _priority_sample(
    sequences_df: DataFrame, max_sequences: int
) -> tuple[SequenceBatch, np.ndarray, np.ndarray]:
    """Draw a priority sample (Duffield, Lund and Thorup, 2007) that oversamples toxic sequences.

    Returns the sampled sequences, their tags and their weights.
    """
    boost = F.when(F.col("tags") > 0, _TOXIC_SEQUENCE_BOOST).otherwise(1)
    uniform_hash = (F.pmod(F.xxhash64("n_tokens", "tags", "cells"), 1 << 40) + 1) / (
        1 << 40
    )
    counts_df = sequences_df.groupBy("n_tokens", "tags", "cells").count()
    priorities_df = counts_df.withColumns(
        {"boost": boost, "priority": F.col("count") * boost / uniform_hash}
    )
    table = priorities_df.orderBy(F.desc("priority")).limit(max_sequences + 1).toArrow()
    priority_threshold = (
        table["priority"][-1].as_py() if len(table) > max_sequences else 0
    )
    table = table[:max_sequences]

    offsets = arrays.lengths_to_offsets(table["n_tokens"].to_numpy())
    packed_features = table["cells"].combine_chunks()
    sequence_ids = arrays.offsets_to_segment_ids(offsets)
    tags = (
        table["tags"].to_numpy()[sequence_ids]
        >> (np.arange(offsets[-1]) - offsets[sequence_ids])
        & 1
        == 1
    )
    feature_ids, positions = np.divmod(
        packed_features.flatten().to_numpy(), SEQUENCE_TOKENS
    )
    sequences = SequenceBatch(
        offsets,
        np.repeat(offsets[:-1], packed_features.value_lengths().to_numpy()) + positions,
        feature_ids,
    )
    return (
        sequences,
        tags,
        np.maximum(
            table["count"].to_numpy(), priority_threshold / table["boost"].to_numpy()
        ),
    )
