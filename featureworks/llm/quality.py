"""Classify text quality with boosted trees, using features that apply to any whitespace-delimited language."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.llm import arrays
from featureworks.llm.boosting import BoostedTrees, BoostingSettings
from featureworks.llm.documents import sample_labelled_docs, make_text_udf
from featureworks.llm.texts import WordBatch, in_ascii_range

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.5


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named features over each full text. All values are finite, and 0 for null or empty text."""
    words = WordBatch.between_spaces(texts)
    data = words.texts.data
    byte_offsets = words.texts.bounds
    n_bytes = np.diff(byte_offsets) - 1
    n_words = np.diff(words.bounds)
    word_lengths = words.ends - words.starts

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets))

    def mean_per_byte(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(n_bytes, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return arrays.segment_sum(values, words.bounds) / np.maximum(n_words, 1)

    is_upper = in_ascii_range(data, "A", "Z")
    is_digit = in_ascii_range(data, "0", "9")
    is_prose_char = (
        is_upper
        | is_digit
        | in_ascii_range(data, "a", "z")
        | (data == ord("."))
        | (data == ord(","))
    )
    last_bytes = data[words.ends - 1]
    ends_line = in_ascii_range(data[words.ends], "\n", "\r")
    ends_sentence = (
        (last_bytes == ord(".")) | (last_bytes == ord("?")) | (last_bytes == ord("!"))
    )
    n_lines = np.maximum(arrays.segment_sum(ends_line, words.bounds), 1)
    repeats_previous_word = (np.diff(words.hashes, prepend=np.uint64(0)) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    features = {
        "bytes": n_bytes,
        "words": n_words,
        "words_per_line": n_words / n_lines,
        "mean_word_length": mean_per_word(word_lengths),
        "longest_word": arrays.segment_reduce(
            np.maximum, word_lengths, words.bounds, 0
        ),
        "upper_case_share": mean_per_byte(count_bytes(is_upper)),
        "digit_share": mean_per_byte(count_bytes(is_digit)),
        "symbol_share": mean_per_byte(
            count_bytes(in_ascii_range(data, "!", "~") & ~is_prose_char)
        ),
        "non_ascii_share": mean_per_byte(count_bytes(data >= 0x80)),
        "space_share": mean_per_byte(
            n_bytes - arrays.segment_sum(word_lengths, words.bounds)
        ),
        "short_word_share": mean_per_word(word_lengths <= 3),
        "comma_share": mean_per_word(last_bytes == ord(",")),
        "sentence_end_share": mean_per_word(ends_sentence),
        "finished_line_share": arrays.segment_sum(
            ends_line & ends_sentence, words.bounds
        )
        / n_lines,
        "echoed_word_share": mean_per_word(repeats_previous_word),
    }
    for name, (hashes, offsets) in {
        "word": (words.hashes, words.bounds),
        "trigram": words.shingles(3),
    }.items():
        _, counts, distinct_offsets = arrays.segment_value_counts(hashes, offsets)
        total = np.maximum(np.diff(offsets), 1)
        features[f"distinct_{name}_share"] = np.diff(distinct_offsets) / total
        features[f"top_{name}_share"] = (
            arrays.segment_reduce(np.maximum, counts, distinct_offsets, 0) / total
        )
    return features


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _statistics_list_array(texts: pa.Array) -> pa.Array:
    features = _statistics_matrix(texts)
    return arrays.to_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only the ``text`` column."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
        settings: BoostingSettings = BoostingSettings(),
    ) -> QualityClassifier:
        """Train on a table of ``doc_id`` and a binary ``label``, using a hash sample of up to ``max_rows`` documents.

        Features are collected to the driver, but the text is not. Null labels are ignored and duplicate IDs count
        once. With no labelled documents every score is 0.5; with a single class every score is biased towards it.
        """
        features_udf = make_text_udf(
            docs.sparkSession, _statistics_list_array, "array<double>"
        )
        sample_df = sample_labelled_docs(docs, labels, label, max_rows).withColumn(
            "row", features_udf("text")
        )
        train_table = (
            sample_df.groupBy("doc_id", "label")
            .agg(F.max("row").alias("row"))
            .toArrow()
            .sort_by("doc_id")
        )
        n_features = len(text_statistics(pa.array([""])))
        features = (
            train_table["row"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
        )
        return cls(
            BoostedTrees.fit(
                features, train_table["label"].to_numpy().astype(float), settings
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1] based only on ``text``. Null text is scored as an empty string."""
        return docs.withColumn("score", self._scorer(docs)("text"))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at or above the threshold, without adding any columns."""
        return docs.filter(self._scorer(docs)("text") >= threshold)

    def _scorer(self, docs: DataFrame) -> Callable[..., Column]:
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.trees.probabilities(_statistics_matrix(texts)))

        return make_text_udf(docs.sparkSession, score, "double")
