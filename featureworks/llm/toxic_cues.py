"""Derive token-level toxicity labels from document-level labels.

A *cue* is a word or stem that occurs mostly in toxic documents, at a statistically significant rate. Its occurrences
in toxic documents are labelled toxic. Those in clean documents are not, and serve as negative examples for the tagger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint, repartition_if_small
from featureworks.llm import arrays
from featureworks.llm.documents import sample_labelled_docs, make_text_udf
from featureworks.llm.texts import WordBatch, pieces
from featureworks.llm.toxicity import (
    MAX_FEATURES,
    SPANS_SCHEMA,
    Vocabulary,
    tags_to_spans,
    extract_token_features,
)

MAX_TRAINING_ROWS = 10_000
MIN_CUE_PRECISION = 0.5
MAX_EXPECTED_FALSE_CUES = 0.5

_N_MINHASHES = 4


def label_toxic_spans(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and toxic ``spans`` for a hash sample of at most ``max_rows`` labelled documents.

    Null labels are ignored. Exact and near duplicates are removed, because otherwise every word of a frequently
    duplicated toxic text would look like a cue.
    """
    sample_df = _drop_near_duplicates(
        checkpoint(
            repartition_if_small(
                sample_labelled_docs(docs, labels, label_col, max_rows), "doc_id"
            )
        )
    )
    cues = Vocabulary(_find_cues(sample_df))

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = WordBatch.normalised(texts)
        return tags_to_spans(
            words,
            np.bincount(cues.chains(words).tokens, minlength=len(words.starts)) > 0,
        )

    spans = make_text_udf(docs.sparkSession, find_cue_spans, SPANS_SCHEMA)(
        F.when(F.col("label"), F.col("text"))
    )
    return checkpoint(sample_df.select("doc_id", "text", spans.alias("spans")))


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop each document that shares a MinHash value with one that has the same label and a lower ``doc_id``."""
    minhash_udf = make_text_udf(
        sample_df.sparkSession, _minhash_signatures, "array<bigint>"
    )
    signatures_df = checkpoint(
        sample_df.select("doc_id", "label", minhash_udf("text").alias("signatures"))
    )
    signatures_df = signatures_df.select("doc_id", "label", F.posexplode("signatures"))
    min_ids_df = signatures_df.groupBy("label", "pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    unique_ids_df = checkpoint(
        min_ids_df.groupBy("doc_id").count().filter(F.col("count") >= _N_MINHASHES)
    )
    return sample_df.join(F.broadcast(unique_ids_df), "doc_id", "left_semi")


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    shingles, offsets = WordBatch.between_spaces(texts).shingles(5)
    seeded_hashes = (
        arrays.mix64(shingles + np.uint64(seed)).view(np.int64)
        for seed in range(_N_MINHASHES)
    )
    signatures = np.column_stack(
        [
            arrays.segment_reduce(np.minimum, hashes, offsets, 0)
            for hashes in seeded_hashes
        ]
    )
    return arrays.to_list_array(
        signatures.ravel(), np.arange(len(offsets)) * _N_MINHASHES
    )


def _find_cues(sample_df: DataFrame) -> np.ndarray:
    """Return the keys of features that are significantly associated with toxic documents.

    The significance threshold is corrected for multiple testing among features with the same document frequency.
    """
    counts_df = sample_df.mapInArrow(
        _count_features, "key bigint, n bigint, n_toxic bigint"
    )
    counts_df = checkpoint(
        counts_df.groupBy("key")
        .sum("n", "n_toxic")
        .toDF(*counts_df.columns)
        .filter("n > 1")
    )
    # One row per distinct document frequency, so the row count is bounded by the sample size.
    doc_freq_df = checkpoint(
        counts_df.groupBy("n").agg(
            F.count("*").alias("n_rivals"), F.sum("n_toxic").alias("all_toxic")
        )
    )
    base_rate = (
        doc_freq_df.agg(
            F.try_divide(F.sum("all_toxic"), F.sum(F.col("n") * F.col("n_rivals")))
        ).first()[0]
        or 0
    )
    if not 0 < base_rate < 1:
        return np.empty(0, np.int64)
    toxic_rate = F.col("n_toxic") / F.col("n")
    log_likelihood_ratio = F.col("n") * (
        _kl_divergence_term(toxic_rate, base_rate)
        + _kl_divergence_term(1 - toxic_rate, 1 - base_rate)
    )
    candidates_df = counts_df.filter(
        toxic_rate >= max(MIN_CUE_PRECISION, base_rate)
    ).join(F.broadcast(doc_freq_df), "n")
    cues_df = candidates_df.filter(
        log_likelihood_ratio >= F.log(F.col("n_rivals") / MAX_EXPECTED_FALSE_CUES)
    )
    return (
        cues_df.orderBy(log_likelihood_ratio.desc(), "key")
        .limit(MAX_FEATURES)
        .toArrow()["key"]
        .to_numpy()
    )


def _kl_divergence_term(rate: Column, base_rate: float) -> Column:
    return F.when(rate > 0, rate * F.log(rate / base_rate)).otherwise(0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per chunk, over all documents and over toxic documents."""
    for batch in batches:
        for chunk in pieces(batch["text"]):
            words = WordBatch.normalised(batch["text"][chunk])
            token_indices, keys = extract_token_features(words)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            doc_indices = words.owners[token_indices[order]]
            offsets = arrays.run_offsets(keys)
            is_first = np.diff(doc_indices, prepend=-1) != 0
            is_first[offsets[:-1]] = True
            is_toxic = batch["label"][chunk].to_numpy(zero_copy_only=False)[doc_indices]
            n, n_toxic = (
                arrays.segment_sum(mask, offsets)
                for mask in (is_first, is_first & is_toxic)
            )
            yield pa.record_batch(
                {"key": keys[offsets[:-1]], "n": n, "n_toxic": n_toxic}
            )
