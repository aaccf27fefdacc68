"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. A chunk ends after any word whose hash is the minimum in
some window of ``CHUNK_WORDS`` consecutive words. Boundaries therefore depend only on local content: an insertion moves
only nearby boundaries, and a passage yields the same chunks wherever it appears. Chunks are matched by digest, and
only long runs of matching chunks count as duplicates, so common phrases are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.cluster import ship_library
from featureworks.llm import arrays
from featureworks.llm.documents import deduplicate_by_id
from featureworks.llm.texts import WordBatch, pieces
from featureworks.operators.joins import (
    join_aggregate,
    lookup_join,
    materialize_with_size,
)

CHUNK_WORDS = 12
MIN_RUN_WORDS = 20
GEAR_BYTES = 16

_GEAR_TABLE = arrays.mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_GEAR_SHIFT = 32 // GEAR_BYTES
_CHUNKS_SCHEMA = "doc_id bigint, digest bigint, first_word int, n_words int"
_REMOVAL_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<start: bigint, end: bigint>>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_run_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Remove runs of at least ``min_run_words`` words whose chunks also occur under a lower ``doc_id``.

    Adds ``n_repeated_words`` (words in such runs shared with any other document, including first occurrences),
    ``n_removed_words`` and ``removed_spans`` (the code point ranges removed from the original text). With the
    defaults, every shared passage of over 50 words is detected. Passage boundaries are approximate: a chunk or two may
    remain, and an adjacent word that happens to be a chunk elsewhere is also removed. Repeats within a single document
    are not removed.

    Null, blank and short texts are returned unchanged, as are rows with a null ``doc_id``. Rows are deduplicated by
    ``doc_id``, keeping the lexicographically greatest text. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs)
    chunks = split_into_chunks(docs.filter(F.col("doc_id").isNotNull()))
    digest_stats = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("keeper"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("n_chunks"),
    )
    shared_digests = digest_stats.filter("keeper < last").drop("last")
    shared_chunks = join_aggregate(
        chunks, shared_digests, ["digest"], "n_chunks"
    ).filter(F.col("keeper").isNotNull())
    duplicate_runs = materialize_with_size(
        _find_duplicate_runs(shared_chunks, min_run_words)
    )

    joined = lookup_join(
        docs.select("doc_id", F.struct("*").alias("row")), duplicate_runs, ["doc_id"]
    )
    joined = joined.withColumn(
        "cut", F.arrow_udf(_remove_runs, _REMOVAL_RESULT_SCHEMA)("row.text", "runs")
    )
    row = F.col("row").withField("text", F.col("cut.text"))
    for name in ("n_repeated_words", "n_removed_words"):
        row = row.withField(name, F.zeroifnull(name))
    return joined.select(
        row.withField("removed_spans", F.col("cut.spans")).alias("row")
    ).select("row.*")


def split_into_chunks(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``first_word`` and ``n_words`` per chunk, merging consecutive identical chunks."""
    ship_library(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _chunk_batches, _CHUNKS_SCHEMA
    )


def gear_hashes(words: WordBatch) -> np.ndarray:
    """Return the rolling hash ``hash = (hash << 2) + GEAR[byte]`` at the last byte of each word."""
    hashes = _GEAR_TABLE.take(words.texts.data)
    window_size = 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(
            window_size * _GEAR_SHIFT
        )
        window_size *= 2
    # Near the start of a text, mask out the high bits, which still depend on the previous text.
    n_bits = (
        np.minimum(words.ends - words.texts.bounds[words.owners], GEAR_BYTES)
        * _GEAR_SHIFT
    )
    return (hashes[words.ends - 1] & ((1 << n_bits) - 1)).view(np.uint64)


def _find_chunk_offsets(words: WordBatch) -> np.ndarray:
    """Return the index of the first word of each chunk, followed by the total word count."""
    n_words = len(words.starts)
    keys = arrays.mix64(gear_hashes(words)) << np.uint64(32) | np.arange(
        n_words, dtype=np.uint64
    )
    min_keys = arrays.sliding_minimum(keys, CHUNK_WORDS)
    is_same_doc = words.owners[: len(min_keys)] == words.owners[CHUNK_WORDS - 1 :]
    is_start = np.zeros(n_words + 1, bool)
    is_start[min_keys[is_same_doc].astype(np.uint32) + 1] = True
    is_start[words.bounds] = True
    return np.flatnonzero(is_start)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in pieces(batch["text"]):
            words = WordBatch.between_spaces(batch["text"][row_slice])
            offsets = _find_chunk_offsets(words)
            chunk_starts = offsets[:-1]
            digests = words.texts.hash_ranges(
                words.starts[chunk_starts], words.ends[offsets[1:] - 1]
            ).view(np.int64)
            is_new = (np.diff(digests, prepend=0) != 0) | (
                np.diff(words.owners[chunk_starts], prepend=-1) != 0
            )
            chunk_starts, doc_indices = (
                chunk_starts[is_new],
                words.owners[chunk_starts[is_new]],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "digest": digests[is_new],
                    "first_word": (chunk_starts - words.bounds[doc_indices]).astype(
                        np.int32
                    ),
                    "n_words": np.diff(chunk_starts, append=offsets[-1]).astype(
                        np.int32
                    ),
                }
            )


def _find_duplicate_runs(shared_chunks: DataFrame, min_run_words: int) -> DataFrame:
    """Return word counts and the ``runs`` to remove for each document with a long run of shared chunks."""
    chunks = shared_chunks.select(
        "doc_id",
        "first_word",
        "n_words",
        (F.col("keeper") < F.col("doc_id")).alias("is_later"),
    )
    spans = (
        _with_run_id(chunks.repartition("doc_id"), "doc_id", "is_later")
        .groupBy("doc_id", "is_later", "run")
        .agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"))
    )
    run_words = F.sum("n_words").over(Window.partitionBy("doc_id", "run"))
    long_runs = (
        _with_run_id(spans, "doc_id")
        .withColumn("run_words", run_words)
        .filter(F.col("run_words") >= min_run_words)
    )
    should_remove = F.col("is_later") & (F.col("n_words") >= min_run_words)
    return long_runs.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_repeated_words"),
        F.sum(F.when(should_remove, F.col("n_words"))).alias("n_removed_words"),
        F.sort_array(
            F.collect_list(F.when(should_remove, F.struct("first_word", "n_words")))
        ).alias("runs"),
    )


def _with_run_id(spans: DataFrame, *keys: str) -> DataFrame:
    """Assign contiguous word spans the same ``run`` ID: the number of words skipped before them (gaps and islands)."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_words = F.sum("n_words").over(window)
    return spans.withColumn(
        "run", F.col("first_word") + F.col("n_words") - cumulative_words
    )


def _remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Remove each text's runs and the whitespace after them, returning the cleaned text and the removed spans."""
    has_runs = runs.value_lengths().fill_null(0).to_numpy() > 0
    affected_texts = texts.filter(has_runs)
    affected_runs = runs.filter(has_runs)
    cleaned_texts = [pa.array([], texts.type)]
    spans = [np.empty((0, 2), np.int64)]
    for row_slice in pieces(affected_texts):
        words = WordBatch.between_spaces(affected_texts[row_slice])
        flat_runs = affected_runs[row_slice].flatten()
        offsets = arrays.lengths_to_offsets(
            affected_runs[row_slice].value_lengths().to_numpy()
        )
        doc_indices = arrays.offsets_to_segment_ids(offsets)
        first_words = (
            words.bounds[doc_indices] + flat_runs.field("first_word").to_numpy()
        )
        next_starts = np.append(words.starts, len(words.texts.data))[
            first_words + flat_runs.field("n_words").to_numpy()
        ]
        byte_spans = np.column_stack(
            [
                words.starts[first_words],
                np.minimum(next_starts, words.texts.bounds[doc_indices + 1] - 1),
            ]
        )
        spans.append(words.texts.char_offsets(byte_spans, doc_indices[:, None]))
        spans_by_doc = np.split(spans[-1], offsets[1:-1])
        cleaned_texts.append(
            pa.array(
                map(_remove_spans, affected_texts[row_slice].to_pylist(), spans_by_doc),
                texts.type,
            )
        )
    starts, ends = np.concatenate(spans).T
    span_offsets = arrays.lengths_to_offsets(
        runs.value_lengths().fill_null(0).to_numpy()
    )
    return arrays.to_struct_array(
        {
            "text": pc.replace_with_mask(
                texts, pa.array(has_runs), pa.concat_arrays(cleaned_texts)
            ),
            "spans": arrays.to_list_array(
                arrays.to_struct_array({"start": starts, "end": ends}), span_offsets
            ),
        }
    )


def _remove_spans(text: str, spans: np.ndarray) -> str:
    boundaries = [0, *spans.ravel().tolist(), len(text)]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
