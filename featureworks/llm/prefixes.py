"""Sort each document's shingles by ascending document frequency and build its prefix for prefix filtering.

Shingle frequencies are computed over the whole corpus. Shingles unique to one document sort first and cannot be in
any intersection, so they are counted but never shuffled back. A document whose prefix contains only unique shingles
cannot match any other and is pruned here, which eliminates most of a typical corpus.

Every other shingle is shuffled back as its *rank*, a single integer that encodes both its identity and its sort
position. Unlike a (hash, frequency) pair, a rank compresses well and sorts as a single key.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint, ship_library, get_task_slots
from featureworks.llm import arrays
from featureworks.llm.texts import WordBatch, pieces

POSTINGS_PER_BUCKET = 1 << 20
# To avoid skew, shingles at least this frequent are partitioned by document instead of by shingle. The hot list is
# capped; any shingles beyond the cap are counted in their buckets as usual.
HOT_FREQUENCY = 1000
MAX_HOT_SHINGLES = 1 << 18

# Postings are larger than the source texts, so they are shuffled in several passes, each covering part of the hash
# space. Each pass costs one scan, and its shuffle files are released before the next pass starts.
_N_PASSES = 2
_MAX_TASKS = 1 << 17
_BLOCK_BYTES = 1 << 22
_MIN_REPEATS_IN_BLOCK = 4
# Rank bit layout, most significant first: frequency, bucket, index within the bucket. Frequencies that would overflow
# are clamped, which is safe: prefix filtering is exact under any ordering that is consistent across documents.
_FREQUENCY_SHIFT = 52
_BUCKET_SHIFT = 24
_TOP_FREQUENCY = 2047
_POSTINGS_SCHEMA = "bucket int, shingles binary, owners binary"
_PREFIXES_SCHEMA = "doc_id bigint, size bigint, shared array<bigint>, n_prefix bigint, set_key binary, group_key binary"


@dataclass(frozen=True)
class Prefixes:
    """Shingle set sizes for all documents, and sorted shingle sets for the join candidates.

    In ``candidates``, ``shared`` holds the ranks of shingles that also occur in other documents, rarest first; the
    first ``n_prefix`` of them are in the prefix. Identical sets have the same ``set_key``, and sets with the same
    prefix and size have the same ``group_key``.
    """

    sizes: DataFrame
    candidates: DataFrame


def build_prefixes(docs: DataFrame, width: int, threshold: Fraction) -> Prefixes:
    """Build shingle prefixes from a DataFrame of unique ``doc_id`` and ``text``, without shuffling the text."""
    spark = docs.sparkSession
    ship_library(spark)
    counts_df = checkpoint(
        docs.mapInArrow(
            lambda batches: _census(batches, width),
            "is_doc boolean, key bigint, n bigint",
        )
    )
    sizes_df = counts_df.filter("is_doc").select(
        F.col("key").alias("doc_id"), F.col("n").alias("size")
    )
    n_postings = sizes_df.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(get_task_slots(spark), math.ceil(n_postings / POSTINGS_PER_BUCKET))
    hot_broadcast = _broadcast_hot_shingles(counts_df.filter("not is_doc"))

    pass_dfs = [
        checkpoint(
            _rank_shingles_for_pass(docs, width, hot_broadcast, pass_id, n_buckets)
        )
        for pass_id in range(_N_PASSES)
    ]
    headers_df = sizes_df.mapInArrow(
        lambda batches: _emit_size_headers(batches, n_buckets), _POSTINGS_SCHEMA
    )
    ranked_df = functools.reduce(DataFrame.union, pass_dfs, headers_df)
    prefixes_df = _group_by_bucket(ranked_df, n_buckets).applyInArrow(
        lambda bucket: _extract_prefixes(bucket, threshold), _PREFIXES_SCHEMA
    )
    return Prefixes(sizes_df, checkpoint(prefixes_df))


def _rank_shingles_for_pass(
    docs: DataFrame, width: int, hot_broadcast: Broadcast, pass_id: int, n_buckets: int
) -> DataFrame:
    """Count the shingles in one pass and return the ranks of the shared ones, bucketed by document."""
    n_pass_buckets = math.ceil(n_buckets / _N_PASSES)
    postings_df = docs.mapInArrow(
        lambda batches: _emit_postings(
            batches, width, hot_broadcast.value[0], pass_id, n_pass_buckets
        ),
        _POSTINGS_SCHEMA,
    )
    buckets = _group_by_bucket(postings_df, n_pass_buckets)
    return buckets.applyInArrow(
        lambda bucket: _rank_shared_shingles(
            bucket, *hot_broadcast.value, pass_id, n_buckets
        ),
        _POSTINGS_SCHEMA,
    )


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Repartition and group by bucket, using one partition per bucket up to ``_MAX_TASKS`` partitions."""
    return df.repartitionById(min(n_buckets, _MAX_TASKS), "bucket").groupBy("bucket")


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document IDs, set sizes and each document's distinct shingles, in blocks of a few megabytes of text."""
    for batch in batches:
        for block in pieces(batch["text"], _BLOCK_BYTES):
            texts = pc.ascii_lower(batch["text"][block])
            shingle_sets = [
                arrays.segment_value_counts(
                    *WordBatch.between_spaces(texts[chunk]).shingles(width)
                )
                for chunk in pieces(texts)
            ]
            sizes = np.concatenate([np.diff(offsets) for _, _, offsets in shingle_sets])
            shingles = np.concatenate([values for values, _, _ in shingle_sets]).view(
                np.int64
            )
            yield batch["doc_id"][block].to_numpy(), sizes, shingles


def _census(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size, plus partial counts for shingles that are frequent within a block."""
    for doc_ids, sizes, shingles in _iter_shingle_blocks(batches, width):
        shingles, counts, _ = arrays.segment_value_counts(
            shingles, np.array([0, len(shingles)])
        )
        is_frequent = counts >= _MIN_REPEATS_IN_BLOCK
        keys = np.concatenate([doc_ids, shingles[is_frequent]])
        values = np.concatenate([sizes, counts[is_frequent]])
        yield pa.record_batch(
            {"is_doc": np.arange(len(keys)) < len(doc_ids), "key": keys, "n": values}
        )


def _broadcast_hot_shingles(partial_counts_df: DataFrame) -> Broadcast:
    """Broadcast the most frequent shingles, sorted by hash, with ranks higher than those of all other shingles."""
    frequent_df = (
        partial_counts_df.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= HOT_FREQUENCY)
    )
    hot_table = (
        frequent_df.orderBy(F.desc("n"), "key")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("key")
    )
    ranks = _TOP_FREQUENCY << _FREQUENCY_SHIFT | np.argsort(
        np.argsort(hot_table["n"].to_numpy(), kind="stable")
    )
    return partial_counts_df.sparkSession.sparkContext.broadcast(
        (hot_table["key"].to_numpy(), ranks)
    )


def _pack_by_bucket(
    keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition parallel arrays by key and pack them into one row per non-empty bucket."""
    buckets = (arrays.mix64(keys.view(np.uint64)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    offsets = arrays.run_offsets(buckets[order])
    packed = {
        name: arrays.pack(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    hot_shingles: np.ndarray,
    pass_id: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    for doc_ids, sizes, shingles in _iter_shingle_blocks(batches, width):
        pass_indices = np.flatnonzero((shingles >> 32) % _N_PASSES == pass_id)
        shingles = shingles[pass_indices]
        posting_doc_ids = np.repeat(doc_ids, sizes)[pass_indices]
        partition_keys = np.where(
            arrays.lookup_sorted(hot_shingles, shingles) >= 0, posting_doc_ids, shingles
        )
        yield _pack_by_bucket(
            partition_keys, n_buckets, shingles=shingles, owners=posting_doc_ids
        )


def _rank_shared_shingles(
    bucket: pa.Table,
    hot_shingles: np.ndarray,
    hot_ranks: np.ndarray,
    pass_id: int,
    n_buckets: int,
) -> pa.Table:
    """Rank the shingles that occur in multiple documents, and bucket the resulting postings by document."""
    shingles = arrays.unpack(bucket["shingles"])
    order = np.argsort(shingles)
    offsets = arrays.run_offsets(shingles[order])
    frequencies = np.diff(offsets)
    is_shared = frequencies > 1
    shingle_ids = (
        bucket["bucket"][0].as_py() * _N_PASSES + pass_id
    ) << _BUCKET_SHIFT | np.cumsum(is_shared)
    ranks = (
        np.minimum(frequencies, _TOP_FREQUENCY - 1) << _FREQUENCY_SHIFT | shingle_ids
    )

    hot_indices = arrays.lookup_sorted(shingles[order[offsets[:-1]]], hot_shingles)
    ranks[hot_indices[hot_indices >= 0]] = hot_ranks[hot_indices >= 0]
    is_shared[hot_indices[hot_indices >= 0]] = True

    posting_doc_ids = arrays.unpack(bucket["owners"])[
        order[np.repeat(is_shared, frequencies)]
    ]
    posting_ranks = np.repeat(ranks[is_shared], frequencies[is_shared])
    return pa.table(
        _pack_by_bucket(
            posting_doc_ids, n_buckets, shingles=posting_ranks, owners=posting_doc_ids
        )
    )


def _emit_size_headers(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each document's set size as a header posting, which sorts first because its frequency bits are 0."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        yield _pack_by_bucket(doc_ids, n_buckets, shingles=sizes, owners=doc_ids)


def _extract_prefixes(bucket: pa.Table, threshold: Fraction) -> pa.Table:
    """Sort each document's shared shingles by rank, and keep documents with at least one in their prefix."""
    ranks = arrays.unpack(bucket["shingles"])
    posting_doc_ids = arrays.unpack(bucket["owners"])
    order = np.lexsort((ranks, posting_doc_ids))
    ranks = ranks[order]
    posting_doc_ids = posting_doc_ids[order]
    offsets = arrays.run_offsets(posting_doc_ids)
    sizes = ranks[offsets[:-1]]
    n_shared = np.diff(offsets) - 1
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (n_shared >= min_overlap) & (sizes > 0)

    posting_mask = np.repeat(is_candidate, n_shared + 1)
    posting_mask[offsets[:-1]] = False
    shared = ranks[posting_mask]
    shared_offsets = arrays.lengths_to_offsets(n_shared[is_candidate])
    doc_ids = posting_doc_ids[offsets[:-1]][is_candidate]
    sizes = sizes[is_candidate]
    n_prefix = (n_shared - min_overlap + 1)[is_candidate]
    set_keys, group_keys = [], []
    for doc_id, size, prefix_length, start, end in zip(
        doc_ids, sizes.tolist(), n_prefix, shared_offsets, shared_offsets[1:]
    ):
        # A set containing a unique shingle has no exact duplicate, so key it by document ID.
        set_keys.append(
            xxhash.xxh3_128_digest(shared[start:end])
            if end - start == size
            else doc_id.tobytes()
        )
        group_keys.append(
            xxhash.xxh3_128_digest(shared[start : start + prefix_length], seed=size)
        )
    columns = {
        "doc_id": doc_ids,
        "size": sizes,
        "shared": arrays.to_list_array(shared, shared_offsets),
        "n_prefix": n_prefix,
    }
    key_columns = {
        "set_key": pa.array(set_keys, pa.binary()),
        "group_key": pa.array(group_keys, pa.binary()),
    }
    return pa.table(columns | key_columns)
