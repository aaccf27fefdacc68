"""Deterministic train/test splits and cross-validation folds.

All of them order rows by a seeded hash of a unique key, so results never depend on partitioning or row order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from featureworks.cluster import get_shuffle_partitions
from featureworks.functions.columns import DEFAULT_SEED, HASH_BITS, seeded_hash
from featureworks.operators.joins import lookup_join, materialize_with_size
from featureworks.operators.ranking import with_exclusive_cumsum

TRAIN, TEST = "train", "test"
N_FOLDS = 10

HISTOGRAM_BITS = 10
SORTABLE_KEYS = 10_000
_BUCKETS_PER_PARTITION = 8


def random_split(
    rows: DataFrame, key: str, train_percent: int = 70, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name`` by hashing each key. Proportions are approximate, and rows are assigned independently."""
    return _with_split(
        rows, is_test=seeded_hash(F.col(key), seed) % 100 >= train_percent
    )


def holdout_split(
    rows: DataFrame, key: str, test_share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name`` so that exactly ``ceil(test_share * n)`` rows are in the test set.

    Only the cutoff key is computed. Each row is then compared with it, so the input rows are not shuffled.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    key_hash = seeded_hash(F.col(key), seed)
    keys_df = rows.select(key_hash.alias("draw"), F.col(key).alias("key")).persist()
    try:
        cutoff_row = _find_quantile_key(keys_df, Fraction(str(test_share)))
    finally:
        keys_df.unpersist()
    if cutoff_row is None:
        return _with_split(rows, is_test=F.lit(False))
    sort_key = F.struct(key_hash.alias("draw"), F.col(key).alias("key"))
    cutoff = F.struct(F.lit(cutoff_row.draw), F.lit(cutoff_row.key)).cast(
        keys_df.schema.simpleString()
    )
    return _with_split(rows, is_test=sort_key <= cutoff)


def side(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split, without the ``split_name`` column."""
    return split_df.filter(F.col("split_name") == split_name).drop("split_name")


def assign_folds(
    rows: DataFrame,
    key: str,
    n_folds: int = N_FOLDS,
    stratify_by: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``fold`` by assigning rows round-robin in hash order, so that fold sizes differ by at most one.

    With ``stratify_by``, rows are assigned class by class, which also balances each class. A row's global index is its
    position within a narrow hash bucket plus the size of all preceding buckets, so no task sorts a whole class.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bucket_keys = [stratify_by, "_bucket"] if stratify_by else ["_bucket"]
    bucketed_df = rows.withColumn("_draw", seeded_hash(F.col(key), seed))
    bucketed_df = bucketed_df.withColumn(
        "_bucket", F.shiftright(F.col("_draw") * n_buckets, HASH_BITS)
    )

    bucket_sizes = materialize_with_size(
        bucketed_df.groupBy(*bucket_keys).agg(F.count("*").alias("_size"))
    )
    bucket_offsets = with_exclusive_cumsum(
        bucket_sizes, "_start", F.col("_size"), order=bucket_keys
    )
    row_index = (
        F.col("_start")
        + F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("_draw", key))
        - 1
    )
    return lookup_join(bucketed_df, bucket_offsets, bucket_keys).select(
        *rows.columns, (row_index % n_folds).cast("int").alias("fold")
    )


def hash_sample(
    rows: DataFrame, key: str, size: int, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of ``size`` of the ``n_rows`` rows, in hash order.

    The table is first filtered to about twice the sample size, so the input to the final sort does not grow with the
    number of partitions.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 1)
    return (
        rows.filter(key_hash < (2 * size + 64) / max(n_rows, 1) * 2.0**63)
        .orderBy(key_hash, key)
        .limit(size)
    )


def _with_split(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("split_name", F.when(is_test, TEST).otherwise(TRAIN))


def _find_quantile_key(keys_df: DataFrame, quantile: Fraction) -> Row | None:
    """Find the key at rank ``ceil(quantile * n)`` in hash order by iteratively refining a histogram of the hashes."""
    target_rank, shift = None, HASH_BITS
    while True:
        shift = max(shift - HISTOGRAM_BITS, 0)
        prefix = F.shiftright("draw", shift)
        histogram = sorted(keys_df.groupBy(prefix).count().collect())
        if target_rank is None:
            target_rank = math.ceil(quantile * sum(size for _, size in histogram))
        if target_rank == 0:
            return None
        for bucket, size in histogram:
            if target_rank <= size:
                keys_df = keys_df.filter(prefix == bucket)
                break
            target_rank -= size
        if size <= SORTABLE_KEYS or shift == 0:
            return keys_df.orderBy("draw", "key").offset(target_rank - 1).first()
