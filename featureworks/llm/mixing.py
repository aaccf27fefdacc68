"""Sample sources according to target weights and distribute the mixture across shuffled shards.

A seeded hash gives each document a *sample key* (the ``ticket`` column). Each source is read in key order for as many
full epochs as its target allows, and then up to the cutoff key at which the target is reached. Its key space is split
into equal-width *blocks*, and the number of blocks read is its *quota*. A binary tree over the shards splits the
quotas: each node draws the block counts for its left half from a multivariate hypergeometric distribution, as a global
shuffle of all blocks would. Each shard then takes its own slice of a permutation of every source's blocks and shuffles
its rows locally.

All steps except the last use only document sizes, so the text is shuffled only once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint
from featureworks.functions.columns import DEFAULT_SEED
from featureworks.llm.documents import make_word_count_udf
from featureworks.operators.joins import (
    lookup_join,
    materialize_with_size,
    null_safe_join,
)
from featureworks.sources.tables import create_local_dataframe

MIN_SHARDS = 16
WORDS_PER_SHARD = 1 << 24
BLOCKS_PER_SHARD = 256

# NumPy's hypergeometric sampler requires fewer than a billion items, so past this limit the block size grows instead.
_MAX_BLOCKS = 1 << 28
_SAMPLE_KEY_BITS = 50
_RADIX_BITS = 10

type Source = str | None


@dataclass(frozen=True)
class Mixture:
    """A sampled data mixture and its statistics.

    ``rows`` has one row for each time a document is sampled, with its ``size`` in words, ``epoch`` and ``shard``.
    Each shard is one partition, in shuffled order. ``sources`` has ``source``, ``source_size``, ``target`` and
    ``quota``. ``sizes`` has the ``doc_id``, ``source`` and ``size`` of every input row.
    """

    rows: DataFrame
    sources: DataFrame
    sizes: DataFrame


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign weights by cycling through ``pattern``, with sources sorted in code point order and null last."""
    sources = materialize_with_size(docs.select("source").distinct())
    if not sources.is_small:
        raise ValueError(
            "There are too many sources to give each its own weight. Group them first."
        )
    source_names = sorted(
        (row.source for row in sources.frame.collect()), key=_source_sort_key
    )
    return dict(zip(source_names, itertools.cycle(pattern)))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate a budget by weight, capping each target at ``max_epochs`` times its size and redistributing the excess."""
    targets = [0.0] * len(sizes)
    order = sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: sizes[i] / weights[i],
    )
    remaining_weights = list(itertools.accumulate(weights[i] for i in reversed(order)))
    for i in order:
        targets[i] = float(
            min(max_epochs * sizes[i], budget * weights[i] / remaining_weights.pop())
        )
        budget -= targets[i]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    scale: float = 1.0,
    max_epochs: float = 2,
    n_shards: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Mixture:
    """Sample whole documents totalling ``scale`` times the corpus word count, split across sources by weight.

    No source is read more than ``max_epochs`` times. Each source ends up within half a document of its target, and
    the repeat counts of its documents differ by at most one. The result is deterministic for given rows and seed,
    regardless of row order or partitioning. ``n_shards`` defaults to one shard per ``WORDS_PER_SHARD`` words, with a
    minimum of ``MIN_SHARDS``.

    Null is treated as a regular source, and sources missing from ``weights`` are excluded. A null or blank text has
    zero words but is still sampled, unless its entire source has no words. Rows with the same ``doc_id`` and ``text``
    are sampled together as one larger document. Empty input returns an empty mixture.
    """
    spark = docs.sparkSession
    if scale < 0 or max_epochs < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights, scale and epochs cannot be negative.")
    sample_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_KEY_BITS
    ).alias("ticket")
    word_count = make_word_count_udf(spark)("text")
    sizes = checkpoint(
        docs.select("doc_id", "source", word_count.alias("size"), sample_key)
    )

    # The per-source collections below have one entry per weight, so their size is bounded by the caller's input.
    source_names = sorted(weights, key=_source_sort_key)
    source_ids = F.broadcast(
        create_local_dataframe(
            spark, zip(source_names, itertools.count()), "source string, number int"
        )
    )
    indexed_sizes = null_safe_join(sizes, source_ids, ["source"], "left")
    totals = dict(indexed_sizes.groupBy("number").agg(F.sum("size")).collect())
    source_sizes = [totals.get(source_id, 0) for source_id in range(len(source_names))]
    targets = compute_capped_targets(
        source_sizes,
        [weights[name] for name in source_names],
        scale * sum(totals.values()),
        max_epochs,
    )

    n_shards = n_shards or max(MIN_SHARDS, math.ceil(sum(targets) / WORDS_PER_SHARD))
    words_per_block = sum(targets) / min(n_shards * BLOCKS_PER_SHARD, _MAX_BLOCKS)
    plans = _plan_sampling(indexed_sizes, source_sizes, targets, words_per_block)
    quotas = np.array([plan.quota for plan in plans], np.int64)
    blocks = spark.range(n_shards).mapInArrow(
        lambda batches: _assign_blocks_to_shards(batches, quotas, n_shards, seed),
        "number int, block bigint, shard int",
    )

    row_with_size = F.struct("*").withField("size", word_count)
    sampled = _explode_epochs(
        docs.select(row_with_size.alias("row"), "source", sample_key),
        source_names,
        plans,
    )
    sharded = lookup_join(
        sampled,
        materialize_with_size(blocks),
        ["number", "block"],
        keys_like=_explode_epochs(sizes, source_names, plans),
    )
    shuffled = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        F.xxhash64("ticket", "epoch"), "source"
    )
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("shard", F.col("shard"))
    )
    source_stats = zip(source_names, source_sizes, targets, quotas.tolist())
    sources = create_local_dataframe(
        spark,
        source_stats,
        "source string, source_size bigint, target double, quota bigint",
    )
    return Mixture(
        shuffled.select(row.alias("row")).select("row.*"), sources, sizes.drop("ticket")
    )


def compute_shard_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all earlier shards and to this shard.

    Each tree node has its own seed, so a shard can compute its quotas independently by descending from the root.
    """
    low = 0
    high = n_shards
    offsets = np.zeros_like(quotas)
    while high - low > 1 and quotas.any():
        middle = (low + high) // 2
        n_left = int(quotas.sum()) * (middle - low) // (high - low)
        left_quotas = np.random.default_rng(
            [seed % 2**64, low, high]
        ).multivariate_hypergeometric(quotas, n_left)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


@dataclass(frozen=True)
class _SamplingPlan:
    """Sampling plan for one source: ``n_epochs`` full epochs, plus a partial epoch of keys below ``end_ticket``."""

    n_epochs: int
    end_ticket: int
    tickets_per_block: int

    @property
    def blocks_per_epoch(self) -> int:
        return -(-(1 << _SAMPLE_KEY_BITS) // self.tickets_per_block)

    @property
    def quota(self) -> int:
        return self.n_epochs * self.blocks_per_epoch - (
            -self.end_ticket // self.tickets_per_block
        )


def _source_sort_key(name: Source) -> tuple[bool, str]:
    return name is None, name or ""


def _plan_sampling(
    doc_sizes: DataFrame,
    source_sizes: Sequence[int],
    targets: Sequence[float],
    words_per_block: float,
) -> list[_SamplingPlan]:
    epochs = [
        divmod(target, size) if size else (0, 0)
        for size, target in zip(source_sizes, targets)
    ]
    cutoffs = _find_cutoff_keys(
        doc_sizes,
        {
            source_id: remainder
            for source_id, (_, remainder) in enumerate(epochs)
            if remainder
        },
    )
    block_widths = [
        math.ceil(
            (1 << _SAMPLE_KEY_BITS) * min(1, max(1, words_per_block) / max(1, size))
        )
        for size in source_sizes
    ]
    return [
        _SamplingPlan(int(n_epochs), cutoffs.get(i, 0), block_widths[i])
        for i, (n_epochs, _) in enumerate(epochs)
    ]


def _find_cutoff_keys(
    doc_sizes: DataFrame, target_words: Mapping[int, float]
) -> dict[int, int]:
    """For each source, find the sample key below which the total word count is closest to the target.

    Uses radix selection over word count histograms, so no source is sorted or collected. The histograms stay on the
    executors, and only the bucket in which each target is reached is collected to the driver.
    """
    cutoffs = {}
    searches = [(source_id, 0, n_words) for source_id, n_words in target_words.items()]
    shift = _SAMPLE_KEY_BITS
    while searches:
        key_prefixes = F.broadcast(
            create_local_dataframe(
                doc_sizes.sparkSession,
                searches,
                "number int, leading bigint, wanted double",
            )
        )
        candidates = doc_sizes.join(key_prefixes, "number").filter(
            F.shiftright("ticket", shift) == F.col("leading")
        )
        shift -= _RADIX_BITS
        histogram = candidates.groupBy(
            "number", "wanted", F.shiftright("ticket", shift).alias("digits")
        ).agg(
            F.sum("size").alias("n_words"),
            F.min("ticket").alias("first"),
            F.max("ticket").alias("last"),
        )
        words_before = F.sum("n_words").over(
            Window.partitionBy("number").orderBy("digits")
        ) - F.col("n_words")
        cutoff_buckets = histogram.withColumn(
            "rest", F.col("wanted") - words_before
        ).filter("0 <= rest and rest < n_words")
        searches = []
        for bucket in cutoff_buckets.collect():
            if bucket.first == bucket.last:
                cutoffs[bucket.number] = bucket.first + (
                    2 * bucket.rest >= bucket.n_words
                )
            else:
                searches.append((bucket.number, bucket.digits, bucket.rest))
    return cutoffs


def _explode_epochs(
    rows: DataFrame, source_names: Sequence[Source], plans: Sequence[_SamplingPlan]
) -> DataFrame:
    """Repeat each row once per ``epoch`` in which it is sampled, adding its source ID (``number``) and ``block``."""
    plan_rows = [
        (
            name,
            source_id,
            plan.n_epochs,
            plan.end_ticket,
            plan.tickets_per_block,
            plan.blocks_per_epoch,
        )
        for source_id, (name, plan) in enumerate(zip(source_names, plans))
    ]
    schema = "source string, number int, n_epochs int, end_ticket bigint, width bigint, n_blocks bigint"
    rows = null_safe_join(
        rows,
        F.broadcast(create_local_dataframe(rows.sparkSession, plan_rows, schema)),
        ["source"],
        "inner",
    )
    n_repeats = F.col("n_epochs") + (F.col("ticket") < F.col("end_ticket")).cast("int")
    exploded = rows.withColumn(
        "epoch", F.explode(F.when(n_repeats > 0, F.sequence(F.lit(0), n_repeats - 1)))
    )
    return exploded.withColumn("block", F.expr("epoch * n_blocks + ticket div width"))


def _assign_blocks_to_shards(
    batches: Iterator[pa.RecordBatch], quotas: np.ndarray, n_shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's blocks, taken as a contiguous slice of an affine permutation of every source's blocks."""
    rng = np.random.default_rng(seed % 2**64)
    offsets, strides = rng.integers(0, np.maximum(quotas, 1), (2, len(quotas)))
    while (has_common_factor := np.gcd(strides, np.maximum(quotas, 1)) > 1).any():
        strides += has_common_factor
    for batch in batches:
        for shard in batch["id"].to_pylist():
            starts, counts = compute_shard_quotas(quotas, shard, n_shards, seed)
            source_ids = np.repeat(np.arange(len(quotas), dtype=np.int32), counts)
            positions = (
                np.arange(len(source_ids))
                + (starts - np.cumsum(counts) + counts)[source_ids]
            )
            blocks = (positions * strides[source_ids] + offsets[source_ids]) % quotas[
                source_ids
            ]
            yield pa.record_batch(
                {
                    "number": source_ids,
                    "block": blocks,
                    "shard": np.full(len(blocks), shard, np.int32),
                }
            )
