"""Training datasets and cached sharding for iterative training algorithms."""

from __future__ import annotations

import functools
import gc
import itertools
import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureworks.cluster import (
    create_scratch_dir,
    ship_library,
    get_shuffle_partitions,
    get_task_slots,
)
from featureworks.functions.columns import DEFAULT_SEED, index_in
from featureworks.functions.matrices import (
    binary_to_matrix,
    iter_slices,
    matrix_to_binary,
    lists_to_matrix,
)
from featureworks.operators.joins import lookup_join, materialize_with_size
from featureworks.operators.splits import N_FOLDS, assign_folds, hash_sample
from featureworks.sources.versioned import VersionedTable

NO_FOLD = -1

SHARD_BYTES = 64 << 20
SUM_BYTES = 256 << 20
COLLECT_BYTES = 2 << 20
MAX_FAN_IN = 64

_MAX_TASK_WAVES = 2
_ENCODING_BATCH_ROWS = 1024
_PARTIAL_SCHEMA = pa.schema(
    {"item": pa.int32(), "part": pa.int32(), "value": pa.binary()}
)


def store_samples(samples: DataFrame, width: int) -> DataFrame:
    """Write samples to the shared scratch directory as Parquet so that later passes benefit from column pruning."""
    spark = samples.sparkSession
    return VersionedTable(
        spark, create_scratch_dir(spark, "samples"), samples.schema, row_bytes=4 * width
    ).replace(samples)


@dataclass(frozen=True)
class TrainingSet:
    """A dataset of ``n`` ``(sample_id, label, features, fold)`` rows, assigned round-robin to ``n_folds`` folds."""

    rows: DataFrame
    width: int
    n: int
    n_folds: int = 1
    seed: int = DEFAULT_SEED

    @classmethod
    def of(cls, samples: DataFrame, width: int, seed: int = DEFAULT_SEED) -> Self:
        """Create a single-fold training set. Every sample must have a label and ``width`` finite features."""
        ship_library(samples.sparkSession)
        return cls(
            _select_training_columns(samples, F.lit(0)),
            width,
            samples.count(),
            seed=seed,
        )

    def with_folds(self, stratified: bool, n_folds: int = N_FOLDS) -> Self:
        """Return a copy with folds assigned, materialized so that repeated fits start from a plain table scan."""
        labels_df = self.rows.select("sample_id", "label")
        strata_col = "label" if stratified else None
        folds = materialize_with_size(
            assign_folds(labels_df, "sample_id", n_folds, strata_col, self.seed).drop(
                "label"
            )
        )
        stored_df = store_samples(
            lookup_join(self.rows.drop("fold"), folds, ["sample_id"]), self.width
        )
        return self.folded_as(stored_df, "fold", n_folds)

    def folded_as(self, samples: DataFrame, fold_col: str, n_folds: int) -> Self:
        """Return a copy backed by ``samples``, which holds the same samples with their folds in ``fold_col``."""
        return replace(
            self,
            rows=_select_training_columns(samples, F.col(fold_col)),
            n_folds=n_folds,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def folds(self) -> list[int]:
        """The indices of the non-empty folds."""
        return list(range(min(self.n, self.n_folds)))

    @functools.cached_property
    def classes(self) -> tuple[str, ...]:
        """The sorted distinct labels, collected to the driver only for models with per-class parameters."""
        return tuple(sorted({label for _, label, _ in self._census}))

    def class_sizes(self, held_out_fold: int) -> np.ndarray:
        """Return the sample count per class, excluding the held-out fold."""
        counts = dict.fromkeys(self.classes, 0)
        for fold, label, n in self._census:
            counts[label] += n * (fold != held_out_fold)
        return np.array(list(counts.values()))

    @functools.cached_property
    def _census(self) -> list[tuple[int, str, int]]:
        return self.rows.groupBy("fold", "label").count().collect()

    def code(self) -> Column:
        """Return the index of each row's label in ``classes``, or -1 for an unknown label."""
        return F.coalesce(index_in(self.classes, F.col("label")), F.lit(-1))

    def sample(self, size: int) -> np.ndarray:
        """Return the feature matrix of a deterministic sample of ``size`` rows, or of all rows if there are fewer."""
        sampled_df = hash_sample(
            self.rows.select("sample_id", "features"),
            "sample_id",
            size,
            self.n,
            self.seed,
        )
        return lists_to_matrix(sampled_df.toArrow()["features"])

    def shard_count(self, row_bytes: int, multiple_of: int = 1) -> int:
        """Return the minimum number of shards (at least two) that keeps each within ``SHARD_BYTES``."""
        return max(
            2, multiple_of * math.ceil(self.n * row_bytes / SHARD_BYTES / multiple_of)
        )


def _select_training_columns(samples: DataFrame, fold: Column) -> DataFrame:
    return samples.select(
        "sample_id", "label", F.col("features").cast("array<float>"), fold.alias("fold")
    )


class Shard(NamedTuple):
    """A task's view of one hash partition of the samples, in a fixed order. ``keys`` holds the sample ID hashes."""

    number: int
    features: np.ndarray
    codes: np.ndarray
    folds: np.ndarray
    keys: np.ndarray


class ShardedDataset:
    """Training samples shuffled once into ``count`` shards and cached on the executors.

    Models are small, so they are sent to the data: :meth:`total` broadcasts them and sums the per-shard results.
    Shards are distributed across ``tasks`` tasks, by default as many as the cluster can use, so network traffic per
    pass scales with cluster size rather than data size. If that leaves cores idle, the dataset is cached in up to
    ``max_lanes`` replicas (lanes) and the models are split across them. A tile is one replica of one shard.

    A lost tile is recomputed identically, because the sample ID determines both the shard and the row order.
    """

    def __init__(
        self,
        training_set: TrainingSet,
        count: int,
        max_lanes: int = 1,
        encode: Callable[[np.ndarray], np.ndarray] = np.asarray,
        dtype: type = np.float32,
        tasks: int | None = None,
    ) -> None:
        slots = get_task_slots(training_set.spark)
        tasks = min(
            count,
            tasks
            or max(_MAX_TASK_WAVES * slots, get_shuffle_partitions(training_set.spark)),
        )
        self.count = count
        self._dtype = dtype
        self._tasks = tasks
        self._lanes = _choose_replica_count(slots, tasks, max_lanes)

        def pack_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch[row_slice]
                    for row_slice in iter_slices(len(batch), _ENCODING_BATCH_ROWS)
                ):
                    packed = matrix_to_binary(
                        encode(lists_to_matrix(chunk["features"])).astype(
                            dtype, copy=False
                        )
                    )
                    yield chunk.drop_columns("features").append_column("packed", packed)

        df = training_set.rows.select(
            "sample_id", training_set.code().alias("code"), "fold", "features"
        )
        key = F.xxhash64("sample_id")
        replica_id = F.col("lane")
        shard_id = F.pmod(key, F.lit(count)).cast("int")
        self._tiles = (
            df.mapInArrow(
                pack_features, df.drop("features").schema.add("packed", "binary")
            )
            .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(self._lanes - 1))))
            .withColumns(
                {
                    "key": key,
                    "tile": replica_id * count + shard_id,
                    "task": replica_id * tasks + shard_id % tasks,
                }
            )
            .repartitionById(tasks * self._lanes, "task")
            .sortWithinPartitions("tile", "sample_id")
            .drop("sample_id", "task")
        )

    def __enter__(self) -> Self:
        self._tiles.persist()
        return self

    def __exit__(self, *_) -> None:
        self._tiles.unpersist()

    def total[T](
        self,
        map_fn: Callable[[Shard, T], Any],
        items: Sequence[T],
        value_bytes: int,
        finalize: Callable[[T, Any], Any] | None = None,
    ) -> list:
        """Return the sum of ``map_fn(shard, item)`` over all shards for each item.

        ``value_bytes`` is an upper bound on the size of one value. Each pass over the data processes as many items as
        a task can hold accumulators for. Executors then tree-aggregate the partial sums until they are small enough to
        collect. If given, ``finalize(item, sum)`` also runs on the executors and only its result is collected.
        """

        def accumulate(shard: Shard, item: T, acc: Any) -> Any:
            return map_fn(shard, item) if acc is None else acc + map_fn(shard, item)

        return self.relay(accumulate, items, value_bytes, finalize)

    def relay[T](
        self,
        seq_op: Callable[[Shard, T, Any], Any],
        items: Sequence[T],
        value_bytes: int,
        finalize: Callable[[T, Any], Any] | None = None,
    ) -> list:
        """Like :meth:`total`, but pass ``seq_op`` its result from the task's previous shard (None for the first)."""
        # A task with a single shard does not need to keep accumulators in memory.
        items_per_pass = (
            len(items)
            if self._tasks == self.count
            else self._lanes * max(SUM_BYTES // value_bytes, 1)
        )
        item_slices = iter_slices(len(items), items_per_pass)
        return [
            total
            for item_slice in item_slices
            for total in self._pass(seq_op, items[item_slice], value_bytes, finalize)
        ]

    def _pass(
        self,
        seq_op: Callable,
        items: Sequence,
        value_bytes: int,
        finalize: Callable | None,
    ) -> list:
        n_shards = self.count
        n_replicas = self._lanes
        n_tasks = self._tasks
        dtype = self._dtype
        items_bc = self._tiles.sparkSession.sparkContext.broadcast(items)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _init_worker()
            accumulators = {}
            for tile_id, metadata, features in _regroup_into_tiles(batches, dtype):
                replica_id, shard_id = divmod(tile_id, n_shards)
                columns = (
                    metadata[name].to_numpy() for name in ("code", "fold", "key")
                )
                shard = Shard(shard_id, features, *columns)
                for index in range(replica_id, len(items_bc.value), n_replicas):
                    accumulators[index] = seq_op(
                        shard, items_bc.value[index], accumulators.get(index)
                    )
                    if shard_id + n_tasks >= n_shards:
                        yield _serialize_partial(
                            index, shard_id % n_tasks, accumulators.pop(index)
                        )
                # Release this shard so that it is not held in memory while the next one is loaded.
                del metadata, features, shard
            for index, value in accumulators.items():
                yield _serialize_partial(index, shard_id % n_tasks, value)

        fan_in = min(max(SUM_BYTES // value_bytes, 2), MAX_FAN_IN)
        max_collect_parts = min(
            max(min(COLLECT_BYTES, SUM_BYTES) // (value_bytes * len(items)), 1),
            MAX_FAN_IN,
        )
        try:
            partials, n_parts = (
                self._tiles.mapInArrow(
                    aggregate_partition, from_arrow_schema(_PARTIAL_SCHEMA)
                ),
                n_tasks,
            )
            while n_parts > (fan_in if finalize else max_collect_parts):
                partials, n_parts = _merge_partials(partials, fan_in), math.ceil(
                    n_parts / fan_in
                )
            if finalize:
                partials = _merge_partials(
                    partials,
                    fan_in,
                    lambda index, value: finalize(items_bc.value[index], value),
                )
            totals = _sum_partials(partials.toArrow())
        finally:
            items_bc.destroy()
        return [totals[index] for index in range(len(items))]


@functools.cache
def _init_worker() -> None:
    """Tune a Python worker for many short passes. Runs once per process."""
    # Spark runs garbage collection after every task, and scanning imported modules can take longer than the pass.
    gc.freeze()
    # After freeing a block this large, the C allocator reuses smaller blocks instead of returning them to the OS.
    np.empty(30 << 20, np.uint8)


def _regroup_into_tiles(
    batches: Iterator[pa.RecordBatch], dtype: type
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield ``(tile_id, metadata, features)`` for each tile in a partition. A tile's rows must be contiguous."""

    def split_at_tile_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in itertools.pairwise([0, *boundaries, len(batch)])
            )

    def concat_chunks(
        chunks: Iterator[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        packed, metadata_batches = bytearray(), []
        for chunk in chunks:
            packed += binary_to_matrix(chunk["packed"], np.uint8).data
            # A batch's columns share one buffer, so copy the remaining columns too to let it be freed.
            metadata_batches.append(
                chunk.drop_columns("packed").take(np.arange(len(chunk)))
            )
        metadata = pa.concat_batches(metadata_batches)
        return metadata, np.frombuffer(packed, dtype).reshape(len(metadata), -1)

    for tile_id, chunks in itertools.groupby(
        split_at_tile_boundaries(), key=lambda chunk: chunk["tile"][0].as_py()
    ):
        yield tile_id, *concat_chunks(chunks)


def _choose_replica_count(slots: int, n_shards: int, max_lanes: int) -> int:
    """Return the smallest replica count that maximizes core utilization within ``_MAX_TASK_WAVES`` task waves."""
    candidates = range(
        1, max(min(max_lanes, _MAX_TASK_WAVES * slots // n_shards), 1) + 1
    )
    return min(
        candidates,
        key=lambda n_replicas: math.ceil(n_shards * n_replicas / slots) / n_replicas,
    )


def _serialize_partial(item: int, part: int, value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        [[item], [part], [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]],
        schema=_PARTIAL_SCHEMA,
    )


def _sum_partials(partials: pa.Table) -> dict[int, Any]:
    """Sum each item's partial results in ``part`` order so that floating-point sums are deterministic."""
    blobs_by_item = {}
    for item, _, blob in sorted(zip(*partials.to_pydict().values())):
        blobs_by_item.setdefault(item, []).append(blob)
    return {
        item: functools.reduce(operator.add, map(pickle.loads, blobs))
        for item, blobs in blobs_by_item.items()
    }


def _merge_partials(
    partials: DataFrame, fan_in: int, finalize: Callable[[int, Any], Any] | None = None
) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        ((item, value),) = _sum_partials(group).items()
        merged = _serialize_partial(
            item, group["part"][0].as_py(), finalize(item, value) if finalize else value
        )
        return pa.Table.from_batches([merged])

    bucketed_df = partials.withColumn(
        "part", F.floor(F.col("part") / fan_in).cast("int")
    )
    return bucketed_df.groupBy("item", "part").applyInArrow(
        merge_group, partials.schema
    )
