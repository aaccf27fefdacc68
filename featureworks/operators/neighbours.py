"""Nearest-neighbour joins by Euclidean distance.

Both sides are split into blocks of bounded size, and each task searches a query block against a training block using
matrix products. It emits only ``k`` rows per query, so the cross join is never materialized. When both sides span many
blocks, the training side is written once to the shared scratch directory, and each task scans it for its own queries:
an exact search takes quadratic compute, but no data is replicated per pair of blocks. Large searches cluster similar
samples in storage, so that a query can prune ranges that are provably farther away than its current neighbours.

Both sides have a unique ``sample_id`` and finite ``features`` of equal length; the training side also has a
``label``. Results keep the queries' other columns and add a 1-based ``neighbour_no``, ``neighbour_id``,
``neighbour_label`` and ``distance``. Ties are broken by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.cluster import (
    checkpoint,
    create_scratch_dir,
    ship_library,
    repartition_if_small,
    get_task_slots,
)
from featureworks.functions.matrices import matrix_to_lists, lists_to_matrix
from featureworks.functions.nearest import (
    Matches,
    KnnSearcher,
    find_duplicate_columns,
    find_nearest_centroids,
)
from featureworks.functions.regions import PartitionTree, merge_axis_columns
from featureworks.operators.splits import hash_sample
from featureworks.sources import filesystem

BLOCK_BYTES = 48 << 20
MIN_BLOCK_ROWS = 256
MAX_BLOCK_ROWS = 8192
STREAMED_ROWS = 1024
PRODUCTS_PER_TASK = 1 << 37
MAX_CENTROID_BYTES = 128 << 20
# Sorting the training side is only worthwhile if both sides have at least this many rows.
MIN_ROWS_TO_ORDER = 1 << 16
SAMPLE_VALUES = 1 << 21
PILOT_QUERIES = 512

_LLOYD_STEPS = 2
_MAX_TILE_TASKS_PER_SLOT = 64
# Hash partitioning is slightly uneven, and a task that exceeds a block by even one row scans the training side twice.
_BLOCK_FILL = 0.9
_ROWS_PER_SEED_ROW = 32
_MAX_UNRANKED_TABLES = 64


def nearest_neighbours(
    queries: DataFrame,
    training: DataFrame,
    k: int,
    width: int,
    other_folds_only: bool = False,
) -> DataFrame:
    """Return the exact ``k`` nearest training samples for each query, optionally excluding its own ``fold``."""
    queries, training = (df.withColumn("_cell", F.lit(0)) for df in (queries, training))
    return _TiledKnnSearch(k, width, other_folds_only).run(queries, training)


def approximate_neighbours(
    queries: DataFrame,
    training: DataFrame,
    k: int,
    width: int,
    recall: float = 0.96,
    n_cells: int | None = None,
    pilot_queries: int = PILOT_QUERIES,
) -> DataFrame:
    """Return the approximate ``k`` nearest training samples for each query, with exact distances.

    The training samples are partitioned into ``n_cells`` cells around k-means centroids. The default is the square
    root of the sample count, capped by ``MAX_CENTROID_BYTES``. Each query probes only its nearest cells. The number
    of probes is calibrated to reach ``recall`` against an exact search of ``pilot_queries`` queries.
    """
    training = checkpoint(_limit_duplicate_vectors(training, k))
    n_queries = queries.count()
    n_training = training.count()
    if not (n_queries and n_training):
        return nearest_neighbours(queries, training, k, width)

    n_cells = n_cells or max(
        min(math.isqrt(n_training), MAX_CENTROID_BYTES // (8 * width)), 1
    )
    centroids = _fit_centroids(training, n_training, n_cells)
    assigned_df = checkpoint(
        _assign_nearest_cells(training, centroids, np.arange(len(centroids)), 1)
    )
    nonempty_cells = np.sort(
        assigned_df.select("_cell").distinct().toArrow()["_cell"].to_numpy()
    )
    pilot_df = checkpoint(
        hash_sample(
            queries.select("sample_id", "features"),
            "sample_id",
            pilot_queries,
            n_queries,
        )
    )
    # Probing k non-empty cells guarantees k neighbours.
    n_probes = max(
        k,
        _estimate_n_probes(pilot_df, assigned_df, centroids, nonempty_cells, k, recall),
    )
    return _TiledKnnSearch(k, width).run(
        _assign_nearest_cells(queries, centroids, nonempty_cells, n_probes), assigned_df
    )


@dataclass(frozen=True)
class _TiledKnnSearch:
    """Searches each query against the training rows in its ``_cell`` and keeps the top ``k`` across all tiles."""

    k: int
    width: int
    other_folds_only: bool = False

    def run(self, queries: DataFrame, training: DataFrame) -> DataFrame:
        ship_library(queries.sparkSession)
        cell_sizes = _count_rows_per_cell(queries, training)
        passthrough_schema = queries.drop("features", "_cell").schema
        # Alias the columns to avoid ambiguous references in a self-join.
        alias_exprs = [
            "sample_id neighbour_id",
            "label neighbour_label",
            "features _features",
        ]
        training = training.selectExpr(
            *alias_exprs, "_cell", *(["fold _fold"] if self.other_folds_only else [])
        )
        schema = StructType([*passthrough_schema, *training.schema[:2]]).add(
            "_squared", "double"
        )

        block_rows = min(
            max(BLOCK_BYTES // (4 * max(self.width, 1)), 1), MAX_BLOCK_ROWS
        )
        distance = F.sqrt("_squared").alias("distance")
        output_columns = (
            *passthrough_schema.names,
            "neighbour_no",
            "neighbour_id",
            "neighbour_label",
            distance,
        )
        if cell_sizes.shape[1] == 1 and cell_sizes.min() > block_rows:
            queries = self._in_short_tasks(
                queries.drop("_cell"), *cell_sizes[:, 0], block_rows
            )
            return self._past_stored(
                queries, training, *map(int, cell_sizes[:, 0]), block_rows, schema
            ).select(*output_columns)
        if (
            cell_sizes.shape[1] == 1
            and 0 < cell_sizes[0, 0] <= block_rows < cell_sizes[1, 0]
        ):
            candidates_df = self._in_place(queries, training, block_rows, schema)
        else:
            candidates_df = self._in_tiles(
                queries, training, cell_sizes, block_rows, schema
            )

        rank = F.row_number().over(
            Window.partitionBy("sample_id").orderBy("_squared", "neighbour_id")
        )
        return (
            candidates_df.withColumn("neighbour_no", rank)
            .filter(F.col("neighbour_no") <= self.k)
            .select(*output_columns)
        )

    def _in_short_tasks(
        self, queries: DataFrame, n_queries: float, n_training: float, block_rows: int
    ) -> DataFrame:
        """Repartition the queries by compute cost rather than size in bytes, down to one block per task."""
        n_slots = get_task_slots(queries.sparkSession)
        rows_per_task = max(
            PRODUCTS_PER_TASK / (n_training * max(self.width, 1)),
            _BLOCK_FILL * block_rows,
        )
        n_waves = math.ceil(n_queries / rows_per_task / n_slots)
        return (
            queries.repartition(n_waves * n_slots, "sample_id")
            if n_waves > 1
            else repartition_if_small(queries, "sample_id")
        )

    def _past_stored(
        self,
        queries: DataFrame,
        training: DataFrame,
        n_queries: int,
        n_training: int,
        block_rows: int,
        schema: StructType,
    ) -> DataFrame:
        """Write the training side to Parquet and scan it once per query block, keeping a running top ``k``."""
        spark = queries.sparkSession
        location = filesystem.qualify_location(
            spark, f"{create_scratch_dir(spark, 'neighbours')}/training"
        )
        batch_rows = min(block_rows, STREAMED_ROWS)
        options = {
            "parquet.block.row.count.limit": block_rows,
            "parquet.enable.dictionary": False,
        }
        staged_df, columns = _drop_duplicate_features(
            training.drop("_cell"), self.width
        )
        axes = None
        if min(n_queries, n_training) >= MIN_ROWS_TO_ORDER:
            sample_df = hash_sample(
                training,
                "neighbour_id",
                min(block_rows, SAMPLE_VALUES // self.width + 1),
                n_training,
            )
            tree = PartitionTree.fit(
                lists_to_matrix(sample_df.select("_features").toArrow()["_features"])
            )
            axes = tree.axes
            staged_df = _sort_by_region(
                staged_df,
                replace(tree, axes=merge_axis_columns(axes, columns)),
                n_training // block_rows,
            )
        staged_df.write.options(**options).parquet(location)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for query_block in _rebatch(batches, block_rows):
                searcher = self._nearest_rows(query_block, columns, axes)
                candidates = []
                n_candidates = 0
                for training_block in _rebatch(
                    _read_parquet_batches(location, batch_rows), batch_rows
                ):
                    candidates.append(
                        self._search_tile(query_block, training_block, searcher)
                    )
                    n_candidates += len(candidates[-1])
                    if (
                        n_candidates > 2 * self.k * len(query_block)
                        or len(candidates) > _MAX_UNRANKED_TABLES
                    ):
                        candidates = [
                            self._ranked(pa.concat_tables(candidates)).drop_columns(
                                "neighbour_no"
                            )
                        ]
                        n_candidates = 0
                yield from self._ranked(pa.concat_tables(candidates)).to_batches()

        return queries.mapInArrow(search, schema.add("neighbour_no", "integer"))

    def _ranked(self, candidates: pa.Table) -> pa.Table:
        """Return the top ``k`` matches for each query, with their rank as ``neighbour_no``."""
        candidates = candidates.sort_by(
            [(name, "ascending") for name in ("sample_id", "_squared", "neighbour_id")]
        )
        query_indices = (
            candidates["sample_id"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        ranks = (
            np.arange(len(query_indices))
            - np.searchsorted(query_indices, query_indices)
            + 1
        ).astype(np.int32)
        return candidates.append_column("neighbour_no", pa.array(ranks)).filter(
            ranks <= self.k
        )

    def _in_place(
        self,
        queries: DataFrame,
        training: DataFrame,
        block_rows: int,
        schema: StructType,
    ) -> DataFrame:
        """Broadcast a single block of queries, such as a micro-batch, to avoid shuffling a large training table."""
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.drop("_cell").toArrow()
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for training_block in _rebatch(batches, block_rows):
                yield from self._search_tile(
                    broadcast_queries.value, training_block
                ).to_batches()

        return training.mapInArrow(search, schema)

    def _in_tiles(
        self,
        queries: DataFrame,
        training: DataFrame,
        cell_sizes: np.ndarray,
        block_rows: int,
        schema: StructType,
    ) -> DataFrame:
        """Split both sides of each cell into enough blocks to fit in memory and use all cores, and search each pair."""
        n_slots = get_task_slots(queries.sparkSession)
        cell_costs = cell_sizes.prod(axis=0)
        blocks_for_parallelism = np.minimum(
            np.sqrt(2 * n_slots * cell_costs / max(cell_costs.sum(), 1)),
            cell_sizes / MIN_BLOCK_ROWS,
        )
        block_counts = (
            np.ceil(np.maximum(blocks_for_parallelism, cell_sizes / block_rows))
            .clip(min=1)
            .astype(int)
        )
        tile_counts = block_counts.prod(axis=0)

        # A cell's tiles are numbered in row-major order, with a row per query block and a column per training block.
        tile_offset, n_rows, n_columns = map(
            _lookup_by_cell, (tile_counts.cumsum() - tile_counts, *block_counts)
        )
        row_start = tile_offset + F.pmod(F.xxhash64("sample_id"), n_rows) * n_columns
        column_start = tile_offset + F.pmod(F.xxhash64("neighbour_id"), n_columns)
        query_tiles = F.sequence(row_start, row_start + n_columns - 1)
        training_tiles = F.sequence(
            column_start, column_start + (n_rows - 1) * n_columns, n_columns
        )

        # Tiles are CPU-heavy for their size, so distribute them evenly rather than let Spark coalesce them by bytes.
        n_full_tiles = int((cell_sizes * block_counts[::-1]).sum() / (2 * block_rows))
        n_tasks = min(
            max(n_full_tiles, 2 * n_slots),
            int(tile_counts.sum()),
            _MAX_TILE_TASKS_PER_SLOT * n_slots,
        )

        def group_by_tile(df: DataFrame, tile_ids: Column) -> GroupedData:
            replicated_df = df.withColumn(
                "_tile", F.explode(tile_ids.cast("array<int>"))
            ).drop("_cell")
            return replicated_df.repartitionById(n_tasks, "_tile").groupBy("_tile")

        def search(query_block: pa.Table, training_block: pa.Table) -> pa.Table:
            return self._search_tile(query_block.drop_columns("_tile"), training_block)

        return (
            group_by_tile(queries, query_tiles)
            .cogroup(group_by_tile(training, training_tiles))
            .applyInArrow(search, schema)
        )

    def _nearest_rows(
        self,
        query_block: pa.Table,
        columns: np.ndarray | None = None,
        axes: np.ndarray | None = None,
    ) -> KnnSearcher:
        folds = query_block["fold"].to_numpy() if self.other_folds_only else None
        return KnnSearcher(
            lists_to_matrix(query_block["features"]), self.k, folds, columns, axes
        )

    def _search_tile(
        self,
        query_block: pa.Table,
        training_block: pa.Table,
        searcher: KnnSearcher | None = None,
    ) -> pa.Table:
        """Return the best matches in a tile. Pass ``searcher`` to resume the same queries' search from prior tiles."""
        training_block = training_block.sort_by("neighbour_id")
        matches = Matches()
        if len(query_block) and len(training_block):
            folds = (
                training_block["_fold"].to_numpy() if self.other_folds_only else None
            )
            matches = (searcher or self._nearest_rows(query_block)).search(
                lists_to_matrix(training_block["_features"]), folds
            )
        candidates = query_block.drop_columns("features").take(matches.query)
        for name in ("neighbour_id", "neighbour_label"):
            candidates = candidates.append_column(
                name, training_block[name].take(matches.neighbour)
            )
        return candidates.append_column("_squared", pa.array(matches.squared))


def _rebatch(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of ``block_rows`` rows. The last table may be smaller."""
    buffer, remaining = [], block_rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = block_rows
        if len(batch):
            buffer.append(batch)
            remaining -= len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _read_parquet_batches(location: str, batch_rows: int) -> Iterator[pa.RecordBatch]:
    arrow_fs, directory = filesystem.get_arrow_path(location)
    for entry in sorted(
        arrow_fs.get_file_info(fs.FileSelector(directory)), key=lambda entry: entry.path
    ):
        if entry.extension == "parquet":
            with pq.ParquetFile(
                entry.path, filesystem=arrow_fs, pre_buffer=False
            ) as file:
                yield from file.iter_batches(batch_rows, use_threads=False)


def _sort_by_region(
    training: DataFrame, tree: PartitionTree, n_blocks: int
) -> DataFrame:
    """Sort rows by region. Up to a block of seed rows from all regions goes first, giving each query an early match."""

    @F.arrow_udf("bigint")
    def assign_region(features: pa.Array) -> pa.Array:
        return pa.array(tree(lists_to_matrix(features)))

    is_seed_row = (
        F.pmod(F.xxhash64("neighbour_id"), F.lit(max(n_blocks, _ROWS_PER_SEED_ROW)))
        == 0
    )
    assigned_df = training.withColumn(
        "_region", F.when(is_seed_row, -1).otherwise(assign_region("_features"))
    )
    return assigned_df.orderBy("_region", "neighbour_id").drop("_region")


def _drop_duplicate_features(
    training: DataFrame, width: int
) -> tuple[DataFrame, np.ndarray]:
    """Deduplicate ``_features`` entries that are equal in every row, and return each original feature's new index too.

    For example, a gradient descriptor repeats a block for every window that covers it.
    """

    def find_partition_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "firsts": [
                    find_duplicate_columns(
                        (lists_to_matrix(batch["_features"]) for batch in batches),
                        width,
                    )
                ]
            }
        )

    partial_df = (
        training.select("_features")
        .mapInArrow(find_partition_duplicates, "firsts array<bigint>")
        .distinct()
    )
    first_indices = find_duplicate_columns(
        (np.array([row.firsts]) for row in partial_df.collect()), width
    )
    unique_indices, columns = np.unique(first_indices, return_inverse=True)

    def select_unique_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = matrix_to_lists(
                lists_to_matrix(batch["_features"]).take(unique_indices, axis=1)
            )
            yield batch.set_column(
                batch.schema.get_field_index("_features"), "_features", features
            )

    return (
        training
        if len(unique_indices) == width
        else training.mapInArrow(select_unique_features, training.schema)
    ), columns


def _count_rows_per_cell(queries: DataFrame, training: DataFrame) -> np.ndarray:
    """Count the queries (row 0) and training samples (row 1) in each cell."""
    combined_df = queries.select(F.lit(0).alias("side"), "_cell").union(
        training.select(F.lit(1), "_cell")
    )
    counts = combined_df.groupBy("side", "_cell").count().collect()
    cell_sizes = np.zeros((2, max((cell for _, cell, _ in counts), default=0) + 1))
    for side, cell, n in counts:
        cell_sizes[side, cell] = n
    return cell_sizes


def _lookup_by_cell(numbers: np.ndarray) -> Column:
    """Index ``numbers`` by ``_cell``. The array is parsed as one expression, as it can have thousands of entries."""
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})")[
        F.col("_cell")
    ]


def _limit_duplicate_vectors(training: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per distinct vector so duplicates cannot skew a cell. Tasks pre-filter map-side."""
    window = Window.partitionBy(F.xxhash64("features"), "features").orderBy("sample_id")
    return (
        training.withColumn("_copy", F.row_number().over(window))
        .filter(F.col("_copy") <= k)
        .drop("_copy")
    )


def _fit_centroids(training: DataFrame, n: int, n_centroids: int) -> np.ndarray:
    """Refine randomly sampled centroids with a few k-means iterations over all rows. Only centroids are collected."""
    ship_library(training.sparkSession)
    sample_df = hash_sample(
        training.select("sample_id", "features"), "sample_id", n_centroids, n
    )
    centroids = lists_to_matrix(sample_df.toArrow()["features"]).astype(float)
    for _ in range(_LLOYD_STEPS):
        cell_means = _compute_cell_means(training, centroids).toArrow()
        centroids[cell_means["cell"].to_numpy()] = lists_to_matrix(cell_means["mean"])
    return centroids


def _compute_cell_means(training: DataFrame, centroids: np.ndarray) -> DataFrame:
    broadcast_centroids = training.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(broadcast_centroids.value)
        counts = np.zeros(len(broadcast_centroids.value), int)
        for batch in batches:
            features = lists_to_matrix(batch["features"])
            cells = find_nearest_centroids(features, broadcast_centroids.value, 1)[:, 0]
            np.add.at(sums, cells, features.astype(float))
            np.add.at(counts, cells, 1)
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(counts),
                "n": counts[counts > 0],
                "sum": matrix_to_lists(sums[counts > 0]),
            }
        )

    def compute_mean(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.column_stack([batch["n"], lists_to_matrix(batch["sum"])]).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch(
            {"cell": [key[0].as_py()], "mean": [total[1:] / total[0]]}
        )

    partial_df = training.select("features").mapInArrow(
        compute_partial_sums, "cell bigint, n bigint, sum array<double>"
    )
    return partial_df.groupBy("cell").applyInArrow(
        compute_mean, "cell bigint, mean array<double>"
    )


def _assign_nearest_cells(
    samples: DataFrame, centroids: np.ndarray, allowed_cells: np.ndarray, n_nearest: int
) -> DataFrame:
    """Explode each sample into one row per ``_cell`` for its ``n_nearest`` nearest allowed cells."""
    ship_library(samples.sparkSession)
    broadcast_centroids = samples.sparkSession.sparkContext.broadcast(
        centroids[allowed_cells]
    )

    @F.arrow_udf("array<int>")
    def find_nearest_cells(features: pa.Array) -> pa.Array:
        return matrix_to_lists(
            allowed_cells[
                find_nearest_centroids(
                    lists_to_matrix(features), broadcast_centroids.value, n_nearest
                )
            ].astype(np.int32)
        )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again in a filter for empty arrays.
    assigned_df = samples.withColumn(
        "_cells", find_nearest_cells.asNondeterministic()("features")
    )
    return assigned_df.withColumn("_cell", F.explode("_cells")).drop("_cells")


def _estimate_n_probes(
    pilot_df: DataFrame,
    assigned_df: DataFrame,
    centroids: np.ndarray,
    nonempty_cells: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the number of nearest cells that the pilot queries must probe to reach the target ``recall``."""
    labelled_by_cell = assigned_df.select(
        "sample_id", F.col("_cell").alias("label"), "features"
    )
    exact_df = nearest_neighbours(pilot_df, labelled_by_cell, k, centroids.shape[1])
    queries = pilot_df.toArrow()
    probe_order = nonempty_cells[
        find_nearest_centroids(
            lists_to_matrix(queries["features"]),
            centroids[nonempty_cells],
            len(nonempty_cells),
        )
    ]
    probe_order_by_id = dict(zip(queries["sample_id"].to_pylist(), probe_order))
    probe_ranks = [
        np.argmax(probe_order_by_id[row.sample_id] == row.neighbour_label)
        for row in exact_df.collect()
    ]
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1
