"""Test the nearest-neighbour joins against a brute-force reference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from featureworks.functions import nearest
from featureworks.functions.regions import PartitionTree
from featureworks.operators import neighbours
from featureworks.queries import classifiers
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_records,
    get_shuffle_bytes,
)

SCHEMA = "sample_id bigint, label string, fold int, features array<float>"


def frame(spark, vectors):
    return spark.createDataFrame(
        [(n, f"class {n % 3}", n % 4, row) for n, row in enumerate(vectors.tolist())],
        SCHEMA,
    )


def brute_force_knn(queries, training, k, other_folds_only=False):
    rows = []
    for query_id, query in enumerate(queries.astype(float)):
        sq_distances = np.square(training - query).sum(axis=1)
        candidates = [
            n
            for n in np.argsort(sq_distances, stable=True).tolist()
            if not other_folds_only or (n - query_id) % 4
        ]
        rows += [
            (query_id, rank, n, float(np.sqrt(sq_distances[n])))
            for rank, n in enumerate(candidates[:k], 1)
        ]
    return rows


def collect_neighbours(result):
    return result.select(
        "sample_id", "neighbour_no", "neighbour_id", "distance"
    ).collect()


@pytest.mark.parametrize("other_folds_only", [False, True])
@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-3, 1000), (1e30, 0), (1e-30, 0)]
)
@pytest.mark.parametrize(
    "bound", [("BLOCK_BYTES", 1500), ("MIN_BLOCK_ROWS", 50)], ids=["stored", "tiles"]
)
def test_blocked_search_is_exact_with_duplicate_vectors(
    spark, monkeypatch, scale, offset, other_folds_only, bound
):
    monkeypatch.setattr(neighbours, *bound)
    vectors = (np.random.default_rng(0).normal(size=(240, 7)) * scale + offset).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    samples_df = frame(spark, vectors)
    result = neighbours.nearest_neighbours(
        samples_df, samples_df, 4, 7, other_folds_only
    )
    assert not any(
        operator in get_executed_plan(result) for operator in ("Broadcast", "Cartesian")
    )
    assert get_executed_plan(result).count("Exchange") == (
        0 if "BLOCK_BYTES" in bound else 3
    )
    assert_same_rows(
        collect_neighbours(result),
        brute_force_knn(vectors, vectors, 4, other_folds_only),
    )


def test_shuffle_size_scales_linearly_for_wide_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 10 * 4 * 8100)
    shuffle_bytes = []
    for n in (40, 160):
        features_expr = (
            "transform(sequence(1, 8100), at -> float(hash(id, at))) AS features"
        )
        samples_df = spark.range(n, numPartitions=1).selectExpr(
            "string(id) AS sample_id", "'a' AS label", features_expr
        )
        result = neighbours.nearest_neighbours(samples_df, samples_df, 1, 8100)
        assert [row.sample_id == row.neighbour_id for row in result.collect()] == [
            True
        ] * n
        shuffle_bytes.append(get_shuffle_bytes(result))
    assert (
        0 < shuffle_bytes[1] <= 4.4 * shuffle_bytes[0]
        and shuffle_bytes[1] <= 1.1 * 160 * 4 * 8100
    )


def test_small_query_set_avoids_shuffling_training_data(spark, monkeypatch, configure):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 400)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "6")
    training = np.random.default_rng(0).integers(3, size=(300, 5)).astype(np.float32)
    result = neighbours.nearest_neighbours(
        frame(spark, training[:20]), frame(spark, training), 3, 5, True
    )
    assert get_executed_plan(result).count("Exchange") == 1
    assert_same_rows(
        collect_neighbours(result), brute_force_knn(training[:20], training, 3, True)
    )


@pytest.mark.parametrize(
    "search", [neighbours.nearest_neighbours, neighbours.approximate_neighbours]
)
@pytest.mark.parametrize(("n_queries", "n_training"), [(0, 5), (5, 0), (9, 2), (9, 9)])
def test_empty_and_small_inputs_with_tied_distances(
    spark, search, n_queries, n_training
):
    queries = np.eye(9)[:n_queries]
    training = np.eye(9)[:n_training]
    result = search(frame(spark, queries), frame(spark, training), 4, 9)
    assert_same_rows(collect_neighbours(result), brute_force_knn(queries, training, 4))


def test_approximate_search_recall_on_unclustered_data_with_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 40)).astype(np.float32)
    vectors[::3] = vectors[0]
    queries, training = vectors[:900], vectors[900:]
    kth_distance = {
        query_id: distance
        for query_id, _, _, distance in brute_force_knn(queries, training, 4)
    }
    rows = collect_neighbours(
        neighbours.approximate_neighbours(
            frame(spark, queries), frame(spark, training), 4, 40
        )
    )
    assert len(rows) == 4 * len(queries)
    assert np.mean([row.distance <= kth_distance[row.sample_id] for row in rows]) >= 0.9


@pytest.mark.parametrize("size", ["tables", "large_tables"])
def test_approximate_search_has_high_recall(spark, request, size):
    tables = request.getfixturevalue(size)
    samples = {row["sample_id"]: row for row in read_records(tables, "leaf_samples")}
    kth_neighbour_df = classifiers.knn_neighbours(spark, tables).filter(
        "neighbour_no = 4"
    )
    kth_distance = {row.sample_id: row.distance for row in kth_neighbour_df.collect()}
    rows = sorted(classifiers.knn_neighbours_approx(spark, tables).collect())
    assert [row[:2] for row in rows] == [
        (sample_id, rank) for sample_id in sorted(kth_distance) for rank in (1, 2, 3, 4)
    ]
    assert rows == sorted(
        rows, key=lambda row: (row.sample_id, row.distance, row.neighbour_id)
    )
    assert len({(row.sample_id, row.neighbour_id) for row in rows}) == len(rows)
    assert np.mean([row.distance <= kth_distance[row.sample_id] for row in rows]) >= 0.9
    for row in rows:
        diff = np.subtract(
            samples[row.sample_id]["features"], samples[row.neighbour_id]["features"]
        )
        assert (row.distance, row.neighbour_label) == (
            np.linalg.norm(diff),
            samples[row.neighbour_id]["label"],
        )


def test_later_blocks_return_only_tied_or_closer_matches():
    rng = np.random.default_rng(0)
    queries, training = (rng.normal(size=(n, 6)).astype(np.float32) for n in (30, 200))
    searcher = nearest.KnnSearcher(queries, 1)
    first_matches = searcher.search(training)
    assert first_matches.neighbour.tolist() == [
        row[2] for row in brute_force_knn(queries, training, 1)
    ]
    assert len(searcher.search(training + 50).query) == 0
    np.testing.assert_equal(searcher.search(training), first_matches)
    assert searcher.search(queries).squared.tolist() == [0] * 30


def test_rebatch_yields_fixed_size_blocks_from_uneven_batches():
    batch = pa.record_batch({"n": range(47)})
    blocks = list(
        neighbours._rebatch(iter([batch[:9], batch[9:9], batch[9:40], batch[40:]]), 10)
    )
    assert list(map(len, blocks)) == [10, 10, 10, 10, 7]
    assert pa.concat_tables(blocks)["n"].to_pylist() == list(range(47))


def test_large_search_uses_about_one_block_per_partition(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 40)
    monkeypatch.setattr(neighbours, "PRODUCTS_PER_TASK", 1000)
    vectors = (
        np.random.default_rng(0)
        .normal(size=(100 * spark.sparkContext.defaultParallelism, 3))
        .astype(np.float32)
    )
    result = neighbours.nearest_neighbours(
        frame(spark, vectors), frame(spark, vectors[:90]), 2, 3
    )
    assert result.rdd.getNumPartitions() >= len(vectors) / 40
    assert_same_rows(
        collect_neighbours(result), brute_force_knn(vectors, vectors[:90], 2)
    )


def test_identical_training_features_are_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 30)
    rng = np.random.default_rng(0)
    queries, training = (rng.normal(size=(n, 7)).astype(np.float32) for n in (50, 100))
    training = training[:, [0, 1, 0, 2, 1, 0, 2]]
    training[-1, -1] += 1
    deduped_df, column_map = neighbours._drop_duplicate_features(
        frame(spark, training).selectExpr("features _features"), 7
    )
    assert (
        column_map.tolist() == [0, 1, 0, 2, 1, 0, 3] and len(deduped_df.first()[0]) == 4
    )
    result = neighbours.nearest_neighbours(
        frame(spark, queries), frame(spark, training), 3, 7
    )
    assert_same_rows(collect_neighbours(result), brute_force_knn(queries, training, 3))


def make_clustered_vectors(rng, n, n_features=40):
    centres = 6 * np.random.default_rng(1).normal(size=(12, n_features))
    return centres[rng.integers(len(centres), size=n)] + rng.normal(
        size=(n, n_features)
    )


@pytest.mark.parametrize("scale", [1, 1e30, 1e-30])
def test_pruning_distant_regions_preserves_exact_results(monkeypatch, scale):
    monkeypatch.setattr(nearest, "_TILE_ROWS", 50)
    rng = np.random.default_rng(0)
    pair_counts = []
    original_candidates = nearest.KnnSearcher._candidates
    queries, training = (
        (make_clustered_vectors(rng, n) * scale).astype(np.float32) for n in (60, 3000)
    )
    tree = PartitionTree.fit(training[:500])
    training[100:] = training[100:][np.argsort(tree(training[100:]))]

    def candidates_spy(
        searcher, query_tile, factors, active_queries, training_tile, folds
    ):
        pair_counts.append(len(active_queries) * len(training_tile))
        return original_candidates(
            searcher, query_tile, factors, active_queries, training_tile, folds
        )

    monkeypatch.setattr(nearest.KnnSearcher, "_candidates", candidates_spy)
    matches = nearest.KnnSearcher(queries, 3, axes=tree.axes).search(training)
    assert matches.neighbour.tolist() == [
        row[2] for row in brute_force_knn(queries, training, 3)
    ]
    assert sum(pair_counts) < len(queries) * len(training) / 3


@pytest.mark.parametrize("offset", [0, 4096])
def test_ties_across_regions_are_broken_by_lowest_id(spark, monkeypatch, offset):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 32)
    monkeypatch.setattr(neighbours, "MIN_ROWS_TO_ORDER", 400)
    vectors = (offset + np.random.default_rng(0).integers(7, size=(400, 3))).astype(
        np.float32
    )[:, [0, 1, 0, 2]]
    vectors[::3] = vectors[0]
    result = neighbours.nearest_neighbours(
        frame(spark, vectors), frame(spark, vectors), 4, 4, other_folds_only=True
    )
    assert_same_rows(
        collect_neighbours(result),
        brute_force_knn(vectors, vectors, 4, other_folds_only=True),
    )


def test_task_streams_training_data_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "STREAMED_ROWS", 5)
    queries, training = (
        np.random.default_rng(n).normal(size=(n, 3)).astype(np.float32)
        for n in (101, 1500)
    )
    df_class = type(spark.range(0))
    arrow_udfs = []
    n_rows = []
    n_tables = []
    map_in_arrow = df_class.mapInArrow
    search = nearest.KnnSearcher.search
    concat = pa.concat_tables
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: arrow_udfs.append(args[1]) or map_in_arrow(*args),
    )
    neighbours.nearest_neighbours(frame(spark, queries), frame(spark, training), 1, 3)
    query_batches = frame(spark, queries).toArrow().to_batches()

    monkeypatch.setattr(
        nearest.KnnSearcher,
        "search",
        lambda *args: n_rows.append(len(args[1])) or search(*args),
    )
    monkeypatch.setattr(
        pa,
        "concat_tables",
        lambda tables: n_tables.append(len(tables)) or concat(tables),
    )
    result = pa.Table.from_batches(arrow_udfs[-1](iter(query_batches))).sort_by(
        "sample_id"
    )
    assert result["neighbour_id"].to_pylist() == [
        row[2] for row in brute_force_knn(queries, training, 1)
    ]
    assert max(n_rows) == 5 and max(n_tables) <= 65


def test_peak_memory_for_near_duplicates_is_independent_of_block_size():
    rng, peak_bytes = np.random.default_rng(0), []
    for n_queries in (512, 4096):
        queries, training = (
            (1000 + rng.normal(size=(n, 4)) / 100).astype(np.float32)
            for n in (n_queries, 1024)
        )
        tracemalloc.start()
        matches = nearest.KnnSearcher(queries, 1).search(training)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert matches.neighbour[:300].tolist() == [
            row[2] for row in brute_force_knn(queries[:300], training, 1)
        ]
    assert peak_bytes[1] < 1.2 * peak_bytes[0]
