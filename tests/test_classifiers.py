"""Test the five classifier families for numerical correctness, held-out accuracy and edge-case training sets."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from featureworks.models import training
from featureworks.models.classifier import FitSpec
from featureworks.models.families import DENSE, MODEL_FAMILIES, FOREST, SVM
from featureworks.models.selection import Experiment, cross_validate
from featureworks.models.stages import (
    ClassifierEstimator,
    ImageDescriber,
    ScoreEvaluator,
)
from featureworks.models.training import ShardedDataset, TrainingSet
from featureworks.queries import classifiers, classifiers_sql
from featureworks.sources.tables import read_table
from tests import slow_models
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    read_records,
    write_with_table_schema,
)

SCHEMA = "sample_id bigint, label string, features array<float>"
parametrize_families = pytest.mark.parametrize(
    "family", MODEL_FAMILIES.values(), ids=MODEL_FAMILIES
)


def frame(spark, features, labels):
    vectors = np.asarray(features, float).tolist()
    return spark.createDataFrame(
        [(n, str(labels[n]), vector) for n, vector in enumerate(vectors)], SCHEMA
    )


def make_blobs(spark, n_samples=90):
    labels = np.arange(n_samples) % 3
    return frame(
        spark,
        np.random.default_rng(0).normal(size=(n_samples, 12)) + 4 * np.eye(12)[labels],
        labels,
    )


@pytest.fixture(scope="module")
def sides(spark, large_tables):
    split_pdf = Experiment(
        read_table(spark, large_tables, "leaf_samples")
    ).split.toPandas()
    return (
        split_pdf[split_pdf.split_name == "train"],
        split_pdf[split_pdf.split_name == "test"],
    )


@pytest.mark.parametrize(
    ("report", "kernel", "cost"),
    [
        (classifiers.svm_linear, np.inner, 1),
        (classifiers.svm_rbf, slow_models.radial_kernel, 10),
    ],
)
def test_svm_matches_exact_solver(spark, large_tables, sides, report, kernel, cost):
    train, test = sides
    x_train, x_test = (np.stack(split.features, dtype=float) for split in sides)
    expected = slow_models.predict_exact_svm(
        kernel, cost, x_train, train.label.to_numpy(), x_test
    )
    rows = collect_by_key(report(spark, large_tables), "sample_id")
    assert len(rows) == len(test)
    assert (
        np.mean(
            expected == [rows[sample_id]["prediction"] for sample_id in test.sample_id]
        )
        >= 0.97
    )


def test_svm_matches_exact_solver_at_high_cost(spark, large_tables, sides):
    x_train, x_test = (np.stack(split.features, dtype=float) for split in sides)
    expected = slow_models.predict_exact_svm(
        slow_models.radial_kernel, 100, x_train, sides[0].label.to_numpy(), x_test
    )
    model = SVM.fit(
        Experiment(
            read_table(spark, large_tables, "leaf_samples"), n_folds=None
        ).training,
        C=100,
    )
    assert (
        np.mean(
            expected
            == np.array(model.classes)[model.rule.scores(x_test).argmax(axis=1)]
        )
        >= 0.95
    )


def test_only_rbf_kernel_separates_concentric_circles(spark):
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 200)
    labels = np.arange(200) % 2
    samples_df = frame(
        spark,
        (1 + 2 * labels)[:, None] * np.column_stack([np.cos(angles), np.sin(angles)]),
        labels,
    )
    models = {
        kernel: SVM.fit(TrainingSet.of(samples_df, 2), kernel=kernel, gamma=0.5)
        for kernel in ("rbf", "linear")
    }
    accuracy = {
        kernel: ScoreEvaluator().evaluate(model.predict(samples_df))
        for kernel, model in models.items()
    }
    assert accuracy["rbf"] == 1 and accuracy["linear"] < 0.75


def test_kernel_features_approximate_rbf_kernel(spark, large_tables, sides):
    mapped = (
        classifiers.rbf_kernel_features(spark, large_tables)
        .toPandas()
        .set_index("sample_id")
        .mapped
    )
    assert len(mapped) == sum(map(len, sides)) and mapped.map(len).max() <= 512
    for split in sides:
        expected = slow_models.radial_kernel(
            np.stack(split.features), np.stack(sides[0].features)
        )
        assert (
            np.abs(
                np.stack(mapped[split.sample_id])
                @ np.stack(mapped[sides[0].sample_id]).T
                - expected
            ).mean()
            < 0.001
        )


@pytest.mark.parametrize(
    "report", [classifiers.random_forest, classifiers.dense_net, classifiers.conv1d_net]
)
def test_held_out_accuracy(spark, large_tables, sides, report):
    rows = report(spark, large_tables).collect()
    assert sorted(row.sample_id for row in rows) == sorted(sides[1].sample_id)
    assert all(1 / 3 <= row.probability <= 1 for row in rows)
    assert slow_models.accuracy_over_majority_baseline(rows) >= 0.25


def test_training_history(spark, large_tables, sides):
    history = sorted(classifiers.net_training_history(spark, large_tables).collect())
    assert [row[:3] for row in history] == [
        (epoch, *map(len, sides)) for epoch in range(1, 16)
    ]
    assert 0 < history[-1].train_loss < history[0].train_loss
    assert (
        history[-1].test_accuracy - sides[1].label.value_counts(normalize=True).max()
        >= 0.3
    )
    three_epoch_predictions_df = classifiers.dense_net(spark, large_tables)
    assert history[2].test_accuracy == pytest.approx(
        ScoreEvaluator().evaluate(three_epoch_predictions_df)
    )


def test_decision_stump_selects_minimum_impurity_split(spark):
    values = np.arange(600) % 6
    samples_df = frame(spark, values[:, None], np.array(list("aaabbc"))[values])
    stumps = FOREST.fit(
        TrainingSet.of(samples_df, 1), max_depth=1, n_estimators=40
    ).rule
    assert (stumps.threshold[stumps.roots] == 2).all()
    assert len(np.unique(stumps.shares[stumps.left[stumps.roots] + 1, 1])) > 20
    np.testing.assert_allclose(
        stumps.scores(np.array([[2.0], [3.0]])),
        [[1, 0, 0], [0, 2 / 3, 1 / 3]],
        atol=0.02,
    )


def test_deep_trees_are_identical_across_shard_counts(spark, monkeypatch):
    rng, forests = np.random.default_rng(0), []
    samples_df = frame(spark, rng.normal(size=(500, 4)), rng.integers(3, size=500))
    for n_shards in (1, 2, 7):
        monkeypatch.setattr(
            TrainingSet, "shard_count", lambda *_, n_shards=n_shards: n_shards
        )
        model = FOREST.fit(
            TrainingSet.of(samples_df.repartition(n_shards), 4),
            max_depth=13,
            n_estimators=10,
        )
        forests.append(vars(model.rule))
    assert forests[0]["depth"] == 13
    np.testing.assert_equal(forests[1:], forests[:2])


def test_smaller_shards_do_not_reduce_dense_net_accuracy(
    spark, large_tables, monkeypatch
):
    baseline_accuracy = ScoreEvaluator().evaluate(
        classifiers.dense_net(spark, large_tables)
    )
    monkeypatch.setattr(training, "SHARD_BYTES", 300_000)
    assert (
        ScoreEvaluator().evaluate(classifiers.dense_net(spark, large_tables))
        >= baseline_accuracy - 0.01
    )


def test_high_cardinality_labels(spark, tables, tmp_path):
    rows = [
        {**row, "label": f"class {index % 400}"}
        for index, row in enumerate(read_records(tables, "leaf_samples"))
    ]
    write_with_table_schema(
        tables, "leaf_samples", rows, tmp_path / "leaf_samples.parquet"
    )
    tables_dir = str(tmp_path)
    assert_matches_sql(
        classifiers.knn_neighbours(spark, tables_dir),
        tables_dir,
        classifiers_sql.NEAREST_SAMPLES,
    )
    assert_matches_sql(
        classifiers.knn_cross_validate(spark, tables_dir),
        tables_dir,
        classifiers_sql.NEIGHBOUR_FOLD_SCORES,
    )
    assert classifiers.rbf_kernel_features(spark, tables_dir).count() > 600
    training_set = TrainingSet.of(frame(spark, np.arange(300)[:, None], range(300)), 1)
    assert FOREST.fit(training_set, max_depth=2, n_estimators=5).rule.scores(
        np.zeros((1, 1))
    ).shape == (1, 300)


def test_experiment_views_share_input_files_and_counts_prune_features_column(spark):
    experiment = Experiment(make_blobs(spark))
    views = [
        experiment.test,
        experiment.training.rows,
        *(experiment.folded(family).rows for family in (SVM, DENSE)),
    ]
    assert len({frozenset(view.inputFiles()) for view in views}) == 1
    assert not any(
        "features" in get_executed_plan(view.groupBy("label").count()) for view in views
    )


@pytest.mark.parametrize(
    ("family", "small", "large"),
    [
        (
            FOREST,
            {"max_depth": 2, "n_estimators": 5},
            {"max_depth": 4, "n_estimators": 9},
        ),
        (
            FOREST,
            {"max_depth": 2, "n_estimators": 15},
            {"max_depth": 4, "n_estimators": 30},
        ),
        (DENSE, {"epochs": 1}, {"epochs": 2}),
    ],
)
def test_truncated_model_matches_standalone_fit(spark, family, small, large):
    training_set = TrainingSet.of(make_blobs(spark), 12)
    x_test = np.random.default_rng(1).normal(size=(20, 12))
    truncated, _ = family.train(
        training_set, [FitSpec(family.canonical(params)) for params in (small, large)]
    )
    np.testing.assert_array_equal(
        truncated.scores(x_test), family.fit(training_set, **small).rule.scores(x_test)
    )


@pytest.mark.parametrize("finish", [None, lambda item, total: total])
@pytest.mark.parametrize(("count", "sum_bytes"), [(2, 8), (11, 1000), (45, 16)])
def test_tree_aggregation_includes_every_sample(
    spark, monkeypatch, finish, count, sum_bytes
):
    monkeypatch.setattr(training, "MAX_FAN_IN", 3)
    monkeypatch.setattr(training, "SUM_BYTES", sum_bytes)
    training_set = TrainingSet.of(frame(spark, np.arange(50)[:, None], ["a"] * 50), 1)
    with ShardedDataset(training_set, count, max_lanes=2) as shards:
        totals = shards.total(
            lambda shard, power: (shard.features**power).sum(), [0, 1, 2], 8, finish
        )
    assert totals == [50, 1225, 40425]


def test_training_is_unchanged_after_cache_eviction(spark, monkeypatch):
    training_set = TrainingSet.of(make_blobs(spark), 12)
    original_relay = ShardedDataset.relay
    expected_weights = DENSE.fit(training_set).rule.weights

    def clear_cache_and_relay(*args):
        spark.catalog.clearCache()
        return original_relay(*args)

    monkeypatch.setattr(ShardedDataset, "relay", clear_cache_and_relay)
    np.testing.assert_array_equal(
        DENSE.fit(training_set).rule.weights, expected_weights
    )


@parametrize_families
def test_out_of_fold_predictions_have_no_label_leakage(spark, family):
    folded = TrainingSet.of(make_blobs(spark), 12).with_folds(
        family.stratified, n_folds=3
    )
    shifted_label = F.when(
        F.col("fold") == 0, F.translate("label", "012", "120")
    ).otherwise(F.col("label"))
    confusion_counts = []
    for training_set in (
        folded,
        replace(folded, rows=folded.rows.withColumn("label", shifted_label)),
    ):
        counts_df = family.cross_predict(training_set, {0: family.defaults}).where(
            "fold = 0"
        )
        confusion_counts.append(
            counts_df.groupBy("label", "prediction").sum("n").collect()
        )
    assert sum(n for *_, n in confusion_counts[0]) == 30
    assert_same_rows(
        [(str((int(label) + 1) % 3), *rest) for label, *rest in confusion_counts[0]],
        confusion_counts[1],
    )


@parametrize_families
def test_cross_validation_with_rare_class_and_identical_vectors(spark, family):
    folded = TrainingSet.of(frame(spark, np.zeros((4, 12)), "aabc"), 12).with_folds(
        family.stratified
    )
    scores_df = cross_validate(family, folded, {7: {}})
    assert sorted(row[:3] for row in scores_df.collect()) == [
        (7, fold, 1) for fold in range(4)
    ]


def test_rejects_invalid_hyperparameters(spark):
    with pytest.raises(ValueError, match="no setting"):
        SVM.fit(TrainingSet.of(make_blobs(spark), 12), cost=3)
    with pytest.raises(ValueError, match="max_depth"):
        FOREST.canonical({"max_depth": 0})


def test_pipeline_save_load_round_trip(spark, tables, tmp_path):
    rasters_df = read_table(spark, tables, "leaf_rasters").withColumnRenamed(
        "image_id", "sample_id"
    )
    model = Pipeline(
        stages=[ImageDescriber(size=32), ClassifierEstimator("forest", n_estimators=20)]
    ).fit(rasters_df)
    model.save(str(tmp_path / "model"))
    predictions_df = PipelineModel.load(str(tmp_path / "model")).transform(rasters_df)
    assert_same_rows(predictions_df.collect(), model.transform(rasters_df).collect())
    assert ScoreEvaluator("kappa").evaluate(predictions_df) > 0.8


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_partial_sums_are_aggregated_before_collect(spark, monkeypatch):
    training_set = TrainingSet.of(make_blobs(spark), 12)
    dataframe_cls = type(spark.range(0))
    collected_bytes = []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    with ShardedDataset(training_set, 8) as shards:
        (total,) = shards.total(
            lambda shard, size: np.full(size, len(shard.codes)), [50_000], 400_000
        )
    assert (total == 90).all() and 400_000 < sum(collected_bytes) < 500_000


def reference_conv_forward(net, features):
    """Compute the convolutional network's class probabilities with a naive forward pass."""
    *conv_layers, output_layer = net.layers(net.weights)
    activations = features[:, :, None]
    for layer in conv_layers:
        windows = [
            activations[:, start : start + 5].reshape(len(activations), -1)
            for start in range(activations.shape[1] - 4)
        ]
        activations = np.maximum(np.stack(windows, axis=1) @ layer[:-1] + layer[-1], 0)
    exp_logits = np.exp(
        activations.reshape(len(activations), -1) @ output_layer[:-1] + output_layer[-1]
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
