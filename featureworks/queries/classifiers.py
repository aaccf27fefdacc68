"""Reports on classifiers fitted on the training split of ``leaf_samples``."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.cluster import create_scratch_dir
from featureworks.models.classifier import Family
from featureworks.models.families import CONV, DENSE, FOREST, KNN, SVM
from featureworks.models.kernel_map import KernelMap
from featureworks.models.selection import Experiment, cross_validate, grid_search
from featureworks.operators.neighbours import approximate_neighbours, nearest_neighbours
from featureworks.operators.splits import N_FOLDS
from featureworks.plans.classifiers import (
    compare_classifiers,
    label_samples,
    search_classifiers,
)
from featureworks.queries.samples import FEATURE_WIDTH
from featureworks.sources.tables import read_table, create_local_dataframe

N_NEIGHBOURS = 4


def knn_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the four nearest training samples for each test sample using exact search."""
    experiment = _build_experiment(spark, tables)
    return nearest_neighbours(
        experiment.test.drop("label"),
        experiment.training.rows,
        N_NEIGHBOURS,
        FEATURE_WIDTH,
    )


def knn_neighbours_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find four approximate nearest neighbours for each test sample, using far fewer comparisons than exact search."""
    experiment = _build_experiment(spark, tables)
    return approximate_neighbours(
        experiment.test.drop("label"),
        experiment.training.rows,
        N_NEIGHBOURS,
        FEATURE_WIDTH,
    )


def rbf_kernel_features(spark: SparkSession, tables: str) -> DataFrame:
    """Map each valid sample to a feature vector whose dot products approximate the RBF kernel."""
    experiment = _build_experiment(spark, tables)
    return KernelMap.fit(experiment.training, SVM.defaults["gamma"]).transform(
        experiment.split.drop("label")
    )


def knn_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the test samples with a 1-nearest-neighbour classifier."""
    return _fit_and_predict(spark, tables, KNN).drop("probability")


def svm_linear(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the test samples with a linear SVM."""
    return _fit_and_predict(spark, tables, SVM, kernel="linear", C=1).drop(
        "probability"
    )


def svm_rbf(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the test samples with an RBF-kernel SVM."""
    return _fit_and_predict(spark, tables, SVM).drop("probability")


def random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the test samples with a random forest of 500 trees."""
    return _fit_and_predict(spark, tables, FOREST)


def dense_net(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the test samples with the dense (fully connected) network."""
    return _fit_and_predict(spark, tables, DENSE)


def conv1d_net(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the test samples with the 1D convolutional network."""
    return _fit_and_predict(spark, tables, CONV)


def net_training_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dense network's loss and accuracy per epoch, up to the largest epoch count in its parameter grid."""
    experiment = _build_experiment(spark, tables)
    return DENSE.history(
        experiment.training, experiment.test, epochs=max(DENSE.grid["epochs"])
    )


def knn_cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-fold and mean k-NN scores from 10-fold cross-validation."""
    scores_df = cross_validate(
        KNN, _build_experiment(spark, tables, N_FOLDS).folded(KNN), {0: KNN.defaults}
    )
    mean_columns = {
        "mean_accuracy": "accuracy",
        "mean_f1": "macro_f1",
        "mean_kappa": "kappa",
    }
    candidate_window = Window.partitionBy("candidate_no")
    scores_df = scores_df.withColumns(
        {
            name: F.avg(metric).over(candidate_window)
            for name, metric in mean_columns.items()
        }
    )
    return scores_df.drop("candidate_no")


def knn_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean cross-validation scores for each number of neighbours."""
    return _run_grid_search(spark, tables, KNN, "leaf_size int, n_neighbors int")


def svm_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean cross-validation scores for each combination of C, gamma and kernel."""
    return _run_grid_search(spark, tables, SVM, "c int, gamma double, kernel string")


def forest_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean cross-validation scores for each combination of max depth, feature subset and tree count."""
    return _run_grid_search(
        spark, tables, FOREST, "max_depth int, max_features string, n_estimators int"
    )


def dense_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean cross-validation scores for each combination of batch size, epoch count and layer widths."""
    return _run_grid_search(
        spark, tables, DENSE, "batch_size int, epochs int, unit int, unit2 int"
    )


def conv_grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean cross-validation scores for each combination of batch size, epoch count and filter counts."""
    return _run_grid_search(
        spark, tables, CONV, "batch_size int, epochs int, unit int, unit2 int"
    )


def best_model_refit(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the test samples with the best model from the k-NN grid search."""
    experiment = _build_experiment(spark, tables, N_FOLDS)
    search = grid_search(KNN, experiment, create_scratch_dir(spark, "search"))
    return search.model.predict(experiment.test).select(
        "sample_id",
        "label",
        F.lit(search.best.candidate_no).alias("candidate_no"),
        F.lit(search.model.settings["n_neighbors"]).alias("n_neighbors"),
        "prediction",
    )


def classifier_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the unlabelled samples with each model family's saved and reloaded model."""
    samples = read_table(spark, tables, "leaf_samples")
    return label_samples(
        samples, create_scratch_dir(spark, "labelling"), FEATURE_WIDTH
    ).drop("probability")


def classifier_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model family's test confusion matrix, joined with its cross-validation and test scores."""
    report = compare_classifiers(
        read_table(spark, tables, "leaf_samples"),
        create_scratch_dir(spark, "comparison"),
        FEATURE_WIDTH,
    )
    return report["confusion"].join(
        report["scores"].drop("n_train", "n_test"), "model_family"
    )


def classifier_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model family's best candidate with its cross-validation and test accuracy."""
    return search_classifiers(
        read_table(spark, tables, "leaf_samples"),
        create_scratch_dir(spark, "search"),
        FEATURE_WIDTH,
    )


def _build_experiment(
    spark: SparkSession, tables: str, n_folds: int | None = None
) -> Experiment:
    return Experiment(
        read_table(spark, tables, "leaf_samples"), FEATURE_WIDTH, n_folds=n_folds
    )


def _fit_and_predict(
    spark: SparkSession, tables: str, family: Family, **params: Any
) -> DataFrame:
    experiment = _build_experiment(spark, tables)
    return family.fit(experiment.training, **params).predict(experiment.test)


def _run_grid_search(
    spark: SparkSession, tables: str, family: Family, param_schema: str
) -> DataFrame:
    """Run a grid search and return its summary, with hyperparameter columns defined by the DDL in ``param_schema``."""
    search = grid_search(
        family,
        _build_experiment(spark, tables, N_FOLDS),
        create_scratch_dir(spark, "search"),
    )
    param_rows = [
        (candidate_no, *params.values())
        for candidate_no, params in search.candidates.items()
    ]
    scores_df = search.summary.select(
        "candidate_no", "n_folds", "mean_accuracy", "mean_f1", "mean_kappa", "is_best"
    )
    return create_local_dataframe(
        spark, param_rows, f"candidate_no int, {param_schema}"
    ).join(scores_df, "candidate_no")
