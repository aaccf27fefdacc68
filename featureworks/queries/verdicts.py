"""Reports on external hyperparameter searches, with grids in ``tuning_runs`` and predictions in ``leaf_verdicts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import class_scores, tuning
from featureworks.plans.logs import get_valid_predictions
from featureworks.sources.tables import read_table

_CANDIDATE_KEY = ("run_id", "candidate_no")


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix for each candidate, including zero-count cells."""
    matrix_df = class_scores.compute_confusion_matrix(
        _read_valid_predictions(spark, tables), _CANDIDATE_KEY
    )
    return matrix_df.withColumnRenamed("prediction", "verdict")


def candidate_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the accuracy of each candidate."""
    return class_scores.compute_accuracy(
        _read_valid_predictions(spark, tables), _CANDIDATE_KEY
    )


def macro_f1_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class F1 and macro F1 for each candidate."""
    return class_scores.compute_f1_by_class(
        _read_valid_predictions(spark, tables), _CANDIDATE_KEY
    )


def cohen_kappa(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Cohen's kappa (chance-corrected agreement with the true labels) for each candidate."""
    metrics_df = class_scores.compute_classification_metrics(
        _read_valid_predictions(spark, tables), _CANDIDATE_KEY
    )
    return metrics_df.select(
        *_CANDIDATE_KEY, "n", F.col("accuracy").alias("observed"), "expected", "kappa"
    )


def fold_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute accuracy, macro F1 and kappa per candidate and fold."""
    return tuning.score_folds(_read_valid_predictions(spark, tables), _CANDIDATE_KEY)


def param_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Expand each run's parameter grid into numbered candidates."""
    return tuning.expand_grids(read_table(spark, tables, "tuning_runs"))


def cv_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each candidate's parameters, mean cross-validation metrics and rank, flagging the best per run."""
    return tuning.summarise_runs(
        _read_valid_predictions(spark, tables), read_table(spark, tables, "tuning_runs")
    )


def _read_valid_predictions(spark: SparkSession, tables: str) -> DataFrame:
    return get_valid_predictions(read_table(spark, tables, "leaf_verdicts"))
