"""Reports that prepare the descriptors in ``leaf_samples`` for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.cluster import create_scratch_dir
from featureworks.operators import encoding, samples, splits
from featureworks.plans.classifiers import screen_samples
from featureworks.sources.tables import read_table
from featureworks.sources.versioned import publish

FEATURE_WIDTH = 144


def feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and store the samples, returning a ``status`` that marks each as trainable or gives the rejection reason."""
    validated_table = screen_samples(
        read_table(spark, tables, "leaf_samples"),
        create_scratch_dir(spark, "samples"),
        FEATURE_WIDTH,
    )
    return validated_table.rows.select("sample_id", "label", "n_features", "status")


def dataset_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sample count, label count and feature vector length."""
    return samples.compute_dataset_shape(read_table(spark, tables, "leaf_samples"))


def label_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each sample's label as a zero-based index into the sorted class names."""
    return encoding.encode_labels(
        read_table(spark, tables, "leaf_samples").select("sample_id", "label")
    )


def reshape_sequence(
    spark: SparkSession, tables: str, quarantine_path: str | None = None
) -> DataFrame:
    """Reshape each descriptor into a single-channel sequence. Samples of the wrong length are listed at ``quarantine_path``."""
    samples_df = read_table(spark, tables, "leaf_samples")
    n_features = F.array_size("features")
    invalid_df = samples_df.filter(~n_features.eqNullSafe(FEATURE_WIDTH)).select(
        "sample_id", n_features.alias("n_features")
    )
    publish(invalid_df, quarantine_path or create_scratch_dir(spark, "misfits"))
    feature_steps = encoding.reshape_to_sequence(F.col("features")).alias(
        "feature_steps"
    )
    return samples_df.filter(n_features == FEATURE_WIDTH).select(
        "sample_id", "label", feature_steps
    )


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the trainable samples, holding out exactly 30% for testing."""
    labels_df = samples.filter_trainable(
        read_table(spark, tables, "leaf_samples"), FEATURE_WIDTH
    ).select("sample_id", "label")
    return splits.holdout_split(labels_df, "sample_id")


def kfold_stratified(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the training samples to ten folds, stratified by label."""
    train_df = splits.side(holdout_split(spark, tables), splits.TRAIN)
    return splits.assign_folds(train_df, "sample_id", stratify_by="label")


def kfold_plain(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the training samples to ten equal-sized folds without stratification."""
    train_df = splits.side(holdout_split(spark, tables), splits.TRAIN)
    return splits.assign_folds(train_df, "sample_id")
