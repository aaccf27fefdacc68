"""Validation of feature tables, which have the columns ``sample_id``, ``label`` and ``features``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import all_finite

STATUS_OK = "ok"


def has_valid_features(width: int) -> Column:
    """Check whether ``features`` contains exactly ``width`` values, all finite."""
    return F.array_size("features").eqNullSafe(width) & all_finite(F.col("features"))


def with_status(samples: DataFrame, width: int) -> DataFrame:
    """Add ``n_features`` and ``status``, which is the first validation check that the sample fails, or ``'ok'``."""
    status = (
        F.when(F.col("features").isNull(), "no_features")
        .when(F.array_size("features") != width, "wrong_width")
        .when(~all_finite(F.col("features")), "not_finite")
        .when(F.col("label").isNull(), "unlabelled")
        .otherwise(STATUS_OK)
    )
    return samples.withColumns(
        {"n_features": F.array_size("features"), "status": status}
    )


def filter_trainable(samples: DataFrame, width: int) -> DataFrame:
    """Return the samples that have a label and valid features."""
    return samples.filter(F.col("label").isNotNull() & has_valid_features(width))


def filter_unlabelled(samples: DataFrame, width: int) -> DataFrame:
    """Return the samples that have valid features but no label."""
    return samples.filter(F.col("label").isNull() & has_valid_features(width))


def infer_feature_width(samples: DataFrame) -> int:
    """Return the most common length of the non-empty feature vectors, or 0 if there are none."""
    width_counts = (
        samples.groupBy(F.array_size("features").alias("width"))
        .count()
        .filter(F.col("width") > 0)
    )
    return (
        width_counts.agg(F.max_by("width", F.struct("count", "width"))).first()[0] or 0
    )


def compute_dataset_shape(samples: DataFrame) -> DataFrame:
    """Return one row with the sample, label and vector counts, and whether the vectors form a rectangular matrix."""
    width = F.array_size("features")
    n_samples = F.count("*")
    n_vectors = F.count(width)
    return samples.agg(
        n_samples.alias("n_samples"),
        F.count("label").alias("n_labelled"),
        n_vectors.alias("n_vectors"),
        F.min(width).alias("min_width"),
        F.max(width).alias("max_width"),
        F.coalesce(F.sum(width), F.lit(0)).alias("n_values"),
        (
            (n_samples > 0)
            & (n_vectors == n_samples)
            & F.min(width).eqNullSafe(F.max(width))
        ).alias("is_rectangular"),
    )
