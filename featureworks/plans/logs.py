"""Validation and deduplication of the external estimate and verdict logs, shared by batch reports and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import is_finite
from featureworks.operators.versions import deduplicate_messages
from featureworks.plans.pricing import PRICE_COLUMN


def get_valid_estimates(log_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the deduplicated price estimates that are finite and have a non-null actual price."""
    valid_df = log_df.filter(F.isnotnull(PRICE_COLUMN) & is_finite(F.col("estimate")))
    return deduplicate_messages(
        valid_df.select(
            "estimate_id", "model_tag", "estimate", PRICE_COLUMN, *extra_columns
        ),
        "estimate_id",
    )


def get_valid_predictions(log_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the deduplicated rows with a non-null ``label`` and ``verdict``, renaming the latter to ``prediction``."""
    valid_df = log_df.filter(
        F.isnotnull("label") & F.isnotnull("verdict")
    ).withColumnRenamed("verdict", "prediction")
    predictions_df = valid_df.select(
        "verdict_id",
        "run_id",
        "candidate_no",
        "fold",
        "label",
        "prediction",
        *extra_columns,
    )
    return deduplicate_messages(predictions_df, "verdict_id")
