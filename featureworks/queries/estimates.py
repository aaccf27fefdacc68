"""Reports on ``price_estimates``, the prediction log of external valuation models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators import regression_scores
from featureworks.operators.splits import TEST, side
from featureworks.plans.logs import get_valid_estimates
from featureworks.plans.pricing import PRICE_COLUMN
from featureworks.sources.tables import read_table

CELL_WIDTH = 100_000


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute MAE, MSE and RMSE per model and split."""
    return regression_scores.compute_regression_errors(
        _read_valid_estimates(spark, tables),
        PRICE_COLUMN,
        "estimate",
        ["model_tag", "split_name"],
    )


def price_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the median, upper quantiles and maximum of the absolute error per model and split."""
    return regression_scores.compute_error_quantiles(
        _read_valid_estimates(spark, tables),
        PRICE_COLUMN,
        "estimate",
        ["model_tag", "split_name"],
    )


def best_fit_line(spark: SparkSession, tables: str) -> DataFrame:
    """Regress actual on estimated price over the test split to show each model's bias."""
    return regression_scores.compute_fit_lines(
        side(_read_valid_estimates(spark, tables), TEST),
        PRICE_COLUMN,
        "estimate",
        ["model_tag"],
    )


def predicted_vs_actual(spark: SparkSession, tables: str) -> DataFrame:
    """Return predicted-vs-actual scatter points for the test split, each with its value on the model's fit line."""
    return regression_scores.with_line_value(
        side(_read_valid_estimates(spark, tables), TEST),
        PRICE_COLUMN,
        "estimate",
        ["model_tag"],
    )


def predicted_vs_actual_density(spark: SparkSession, tables: str) -> DataFrame:
    """Bin the predicted-vs-actual test points into a 2D histogram that can be plotted at any data volume."""
    test_df = side(_read_valid_estimates(spark, tables), TEST)
    density_df = regression_scores.compute_scatter_density(
        test_df, PRICE_COLUMN, "estimate", CELL_WIDTH, ["model_tag"]
    )
    return density_df.withColumnsRenamed(
        {"predicted_from": "estimate_from", "actual_from": "price_from"}
    )


def _read_valid_estimates(spark: SparkSession, tables: str) -> DataFrame:
    return get_valid_estimates(
        read_table(spark, tables, "price_estimates"), "split_name"
    )
