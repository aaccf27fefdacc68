"""Regression metrics. Each operator evaluates all ``by`` groups in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import floor_to_multiple
from featureworks.operators.joins import lookup_join, materialize_with_size

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000


def _prediction_error(actual: str, predicted: str) -> Column:
    return F.col(predicted).cast("double") - F.col(actual)


def error_aggregates(actual: str, predicted: str) -> list[Column]:
    """Return the aggregate expressions ``mae``, ``mse`` and ``rmse``."""
    error = _prediction_error(actual, predicted)
    mse = F.avg(error * error)
    return [
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    ]


def fit_line_aggregates(actual: str, predicted: str) -> list[Column]:
    """Return the ``slope`` and ``intercept`` aggregates for a least-squares fit of actual on predicted values."""
    # Merging partial variances can give a constant column a tiny non-zero variance, so compare min and max instead.
    has_variance = F.min(predicted) < F.max(predicted)
    return [
        F.when(has_variance, F.regr_slope(actual, predicted)).alias("slope"),
        F.when(has_variance, F.regr_intercept(actual, predicted)).alias("intercept"),
    ]


def compute_regression_errors(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, MAE, MSE and RMSE."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), *error_aggregates(actual, predicted)
    )


def compute_fit_lines(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a regression line of actual on predicted values. An unbiased model has slope 1 and intercept 0."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), *fit_line_aggregates(actual, predicted)
    )


def with_line_value(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    """Add ``line_value``, the group's regression line evaluated at the row's prediction."""
    coefficients = materialize_with_size(
        df.groupBy(*by).agg(*fit_line_aggregates(actual, predicted))
    )
    fitted_value = F.col("intercept") + F.col("slope") * F.col(predicted)
    return lookup_join(df, coefficients, by).select(
        *df.columns, fitted_value.alias("line_value")
    )


def compute_scatter_density(
    df: DataFrame, actual: str, predicted: str, bin_width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a 2D histogram with square bins, keyed by their lower bounds ``(predicted_from, actual_from)``."""
    lower_bounds = [
        floor_to_multiple(F.col(predicted), bin_width).alias("predicted_from"),
        floor_to_multiple(F.col(actual), bin_width).alias("actual_from"),
    ]
    return df.groupBy(*by, *lower_bounds).agg(F.count("*").alias("n"))


def compute_error_quantiles(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate median and tail absolute errors with a mergeable sketch, to a relative rank error of 1/10,000."""
    abs_error = F.abs(_prediction_error(actual, predicted))
    percentiles = F.percentile_approx(
        abs_error, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [percentiles[i].alias(name) for i, name in enumerate(QUANTILES)]
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), *quantile_columns, F.max(abs_error).alias("max_error")
    )
