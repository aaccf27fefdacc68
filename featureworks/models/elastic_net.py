"""Elastic-net regression (Zou and Hastie, 2005) from a single aggregation over the data.

With ``s`` the population standard deviations, the fit minimises::

    mean((y - b - w.x)^2) / 2 + penalty * (mix * sum|s_j w_j| + (1 - mix) * sum((s_j w_j)^2) / (2 s_y))

which is the objective of Spark ML's ``LinearRegression``. It depends on the rows only through their means and
covariances. These support partial aggregation, so one pass serves any number of groups, folds and penalties, and a
heavily skewed group costs no more than its share of the scan.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.cluster import checkpoint, default_settings, ship_library
from featureworks.functions.matrices import matrix_to_lists, lists_to_matrix
from featureworks.operators.regression_scores import compute_regression_errors
from featureworks.sources.tables import create_local_dataframe

_TOLERANCE = 1e-11
_MIN_RIDGE = 1e-13
# Each covariance uses four aggregation buffer fields, and by default Spark disables whole-stage codegen above 100.
_WIDE_AGGREGATE_CONF = {"spark.sql.codegen.maxFields": "300"}


@dataclass(frozen=True)
class ElasticNetParams:
    """The regularisation strength (``penalty``), the L1 ratio (``mix``) and the solver's iteration limit."""

    penalty: float = 0.3
    mix: float = 0.8
    max_iterations: int = 200


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: dict[str, float]
    intercept: float

    def prediction(self) -> Column:
        """Return the prediction as a native column expression."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def weights_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the model as ``(term, weight)`` rows with the intercept last, or no rows if ``model`` is None."""
    terms = [*model.weights.items(), ("intercept", model.intercept)] if model else []
    return create_local_dataframe(spark, terms, "term string, weight double")


class Moments(NamedTuple):
    """Summary statistics of several groups of rows, stacked on the first axis. The label is the last variable."""

    n: np.ndarray
    mean: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch) -> Moments:
        """Unpack the rows returned by :func:`compute_moments`."""
        mean, minimum, maximum, upper_triangle = (
            lists_to_matrix(table[name]) for name in cls._fields[1:]
        )
        row_indices, col_indices = np.triu_indices(mean.shape[1])
        covariance = np.empty((*mean.shape, mean.shape[1]))
        covariance[:, row_indices, col_indices] = covariance[
            :, col_indices, row_indices
        ] = upper_triangle
        return cls(table["n"].to_numpy(), mean, minimum, maximum, covariance)

    def pooled(self, group_mask: np.ndarray) -> Moments:
        """Merge the statistics of the selected groups into a single group."""
        n, mean, minimum, maximum, covariance = (
            statistic[group_mask] for statistic in self
        )
        pooled_mean = np.average(mean, axis=0, weights=n)
        between_cov = (mean - pooled_mean)[:, :, None] * (mean - pooled_mean)[
            :, None, :
        ]
        merged = (
            n.sum(),
            pooled_mean,
            minimum.min(axis=0),
            maximum.max(axis=0),
            np.average(covariance + between_cov, 0, n),
        )
        return Moments(*(statistic[None] for statistic in merged))


def compute_moments(
    rows: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the sufficient statistics for fitting each non-empty group. The columns must not contain nulls."""
    variables = [F.col(name).cast("double") for name in (*features, label)]
    covariances = [
        F.covar_pop(left, right)
        for i, left in enumerate(variables)
        for right in variables[i:]
    ]
    moments_df = rows.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, variables)).alias("mean"),
        F.array(*map(F.min, variables)).alias("least"),
        F.array(*map(F.max, variables)).alias("greatest"),
        F.array(*covariances).alias("covariance"),
    )
    with default_settings(rows.sparkSession, _WIDE_AGGREGATE_CONF):
        return checkpoint(moments_df.filter(F.col("n") > 0))


def fit(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    params: ElasticNetParams = ElasticNetParams(),
) -> LinearModel | None:
    """Fit one model on all rows. Returns None if the input is empty."""
    moments_table = compute_moments(rows, features, label).toArrow()
    return (
        _fit_linear_model(Moments.from_arrow(moments_table), features, params)
        if len(moments_table)
        else None
    )


def fit_per_group(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str],
    params: ElasticNetParams = ElasticNetParams(),
    min_rows: int = 1,
) -> DataFrame:
    """Fit one model per group of at least ``min_rows``, returning ``n``, ``rmse``, ``weights`` and ``intercept``."""
    ship_library(rows.sparkSession)
    result_schema = StructType.fromDDL(
        "n bigint, rmse double, weights array<double>, intercept double"
    )

    def solve_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, intercept, rmse = solve(Moments.from_arrow(batch), params)
            columns = [
                *batch.select([*by, "n"]).columns,
                pa.array(rmse),
                matrix_to_lists(weights),
                pa.array(intercept),
            ]
            yield pa.record_batch(columns, names=[*by, *result_schema.names])

    moments_df = compute_moments(rows, features, label, by).filter(
        F.col("n") >= min_rows
    )
    return moments_df.mapInArrow(
        solve_groups,
        StructType([*(moments_df.schema[name] for name in by), *result_schema]),
    )


class CrossValidationResult(NamedTuple):
    """Validation errors per ``candidate_no`` and ``fold``, and each candidate's model refitted on all folds."""

    errors: DataFrame
    models: list[LinearModel | None]


def cross_validate(
    folded_df: DataFrame,
    features: Sequence[str],
    label: str,
    candidates: Sequence[ElasticNetParams],
) -> CrossValidationResult:
    """Run k-fold cross-validation for all candidates, using two passes over the data in total."""
    moments_table = compute_moments(folded_df, features, label, ["fold"]).toArrow()
    folds = moments_table["fold"].to_numpy()

    def fit_excluding_fold(
        fold: int | None, params: ElasticNetParams
    ) -> LinearModel | None:
        train_mask = folds != fold
        return (
            _fit_linear_model(
                Moments.from_arrow(moments_table).pooled(train_mask), features, params
            )
            if train_mask.any()
            else None
        )

    model_rows = []
    for (candidate_no, params), fold in itertools.product(
        enumerate(candidates), folds.tolist()
    ):
        model = fit_excluding_fold(fold, params)
        model_rows.append(
            (
                candidate_no,
                fold,
                model and list(model.weights.values()),
                model and model.intercept,
            )
        )

    schema = "candidate_no int, fold int, _weights array<double>, _intercept double"
    terms = (F.col(name) * F.col("_weights")[i] for i, name in enumerate(features))
    scored_df = folded_df.join(
        F.broadcast(create_local_dataframe(folded_df.sparkSession, model_rows, schema)),
        "fold",
    )
    scored_df = scored_df.withColumn("prediction", sum(terms, F.col("_intercept")))
    errors_df = compute_regression_errors(
        scored_df, label, "prediction", ["candidate_no", "fold"]
    )
    return CrossValidationResult(
        errors_df, [fit_excluding_fold(None, params) for params in candidates]
    )


def _fit_linear_model(
    moments: Moments, features: Sequence[str], params: ElasticNetParams
) -> LinearModel:
    weights, intercept, _ = solve(moments, params)
    return LinearModel(dict(zip(features, weights[0].tolist())), float(intercept[0]))


def solve(
    moments: Moments, params: ElasticNetParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weights, intercept and training RMSE of every group. A constant feature gets weight 0."""
    variance = np.diagonal(moments.covariance, axis1=1, axis2=2)
    std = np.sqrt(np.maximum(variance, 0)) * (moments.least < moments.greatest)
    inv_std = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    correlation = moments.covariance * inv_std[:, :, None] * inv_std[:, None, :]
    feature_corr = correlation[:, :-1, :-1]
    label_corr = correlation[:, :-1, -1]

    # With standardised weights u and Hessian H, the objective is u.Hu/2 - label_corr.u + l1_penalty * |u|.
    scaled_penalty = params.penalty * inv_std[:, -1]
    hessian = feature_corr.copy()
    diagonal = np.arange(label_corr.shape[1])
    hessian[:, diagonal, diagonal] = (
        1 + np.maximum(scaled_penalty * (1 - params.mix), _MIN_RIDGE)[:, None]
    )
    scaled_weights = _minimise_objective(
        hessian, label_corr, scaled_penalty * params.mix, params.max_iterations
    )

    weights = scaled_weights * inv_std[:, :-1] * std[:, -1:] + 0.0
    intercept = moments.mean[:, -1] - (weights * moments.mean[:, :-1]).sum(axis=1)
    scaled_mse = (
        1
        - 2 * (scaled_weights * label_corr).sum(axis=1)
        + np.einsum("gi,gij,gj->g", scaled_weights, feature_corr, scaled_weights)
    )
    return weights, intercept, std[:, -1] * np.sqrt(np.maximum(scaled_mse, 0))


def _minimise_objective(
    hessian: np.ndarray,
    label_corr: np.ndarray,
    l1_penalty: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Alternate coordinate descent, which selects the signs, with exact active-set steps, which handle collinearity."""
    weights = np.zeros_like(label_corr)
    for _ in range(max_iterations):
        previous_weights = weights.copy()
        for j in range(label_corr.shape[1]):
            weights[:, j] = 0
            residual_corr = label_corr[:, j] - (hessian[:, j] * weights).sum(axis=1)
            weights[:, j] = (
                np.sign(residual_corr)
                * np.maximum(np.abs(residual_corr) - l1_penalty, 0)
                / hessian[:, j, j]
            )
        while _active_set_step(weights, hessian, label_corr, l1_penalty):
            pass
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _active_set_step(
    weights: np.ndarray,
    hessian: np.ndarray,
    label_corr: np.ndarray,
    l1_penalty: np.ndarray,
) -> bool:
    """Move ``weights`` in place towards the optimum for their current signs.

    Returns True if a weight reached 0 and truncated the step.
    """
    signs = np.sign(weights)
    active = signs != 0
    active_hessian = np.where(
        active[:, :, None] & active[:, None, :], hessian, np.eye(label_corr.shape[1])
    )
    optimum = np.linalg.solve(
        active_hessian,
        (active * (label_corr - l1_penalty[:, None] * signs))[:, :, None],
    )[:, :, 0]
    step_to_zero = np.divide(
        weights,
        weights - optimum,
        out=np.full_like(weights, np.inf),
        where=optimum * signs < 0,
    )
    step = np.minimum(step_to_zero.min(axis=1, keepdims=True), 1)
    weights += step * (optimum - weights)
    weights[step_to_zero <= step] = 0
    return bool((step_to_zero <= step).any())
