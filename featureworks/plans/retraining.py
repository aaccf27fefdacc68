"""Retrain the price model on newer adverts and serve the version with the lower test error.

A *registry* is a directory that holds every fitted model in its own immutable subdirectory, plus a ``serving`` table
that points to the active model. That table is replaced last and atomically, so an interrupted or repeated run always
leaves exactly one complete model serving.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import all_of
from featureworks.operators.splits import TEST, TRAIN, random_split, side
from featureworks.plans.pricing import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE_COLUMN,
    PriceModel,
    is_complete,
)
from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.versioned import publish, read_published

STORED, RETRAINED = "stored", "retrained"

_COMPARISON_SCHEMA = (
    "model_version string, n_train bigint, n_test bigint, n_unseen bigint, weights array<double>, intercept double, "
    "mae double, rmse double, is_serving boolean, folder string"
)


def deploy_initial_model(adverts: DataFrame, registry: str) -> None:
    """Fit a model and promote it to serving without comparing it to an existing one."""
    _promote_model(adverts.sparkSession, _fit_and_save(adverts, registry), registry)


def get_serving_location(spark: SparkSession, registry: str) -> str:
    """Return the path of the serving model, for use with :meth:`PriceModel.load` and the pricing jobs."""
    return f"{registry}/{_read_serving_entry(spark, registry).folder}"


def retrain(adverts: DataFrame, registry: str) -> DataFrame:
    """Fit a new model and category index, and promote the model if its RMSE is lower than the serving model's.

    Both models are reloaded and evaluated in a single pass, on the test adverts whose categories are in both indexes.
    The ``comparison`` table is written to the registry and returned, with one row per version that had training data.
    """
    spark = adverts.sparkSession
    entries = {
        STORED: _read_serving_entry(spark, registry),
        RETRAINED: _fit_and_save(adverts, registry),
    }
    models = {
        version: PriceModel.load(spark, f"{registry}/{entry.folder}")
        for version, entry in entries.items()
    }
    metrics = _score(models, _get_complete_split(adverts, TEST))
    regressions = {
        version: model.regression
        for version, model in models.items()
        if model.regression
    }
    rmse_by_version = {
        version: math.inf if metrics[version].rmse is None else metrics[version].rmse
        for version in regressions
    }
    best_version = min(rmse_by_version, key=rmse_by_version.get, default=STORED)

    rows = []
    for version, regression in regressions.items():
        (folder, n_train), (n_test, n_unseen, mae, rmse) = (
            entries[version],
            metrics[version],
        )
        weights = list(regression.weights.values())
        counts = n_train, n_test, n_unseen
        rows.append(
            (
                version,
                *counts,
                weights,
                regression.intercept,
                mae,
                rmse,
                version == best_version,
                folder,
            )
        )
    comparison_df = publish(
        create_local_dataframe(spark, rows, _COMPARISON_SCHEMA).coalesce(1),
        f"{registry}/comparison",
    )
    _promote_model(spark, entries[best_version], registry)
    return comparison_df


def _get_complete_split(adverts: DataFrame, split_name: str) -> DataFrame:
    return side(random_split(adverts.filter(is_complete()), "listing_id"), split_name)


def _fit_and_save(adverts: DataFrame, registry: str) -> Row:
    folder = f"models/{uuid.uuid4().hex}"
    PriceModel.fit(adverts).save(f"{registry}/{folder}")
    return Row(folder=folder, n_train=_get_complete_split(adverts, TRAIN).count())


def _read_serving_entry(spark: SparkSession, registry: str) -> Row:
    return read_published(spark, f"{registry}/serving").first()


def _promote_model(spark: SparkSession, entry: Row, registry: str) -> None:
    publish(
        create_local_dataframe(spark, [entry], "folder string, n_train bigint"),
        f"{registry}/serving",
    )


def _score(models: dict[str, PriceModel], test_df: DataFrame) -> Row:
    """Return a row with one struct of ``n_test``, ``n_unseen``, ``mae`` and ``rmse`` per model version."""
    scored_df = test_df.select(*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, PRICE_COLUMN)
    for version, model in models.items():
        is_known, error = F.col("status") == "priced", F.col("prediction") - F.col(
            PRICE_COLUMN
        )
        result = F.struct(is_known.alias("is_known"), error.alias("error"))
        scored_df = (
            model.price(scored_df)
            .withColumn(version, result)
            .drop("status", "prediction")
        )
    is_known_to_all = all_of(F.col(version)["is_known"] for version in models)

    def aggregate_metrics(version: str) -> Column:
        error = F.when(is_known_to_all, F.col(version)["error"])
        return F.struct(
            F.count_if(is_known_to_all).alias("n_test"),
            F.count_if(~F.col(version)["is_known"]).alias("n_unseen"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        ).alias(version)

    return scored_df.agg(*map(aggregate_metrics, models)).first()
