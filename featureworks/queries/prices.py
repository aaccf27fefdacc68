"""Reports on the price regression model fitted on ``car_listings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.cluster import create_scratch_dir
from featureworks.models import elastic_net
from featureworks.operators.regression_scores import compute_regression_errors
from featureworks.operators.splits import TEST, side
from featureworks.plans import pricing, retraining
from featureworks.plans.adverts import (
    get_listing_table,
    upsert_arrivals,
    initialize_listings,
)
from featureworks.plans.pricing import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    PRICE_COLUMN,
    PriceModel,
)
from featureworks.sources.tables import read_table

MIN_ADVERTS_PER_CAR_MODEL = 30


def price_elastic_net(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the elastic net to convergence and return its weights and intercept."""
    return PriceModel.fit(read_table(spark, tables, "car_listings")).weights()


def price_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the price of each advert in the test split."""
    return side(_fit_and_predict(spark, tables), TEST).select(
        "listing_id", PRICE_COLUMN, "prediction"
    )


def price_errors_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute train and test error metrics for each value of each categorical column."""
    scored_df = _fit_and_predict(spark, tables)
    unpivoted_df = scored_df.unpivot(
        ["split_name", PRICE_COLUMN, "prediction"],
        list(CATEGORICAL_COLUMNS),
        "column_name",
        "category",
    )
    return compute_regression_errors(
        unpivoted_df,
        PRICE_COLUMN,
        "prediction",
        ["split_name", "column_name", "category"],
    )


def price_cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-fold error metrics from 10-fold cross-validation on the training split."""
    return pricing.cross_validate(
        read_table(spark, tables, "car_listings")
    ).errors.drop("candidate_no")


def price_penalty_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return cross-validation errors for nine combinations of regularization strength and L1 ratio, flagging the best."""
    adverts = read_table(spark, tables, "car_listings")
    return pricing.tune_regularization(
        adverts, create_scratch_dir(spark, "penalty-search")
    )["summary"]


def price_fit_per_car_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a separate regression for each car model with at least ``MIN_ADVERTS_PER_CAR_MODEL`` complete adverts."""
    examples_df = pricing.build_examples(
        read_table(spark, tables, "car_listings")
    ).filter(F.isnotnull("car_model"))
    return elastic_net.fit_per_group(
        examples_df,
        FEATURE_COLUMNS,
        PRICE_COLUMN,
        ["car_model"],
        min_rows=MIN_ADVERTS_PER_CAR_MODEL,
    )


def price_new_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Score ``car_arrivals`` with the saved model. ``status`` gives the reason for any row that cannot be scored."""
    output_dir = create_scratch_dir(spark, "arrival-prices")
    PriceModel.fit(read_table(spark, tables, "car_listings")).save(
        f"{output_dir}/model"
    )
    scored_table = pricing.score_arrivals(
        read_table(spark, tables, "car_arrivals"),
        f"{output_dir}/model",
        f"{output_dir}/prices",
    )
    return scored_table.rows.select("arrival_id", "listing_id", "status", "prediction")


def price_model_retrain(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the saved model with one retrained after upserting ``car_arrivals``, and flag which is now serving."""
    output_dir = create_scratch_dir(spark, "retraining")
    listings = read_table(spark, tables, "car_listings")
    retraining.deploy_initial_model(listings, f"{output_dir}/registry")
    initialize_listings(listings, f"{output_dir}/listings")
    upsert_arrivals(read_table(spark, tables, "car_arrivals"), f"{output_dir}/listings")
    return retraining.retrain(
        get_listing_table(spark, f"{output_dir}/listings").read(),
        f"{output_dir}/registry",
    ).drop("folder")


def _fit_and_predict(spark: SparkSession, tables: str) -> DataFrame:
    adverts = read_table(spark, tables, "car_listings")
    return PriceModel.fit(adverts).predict_examples(adverts)
