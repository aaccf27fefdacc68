"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.cluster import create_scratch_dir
from featureworks.queries.samples import FEATURE_WIDTH
from featureworks.sources.tables import read_table, stream_table, table_location
from featureworks.streaming import adverts, leaves


def stream_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls in the advert stream per day and model input column."""
    return adverts.null_monitor(
        _read_stream(spark, tables, "car_arrivals"),
        create_scratch_dir(spark, "daily-nulls"),
    ).catch_up()


def stream_price_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the price for the latest record of each advert."""
    arrivals = _read_stream(spark, tables, "car_arrivals")
    listings = read_table(spark, tables, "car_listings")
    return adverts.price_scorer(
        arrivals, listings, create_scratch_dir(spark, "current-prices")
    ).catch_up()


def stream_price_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily test-set error metrics for each pricing model."""
    estimates = _read_stream(spark, tables, "price_estimates")
    return adverts.error_monitor(
        estimates, create_scratch_dir(spark, "daily-errors")
    ).catch_up()


def stream_leaf_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feature extraction status and summary statistics for each uploaded image."""
    job = leaves.upload_describer(
        _read_stream(spark, tables, "leaf_uploads"),
        create_scratch_dir(spark, "upload-descriptors"),
    )
    features_df = job.catch_up()
    return features_df.select(
        "upload_id",
        "file_path",
        "label",
        "status",
        "n_features",
        "kept_pixels",
        "feature_sum",
    )


def stream_sample_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each unlabelled feature vector by its nearest neighbour in the training set."""
    stream_df = _read_stream(spark, tables, "leaf_samples")
    labelled_df = read_table(spark, tables, "leaf_samples")
    return leaves.sample_classifier(
        stream_df,
        labelled_df,
        create_scratch_dir(spark, "sample-diagnoses"),
        FEATURE_WIDTH,
    ).catch_up()


def stream_search_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Return the progress and current best candidate of each tuning run."""
    predictions = _read_stream(spark, tables, "leaf_verdicts")
    runs = read_table(spark, tables, "tuning_runs")
    return leaves.search_tracker(
        predictions, runs, create_scratch_dir(spark, "search-progress")
    ).catch_up()


def _read_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return stream_table(spark, table_location(tables, name))
