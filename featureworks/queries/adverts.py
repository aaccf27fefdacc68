"""Reports on the used-car adverts in ``car_listings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.cluster import create_scratch_dir
from featureworks.operators import encoding, profile
from featureworks.operators.splits import random_split
from featureworks.plans.adverts import upsert_arrivals, initialize_listings
from featureworks.plans.pricing import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    PRICE_COLUMN,
    build_examples,
)
from featureworks.sources.tables import read_table


def car_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first ten adverts ordered by ``listing_id``."""
    return profile.preview(read_table(spark, tables, "car_listings"), ["listing_id"])


def car_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count the nulls in each column."""
    return profile.profile_nulls(read_table(spark, tables, "car_listings"))


def car_drop_null_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Drop adverts that contain a null or NaN."""
    return read_table(spark, tables, "car_listings").dropna()


def car_category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the values of the four categorical columns by descending frequency."""
    return encoding.fit_category_index(
        read_table(spark, tables, "car_listings"), CATEGORICAL_COLUMNS
    ).frame


def car_indexed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return each advert's categorical values and their indices."""
    adverts = read_table(spark, tables, "car_listings").select(
        "listing_id", *CATEGORICAL_COLUMNS
    )
    return encoding.apply_category_index(
        adverts,
        encoding.fit_category_index(adverts, CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
    )


def car_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the six-element feature vector and price of each complete advert."""
    examples_df = build_examples(read_table(spark, tables, "car_listings"))
    return examples_df.select(
        "listing_id",
        encoding.assemble_features(FEATURE_COLUMNS).alias("features"),
        PRICE_COLUMN,
    )


def car_random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each advert to the train or test split, in a ratio of roughly 70/30."""
    return random_split(
        read_table(spark, tables, "car_listings").select("listing_id"), "listing_id"
    )


def car_listing_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert ``car_arrivals`` into the listings and return each advert's latest version and merge outcome."""
    listings_path = create_scratch_dir(spark, "listings")
    initialize_listings(read_table(spark, tables, "car_listings"), listings_path)
    return upsert_arrivals(read_table(spark, tables, "car_arrivals"), listings_path)
