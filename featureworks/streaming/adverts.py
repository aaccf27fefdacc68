"""Streaming jobs for CSV exports, adverts and logged price estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.profile import profile_nulls
from featureworks.operators.regression_scores import compute_regression_errors
from featureworks.operators.splits import TEST, side
from featureworks.operators.versions import deduplicate_messages, get_latest_records
from featureworks.plans.adverts import EXPORT_SCHEMA, VERSION_ORDER, get_export_table
from featureworks.plans.logs import get_valid_estimates
from featureworks.plans.pricing import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE_COLUMN,
    PriceModel,
)
from featureworks.sources import csv
from featureworks.sources.files import FileTree
from featureworks.sources.tables import is_table, stream_table
from featureworks.sources.versioned import VersionedTable
from featureworks.streaming.job import FolderStreamJob, StreamJob


def export_loader(spark: SparkSession, source: str, output: str) -> StreamJob:
    """Build a job that ingests each new CSV export once, loading valid lines as typed rows and quarantining others."""

    def parse_exports(files: csv.CsvFiles) -> DataFrame:
        return csv.parse_lines(csv.read_data_lines(files), EXPORT_SCHEMA)

    if is_table(source):
        return StreamJob(
            parse_exports(csv.PackedCsv(stream_table(spark, source))),
            get_export_table(spark, output),
        )
    tree = FileTree(spark, source)
    return FolderStreamJob.of(
        tree,
        get_export_table(spark, output),
        lambda new_files: parse_exports(csv.FolderCsv(tree, new_files)),
    )


def null_monitor(arrivals: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains row and null counts per listing day and model input column."""
    monitored_cols = [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, PRICE_COLUMN]
    inputs_df = arrivals.select(
        "arrival_id", F.to_date("listed_at").alias("listed_day"), *monitored_cols
    )
    null_counts_df = profile_nulls(
        deduplicate_messages(inputs_df, "arrival_id"), monitored_cols, by=["listed_day"]
    )
    schema = "listed_day date, column_name string, n_rows bigint, n_nulls bigint"
    table = VersionedTable(
        arrivals.sparkSession, output, schema, key=["listed_day", "column_name"]
    )
    return StreamJob(null_counts_df, table, "update")


def price_scorer(arrivals: DataFrame, listings: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts the predicted price for the latest record of each advert.

    The model is fitted on ``listings`` only on the first run, so restarts cannot mix predictions from different models.
    """
    spark = arrivals.sparkSession
    model_location = f"{output}/model"
    if not VersionedTable(spark, model_location).exists():
        PriceModel.fit(listings).save(model_location)
    model = PriceModel.load(spark, model_location)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.price(batch_df).select(
            "listing_id", "arrival_id", "status", "prediction"
        )

    versions_df = arrivals.select(
        "listing_id", *VERSION_ORDER, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
    )
    latest_df = get_latest_records(versions_df, ["listing_id"], VERSION_ORDER)
    schema = "listing_id bigint, arrival_id bigint, status string, prediction double"
    return StreamJob(
        latest_df,
        VersionedTable(spark, f"{output}/prices", schema, ["listing_id"]),
        "update",
        score_batch,
    )


def error_monitor(estimates: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains daily test-set errors per pricing model. Late data counts towards its event date."""
    valid_df = get_valid_estimates(
        side(estimates, TEST), F.to_date("scored_at").alias("scored_day")
    )
    group_cols = ["model_tag", "scored_day"]
    errors_df = compute_regression_errors(
        valid_df, PRICE_COLUMN, "estimate", group_cols
    )
    return StreamJob(
        errors_df,
        VersionedTable(estimates.sparkSession, output, errors_df.schema, group_cols),
        "update",
    )
