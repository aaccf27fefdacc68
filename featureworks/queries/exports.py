"""Reports on CSV exports. ``source`` is a directory of CSV files or a Parquet table holding their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.cluster import create_scratch_dir
from featureworks.plans.adverts import load_exports
from featureworks.plans.ingest import ingest_unknown_csv
from featureworks.plans.pricing import build_price_report
from featureworks.sources import csv
from featureworks.sources.unknown_csv import UnknownCsv
from featureworks.streaming.adverts import export_loader


def car_csv_load(spark: SparkSession, source: str) -> DataFrame:
    """Parse the well-formed lines into typed adverts, each with its source file name."""
    return load_exports(spark, source, create_scratch_dir(spark, "exports")).passed


def car_csv_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column names and data types of the CSV files."""
    return csv.infer_columns(csv.open_files(spark, source))


def car_csv_scan(spark: SparkSession, source: str) -> DataFrame:
    """Parse each data line using its own file's header and inferred types, for exploring files with an unknown schema.

    Lines with malformed quoting are left unparsed in ``raw_line``.
    """
    return UnknownCsv.read(spark, source).typed("raw_line")


def dealer_export_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest files with an unknown schema into one typed table and return each loaded field's name, type and value."""
    return ingest_unknown_csv(spark, source, create_scratch_dir(spark, "ingest")).fields


def car_price_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the price model's train and test errors and the fit line of actual on predicted price."""
    return build_price_report(spark, source, create_scratch_dir(spark, "price-report"))[
        "errors"
    ]


def stream_csv_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the files as a stream and count the accepted and rejected lines per file."""
    lines_df = export_loader(
        spark, source, create_scratch_dir(spark, "export-stream")
    ).catch_up()
    is_accepted = F.col("status") == "accepted"
    return lines_df.groupBy("file_name").agg(
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(~is_accepted).alias("n_rejected"),
    )
