"""Ingestion of used-car adverts: loading CSV exports and upserting the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.operators.versions import get_new_or_updated_records
from featureworks.sources import csv
from featureworks.sources.versioned import ValidatedTable, VersionedTable

# Field order matches the column order in the CSV exports.
EXPORT_SCHEMA = (
    StructType()
    .add("listing_id", "long", nullable=False)
    .add("car_model", "string")
    .add("year", "integer")
    .add("selling_price", "integer")
    .add("km_driven", "double")
    .add("fuel", "string")
    .add("seller_type", "string")
    .add("transmission", "string")
    .add("owner", "string")
)
ADVERT_COLUMNS = (*EXPORT_SCHEMA.names, "listed_at")
VERSION_ORDER = ("listed_at", "arrival_id")

_EXPORT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in EXPORT_SCHEMA
)


def get_export_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table of all data lines from the exports, both accepted and rejected."""
    schema = f"file_name string, {_EXPORT_DDL}, raw_line string, status string"
    return VersionedTable(spark, location, schema, partition_by=["status"])


def validate_exports(lines_df: DataFrame) -> ValidatedTable:
    """Split :func:`get_export_table` rows into typed adverts and rejected lines with their file name and raw text."""
    return ValidatedTable.of(
        lines_df,
        "accepted",
        ["file_name", *EXPORT_SCHEMA.names],
        ["file_name", "raw_line"],
    )


def load_exports(spark: SparkSession, source: str, output: str) -> ValidatedTable:
    """Load a directory of CSV exports, quarantining malformed lines. Each run overwrites the previous rows."""
    parsed_df = csv.parse_lines(
        csv.read_data_lines(csv.open_files(spark, source)), EXPORT_SCHEMA
    )
    return validate_exports(get_export_table(spark, output).replace(parsed_df))


def get_listing_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table of each advert's latest version and that version's ``arrival_id``, if any."""
    schema = f"{_EXPORT_DDL}, listed_at timestamp_ntz, arrival_id bigint"
    return VersionedTable(spark, location, schema, key=["listing_id"])


def initialize_listings(listings: DataFrame, location: str) -> DataFrame:
    """Initialize the listing table from a full snapshot of adverts."""
    snapshot_df = listings.select(
        *ADVERT_COLUMNS, F.lit(None).cast("bigint").alias("arrival_id")
    )
    return get_listing_table(listings.sparkSession, location).replace(snapshot_df)


def upsert_arrivals(arrivals: DataFrame, location: str) -> DataFrame:
    """Upsert new and edited adverts into the listing table, and return all its rows with this merge's ``outcome``.

    The latest ``listed_at`` wins, with ties broken by the highest ``arrival_id``, so the upsert is idempotent and
    independent of arrival order. Only changed rows are written.
    """
    table = get_listing_table(arrivals.sparkSession, location)
    existing_df = table.read()
    changes_df = table.append(
        get_new_or_updated_records(
            arrivals.select(*existing_df.columns), existing_df, table.key, VERSION_ORDER
        )
    )
    table.merge_recent()

    existing_keys_df = existing_df.select(
        "listing_id", F.lit("updated").alias("outcome")
    )
    upserted_df = changes_df.join(existing_keys_df, "listing_id", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged_df = existing_df.join(changes_df, "listing_id", "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return unchanged_df.unionByName(upserted_df)
