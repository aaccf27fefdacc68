"""Ingestion of a directory tree of CSV files with no fixed schema, such as dealer stock lists, into one typed table."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.unknown_csv import UnknownCsv
from featureworks.sources.versioned import publish_all


class IngestResult(NamedTuple):
    """The tables written by an ingestion run, plus a long-format view of the values with one row per field."""

    table: DataFrame
    columns: DataFrame
    quarantine: DataFrame
    surplus: DataFrame
    fields: DataFrame


def ingest_unknown_csv(spark: SparkSession, source: str, output: str) -> IngestResult:
    """Map fields to columns using each file's header, infer types from all lines, and write tables under ``output``.

    ``table`` has one typed row per line, ``columns`` has the inferred schema, ``quarantine`` has lines with malformed
    quoting, and ``surplus`` has lines with more fields than their header. The last two keep the raw text.
    """
    csv_files = UnknownCsv.read(spark, source)
    is_rejected = F.col("fields").isNull()
    schema_rows = [
        (column.column_name, column.data_type, column.stored_as)
        for column in csv_files.columns
    ]
    raw_lines_df = csv_files.lines.filter(F.col("raw_line").isNotNull())
    n_surplus = (F.array_size("fields") - F.array_size("names")).alias("n_surplus")
    tables = {
        "table": replace(csv_files, lines=csv_files.lines.filter(~is_rejected)).typed(),
        "columns": create_local_dataframe(
            spark, schema_rows, "column_name string, data_type string, stored_as string"
        ).coalesce(1),
        "quarantine": raw_lines_df.filter(is_rejected).select(
            "file_name", "line_no", "raw_line"
        ),
        "surplus": raw_lines_df.filter(~is_rejected).select(
            "file_name", "line_no", n_surplus, "raw_line"
        ),
    }
    return IngestResult(**publish_all(tables, output), fields=csv_files.fields())
