"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureworks.sources import filesystem


def table_location(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def is_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than a directory of raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_location(base_dir, name))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, that Spark can use without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file source options that pick up every new file, regardless of its modification time."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def stream_table(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, from either a landing directory or a single file."""
    schema = spark.read.parquet(location).schema
    if not filesystem.is_folder(spark, location):
        # File sources only accept directories and globs, so express the file path as a glob.
        location = f"{filesystem.escape_glob(location[:-1])}[{location[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(**_file_stream_options(files_per_batch))
        .parquet(location)
    )
