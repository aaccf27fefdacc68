"""Basic data profiling: row previews, schema descriptions and null counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.sources.tables import create_local_dataframe


def preview(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, for a deterministic preview."""
    return df.orderBy(*order).limit(n)


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type and nullability."""
    fields = [
        (position, f.name, f.dataType.simpleString(), f.nullable)
        for position, f in enumerate(df.schema)
    ]
    schema = "column_no int, column_name string, data_type string, is_nullable boolean"
    return create_local_dataframe(df.sparkSession, fields, schema)


def profile_nulls(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count the nulls in each column in one pass, per ``by`` group. NaN and empty strings do not count as null."""
    columns = columns or [name for name in df.columns if name not in by]
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("n_nulls"),
        )
        for name in columns
    ]
    totals_df = df.groupBy(*by).agg(
        F.array(*null_counts).alias("counts"), F.count("*").alias("n_rows")
    )
    return totals_df.select(*by, F.inline("counts"), "n_rows")
