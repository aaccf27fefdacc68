"""Category and label encoding, feature assembly and reshaping for model inputs.

Indexes are stored as DataFrames rather than in-memory dictionaries, so column cardinality is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import index_in
from featureworks.operators.joins import SizedTable, lookup_join, materialize_with_size
from featureworks.operators.ranking import with_rank


def fit_category_index(df: DataFrame, columns: Sequence[str]) -> SizedTable:
    """Build a zero-based index for all columns in one pass, by descending frequency and then code point order.

    The result has the columns ``column_name``, ``category``, ``n`` and ``category_index``. Nulls are not indexed.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category").filter(
        F.col("category").isNotNull()
    )
    counts = materialize_with_size(
        unpivoted_df.groupBy("column_name", "category").agg(F.count("*").alias("n"))
    )
    return with_rank(
        counts, "category_index", [F.desc("n"), "category"], by=["column_name"]
    )


def apply_category_index(
    df: DataFrame, index: SizedTable, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` for each column. Nulls and unseen categories map to null."""
    if (index_rows := index.rows_if_tiny) is not None:
        index_rows = sorted(index_rows, key=lambda row: row.category_index)
        categories = {
            name: [row.category for row in index_rows if row.column_name == name]
            for name in columns
        }
        index_cols = {
            f"{name}_index": index_in(categories[name], F.col(name)).cast("double")
            for name in columns
        }
        return df.withColumns(index_cols)

    indexed_df = df
    for name in columns:
        mapping_df = index.frame.filter(F.col("column_name") == name).select(
            F.col("category").alias(name),
            F.col("category_index").cast("double").alias(f"{name}_index"),
        )
        indexed_df = lookup_join(
            indexed_df, index.reshaped(mapping_df), [name], keys_like=df
        )
    return indexed_df


def encode_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``<label>_index``, the label's index among the distinct labels sorted in code point order."""
    classes = materialize_with_size(df.select(label).dropna().distinct())
    return lookup_join(df, with_rank(classes, f"{label}_index", [label]), [label])


def assemble_features(columns: Sequence[str]) -> Column:
    """Combine numeric columns, in order, into a dense array."""
    return F.array(*[F.col(name).cast("double") for name in columns])


def reshape_to_sequence(features: Column, channels: int = 1) -> Column:
    """Reshape a flat array into a sequence of steps with ``channels`` values each."""
    if channels == 1:
        return F.transform(features, lambda value: F.array(value))
    starts = F.sequence(F.lit(1), F.size(features), F.lit(channels))
    return F.transform(starts, lambda start: F.slice(features, start, channels))
