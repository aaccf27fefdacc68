"""Spark helpers shared by the document operators: word counts, deduplication by ID, sampling and text UDFs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint, ship_library
from featureworks.llm.texts import WordBatch, pieces
from featureworks.operators.splits import hash_sample


def make_word_count_udf(spark: SparkSession) -> Callable[..., Column]:
    """Create a UDF that counts words split on ASCII whitespace without materialising them. Null texts count as 0."""
    return make_text_udf(
        spark,
        lambda texts: pa.array(np.diff(WordBatch.between_spaces(texts).bounds)),
        "bigint",
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(docs, "result")
    extended = docs.withColumn(temp_name, struct_col)
    fields = extended.schema[temp_name].dataType.names
    return extended.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the lexicographically greatest text. Rows with a null ID are all kept.

    Only the IDs are shuffled unless duplicates exist.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    deduplicated = (
        docs_with_id.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_rows`` labelled IDs with the smallest hashes.

    Null labels and labels with no matching document are ignored. Conflicting labels resolve to the maximum.
    """
    doc_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("boolean").alias("label"))
    )
    matched_labels = checkpoint(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = hash_sample(
        matched_labels, "doc_id", max_rows, matched_labels.count()
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch of texts in slices of bounded size."""
    ship_library(spark)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in pieces(texts)])

    return text_udf
