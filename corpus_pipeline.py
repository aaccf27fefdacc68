"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint_to_parquet
from featureworks.llm.decontamination import drop_contaminated
from featureworks.llm.jaccard_join import drop_near_duplicates
from featureworks.llm.quality import QualityClassifier
from featureworks.llm.queries import reshard_evenly, read_documents, build_standard_mix
from featureworks.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. If there are no labels, all documents are kept."""
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents and duplicate rows. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times by source weight and shuffle. Null is treated as its own source."""
    nested_df = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return build_standard_mix(nested_df).rows.select("document.*")


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and ``slot`` across 16 shards balanced by byte size."""
    return reshard_evenly(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
