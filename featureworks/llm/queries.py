"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.cluster import create_scratch_dir, repartition_if_small
from featureworks.llm.chunk_dedup import remove_repeated_passages
from featureworks.llm.decontamination import flag_contamination
from featureworks.llm.jaccard_join import jaccard_join
from featureworks.llm.licenses import scan_licenses
from featureworks.llm.line_dedup import remove_boilerplate
from featureworks.llm.mixing import Mixture, mix_sources, assign_cyclic_weights
from featureworks.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from featureworks.llm.resharding import ShardedCorpus, reshard, stored_size
from featureworks.llm.toxic_cues import label_toxic_spans
from featureworks.llm.toxicity import ToxicityTagger
from featureworks.operators.joins import null_safe_join
from featureworks.sources.tables import read_table

N_SHARDS = 16
MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MIX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate count and connected component (its minimum ``doc_id``)."""
    return jaccard_join(read_documents(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into 16 shards of roughly equal byte size, and return each document's shard and slot.

    Null text is treated as empty, so its checksum is 0.
    """
    return reshard_evenly(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and output shards in the standard mix, with its source's target.

    Rows with the same ``doc_id`` and ``source`` are aggregated into one, and their sizes are summed.
    """
    mix = build_standard_mix(read_documents(spark, data_dir))
    sampled_df = mix.rows.select(
        "doc_id", "source", F.col("size").alias("taken"), "shard"
    )
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in ("size", "taken")]
    per_document = mix.sizes.unionByName(sampled_df, allowMissingColumns=True).groupBy(
        "doc_id", "source"
    )
    per_document = per_document.agg(
        *sum_exprs, F.sort_array(F.collect_list("shard")).alias("shards")
    )
    report_df = null_safe_join(
        per_document, F.broadcast(mix.sources), ["source"], "inner"
    )
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "shards"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages that already appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, from a classifier trained with a third of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        _prediction_columns(held_out, QUALITY_THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, from a tagger trained with a quarter of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    tagger = ToxicityTagger.fit(
        label_toxic_spans(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    )
    return tagger.tag(docs).select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD), "toxic_spans"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the location of each match."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license", "coverage", "license_matches"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and overlapping passages."""
    flagged_df = flag_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        F.array_size("overlaps").alias("n_overlaps"),
        "overlaps",
    )


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in five or more sources from each document."""
    return remove_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed to use every core."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def build_standard_mix(docs: DataFrame) -> Mixture:
    """Build a mix 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most 2 epochs per source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SCALE, MIX_EPOCHS
    )


def reshard_evenly(docs: DataFrame) -> DataFrame:
    """Reshard into 16 shards and return all rows with ``shard`` and ``slot``. New files go to shared scratch space."""
    return reshard(
        ShardedCorpus.of(docs),
        N_SHARDS,
        create_scratch_dir(docs.sparkSession, "shards"),
    ).corpus.read()


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]
