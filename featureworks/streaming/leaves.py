"""Streaming jobs for photo feature extraction, sample classification and hyperparameter search tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.gradients import DescriptorSettings
from featureworks.models.families import KNN
from featureworks.models.selection import Experiment
from featureworks.models.store import has_classifier, load_classifier, save_classifier
from featureworks.operators.tuning import summarise_runs
from featureworks.operators.versions import deduplicate_messages
from featureworks.plans.logs import get_valid_predictions
from featureworks.plans.photo_features import DESCRIPTION, describe_files
from featureworks.sources.versioned import VersionedTable
from featureworks.streaming.job import StreamJob


def upload_describer(
    uploads: DataFrame, output: str, settings: DescriptorSettings = DescriptorSettings()
) -> StreamJob:
    """Build a job that deduplicates uploads and extracts descriptors, partitioned by ``status`` to isolate bad ones."""
    deduped_df = deduplicate_messages(
        uploads.select("upload_id", "file_path", "content"), "upload_id"
    )
    schema = f"upload_id bigint, file_path string, {DESCRIPTION}"
    table = VersionedTable(
        uploads.sparkSession,
        output,
        schema,
        partition_by=["status"],
        row_bytes=4 * settings.n_features,
    )
    return StreamJob(describe_files(deduped_df, settings), table)


def sample_classifier(
    arriving: DataFrame, labelled: DataFrame, output: str, width: int | None = None
) -> StreamJob:
    """Build a job that classifies each unlabelled sample by its nearest neighbour, or rejects it if none is found.

    The model is fitted on the training split of ``labelled`` and saved on the first run. Later runs reuse it.
    """
    spark = arriving.sparkSession
    model_location = f"{output}/model"
    if not has_classifier(spark, model_location):
        training = Experiment(labelled, width, n_folds=None).training
        save_classifier(spark, KNN.fit(training, n_neighbors=1), model_location)
    model = load_classifier(spark, model_location)

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        nearest_df = batch_df.select("sample_id").join(
            model.neighbours(batch_df), "sample_id", "left"
        )
        status = (
            F.when(F.isnull("neighbour_id"), "rejected")
            .otherwise("classified")
            .alias("status")
        )
        return nearest_df.select(
            "sample_id",
            status,
            "neighbour_id",
            F.col("neighbour_label").alias("prediction"),
        )

    id_type = arriving.schema["sample_id"].dataType.simpleString()
    schema = (
        f"sample_id {id_type}, status string, neighbour_id {id_type}, prediction string"
    )
    unlabelled_df = arriving.filter(F.isnull("label")).select("sample_id", "features")
    return StreamJob(
        unlabelled_df,
        VersionedTable(spark, f"{output}/diagnoses", schema),
        per_batch=classify_batch,
    )


def search_tracker(verdicts: DataFrame, runs: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains one row per search run with its progress and best candidate.

    The metrics are not additive, so the stream aggregates confusion matrix counts per fold and derives them from those.
    """
    counts_df = get_valid_predictions(verdicts, "scored_at").groupBy(
        "run_id", "candidate_no", "fold", "label", "prediction"
    )
    counts_df = counts_df.agg(
        F.count("*").alias("n"), F.max("scored_at").alias("scored_at")
    )

    def build_leaderboard(confusion_df: DataFrame) -> DataFrame:
        progress_df = confusion_df.groupBy("run_id").agg(
            F.sum("n").alias("n_verdicts"),
            F.count_distinct("candidate_no").cast("int").alias("n_candidates"),
            F.max("scored_at").alias("last_scored_at"),
        )
        best_df = summarise_runs(confusion_df, runs, weight="n").filter("is_best")
        best_df = best_df.select(
            "run_id", "candidate_no", "params", "mean_accuracy", "mean_f1", "mean_kappa"
        )
        return progress_df.join(best_df, "run_id")

    schema = (
        "run_id bigint, n_verdicts bigint, n_candidates int, last_scored_at timestamp_ntz, "
        "candidate_no int, params string, mean_accuracy double, mean_f1 double, mean_kappa double"
    )
    return StreamJob(
        counts_df,
        VersionedTable(verdicts.sparkSession, output, schema, ["run_id"]),
        "complete",
        build_leaderboard,
    )
