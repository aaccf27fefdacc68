"""Holdout evaluation, cross-validation and grid search for any classifier family."""

from __future__ import annotations

import functools
import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint, run_concurrently, repartition_if_small
from featureworks.functions.columns import DEFAULT_SEED
from featureworks.models.classifier import (
    Candidates,
    Classifier,
    Family,
    Grid,
    Settings,
    expand_grid,
)
from featureworks.models.store import has_classifier, load_classifier, save_classifier
from featureworks.models.training import TrainingSet, store_samples
from featureworks.operators.joins import lookup_join, materialize_with_size
from featureworks.operators.samples import infer_feature_width, filter_trainable
from featureworks.operators.splits import (
    N_FOLDS,
    TEST,
    TRAIN,
    assign_folds,
    holdout_split,
    side,
)
from featureworks.operators.tuning import mean_scores, rank_candidates, score_folds
from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.versioned import VersionedTable

_FOLD_SCORES_SCHEMA = "candidate_no int, fold int, n bigint, accuracy double, macro_f1 double, kappa double"
_CONCURRENT_BATCHES = 2


class Experiment:
    """The valid samples of a feature table, split once and shared by all the models being compared.

    If ``width`` is omitted, it defaults to the most common feature vector length. If ``n_folds`` is None, no folds
    are assigned, which is sufficient for a single fit.
    """

    def __init__(
        self,
        samples: DataFrame,
        width: int | None = None,
        test_fraction: float = 0.3,
        n_folds: int | None = N_FOLDS,
        seed: int = DEFAULT_SEED,
    ) -> None:
        width = width or infer_feature_width(samples)
        valid_df = repartition_if_small(
            filter_trainable(samples, width).select("sample_id", "label", "features"),
            "sample_id",
        )
        # Assign splits and folds on the keys alone, then store them with the features in one table.
        if n_folds:
            keys_df = holdout_split(
                checkpoint(valid_df.drop("features")), "sample_id", test_fraction, seed
            )
            assignments = materialize_with_size(
                _with_folds(keys_df, n_folds, seed).drop("label")
            )
            self._table = store_samples(
                lookup_join(valid_df, assignments, ["sample_id"], keys_like=keys_df),
                width,
            )
        else:
            self._table = holdout_split(
                store_samples(valid_df, width), "sample_id", test_fraction, seed
            )
        self.split = self._table.select(*valid_df.columns, "split_name")
        self.test = side(self.split, TEST)
        self.training = TrainingSet.of(side(self.split, TRAIN), width, seed)
        self.n_folds = n_folds

    def folded(self, family: Family) -> TrainingSet:
        """Return the training set with stratified or unstratified folds, as the family requires."""
        if not self.n_folds:
            raise ValueError("This experiment was set up without folds.")
        fold_col = "stratified_fold" if family.stratified else "plain_fold"
        return self.training.folded_as(side(self._table, TRAIN), fold_col, self.n_folds)

    @functools.cached_property
    def fingerprint(self) -> int:
        """An order-independent checksum of the training samples, used to detect changes."""
        return (
            self.training.rows.agg(
                F.bit_xor(F.xxhash64("sample_id", "label", "features"))
            ).first()[0]
            or 0
        )


def _with_folds(keys_df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    train_df = keys_df.filter(F.col("split_name") == TRAIN)
    for fold_col, stratify_col in (("stratified_fold", "label"), ("plain_fold", None)):
        train_df = assign_folds(
            train_df, "sample_id", n_folds, stratify_col, seed
        ).withColumnRenamed("fold", fold_col)
    return train_df.unionByName(
        keys_df.filter(F.col("split_name") == TEST), allowMissingColumns=True
    )


def cross_validate(
    family: Family, training: TrainingSet, candidates: Candidates
) -> DataFrame:
    """Return accuracy, macro F1 and kappa per candidate and fold, or no rows if fewer than two folds have samples."""
    if len(training.folds) < 2:
        return create_local_dataframe(training.spark, [], _FOLD_SCORES_SCHEMA)
    return score_folds(
        family.cross_predict(training, candidates), ["candidate_no"], weight="n"
    )


def format_params(settings: Settings) -> str:
    """Format the settings as a string, such as ``C=5;kernel=rbf``."""
    return ";".join(f"{name}={settings[name]}" for name in sorted(settings))


@dataclass(frozen=True)
class GridSearchResult:
    """The result of a grid search: scores per fold, means per candidate, and the best model refitted on all folds."""

    candidates: Candidates
    fold_scores: DataFrame
    summary: DataFrame
    best: Row
    model: Classifier


def grid_search(
    family: Family, experiment: Experiment, output_dir: str, grid: Grid | None = None
) -> GridSearchResult:
    """Cross-validate every candidate of a grid, and refit the one with the highest mean accuracy.

    Writes ``fold_scores``, ``summary`` and ``model`` under ``output_dir``. Scores are committed per batch, so
    rerunning an interrupted search resumes with the unfinished batches. Raises ``ValueError`` if ``output_dir``
    belongs to a different search.
    """
    spark = experiment.training.spark
    training = experiment.training
    candidates = expand_grid(family.grid if grid is None else grid)
    if not candidates:
        raise ValueError("Every parameter of a grid needs at least one value.")
    folded_training = experiment.folded(family)
    batches = family.batches(folded_training, candidates)
    search_config = [
        family.name,
        vars(family),
        batches,
        experiment.n_folds,
        training.seed,
        experiment.fingerprint,
    ]
    _claim_output_dir(experiment, output_dir, search_config)

    scores_table = VersionedTable(
        spark, f"{output_dir}/fold_scores", _FOLD_SCORES_SCHEMA
    )

    def score_batch(batch_no: int) -> None:
        if not scores_table.has_version(batch_no):
            scores_table.append(
                cross_validate(family, folded_training, batches[batch_no]),
                version=batch_no,
            )

    run_concurrently(
        spark,
        [functools.partial(score_batch, batch_no) for batch_no in range(len(batches))],
        _CONCURRENT_BATCHES,
    )

    fold_scores = scores_table.read()
    summary = _summarise_fold_scores(
        family, candidates, fold_scores, len(folded_training.folds)
    )
    summary_table = VersionedTable(spark, f"{output_dir}/summary", summary.schema)
    summary = (
        summary_table.read()
        if summary_table.exists()
        else summary_table.replace(summary)
    )
    best = summary.filter("is_best").first()
    if not has_classifier(spark, f"{output_dir}/model"):
        save_classifier(
            spark,
            family.fit(training, **candidates[best.candidate_no]),
            f"{output_dir}/model",
        )
    return GridSearchResult(
        candidates,
        fold_scores,
        summary,
        best,
        load_classifier(spark, f"{output_dir}/model"),
    )


def _claim_output_dir(
    experiment: Experiment, output_dir: str, search_config: list
) -> None:
    """Record or verify the search ID of ``output_dir``, so that scores from other data or grids are never mixed in."""
    spark = experiment.training.spark
    search_id = hashlib.sha256(json.dumps(search_config).encode()).hexdigest()
    search_id_table = VersionedTable(
        spark, f"{output_dir}/search_id", "search_id string"
    )
    if not search_id_table.exists():
        search_id_table.replace(
            create_local_dataframe(spark, [(search_id,)], search_id_table.schema)
        )
    elif search_id_table.read().first().search_id != search_id:
        raise ValueError(
            f"{output_dir} holds a search over other samples or settings; choose another location."
        )


def _summarise_fold_scores(
    family: Family, candidates: Candidates, fold_scores: DataFrame, n_folds: int
) -> DataFrame:
    rows = [
        (family.name, candidate_no, format_params(settings))
        for candidate_no, settings in candidates.items()
    ]
    candidates_df = create_local_dataframe(
        fold_scores.sparkSession,
        rows,
        "model_family string, candidate_no int, params string",
    )
    mean_scores_df = candidates_df.join(
        mean_scores(fold_scores, ["candidate_no"]), "candidate_no", "left"
    )
    return rank_candidates(
        mean_scores_df.withColumn("n_folds", F.lit(n_folds)), "model_family"
    )
