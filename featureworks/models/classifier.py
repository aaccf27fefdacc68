"""Base classes for classifiers: model families for training, and fitted models for prediction."""

from __future__ import annotations

import itertools
from abc import ABC, abstractmethod
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureworks.cluster import ship_library, repartition_if_small
from featureworks.functions.matrices import lists_to_matrix
from featureworks.models.training import NO_FOLD, TrainingSet
from featureworks.operators.samples import has_valid_features

type Settings = Mapping[str, Any]
type Grid = Mapping[str, Sequence]
type Candidates = Mapping[int, Settings]

BATCH_BYTES = 128 << 20

_PROBABILITY_DECIMALS = 10
_CONFUSION_COUNTS_SCHEMA = pa.schema(
    {
        "candidate_no": pa.int32(),
        "fold": pa.int32(),
        "label": pa.string(),
        "prediction": pa.string(),
        "n": pa.int64(),
    }
)


def expand_grid(grid: Grid) -> dict[int, Settings]:
    """Enumerate all grid combinations from 0, with the parameters sorted by name and the last varying fastest."""
    names = sorted(grid)
    return dict(
        enumerate(
            dict(zip(names, values))
            for values in itertools.product(*(grid[name] for name in names))
        )
    )


class LocalModel(ABC):
    """The learned parameters of a model. Their size is bounded by the settings, regardless of the sample count."""

    @abstractmethod
    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return per-class scores that sum to 1 for each row. The argmax is predicted; ties go to the first class."""


@dataclass(frozen=True, kw_only=True)
class Classifier(ABC):
    """A fitted model. ``preprocessing`` records how its features were computed, for reuse at inference time."""

    family: str
    settings: Settings
    n_samples: int
    width: int
    preprocessing: Settings = field(default_factory=dict)

    def predict(self, samples: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prediction`` and ``probability``, the normalised score of the predicted class.

        Both are null if a sample does not have ``width`` finite features, or if the training set was empty.
        """
        return (
            self._predict(samples) if self.n_samples else with_null_predictions(samples)
        )

    @abstractmethod
    def _predict(self, samples: DataFrame) -> DataFrame: ...


def with_null_predictions(samples: DataFrame) -> DataFrame:
    """Return the samples in the output schema of :meth:`Classifier.predict`, with null predictions."""
    null_columns = {
        "prediction": F.lit(None).cast("string"),
        "probability": F.lit(None).cast("double"),
    }
    return samples.drop("features").withColumns(null_columns)


@dataclass(frozen=True, kw_only=True)
class BroadcastClassifier(Classifier):
    """A model that is broadcast to the executors, so that scoring needs no shuffle."""

    classes: tuple[str, ...]
    rule: LocalModel | None

    def _predict(self, samples: DataFrame) -> DataFrame:
        ship_library(samples.sparkSession)
        broadcast_model = samples.sparkSession.sparkContext.broadcast(self.rule)
        classes = self.classes

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid = batch["_usable"].to_numpy(zero_copy_only=False)
                scores = np.zeros((len(batch), len(classes)))
                if is_valid.any():
                    scores[is_valid] = broadcast_model.value.scores(
                        lists_to_matrix(batch["features"].filter(is_valid))
                    )
                prediction = pa.array(classes).take(
                    pa.array(scores.argmax(axis=1), mask=~is_valid)
                )
                output_batch = batch.drop_columns(
                    ["features", "_usable"]
                ).append_column("prediction", prediction)
                # Round because the last digits of a matrix product depend on a row's position in the batch.
                probability = (
                    scores.max(axis=1)
                    .round(_PROBABILITY_DECIMALS)
                    .clip(1 / len(classes), 1)
                )
                yield output_batch.append_column(
                    "probability", pa.array(probability, mask=~is_valid)
                )

        typed_df = samples.withColumn(
            "features", F.col("features").cast("array<float>")
        )
        flagged_df = typed_df.withColumn("_usable", has_valid_features(self.width))
        return flagged_df.mapInArrow(
            predict_batches, with_null_predictions(samples).schema
        )


class Family(ABC):
    """A classifier type, with its default settings, default search grid and fold strategy."""

    name: ClassVar[str]
    defaults: ClassVar[Settings]
    grid: ClassVar[Grid]
    stratified: ClassVar[bool] = True

    @abstractmethod
    def fit(self, training: TrainingSet, **settings: Any) -> Classifier:
        """Fit on all samples. Omitted settings use their defaults."""

    @abstractmethod
    def cross_predict(self, training: TrainingSet, candidates: Candidates) -> DataFrame:
        """Return out-of-fold predictions as confusion counts ``(candidate_no, fold, label, prediction, n)``."""

    def batches(
        self, training: TrainingSet, candidates: Candidates
    ) -> list[Candidates]:
        """Group the candidates into batches that are cheapest to cross-validate together."""
        return [candidates]

    def complete(self, settings: Settings) -> Settings:
        """Merge the settings with the defaults. Raises ``ValueError`` for unknown settings."""
        if unknown := sorted(settings.keys() - self.defaults.keys()):
            raise ValueError(
                f"The {self.name} family has no setting {unknown}; it has {sorted(self.defaults)}"
            )
        return {**self.defaults, **settings}


class FitSpec(NamedTuple):
    """Specifies one model to train on all samples outside the ``held_out`` fold."""

    settings: Settings
    held_out: int = NO_FOLD


class LocalModelFamily(Family):
    """A family that trains multiple models in shared passes over the data."""

    rule_type: ClassVar[type[LocalModel]]

    @abstractmethod
    def train(self, training: TrainingSet, fits: Sequence[FitSpec]) -> list[LocalModel]:
        """Train one model per fit spec."""

    @abstractmethod
    def run_key(self, settings: Settings) -> Hashable:
        """Return a grouping key shared by settings whose models can be produced by a single training run."""

    @abstractmethod
    def run_bytes(self, training: TrainingSet, settings: Settings) -> int:
        """Return the number of bytes that one training run sends to the executors."""

    def canonical(self, settings: Settings) -> Settings:
        """Normalise the settings, so that those producing the same model compare equal."""
        return self.complete(settings)

    def fit(self, training: TrainingSet, **settings: Any) -> BroadcastClassifier:
        model = (
            self.train(training, [FitSpec(self.canonical(settings))])[0]
            if training.n
            else None
        )
        return BroadcastClassifier(
            family=self.name,
            settings=self.complete(settings),
            n_samples=training.n,
            classes=training.classes,
            width=training.width,
            rule=model,
        )

    def batches(
        self, training: TrainingSet, candidates: Candidates
    ) -> list[Candidates]:
        """Pack whole training runs into batches whose models, across all folds, fit within ``BATCH_BYTES``."""
        runs = {}
        for candidate_no, settings in candidates.items():
            runs.setdefault(self.run_key(self.canonical(settings)), {})[
                candidate_no
            ] = settings
        batches, remaining_bytes = [], 0
        for run in runs.values():
            required_bytes = len(training.folds) * max(
                self.run_bytes(training, self.canonical(s)) for s in run.values()
            )
            if not batches or required_bytes > remaining_bytes:
                batches.append({})
                remaining_bytes = BATCH_BYTES
            batches[-1].update(run)
            remaining_bytes -= required_bytes
        return batches

    def cross_predict(self, training: TrainingSet, candidates: Candidates) -> DataFrame:
        candidates_by_settings = {}
        for candidate_no, settings in candidates.items():
            candidates_by_settings.setdefault(
                tuple(self.canonical(settings).items()), []
            ).append(candidate_no)
        fit_plan = list(itertools.product(candidates_by_settings, training.folds))
        models = self.train(
            training, [FitSpec(dict(settings), fold) for settings, fold in fit_plan]
        )
        scorers = [
            (candidates_by_settings[settings], fold, model)
            for (settings, fold), model in zip(fit_plan, models)
        ]
        broadcast_scorers = training.spark.sparkContext.broadcast(scorers)
        classes = training.classes

        def count_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = lists_to_matrix(batch["features"])
                records = []
                label_codes = batch["code"].to_numpy()
                folds = batch["fold"].to_numpy()
                for candidate_nos, fold, model in broadcast_scorers.value:
                    if (in_fold := folds == fold).any():
                        counts = np.bincount(
                            label_codes[in_fold] * len(classes)
                            + model.scores(features[in_fold]).argmax(axis=1)
                        )
                        for candidate_no, flat_index in itertools.product(
                            candidate_nos, np.flatnonzero(counts)
                        ):
                            label, prediction = divmod(flat_index, len(classes))
                            records.append(
                                (
                                    candidate_no,
                                    fold,
                                    classes[label],
                                    classes[prediction],
                                    counts[flat_index],
                                )
                            )
                yield pa.record_batch(
                    list(zip(*records)), schema=_CONFUSION_COUNTS_SCHEMA
                )

        encoded_df = repartition_if_small(training.rows, "sample_id").select(
            "fold", training.code().alias("code"), "features"
        )
        return encoded_df.mapInArrow(
            count_predictions, from_arrow_schema(_CONFUSION_COUNTS_SCHEMA)
        )
