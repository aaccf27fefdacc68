"""``pyspark.ml`` pipeline adapters for the image descriptor, the classifiers and the classification metrics."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from featureworks.functions.gradients import DescriptorSettings
from featureworks.models.classifier import Classifier
from featureworks.models.families import MODEL_FAMILIES
from featureworks.models.store import load_classifier, save_classifier
from featureworks.models.training import TrainingSet
from featureworks.operators import images
from featureworks.operators.class_scores import compute_classification_metrics
from featureworks.operators.samples import infer_feature_width, filter_trainable


class ImageDescriber(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the image columns with ``features``. Accepts the fields of :class:`DescriptorSettings`."""

    settings = Param(
        Params._dummy(), "settings", "descriptor settings that differ from the defaults"
    )

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        self._set(settings=settings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return images.describe(
            dataset, DescriptorSettings(**self.getOrDefault(self.settings))
        )


class ClassifierEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits one of the classifier families on the valid rows of ``(sample_id, label, features)``."""

    family = Param(
        Params._dummy(),
        "family",
        f"one of {', '.join(MODEL_FAMILIES)}",
        TypeConverters.toString,
    )
    settings = Param(
        Params._dummy(),
        "settings",
        "model settings that differ from the family's defaults",
    )

    def __init__(self, family: str = "svm", **settings: Any) -> None:
        super().__init__()
        self._set(family=family, settings=settings)

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        width = infer_feature_width(dataset)
        family = MODEL_FAMILIES[self.getOrDefault(self.family)]
        settings = self.getOrDefault(self.settings)
        return ClassifierModel(
            family.fit(
                TrainingSet.of(filter_trainable(dataset, width), width), **settings
            )
        )


class ClassifierModel(Model, MLReadable, MLWritable):
    """Replaces ``features`` with ``prediction`` and ``probability``."""

    def __init__(self, classifier: Classifier | None = None) -> None:
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.classifier.predict(dataset)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_classifier(
            self.sparkSession, self.instance.classifier, f"{path}/classifier"
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ClassifierModel:
        model = super().load(path)
        model.classifier = load_classifier(self.sparkSession, f"{path}/classifier")
        return model


class ScoreEvaluator(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """Evaluates ``prediction`` against ``label``. Spark's built-in evaluator supports neither macro F1 nor kappa."""

    score = Param(
        Params._dummy(), "score", "accuracy, macro_f1 or kappa", TypeConverters.toString
    )

    def __init__(self, score: str = "accuracy") -> None:
        super().__init__()
        self._set(score=score)

    def _evaluate(self, dataset: DataFrame) -> float:
        value = compute_classification_metrics(
            dataset.select("label", "prediction").dropna()
        ).first()[self.getOrDefault(self.score)]
        return float("nan") if value is None else value
