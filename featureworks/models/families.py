"""Registry of the five classifier families."""

from __future__ import annotations

from featureworks.models.classifier import Family
from featureworks.models.forest import RandomForest
from featureworks.models.knn import NearestNeighbours
from featureworks.models.nets import ConvNet, DenseNet
from featureworks.models.svm import SupportVectorMachine

SVM = SupportVectorMachine()
KNN = NearestNeighbours()
FOREST = RandomForest()
DENSE = DenseNet()
CONV = ConvNet()

MODEL_FAMILIES: dict[str, Family] = {
    family.name: family for family in (SVM, KNN, FOREST, DENSE, CONV)
}


def families_with(
    landmarks: int = SVM.landmarks, replicas: int | None = None
) -> list[Family]:
    """Return all five families, with the given number of SVM kernel ``landmarks`` and neural network ``replicas``."""
    return [
        SupportVectorMachine(landmarks),
        KNN,
        FOREST,
        DenseNet(replicas),
        ConvNet(replicas),
    ]
