"""Single-process reference implementations of splits, metrics and model fits, used to verify the distributed ones."""

import hashlib
import itertools
from collections import Counter

import numpy as np


def draw(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)


def holdout_split(keys):
    """Return the training keys and the test keys, each ordered by seeded hash."""
    ordered = sorted(keys, key=lambda key: (draw(key), key))
    n_test = (3 * len(ordered) + 9) // 10
    return ordered[n_test:], ordered[:n_test]


def scores(labels, predictions):
    """Return accuracy, macro F1 and Cohen's kappa."""
    label_counts = Counter(labels)
    prediction_counts = Counter(predictions)
    true_positives = Counter(
        label for label, prediction in zip(labels, predictions) if label == prediction
    )
    accuracy = true_positives.total() / len(labels)
    chance_agreement = (
        sum(label_counts[name] * prediction_counts[name] for name in label_counts)
        / len(labels) ** 2
    )
    f1 = np.mean(
        [
            2 * true_positives[name] / (label_counts[name] + prediction_counts[name])
            for name in label_counts | prediction_counts
        ]
    )
    return (
        accuracy,
        f1,
        (
            (accuracy - chance_agreement) / (1 - chance_agreement)
            if chance_agreement < 1
            else None
        ),
    )


def accuracy_over_majority_baseline(rows):
    """Return the accuracy gain over always predicting the majority class."""
    labels = [row["label"] for row in rows]
    return scores(labels, [row["prediction"] for row in rows])[0] - max(
        Counter(labels).values()
    ) / len(labels)


def fit_elastic_net(features, prices, reg_param=0.3, l1_ratio=0.8):
    """Return the exact elastic net weights and intercept by solving for every coefficient sign pattern."""
    non_constant = np.ptp(features, axis=0) > 0
    weights = np.zeros(features.shape[1])
    if np.ptp(prices) > 0:
        standardized = (features - features.mean(axis=0))[
            :, non_constant
        ] / features.std(axis=0)[non_constant]
        gram = standardized.T @ standardized / len(prices) + reg_param * (
            1 - l1_ratio
        ) / prices.std() * np.eye(non_constant.sum())
        target_cov = standardized.T @ (prices - prices.mean()) / len(prices)
        signs = np.array(list(itertools.product((-1, 0, 1), repeat=len(target_cov))))
        inverses = np.linalg.pinv(
            gram * np.abs(signs[:, :, None] * signs[:, None, :]), hermitian=True
        )
        candidates = np.einsum(
            "pij,pj->pi", inverses, target_cov - reg_param * l1_ratio * signs
        ) * np.abs(signs)
        losses = (
            candidates * (candidates @ gram / 2 - target_cov)
            + reg_param * l1_ratio * np.abs(candidates)
        ).sum(axis=1)
        weights[non_constant] = candidates[
            np.where(
                (np.sign(candidates) == signs).all(axis=1), losses, np.inf
            ).argmin()
        ]
        weights[non_constant] /= features.std(axis=0)[non_constant]
    return weights, prices.mean() - weights @ features.mean(axis=0)


def radial_kernel(left, right, gamma=0.001):
    return np.exp(
        -gamma
        * ((left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T)
    )


def predict_exact_svm(kernel, cost, features, labels, queries):
    """Predict by one-vs-one voting of exact kernel SVMs trained with sequential minimal optimisation (Platt, 1998)."""
    classes = sorted(set(labels))
    votes = np.zeros((len(queries), len(classes)))
    for pos_class, neg_class in itertools.combinations(range(len(classes)), 2):
        pair_mask = np.isin(labels, [classes[pos_class], classes[neg_class]])
        sign = np.where(labels[pair_mask] == classes[pos_class], 1.0, -1.0)
        gram = kernel(features[pair_mask], features[pair_mask])
        dual_coef = np.zeros(len(sign))
        gradient = sign.copy()
        diagonal = gram.diagonal().copy()
        upper_bound = np.maximum(cost * sign, 0)
        lower_bound = np.minimum(cost * sign, 0)
        while True:
            i = np.where(dual_coef < upper_bound, gradient, -np.inf).argmax()
            violation = np.where(
                dual_coef > lower_bound, np.maximum(gradient[i] - gradient, 0), 0
            )
            if violation.max() < 0.02:
                break
            curvature = np.maximum(diagonal[i] + diagonal - 2 * gram[i], 1e-12)
            j = (violation**2 / curvature).argmax()
            step = min(
                violation[j] / curvature[j],
                upper_bound[i] - dual_coef[i],
                dual_coef[j] - lower_bound[j],
            )
            dual_coef[[i, j]] += step, -step
            gradient -= step * (gram[i] - gram[j])
        is_positive = (
            kernel(queries, features[pair_mask]) @ dual_coef
            + gradient[i]
            - violation.max() / 2
            >= 0
        )
        votes[np.arange(len(queries)), np.where(is_positive, pos_class, neg_class)] += 1
    return np.array(classes)[votes.argmax(axis=1)]
