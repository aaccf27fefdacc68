"""Brute-force DuckDB reference SQL for validating the k-NN reports. Only suitable for small tables."""

from featureworks.queries.samples_sql import HOLDOUT_SPLIT, STRATIFIED_FOLDS
from featureworks.queries.verdicts_sql import scores

_TRAINING_SAMPLES = f"(SELECT dealt.*, features FROM ({STRATIFIED_FOLDS}) dealt JOIN leaf_samples USING (sample_id))"
_TEST_SAMPLES = f"""(
    SELECT leaf_samples.*, -1 AS fold
    FROM ({HOLDOUT_SPLIT}) JOIN leaf_samples USING (sample_id) WHERE split_name = 'test'
)"""


def build_knn_sql(query_samples: str) -> str:
    """Build SQL that finds the four nearest training samples for each query sample, excluding its own ``fold``."""
    return f"""
    WITH asked AS MATERIALIZED {query_samples}, known AS MATERIALIZED {_TRAINING_SAMPLES}
    SELECT asked.sample_id, asked.label, asked.fold, known.sample_id AS neighbour_id, known.label AS neighbour_label,
           list_distance(asked.features::DOUBLE[], known.features::DOUBLE[]) AS distance,
           (row_number() OVER (PARTITION BY asked.sample_id ORDER BY distance, neighbour_id))::INT AS neighbour_no
    FROM asked JOIN known ON asked.fold <> known.fold QUALIFY neighbour_no <= 4
    """


def _build_votes_sql(query_samples: str) -> str:
    return f"""(
    SELECT sample_id, label, fold, n_neighbors::INT AS n_neighbors, neighbour_label AS verdict
    FROM (SELECT *, unnest(range(neighbour_no, 5)) AS n_neighbors FROM ({build_knn_sql(query_samples)}))
    GROUP BY sample_id, label, fold, n_neighbors, neighbour_label
    QUALIFY row_number() OVER (PARTITION BY sample_id, n_neighbors ORDER BY count(*) DESC, neighbour_label) = 1
    )"""


_FOLD_SCORES = scores(_build_votes_sql(_TRAINING_SAMPLES), "n_neighbors, fold")

NEAREST_SAMPLES = f"""
SELECT sample_id, neighbour_no, neighbour_id, neighbour_label, distance FROM ({build_knn_sql(_TEST_SAMPLES)})
"""

NEAREST_LABEL = f"SELECT sample_id, label, verdict AS prediction FROM {_build_votes_sql(_TEST_SAMPLES)} WHERE n_neighbors = 1"

NEIGHBOUR_FOLD_SCORES = f"""
SELECT fold, n, accuracy, macro_f1, kappa,
       avg(accuracy) OVER () AS mean_accuracy, avg(macro_f1) OVER () AS mean_f1, avg(kappa) OVER () AS mean_kappa
FROM ({_FOLD_SCORES}) WHERE n_neighbors = 1
"""

NEIGHBOUR_SEARCH = f"""
SELECT (leaf_size // 100 - 1) * 4 + n_neighbors - 1 AS candidate_no, *,
       row_number() OVER (ORDER BY round(mean_accuracy, 9) DESC, leaf_size, n_neighbors) = 1 AS is_best
FROM (
    SELECT unnest([100, 200, 300, 400]) AS leaf_size, n_neighbors, count(*)::INT AS n_folds,
           avg(accuracy) AS mean_accuracy, avg(macro_f1) AS mean_f1, avg(kappa) AS mean_kappa
    FROM ({_FOLD_SCORES}) GROUP BY n_neighbors
)
"""

BEST_MODEL_PREDICTIONS = f"""
SELECT sample_id, label, candidate_no, n_neighbors, verdict AS prediction
FROM {_build_votes_sql(_TEST_SAMPLES)} JOIN ({NEIGHBOUR_SEARCH}) USING (n_neighbors) WHERE is_best
"""
