"""DuckDB reference SQL for the hyperparameter search reports, used to validate results on small tables."""

_VALID_PREDICTIONS = "(SELECT DISTINCT * FROM leaf_verdicts WHERE label IS NOT NULL AND verdict IS NOT NULL)"


def build_class_metrics_sql(relation: str, by: str) -> str:
    """Build SQL for per-class counts and F1 over a relation with ``label`` and ``verdict`` columns."""
    return f"""
    SELECT {by}, class_name, count(*) FILTER (label = class_name) AS n_true,
           count(*) FILTER (verdict = class_name) AS n_predicted, count(*) FILTER (label = verdict) AS n_correct,
           2 * n_correct / (n_true + n_predicted) AS f1
    FROM (SELECT *, unnest(list_distinct([label, verdict])) AS class_name FROM {relation}) GROUP BY {by}, class_name
    """


def scores(relation: str, by: str) -> str:
    """Build SQL for per-group accuracy, macro F1 and kappa over a relation with ``label`` and ``verdict`` columns."""
    return f"""
    SELECT {by}, sum(n_true)::BIGINT AS n, sum(n_correct) / n AS accuracy, avg(f1) AS macro_f1,
           (n * sum(n_correct) - sum(n_true * n_predicted)) / nullif(n * n - sum(n_true * n_predicted), 0) AS kappa
    FROM ({build_class_metrics_sql(relation, by)}) GROUP BY {by}
    """


_CLASS_METRICS = build_class_metrics_sql(_VALID_PREDICTIONS, "run_id, candidate_no")

CONFUSION_CELLS = f"""
WITH classes AS ({_CLASS_METRICS}),
cells AS (
    SELECT run_id, candidate_no, truth.class_name AS label, said.class_name AS verdict
    FROM classes truth JOIN classes said USING (run_id, candidate_no)
)
SELECT run_id, candidate_no, label, verdict, count(verdict_id) AS n
FROM cells LEFT JOIN {_VALID_PREDICTIONS} USING (run_id, candidate_no, label, verdict) GROUP BY ALL
"""

ACCURACY = f"""
SELECT run_id, candidate_no, count(*) AS n, count(*) FILTER (label = verdict) AS n_correct, n_correct / n AS accuracy
FROM {_VALID_PREDICTIONS} GROUP BY run_id, candidate_no
"""

F1_BY_CLASS = f"SELECT *, avg(f1) OVER (PARTITION BY run_id, candidate_no) AS macro_f1 FROM ({_CLASS_METRICS})"

KAPPA = f"""
SELECT run_id, candidate_no, sum(n_true)::BIGINT AS n, sum(n_correct) / n AS observed,
       sum(n_true * n_predicted) / (n * n) AS expected, (observed - expected) / nullif(1 - expected, 0) AS kappa
FROM ({_CLASS_METRICS}) GROUP BY run_id, candidate_no
"""

FOLD_SCORES = scores(_VALID_PREDICTIONS, "run_id, candidate_no, fold")

CANDIDATES = """
WITH RECURSIVE entries AS (
    SELECT run_id, entry.param, list_filter(entry.choices, lambda choice: choice IS NOT NULL) AS choices,
           row_number() OVER (PARTITION BY run_id ORDER BY entry.param, place) AS step
    FROM (SELECT run_id, unnest(grid) AS entry, generate_subscripts(grid, 1) AS place FROM tuning_runs)
    WHERE entry.param IS NOT NULL
),
options AS (SELECT *, unnest(choices) AS choice, generate_subscripts(choices, 1) - 1 AS digit FROM entries),
picks AS (
    SELECT run_id, 0::BIGINT AS step, 0::BIGINT AS number, NULL::VARCHAR AS params FROM tuning_runs
    UNION ALL
    SELECT picks.run_id, options.step, number * len(choices) + digit, concat_ws(';', params, param || '=' || choice)
    FROM picks JOIN options ON options.run_id = picks.run_id AND options.step = picks.step + 1
)
SELECT run_id, number::INT AS candidate_no, model_family, coalesce(params, '') AS params
FROM picks JOIN tuning_runs USING (run_id)
WHERE step = (SELECT count(*) FROM entries WHERE entries.run_id = picks.run_id)
"""

SEARCH_SUMMARY = f"""
WITH means AS (
    SELECT run_id, candidate_no, count(*)::INT AS n_folds, avg(accuracy) AS mean_accuracy, avg(macro_f1) AS mean_f1,
           avg(kappa) AS mean_kappa, stddev_pop(accuracy) AS std_accuracy
    FROM ({FOLD_SCORES}) GROUP BY run_id, candidate_no
)
SELECT run_id, candidate_no, model_family, params, n_folds, mean_accuracy, mean_f1, mean_kappa, std_accuracy,
       (rank() OVER (PARTITION BY run_id ORDER BY round(mean_accuracy, 9) DESC))::INT AS accuracy_rank,
       row_number() OVER (PARTITION BY run_id ORDER BY round(mean_accuracy, 9) DESC, candidate_no) = 1 AS is_best
FROM means LEFT JOIN ({CANDIDATES}) USING (run_id, candidate_no)
"""

SEARCH_PROGRESS = f"""
WITH progress AS (
    SELECT run_id, count(*) AS n_verdicts, count(DISTINCT candidate_no)::INT AS n_candidates,
           max(scored_at) AS last_scored_at
    FROM {_VALID_PREDICTIONS} GROUP BY run_id
)
SELECT progress.*, candidate_no, params, mean_accuracy, mean_f1, mean_kappa
FROM progress JOIN ({SEARCH_SUMMARY}) USING (run_id) WHERE is_best
"""
