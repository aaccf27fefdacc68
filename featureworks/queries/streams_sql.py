"""DuckDB reference SQL for the final output of two streams. The others match batch reports on the same logs."""

from featureworks.queries.classifiers_sql import build_knn_sql
from featureworks.queries.samples_sql import SAMPLE_STATUS

DAILY_NULLS = """
WITH days AS (
    SELECT listed_at::DATE AS listed_day, count(*) AS n_rows,
           count(*) - count(COLUMNS('^(year|km_driven|fuel|seller_type|transmission|owner|selling_price)$'))
    FROM (SELECT DISTINCT * FROM car_arrivals) GROUP BY listed_day
)
SELECT listed_day, column_name, n_rows, n_nulls
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (listed_day, n_rows)) INTO NAME column_name VALUE n_nulls)
"""

_UNLABELLED_SAMPLES = f"""(
    SELECT leaf_samples.*, -1 AS fold
    FROM ({SAMPLE_STATUS}) JOIN leaf_samples USING (sample_id) WHERE status = 'unlabelled'
)"""

SAMPLE_PREDICTIONS = f"""
SELECT sample_id, if(neighbour_id IS NULL, 'rejected', 'classified') AS status, neighbour_id,
       neighbour_label AS prediction
FROM leaf_samples LEFT JOIN (SELECT * FROM ({build_knn_sql(_UNLABELLED_SAMPLES)}) WHERE neighbour_no = 1) USING (sample_id)
WHERE leaf_samples.label IS NULL
"""
