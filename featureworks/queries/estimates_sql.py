"""DuckDB reference SQL for validating the price estimate reports on small tables."""

_VALID_ESTIMATES = "(SELECT DISTINCT * FROM price_estimates WHERE selling_price IS NOT NULL AND isfinite(estimate))"
_TEST_ESTIMATES = f"(SELECT * FROM {_VALID_ESTIMATES} WHERE split_name = 'test')"
_ERROR_AGGREGATES = """
count(*) AS n, avg(abs(estimate - selling_price)) AS mae, avg((estimate - selling_price) ** 2) AS mse, sqrt(mse) AS rmse
"""

ERRORS_BY_SPLIT = f"SELECT model_tag, split_name, {_ERROR_AGGREGATES} FROM {_VALID_ESTIMATES} GROUP BY model_tag, split_name"

DAILY_ERRORS = f"SELECT model_tag, scored_at::DATE AS scored_day, {_ERROR_AGGREGATES} FROM {_TEST_ESTIMATES} GROUP BY 1, 2"

FIT_LINES = f"""
SELECT model_tag, count(*) AS n,
       if(count(DISTINCT estimate) > 1, regr_slope(selling_price, estimate), NULL) AS slope,
       avg(selling_price) - slope * avg(estimate) AS intercept
FROM {_TEST_ESTIMATES} GROUP BY model_tag
"""

SCATTER_POINTS = f"""
SELECT estimate_id, point.model_tag, estimate, selling_price, intercept + slope * estimate AS line_value
FROM {_TEST_ESTIMATES} point JOIN ({FIT_LINES}) line ON point.model_tag IS NOT DISTINCT FROM line.model_tag
"""

SCATTER_DENSITY = f"""
SELECT model_tag, floor(estimate / 100000)::BIGINT * 100000 AS estimate_from,
       floor(selling_price / 100000)::BIGINT * 100000 AS price_from, count(*) AS n
FROM {_TEST_ESTIMATES} GROUP BY ALL
"""
