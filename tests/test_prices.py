"""Test the price regression against an exact brute-force reference solution."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from featureworks.models import elastic_net
from featureworks.models.elastic_net import ElasticNetParams
from featureworks.plans import pricing
from featureworks.plans.pricing import CATEGORICAL_COLUMNS, FEATURE_COLUMNS
from featureworks.queries import estimates, exports_sql, prices, streams
from featureworks.sources.tables import table_location
from tests import slow_models
from tests.odd_tables import write_edge_case_tables
from tests.support import collect_by_key, read_records, run_sql


def reference_category_index(adverts):
    counts = {
        name: adverts[name].value_counts().items() for name in CATEGORICAL_COLUMNS
    }
    return {
        name: {
            value: index
            for index, (_, value) in enumerate(
                sorted((-n, value) for value, n in counts[name])
            )
        }
        for name in CATEGORICAL_COLUMNS
    }


def build_reference_examples(adverts):
    category_index = reference_category_index(adverts)
    rows = adverts.assign(
        **{
            f"{name}_index": adverts[name].map(category_index[name])
            for name in CATEGORICAL_COLUMNS
        }
    )
    rows = rows[np.isfinite(rows[[*FEATURE_COLUMNS, "selling_price"]]).all(axis=1)]
    hashes = rows.listing_id.map(slow_models.draw)
    rows = rows.assign(
        draw=hashes, split_name=np.where(hashes % 100 < 70, "train", "test")
    )
    return rows.sort_values(["draw", "listing_id"])


def fit(rows, penalty=0.3, l1_ratio=0.8):
    features = rows[list(FEATURE_COLUMNS)].to_numpy(float)
    return slow_models.fit_elastic_net(
        features, rows.selling_price.to_numpy(float), penalty, l1_ratio
    )


def predict(rows, model):
    return rows[list(FEATURE_COLUMNS)].to_numpy(float) @ model[0] + model[1]


def errors(rows, model):
    residuals = predict(rows, model) - rows.selling_price.to_numpy(float)
    return [
        len(rows),
        np.abs(residuals).mean(),
        np.square(residuals).mean(),
        np.sqrt(np.square(residuals).mean()),
    ]


def compute_fold_errors(rows, *params):
    training = rows[rows.split_name == "train"]
    folds = np.arange(len(training)) % 10
    return np.array(
        [
            errors(training[folds == fold], fit(training[folds != fold], *params))
            for fold in range(10)
        ]
    )


@pytest.fixture(scope="module")
def adverts(tables):
    return pd.read_parquet(table_location(tables, "car_listings"))


@pytest.fixture(scope="module")
def rows(adverts):
    return build_reference_examples(adverts)


@pytest.fixture(scope="module")
def model(rows):
    return fit(rows[rows.split_name == "train"])


def test_weights(spark, tables, model):
    expected = dict(zip([*FEATURE_COLUMNS, "intercept"], [*model[0], model[1]]))
    assert dict(prices.price_elastic_net(spark, tables).collect()) == pytest.approx(
        expected, rel=1e-8
    )


def test_predictions(spark, tables, rows, model):
    test_rows = rows[rows.split_name == "test"]
    result = {
        row.listing_id: row.prediction
        for row in prices.price_predictions(spark, tables).collect()
    }
    assert result == pytest.approx(
        dict(zip(test_rows.listing_id, predict(test_rows, model))), abs=0.01
    )


def test_errors_by_category(spark, tables, rows, model):
    groups = {
        (split, name, value): group
        for name in CATEGORICAL_COLUMNS
        for (split, value), group in rows.groupby(["split_name", name])
    }
    result = {
        row[:3]: list(row[3:])
        for row in prices.price_errors_by_category(spark, tables).collect()
    }
    assert result == {
        key: pytest.approx(errors(group, model)) for key, group in groups.items()
    }


def test_cross_validation(spark, tables, rows):
    result = np.array(sorted(prices.price_cross_validate(spark, tables).collect()))
    np.testing.assert_allclose(
        result, np.column_stack([range(10), compute_fold_errors(rows)]), rtol=1e-8
    )


def test_regularization_grid_search(spark, tables, rows, tmp_path):
    result = pricing.tune_regularization(
        spark.read.parquet(table_location(tables, "car_listings")), str(tmp_path)
    )
    param_grid = list(itertools.product([0.3, 10000, 100000], [0, 0.8, 1]))
    summary = sorted(result["summary"].collect())
    for row, params in zip(summary, param_grid, strict=True):
        _, mae, _, rmse = compute_fold_errors(rows, *params).mean(axis=0)
        assert list(row[1:5]) == pytest.approx([*params, mae, rmse], rel=1e-8)
    (best,) = [row for row in summary if row.is_best]
    assert best == min(summary, key=lambda row: row.mean_rmse)
    weights, intercept = fit(rows[rows.split_name == "train"], best.penalty, best.mix)
    assert dict(result["weights"].collect()) == pytest.approx(
        dict(zip(FEATURE_COLUMNS, weights), intercept=intercept)
    )


def test_fit_per_car_model(spark, tables, rows):
    groups = {
        name: group for name, group in rows.groupby("car_model") if len(group) >= 30
    }
    result = collect_by_key(prices.price_fit_per_car_model(spark, tables), "car_model")
    assert result.keys() == groups.keys()
    for name, row in result.items():
        n, _, _, rmse = errors(groups[name], fit(groups[name]))
        assert (row["n"], row["rmse"]) == (n, pytest.approx(rmse, rel=1e-8))
        assert errors(groups[name], (row["weights"], row["intercept"]))[
            3
        ] == pytest.approx(rmse, rel=1e-8)


def test_batch_and_streaming_scoring_match_reference(spark, tables, adverts, model):
    category_index = reference_category_index(adverts)
    by_arrival = {}
    latest_by_listing = {}
    arrivals = sorted(
        read_records(tables, "car_arrivals"),
        key=lambda row: (str(row["listed_at"] or ""), row["arrival_id"]),
    )
    for row in arrivals:
        features = [
            row["year"],
            row["km_driven"],
            *(category_index[name].get(row[name]) for name in CATEGORICAL_COLUMNS),
        ]
        if None in [
            *features[:2],
            *map(row.get, CATEGORICAL_COLUMNS),
        ] or not math.isfinite(row["km_driven"]):
            outcome = "incomplete", None
        elif None in features:
            outcome = "unseen_category", None
        else:
            outcome = "priced", pytest.approx(model[0] @ features + model[1], abs=0.01)
        by_arrival[row["arrival_id"]] = row["listing_id"], *outcome
        latest_by_listing[row["listing_id"]] = row["arrival_id"], *outcome
    for report, expected in (
        (prices.price_new_arrivals, by_arrival),
        (streams.stream_price_scoring, latest_by_listing),
    ):
        assert sorted(report(spark, tables).collect()) == [
            (key, *expected[key]) for key in sorted(expected)
        ]


def test_price_report(spark, tables, tmp_path):
    columns, records = run_sql(tables, exports_sql.ACCEPTED_LINES)
    accepted = pd.DataFrame(records, columns=columns)
    rows = build_reference_examples(accepted)
    model = fit(rows[rows.split_name == "train"])
    report = pricing.build_price_report(
        spark, table_location(tables, "car_csv_files"), str(tmp_path)
    )

    summary = collect_by_key(report["errors"], "split_name")
    for name, group in rows.groupby("split_name"):
        fit_line = np.polyfit(predict(group, model), group.selling_price, 1)
        assert list(summary[name].values())[1:] == pytest.approx(
            [*errors(group, model), *fit_line], rel=1e-8
        )
    points = report["test_points"].toPandas()
    assert len(points) == summary["test"][
        "n"
    ] and points.line_value.sum() == pytest.approx(points.selling_price.sum())
    n_rejected = sum(
        rejected for _, _, rejected in run_sql(tables, exports_sql.LINE_COUNTS)[1]
    )
    status_counts = {
        "used": len(rows),
        "incomplete": len(accepted) - len(rows),
        "malformed": n_rejected,
    }
    assert dict(report["row_counts"].collect()) == status_counts
    sizes = {
        "preview": 10,
        "null_counts": 9,
        "column_types": 9,
        "weights": 7,
        "incomplete": status_counts["incomplete"],
    }
    assert {name: report[name].count() for name in sizes} == sizes


def test_error_quantiles(spark, large_tables):
    log = pd.read_parquet(
        table_location(large_tables, "price_estimates")
    ).drop_duplicates("estimate_id")
    log = log.assign(error=(log.estimate - log.selling_price).abs()).fillna(
        {"model_tag": "?", "split_name": "?"}
    )
    valid_rows = log[np.isfinite(log.error)]
    groups = {
        key: np.sort(group.error)
        for key, group in valid_rows.groupby(["model_tag", "split_name"])
    }
    result = estimates.price_error_quantiles(spark, large_tables).fillna("?").collect()
    assert len(result) == len(groups)
    for row in result:
        sorted_errors = groups[row[:2]]
        assert (row.n, row.max_error) == (len(sorted_errors), sorted_errors[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:6]):
            assert (
                np.abs(
                    np.flatnonzero(sorted_errors == value) + 1 - quantile * row.n
                ).min()
                <= 0.001 * row.n + 1
            )


@pytest.mark.parametrize(
    "net", [ElasticNetParams(), ElasticNetParams(2.0, 1.0), ElasticNetParams(5.0, 0.0)]
)
def test_degenerate_groups(spark, net):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 40))
    groups = {
        "constant feature": (a, np.full(40, 0.1), b, 9 * a + noise),
        "constant label": (a, b, a * b, np.full(40, 0.3)),
        "collinear": (a, 3 * a + 1, b, 9 * a + noise),
        "nearly collinear": (a, a + 1e-3 * b, noise, 900 * b),
        "far from zero": (a + 2000, b + 1e5, a * b, 9 * a + 7 * b + noise + 1e6),
        "fewer rows than weights": (a[:2], b[:2], noise[:2], 9 * a[:2]),
        "one row": (a[:1], b[:1], noise[:1], a[:1]),
    }
    records = [
        (name, *values)
        for name, columns in groups.items()
        for values in np.transpose(columns).tolist()
    ]
    df = spark.createDataFrame(
        records, "name string, p double, q double, r double, y double"
    )
    for name, row in collect_by_key(
        elastic_net.fit_per_group(df, ["p", "q", "r"], "y", ["name"], net), "name"
    ).items():
        features, label = np.transpose(groups[name][:3]), groups[name][3]
        weights, intercept = slow_models.fit_elastic_net(
            features, label, net.penalty, net.mix
        )
        expected = features @ weights + intercept
        predicted = features @ row["weights"] + row["intercept"]
        np.testing.assert_allclose(predicted, expected, rtol=0, atol=1e-5, err_msg=name)
        assert row["rmse"] == pytest.approx(
            np.sqrt(np.square(expected - label).mean()), abs=1e-5
        )
        assert all(
            weight == 0
            for weight, column in zip(row["weights"], features.T)
            if np.ptp(column) == 0
        )


def test_coefficients_match_spark_ml(spark, rows):
    df = spark.createDataFrame(rows[[*FEATURE_COLUMNS, "selling_price"]].head(500))
    actual = elastic_net.fit(
        df, FEATURE_COLUMNS, "selling_price", ElasticNetParams(10000, 0.8)
    )
    estimator = LinearRegression(
        labelCol="selling_price",
        regParam=10000,
        elasticNetParam=0.8,
        tol=1e-14,
        maxIter=1000,
    )
    expected = estimator.fit(
        VectorAssembler(
            inputCols=list(FEATURE_COLUMNS), outputCol="features"
        ).transform(df)
    )
    assert [*actual.weights.values(), actual.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], rel=1e-3
    )


def test_empty_input_returns_empty_reports(spark, tables, tmp_path):
    empty_tables = write_edge_case_tables(tables, tmp_path, empty=True)
    for report in (
        prices.price_elastic_net,
        prices.price_cross_validate,
        prices.price_new_arrivals,
    ):
        assert report(spark, empty_tables).collect() == []
