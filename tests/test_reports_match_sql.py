"""Test that reports match their reference SQL on typical, edge-case and empty tables."""

import pytest

from featureworks.queries import (
    classifiers,
    classifiers_sql,
    exports,
    exports_sql,
)
from featureworks.sources.tables import table_location
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql

SEARCHES = {
    classifiers.knn_grid_search: classifiers_sql.NEIGHBOUR_SEARCH,
    classifiers.best_model_refit: classifiers_sql.BEST_MODEL_PREDICTIONS,
}
EXPORT_REPORTS = {
    exports.car_csv_load: exports_sql.ACCEPTED_LINES,
    exports.car_csv_schema: exports_sql.INFERRED_COLUMNS,
    exports.stream_csv_load: exports_sql.LINE_COUNTS,
}


@pytest.fixture(scope="module")
def folders(tables, tmp_path_factory):
    return {
        "usual": tables,
        "odd": write_edge_case_tables(tables, tmp_path_factory.mktemp("odd")),
        "empty": write_edge_case_tables(
            tables, tmp_path_factory.mktemp("empty"), empty=True
        ),
    }


@pytest.mark.parametrize("kind", ["usual", "odd"])
@pytest.mark.parametrize("report", SEARCHES)
def test_knn_grid_search_matches_sql(spark, folders, report, kind):
    assert_matches_sql(report(spark, folders[kind]), folders[kind], SEARCHES[report])


@pytest.mark.parametrize("kind", ["usual", "odd", "empty"])
@pytest.mark.parametrize("report", EXPORT_REPORTS)
def test_export_report_matches_sql(spark, folders, report, kind):
    csv_table_path = table_location(folders[kind], "car_csv_files")
    assert_matches_sql(
        report(spark, csv_table_path), folders[kind], EXPORT_REPORTS[report]
    )
