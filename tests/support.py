"""Test helpers for reading, writing and comparing small tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def read_records(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def write_with_table_schema(tables_dir, name, rows, path):
    """Write rows to Parquet using the named table's schema, filling missing columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(f"{tables_dir}/{name}.parquet")), path
    )


def write_files(root, contents):
    """Write text or bytes to paths relative to the root, and return the root."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def run_sql(tables_dir, sql):
    """Run a DuckDB query over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_by_key(df, key):
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, float(f"{value:.6e}") if isinstance(value, float) else value


def _values_equal(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal ignoring order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(left, right), f"{tuple(left)} != {tuple(right)}"


def assert_matches_sql(df, tables_dir, sql):
    expected_columns, expected_rows = run_sql(tables_dir, sql)
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows)


def get_shuffle_bytes(executed_df):
    """Return the total shuffle bytes written by the query plan. The DataFrame must already have been collected."""
    total = 0
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            nodes.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        elif name == "Exchange":
            total += node.longMetric("shuffleBytesWritten").value()
    return total


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
