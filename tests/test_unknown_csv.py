"""Tests for ingesting CSV files with an unknown schema. The malformed lines are synthetic test data."""

import csv as plain_csv
from datetime import date, datetime

import pytest

from featureworks.plans.ingest import ingest_unknown_csv
from featureworks.queries import exports
from featureworks.sources import csv
from featureworks.sources.tables import table_location
from tests.support import assert_same_rows, read_records, write_files

FILES = {
    "a.csv": "year,price\n2012,400000\n  \n2013\n2014,5.,left,over\n",
    "_sub/b.csv": '\n  \r\nPrice,YEAR,"fuel, kind"\r\n1.2E7,+007,16" rims\r\n'
    + '"open,1,x\r\n"closed" early,1,x\r\n"",,"a ""b"""',
    ".c.csv": "file_name,sold,seen,new,,x,X,x5\nown,2020-01-01,2020-01-01,TRUE,,3000000000,2020-02-30,9\n",
    "d.csv": "seen\n2020-01-02T03:04:05",
    "bare.csv": "unused\n",
    "broken header.csv": '"year\nask\n',
    "empty.csv": "",
}


@pytest.mark.parametrize("piece_bytes", [csv.PIECE_BYTES, 7])
def test_ingest_maps_fields_using_per_file_headers(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv, "PIECE_BYTES", piece_bytes)
    result = ingest_unknown_csv(
        spark, write_files(tmp_path / "in", FILES), str(tmp_path / "out")
    )
    names = result.table.columns[2:]
    rows = {
        row[:2]: {name: row[name] for name in names if row[name] is not None}
        for row in result.table.collect()
    }
    c_csv_fields = {
        "file_name_": "own",
        "sold": date(2020, 1, 1),
        "seen": datetime(2020, 1, 1),
        "new": True,
    }
    assert rows == {
        ("a.csv", 2): {"year": 2012, "price": 400_000},
        ("a.csv", 4): {"year": 2013},
        ("a.csv", 5): {"year": 2014, "price": 5},
        ("_sub/b.csv", 4): {"year": 7, "price": 1.2e7, "fuel, kind": '16" rims'},
        ("_sub/b.csv", 7): {"fuel, kind": 'a "b"'},
        (".c.csv", 2): c_csv_fields
        | {"x5": 3_000_000_000, "x6": "2020-02-30", "x5_": 9},
        ("d.csv", 2): {"seen": datetime(2020, 1, 2, 3, 4, 5)},
    }
    types = {
        "year": "int",
        "x5": "bigint",
        "price": "double",
        "sold": "date",
        "seen": "timestamp",
        "new": "boolean",
    }
    types |= dict.fromkeys(["file_name", "fuel, kind", "_c4", "x6", "unused"], "string")
    assert {row.column_name: row.data_type for row in result.columns.collect()} == types
    expected_quarantine = [
        ("_sub/b.csv", 5, '"open,1,x'),
        ("_sub/b.csv", 6, '"closed" early,1,x'),
    ]
    expected_quarantine += [
        ("broken header.csv", 1, '"year'),
        ("broken header.csv", 2, "ask"),
    ]
    assert sorted(result.quarantine.collect()) == expected_quarantine
    assert result.surplus.collect() == [("a.csv", 5, 2, "2014,5.,left,over")]


def test_scan_returns_all_data_lines_with_unique_column_names(spark, tmp_path):
    scanned_df = exports.car_csv_scan(spark, write_files(tmp_path, FILES))
    assert (
        len(set(scanned_df.columns)) == len(scanned_df.columns)
        and len(scanned_df.collect()) == 10
    )


def test_parsed_fields_match_stdlib_csv_reader(spark, tables):
    def parse_line(line):
        try:
            return next(plain_csv.reader([line], strict=True))
        except plain_csv.Error:
            return None

    raw_values = {}
    for file in read_records(tables, "dealer_csv_files"):
        numbered_lines = enumerate(file["content"].replace("\r\n", "\n").split("\n"), 1)
        lines = [
            (line_no, parse_line(line))
            for line_no, line in numbered_lines
            if line.strip(" ")
        ]
        header = [name.lower() for name in lines[0][1] or []] if lines else []
        names = [
            name if name and header.count(name) == 1 else f"{name or '_c'}{i}"
            for i, name in enumerate(header)
        ]
        for line_no, fields in lines[1:]:
            for i, name in enumerate(names if fields else []):
                raw_values[file["file_name"], line_no, i, name] = "".join(
                    fields[i : i + 1]
                )

    rows = exports.dealer_export_ingest(
        spark, table_location(tables, "dealer_csv_files")
    ).collect()
    parsers = {"int": int, "bigint": int, "double": float}
    parsers |= {"date": date.fromisoformat, "timestamp": datetime.fromisoformat}
    parsers |= {"boolean": lambda text: text.lower() == "true", "string": str}
    types = {row.column_name: row.data_type for row in rows}
    assert set(types.values()) == parsers.keys()
    expected_rows = [
        (
            *key,
            types[key[3]],
            *(
                parse(raw) if raw and dtype == types[key[3]] else None
                for dtype, parse in parsers.items()
            ),
        )
        for key, raw in raw_values.items()
    ]
    assert_same_rows(rows, expected_rows)
