"""Test CSV ingestion and versioned output tables."""

import gzip
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from featureworks.plans import adverts
from featureworks.queries import exports
from featureworks.sources import csv
from featureworks.sources.tables import read_table
from featureworks.sources.versioned import VersionedTable, publish, read_published
from tests.odd_tables import CSV_FILES, REJECTED_LINES
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    write_files,
    write_with_table_schema,
)


@pytest.fixture
def csv_folder(tmp_path):
    return lambda files: write_files(tmp_path / "exports", files)


@pytest.mark.parametrize("piece_bytes", [csv.PIECE_BYTES, 100, 1])
def test_load_accepts_or_quarantines_every_line_for_any_split_size(
    spark, csv_folder, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv, "PIECE_BYTES", piece_bytes)
    input_dir = csv_folder(CSV_FILES)
    typical_row = (
        1,
        'Tour, 7 seats, 16" rims',
        2015,
        300000,
        1000.5,
        "Petrol",
        "Dealer",
        "Manual",
        "First",
    )
    edge_case_rows = [
        (2, " padded ", 2016, None, None, None, "\\", "#", '"'),
        (-3, *[None] * 8),
        (4, 'ends with a quote"', 0, 2**31 - 1, 0.0, "null", "NaN", 'a",b', "é"),
    ]
    accepted = [
        ("d.csv", *typical_row),
        *(("b+50%.csv", *row) for row in (typical_row, typical_row, *edge_case_rows)),
    ]
    for _ in range(2):
        adverts.load_exports(spark, input_dir, str(tmp_path / "table"))
        validated = adverts.validate_exports(
            adverts.get_export_table(spark, str(tmp_path / "table")).read()
        )
        assert_same_rows(validated.passed.collect(), accepted)
        assert_same_rows(
            validated.quarantine.collect(), [("d.csv", line) for line in REJECTED_LINES]
        )


def test_schema_is_inferred_from_all_files(spark, csv_folder):
    header = 'small,large,"a ""real"", number",huge,text,none'
    input_dir = csv_folder(
        {
            "1.csv": f"{header}\n1,1,1,1,1,\n-2\n",
            "2.csv": f"other\n,{2**31},.5,{2**63},ask,,extra",
        }
    )
    types = {
        "small": "int",
        "large": "bigint",
        'a "real", number': "double",
        "huge": "double",
    }
    types |= {"text": "string", "none": "string"}
    expected = [
        (position, name, data_type, True)
        for position, (name, data_type) in enumerate(types.items())
    ]
    assert sorted(exports.car_csv_schema(spark, input_dir).collect()) == expected


def test_hidden_nested_and_compressed_files_match_parquet_source(
    spark, tiny_tables, csv_folder, tmp_path
):
    contents = dict.fromkeys(
        ["a.csv", "_b.csv", ".c.csv", "sub/_deep/d: é.csv", "e.csv.gz"],
        CSV_FILES["d.csv"],
    )
    parquet_path = str(tmp_path / "packed.parquet")
    files = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    write_with_table_schema(tiny_tables, "car_csv_files", files, parquet_path)
    input_dir = csv_folder(
        contents | {"e.csv.gz": gzip.compress(CSV_FILES["d.csv"].encode())}
    )
    for report in (exports.car_csv_load, exports.stream_csv_load):
        rows = report(spark, input_dir).collect()
        assert {row.file_name for row in rows} == contents.keys()
        assert_same_rows(rows, report(spark, parquet_path).collect())
    plan = get_executed_plan(csv.read_data_lines(csv.open_files(spark, input_dir)))
    assert plan.count("read_lines") == 1 and "Arrow" not in plan


def test_header_is_read_from_first_non_blank_file(spark, csv_folder):
    input_dir = csv_folder(
        {f"{i:02}.csv": "\r\n" if i < 20 else f"\nname{i}\n1" for i in range(25)}
    )
    assert exports.car_csv_schema(spark, input_dir).collect() == [
        (0, "name20", "int", True)
    ]


def test_skips_header_of_each_same_named_file_across_directories(spark, tmp_path):
    for day in range(20):
        (tmp_path / str(day)).mkdir()
        (tmp_path / str(day) / "export.csv").write_text(f"day\n{day}\n")
    assert sorted(
        row.day for row in exports.car_csv_scan(spark, f"{tmp_path}/*").collect()
    ) == list(range(20))


def test_long_field_is_not_truncated(spark, csv_folder):
    text = 'talk, "more" ' * 50_000
    input_dir = csv_folder(
        {"long.csv": 'header\n1,"' + text.replace('"', '""') + '",,,,,,,'}
    )
    lines_df = csv.read_data_lines(csv.open_files(spark, input_dir))
    assert csv.parse_lines(lines_df, adverts.EXPORT_SCHEMA).first().car_model == text


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    def make_df(**values):
        pairs = [
            (None if key == "null" else key, value) for key, value in values.items()
        ]
        return spark.createDataFrame(pairs, table.schema)

    table = VersionedTable(
        spark, str(tmp_path / "a [b] c"), "key string, value int", key=["key"]
    )
    assert not table.exists() and table.read().collect() == []
    table.replace(make_df(gone=0))
    table.replace(make_df(a=1, b=1, null=1))
    table.append(make_df(a=2, c=2, null=2))
    snapshot_df = table.read()
    table.append(make_df(a=3), version=10)
    for _ in range(2):
        assert_same_rows(
            table.read().collect(), [("a", 3), ("b", 1), ("c", 2), (None, 2)]
        )
        table.compact()
    assert (
        dict(snapshot_df.collect())["a"] == 2
        and table.has_version(10)
        and not table.has_version(11)
    )


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 1):
        table.append(spark.range(3), version)
    assert table.read().count() == 6


@pytest.mark.parametrize("key", [[], ["id"]])
def test_merging_recent_deltas_preserves_rows_and_versions(spark, tmp_path, key):
    table = VersionedTable(spark, str(tmp_path), "id bigint, number int", key)
    for version in range(7):
        table.append(
            spark.range(version, version + 2, numPartitions=1).withColumn(
                "number", F.lit(version)
            ),
            version,
        )
        table.merge_recent(2)
    for obsolete_dir in table.obsolete_folders():
        shutil.rmtree(obsolete_dir.removeprefix("file:"))
    dir_prefixes = sorted(path.name.partition("-")[0] for path in tmp_path.glob("*/*"))
    assert dir_prefixes == ["write=delta", "write=since0", "write=since4"]
    rows = [(version + offset, version) for version in range(7) for offset in (0, 1)]
    assert_same_rows(table.read().collect(), list(dict(rows).items()) if key else rows)
    assert [table.has_version(version) for version in range(8)] == [True] * 7 + [False]


def test_failed_publish_leaves_previous_version_intact(spark, tmp_path):
    publish(spark.range(5), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "stopped").isNull()
            ),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 5
    assert (
        publish(spark.range(7), str(tmp_path)).count()
        == read_published(spark, str(tmp_path)).count()
        == 7
    )


def test_upsert_is_idempotent_and_independent_of_batching(spark, tiny_tables, tmp_path):
    listings_df, arrivals_df = (
        read_table(spark, tiny_tables, name)
        for name in ("car_listings", "car_arrivals")
    )
    for name in ("whole", "pieces"):
        adverts.initialize_listings(listings_df, str(tmp_path / name))
    expected = (
        adverts.upsert_arrivals(arrivals_df, str(tmp_path / "whole"))
        .drop("outcome")
        .collect()
    )

    is_late = F.col("received_at") > F.lit(datetime(2025, 4, 1)).cast("timestamp_ntz")
    for batch_filter in (is_late, F.col("arrival_id") % 2 == 0, ~is_late):
        adverts.upsert_arrivals(
            arrivals_df.filter(batch_filter), str(tmp_path / "pieces")
        )
    replayed_df = adverts.upsert_arrivals(arrivals_df, str(tmp_path / "pieces"))
    assert {row.outcome for row in replayed_df.collect()} == {"kept"}
    assert_same_rows(
        adverts.get_listing_table(spark, str(tmp_path / "pieces")).read().collect(),
        expected,
    )


def test_partitioned_write_of_wide_rows_avoids_sort(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "id", "array_repeat(float(id), 2000) AS features", "string(id % 4) AS status"
    )
    written_df = VersionedTable(
        spark, str(tmp_path), df.schema, partition_by=["status"], row_bytes=8000
    ).replace(df)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert sorted(written_df.collect()) == df.collect()
