"""Test that streaming jobs produce the same table regardless of input order, batching and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from featureworks.plans.adverts import load_exports
from featureworks.sources.tables import read_table, stream_table, table_location
from featureworks.sources.versioned import VersionedTable
from featureworks.streaming import adverts, job, leaves
from tests.odd_tables import ACCEPTED_LINES, CSV_FILES, REJECTED_LINES
from tests.support import assert_same_rows, read_records, write_with_table_schema

# Maps each job factory to its streaming source table and optional static table.
STREAMS = {
    adverts.null_monitor: ("car_arrivals", None),
    adverts.price_scorer: ("car_arrivals", "car_listings"),
    adverts.error_monitor: ("price_estimates", None),
    leaves.upload_describer: ("leaf_uploads", None),
    leaves.sample_classifier: ("leaf_samples", "leaf_samples"),
    leaves.search_tracker: ("leaf_verdicts", "tuning_runs"),
}


def crash_after_next_write(monkeypatch, stream, method="append"):
    """Run a stream until it writes a micro-batch, then fail it before the batch is committed to the checkpoint."""
    original_write = getattr(VersionedTable, method)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, method, write_then_fail)
        stream.catch_up()


@pytest.mark.parametrize("define", STREAMS)
def test_out_of_order_batches_with_restart_match_single_batch(
    spark, tiny_tables, tmp_path, monkeypatch, configure, define
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(job, "COMPACT_EVERY", 2)
    source_table, static_table = STREAMS[define]
    static_dfs = [read_table(spark, tiny_tables, static_table)] if static_table else []
    single_batch_job = define(
        stream_table(spark, table_location(tiny_tables, source_table)),
        *static_dfs,
        str(tmp_path / "whole"),
    )

    def add_file_and_build_job(file_name, records):
        write_with_table_schema(
            tiny_tables, source_table, records, tmp_path / "feed" / file_name
        )
        return define(
            stream_table(spark, str(tmp_path / "feed"), 1),
            *static_dfs,
            str(tmp_path / "pieces"),
        )

    rows = read_records(tiny_tables, source_table)
    random.Random(0).shuffle(rows)
    redelivered = [] if source_table == "leaf_samples" else rows[::2]
    add_file_and_build_job("a.parquet", rows[0::3]).catch_up()
    if static_table in ("car_listings", "leaf_samples"):
        # A restarted job must reuse the persisted model, even if its training table has changed.
        static_dfs = [static_dfs[0].limit(0)]
    crash_after_next_write(monkeypatch, add_file_and_build_job("b.parquet", rows[1::3]))
    result = (
        add_file_and_build_job("c.parquet", rows[2::3] + redelivered)
        .catch_up()
        .collect()
    )
    assert result
    assert_same_rows(result, single_batch_job.catch_up().collect())


def test_exports_are_loaded_exactly_once_regardless_of_file_age(
    spark, tmp_path, monkeypatch
):
    def add_file_and_build_job(file_name, content, modified_at):
        (tmp_path / "exports" / file_name).write_bytes(content.encode())
        os.utime(tmp_path / "exports" / file_name, (modified_at, modified_at))
        return adverts.export_loader(
            spark, str(tmp_path / "exports"), str(tmp_path / "table")
        )

    (tmp_path / "exports").mkdir()
    monkeypatch.setattr(job, "COMPACT_EVERY", 2)
    add_file_and_build_job("new.csv", CSV_FILES["d.csv"], 1_700_000_000).catch_up()
    crash_after_next_write(
        monkeypatch,
        add_file_and_build_job("same content.csv", CSV_FILES["d.csv"], 1_700_000_000),
    )
    lines_df = add_file_and_build_job(
        "old+50%.csv", CSV_FILES["b+50%.csv"], 1000
    ).catch_up()
    counts = ("accepted", 1), ("rejected", len(REJECTED_LINES))
    expected = [
        (name, *count) for name in ("new.csv", "same content.csv") for count in counts
    ]
    expected.append(("old+50%.csv", "accepted", len(ACCEPTED_LINES)))
    assert_same_rows(
        lines_df.groupBy("file_name", "status").count().collect(), expected
    )


def test_batch_replay_after_compaction_is_idempotent(
    spark, tiny_tables, tmp_path, monkeypatch
):
    def add_file_and_build_job(run_id):
        write_with_table_schema(
            tiny_tables,
            "tuning_runs",
            [{"run_id": run_id}],
            tmp_path / "feed" / f"{run_id}.parquet",
        )
        return job.StreamJob(
            stream_table(spark, str(tmp_path / "feed")).select("run_id"), table
        )

    monkeypatch.setattr(job, "COMPACT_EVERY", 2)
    table = VersionedTable(spark, str(tmp_path / "table"), "run_id bigint")
    add_file_and_build_job(0).catch_up()
    crash_after_next_write(monkeypatch, add_file_and_build_job(1), "merge_recent")
    assert len(table.obsolete_folders()) == 2
    assert sorted(add_file_and_build_job(2).catch_up().collect()) == [(0,), (1,), (2,)]


def test_stream_rejects_table_written_by_another_job(spark, tiny_tables, tmp_path):
    source_path = table_location(tiny_tables, "car_csv_files")
    load_exports(spark, source_path, str(tmp_path))
    with pytest.raises(ValueError, match="its own batches"):
        adverts.export_loader(spark, source_path, str(tmp_path)).start()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tiny_tables, tmp_path
):
    estimates_df = stream_table(spark, table_location(tiny_tables, "price_estimates"))
    query = adverts.error_monitor(estimates_df, str(tmp_path)).start()
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
