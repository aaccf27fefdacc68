"""Structured Streaming jobs that write to a versioned table with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featureworks.cluster import (
    checkpoint,
    default_settings,
    is_local_mode,
    get_task_slots,
)
from featureworks.sources import filesystem
from featureworks.sources.files import FileTree
from featureworks.sources.versioned import MERGE_FAN_IN, VersionedTable

COMPACT_EVERY = MERGE_FAN_IN

# State grows with the number of ids seen, so keep it on disk. Explicit session settings override these defaults.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_conf_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Applies ``per_batch`` to each micro-batch of ``rows`` and writes it using the batch id as the table version.

    Writes are idempotent: a batch replayed after a restart is not appended if its version is already committed.
    The streaming checkpoint is stored inside the table directory, so the two are always moved or deleted together.
    """

    rows: DataFrame
    table: VersionedTable
    output_mode: str = "append"
    per_batch: Callable[[DataFrame], DataFrame] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'1 minute'``, or with ``availableNow`` if none is given."""
        spark = self.rows.sparkSession
        checkpoint_dir = f"{self.table.location}/_progress"
        if self.table.exists() and not filesystem.is_folder(spark, checkpoint_dir):
            raise ValueError(
                f"{self.table.location} holds versions that this stream would take for its own batches."
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._write)
        )
        # A query copies the session config at startup, so the settings only need to apply while it starts.
        with _conf_lock, default_settings(spark, _get_state_store_conf(spark)):
            return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the table contents."""
        self.start().awaitTermination()
        return self.table.read()

    def _write(self, batch_df: DataFrame, number: int) -> None:
        if self.table.has_version(number):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.append(
                self.per_batch(checkpoint(batch_df)) if self.per_batch else batch_df,
                number,
            )
        self.table.merge_recent(COMPACT_EVERY)


@dataclass(frozen=True, kw_only=True)
class FolderStreamJob(StreamJob):
    """Incrementally ingests new files from a directory tree, regardless of file name or modification time.

    Spark's file source skips some file names and tracks all paths on the driver. Here ``rows`` only triggers
    micro-batches. Each trigger runs a distributed listing and records unseen files in a file log under the batch id
    before ``per_batch`` reads them, so a replay reads the same files. Files must be moved into the tree atomically.
    """

    tree: FileTree

    @classmethod
    def of(
        cls,
        tree: FileTree,
        table: VersionedTable,
        read_files: Callable[[DataFrame], DataFrame],
    ) -> FolderStreamJob:
        """Create a job that applies ``read_files`` to each listing of new files and appends the result to ``table``."""
        trigger_df = (
            tree.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return cls(trigger_df, table, per_batch=read_files, tree=tree)

    def _write(self, batch_df: DataFrame, number: int) -> None:
        file_log = VersionedTable(
            self.tree.spark,
            f"{self.table.location}/files",
            "file_path string, size bigint",
        )
        if not file_log.has_version(number):
            new_files = checkpoint(
                self.tree.list()
                .select("file_path", "size")
                .join(file_log.read(), "file_path", "left_anti")
            )
            if new_files.isEmpty():
                return
            file_log.append(new_files, number)
        if not self.table.has_version(number):
            self.table.append(self.per_batch(file_log.read_version(number)), number)
        for table in (self.table, file_log):
            table.merge_recent(COMPACT_EVERY)


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    if is_local_mode(spark):
        # The number of state store partitions is fixed for the life of a query, and local mode cannot scale out.
        return {
            **_STATE_STORE_CONF,
            "spark.sql.shuffle.partitions": str(get_task_slots(spark)),
        }
    return _STATE_STORE_CONF
