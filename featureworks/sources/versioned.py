"""Versioned Parquet tables with atomic overwrite, append and upsert.

Every write goes to a new directory, ``<table>/version=<n>/write=<kind>-<id>``, and is committed only once Spark has
written its ``_SUCCESS`` marker. Existing files are never modified or deleted, so an interrupted job leaves the table
unchanged and can safely be rerun. Concurrent writers are not supported.

A ``full`` commit covers all versions up to its own, a ``delta`` covers only its own version, and a ``since<m>``
covers the versions from ``m`` to its own.
"""

from __future__ import annotations

import functools
import itertools
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.cluster import run_concurrently, default_settings
from featureworks.operators.joins import null_safe_join
from featureworks.operators.versions import get_latest_records
from featureworks.sources import filesystem
from featureworks.sources.tables import create_local_dataframe

MERGE_FAN_IN = 16

_WIDE_ROW_BYTES = 4 << 10
_ROW_GROUP_BYTES = 8 << 20
# Keeping one writer open per partition value avoids buffering and sorting all of a task's rows before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_BEFORE_FIRST_VERSION = -1
_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/version=(?P<version>\d+)/write=(?P<kind>full|delta|since\d+)-\w+)/_SUCCESS"
)


class _Commit(NamedTuple):
    """A committed directory covering the versions from ``since`` to ``version``, inclusive."""

    version: int
    since: int
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A table consisting of its latest full snapshot and the deltas committed since.

    With a ``key``, deltas are upserts: a later row replaces the earlier row with the same key. Without one, deltas
    are append-only. Tables of feature vectors or pixels should set ``row_bytes`` to their typical row size.
    """

    spark: SparkSession
    location: str
    schema: StructType | str | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    row_bytes: int = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._finished())

    def has_version(self, version: int) -> bool:
        """Return whether any commit covers ``version``."""
        return any(
            commit.since <= version <= commit.version for commit in self._finished()
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows."""
        return self._scan(
            [self._write(rows, self._last_version() + 1, _BEFORE_FIRST_VERSION)]
        )

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` (unique per key) and return the stored rows. Only one commit per ``version`` takes effect."""
        version = self._last_version() + 1 if version is None else version
        return self._scan([self._write(rows, version, version)])

    def read_version(self, version: int) -> DataFrame:
        """Read the rows that were appended as ``version``."""
        return self._scan(
            [
                commit
                for commit in self._finished(str(version))
                if commit.since == version
            ][-1:]
        )

    def merge_recent(self, fan_in: int = MERGE_FAN_IN) -> None:
        """Run tiered compaction, merging the latest ``fan_in`` deltas whenever none is at a higher level than the last.

        Calling this after every append keeps read and write amplification logarithmic in the number of appends.
        Versions must be appended in ascending order.
        """
        while deltas := [
            commit
            for commit in self._current()
            if commit.since != _BEFORE_FIRST_VERSION
        ]:
            levels = [
                _compaction_level(commit.version - commit.since + 1, fan_in)
                for commit in deltas
            ]
            if len(deltas) < fan_in or max(levels[-fan_in:]) > levels[-1]:
                return
            self._write(
                self._combine(deltas[-fan_in:]),
                deltas[-1].version,
                deltas[-fan_in].since,
            )

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded commits, which a retention process may delete."""
        commits = self._finished()
        return sorted(
            {commit.folder for commit in commits}
            - {commit.folder for commit in _select_active_commits(commits)}
        )

    def compact(self) -> None:
        """Compact the table into one full snapshot, making reads cheaper and the older directories obsolete."""
        commits = self._current()
        if len(commits) > 1:
            self._write(
                self._combine(commits), commits[-1].version, _BEFORE_FIRST_VERSION
            )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later commits do not affect the returned DataFrame."""
        commits = self._current()
        if commits:
            return self._combine(commits)
        if self.schema is None:
            raise FileNotFoundError(f"No finished write in {self.location}")
        return create_local_dataframe(self.spark, [], self.schema)

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        if not self.key or len(commits) == 1:
            return self._scan(commits)
        updates_df = self._scan(commits[1:], keep_version=True)
        if len(commits) > 2:
            updates_df = get_latest_records(
                updates_df.withColumn("version", F.col("version").cast("bigint")),
                self.key,
                ["version"],
            )
        unchanged_df = null_safe_join(
            self._scan(commits[:1]), updates_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(updates_df.drop("version"))

    def _scan(self, commits: list[_Commit], keep_version: bool = False) -> DataFrame:
        reader = self.spark.read.option("basePath", self.location)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        df = reader.parquet(
            *[filesystem.escape_glob(commit.folder) for commit in commits]
        )
        return df.drop("write") if keep_version else df.drop("write", "version")

    def _write(self, rows: DataFrame, version: int, since: int) -> _Commit:
        if {"version", "write"} & set(rows.columns):
            raise ValueError(
                "The column names 'version' and 'write' are taken by the table's folders."
            )
        kind = {_BEFORE_FIRST_VERSION: "full", version: "delta"}.get(
            since, f"since{since}"
        )
        commit_dir = (
            f"{self.location}/version={version}/write={kind}-{uuid.uuid4().hex}"
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if is_wide := self.row_bytes >= _WIDE_ROW_BYTES:
            # Readers decode up to a row group at once, so cap its size. Dictionary encoding only slows wide values.
            writer = writer.option(
                "parquet.block.row.count.limit",
                max(_ROW_GROUP_BYTES // self.row_bytes, 1),
            )
            writer = writer.option("parquet.enable.dictionary", "false")
        with default_settings(
            rows.sparkSession,
            _UNSORTED_WRITE_CONF if is_wide and self.partition_by else {},
        ):
            writer.parquet(commit_dir, partitionBy=list(self.partition_by) or None)
        return _Commit(version, since, commit_dir)

    def _finished(self, version: str = "*") -> list[_Commit]:
        markers = filesystem.glob(
            self.spark, self.location, f"version={version}/write=*/_SUCCESS"
        )
        commits = []
        for commit_dir, commit_version, kind in (
            match.groups()
            for match in map(_SUCCESS_MARKER_PATTERN.fullmatch, markers)
            if match
        ):
            since = {"full": _BEFORE_FIRST_VERSION, "delta": commit_version}.get(
                kind, kind.removeprefix("since")
            )
            commits.append(_Commit(int(commit_version), int(since), commit_dir))
        return sorted(
            commits, key=lambda commit: (commit.version, -commit.since, commit.folder)
        )

    def _current(self) -> list[_Commit]:
        return _select_active_commits(self._finished())

    def _last_version(self) -> int:
        return max((commit.version for commit in self._finished()), default=-1)


def _select_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that are not superseded, scanning back from the latest with the widest version range."""
    active = []
    for commit in reversed(commits):
        if not active or commit.version < active[-1].since:
            active.append(commit)
    return active[::-1]


def _compaction_level(n_versions: int, fan_in: int) -> int:
    return next(
        level for level in itertools.count() if fan_in ** (level + 1) > n_versions
    )


class ValidatedTable(NamedTuple):
    """A table partitioned by ``status``, so that a single write stores both valid and quarantined rows."""

    rows: DataFrame
    passed: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        valid_status: str,
        passed_cols: Sequence[str],
        quarantine_cols: Sequence[str],
    ) -> ValidatedTable:
        """Split ``rows`` by whether ``status`` equals ``valid_status``, selecting the given columns for each output."""
        is_valid = F.col("status") == valid_status
        return cls(
            rows,
            rows.filter(is_valid).select(*passed_cols),
            rows.filter(~is_valid).select(*quarantine_cols),
        )


def publish(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and return the stored rows."""
    return VersionedTable(rows.sparkSession, location, rows.schema).replace(rows)


def publish_all(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        functools.partial(publish, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read a table written by :func:`publish`."""
    return VersionedTable(spark, location).read()
