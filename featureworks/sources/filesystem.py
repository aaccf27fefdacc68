"""Metadata and small-file operations for local and remote file systems."""

from __future__ import annotations

import os
import re

from pyarrow import fs
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def get_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a directory."""
    hadoop_fs, path = get_hadoop_path(spark, location)
    return hadoop_fs.isDirectory(path)


def escape_glob(location: str) -> str:
    """Escape Hadoop glob metacharacters."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match ``pattern``."""
    hadoop_fs, path = get_hadoop_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in hadoop_fs.globStatus(path) or []
    )


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    hadoop_fs, path = get_hadoop_path(spark, location)
    stream = hadoop_fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, including its scheme, so that it resolves identically on every node."""
    hadoop_fs, path = get_hadoop_path(spark, location)
    return hadoop_fs.makeQualified(path).toString()


def get_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a location, for use in Python workers."""
    match = _LOCATION_PATTERN.fullmatch(location)
    if not match or match["scheme"] == "file":
        return fs.LocalFileSystem(), os.path.abspath(
            match["path"] if match else location
        )
    scheme = _ARROW_SCHEMES.get(match["scheme"], match["scheme"])
    arrow_fs, bucket = fs.FileSystem.from_uri(f"{scheme}://{match['authority'] or ''}/")
    return arrow_fs, bucket.rstrip("/") + match["path"].rstrip("/")
