"""Cluster utilities: shared scratch storage, checkpointing, shipping this library to executors, and parallelism."""

from __future__ import annotations

import contextlib
import functools
import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from featureworks.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_setup_lock = threading.RLock()


def once_per_application[T](
    setup: Callable[[SparkSession], T],
) -> Callable[[SparkSession], T]:
    """Decorate ``setup(spark)`` so that it runs once per Spark application and its result is cached."""
    cache = weakref.WeakKeyDictionary()

    @functools.wraps(setup)
    def wrapper(spark: SparkSession) -> T:
        with _setup_lock:
            if spark.sparkContext not in cache:
                cache[spark.sparkContext] = setup(spark)
            return cache[spark.sparkContext]

    return wrapper


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            shared_dir = _create_temp_dir(
                spark, Path(tempfile.gettempdir()).as_uri(), "featureworks"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory in shared storage. It is deleted when the application exits."""
    return _create_temp_dir(spark, get_shared_dir(spark), prefix)


def _create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, path = filesystem.get_hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss.

    Spark is asked to clean up the upstream shuffle files immediately, since nothing will read them again.
    """
    get_shared_dir(df.sparkSession)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures this setting when it is created, so create a new one with select("*").
        return df.select("*").checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that later reads benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, prefix)}/rows"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def write_archive(
    spark: SparkSession, members: Mapping[str, bytes], extension: str
) -> str:
    """Write a zip archive to shared storage and return its path."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    path = f"{create_scratch_dir(spark, 'code')}/featureworks-{uuid.uuid4().hex}.{extension}"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    return path


@once_per_application
def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors. A zipped package is skipped, as ``--py-files`` already shipped it."""
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        modules = {
            file.relative_to(package_dir.parent).as_posix(): file.read_bytes()
            for file in package_dir.rglob("*.py")
        }
        spark.sparkContext.addPyFile(write_archive(spark, modules, "zip"))


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark config defaults, without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than task slots, so costly per-row work uses every core."""
    slots = get_task_slots(df.sparkSession)
    return df.repartition(slots, key) if df.rdd.getNumPartitions() < slots else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
