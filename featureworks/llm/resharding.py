"""Change the number or sizes of a corpus's shards with minimal data movement.

A sharded corpus is a list of Parquet files, each belonging to one shard. Resharding computes the byte size of blocks
of consecutive rows, solves a minimum-cost flow from the old sizes to the new capacities, and assigns blocks to shards
according to that flow. Only files that are split across shards are rewritten, and the text is never shuffled.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.cluster import checkpoint, checkpoint_to_parquet
from featureworks.llm.documents import unique_column_name
from featureworks.llm.min_cost_flow import plan_min_cost_transfers
from featureworks.operators.joins import lookup_join, materialize_with_size
from featureworks.sources import filesystem
from featureworks.sources.tables import create_local_dataframe

BLOCKS_PER_SHARD = 1024

_MANIFEST_SCHEMA = "shard int, path string, n_rows bigint"


class ShardFile(NamedTuple):
    """One Parquet file of a shard. ``path`` is a URI."""

    shard: int
    path: str
    n_rows: int


def stored_size(text: Column) -> Column:
    """Return a document's size in bytes: the UTF-8 length of its text (0 if null) plus one for a separator."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + 1


@dataclass(frozen=True)
class ShardedCorpus:
    """Parquet files with a common schema, listed in shard read order."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of(cls, docs: DataFrame) -> ShardedCorpus:
        """Create a corpus with one shard per input file. Anything but a plain Parquet scan is written out first."""
        if not _is_plain_parquet(docs):
            docs = checkpoint_to_parquet(docs, "shards")
        row_counts = sorted(_with_row_locations(docs).groupBy("path").count().collect())
        return cls(
            docs.sparkSession,
            docs.schema,
            [ShardFile(shard, *file) for shard, file in enumerate(row_counts)],
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ShardedCorpus:
        """Load a corpus that :func:`reshard` wrote to ``location``."""
        location = filesystem.escape_glob(location)
        manifest = spark.read.parquet(f"{location}/manifest").collect()
        files = [ShardFile(*file) for _, *file in sorted(manifest)]
        return cls(spark, spark.read.parquet(f"{location}/schema").schema, files)

    def save(self, location: str) -> None:
        """Write the schema and the file manifest. The manifest is written last."""
        create_local_dataframe(self.spark, [], self.schema).write.parquet(
            f"{location}/schema"
        )
        manifest_rows = [
            (file_index, *file) for file_index, file in enumerate(self.files)
        ]
        create_local_dataframe(
            self.spark, manifest_rows, f"place int, {_MANIFEST_SCHEMA}"
        ).coalesce(1).write.parquet(f"{location}/manifest")

    def read(self) -> DataFrame:
        """Return all rows with their ``shard`` and ``slot``, a contiguous zero-based row index within the shard."""
        file_offsets, shard_row_counts = [], Counter()
        for file in self.files:
            file_offsets.append((file.path, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.n_rows
        df = self.scan_with(file_offsets, "path string, shard int, first_slot bigint")
        slot = F.col("first_slot") + F.col("row_no")
        row_with_slot = (
            F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
        )
        return df.select(row_with_slot.alias("row")).select("row.*")

    def scan_with(self, file_metadata: Sequence[tuple], columns: str) -> DataFrame:
        """Scan the files in ``file_metadata`` and join each row to its file's entry on ``path``, the first column."""
        paths = [filesystem.escape_glob(unquote(entry[0])) for entry in file_metadata]
        df = _with_row_locations(self.spark.read.schema(self.schema).parquet(*paths))
        return lookup_join(
            df,
            materialize_with_size(
                create_local_dataframe(self.spark, file_metadata, columns)
            ),
            ["path"],
        )


@dataclass(frozen=True)
class ReshardResult:
    """The new corpus, and the ``n_rows`` and ``n_bytes`` transferred from each ``old_shard`` to each ``shard``."""

    corpus: ShardedCorpus
    transfers: DataFrame


def reshard(
    old_corpus: ShardedCorpus,
    shards: int | Sequence[int],
    output_dir: str,
    zones: Mapping[int, Hashable] | None = None,
) -> ReshardResult:
    """Reshard a corpus into a given number of equal shards, or into shards with the given capacities in bytes.

    Rewritten files and the new manifest go to ``output_dir``, which must not contain a previous result. The manifest
    references unchanged files in place; existing files are never modified or deleted. Transfers are rounded to whole
    blocks, so a shard deviates from its target size by at most one block per transfer. An average shard has at least
    ``BLOCKS_PER_SHARD`` blocks, unless the blocks are single rows.

    All rows are preserved, including duplicates. Sizes depend only on ``text``, and null text counts as one byte. With
    fewer rows than shards, some shards stay empty. An empty input produces an empty corpus.
    """
    spark = old_corpus.spark
    n_shards = shards if isinstance(shards, int) else len(shards)
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    blocks_df = checkpoint(_compute_block_sizes(old_corpus, n_shards))
    shard_sizes = dict(blocks_df.groupBy("old_shard").agg(F.sum("n_bytes")).collect())
    capacities = (
        [math.ceil(sum(shard_sizes.values()) / shards)] * shards
        if isinstance(shards, int)
        else shards
    )
    runs = _assign_blocks_to_shards(
        blocks_df, plan_min_cost_transfers(shard_sizes, capacities, zones)
    )

    runs_per_file = Counter(run.path for run in runs)
    runs_to_rewrite = {
        run_id: run for run_id, run in enumerate(runs) if runs_per_file[run.path] > 1
    }
    rewritten_files = (
        _rewrite_runs(old_corpus, runs_to_rewrite, f"{output_dir}/files")
        if runs_to_rewrite
        else {}
    )
    files = [
        ShardFile(run.shard, path, n_rows)
        for run_id, run in enumerate(runs)
        for path, n_rows in rewritten_files.get(run_id, [(run.path, run.n_rows)])
    ]
    new_corpus = ShardedCorpus(spark, old_corpus.schema, files)
    new_corpus.save(output_dir)
    transfer_rows = [
        (run.old_shard, run.shard, run.n_rows, run.n_bytes) for run in runs
    ]
    transfers_df = create_local_dataframe(
        spark, transfer_rows, "old_shard int, shard int, n_rows bigint, n_bytes bigint"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    return ReshardResult(
        new_corpus, transfers_df.groupBy("old_shard", "shard").agg(*sum_exprs)
    )


def _is_plain_parquet(docs: DataFrame) -> bool:
    files = docs.inputFiles()
    return (
        docs._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
        and bool(files)
        and all(file.endswith(".parquet") for file in files)
        and docs.sparkSession.read.parquet(
            filesystem.escape_glob(unquote(files[0]))
        ).schema
        == docs.schema
    )


def _with_row_locations(scan_df: DataFrame) -> DataFrame:
    """Wrap each scanned row in a ``row`` struct, with its file ``path``, ``row_no`` in the file and input ``split``."""
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.select(
        F.struct("*").alias("row"),
        F.replace(metadata["file_path"], F.lit(":///"), F.lit(":/")).alias("path"),
        metadata["row_index"].alias("row_no"),
        metadata["file_block_start"].alias("split"),
    )


def _compute_block_sizes(corpus: ShardedCorpus, n_shards: int) -> DataFrame:
    rows_per_block = max(
        1, sum(file.n_rows for file in corpus.files) // (n_shards * BLOCKS_PER_SHARD)
    )
    file_metadata = [
        (file.path, file.shard, file_index)
        for file_index, file in enumerate(corpus.files)
    ]
    df = corpus.scan_with(file_metadata, "path string, old_shard int, place int")
    first_row = (F.col("row_no") - F.col("row_no") % rows_per_block).alias("first_row")
    size_exprs = F.count("*").alias("n_rows"), F.sum(
        stored_size(F.col("row.text"))
    ).alias("n_bytes")
    return df.groupBy("old_shard", "place", "path", first_row).agg(*size_exprs)


def _assign_blocks_to_shards(
    blocks_df: DataFrame, transfers: Mapping[tuple[int, int], int]
) -> list[Row]:
    """Return the runs of consecutive rows assigned from one file to one shard, in the order of the new corpus.

    Each shard retains its leading blocks so that their slots do not change. The number of runs is at most the number
    of files plus the number of transfers.
    """
    byte_ranges, assigned_bytes = [], Counter()
    for src, dst in sorted(transfers, key=lambda pair: (pair[0] != pair[1], pair)):
        byte_ranges.append(
            (src, dst, assigned_bytes[src], assigned_bytes[src] + transfers[src, dst])
        )
        assigned_bytes[src] += transfers[src, dst]
    byte_ranges = create_local_dataframe(
        blocks_df.sparkSession,
        byte_ranges,
        "old_shard int, shard int, low bigint, high bigint",
    )

    cumulative_window = Window.partitionBy("old_shard").orderBy("place", "first_row")
    midpoint = F.sum("n_bytes").over(cumulative_window) - F.ceil(F.col("n_bytes") / 2)
    midpoints_df = blocks_df.withColumn("middle", midpoint)
    assigned_df = midpoints_df.join(byte_ranges, "old_shard").filter(
        "low <= middle and middle < high"
    )
    runs_df = assigned_df.groupBy("shard", "old_shard", "place", "path").agg(
        F.min("first_row").alias("first_row"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    return sorted(
        runs_df.collect(),
        key=lambda run: (run.shard, run.old_shard != run.shard, run.place),
    )


def _rewrite_runs(
    corpus: ShardedCorpus, runs: Mapping[int, Row], location: str
) -> dict[int, list[tuple[str, int]]]:
    """Write each run to its own files, and return the new paths and row counts for each run ID, in row order."""
    runs_by_file = itertools.groupby(
        sorted((run.path, run.first_row, run_id) for run_id, run in runs.items()),
        lambda run: run[0],
    )
    file_metadata = [
        (
            path,
            [
                {"first_row": first_row, "run": run_id}
                for _, first_row, run_id in file_runs
            ],
        )
        for path, file_runs in runs_by_file
    ]
    df = corpus.scan_with(
        file_metadata, "path string, runs array<struct<first_row: bigint, run: int>>"
    )
    started_runs = F.filter("runs", lambda run: run["first_row"] <= F.col("row_no"))
    df = df.withColumn(
        "run", F.element_at(started_runs, -1)["run"]
    ).sortWithinPartitions("run", "split", "row_no")

    run_col, split_col = (
        unique_column_name(df.select("row.*"), name) for name in ("run", "split")
    )
    df = df.select(
        "row.*", F.col("run").alias(run_col), F.col("split").alias(split_col)
    )
    df.write.partitionBy(run_col, split_col).parquet(location)

    written_df = _with_row_locations(
        corpus.spark.read.parquet(filesystem.escape_glob(location))
    )
    row_counts = sorted(
        written_df.groupBy(f"row.{run_col}", f"row.{split_col}", "path")
        .count()
        .collect()
    )
    return {
        run_id: [file[2:] for file in files]
        for run_id, files in itertools.groupby(row_counts, lambda file: file[0])
    }
