"""Strict CSV reader that never silently drops or repairs a record.

Spark's built-in CSV source repairs malformed quoting, drops whitespace-only lines and accepts numbers such as
``NaN``. To quarantine such lines with their raw text, this module reads plain lines first and parses them afterwards.

A location is either a directory tree of CSV files, each identified by its relative path regardless of how it is
named, or a Parquet table of small files packed as ``(file_name, content)``. Large uncompressed files are divided
into splits and read in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.cluster import repartition_if_small
from featureworks.functions.columns import all_of, is_finite
from featureworks.operators.joins import materialize_with_size
from featureworks.operators.ranking import with_exclusive_cumsum
from featureworks.sources.files import FileTree, dealt_by_size
from featureworks.sources.tables import is_table

PIECE_BYTES = 8 << 20
LINE_END_PATTERN = r"\r?\n|\r\z"
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

# Regexes for a well-formed field and for the plain decimal literals each numeric type accepts, narrowest type first.
_FIELD_PATTERN = f'(?:{QUOTED_FIELD_PATTERN}|[^",]*+)'
_NUMERIC_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)",
}
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}
_HEADER_BATCH_SIZE = 16


class PackedCsv:
    """CSV files stored as rows of a table. Each file is a single split."""

    def __init__(self, files: DataFrame) -> None:
        self.files = files

    def opening(self) -> Column:
        """Return the leading text of each file in ``files``, at least through its first non-blank line."""
        return F.col("content")

    def pieces(self) -> DataFrame:
        """Return line-aligned splits as ``file_name``, ``content`` and ``is_first`` (first split of its file)."""
        files = (
            self.files
            if self.files.isStreaming
            else repartition_if_small(self.files, "file_name")
        )
        return files.select("file_name", "content", F.lit(True).alias("is_first"))

    def placed_pieces(self) -> DataFrame:
        """Like :meth:`pieces`, plus the file's leading text (``opening``) and the line offset (``lines_before``)."""
        return self.pieces().withColumns(
            {"opening": self.opening(), "lines_before": F.lit(0).cast("bigint")}
        )


class FolderCsv:
    """CSV files in a directory tree, with the same interface as :class:`PackedCsv`."""

    def __init__(self, tree: FileTree, listing: DataFrame) -> None:
        self.tree = tree
        self.files = listing.filter("size > 0").select(
            F.col("file_path").alias("file_name"), "size"
        )

    def opening(self) -> Column:
        return self.tree.lines(F.col("file_name"), F.lit(0), F.lit(0))

    def pieces(self) -> DataFrame:
        return self._read(self._ranges())

    def placed_pieces(self) -> DataFrame:
        # Counting lines costs an extra read, so skip the last split of each file: no offset depends on it.
        n_lines = F.when(
            F.col("is_followed"), F.regexp_count(self._content(), F.lit("\n"))
        ).otherwise(0)
        line_counts = materialize_with_size(
            dealt_by_size(self._ranges(), "file_name", "start").withColumn(
                "n_lines", n_lines
            )
        )
        line_offsets = with_exclusive_cumsum(
            line_counts, "lines_before", F.col("n_lines"), ["start"], by=["file_name"]
        )
        return self._read(line_offsets.frame).withColumn("opening", self.opening())

    def _ranges(self) -> DataFrame:
        start_offsets = F.sequence(
            F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(PIECE_BYTES)
        )
        ranges = self.files.withColumn("start", F.explode(start_offsets))
        remaining_bytes = F.col("size") - F.col("start")
        return ranges.withColumns(
            {
                "is_followed": remaining_bytes > PIECE_BYTES,
                "size": F.least(remaining_bytes, F.lit(PIECE_BYTES)),
            }
        )

    def _content(self) -> Column:
        return self.tree.lines(
            F.col("file_name"), F.col("start"), F.col("start") + F.col("size")
        )

    def _read(self, ranges: DataFrame) -> DataFrame:
        repartitioned_df = dealt_by_size(ranges, "file_name", "start")
        return repartitioned_df.withColumns(
            {"content": self._content(), "is_first": F.col("start") == 0}
        )


type CsvFiles = PackedCsv | FolderCsv


def open_files(spark: SparkSession, location: str) -> CsvFiles:
    """Return a snapshot of the CSV files currently at ``location``."""
    if is_table(location):
        return PackedCsv(spark.read.parquet(location))
    tree = FileTree(spark, location)
    return FolderCsv(tree, tree.list())


def read_data_lines(files: CsvFiles) -> DataFrame:
    """Return ``file_name`` and ``line`` for every non-empty line, skipping each file's header."""
    lines = files.pieces().select(
        "file_name", "is_first", F.posexplode(_split_non_empty_lines(F.col("content")))
    )
    return lines.filter("pos > 0 or not is_first").select(
        "file_name", F.col("col").alias("line")
    )


def read_first_header(files: CsvFiles) -> str | None:
    """Return the first non-empty line found in file name order. Only the start of a few files is read."""
    remaining_df = files.files
    while True:
        batch_df = remaining_df.orderBy("file_name").limit(_HEADER_BATCH_SIZE)
        header_rows = sorted(
            batch_df.select(
                "file_name", F.get(_split_non_empty_lines(files.opening()), 0)
            ).collect()
        )
        headers = [header for _, header in header_rows if header is not None]
        if headers or not header_rows:
            return next(iter(headers), None)
        remaining_df = files.files.filter(
            F.col("file_name") > header_rows[-1].file_name
        )


def _split_non_empty_lines(content: Column) -> Column:
    return F.array_remove(F.split(content, LINE_END_PATTERN), "")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of :func:`read_data_lines` by position into the string and numeric columns of ``schema``.

    ``status`` is ``'accepted'`` if the quoting is valid, the field count matches, every number is a plain decimal
    that fits its type, and no required field is empty. Any other line is ``'rejected'`` and keeps its ``raw_line``.
    """
    numeric_patterns = {
        field.name: _NUMERIC_PATTERNS.get(field.dataType.simpleString())
        for field in schema
    }
    line_pattern = ",".join(
        f'(?:"(?:{pattern})?"|{pattern}|)' if pattern else _FIELD_PATTERN
        for pattern in numeric_patterns.values()
    )
    fields = F.when(
        F.col("line").rlike(rf"\A{line_pattern}\z"),
        _split_fields(F.col("line"), len(schema)),
    )
    fields_df = lines.withColumn("fields", fields)

    checks, values = [F.col("fields").isNotNull()], {}
    for idx, field in enumerate(schema):
        text = F.col(f"fields.f{idx}")
        values[field.name] = text.try_cast(field.dataType)
        if numeric_patterns[field.name]:
            checks.append(text.isNull() | is_finite(values[field.name]))
        if not field.nullable:
            checks.append(text.isNotNull())

    is_accepted = F.col("accepted")
    return fields_df.withColumn("accepted", all_of(checks)).select(
        "file_name",
        *[F.when(is_accepted, value).alias(name) for name, value in values.items()],
        F.when(~is_accepted, F.col("line")).alias("raw_line"),
        F.when(is_accepted, "accepted").otherwise("rejected").alias("status"),
    )


def infer_columns(files: CsvFiles) -> DataFrame:
    """Infer the schema, using the first file's header for names and the narrowest type that fits each column."""
    header = read_first_header(files)
    names = (
        [
            _unquote(name)
            for name in re.findall(f"({_FIELD_PATTERN}|[^,]*+),", f"{header},")
        ]
        if header
        else []
    )

    fields_df = read_data_lines(files).select(
        _split_fields(F.col("line"), len(names) or 1).alias("fields")
    )
    max_ranks = F.array(
        *[F.max(_type_rank(F.col(f"fields.f{idx}"))) for idx in range(len(names))]
    )
    ranks_df = fields_df.agg(max_ranks.cast("array<int>").alias("ranks"))
    return ranks_df.select(F.posexplode("ranks").alias("column_no", "rank")).select(
        "column_no",
        F.get(F.lit(names).cast("array<string>"), "column_no").alias("column_name"),
        F.coalesce(
            F.get(F.lit(list(_NUMERIC_PATTERNS)), "rank"), F.lit("string")
        ).alias("data_type"),
        F.lit(True).alias("is_nullable"),
    )


def _split_fields(line: Column, n_fields: int) -> Column:
    return F.from_csv(
        line, ", ".join(f"f{idx} string" for idx in range(n_fields)), _CSV_OPTIONS
    )


def _unquote(field: str) -> str:
    is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
    return field[1:-1].replace('""', '"') if is_quoted else field


def _type_rank(text: Column) -> Column:
    """Return the index of the first matching type in ``_NUMERIC_PATTERNS``, its length if none, or null for null."""
    rank = F.when(text.isNull(), None)
    for idx, (data_type, pattern) in enumerate(_NUMERIC_PATTERNS.items()):
        rank = rank.when(
            text.rlike(rf"\A{pattern}\z") & is_finite(text.try_cast(data_type)), idx
        )
    return rank.otherwise(len(_NUMERIC_PATTERNS))
