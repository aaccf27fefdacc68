"""Schema inference for CSV files: column names come from each file's header, and types are inferred from all lines.

Empty lines and lines containing only spaces are skipped. A quote inside an unquoted field is treated as a literal;
any other malformed quoting rejects the line, or the whole file if it is in the header. Values are not trimmed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint_to_parquet
from featureworks.operators.joins import lookup_join, materialize_with_size
from featureworks.sources import csv
from featureworks.sources.tables import create_local_dataframe

# Candidate types in order of precedence, each with its Spark type and regex. Anything else falls back to string.
TYPES = {
    "int": ("int", r"[+-]?\d++"),
    "bigint": ("bigint", r"[+-]?\d++"),
    "double": ("double", r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN"),
    "date": ("date", r"\d{4}-\d\d-\d\d"),
    "timestamp": ("timestamp_ntz", r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"),
    "boolean": ("boolean", r"(?i:true|false)"),
}
SPARK_TYPES = {name: spark_type for name, (spark_type, _) in TYPES.items()} | {
    "string": "string"
}

_FIELD_PATTERN = f'(?>{csv.QUOTED_FIELD_PATTERN}|[^",][^,]*+|)'
_RESERVED_COLUMNS = ("file_name", "line_no", "raw_line", "version", "write")


class InferredColumn(NamedTuple):
    """A column of the inferred schema. ``stored_as`` is its output name, with underscores appended on collision.

    ``repeat`` is 0 except in the rare case where suffixing duplicate header names creates a new duplicate.
    """

    column_name: str
    repeat: int
    data_type: str
    stored_as: str


@dataclass(frozen=True)
class UnknownCsv:
    """The tokenized ``lines`` of a set of CSV files and the union of their ``columns``.

    Each line has a ``file_name``, a 1-based ``line_no``, its header's ``names`` and its ``fields`` (null if the line
    is rejected). Rejected lines and lines with extra fields keep their ``raw_line``.
    """

    lines: DataFrame
    columns: list[InferredColumn]

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> Self:
        """Tokenize all files once and infer each column's type from its values across all files."""
        lines = checkpoint_to_parquet(
            _split_lines(csv.open_files(spark, location)), "lines"
        )
        return cls(lines, _infer_columns(lines))

    def typed(self, *extra_cols: str) -> DataFrame:
        """Return one row per data line, cast to the inferred schema. Empty or missing fields are null."""
        typed_cols = []
        for column in self.columns:
            column_key = F.struct(
                F.lit(column.column_name).alias("name"),
                F.lit(column.repeat).alias("repeat"),
            )
            text = F.get(
                "fields", (F.array_position("names", column_key) - 1).cast("int")
            )
            typed_cols.append(
                text.cast(SPARK_TYPES[column.data_type]).alias(column.stored_as)
            )
        return self.lines.filter("not is_header").select(
            "file_name", "line_no", *typed_cols, *extra_cols
        )

    def fields(self) -> DataFrame:
        """Return one row per accepted line and header field, with the value in the matching ``as_<type>`` column."""
        spark = self.lines.sparkSession
        column_types = {column.column_name: column.data_type for column in self.columns}
        column_types = materialize_with_size(
            create_local_dataframe(
                spark, column_types.items(), "column_name string, data_type string"
            )
        )
        cells_df = lookup_join(
            _explode_cells(self.lines.filter("not is_header")),
            column_types,
            ["column_name"],
        )
        typed_cols = [
            F.when(
                F.col("data_type") == type_name, F.col("text").try_cast(spark_type)
            ).alias(f"as_{type_name}")
            for type_name, spark_type in SPARK_TYPES.items()
        ]
        return cells_df.select(
            "file_name", "line_no", "field_no", "column_name", "data_type", *typed_cols
        )


def _split_lines(files: csv.CsvFiles) -> DataFrame:
    """Tokenize files, keeping headers as ``is_header`` rows with no values so header-only files still add columns."""
    header = F.regexp_extract("opening", r"\A(?: *+\r?\n)*+([^\n]*?)\r?(?:\n|\z)", 1)
    lines_before_header = F.regexp_count(
        F.regexp_extract("opening", r"\A(?: *+\r?\n)*+", 0), F.lit("\n")
    )
    splits = files.placed_pieces().withColumns(
        {"header": header, "header_no": lines_before_header + 1}
    )
    splits = splits.withColumn(
        "names", F.transform(_fields(F.col("header")), lambda name: F.lower(name))
    )
    splits = splits.withColumn("names", _disambiguate_names(F.col("names"))).withColumn(
        "names", _with_repeat_index(F.col("names"))
    )

    line = F.col("col")
    line_no = F.col("lines_before") + F.col("pos") + 1
    exploded_lines = F.posexplode(F.split("content", csv.LINE_END_PATTERN))
    lines = splits.select(
        "file_name", "names", "header_no", "lines_before", exploded_lines
    ).filter(F.trim(line) != "")
    lines = lines.withColumns(
        {"line_no": line_no, "is_header": line_no == F.col("header_no")}
    )
    fields = F.when(F.col("is_header"), F.array()).otherwise(_fields(line))
    lines = lines.withColumn("fields", F.when(F.col("names").isNotNull(), fields))
    keep_raw_line = F.col("fields").isNull() | (
        F.array_size("fields") > F.array_size("names")
    )
    raw_line = F.when(keep_raw_line, line).alias("raw_line")
    return lines.select(
        "file_name", "line_no", "is_header", "names", "fields", raw_line
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields, with null for empty fields. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, unquote),
    )


def _disambiguate_names(names: Column) -> Column:
    """Append the field index to duplicate column names, and name empty ones ``_c<index>``."""

    def add_index_suffix(name: Column, idx: Column) -> Column:
        is_unique = F.array_size(F.filter(names, lambda other: other == name)) == 1
        return F.when(is_unique, name).otherwise(
            F.concat(F.coalesce(name, F.lit("_c")), idx.cast("string"))
        )

    return F.transform(names, add_index_suffix)


def _with_repeat_index(names: Column) -> Column:
    def add_repeat_index(name: Column, idx: Column) -> Column:
        prior_occurrences = F.filter(
            F.slice(names, 1, idx), lambda other: other == name
        )
        return F.struct(
            name.alias("name"), F.array_size(prior_occurrences).alias("repeat")
        )

    return F.transform(names, add_repeat_index)


def _explode_cells(lines: DataFrame) -> DataFrame:
    cells_df = lines.filter(F.col("fields").isNotNull()).select(
        "*", F.posexplode("names").alias("field_no", "named")
    )
    name_cols = F.col("named.name").alias("column_name"), "named.repeat"
    return cells_df.select(
        "file_name",
        "line_no",
        "field_no",
        *name_cols,
        F.get("fields", "field_no").alias("text"),
    )


def _infer_columns(lines: DataFrame) -> list[InferredColumn]:
    """Infer each column's type by ANDing its values' bitmasks of compatible types and taking the first set bit."""
    text = F.col("text")
    type_mask = sum(
        F.when(
            text.rlike(rf"\A(?:{pattern})\z") & text.try_cast(spark_type).isNotNull(),
            1 << idx,
        ).otherwise(0)
        for idx, (spark_type, pattern) in enumerate(TYPES.values())
    )
    agg_exprs = (
        F.min("field_no"),
        F.max("repeat"),
        F.zeroifnull(F.bit_and(F.when(text.isNotNull(), type_mask))),
    )
    column_stats = sorted(
        _explode_cells(lines).groupBy("column_name").agg(*agg_exprs).collect(),
        key=lambda row: (row[1], row[0]),
    )
    columns = []
    header_names = {row.column_name for row in column_stats}
    used_names = set(_RESERVED_COLUMNS)
    for name, _, max_repeat, column_mask in column_stats:
        data_type = next(
            (
                type_name
                for idx, type_name in enumerate(TYPES)
                if column_mask >> idx & 1
            ),
            "string",
        )
        for repeat in range(max_repeat + 1):
            stored_as = name
            while stored_as in used_names or (
                stored_as != name and stored_as in header_names
            ):
                stored_as += "_"
            used_names.add(stored_as)
            columns.append(InferredColumn(name, repeat, data_type, stored_as))
    return columns
