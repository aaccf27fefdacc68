"""Skew-resistant joins that use measured table sizes to decide when to broadcast."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from featureworks.cluster import checkpoint
from featureworks.functions.columns import all_of

TINY_TABLE_BYTES = 16 << 10
SMALL_TABLE_BYTES = 16 << 20
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame and its estimated size in bytes, used to choose an execution strategy."""

    frame: DataFrame
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast or to sort in a single task."""
        return self.n_bytes <= SMALL_TABLE_BYTES

    @functools.cached_property
    def rows_if_tiny(self) -> list[Row] | None:
        """The collected rows if the table is small enough to inline in a query plan as literals, otherwise None."""
        return (
            self.frame.collect()
            if self.is_small and self.n_bytes <= TINY_TABLE_BYTES
            else None
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def reshaped(self, df: DataFrame) -> SizedTable:
        """Wrap a projection or subset of this table, reusing its size estimate."""
        return SizedTable(df, self.n_bytes)


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame and estimate its size. Columns must be scalars or arrays of fixed-width elements."""
    checkpointed_df = checkpoint(df)
    row_bytes = F.lit(16 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            element_bytes = (
                16 + 8 * len(element_type)
                if isinstance(element_type, StructType)
                else 8
            )
            row_bytes += (
                F.zeroifnull(F.array_size(field.name)).cast("bigint") * element_bytes
            )
    return SizedTable(
        checkpointed_df, checkpointed_df.agg(F.sum(row_bytes)).first()[0] or 0
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left or anti join with null-safe key equality. Join keys appear once in the output."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    fact_df: DataFrame,
    table: SizedTable,
    on: Sequence[str],
    keys_like: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Left-join ``table`` to ``fact_df``, using a broadcast join if it is small and a salted join otherwise.

    ``keys_like`` is a cheaper DataFrame with the same join keys as ``fact_df``, used to detect hot keys. If ``table``
    already has the fact row count per key, pass that column's name as ``counted_in`` to skip the extra scan.
    """
    if table.is_small:
        return null_safe_join(fact_df, F.broadcast(table.frame), on, "left")
    if counted_in:
        hot_keys_df = _select_top_hot_keys(table.frame, on, counted_in, ROWS_PER_SALT)
    else:
        hot_keys_df = find_hot_keys(
            fact_df if keys_like is None else keys_like, on, ROWS_PER_SALT
        )
    return salted_join(fact_df, table.frame, hot_keys_df, _row_to_json(fact_df))


def join_aggregate(
    fact_df: DataFrame, summary: DataFrame, on: Sequence[str], counted_in: str
) -> DataFrame:
    """Like :func:`lookup_join`, for an aggregate that grows with ``fact_df`` and is therefore never broadcast."""
    summary = checkpoint(summary)
    hot_keys_df = _select_top_hot_keys(summary, on, counted_in, ROWS_PER_SALT)
    return salted_join(
        fact_df, summary.drop(counted_in), hot_keys_df, _row_to_json(fact_df)
    )


def _row_to_json(df: DataFrame) -> Column:
    # Serialize to JSON because Spark cannot hash map columns directly.
    return F.to_json(F.struct(*df.columns))


def find_hot_keys(
    fact_df: DataFrame, on: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the keys with more than ``rows_per_salt`` rows and the number of salt buckets for each.

    The result is capped at ``MAX_HOT_KEYS`` keys so that it can be broadcast. Any key beyond the cap holds at most
    ``1 / MAX_HOT_KEYS`` of the rows and is joined without salting.
    """
    return _select_top_hot_keys(
        fact_df.groupBy(*on).agg(F.count("*").alias("_n")), on, "_n", rows_per_salt
    )


def _select_top_hot_keys(
    key_counts_df: DataFrame, on: Sequence[str], size: str, rows_per_salt: int
) -> DataFrame:
    hot_keys_df = (
        key_counts_df.filter(F.col(size) > rows_per_salt)
        .orderBy(F.desc(size), *on)
        .limit(MAX_HOT_KEYS)
    )
    return checkpoint(
        hot_keys_df.select(
            *on,
            F.least(F.ceil(F.col(size) / rows_per_salt), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )


def salted_join(
    fact_df: DataFrame, table: DataFrame, hot: DataFrame, salt_by: Column
) -> DataFrame:
    """Left-join two large tables on the key columns from :func:`find_hot_keys`, replicating only hot-key rows."""
    on = hot.columns[:-1]
    hot = F.broadcast(hot)
    n_salts = F.coalesce("_salts", F.lit(1))
    salt = F.when(n_salts > 1, F.pmod(F.xxhash64(salt_by), n_salts)).otherwise(0)
    fact_df = null_safe_join(fact_df, hot, on, "left").withColumn("_salt", salt)
    table = null_safe_join(table, hot, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Force a sort-merge join: Spark auto-broadcasts based on compressed file size, a poor estimate for pixel data.
    table = table.drop("_salts").hint("merge")
    return null_safe_join(fact_df.drop("_salts"), table, [*on, "_salt"], "left").drop(
        "_salt"
    )
