"""Column expressions shared by the operators. All of them support Spark's code generation."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
HASH_BITS = 32


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def is_finite(col: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return F.coalesce(F.abs(col.cast("double")) < math.inf, F.lit(False))


def all_finite(array_col: Column) -> Column:
    """Return whether an array is non-empty and contains no null, NaN or infinite elements."""
    # array_contains returns null, not false, when the array contains a null.
    has_no_nan = ~F.array_contains(array_col, F.lit(math.nan).cast("float"))
    return F.coalesce(
        has_no_nan
        & (F.array_min(array_col) > -math.inf)
        & (F.array_max(array_col) < math.inf),
        F.lit(False),
    )


def exact_mean(col_name: str) -> Column:
    """Compute the mean of small values, summing as decimals so that the result is independent of row order."""
    return F.try_divide(
        F.sum(F.col(col_name).cast("decimal(28,20)")).cast("double"), F.count(col_name)
    )


def index_in(values: Sequence[str], col: Column) -> Column:
    """Return the zero-based index of a string in a short list, or null if it is not found."""
    position = F.array_position(F.lit(list(values)).cast("array<string>"), col)
    return (F.nullifzero(position) - 1).cast("int")


def seeded_hash(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Compute a deterministic 32-bit hash of the key: the first eight hex digits of ``md5('<seed>:<key>')``.

    MD5 is used so that any other engine can reproduce the hash, and therefore every split and fold.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("bigint")


def _path_segments(path: Column) -> Column:
    return F.array_remove(F.split(path, "/"), "")


def file_name(path: Column) -> Column:
    """Return the last segment of a path, or null if it has none."""
    return F.try_element_at(_path_segments(path), F.lit(-1))


def label_from_path(path: Column) -> Column:
    """Return the parent directory name as the class label, or null for a file directly under the root directory."""
    segments = _path_segments(path)
    return F.when(F.size(segments) >= 3, F.try_element_at(segments, F.lit(-2)))


def floor_to_multiple(col: Column, step: int) -> Column:
    """Round down to a multiple of ``step`` using exact integer arithmetic."""
    floored = F.floor(col)
    return F.try_subtract(floored, F.pmod(floored, F.lit(step)))
