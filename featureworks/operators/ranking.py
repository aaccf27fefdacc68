"""Global ranks and cumulative sums that avoid sorting a large table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint
from featureworks.operators.joins import SizedTable, null_safe_join


def with_exclusive_cumsum(
    table: SizedTable,
    name: str,
    weight: Column,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> SizedTable:
    """Add the sum of ``weight`` over all preceding rows in ``order``, within each ``by`` group.

    A large table is range-partitioned. Each partition computes a local cumulative sum and adds the total of the
    preceding partitions, so even a heavily skewed group is distributed across the cluster.
    """
    if table.is_small:
        return table.reshaped(
            table.frame.withColumn(name, _exclusive_cumsum(weight, by, order))
        )

    # Range boundaries are sampled, so checkpoint to fix the partitioning before anything depends on it.
    partitioned_df = checkpoint(
        table.frame.repartitionByRange(*by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(*by, "_range").agg(F.sum(weight).alias("_total"))
    offsets_df = totals_df.select(
        *by,
        "_range",
        _exclusive_cumsum(F.col("_total"), by, ["_range"]).alias("_range_start"),
    )
    joined_df = null_safe_join(partitioned_df, offsets_df, [*by, "_range"], "inner")
    cumsum = F.col("_range_start") + _exclusive_cumsum(weight, [*by, "_range"], order)
    return table.reshaped(
        joined_df.withColumn(name, cumsum).drop("_range", "_range_start")
    )


def with_rank(
    table: SizedTable, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> SizedTable:
    """Add a zero-based row number within each ``by`` group."""
    ranked = with_exclusive_cumsum(table, name, F.lit(1), order, by)
    return ranked.reshaped(ranked.frame.withColumn(name, F.col(name).cast("int")))


def _exclusive_cumsum(
    weight: Column, by: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - weight
