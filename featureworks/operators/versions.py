"""Deduplication and change detection for feeds with duplicate or multi-version records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_messages(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per message, assuming that rows with the same id are exact duplicates.

    Batch input uses ``distinct``, a hash aggregate that removes duplicates before the shuffle. Streaming input keeps
    every id in state, without a watermark, because a duplicate may arrive arbitrarily late. That would shuffle all
    duplicates of a message to one task, so each Arrow batch is first deduplicated map-side.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order``, with nulls lowest. Tasks pre-aggregate before the shuffle."""
    value_columns = [name for name in df.columns if name not in key]
    latest_df = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_newest")
    )
    return latest_df.select(*key, "_newest.*").select(*df.columns)


def get_new_or_updated_records(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest ``source_df`` record for each key that is missing from ``target_df`` or outdated there.

    Only the ``key`` and ``order`` columns of ``target_df`` are read.
    """
    target_versions_df = target_df.select(*key, F.struct(*order).alias("_stored"))
    candidates_df = get_latest_records(source_df, key, order).join(
        target_versions_df, list(key), "left"
    )
    return candidates_df.filter(
        F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored"))
    ).select(*source_df.columns)
