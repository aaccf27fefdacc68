"""Detect benchmark passages in training documents, tolerating a few word substitutions.

A *spaced seed* hashes the words at the ``1`` positions of a mask and ignores the rest. Both sides are hashed with every
mask at every word position and joined on the seed. A Bloom filter of the benchmark seeds discards nearly all training
seeds before the join. Each candidate match carries its context words, so it is verified without rereading the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.cluster import ship_library
from featureworks.llm import arrays
from featureworks.llm.bloom import BloomFilter
from featureworks.llm.texts import WordBatch, pieces
from featureworks.operators.joins import SizedTable, lookup_join, materialize_with_size

_SEEDS_SCHEMA = "seed bigint, context array<bigint>, position bigint, n_words bigint"
_OVERLAPS_SCHEMA = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint>>"
# Documents and benchmark items use different padding values so that padding never matches.
_DOCUMENT_FILLER, _ITEM_FILLER = 0, 1


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive aligned words with at most ``substitutions`` mismatches.

    Items too short for that must match in full, and items under ``min_item_words`` are skipped as too generic. The
    masks must be lossless: wherever the substitutions fall in a window, some placement of a mask must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 7
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        if not all(
            mask.startswith("1") and len(mask) <= self.window <= 31
            for mask in self.masks
        ):
            raise ValueError(
                "A mask must start with 1 and fit into the window, which has 31 words at most."
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in itertools.combinations(range(self.window), self.substitutions):
            if all(any(mask >> pos & 1 for pos in positions) for mask in shifted_masks):
                raise ValueError(
                    f"These masks miss overlaps with {self.substitutions} substitutions."
                )
        if not any(
            "0" not in mask and len(mask) <= self.min_item_words for mask in self.masks
        ):
            raise ValueError(
                "The shortest items need a mask without gaps that fits into them."
            )

    @property
    def flank(self) -> int:
        """The maximum number of words by which a window can start before a seed it contains."""
        return self.window - min(map(len, self.masks))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` columns by matching against a benchmark of ``item_id`` and ``text``.

    Words are case-insensitive alphanumeric runs, compared by 64-bit hash. Each overlap contains the ``item_id``, the
    index of the first matching word in the document (``first_word``), and the length through the last matching word
    (``n_words``). If several items share a passage, the smallest ``item_id`` is reported.

    A row's result depends only on its text, so duplicate rows and null IDs are handled like any other. Null and empty
    texts never match on either side, and an empty benchmark flags nothing.
    """
    join_keys = F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash")
    keyed = docs.select(*join_keys, F.struct("*").alias("row"))
    texts = keyed.select("doc_id", "text_hash", "row.text")
    joined = lookup_join(
        keyed,
        materialize_with_size(_find_overlaps(texts, benchmark, rule)),
        ["doc_id", "text_hash"],
    )
    row = F.col("row").withField("contaminated", F.col("overlaps").isNotNull())
    row = row.withField(
        "overlaps", F.coalesce("overlaps", F.array().cast(_OVERLAPS_SCHEMA))
    )
    return joined.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contamination` and return the rest unchanged."""
    flagged = flag_contamination(
        docs.select("doc_id", "text", F.struct("*").alias("whole")), benchmark, rule
    )
    return flagged.filter(~F.col("contaminated")).select("whole.*")


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the ``overlaps`` of each contaminated document, keyed by ``doc_id`` and ``text_hash``."""
    spark = texts.sparkSession
    ship_library(spark)
    benchmark_seeds = _build_benchmark_seeds(benchmark, rule)
    broadcast_filter = spark.sparkContext.broadcast(
        BloomFilter.of_column(benchmark_seeds.frame, "seed")
    )
    doc_seeds = texts.mapInArrow(
        lambda batches: _extract_seeds(
            batches, rule, _DOCUMENT_FILLER, broadcast_filter.value
        ),
        f"doc_id bigint, text_hash bigint, {_SEEDS_SCHEMA}",
    )
    candidates = lookup_join(doc_seeds, benchmark_seeds, ["seed"]).withColumn(
        "agreeing", _match_bitmask(rule)
    )
    candidates = candidates.withColumn("verified", _verified_match_bitmask(rule))

    verified = F.col("verified")
    context_start = F.when(verified > 0, F.col("position") - rule.flank)
    start = F.min(context_start + F.bit_count(verified.bitwiseAND(-verified) - 1))
    end = F.max(context_start + F.length(F.bin(verified)))
    alignments = candidates.groupBy(
        "doc_id", "text_hash", "item_id", F.col("position") - F.col("item_position")
    )
    alignments = alignments.agg(
        start.alias("first_word"), (end - start).alias("n_words")
    ).filter("n_words > 0")
    overlaps = F.sort_array(F.collect_set(F.struct("item_id", "first_word", "n_words")))
    return alignments.groupBy("doc_id", "text_hash").agg(overlaps.alias("overlaps"))


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> SizedTable:
    """Return the benchmark seeds, deduplicated by context, with the number of matches ``needed`` per window."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text")
    seeds = items.mapInArrow(
        lambda batches: _extract_seeds(batches, rule, _ITEM_FILLER, None),
        f"item_id bigint, {_SEEDS_SCHEMA}",
    )
    min_matches = F.least("n_words", F.lit(rule.window - rule.substitutions)).alias(
        "needed"
    )
    deduplicated = seeds.filter(F.col("n_words") >= rule.min_item_words).groupBy(
        "seed", "context", min_matches
    )
    deduplicated = deduplicated.agg(
        F.min(F.struct("item_id", "position")).alias("item")
    )
    columns = "seed", "item_context", "needed", "item_id", "item_position"
    return materialize_with_size(
        deduplicated.select("seed", "context", "needed", "item.*").toDF(*columns)
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    rule: OverlapRule,
    pad_value: int,
    bloom_filter: BloomFilter | None,
) -> Iterator[pa.RecordBatch]:
    """Yield a row per word and mask whose seed passes the optional Bloom filter, preserving non-text columns."""
    context_offsets = np.arange(-rule.flank, rule.window)
    for batch in batches:
        for row_slice in pieces(batch["text"]):
            words = WordBatch.normalised(batch["text"][row_slice])
            padded, positions = arrays.pad_segments(
                words.hashes, words.bounds, rule.window, pad_value
            )
            for mask in rule.masks:
                hashes = np.full(len(padded) - rule.window, int(mask, 2), np.uint64)
                for shift in (
                    shift for shift, digit in enumerate(mask) if digit == "1"
                ):
                    hashes *= arrays.GOLDEN_RATIO
                    hashes += padded[shift : shift - rule.window]
                seeds = hashes[positions].view(np.int64)
                selected = (
                    bloom_filter.possible_members(seeds)
                    if bloom_filter
                    else np.arange(len(seeds))
                )
                doc_indices, contexts = words.owners[selected], padded[
                    positions[selected, None] + context_offsets
                ].view(np.int64)
                seed_columns = {
                    "seed": seeds[selected],
                    "context": arrays.to_list_array(
                        contexts.ravel(),
                        np.arange(len(selected) + 1) * len(context_offsets),
                    ),
                    "position": selected - words.bounds[doc_indices],
                    "n_words": np.diff(words.bounds)[doc_indices],
                }
                key_columns = {
                    name: batch[name][row_slice].take(doc_indices)
                    for name in batch.schema.names
                    if name != "text"
                }
                yield pa.record_batch(key_columns | seed_columns)


def _match_bitmask(rule: OverlapRule) -> Column:
    """Return a bitmask of the context positions at which the document and the benchmark item have the same word."""
    positions = range(rule.flank + rule.window)
    return F.expr(
        " | ".join(
            f"if(context[{pos}] = item_context[{pos}], {1 << pos}L, 0L)"
            for pos in positions
        )
    )


def _verified_match_bitmask(rule: OverlapRule) -> Column:
    """Return the match bitmask restricted to windows with at least ``needed`` matches."""
    windows = (
        f"agreeing & {(1 << rule.window) - 1 << shift}L"
        for shift in range(rule.flank + 1)
    )
    return F.expr(
        " | ".join(
            f"if(bit_count({window}) >= needed, {window}, 0L)" for window in windows
        )
    )
