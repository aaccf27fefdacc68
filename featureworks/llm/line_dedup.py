"""Remove boilerplate lines that appear on many different sites, using only Spark built-in functions.

Lines are judged by distinct site count rather than frequency, so lines repeated within a single site are kept. The
count is estimated with one HyperLogLog sketch per line, whose size is fixed however common the line is. An exact
distinct count is computed only for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.joins import (
    SizedTable,
    join_aggregate,
    lookup_join,
    materialize_with_size,
)

MIN_SITES = 5
SKETCH_BITS = 10
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 6

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame, site: str | Column = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, and add ``n_lines`` and ``n_removed_lines``.

    ``site`` is a column or an expression, such as the host of a URL. Text is split on line feeds, and lines are
    compared by 64-bit hash after trimming whitespace. Blank lines are always kept, and the remaining lines keep their
    order and content.

    All rows are returned, including duplicates and rows with a null ``doc_id``. A null site does not count towards
    ``min_sites``, but its texts are still cleaned. A null text stays null with zero lines, a text that is all
    boilerplate becomes empty, and empty input returns an empty result.
    """
    join_keys = ["doc_id", "text_hash"]
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    lines = _hash_lines(keyed_docs.select(*join_keys, "row.text"))
    boilerplate = find_boilerplate_lines(docs, site, min_sites)
    matched_lines = lookup_join(
        lines, boilerplate, ["line_hash"], counted_in="n_occurrences"
    ).filter(F.col("n_sites").isNotNull())
    removals = matched_lines.groupBy(*join_keys).agg(
        F.collect_set("line_no").alias("removed"), F.count("*").alias("n_rows")
    )
    removals = removals.withColumn("n_rows", F.col("n_rows") / F.array_size("removed"))

    joined = join_aggregate(keyed_docs, removals, join_keys, "n_rows").withColumn(
        "lines", F.split("row.text", "\n")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
                cleaned_text
            ),
        )
        .withField("n_lines", F.zeroifnull(F.array_size("lines")))
        .withField("n_removed_lines", F.zeroifnull(F.array_size("removed")))
    )
    return joined.select(row.alias("row")).select("row.*")


def find_boilerplate_lines(
    docs: DataFrame, site: str | Column = "source", min_sites: int = MIN_SITES
) -> SizedTable:
    """Return ``line_hash``, ``n_occurrences`` and ``n_sites`` for lines on at least ``min_sites`` sites.

    ``is_exact`` indicates whether ``n_sites`` is an exact count or an estimate.
    """
    if min_sites < 1:
        raise ValueError("A line must be on at least one site to be removed.")
    site = (F.col(site) if isinstance(site, str) else site).cast("string")
    # Hash the site first, because HLL sketches ignore empty strings.
    lines = _hash_lines(
        docs.select(F.when(site.isNotNull(), F.xxhash64(site)).alias("site"), "text")
    )
    margin = math.ceil(
        SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**SKETCH_BITS) * min_sites
    )
    line_stats = lines.groupBy("line_hash").agg(
        F.count("*").alias("n_occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("n_sites"),
    )
    candidates = materialize_with_size(
        line_stats.filter(
            (F.col("n_sites") >= min_sites - margin)
            & (F.col("n_occurrences") >= min_sites)
        )
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline = lookup_join(
        lines, candidates, ["line_hash"], counted_in="n_occurrences"
    ).filter(~is_above_margin)
    exact_counts = borderline.groupBy("line_hash", "n_occurrences").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return materialize_with_size(
        candidates.frame.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .union(confirmed)
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Explode ``text`` into ``line_no`` and ``line_hash`` for each non-blank line, keeping the other columns."""
    other_columns = [name for name in docs.columns if name != "text"]
    lines = docs.select(
        *other_columns, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE_CHARS))
    return lines.filter(trimmed != "").select(
        *other_columns, "line_no", F.xxhash64(trimmed).alias("line_hash")
    )
