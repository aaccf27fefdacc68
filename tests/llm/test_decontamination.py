"""Tests for seed-based benchmark overlap detection against a brute-force sliding window reference."""

import itertools
import random

import pytest

from featureworks.llm import queries
from featureworks.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from featureworks.operators import joins
from tests.llm.corpora import (
    corpus,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    with_substitutions,
)
from tests.support import collect_by_key, read_records

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(text, items):
    words, overlaps = text.split(), set()
    for item_id, item_words in (
        (item_id, item_text.split()) for item_id, item_text in items
    ):
        for offset in range(-len(item_words), len(words)):
            matches = [
                pos
                for pos, word in enumerate(item_words, offset)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            windows = (
                [pos for pos in matches if start <= pos < start + 13]
                for start in matches
            )
            covered = [
                pos
                for window in windows
                if len(window) >= min(11, len(item_words)) >= 7
                for pos in window
            ]
            if covered:
                overlaps.add((item_id, min(covered), max(covered) - min(covered) + 1))
    return sorted(overlaps)


def test_overlaps_match_brute_force_with_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    rng = random.Random(0)
    items = [(n, random_text(f"item {n}", n)) for n in (6, 7, 10, 13, 40)]
    patterns = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    passages = [with_substitutions(items[3][1], positions) for positions in patterns]
    passages += [
        with_substitutions(items[4][1], rng.sample(range(40), n % 14))
        for n in range(100)
    ]
    passages += [
        with_substitutions(item_text, positions)
        for _, item_text in items[:3]
        for positions in ([], [3])
    ]
    texts = [
        f"{random_text(n, n % 4)} {passage} {random_text(-n - 0.5, n % 3)}"
        for n, passage in enumerate(passages)
    ]
    rows = flag_contamination(
        corpus(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    assert len(rows) == len(texts) and all(
        row.contaminated for row in rows if row.doc_id < 78
    )
    for row in rows:
        assert row.overlaps == brute_force_overlaps(
            row.text, items
        ) and row.contaminated == bool(row.overlaps)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item_text = random_text("item", 20).replace("ß", "s")
    long_text = random_text("long", 100_000)
    items = [
        (5, item_text),
        (2, item_text),
        (2, item_text),
        (3, None),
        (4, ""),
        (None, random_text(1, 20)),
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1)
    contaminated_rows = [
        (1, item_text.upper().replace(" ", ",\n")),
        (None, item_text),
        (2, f"{long_text} {item_text}"),
        (3, random_text(1, 20)),
    ]
    clean_rows = [
        (1, "same id, other text"),
        (None, None),
        (4, ""),
        (5, long_text),
        (5, long_text),
    ]
    docs = with_conflicting_columns(
        corpus(spark, contaminated_rows + clean_rows)
    ).selectExpr("*", "'own' AS contaminated")
    flagged = flag_contamination(docs, benchmark).collect()
    assert [row.overlaps for row in flagged] == [[(2, 0, 20)]] * 2 + [
        [(2, 100_000, 20)],
        [(None, 0, 20)],
    ] + [[]] * 5
    decontaminated = drop_contaminated(docs, benchmark).collect()
    assert decontaminated == docs.collect()[4:] and preserves_conflicting_columns(
        flagged
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 9


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))


def test_report_flags_all_documents_containing_a_benchmark_item(spark, tables):
    rows = collect_by_key(queries.benchmark_overlaps(spark, tables), "doc_id")
    items = read_records(tables, "benchmark")
    documents = read_records(tables, "documents")
    exact_match_ids = {
        row["doc_id"]
        for row in documents
        if any(item["text"] in row["text"] for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in rows.items() if row["contaminated"]}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
