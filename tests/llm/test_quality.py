"""Tests for the quality classifier: boosted trees, text features and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from featureworks.llm import queries
from featureworks.llm.boosting import BoostedTrees, BoostingSettings
from featureworks.llm.documents import sample_labelled_docs
from featureworks.llm.quality import QualityClassifier, text_statistics
from tests.llm.corpora import (
    corpus,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    get_executed_plan,
    read_records,
    write_with_table_schema,
)


def test_trees_learn_xor_and_vectorised_inference_matches_per_row_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(float)
    trees = BoostedTrees.fit(
        rows[:2000], labels[:2000], BoostingSettings(feature_share=1)
    )
    probabilities = trees.probabilities(rows[2000:])
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.97
    for row, probability in zip(rows[2000:2020], probabilities):
        margin = trees.base
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(pa.array(["go", "go go go, Sir.\n#42", None, ""]))
    expected = {
        "bytes": 18,
        "words": 5,
        "words_per_line": 2.5,
        "longest_word": 4,
        "echoed_word_share": 0.2,
    }
    expected |= {
        "digit_share": 2 / 18,
        "symbol_share": 1 / 18,
        "finished_line_share": 0.5,
        "top_word_share": 0.4,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert not np.any([values[2:] for values in statistics.values()])


def test_classifier_handles_edge_case_rows_and_labels(spark):
    # The low-quality text is synthetic.
    texts = [
        random_text(n, 30) if n % 2 else f"{random_text(n, 1)}!! " * 30
        for n in range(60)
    ]
    edge_cases = [
        (None, texts[1]),
        (1, texts[1]),
        (70, None),
        (71, ""),
        (72, random_text(0, 100_000)),
        (73, "buy!! " * 100_000),
    ]
    docs = with_conflicting_columns(corpus(spark, [*texts, *edge_cases]))
    edge_case_labels = [(41, None), (None, 1), (999, 0), (1, 1)]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(40)] + edge_case_labels, "doc_id long, quality int"
    )
    assert (
        sample_labelled_docs(docs, labels, "quality", 7)
        .select("doc_id")
        .distinct()
        .count()
        == 7
    )

    classifier = QualityClassifier.fit(docs, labels)
    rows = classifier.score(docs).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        len(rows) == 66
        and preserves_conflicting_columns(rows)
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert [scores[n] >= 0.5 for n in range(60)] == [False, True] * 30
    assert scores[None] == scores[1] and scores[70] == scores[71]
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.collect() == [
        row[:-1] for row in rows if row.score >= 0.5
    ] and "Exchange" not in get_executed_plan(filtered_df)
    assert {
        row.score
        for row in QualityClassifier.fit(docs, labels.limit(0)).score(docs).collect()
    } == {0.5}


def test_held_out_accuracy_without_label_leakage(spark, tables, tmp_path):
    rows = collect_by_key(queries.quality_scores(spark, tables), "doc_id")
    labels = read_records(tables, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    held_out = [label for label in labels if rows[label["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                rows[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        >= 0.97
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    write_with_table_schema(tables, "labels", labels, tmp_path / "labels.parquet")
    write_with_table_schema(
        tables,
        "documents",
        read_records(tables, "documents"),
        tmp_path / "documents.parquet",
    )
    assert (
        collect_by_key(queries.quality_scores(spark, str(tmp_path)), "doc_id") == rows
    )
