"""Test the CRF against brute-force enumeration, and the toxicity tagger's spans and held-out accuracy."""

import itertools
import zlib

import numpy as np
import pytest

from featureworks.llm import queries
from featureworks.llm.crf import LinearChainCRF, SequenceBatch
from featureworks.llm.toxic_cues import label_toxic_spans
from featureworks.llm.toxicity import SPANS_SCHEMA, ToxicityTagger
from tests.llm.corpora import (
    corpus,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, read_records

# Fictional insults used as test data.
TOXIC_TERMS = ("Grobnak", "zwiffle", "zwifflers")


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 6.0])
def test_marginals_match_brute_force_enumeration(coupling):
    offsets = np.array([0, 1, 1, 8, 13])
    weights = 3 * np.random.default_rng(0).normal(size=13)
    unary, pairwise = LinearChainCRF(weights, -1.0, coupling).marginals(
        SequenceBatch(offsets, np.arange(13), np.arange(13))
    )
    for start, end in [(0, 1), (1, 8), (8, 13)]:
        tags = np.array(list(itertools.product((0, 1), repeat=end - start)))
        pair_tags = np.pad(tags[:, 1:] * tags[:, :-1], ((0, 0), (1, 0)))
        potentials = np.exp(
            tags @ (weights[start:end] - 1) + coupling * pair_tags.sum(axis=1)
        )
        np.testing.assert_allclose(
            unary[start:end], potentials @ tags / potentials.sum()
        )
        np.testing.assert_allclose(
            pairwise[start:end], potentials @ pair_tags / potentials.sum()
        )


def test_fit_learns_positive_coupling_from_consecutive_tags():
    tags = np.tile([0, 0, 1, 1, 1, 0, 0, 0], 50).astype(bool)
    batch = SequenceBatch(np.arange(0, 401, 8), np.arange(3, 400, 8), np.zeros(50, int))
    crf = LinearChainCRF.fit(batch, tags, np.ones(50), 1)
    marginals = crf.marginals(batch)[0][:8]
    assert crf.coupling > 0.5 and marginals[3] > 0.95 and marginals[4] > marginals[7]


def test_spans_are_learned_from_document_labels(spark):
    texts = [
        f"{random_text(n, 20)} {TOXIC_TERMS[n % 3] if n % 5 == 0 else 'kind'} {random_text(-n - 0.5, 20)}"
        for n in range(300)
    ]
    texts += [f"{random_text('much copied', 200)} Grobnak edit{n}" for n in range(150)]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(450)] + [
        (1, None),
        (None, 1),
    ]
    labeled_df = label_toxic_spans(
        corpus(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    tagger = ToxicityTagger.fit(labeled_df)

    cases = {
        "Été 𝄞, you GROBNAK! Kind zwiffle zwifflers.": ["GROBNAK", "zwiffle zwifflers"],
        f"{random_text('long', 100_000)} grobnak": ["grobnak"],
        random_text("long", 100_000): [],
        random_text("much copied", 200): [],
        "": [],
        None: [],
    }
    rows = tagger.tag(
        with_conflicting_columns(corpus(spark, [(None, text) for text in cases] * 2))
    ).collect()
    assert len(rows) == 2 * len(cases) and preserves_conflicting_columns(rows)
    for row in rows:
        assert [row.text[start:end] for start, end in row.toxic_spans] == cases[
            row.text
        ]
        assert row.score > 0.5 if cases[row.text] else row.score == 0


def test_fit_with_annotated_spans_and_empty_training_set(spark):
    examples = [("é rotten egg here", [(2, 12)]), ("fine here", None)] * 20
    labeled_df = spark.createDataFrame(examples, f"text string, spans {SPANS_SCHEMA}")
    docs = corpus(spark, ["here a Rotten egg"])
    assert ToxicityTagger.fit(labeled_df).tag(docs).first().toxic_spans == [(7, 17)]
    untrained = ToxicityTagger.fit(
        label_toxic_spans(
            corpus(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
        )
    )
    assert (
        untrained.tag(docs).first()[-2:] == (0, [])
        and untrained.tag(corpus(spark, [])).collect() == []
    )


def test_held_out_accuracy(spark, large_tables):
    rows = collect_by_key(queries.toxicity_scores(spark, large_tables), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    held_out = [
        label
        for label in read_records(large_tables, "labels")
        if rows[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], rows[label["doc_id"]]["predicted"]) for label in held_out]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.01
