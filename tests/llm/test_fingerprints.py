"""Tests that similarity digests track the fraction of shared text and are independent of other rows in the batch."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm.fingerprints import (
    MAX_SCORE,
    WINDOW_BYTES,
    Fingerprinter,
    entropy_scores,
    likeness,
    with_similarity,
)
from featureworks.llm.texts import TextBatch
from tests.llm.corpora import (
    corpus,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

ENTROPY_FINGERPRINTER = Fingerprinter(tuple(range(MAX_SCORE + 1)))


def digests(*texts):
    return ENTROPY_FINGERPRINTER.digests(pa.array(texts, pa.string())).to_pylist()


def test_rolling_entropy_matches_per_window_entropy():
    texts = ["short", random_text(0, 60), "a" * 40, "".join(map(chr, range(33, 99)))]
    expected = []
    for data in map(str.encode, texts):
        for start in range(len(data) + 1):
            probabilities = [
                count / WINDOW_BYTES
                for count in Counter(data[start : start + WINDOW_BYTES]).values()
            ]
            entropy = -sum(p * math.log(p, WINDOW_BYTES) for p in probabilities)
            expected.append(
                MAX_SCORE * entropy if start + WINDOW_BYTES <= len(data) else np.nan
            )
    scores = entropy_scores(TextBatch.of(pa.array(texts)))
    np.testing.assert_allclose(
        np.where(scores > MAX_SCORE, np.nan, scores), expected, atol=8
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abcé \n", max_size=150), min_size=1, max_size=5))
def test_digest_is_batch_independent_and_self_similarity_is_one(texts):
    batch_digests = digests(*texts)
    assert batch_digests == [digests(text or "")[0] for text in texts]
    assert all(likeness(digest, digest) == 1 for digest in batch_digests)


@pytest.mark.parametrize("n_words", [100, 3000])
def test_similarity_tracks_fraction_of_shared_text(n_words):
    text = random_text("text", n_words)
    unrelated_text = random_text("stranger", n_words)
    half = len(text) // 2
    base_digest, *other_digests = digests(
        text, f"shifted {text}", text[:half] + unrelated_text[half:], unrelated_text
    )
    shifted_score, half_score, unrelated_score = (
        likeness(base_digest, digest) for digest in other_digests
    )
    assert shifted_score > 0.9 and 0.3 < half_score < 0.7 and unrelated_score < 0.02
    assert likeness(other_digests[1], base_digest) == half_score


def test_digest_covers_end_of_long_text():
    long_text = random_text("long", 600_000)
    full_digest, edited_digest, suffix_digest = digests(
        long_text, long_text[:-300] + random_text("end", 40), long_text[-2000:]
    )
    assert full_digest != edited_digest and likeness(full_digest, suffix_digest) > 0.4


def test_fingerprinter_handles_edge_case_rows(spark):
    texts = [random_text(n, 200) for n in range(20)] + [
        None,
        "",
        "tiny",
        "a" * 999,
        random_text(0, 200),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [(None, text, texts[0]) for text in texts])
    )
    fingerprinter = Fingerprinter.fit(docs)
    counts = np.bincount(entropy_scores(TextBatch.of(pa.array(texts))))[
        100 : MAX_SCORE + 1
    ]
    assert (np.diff(counts[np.argsort(fingerprinter.ranks[100:])]) >= 0).all()

    compared_df = fingerprinter.compare(docs, ["source"])
    rows = with_similarity(compared_df, "fingerprint", "source_fingerprint").collect()
    assert [row.fingerprint for row in rows] == [
        row.fingerprint for row in fingerprinter.fingerprint(docs).collect()
    ]
    assert len(
        {bytes(row.fingerprint) for row in rows}
    ) == 23 and preserves_conflicting_columns(rows)
    for row in rows:
        assert (
            row.likeness
            == row.source_likeness
            == pytest.approx(float(row.text == texts[0]), abs=0.15)
        )
    empty_df = corpus(spark, [])
    assert Fingerprinter.fit(empty_df).fingerprint(empty_df).collect() == []
