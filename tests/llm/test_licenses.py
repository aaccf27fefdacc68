"""Tests for patience diff alignment and license detection on synthetic documents."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm import queries
from featureworks.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from featureworks.llm.licenses import scan_licenses
from featureworks.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import (
    corpus,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    with_substitutions,
)
from tests.support import collect_by_key, get_executed_plan, read_records


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=9))
def test_longest_increasing_subsequence_matches_brute_force(values):
    def is_increasing(sequence):
        return all(a < b for a, b in zip(sequence, sequence[1:]))

    indices = longest_increasing_subsequence(values)
    assert is_increasing(indices) and is_increasing([values[i] for i in indices])
    assert not any(map(is_increasing, itertools.combinations(values, len(indices) + 1)))


@settings(deadline=None)
@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
    )
    assert len(align(text, text)) == len(text)


def test_align_matches_repeated_words_within_gaps_and_skips_moved_words():
    text = "moved A x the x B y the y C".split()
    assert [text[i] for i, _ in align(text, "A the B the C moved".split())] == [
        "A",
        "the",
        "B",
        "the",
        "C",
    ]


def test_detects_every_license_template(spark):
    texts = [
        f"{random_text(n, 20)}\n{template.text}\n{random_text(n, 9)}"
        for n, template in enumerate(COMMON_LICENSES)
    ]
    scanned_df = scan_licenses(corpus(spark, texts))
    matches = [
        [match[:2] for match in row.license_matches] for row in scanned_df.collect()
    ]
    assert matches == [[(template.license, 1)] for template in COMMON_LICENSES]
    assert get_executed_plan(scanned_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(scanned_df)


def test_scan_handles_edited_repeated_scattered_and_edge_case_texts(spark):
    mit_text = COMMON_LICENSES[0].text
    long_text = random_text("long", 100_000)
    cases = {
        with_substitutions(mit_text.upper().replace("\n", "\n// "), range(0, 80, 10)): [
            "MIT"
        ],
        with_substitutions(mit_text, range(0, 90, 3)): [],
        " ".join(reversed(mit_text.split())): [],
        f"All {random_text(0, 5)} rights {random_text(1, 5)} reserved": [],
        "Released under the Fantasy License.": [],
        "All rights reserved. Released under the MIT Licence. Released under the MIT License.": [
            "MIT",
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        f"{long_text} Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "": [],
        None: [],
    }
    rows = scan_licenses(
        with_conflicting_columns(corpus(spark, [(None, text) for text in cases] * 2))
    ).collect()
    assert [[match.license for match in row.license_matches] for row in rows] == list(
        cases.values()
    ) * 2
    assert (
        0.85 < rows[0].coverage < 0.95
        and rows[-1][-2:] == (None, 0)
        and preserves_conflicting_columns(rows)
    )
    assert rows[6].license_matches[0][2:] == (len(long_text) + 1, len(rows[6].text) - 1)
    assert scan_licenses(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            corpus(spark, []), [LicenseTemplate("Own", "Use it freely", "absent")]
        )


def test_report_matches_declared_licenses(spark, large_tables):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
    }
    notices |= {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    rows = collect_by_key(queries.license_findings(spark, large_tables), "doc_id")
    for document in read_records(large_tables, "documents"):
        expected = {
            license_id
            for phrase, license_id in notices.items()
            if phrase in document["text"]
        }
        assert {
            match["license"] for match in rows[document["doc_id"]]["license_matches"]
        } == expected
