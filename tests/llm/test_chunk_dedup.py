"""Tests for content-defined chunking and passage-level deduplication."""

import itertools

import pyarrow as pa

from featureworks.llm import chunk_dedup
from featureworks.llm.chunk_dedup import (
    split_into_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from featureworks.llm.texts import WordBatch
from featureworks.operators import joins
from tests.llm.corpora import (
    corpus,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def test_gear_hashes_match_per_text_rolling_hash():
    texts = ["ab cd", random_text(0, 30), "", "é x"]
    expected = []
    for text in map(str.encode, texts):
        rolling_hash = 0
        for offset, byte in enumerate(text):
            rolling_hash = (
                (rolling_hash << 2) + int(chunk_dedup._GEAR_TABLE[byte])
            ) % 2**32
            if text[offset + 1 : offset + 2] in (b"", b" "):
                expected.append(rolling_hash % 4 ** (offset + 1))
    assert gear_hashes(WordBatch.between_spaces(pa.array(texts))).tolist() == expected


def test_chunks_cover_text_and_insertions_only_change_adjacent_chunks(spark):
    head = random_text("head", 1000)
    tail = random_text("tail", 1000)
    chunks = split_into_chunks(
        corpus(spark, [f"{head} {tail}", f"new {head} inserted words {tail}"])
    ).collect()
    before, after = (
        [chunk for chunk in chunks if chunk.doc_id == doc_id] for doc_id in (0, 1)
    )
    boundaries = [0, *itertools.accumulate(chunk.n_words for chunk in before)]
    assert [chunk.first_word for chunk in before] + [2000] == boundaries
    assert (
        len({chunk.n_words for chunk in before}) > 8
        and max(chunk.n_words for chunk in before) <= 12
    )
    assert (
        len({chunk.digest for chunk in before} - {chunk.digest for chunk in after}) <= 6
    )


def test_removes_only_later_occurrences_of_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    texts = {
        n: f"{random_text(n, n % 17)} {random_text(f'passage {n % 100}', 51)}\n{random_text(-n - 0.5, n % 5)}"
        for n in range(200)
    }
    texts |= dict.fromkeys(range(200, 300), random_text("copied", 80))
    clean_texts = {
        300: None,
        301: "",
        302: " \n",
        303: random_text("long", 60_000),
        304: f"{random_text('own', 60)} " * 3,
    }
    clean_texts |= {
        n: f"{random_text(n, 40)} {random_text('phrase', 15)} {random_text(-n - 0.5, 40)}"
        for n in range(305, 330)
    }
    edge_cases = [(None, random_text("copied", 80)), (303, clean_texts[303])]
    docs = with_conflicting_columns(
        corpus(spark, [*texts.items(), *clean_texts.items(), *edge_cases])
    )
    rows = remove_repeated_passages(docs).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(by_id) == 331 and preserves_conflicting_columns(rows)

    for doc_id, text in [*clean_texts.items(), edge_cases[0]]:
        assert (
            by_id[doc_id].text,
            by_id[doc_id].n_repeated_words,
            by_id[doc_id].removed_spans,
        ) == (text, 0, [])
    for doc_id in (*range(100), 200):
        assert (
            by_id[doc_id].text == texts[doc_id] and by_id[doc_id].n_repeated_words >= 20
        )
    for doc_id in range(100, 200):
        ((start, end),), text = by_id[doc_id].removed_spans, texts[doc_id]
        assert " ".join(text[start:end].split()[1:-1]) in random_text(
            f"passage {doc_id % 100}", 51
        )
        assert by_id[doc_id].text == text[:start] + text[end:]
        assert by_id[doc_id].n_removed_words == len(text[start:end].split()) >= 20
    assert {by_id[doc_id].text for doc_id in range(201, 300)} == {""}


def test_empty_table(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []
