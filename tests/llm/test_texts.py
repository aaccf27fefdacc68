"""Tests for the vectorised text helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm import arrays
from featureworks.llm.bloom import BloomFilter
from featureworks.llm.texts import WordBatch, pieces

batches = st.lists(
    st.none() | st.text("aab\0é𝄞\xa0  \t\n\x0b\x1c", max_size=60),
    min_size=1,
    max_size=6,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def decode_words(words):
    return [
        words.texts.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None)
@given(batches, st.integers(1, 5))
def test_shingle_hashes_map_one_to_one_to_ngrams(texts, width):
    hashes, offsets = WordBatch.between_spaces(
        pa.array(["before", *texts], pa.string())[1:]
    ).shingles(width)
    ngrams = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(split, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams))
    flat_ngrams = sum(ngrams, [])
    assert (
        len(set(flat_ngrams))
        == len(set(hashes.tolist()))
        == len(set(zip(flat_ngrams, hashes.tolist())))
    )


@settings(deadline=None)
@given(batches)
def test_char_offsets_count_code_points(texts):
    words = WordBatch.between_spaces(pa.array(texts, pa.string()))
    starts, ends = words.texts.char_offsets(
        np.array([words.starts, words.ends]), words.owners
    )
    assert [
        texts[text_idx][start:end]
        for text_idx, start, end in zip(words.owners, starts, ends)
    ] == decode_words(words)


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(WordBatch.between_spaces(pa.array(variants)).hashes.tolist())) == 100


def test_normalisation_lowercases_and_strips_punctuation():
    words = WordBatch.normalised(pa.array(["«ÉTÉ», it’s 2.0—Fine\xa0now。日本"]))
    assert decode_words(words) == ["été", "it", "s", "2", "0", "fine", "now", "日本"]


def test_batch_slices_are_size_bounded_but_never_split_a_text():
    column = pa.array(["a" * 4, None, "a" * 30, "", "a" * 5, "a" * 5])
    assert [(row_slice.start, row_slice.stop) for row_slice in pieces(column, 10)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = arrays.mix64(np.arange(100_000, dtype=np.uint64)).view(np.int64)
    local_filter = BloomFilter.of_array(keys[:500])
    assert (
        500 <= len(local_filter.possible_members(keys)) <= 505
        and len(local_filter.possible_members(keys[:500])) == 500
    )
    merged_filter = BloomFilter.of_column(
        spark.createDataFrame(pa.table({"key": keys[:500]})), "key"
    )
    np.testing.assert_array_equal(merged_filter.cells, local_filter.cells)
