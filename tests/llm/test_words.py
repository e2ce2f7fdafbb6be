"""Tests for vectorized tokenization and hashing against a per-text reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from tidemark.llm import arrays
from tidemark.llm.words import (
    shingle_sets,
    tokenize_alphanumeric,
    tokenize_on_whitespace,
)

TEXT_FRAGMENTS = [*"aAb  \n\x0b\x00é🌱\u00a0", "abcdefgh", "z" * 31]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    pairs = set(zip(expected, words.hashes().tolist(), strict=True))
    assert (
        len(pairs) == len(set(expected)) == len({word_hash for _, word_hash in pairs})
    )
    assert list(words.bounds[1:] - words.bounds[:-1]) == [
        len(words_of(text)) for text in texts
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_sets_have_expected_size_and_are_independent_of_batch(texts, size):
    batch_shingles, offsets = shingle_sets(
        tokenize_on_whitespace(pa.array(texts, pa.string())), size
    )
    for text, start, end in zip(texts, offsets, offsets[1:]):
        words = words_of(text)
        expected = {
            tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
        } - {()}
        text_shingles, _ = shingle_sets(
            tokenize_on_whitespace(pa.array([text], pa.string())), size
        )
        assert len(text_shingles) == len(expected)
        assert list(batch_shingles[start:end]) == list(text_shingles)


def test_splits_on_unicode_punctuation_with_code_point_offsets():
    text = "«Élan»—vital, 🌱 “so”。x9_y"
    words = tokenize_alphanumeric(pa.array(["before", text]))
    spans = zip(words.code_points(words.starts)[1:], words.code_points(words.ends)[1:])
    assert [text[start:end] for start, end in spans] == re.findall("[^\\W_]+|🌱", text)


def test_split_batches_yields_each_row_once_without_truncation(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    texts = ["abcd", None, "x" * 50, "", "efgh", "ijklmnop"]
    batches = list(arrays.split_batches([pa.record_batch({"text": texts})]))
    assert len(batches) > 1
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
