"""Test the language model's exact counts, probabilities and improvement on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, words_of
from tests.support import assert_same_rows, in_order, collect_sorted_rows
from tidemark.llm import maxent, queries
from tidemark.llm.language_model import score_texts, train_language_model
from tidemark.llm.maxent import INERTIA, N_SYMBOLS, WIDTH, MaxEnt

BASE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score"


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt(
        rng.uniform(1, 99, N_SYMBOLS), rng.normal(size=(64, WIDTH)).astype(np.float32)
    )
    texts = np.array([[5, 900, 31, symbol] for symbol in range(N_SYMBOLS)], np.uint16)
    log_ratios = model.log_ratios(texts.ravel(), 4 * np.arange(N_SYMBOLS + 1))[3::4]
    assert (10**log_ratios * model.prior).sum() / model.prior.sum() == pytest.approx(
        1, abs=1e-4
    )


def test_skip_gram_learns_distance_three_context_within_document_boundaries():
    texts = (
        np.random.default_rng(1).integers(0, N_SYMBOLS, (100_000, 4)).astype(np.uint16)
    )
    texts[:, 3] = texts[:, 0] = texts[:, 0] % 8 * 100
    model = MaxEnt(np.ones(N_SYMBOLS), np.zeros((1 << 16, WIDTH), np.float32))
    offsets = 4 * np.arange(len(texts) + 1)
    model.learn(texts.ravel(), offsets, 0.5, np.full_like(model.weights, INERTIA))
    eval_symbols = np.array([100, 1, 2, 100, 200, 1, 2, 100, 100, 1, 2, 100], np.uint16)
    matching, mismatched, repeated = model.log_ratios(
        eval_symbols, offsets[:4]
    ).reshape(3, 4)
    assert matching[3] > mismatched[3] + 0.5
    assert list(repeated) == list(matching)


def test_gradient_exactly_matches_sequential_accumulation():
    rng = np.random.default_rng(3)
    gradient = maxent._Gradient(512)
    for batch_sizes in ([4096, 4096, 4096, 77], [1]):
        expected = np.zeros((512, WIDTH), np.float32)
        for batch_size in batch_sizes:
            rows = rng.zipf(1.5, (8, batch_size)) % 500
            errors = rng.normal(size=(batch_size, WIDTH)).astype(np.float32)
            gradient.room_for(rows)[:] = errors
            for feature in rows:
                np.add.at(expected, feature, errors)
        assert np.array_equal(gradient.drain(), expected)


def test_model_copy_scores_identically_and_trains_independently():
    rng = np.random.default_rng(4)
    model = MaxEnt(
        np.ones(N_SYMBOLS), rng.normal(0, 30, (64, WIDTH)).astype(np.float32)
    )
    batch = rng.integers(0, N_SYMBOLS, 5000).astype(np.uint16), np.array([0, 1, 5000])
    baseline = model.log_ratios(*batch)
    model_copy = model.copy()
    assert np.isfinite(baseline).all() and np.array_equal(
        model_copy.log_ratios(*batch), baseline
    )
    model_copy.learn(*batch, 0.5, np.full_like(model_copy.weights, INERTIA))
    assert model_copy.log_ratios(*batch).sum() > baseline.sum()
    assert np.array_equal(model.log_ratios(*batch), baseline)


def _add_one_scores(train_texts: list, rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = counts.total() + len(counts) + 1

    def score_text(text) -> tuple:
        freqs = [counts[token] for token in [*words_of(text), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / total) for n in freqs),
        )

    return in_order((doc_id, *score_text(text)) for doc_id, text in rows)


def test_rare_word_counts_are_exact_and_word_order_affects_score(spark):
    phrases = [" ".join(generate_words(n, 6, 40)) for n in range(30)]
    rng = random.Random(2)
    train_texts = [
        " ".join([*rng.choices(phrases, k=20), *generate_words(n, 5)])
        for n in range(300)
    ]
    train_texts += EDGE_CASE_TEXTS
    model = train_language_model(
        documents(spark, train_texts),
        row_bits=14,
        max_frequent=50,
        tokens_per_task=8000,
    )
    fluent = " ".join(phrases)
    shuffled = " ".join(rng.sample(fluent.split(), 180))
    rows = [
        *enumerate([fluent, shuffled, train_texts[0], *EDGE_CASE_TEXTS]),
        *[(None, "never SEEN")] * 2,
    ]
    scores_df = score_texts(documents(spark, rows), model)
    assert_same_rows(
        collect_sorted_rows(scores_df, *BASE_COLUMNS),
        _add_one_scores(train_texts, rows),
    )
    score_by_id = dict(collect_sorted_rows(scores_df, "doc_id", "score"))
    assert all(-math.inf < score < 0 for score in score_by_id.values())
    assert score_by_id[0] > 0.7 * score_by_id[1]


def test_context_distinguishes_words_sharing_a_symbol(spark):
    frequent_text = " ".join(f"w{n}" for n in range(N_SYMBOLS))
    train_texts = [frequent_text] * 110 + [
        "zebra runs",
        "zenith shines",
        "runs",
        "shines",
    ] * 100
    model = train_language_model(documents(spark, train_texts))
    eval_docs = documents(
        spark, ["zebra runs", "zenith runs", "zenith shines", "zebra shines"]
    )
    score_by_id = dict(
        collect_sorted_rows(score_texts(eval_docs, model), "doc_id", "score")
    )
    assert score_by_id[0] > score_by_id[1] + 0.5
    assert score_by_id[2] > score_by_id[3] + 0.5


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(documents(spark, []), row_bits=4, waves=1)
    assert collect_sorted_rows(
        score_texts(documents(spark, ["a b"]), model), *BASE_COLUMNS
    ) == [(0, 3, 0, 0.0)]
    assert collect_sorted_rows(score_texts(documents(spark, []), model)) == []


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus_texts
):
    train_texts = [
        text for n, text in corpus_texts.items() if zlib.crc32(b"%d" % n) % 7 != 2
    ]
    scores_df = queries.language_model_scores(spark, corpus_dir)
    assert_same_rows(
        collect_sorted_rows(scores_df, *BASE_COLUMNS),
        _add_one_scores(train_texts, corpus_texts.items()),
    )
    held_out = collect_sorted_rows(
        scores_df.where("held_out"), "train_tokens", "base_score", "score"
    )
    assert len(held_out) == len(corpus_texts) - len(train_texts)
    assert held_out[0][0] == sum(len(words_of(text)) + 1 for text in train_texts)
    assert sum(row[2] for row in held_out) > 0.96 * sum(row[1] for row in held_out)
