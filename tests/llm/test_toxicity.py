"""Tests for toxic passage detection. The insults are made-up nonsense words."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import create_df, collect_sorted_rows
from tidemark.llm import queries
from tidemark.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)

INSULTS = ["grumpix", "grumpol", "blorgh", "znark"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def _brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple[int, int]]:
    """Find maximal segments by taking the shortest maximum-sum span and recursing on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    left = _brute_force_segments(scores[:a], offset)
    right = _brute_force_segments(scores[b:], offset + b)
    return [*left, (offset + a, offset + b - 1), *right]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [n for n, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        (prefix_sums[n], prefix_sums[n + 1]) for n in positive_indices
    )
    assert [
        (positive_indices[seg.first], positive_indices[seg.last]) for seg in segments
    ] == _brute_force_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(300):
        words = generate_words(doc_id, 120)
        for _ in range(4 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(120), rng.choice(INSULTS))
        texts.append(" ".join(words))
    labels = [(n, int(n % 5 == 0)) for n in range(306)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def test_finds_toxic_passages_with_offsets_in_long_text(spark, model):
    first = "Blorgh, znark and grumpix"
    second = "ZNARK grumpest blorgh"
    text = " ".join(
        [
            "é🌱",
            *generate_words(1, 9000),
            first,
            *generate_words(2, 9000),
            second,
            *generate_words(3, 9000),
        ]
    )
    docs = documents(spark, [text, " ".join(generate_words(4, 27_000))])
    toxic, clean = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        first,
        second,
    ]
    assert all(0 <= passage.p_value <= 0.05 for passage in toxic.passages)
    assert toxic.score > 0.7 > 0.1 > clean.score
    assert clean.passages == []


def test_edge_case_rows_are_scored_and_retained_with_original_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "fine"),
        *[(None, "znark blorgh")] * 2,
    ]
    docs = documents(spark, rows)
    assert [
        score > 0.7
        for (score,) in collect_sorted_rows(score_toxicity(docs, model), "score")
    ] == ([False] * 8 + [True] * 2)
    assert collect_sorted_rows(drop_toxic(docs, model, 0.7)) == collect_sorted_rows(
        documents(spark, rows[:-2])
    )


def test_untrained_model_returns_neutral_score(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(empty_df, create_df(spark, [], LABEL_SCHEMA))
    assert collect_sorted_rows(
        score_toxicity(documents(spark, ["znark"]), untrained_model)
    ) == [(0, 0.5, [])]
    assert collect_sorted_rows(score_toxicity(empty_df, untrained_model)) == []


def test_recall_and_precision_on_held_out_documents(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out")
    outcomes = collect_sorted_rows(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0))) > 100
    assert true_positives >= 0.98 * (true_positives + outcomes.count((0, 1)))
