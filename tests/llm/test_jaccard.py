"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, words_of
from tests.support import collect_sorted_rows
from tidemark.llm import block_search, divide_skip, queries, sql
from tidemark.llm.arrays import lengths_to_offsets
from tidemark.llm.jaccard import drop_near_duplicates, jaccard_components


@pytest.mark.parametrize("stride", [1, 7, 256])
@pytest.mark.parametrize("threshold", [Fraction(1, 10), Fraction(3, 4), Fraction(1)])
def test_divide_skip_matches_brute_force(monkeypatch, stride, threshold):
    monkeypatch.setattr(divide_skip, "_STRIDE", stride)
    rng = random.Random(stride)
    bases = [rng.sample(range(150), rng.choice([1, 4, 30, 90])) for _ in range(8)]
    sets = [
        {x for x in rng.choice(bases) if rng.random() < 0.9} | {0} for _ in range(120)
    ]
    sizes = np.array([len(s) for s in sets])
    elements = np.array([x for s in sets for x in s])
    index = divide_skip.InvertedIndex(elements, lengths_to_offsets(sizes), sizes)
    for query_id, query in enumerate(sets):
        expected = [
            n
            for n in range(query_id)
            if len(query & sets[n]) >= threshold * len(query | sets[n])
        ]
        assert index.similar(query_id, query_id, threshold).tolist() == expected


def _brute_force(texts: list, shingle_size: int, threshold: float) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    adjacency = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if a and n != doc_id and len(a & b) >= threshold * len(a | b)
        ]
        for doc_id, a in enumerate(shingle_sets)
    ]
    component_ids = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        component_ids = [
            min(component_ids[n] for n in [doc_id, *neighbours])
            for doc_id, neighbours in enumerate(adjacency)
        ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], len(adjacency[n]))
        for n in range(len(shingle_sets))
    ]


def _edge_case_texts() -> list:
    """Generate edge cases for near-duplicate detection.

    Includes a dense cluster, a transitive chain, texts that differ by one unique word, and pairs
    at the similarity threshold.
    """
    rng = random.Random(5)
    footer = generate_words(1, 12)
    base = generate_words(2, 80)
    chain_words = generate_words(3, 400)
    dense = [
        [rng.choice(footer) if rng.random() < 0.02 else w for w in base]
        for _ in range(90)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    with_suffix = [
        [*generate_words(size, size), f"stamp{size}-{n}"]
        for size in (8, 40)
        for n in range(15)
    ]
    borderline = [generate_words(6, size) for size in (7, 8)] + [
        generate_words(7, size) for size in (18, 23)
    ]
    with_footer = [generate_words(100 + n, n % 9) + footer for n in range(40)]
    texts = [
        " ".join(words)
        for words in dense
        + chain
        + with_suffix
        + borderline
        + with_footer
        + [generate_words(8, 8)]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\twords",
        "É",
        "é",
        "a " * 50,
        "a " * 5,
    ]
    texts += [" ".join(generate_words(9, 20_000)[start:]) for start in (0, 3000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "threshold"), [(5, 0.75), (2, 0.5)])
def test_components_and_link_counts_across_many_shards_and_blocks(
    spark, size, threshold
):
    texts = _edge_case_texts()
    components_df = jaccard_components(
        documents(spark, texts),
        shingle_words=size,
        threshold=threshold,
        shard_bytes=60_000,
        block_shingles=15_000,
    )
    assert collect_sorted_rows(components_df) == _brute_force(texts, size, threshold)


def test_spanning_links_give_same_components_when_counts_are_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(block_search, "_FIRST_HOSTS", 1)
    texts = _edge_case_texts()
    components_df = jaccard_components(
        documents(spark, texts), count_links=False, block_shingles=1200
    )
    assert collect_sorted_rows(components_df) == [
        row[:3] for row in _brute_force(texts, 5, 0.75)
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected = [(None, "same"), (1, "same"), (2, None), (3, None), (4, "a"), (4, "b")]
    docs = documents(
        spark, [*expected, (1, "same"), (9, "SAME"), (9, "SAME"), (2, None)]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_empty_input_has_no_components(spark):
    assert collect_sorted_rows(jaccard_components(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    components_df = queries.near_duplicate_components(spark, corpus_dir)
    assert (components_df.columns, collect_sorted_rows(components_df)) == corpus_sql(
        sql.NEAR_DUPLICATE_COMPONENTS
    )
