"""Tests for exact top-k inner product search against a brute-force reference."""

import math
import random

import pyarrow as pa
import pytest

from tests.support import collect_sorted_rows
from tidemark.llm import queries, sql
from tidemark.llm.top_k import quantize, top_inner_products


def _create_sparse_df(spark, rows):
    columns = {
        "key": pa.array([key for key, _ in rows], pa.int64()),
        "vector": pa.array([vector for _, vector in rows], pa.list_(pa.float32())),
        **dict.fromkeys(
            ["id", "whole", "terms"], pa.array(["extra"] * len(rows), pa.string())
        ),
    }
    return quantize(
        spark.createDataFrame(pa.table(columns)).coalesce(2), "key", "vector", scale=4
    )


@pytest.mark.parametrize("k", [3, 500])
def test_blocked_search_matches_brute_force(spark, k):
    choice = random.Random(k).choice
    valid_rows = [
        (n, [choice([0, 0, 0, 0.125, -0.125, 0.5, -1]) for _ in range(5)])
        for n in range(90)
    ]
    valid_rows += [
        valid_rows[10],
        valid_rows[11],
        (100, []),
        (110, [1.0] * 9),
        (-10, [0.0, 0.0]),
    ]
    invalid_rows = [
        (120, None),
        (130, [None]),
        (140, [math.nan]),
        (150, [-math.inf]),
        (160, [1e30]),
    ]
    vectors_df = _create_sparse_df(spark, [*valid_rows, *invalid_rows, (None, [9.0])])
    queries_df = vectors_df.where("id % 10 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, k, block_postings=60, block_queries=4
    )

    def score(a, b) -> int:
        return sum(math.floor(4 * x) * math.floor(4 * y) for x, y in zip(a, b))

    expected = []
    for query_id, vector in sorted(dict(valid_rows).items()):
        ranked = sorted(
            (-score(vector, candidate), n)
            for n, candidate in valid_rows
            if n != query_id
        )[:k]
        if query_id % 10 == 0:
            expected += [
                (query_id, rank, n, -neg_score)
                for rank, (neg_score, n) in enumerate(ranked, 1)
            ]
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        collect_sorted_rows(
            top_inner_products(
                _create_sparse_df(spark, rows), _create_sparse_df(spark, rows), 5
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    result_df = queries.nearest_embeddings(spark, corpus_dir)
    assert (result_df.columns, collect_sorted_rows(result_df)) == corpus_sql(
        sql.NEAREST_EMBEDDINGS
    )
