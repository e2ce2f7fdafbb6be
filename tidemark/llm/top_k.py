"""Exact top-k inner product search using exhaustive term-at-a-time scoring.

A *sparse vector* is a row with an integer `id`, distinct `terms` and their integer `weights`.
Candidates and queries are hash-partitioned into blocks of bounded size, and each pair of a query
block and a candidate block (a *tile*) is processed in one task. The task builds posting lists from
the candidates, accumulates each query's weighted postings into a dense score array, and selects the
top k with a partial sort. Spark then merges the per-tile results. Nothing is broadcast, so either
side can be arbitrarily large.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from tidemark.llm.corpus import num_partitions_for, stage
from tidemark.operators.ordering import top_n_per_group
from tidemark.session import shuffle_partitions

# Below this squared norm, inner products and their partial sums cannot overflow int64.
_MAX_SQUARED_NORM = 9.2e18
_EXCLUDED = np.iinfo(np.int64).min


def quantize(
    vectors_df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse vectors with weights `floor(scale * x)`, omitting zeros.

    Null vectors and vectors with a null, infinite or NaN component are dropped.
    """

    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < float("inf"), lit(False))

    quantized = transform(vector_column, lambda x: floor(scale * x.cast("double")))
    nonzero_terms = transform("whole", lambda x, term: when(x != 0, term.cast("long")))
    return (
        vectors_df.where(forall(vector_column, is_finite))
        .select(col(id_column).cast("long").alias("id"), quantized.alias("whole"))
        .select(
            "id",
            array_compact(nonzero_terms).alias("terms"),
            array_remove("whole", 0).alias("weights"),
        )
    )


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    block_postings: int = 1 << 19,
    block_queries: int = 4096,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `id` and `score`.

    Ties are broken by ascending id, and a candidate with no shared terms scores 0. Candidates with
    the query's own id are skipped; other duplicate candidates are ranked separately. Queries are
    deduplicated by id, keeping the maximum `(terms, weights)`. Rows with a null id, terms or weights
    are ignored, as are vectors large enough that a score could overflow int64.
    """
    if k < 1:
        raise ValueError("k must be positive")
    max_vector = F.max(struct("terms", "weights")).alias("row")
    queries_df = stage(
        _filter_valid_vectors(queries_df)
        .groupBy("id")
        .agg(max_vector)
        .select("id", "row.*")
    )
    candidates_df = stage(
        _filter_valid_vectors(candidates_df).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    n_query_blocks = num_partitions_for(queries_df.count(), block_queries)
    n_candidate_blocks = num_partitions_for(
        candidates_df.agg(F.sum(size("terms") + 1)).first()[0], block_postings
    )

    first_query_tile = pmod(xxhash64("id"), lit(n_query_blocks)) * n_candidate_blocks
    candidate_block = pmod(xxhash64("serial"), lit(n_candidate_blocks))
    query_tiles = sequence(first_query_tile, first_query_tile + n_candidate_blocks - 1)
    candidate_tiles = sequence(
        candidate_block,
        candidate_block + (n_query_blocks - 1) * n_candidate_blocks,
        lit(n_candidate_blocks),
    )
    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    n_partitions = min(
        4 * n_query_blocks * n_candidate_blocks,
        shuffle_partitions(queries_df.sparkSession),
    )

    def group_by_tile(df: DataFrame, tiles: Column):
        df = df.select("id", "terms", "weights", explode(tiles).alias("tile"))
        return df.repartition(n_partitions, "tile").groupBy("tile")

    tile_top_k_df = (
        group_by_tile(queries_df, query_tiles)
        .cogroup(group_by_tile(candidates_df, candidate_tiles))
        .applyInArrow(
            lambda q, c: _search_tile(q, c, k), "query_id long, id long, score long"
        )
    )
    ranked_df = top_n_per_group(tile_top_k_df, ["query_id"], [desc("score"), "id"], k)
    return ranked_df.select("query_id", col("place").alias("rank"), "id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("weights", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.where(
        col("id").isNotNull()
        & (size(array_compact("terms")) == size("weights"))
        & (squared_norm < _MAX_SQUARED_NORM)
    ).select(
        col("id").cast("long"),
        array_compact("terms").cast("array<long>").alias("terms"),
        col("weights").cast("array<long>"),
    )


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return (
        terms,
        weights,
        lengths_to_offsets(pc.list_value_length(vectors["terms"]).to_numpy()),
    )


def _build_posting_lists(
    candidates: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the row indices and weights of the candidates that contain it."""
    terms, weights, offsets = _entries(candidates)
    order = np.argsort(terms, kind="stable")
    terms, weights, row_indices = (
        terms[order],
        weights[order],
        parent_indices(offsets)[order],
    )
    return {
        int(terms[start]): (row_indices[start:end], weights[start:end])
        for start, end in pairwise(run_offsets(terms))
    }


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    postings = _build_posting_lists(candidates)
    terms, weights, offsets = (array.tolist() for array in _entries(queries))
    results = [np.empty((3, 0), np.int64)]
    for query_id, (start, end) in zip(queries["id"].to_pylist(), pairwise(offsets)):
        scores = np.zeros(len(candidate_ids), np.int64)
        for term, weight in zip(terms[start:end], weights[start:end]):
            if term in postings:
                row_indices, candidate_weights = postings[term]
                np.add.at(scores, row_indices, weight * candidate_weights)
        scores[candidate_ids == query_id] = _EXCLUDED
        top_indices = _top_k_indices(scores, k)
        results.append(
            np.stack(
                (
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    scores[top_indices],
                )
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the `k` highest scores, breaking ties by lowest index."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        kth_score = np.partition(scores, -k)[-k]
        indices = np.concatenate(
            (np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score))
        )[:k]
    return indices[scores[indices] != _EXCLUDED]
