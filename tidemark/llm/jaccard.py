"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Compute each shingle's document frequency over the whole corpus. A document with too many unique
   shingles cannot reach the required overlap, which prunes most documents.
2. Group the rest into *equivalence classes* with the same size and the same shared shingles. Exact
   duplicates, and copies that differ only in words unique to them, are then searched only once.
3. Search the classes for the required overlap with DivideSkip (`divide_skip`), in blocks of bounded
   size (`block_search`), and merge the per-block results into connected components in Spark.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tidemark.llm.arrays import as_binary, run_offsets, unpack_column
from tidemark.llm.block_search import BlockSearch, find_component_roots
from tidemark.llm.corpus import (
    drop_documents,
    select_id_and_text,
    num_partitions_for,
    stage,
    deduplicate_documents,
)
from tidemark.llm.divide_skip import required_overlap
from tidemark.llm.words import shingle_sets, tokenize_on_whitespace
from tidemark.operators.skew import skew_join_aggregate

_PROFILE_TYPE = pa.struct(
    {
        "class_key": pa.binary(),
        "self_linked": pa.bool_(),
        "least_shingle": pa.int64(),
        "shared": pa.binary(),
        "rarest": pa.list_(pa.int64()),
    }
)
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, class_key binary, self_linked boolean, least_shingle long, "
    "shared binary, rarest array<long>"
)


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    shard_bytes: int = 6 << 20,
    block_shingles: int = 300_000,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked when their
    shingle sets have a Jaccard similarity of at least `threshold`. `component_id` is the minimum id
    in the connected component, and `n_links` is the number of directly linked documents. Counting
    links is quadratic in the size of a group of distinct near-duplicates; `count_links=False` omits
    that column and skips comparisons between documents that are already connected. `shard_bytes`
    and `block_shingles` control how much data a task holds at once and never affect the result.

    A text shorter than a shingle yields one shingle; null or blank text yields none and has no
    links. Rows with the same id and text are deduplicated. Different texts with the same id each
    get a row, and all of their links count towards that id. Rows with a null id have no links.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words positive")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_documents(select_id_and_text(docs))
    profiles = stage(
        _build_profiles(texts, shingle_words, exact_threshold, shard_bytes)
    )
    classes = stage(_group_equivalence_classes(profiles))
    search = BlockSearch(classes, exact_threshold, block_shingles)
    links = search.every_link() if count_links else search.spanning_links()

    link_counts = links.groupBy("class_no").agg(F.sum("n_links").alias("outside"))
    class_results = (
        classes.select("class_key", "class_no", "first_id", "n_members")
        .join(link_counts, "class_no", "left")
        .join(find_component_roots(links), "first_id", "left")
    )
    is_linked = col("self_linked") | col("outside").isNotNull()
    component_id = when(is_linked, coalesce("root", "first_id")).otherwise(
        col("doc_id")
    )
    intra_class_links = when(col("self_linked"), col("n_members") - 1).otherwise(0)
    candidate_docs = skew_join_aggregate(
        profiles.where(col("class_key").isNotNull()), class_results, "class_key"
    )
    pruned_docs = profiles.where(col("class_key").isNull())
    components = candidate_docs.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (intra_class_links + zeroifnull("outside")).alias("n_links"),
    ).union(pruned_docs.select("doc_id", "n_shingles", "doc_id", lit(0)))
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one copy of each document with the minimum id in its component, preserving all columns."""
    components = jaccard_components(docs, count_links=False, **options)
    duplicates = components.where(col("doc_id") != col("component_id"))
    return drop_documents(deduplicate_documents(docs), duplicates)


def _build_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Compute each document's shingle count and, unless it is pruned, its shared shingles.

    Each shard pre-aggregates its shingle counts and sends them, packed, to hash buckets, which sum
    them and return the totals in the same order. This avoids skew: even a shingle that occurs in
    every document adds only one entry per shard to its bucket. Keys within a bucket are 32 bits; a
    hash collision can only overestimate a frequency, and does so consistently for all documents.
    """
    n_shards = num_partitions_for(
        texts.agg(F.sum(octet_length("text"))).first()[0], shard_bytes
    )
    bucket_bits = n_shards.bit_length() - 1
    shards = texts.withColumn("shard", pmod(xxhash64("doc_id", "text"), lit(n_shards)))

    def count_shard_shingles(shard: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(tokenize_on_whitespace(shard["text"]), shingle_words)
        keys, counts = np.unique(shingles >> (32 - bucket_bits), return_counts=True)
        buckets = (keys >> 32).astype(np.int64)
        bounds = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[bounds[:-1]],
                "shard": pa.repeat(shard["shard"][0], len(bounds) - 1),
                "keys": as_binary(keys.astype(np.uint32), bounds),
                "counts": as_binary(counts.astype(np.float32), bounds),
            }
        )

    def sum_bucket_counts(bucket: pa.Table) -> pa.Table:
        keys, bounds = unpack_column(bucket["keys"], np.uint32)
        inverse = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(
            inverse, unpack_column(bucket["counts"], np.float32)[0]
        ).astype(np.float32)
        doc_freqs = as_binary(totals[inverse], bounds)
        return bucket.select(["bucket", "shard"]).append_column("lengths", doc_freqs)

    def build_shard_profiles(shard: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, bounds = shingle_sets(
            tokenize_on_whitespace(shard["text"]), shingle_words
        )
        inverse = np.unique(shingles >> (32 - bucket_bits), return_inverse=True)[1]
        doc_freqs = unpack_column(totals.sort_by("bucket")["lengths"], np.float32)[0][
            inverse
        ]
        shingles = shingles.view(np.int64)
        profiles = [
            (
                _build_profile(shingles[start:end], doc_freqs[start:end], threshold)
                if doc_id.is_valid
                else {}
            )
            for doc_id, (start, end) in zip(shard["doc_id"], pairwise(bounds.tolist()))
        ]
        columns = [
            shard["doc_id"],
            np.diff(bounds),
            *pa.array(profiles, _PROFILE_TYPE).flatten(),
        ]
        return pa.table(columns, ["doc_id", "n_shingles", *_PROFILE_TYPE.names])

    totals = (
        shards.groupBy("shard")
        .applyInArrow(
            count_shard_shingles, "bucket long, shard long, keys binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(sum_bucket_counts, "bucket long, shard long, lengths binary")
    )
    return (
        shards.groupBy("shard")
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(build_shard_profiles, _PROFILE_SCHEMA)
    )


def _build_profile(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> dict:
    is_shared = doc_freqs > 1
    shared, size = shingles[is_shared], len(shingles)
    slack = len(shared) - math.ceil(threshold * size)
    if slack < 0 or size == 0:
        return {}
    return {
        "class_key": xxhash.xxh3_128_digest(shared, seed=size),
        "self_linked": len(shared) >= required_overlap(size, size, threshold),
        "least_shingle": shared[0],
        "shared": shared.tobytes(),
        "rarest": shared[np.argsort(doc_freqs[is_shared], kind="stable")[: slack + 1]],
    }


def _group_equivalence_classes(profiles: DataFrame) -> DataFrame:
    class_columns = "n_shingles", "least_shingle", "shared", "rarest"
    first_values = [first(name).alias(name) for name in class_columns]
    return (
        profiles.where(col("class_key").isNotNull())
        .groupBy("class_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("n_members"),
            *first_values,
        )
        .withColumn("n_shared", (octet_length("shared") / 8).cast("long"))
        .withColumn("class_no", monotonically_increasing_id())
    )
