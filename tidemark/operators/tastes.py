"""Cluster-based collaborative filtering that scales linearly with the number of views.

Users are grouped into clusters (the `taste` column), each a distribution over items smoothed
towards global popularity (a mixture of multinomials, fitted by hard EM). Each user is recommended
their cluster's top-ranked unseen items. No item-item or user-user pairs are generated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tidemark.operators.ordering import running, top_n_per_group
from tidemark.operators.skew import skew_join_aggregate
from tidemark.workspace import materialize

# Weight of the global popularity prior in each cluster, as a pseudo-count of views.
_PRIOR_VIEWS = 200.0

# Candidates are generated in chunks of this size to distribute a single user's across tasks.
_RUN_LENGTH = 10_000

# Tied items are hashed into buckets of at most about this many items, each ranked separately.
_STRETCH_ITEMS, _LEAST_STRETCHES = 100_000, 16


def recommend(
    views: DataFrame, top_n: int, num_clusters: int = 24, num_iterations: int = 2
) -> DataFrame:
    """Return each user's top unseen items, ranked in `place`, given rows of `user` and `item`.

    A user gets fewer than `top_n` items only if there are no more unseen items.
    """
    views = materialize(
        views.groupBy("user", "item").agg(log1p(count("*")).alias("weight"))
    )
    popularity = materialize(
        views.groupBy("item")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "item",
            (_PRIOR_VIEWS * col("weight") / views.agg(F.sum("weight")).scalar()).alias(
                "prior"
            ),
        )
    )
    assignments = materialize(_init_clusters(views, popularity, num_clusters))
    for _ in range(num_iterations):
        assignments = materialize(_reassign_clusters(views, assignments, popularity))
    return _top_unseen_items(views, assignments, popularity, top_n)


def _init_clusters(
    views: DataFrame, popularity: DataFrame, num_clusters: int
) -> DataFrame:
    """Seed clusters with the most popular items and assign users to their most viewed seed."""
    seeds = popularity.orderBy(desc("prior"), "item").limit(num_clusters)
    top_seed = F.max(struct("weight", "prior", "item"))["item"]
    return (
        views.join(broadcast(seeds), "item")
        .groupBy("user")
        .agg(top_seed.alias("taste"))
    )


def _build_cluster_profiles(
    views: DataFrame, assignments: DataFrame, popularity: DataFrame
) -> DataFrame:
    return (
        views.join(assignments, "user")
        .groupBy("taste", "item")
        .agg(F.sum("weight").alias("liking"))
        .join(popularity, "item")
    )


def _reassign_clusters(
    views: DataFrame, assignments: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Assign each user to the most likely cluster, leaving their views out of its item weights."""
    profiles = materialize(_build_cluster_profiles(views, assignments, popularity))
    cluster_sizes = profiles.groupBy("taste").agg(F.sum("liking").alias("size"))
    user_activity = views.groupBy("user").agg(F.sum("weight").alias("activity"))
    own_weight = when(col("taste") == col("current"), col("weight")).otherwise(0)
    evidence = F.sum(col("weight") * log1p((col("liking") - own_weight) / col("prior")))
    log_likelihood = col("evidence") - col("activity") * log1p(
        col("size") / _PRIOR_VIEWS
    )
    return (
        views.join(assignments.toDF("user", "current"), "user", "left")
        .join(profiles, "item")
        .groupBy("user", "taste")
        .agg(evidence.alias("evidence"))
        .join(broadcast(cluster_sizes), "taste")
        .join(user_activity, "user")
        .groupBy("user")
        .agg(F.max(struct(F.round(log_likelihood, 6), "taste"))["taste"].alias("taste"))
    )


def _rank_items(
    item_scores: DataFrame, num_buckets: int, max_rank: Column
) -> DataFrame:
    """Rank each `list`'s items by descending score, pruning buckets past `max_rank` unsorted."""
    negated_score = -F.round(zeroifnull("liking") + col("prior"), 3)
    bucket = struct(
        negated_score.alias("grade"),
        pmod(F.hash("item"), lit(num_buckets)).alias("tie"),
    )
    entries = item_scores.select(
        struct(col("taste").alias("list"), bucket).alias("part"), "item"
    )
    offset = F.sum("count").over(Window.partitionBy("part.list").orderBy("part")) - col(
        "count"
    )
    bucket_offsets = entries.groupBy("part").count().withColumn("earlier", offset)
    entries = skew_join_aggregate(
        entries, bucket_offsets.where(col("earlier") < max_rank), "part", "left_semi"
    )
    order = struct("part", "item").alias("order")
    block = col("order.part")
    entries = entries.select("part.list", order, lit(1).alias("n"))
    ranked = running(
        entries, F.sum, "n", keys=["list"], order="order", block=block, name="rank"
    )
    return ranked.select("list", "rank", "order.item")


def _top_unseen_items(
    views: DataFrame, assignments: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Select unseen items by cluster rank, falling back to global popularity (the null `taste`).

    For a user who has viewed n items, only the first n + `top_n` of each ranking are needed.
    """
    search_depths = views.groupBy("user").agg((count("*") + top_n).alias("depth"))
    item_scores = _build_cluster_profiles(views, assignments, popularity).unionByName(
        popularity, allowMissingColumns=True
    )
    num_buckets = max(_LEAST_STRETCHES, popularity.count() // _STRETCH_ITEMS)
    ranked = _rank_items(
        item_scores, num_buckets, search_depths.agg(F.max("depth")).scalar()
    )

    chunk_end = least(col("run_start") + _RUN_LENGTH - 1, col("depth"))
    probes = (
        search_depths.join(assignments, "user", "left")
        .withColumn("taste", explode(array_distinct(array("taste", lit(None)))))
        .withColumn("run_start", explode(sequence(lit(1), "depth", lit(_RUN_LENGTH))))
        .repartition("user", "run_start")
        .select(
            "user", "taste", explode(sequence("run_start", chunk_end)).alias("probe")
        )
    )
    condition = col("taste").eqNullSafe(col("list")) & (col("probe") == col("rank"))
    candidates = (
        skew_join_aggregate(probes, ranked, condition)
        .groupBy("user", "item")
        .agg(
            F.min(when(col("list").isNotNull(), col("rank"))).alias("rank_in_taste"),
            F.min("rank").alias("rank"),
        )
        .join(views, ["user", "item"], "left_anti")
    )
    sort_order = [asc_nulls_last("rank_in_taste"), "rank"]
    return top_n_per_group(candidates, ["user"], sort_order, top_n).select(
        "user", "place", "item"
    )
