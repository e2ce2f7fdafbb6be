"""Set similarity search using size-bounded blocks and prefix filtering.

The input is a table of *classes* (see `jaccard`). Classes are partitioned into blocks so that near
duplicates are usually colocated. A class is compared with another block only if they share one of
their `rarest` shingles, as any two similar sets must. Each block, and each candidate block pair,
is one bounded T-occurrence search. For every class with a link (a match), a search returns its
`n_links` in that search and a `target` it is connected to, so individual pairs are never emitted.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.arrays import unpack_column
from tidemark.llm.corpus import num_partitions_for, stage
from tidemark.llm.divide_skip import InvertedIndex
from tidemark.operators.graphs import connected_components
from tidemark.operators.skew import skew_join_aggregate
from tidemark.session import shuffle_partitions

# Fixed search cost per class, on top of its shingles. Limits the row count in blocks of short texts.
_ROW_WEIGHT = 500

# Number of a large component's blocks that outside classes probe first, and its growth per round.
_FIRST_HOSTS, _WIDENING = 2, 8

_CLASS_SUMMARY_COLUMNS = ("class_no", "n_shingles", "n_shared", "rarest")


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked `first_id` to the smallest ID (`root`) in its connected component."""
    edges = links.select(col("first_id").alias("source"), "target")
    return connected_components(edges).toDF("first_id", "root")


@dataclass(frozen=True)
class BlockSearch:
    classes: DataFrame
    threshold: Fraction
    block_shingles: int

    def every_link(self) -> DataFrame:
        """Find each link exactly once. The cost is quadratic in the size of a near-duplicate group."""
        blocked = self._place(self.classes, "least_shingle")
        postings = _build_short_posting_lists(blocked.withColumn("group", col("block")))
        return self._search(
            _local_block_assignments(blocked).union(
                _cross_block_assignments(self._meet(postings, postings))
            )
        )

    def spanning_links(self) -> DataFrame:
        """Find enough links to recover the connected components, even for huge near-duplicate groups.

        Blocks that share a shingle are first compared with a single hub block, which connects most
        of a group. Classes that are still disconnected are compared with more of the group's blocks
        each round, and finally with all candidates. Only a class that resembles a huge group without
        linking to it is compared with the entire group.
        """
        blocked = self._place(self.classes, "least_shingle")
        postings = _build_short_posting_lists(blocked.withColumn("group", col("block")))
        hubs = postings.groupBy("shingle").agg(
            F.min("group").alias("group"), count("*").alias("n")
        )
        hubs = stage(hubs.where(col("n") > 1))
        hub_postings = postings.join(hubs, ["shingle", "group"], "left_semi")
        candidates = self._meet(hub_postings, postings).union(
            self._meet(postings, hub_postings)
        )
        links = self._search(
            _local_block_assignments(blocked).union(
                _cross_block_assignments(candidates)
            )
        )

        unresolved_shingles = hubs.where(col("n") > 2)
        if unresolved_shingles.isEmpty():
            return links
        unresolved_postings = postings.join(unresolved_shingles, "shingle", "left_semi")
        unresolved_ids = unresolved_postings.select(
            explode("members").alias("class_no")
        ).distinct()
        class_summaries = stage(
            self.classes.select(*_CLASS_SUMMARY_COLUMNS, "first_id").join(
                unresolved_ids, "class_no"
            )
        )
        max_host_blocks, is_complete = _FIRST_HOSTS, False
        while not is_complete:
            grouped = class_summaries.join(
                find_component_roots(links), "first_id", "left"
            )
            grouped = grouped.withColumn("group", coalesce("root", "first_id"))
            candidates, is_complete = self._meet_the_rest(
                self._place(grouped, "group"), max_host_blocks
            )
            links = links.union(self._search(_cross_block_assignments(candidates)))
            max_host_blocks *= _WIDENING
        return links

    def _meet_the_rest(
        self, blocked: DataFrame, max_host_blocks: int
    ) -> tuple[DataFrame, bool]:
        """Generate candidates for the posting lists outside each shingle's largest group.

        Returns the candidates and a flag indicating whether they are exhaustive.
        """
        postings = host_postings = _build_short_posting_lists(blocked)
        largest_groups = stage(
            postings.groupBy("shingle").agg(
                max_by("group", size("members")).alias("group")
            )
        )
        remaining_postings = postings.join(
            largest_groups, ["shingle", "group"], "left_anti"
        )
        is_complete = blocked.where(
            col("part") >= max_host_blocks * _WIDENING
        ).isEmpty()
        if not is_complete:
            first_parts = postings.where(col("part") < max_host_blocks)
            host_postings = first_parts.join(
                largest_groups, ["shingle", "group"], "left_semi"
            )
        return (
            self._meet(remaining_postings, host_postings).union(
                self._meet(host_postings, remaining_postings)
            ),
            is_complete,
        )

    def _place(self, classes: DataFrame, key: str) -> DataFrame:
        """Assign each class a `block`. Small keys share blocks; hot keys are salted by `part`."""
        weight = col("weight")
        half_block = num_partitions_for(self.block_shingles, 2)
        key_weights = classes.groupBy(key).agg(
            F.sum(col("n_shared") + _ROW_WEIGHT).alias("weight")
        )
        n_blocks = num_partitions_for(
            key_weights.where(weight <= half_block).agg(F.sum(weight)).first()[0],
            half_block,
        )
        salt = pmod(xxhash64("class_no"), ceil(weight / self.block_shingles))
        block = when(weight > half_block, xxhash64(key, salt)).otherwise(
            pmod(xxhash64(key), lit(n_blocks))
        )
        weighted = skew_join_aggregate(classes, key_weights, key)
        return stage(
            weighted.select(
                *_CLASS_SUMMARY_COLUMNS, key, salt.alias("part"), block.alias("block")
            )
        )

    def _meet(self, probe_postings: DataFrame, host_postings: DataFrame) -> DataFrame:
        """Pair each probe posting list with the host blocks (`other`) where another group may match."""
        host_postings = host_postings.select(
            "shingle", struct("block", "group", "size", "reach").alias("host")
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        total_size = col("size") + col("host.size")
        may_match = (numerator + denominator) * least(
            "reach", "host.reach"
        ) >= numerator * total_size
        return (
            probe_postings.join(host_postings, "shingle")
            .where((col("group") != col("host.group")) & may_match)
            .select("members", "block", col("host.block").alias("other"))
        )

    def _search(self, assignments: DataFrame) -> DataFrame:
        threshold = self.threshold
        n_partitions = shuffle_partitions(assignments.sparkSession)
        block_pair = {
            "low": least("block", "other"),
            "high": greatest("block", "other"),
        }
        return stage(
            self.classes.select(
                "class_no", "first_id", "n_members", "n_shingles", "shared"
            )
            .join(assignments.withColumns(block_pair), "class_no")
            # The search is CPU-heavy for its input size, so AQE must not coalesce these partitions.
            .repartition(n_partitions, *block_pair)
            .groupBy(*block_pair)
            .applyInArrow(
                lambda rows: _search_block_pair(rows, threshold),
                "class_no long, first_id long, target long, n_links long",
            )
        )


def _build_short_posting_lists(blocked: DataFrame) -> DataFrame:
    """Collect `members`, minimum `size` and maximum `reach` per rare shingle, block and `group`.

    `reach` is the bound for positional filtering. If this is the rarest shingle two sets share,
    only later shingles can add to their overlap, so it cannot exceed either set's reach.
    """
    return stage(
        blocked.select("*", posexplode("rarest").alias("rank", "shingle"))
        .groupBy("shingle", "block", "part", "group")
        .agg(
            sort_array(collect_list("class_no")).alias("members"),
            F.min("n_shingles").alias("size"),
            F.max(col("n_shared") - col("rank")).alias("reach"),
        )
    )


def _local_block_assignments(blocked: DataFrame) -> DataFrame:
    return blocked.select("class_no", "block", col("block").alias("other"))


def _cross_block_assignments(candidates: DataFrame) -> DataFrame:
    """Return one row per class and candidate block, deduplicated across shared shingles."""
    return (
        candidates.groupBy("block", "other")
        .agg(array_distinct(flatten(collect_set("members"))).alias("members"))
        .select(explode("members").alias("class_no"), "block", "other")
    )


def _search_block_pair(rows: pa.Table, threshold: Fraction) -> pa.Table:
    rows = rows.sort_by([("block", "ascending"), ("first_id", "ascending")])
    block_ids = rows["block"].to_numpy()
    member_counts = rows["n_members"].to_numpy()
    index = InvertedIndex(
        *unpack_column(rows["shared"], np.int64), rows["n_shingles"].to_numpy()
    )
    n_host_rows = np.count_nonzero(block_ids == block_ids[0])
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    # Within one block, each class probes the preceding rows. With two, the second probes the first.
    for query in range(1 if n_host_rows == len(rows) else n_host_rows, len(rows)):
        matches = index.similar(query, min(query, n_host_rows), threshold)
        if len(matches):
            link_counts[query] += member_counts[matches].sum()
            link_counts[matches] += member_counts[query]
            is_matched_root = np.zeros(len(rows), bool)
            is_matched_root[roots[matches]] = True
            roots[is_matched_root[roots]] = query
    first_ids = rows["first_id"].to_numpy()
    min_ids = first_ids.copy()
    np.minimum.at(min_ids, roots, first_ids)
    result_columns = {
        "class_no": rows["class_no"],
        "first_id": first_ids,
        "target": min_ids[roots],
    }
    return pa.table({**result_columns, "n_links": link_counts}).filter(link_counts > 0)
