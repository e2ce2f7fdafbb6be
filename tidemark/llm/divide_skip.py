"""T-occurrence search over the posting lists of one block of sets.

Implements DivideSkip, from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). A set that appears in T of a query's posting lists must appear
in at least T - L of them once the L longest are excluded. Only the short lists are therefore merged,
and the few resulting candidates are looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from fractions import Fraction

import numpy as np

from tidemark.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from tidemark.llm.words import HASH_MULTIPLIER, mix64

# The paper's coefficient in L = T / (mu * log2(longest list) + 1).
_MU = 0.0085

# Number of set ids processed per heap iteration, to limit Python overhead on dense lists.
_STRIDE = 256

# Candidates that can no longer reach the required overlap are pruned after this many long lists.
_LISTS_PER_PROBE = 16


def required_overlap(size, other_size, threshold: Fraction):
    """Return the minimum intersection size for sets of these sizes to reach the Jaccard `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()
    return -(-numerator * (size + other_size) // (numerator + denominator))


class InvertedIndex:
    """Maps each element that occurs in multiple sets to a sorted posting list of set ids.

    Identical posting lists are deduplicated into one list, weighted by its number of elements.
    `sizes` holds the full set sizes; elements known to occur in only one set may be omitted.
    """

    def __init__(self, elements: np.ndarray, bounds: np.ndarray, sizes: np.ndarray):
        order = np.argsort(elements)
        set_ids = parent_indices(bounds)[order]
        list_offsets = run_offsets(elements[order])
        lengths = np.diff(list_offsets)
        signatures = np.add.reduceat(
            mix64(set_ids.view(np.uint64) + HASH_MULTIPLIER), list_offsets[:-1]
        )
        _, first_indices, counts = np.unique(
            signatures, return_index=True, return_counts=True
        )
        weights = np.zeros(len(lengths), np.int64)
        weights[first_indices] = counts
        keep_mask = (weights > 0) & (lengths > 1)

        self._sizes = sizes
        self._smallest = int(sizes.min())
        self._weights = weights[keep_mask]
        self._starts = lengths_to_offsets(lengths[keep_mask])
        list_ids = parent_indices(self._starts)
        # Store all lists in one sorted array so that a single call can search many of them.
        self._entries = np.sort(
            list_ids * len(sizes) + set_ids[np.repeat(keep_mask, lengths)]
        )
        self._members = self._entries - list_ids * len(sizes)
        self._lists_by_set = list_ids[np.argsort(self._members, kind="stable")]
        self._set_bounds = lengths_to_offsets(
            np.bincount(self._members, minlength=len(sizes))
        )

    def similar(self, query: int, id_limit: int, threshold: Fraction) -> np.ndarray:
        """Return the set ids below `id_limit` whose similarity to `query` is at least `threshold`."""
        size = int(self._sizes[query])
        min_overlap = max(
            math.ceil(threshold * size),
            required_overlap(size, self._smallest, threshold),
        )
        list_ids = self._lists_by_set[
            self._set_bounds[query] : self._set_bounds[query + 1]
        ]
        ends = np.searchsorted(self._entries, list_ids * len(self._sizes) + id_limit)
        lengths = ends - self._starts[list_ids]
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        list_ids = list_ids[longest_first]
        ends = ends[longest_first]
        cum_weights = lengths_to_offsets(self._weights[list_ids])
        if cum_weights[-1] < min_overlap:
            return np.empty(0, np.int64)

        max_long_weight = min(
            min_overlap / (_MU * math.log2(lengths.max()) + 1), min_overlap - 1
        )
        n_long = np.searchsorted(cum_weights, max_long_weight, "right") - 1
        candidates, overlaps = self._merge(
            list_ids[n_long:], ends[n_long:], min_overlap - cum_weights[n_long]
        )
        remaining_overlap = (
            required_overlap(size, self._sizes[candidates], threshold) - overlaps
        )
        return self._probe(list_ids[:n_long][::-1], candidates, remaining_overlap)

    def _merge(self, list_ids: np.ndarray, ends: np.ndarray, min_overlap: int):
        """Run MergeSkip; return the sets whose total list weight reaches `min_overlap`, and the totals."""
        members = memoryview(self._members)
        cursors = zip(
            self._starts[list_ids].tolist(),
            ends.tolist(),
            self._weights[list_ids].tolist(),
        )
        heap = [(members[pos], pos, end, weight) for pos, end, weight in cursors]
        heapq.heapify(heap)
        totals = np.zeros(len(self._sizes), np.int64)
        while True:
            popped, popped_weight = [], 0
            while heap and popped_weight < min_overlap:
                popped.append(heapq.heappop(heap))
                popped_weight += popped[-1][3]
            if popped_weight < min_overlap:
                break
            # Ids below the last popped head cannot reach `min_overlap`, so all popped lists skip to it.
            pivot = popped[-1][0]
            while heap and heap[0][0] < pivot + _STRIDE:
                popped.append(heapq.heappop(heap))
            for _, pos, end, weight in popped:
                pos = bisect_left(members, pivot, pos, end)
                next_pos = bisect_left(members, pivot + _STRIDE, pos, end)
                totals[self._members[pos:next_pos]] += weight
                if next_pos < end:
                    heapq.heappush(heap, (members[next_pos], next_pos, end, weight))
        candidates = np.flatnonzero(totals >= min_overlap)
        return candidates, totals[candidates]

    def _probe(
        self,
        list_ids: np.ndarray,
        candidates: np.ndarray,
        remaining_overlap: np.ndarray,
    ) -> np.ndarray:
        """Return the `candidates` whose total weight in the given lists reaches `remaining_overlap`."""
        slack = self._weights[list_ids].sum() - remaining_overlap
        for start in range(0, len(list_ids), _LISTS_PER_PROBE):
            candidates = candidates[slack >= 0]
            slack = slack[slack >= 0]
            if not len(candidates):
                break
            chunk = list_ids[start : start + _LISTS_PER_PROBE]
            search_keys = chunk[:, None] * len(self._sizes) + candidates
            nearest = self._entries.take(
                np.searchsorted(self._entries, search_keys), mode="clip"
            )
            slack = slack - self._weights[chunk] @ (nearest != search_keys)
        return candidates[slack >= 0]
