"""Detect benchmark passages in training text, allowing for word substitutions.

A *spaced seed* (Ma, Tromp and Li, 2002) hashes only the words at a mask's 1 positions, so it
tolerates substitutions at the 0 positions. Both sides are hashed at every position with every mask
and joined on the hash. Each seed row carries its surrounding words, so candidates are verified
without joining back to the text. A Bloom filter of the benchmark seeds removes nearly all
non-matching training seeds before the shuffle. An item too short for the masks gets a single seed
covering all of its words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    shiftright,
    size,
    struct,
    zeroifnull,
)

from tidemark.llm.arrays import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    split_batches,
    unpack_column,
)
from tidemark.llm.corpus import drop_documents, select_id_and_text, stage
from tidemark.llm.words import (
    HASH_MULTIPLIER,
    TokenizedBatch,
    tokenize_multilingual,
    window_hashes,
)
from tidemark.operators.skew import skew_join_aggregate

# The Bloom filter is capped at 2^26 slots. A larger benchmark only raises the false positive rate.
_MAX_SLOT_BITS = 26
_SLOTS_PER_SEED = 256
_SLOT_SHIFTS = (38, 12)

# Padding for context positions outside the text. Word hashes in a context are always at least 2.
_OFF_DOCUMENT, _OFF_ITEM = 0, 1

_SEEDS_PER_BATCH = 20_000

_DOCUMENT_POSITION_COLUMNS = ("doc_id", "doc_at", "doc_context")
_ITEM_POSITION_COLUMNS = ("item_id", "item_at", "item_words", "item_context")


@dataclass(frozen=True)
class MatchConfig:
    """Overlap criteria: `window` consecutive words of an item, with at most a quarter substituted.

    An item shorter than `window` is treated as one window. An item with fewer than `min_words`
    words must match exactly and in full, and is skipped as too generic if its words total fewer
    than `min_characters` characters; `find_short_items` lists the skipped items. In scripts without
    spaces, each letter counts as a word. The tolerance is lowered wherever `masks` cannot guarantee
    a seed hit, so there are no false negatives. The default masks allow 4 substitutions in 16 words.
    """

    masks: tuple[str, ...] = ("101111", "11010011", "10101000011")
    window: int = 16
    min_words: int = 8
    min_characters: int = 24

    def tolerance(self, length: int) -> int:
        """Return the substitutions allowed in `length` words, or -1 if too short for the masks."""
        if length < self.min_words:
            return -1
        shifted_masks = [
            int(mask[::-1], 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        for n_edits in range(length // 4 + 1):
            for edit_bits in map(
                sum, combinations([1 << pos for pos in range(length)], n_edits)
            ):
                if all(mask & edit_bits for mask in shifted_masks):
                    return n_edits - 1
        return length // 4

    @property
    def tolerances(self) -> np.ndarray:
        """The `tolerance` of every length from 0 to `window`."""
        return np.array([self.tolerance(length) for length in range(self.window + 1)])

    @property
    def context(self) -> np.ndarray:
        """Word offsets, relative to a seed's start, that a window containing the seed can cover."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find every overlap between a document and an item of `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `item_id`, `doc_start`, `item_start`, `length`, `n_matched` and `item_words`,
    with positions and lengths in words. Case and punctuation are ignored, and words truncated at a
    document boundary count as substitutions. Null and empty texts never match. Duplicate rows in
    either table count once, and rows without an id are reported under a null id.
    """
    doc_seeds, item_seeds = _build_seed_tables(docs, benchmark, matching)
    matched = array_distinct(flatten(collect_set("matched")))
    first = array_min("matched")
    last = array_max("matched")
    return (
        _verify(doc_seeds.join(item_seeds, "seed"), matching)
        .groupBy("doc_id", "item_id", "shift", "item_words")
        .agg(matched.alias("matched"))
        .select(
            "doc_id",
            "item_id",
            (first + col("shift")).alias("doc_start"),
            first.alias("item_start"),
            (last - first + 1).alias("length"),
            size("matched").cast("long").alias("n_matched"),
            "item_words",
        )
    )


def contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the `contaminated` flag, matched item count and worst overlap for each row of `docs`.

    `coverage` is the highest fraction of an item's words matched by one overlap, and `item_id` is
    that item, with ties going to the lowest id. Rows with the same id get the same result; rows
    with a null id are never flagged.
    """
    sort_key = struct((-col("n_matched") / col("item_words")).alias("lack"), "item_id")
    doc_stats = overlaps.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(sort_key).alias("worst"),
    )
    return skew_join_aggregate(
        docs.select("doc_id"), doc_stats, "doc_id", "left"
    ).select(
        "doc_id",
        col("worst").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull(-col("worst.lack")).alias("coverage"),
        "worst.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `contamination_report` would flag, preserving all columns.

    One overlap is enough to flag a document, so the first pass checks only one item per seed. Only
    documents that are still unflagged are joined with the remaining items. A text containing
    instructions shared by thousands of items therefore costs no more than one matching a single item.
    """
    doc_seeds, item_seeds = _build_seed_tables(docs, benchmark, matching)
    item_position = struct(*_ITEM_POSITION_COLUMNS)
    seed_stats = item_seeds.groupBy("seed").agg(
        F.min(item_position).alias("first"), count("*").alias("n")
    )
    first_hits = skew_join_aggregate(
        doc_seeds, seed_stats.select("seed", "first.*"), "seed"
    )
    flagged_ids = stage(_verify(first_hits, matching).select("doc_id").distinct())

    shared_seeds = seed_stats.where(col("n") > 1).select("seed")
    remaining_seeds = skew_join_aggregate(doc_seeds, shared_seeds, "seed").join(
        flagged_ids, "doc_id", "left_anti"
    )
    second_pass_ids = _verify(
        remaining_seeds.join(item_seeds, "seed"), matching
    ).select("doc_id")
    return drop_documents(docs, flagged_ids.union(second_pass_ids))


def find_short_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the `item_id` and `text` of items too short to match. Null text counts as empty."""
    is_short = matching.tolerances < 0

    def filter_short_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_multilingual(batch["text"])
            has_few_words = is_short.take(np.diff(words.bounds), mode="clip")
            yield batch.filter(
                has_few_words & (words.n_characters() < matching.min_characters)
            )

    return select_id_and_text(benchmark, "item_id").mapInArrow(
        filter_short_items, "item_id long, text string"
    )


def _build_seed_tables(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document seeds that pass the benchmark's Bloom filter, and all benchmark seeds."""
    short_lengths = [
        length for length in np.flatnonzero(matching.tolerances < 0).tolist() if length
    ]
    item_seeds = stage(
        _extract_seeds(
            select_id_and_text(benchmark, "item_id").distinct(),
            matching,
            short_lengths,
            _OFF_ITEM,
        )
    )
    length_rows = (
        item_seeds.select("n_words")
        .where(col("n_words").isin(short_lengths))
        .distinct()
        .collect()
    )
    item_lengths = sorted(length for (length,) in length_rows)
    seeds = _extract_seeds(
        select_id_and_text(docs),
        matching,
        item_lengths,
        _OFF_DOCUMENT,
        _build_bloom_filter(item_seeds),
    )
    # Materialize before verification; otherwise each task would keep two Python workers alive.
    doc_seeds = stage(seeds.drop("n_words"))
    return doc_seeds.toDF("seed", *_DOCUMENT_POSITION_COLUMNS), item_seeds.toDF(
        "seed", *_ITEM_POSITION_COLUMNS
    )


def _extract_seeds(
    texts: DataFrame,
    matching: MatchConfig,
    short_lengths: Sequence[int],
    pad_value: int,
    bloom_filter: np.ndarray | None = None,
) -> DataFrame:
    """Return each seed that passes `bloom_filter`, with its text id, position, word count and context.

    Each of `short_lengths` adds a contiguous mask that matches whole items of that word count.
    """
    # Contiguous masks get negative ids.
    masks = [
        *enumerate(matching.masks),
        *((-length, "1" * length) for length in short_lengths),
    ]
    is_short = matching.tolerances < 0

    def mask_applies(words: TokenizedBatch, mask_id: int) -> np.ndarray:
        """Return a boolean array marking the texts that need seeds from this mask."""
        n_words = np.diff(words.bounds)
        if pad_value == _OFF_DOCUMENT:
            return n_words > 0
        if mask_id >= 0:
            return ~is_short.take(n_words, mode="clip")
        return (n_words == -mask_id) & (words.n_characters() >= matching.min_characters)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = (
            None
            if bloom_filter is None
            else np.unpackbits(bloom_filter, bitorder="little").view(bool)
        )
        for batch in split_batches(batches):
            words = tokenize_multilingual(batch["text"])
            hashes = words.hashes()
            for mask_id, mask in masks:
                is_eligible = mask_applies(words, mask_id)
                seeds = window_hashes(
                    hashes, [i for i, bit in enumerate(mask) if bit == "1"]
                )
                seeds ^= np.uint64(mask_id * int(HASH_MULTIPLIER) % (1 << 64))
                seeds = seeds.view(np.int64)
                candidates = (
                    np.arange(len(seeds))
                    if slots is None
                    else _probe_bloom_filter(seeds, slots)
                )
                for start in range(0, len(candidates), _SEEDS_PER_BATCH):
                    positions = candidates[start : start + _SEEDS_PER_BATCH]
                    text_idx = words.text_of(words.starts[positions])
                    text_start = words.bounds[text_idx]
                    text_end = words.bounds[text_idx + 1]
                    context_idx = positions[:, None] + matching.context
                    context = (
                        hashes.take(context_idx, mode="clip").astype(np.uint32) | 2
                    )
                    context[
                        (context_idx < text_start[:, None])
                        | (context_idx >= text_end[:, None])
                    ] = pad_value
                    columns = {
                        "seed": seeds[positions],
                        "id": batch[0].take(text_idx),
                        "at": positions - text_start,
                        "n_words": text_end - text_start,
                        "context": as_binary(
                            context,
                            np.arange(len(positions) + 1) * context_idx.shape[1],
                        ),
                    }
                    yield pa.record_batch(columns).filter(
                        (positions + len(mask) <= text_end) & is_eligible[text_idx]
                    )

    return texts.mapInArrow(
        hash_texts, "seed long, id long, at long, n_words long, context binary"
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter of the seeds and return it as packed bits."""
    n_slots = 1 << min(
        ((item_seeds.count() + 1) * _SLOTS_PER_SEED).bit_length() - 1, _MAX_SLOT_BITS
    )
    slots = [
        shiftright("seed", shift).bitwiseAND(n_slots - 1) for shift in _SLOT_SHIFTS
    ]
    nonzero_words = (
        item_seeds.select(explode(array(*slots)).alias("slot"))
        .groupBy(shiftright("slot", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_slots // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    first_shift, second_shift = _SLOT_SHIFTS
    candidates = np.flatnonzero(slots.take(seeds >> first_shift & len(slots) - 1))
    return candidates[slots.take(seeds[candidates] >> second_shift & len(slots) - 1)]


def _verify(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """Keep hits near a window within tolerance, listing the `matched` item positions in such windows."""
    min_matches = np.arange(matching.window + 1) - np.maximum(matching.tolerances, 0)
    offsets = matching.context
    context_idx = np.arange(len(offsets))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_context, _ = unpack_column(batch["doc_context"], np.uint32)
            item_context, _ = unpack_column(batch["item_context"], np.uint32)
            is_equal = (doc_context == item_context).reshape(-1, len(offsets))
            seed_pos = batch["item_at"].to_numpy()
            item_words = batch["item_words"].to_numpy()
            window = np.minimum(item_words, matching.window)[:, None]
            word_pos = seed_pos[:, None] + offsets
            is_match_start = (
                (word_pos >= 0)
                & (word_pos + window <= item_words[:, None])
                & (
                    _count_between(is_equal, context_idx[None], context_idx + window)
                    >= min_matches[window]
                )
            )
            is_covered = (
                _count_between(
                    is_match_start, context_idx + 1 - window, context_idx[None] + 1
                )
                > 0
            )
            is_matched = is_equal & is_covered
            columns = {
                "doc_id": batch["doc_id"],
                "item_id": batch["item_id"],
                "shift": batch["doc_at"].to_numpy() - seed_pos,
                "item_words": item_words,
                "matched": as_lists(
                    word_pos[is_matched], lengths_to_offsets(is_matched.sum(axis=1))
                ),
            }
            yield pa.record_batch(columns).filter(is_matched.any(axis=1))

    return hits.drop("seed").mapInArrow(
        verify_batches,
        "doc_id long, item_id long, shift long, item_words long, matched array<long>",
    )


def _count_between(
    flags: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the set `flags` in each half-open range [`starts`, `ends`), row by row."""
    prefix_sums = np.pad(np.cumsum(flags, axis=1, dtype=np.int16), ((0, 0), (1, 0)))
    start_sums, end_sums = (
        np.take_along_axis(prefix_sums, np.clip(idx, 0, flags.shape[1]), axis=1)
        for idx in (starts, ends)
    )
    return end_sums - start_sums
