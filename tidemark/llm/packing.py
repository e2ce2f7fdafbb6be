"""Pack documents into fixed-length training sequences using bounded-space online best fit.

`split_into_pieces` tokenizes, `pack_pieces` assigns each piece to a sequence, and
`assemble_sequences` concatenates the token ids. The algorithm follows Csirik and Johnson, "Bounded
Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    parent_indices,
    split_batches,
)
from tidemark.llm.corpus import select_id_and_text, num_partitions_for, stage
from tidemark.llm.tokenizing import broadcast_encoder

# Bins still open when a task ends stay partly empty, so each task needs far more pieces than bins.
_WAVES_PER_TASK = 16


class OpenBins:
    """Tracks up to `max_open` open bins, indexed by a bitset of their remaining capacities."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = 0
        self._n_open = 0

    def place(self, length: int, new_bin_id: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it; return the bin id and the item's offset.

        If no bin fits, open one with id `new_bin_id`, closing the fullest bin if needed to stay
        within `max_open`.
        """
        if self._spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            if self._n_open == self._max_open and length < self._capacity:
                self._take_fullest(0)
            bin_id, free_space = new_bin_id, self._capacity
        if free_space > length:
            self._by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        eligible_bits = self._spaces >> min_space
        free_space = min_space + (eligible_bits & -eligible_bits).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._n_open -= 1
        return bin_id, free_space


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of up to `capacity` tokens.

    Returns the columns `doc_id`, `piece`, `start`, `length` and `ids`. Only documents longer than
    `capacity` are split: the first piece holds the remainder and the others are full. `ids` holds
    little-endian 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    All rows are processed, including duplicates and rows with a null id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, doc_offsets = encoder().encode(batch["text"], end_id)
            n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            piece_offsets = lengths_to_offsets(n_full + 1)
            doc_index = parent_indices(piece_offsets)
            piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
            length = np.where(piece_index == 0, remainder[doc_index] + 1, capacity)
            token_offsets = lengths_to_offsets(length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": token_offsets[:-1] - doc_offsets[doc_index],
                    "length": length,
                    "ids": as_binary(ids, token_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, *, capacity: int, open_bins: int = 4096
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` so that no sequence exceeds `capacity`.

    Rows need a `length` from 1 to `capacity`; any other row gets nulls. Existing `sequence_id` and
    `offset` columns are replaced, and other columns pass through. Full pieces skip the shuffle.
    Partial pieces are processed in waves of about `open_bins` pieces, each sorted longest first,
    so online best fit approximates offline best-fit decreasing with bounded memory.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    # Materialize the serial numbers so each task's input and order are deterministic on retry.
    numbered_df = stage(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            "length",
            monotonically_increasing_id().alias("serial"),
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            placements = map(
                bins.place, batch["length"].to_pylist(), batch["serial"].to_pylist()
            )
            bin_ids, offsets = np.array(list(placements), np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": bin_ids, "offset": offsets}
            )

    is_partial = col("length").between(1, capacity - 1).eqNullSafe(True)
    is_full = col("length") == capacity
    full_or_invalid_df = numbered_df.where(~is_partial).select(
        "row",
        when(is_full, col("serial")).alias("sequence_id"),
        when(is_full, 0).cast("long").alias("offset"),
    )
    partial_df = numbered_df.where(is_partial)
    n_waves = num_partitions_for(partial_df.count(), open_bins)
    packed_df = (
        partial_df.withColumn("wave", pmod(xxhash64("serial"), lit(n_waves)))
        .repartitionById(
            num_partitions_for(n_waves, _WAVES_PER_TASK), col("wave").cast("int")
        )
        .sortWithinPartitions("wave", desc("length"), "serial")
        .mapInArrow(pack_partition, full_or_invalid_df.schema)
    )
    return packed_df.union(full_or_invalid_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return `n_tokens`, concatenated `ids`, and piece `doc_ids` and `offsets` per `sequence_id`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
