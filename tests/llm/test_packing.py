"""Test splitting documents into pieces and bin-packing them into sequences."""

import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    checksum,
    documents,
    generate_words,
    token_ids,
)
from tests.support import create_df, in_order, collect_sorted_rows
from tidemark.llm import queries
from tidemark.llm.packing import (
    OpenBins,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tidemark.llm.tokenizing import resolve_tokenizer_path


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_open_bins_follow_bounded_best_fit(lengths, max_open):
    bins, loads = OpenBins(20, max_open), []
    for new_bin_id, length in enumerate(lengths):
        expected = max((load for load in loads if load + length <= 20), default=0)
        if expected:
            loads.remove(expected)
        elif len(loads) == max_open and length < 20:
            loads.remove(max(loads))
        if expected + length < 20:
            loads.append(expected + length)
        assert bins.place(length, new_bin_id)[1] == expected


def _expected_pieces(doc_id, text, capacity: int) -> list[tuple]:
    ids = token_ids(text, 2)
    starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
    ends = [*starts[1:], len(ids)]
    return [
        (doc_id, n, start, end - start, ids[start:end])
        for n, (start, end) in enumerate(zip(starts, ends))
    ]


def _count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_split_pack_and_assemble_is_lossless_for_edge_case_documents(spark):
    exact_fit = "a" + " a" * 30
    one_over = "a" + " a" * 31
    texts = [
        *EDGE_CASE_TEXTS,
        exact_fit,
        one_over,
        *(" ".join(generate_words(n, n % 23)) for n in range(200)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    pieces_df = split_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(), capacity=32, end_id=2
    )
    packed_df = pack_pieces(pieces_df, capacity=32, open_bins=4)
    expected = [
        (*p[:4], as_bytes(p[4])) for row in rows for p in _expected_pieces(*row, 32)
    ]
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == in_order(expected)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == _count_gapless_sequences(packed_df, 32)
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved(spark):
    rows = [(length, "kept", "kept", "replaced") for length in (None, 0, 3, 8, 9)]
    pieces_df = create_df(
        spark, rows, "length bigint, serial string, row string, offset string"
    )
    packed_df = pack_pieces(pieces_df, capacity=8)
    assert [
        offset for _, offset in collect_sorted_rows(packed_df, "length", "offset")
    ] == [None, None, 0, 0, None]
    assert set(collect_sorted_rows(packed_df, "serial", "row")) == {("kept", "kept")}
    assert pack_pieces(
        queries.training_pieces(documents(spark, [])), capacity=8
    ).isEmpty()


def test_corpus_packing_is_near_optimal(spark, corpus_dir, corpus_texts):
    packed_df = queries.packed_pieces(spark, corpus_dir)
    pieces = [
        piece for row in corpus_texts.items() for piece in _expected_pieces(*row, 1024)
    ]
    columns = "doc_id", "piece", "start", "length", "ids_crc32"
    assert collect_sorted_rows(packed_df, *columns) == [
        (*piece[:4], checksum(piece[4])) for piece in pieces
    ]
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 1024)
    assert _count_gapless_sequences(packed_df, 1024) <= 1.02 * min_sequences
