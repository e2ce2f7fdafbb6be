"""Tests for tokenization and for exact round trips through VByte encoding and token files."""

from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    checksum,
    documents,
    generate_words,
    token_ids,
)
from tests.support import collect_sorted_rows
from tidemark.llm import queries, vbyte
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import Encoder, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"aZé×ß中🌱1.,'s<\t\r\x00\x1c\x85\u00a0\u2003\u3000   \n\n",
    "'ll",
    "<|endoftext|>",
]


@cache
def _load_encoder_and_tokenizer(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
@example(["a\n\n ", "b\n\n", "\nc\n\n\nd"])
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = _load_encoder_and_tokenizer(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]


def test_vbyte_separates_control_and_data_bytes():
    control, data = vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255], np.uint32)
    )
    assert (control, data) == (bytes([0b11100100, 0]), bytes([*range(1, 11), 255]))
    with pytest.raises(ValueError, match="do not fit"):
        vbyte.decode(control, data[:-1], 5)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1])
    )
)
def test_vbyte_round_trip(values):
    assert (
        vbyte.decode(*vbyte.encode(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def _expected_stored_rows(rows, digest_fn) -> list[tuple]:
    ids = [token_ids(text, 0) for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(tokens), digest_fn(tokens))
        for row, offset, tokens in zip(rows, offsets, ids)
    ]


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(" ".join(generate_words(n, 200)) for n in range(100))]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(texts),
        (2**62, "last"),
    ]
    output_dir = tmp_path / "with space"
    docs = documents(spark, rows[::-1])
    write_token_files(
        docs,
        str(output_dir),
        resolve_tokenizer_path(),
        end_id=0,
        text_bytes_per_file=50_000,
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(output_dir))
    ) == _expected_stored_rows(rows, as_bytes)

    token_counts = np.bincount(
        [n for _, text in rows for n in token_ids(text, 0)], minlength=50_257
    )
    assert (
        np.diff(token_counts[np.fromfile(output_dir / "ranks.bin", "<u4")]) <= 0
    ).all()
    files = sorted(output_dir.glob("tokens-*.bin"))
    assert len(files) > 2
    assert sum(file.stat().st_size for file in files) < 1.5 * token_counts.sum()
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), resolve_tokenizer_path(), end_id=0)

    # Deliberately corrupt one file by truncating it.
    files[1].write_bytes(files[1].read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(
        documents(spark, []), f"{tmp_path}/out", resolve_tokenizer_path(), end_id=0
    )
    assert collect_sorted_rows(read_token_files(spark, f"{tmp_path}/out")) == []


def test_corpus_round_trip(spark, corpus_dir, corpus_texts):
    actual = collect_sorted_rows(queries.stored_token_digests(spark, corpus_dir))
    assert actual == _expected_stored_rows(corpus_texts.items(), checksum)
