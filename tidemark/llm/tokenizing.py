"""Encode batches of text as token ids using a `tokenizers` vocabulary file."""

import codecs
import json
import os
import string
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemark.llm.arrays import as_binary, lengths_to_offsets, unpack_column
from tidemark.llm.words import HASH_MULTIPLIER, read_uint64_prefixes

ID_TYPE = np.dtype("<u4")

# Per-worker cache limits for fragments and token ids (about 100 MB in total).
_SLOT_BITS, _REMEMBERED_IDS = 21, 10_000_000
_KEY_BYTES = 15

# Matches a word of Latin letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+$"
_WORDS_PER_CALL = 64

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_ZERO_BYTE = _BYTE_TO_UNICODE[0]


def _byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _byte_mask(string.ascii_letters.encode())
_IS_VISIBLE = _byte_mask(range(0x21, 0x7F))
# UTF-8 sequences with lead byte 0xC3 are letters, except the multiplication and division signs.
_ENDS_LETTER = _byte_mask(set(range(0x80, 0xC0)) - {0x97, 0xB7})
# Every non-ASCII whitespace character starts with one of the lead bytes excluded here.
_STARTS_WORD = _IS_LETTER | _byte_mask(
    set(range(0xC2, 0xF5)) - {0xC2, 0xE1, 0xE2, 0xE3}
)


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _FragmentCache:
    """Direct-mapped cache of token ids for short text fragments.

    Each slot stores a fragment's exact bytes and the index of its token ids.
    """

    def __init__(self, tokenize: Callable[[pa.Array], pa.Array]):
        self._tokenize = tokenize
        self._slots = np.zeros((1 << _SLOT_BITS, 3), np.uint64)
        self._ids = np.empty(0, np.uint8)
        self._bounds = np.zeros(1, np.int64)
        self._count = 0

    def look_up(
        self, data: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for the fragments of `data` between `split_points`."""
        # A fragment has at most one token per byte, which bounds the space needed.
        if self._bounds[self._count] + ID_TYPE.itemsize * len(data) > len(self._ids):
            self._forget(room=_REMEMBERED_IDS + len(data))
        lengths = np.diff(split_points)
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        head = read_uint64_prefixes(padded, split_points[:-1], lengths)
        tail = np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        tail[long_indices] |= (
            read_uint64_prefixes(
                padded, split_points[long_indices] + 8, lengths[long_indices] - 8
            )
            << 8
        )
        slots = (
            (head * HASH_MULTIPLIER >> 32 ^ head ^ tail * HASH_MULTIPLIER)
            * HASH_MULTIPLIER
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        cached_head, cached_tail, entries = self._slots.take(slots, axis=0).T

        misses = np.flatnonzero((cached_head != head) | (cached_tail != tail))
        new_fragments = as_binary(data, split_points).take(misses).dictionary_encode()
        first_entry = self._add(
            *unpack_column(self._tokenize(new_fragments.dictionary.view(pa.string())))
        )
        entries[misses] = first_entry + new_fragments.indices.to_numpy()
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[cacheable]] = np.column_stack(
            (head[cacheable], tail[cacheable], entries[cacheable])
        )

        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._ids)]
        cached_ids = pa.Array.from_buffers(pa.large_binary(), self._count, buffers)
        return unpack_column(cached_ids.take(np.ascontiguousarray(entries)), ID_TYPE)

    def _add(self, id_bytes: np.ndarray, offsets: np.ndarray) -> int:
        first_entry = self._count
        used_bytes = self._bounds[self._count]
        self._ids[used_bytes : used_bytes + len(id_bytes)] = id_bytes
        self._bounds[first_entry : first_entry + len(offsets)] = used_bytes + offsets
        self._count += len(offsets) - 1
        return first_entry

    def _forget(self, room: int) -> None:
        self._slots = np.zeros(self._slots.shape, np.uint64)
        self._ids = np.empty(ID_TYPE.itemsize * room, np.uint8)
        self._bounds = np.zeros(room + 1, np.int64)
        self._count = 0


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    A byte-level tokenizer never merges across certain boundaries, such as the space after a word.
    Texts are split at those boundaries, and only cache misses are sent to the tokenizer. Other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._memo = (
            _FragmentCache(self._tokenize)
            if _splits_at_words(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending `end_id` to each text. Nulls count as empty."""
        if self._memo is None:
            ids, offsets = _encode_batch(
                self._tokenizer, texts.fill_null("").to_pylist()
            )
        else:
            data, text_offsets = unpack_column(texts)
            split_points = _find_safe_split_points(data, text_offsets)
            ids, fragment_offsets = self._memo.look_up(data, split_points)
            offsets = fragment_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(fragments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._merge(fragments.filter(is_plain))
        other_ids = as_binary(
            *_encode_batch(self._tokenizer, fragments.filter(~is_plain).to_pylist())
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode plain words with BPE merges only, batching calls with a zero-byte delimiter."""
        data, offsets = unpack_column(pc.binary_join_element_wise(words, "", "\0"))
        joined, _ = codecs.charmap_decode(data.tobytes(), "strict", _BYTE_TO_UNICODE)
        chunk_offsets = [*offsets[:-1:_WORDS_PER_CALL].tolist(), len(data)]
        ids, _ = _encode_batch(
            self._merger, [joined[start:end] for start, end in pairwise(chunk_offsets)]
        )
        word_ends = np.flatnonzero(ids == self._merger.token_to_id(_ZERO_BYTE))
        return as_binary(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
        list(map(len, ids))
    )


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a getter for the per-worker `Encoder`."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the fragment cache is reused too.
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def vocabulary_size(path: str) -> int:
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_self_contained, definition.get("added_tokens", ())))
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _ZERO_BYTE in token] == [_ZERO_BYTE]
    )


def _is_self_contained(added: dict) -> bool:
    """Check that an added token looks like `<|name|>`, so splitting cannot affect its matches."""
    content = added["content"]
    depends_on_context = added["lstrip"] or added["rstrip"] or added["single_word"]
    return (
        content[0] == "<"
        and content.strip("<|/>").isidentifier()
        and not depends_on_context
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and offsets where the byte-level pre-tokenizer always splits."""
    # Bytes below "/" are control characters, the space and common punctuation.
    candidates = np.flatnonzero(data[1:-1] < ord("/"))
    prev_byte, curr_byte, next_byte = (
        data[shift:].take(candidates) for shift in range(3)
    )
    is_safe = _IS_LETTER.take(prev_byte)
    remaining = np.flatnonzero(~is_safe)
    follows_visible = _IS_VISIBLE[prev_byte[remaining]]
    precedes_word = _STARTS_WORD[next_byte[remaining]]
    is_safe[remaining] = (
        (_ENDS_LETTER[prev_byte[remaining]] & (data[candidates[remaining] - 1] == 0xC3))
        | ((curr_byte[remaining] == ord(" ")) & (follows_visible | precedes_word))
        | ((curr_byte[remaining] == ord("\n")) & follows_visible)
    )
    newlines = np.flatnonzero(is_safe & (curr_byte == ord("\n")))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:][candidates] = is_safe
    is_split[candidates[newlines[_STARTS_WORD[next_byte[newlines]]]] + 2] = True
    # Don't split before a text's last byte: its lookahead byte belongs to the next text.
    is_split[text_offsets - 1] = False
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
