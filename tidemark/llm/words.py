"""Vectorised tokenization and token hashing for batches of texts.

Tokens and shingles are compared by 64-bit hash. The collision probability for any two distinct
values is about 1 in 10^19.
"""

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.arrays import lengths_to_offsets, unpack_column

# SplitMix64 constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SPACE = 0x20

# Scripts written without spaces: Thai, Lao, Tibetan and Myanmar; Khmer; kana and Bopomofo;
# Han and Yi; compatibility ideographs; half-width kana.
_UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x10A0),
    range(0x1780, 0x1800),
    range(0x3040, 0x3130),
    range(0x3400, 0xA4D0),
    range(0xF900, 0xFB00),
    range(0xFF61, 0xFFA0),
)
_FULL_WIDTH_RANGE = range(0xFF01, 0xFF61)
_LETTER, _MARK, _SIGN = 1, 2, 3


def _build_unspaced_char_classes() -> np.ndarray:
    """Map each code point below 2^16 to its character class in unspaced text, or 0 if none."""
    char_classes = np.zeros(1 << 16, np.uint8)
    for block in (*_UNSPACED_SCRIPT_RANGES, _FULL_WIDTH_RANGE):
        for code_point in block:
            category = unicodedata.category(chr(code_point))[0]
            if category in "PS":
                char_classes[code_point] = _SIGN
            elif category == "M":
                char_classes[code_point] = _MARK
            elif category == "L" and block != _FULL_WIDTH_RANGE:
                char_classes[code_point] = _LETTER
    return char_classes


_UNSPACED_CHAR_CLASSES = _build_unspaced_char_classes()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each range as a uint64. `data` must be padded."""
    unaligned_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch's tokens as byte ranges of `data`; `bounds` holds the token offsets of each text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each token in eight-byte chunks, using xxHash for tokens over 32 bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(read_uint64_prefixes(self.data, self.starts, lengths))
        hashes += lengths.view(np.uint64) * HASH_MULTIPLIER
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[pending] - offset
            chunks = read_uint64_prefixes(
                self.data, self.starts[pending] + offset, remaining
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index, start in zip(pending, self.starts[pending]):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[index]]
            )
        return hashes

    def n_characters(self) -> np.ndarray:
        """Count the code points in each text's tokens."""
        char_offsets = lengths_to_offsets((self.data & 0xC0) != 0x80)
        return np.diff(
            lengths_to_offsets(char_offsets[self.ends] - char_offsets[self.starts])[
                self.bounds
            ]
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.text_starts, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets from the start of their text."""
        text_starts = self.text_starts[self.text_of(positions)]
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - n_continuations


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    data, text_starts = _to_padded_buffer(pc.ascii_lower(texts))
    return _tokens_from_mask(
        data, text_starts, (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercased runs of letters and digits in any script."""
    data, text_starts = _to_padded_buffer(pc.utf8_lower(texts))
    return _tokens_from_mask(data, text_starts, _word_byte_mask(data))


def tokenize_multilingual(texts: pa.Array) -> TokenizedBatch:
    """Like `tokenize_alphanumeric`, but split unspaced scripts into letters with their marks."""
    data, text_starts = _to_padded_buffer(pc.utf8_lower(texts))
    in_token = _word_byte_mask(data)
    lead_positions = np.flatnonzero(data >= 0xE0)
    byte1, byte2, byte3 = (data[lead_positions + n].astype(np.int64) for n in range(3))
    char_classes = _UNSPACED_CHAR_CLASSES[
        (byte1 & 0x0F) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
    ] * (byte1 < 0xF0)
    # Supplementary ideographs (U+20000 to U+3FFFF) take four bytes in UTF-8.
    is_letter = (char_classes == _LETTER) | (byte1 == 0xF0) & (byte2 >= 0xA0)
    in_token[lead_positions[char_classes == _SIGN, None] + np.arange(3)] = False
    is_boundary = np.zeros(len(data), bool)
    is_boundary[
        (lead_positions + 3 + (byte1 >= 0xF0))[is_letter | (char_classes == _MARK)]
    ] = True
    is_boundary[lead_positions[char_classes == _MARK]] = False
    is_boundary[lead_positions[is_letter]] = True
    is_boundary[1:] |= in_token[1:] != in_token[:-1]
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[in_token[boundaries]]
    ends = boundaries[in_token[boundaries - 1]]
    return TokenizedBatch(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    in_token = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation, E3 80 for CJK punctuation.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data | 1) == 0xE3)
    punctuation = punctuation[data[punctuation + 1] == 0x80]
    in_token[
        np.concatenate(
            (symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2)
        )
    ] = False
    return in_token


def tokenize_by_alphabet(texts: pa.Array, alphabet: str) -> TokenizedBatch:
    """Split texts into runs of `alphabet` characters (ASCII, no space), preserving case."""
    data, text_starts = _to_padded_buffer(texts)
    in_alphabet = bytes(chr(byte) in alphabet for byte in range(256))
    return _tokens_from_mask(
        data, text_starts, np.frombuffer(data.tobytes().translate(in_alphabet), bool)
    )


def _to_padded_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a space before each, padding the end so eight-byte reads are safe."""
    data, bounds = unpack_column(
        pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
    )
    return np.concatenate((data, np.full(8, _SPACE, np.uint8))), bounds + 1


def _tokens_from_mask(
    data: np.ndarray, text_starts: np.ndarray, in_token: np.ndarray
) -> TokenizedBatch:
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedBatch(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def window_hashes(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Combine the token hashes at the ascending `offsets` within each full sliding window."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + n_windows]
        combined *= HASH_MULTIPLIER
    return combined


def shingle_sets(tokens: TokenizedBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-token shingles.

    A text with at least one but fewer than `size` tokens is padded to a single shingle.
    """
    counts = np.diff(tokens.bounds)
    padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    hashes = np.insert(tokens.hashes(), np.repeat(tokens.bounds[1:], padding), 0)
    windows = window_hashes(hashes, list(range(size)))
    cross_text = (
        lengths_to_offsets(counts + padding)[:, None] - np.arange(1, size)
    ).ravel()
    windows = np.delete(
        windows, cross_text[(cross_text >= 0) & (cross_text < len(windows))]
    )
    return distinct_per_row(
        windows, lengths_to_offsets(np.maximum(counts + padding - size + 1, 0))
    )


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row of a ragged array in place and return the deduplicated values and bounds."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[bounds] = False
    return values[~is_duplicate[:-1]], bounds - np.searchsorted(
        np.flatnonzero(is_duplicate), bounds
    )
