"""Variable-byte encoding of 32-bit integers, with lengths stored in a separate control stream.

The format follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four
little-endian *data* bytes. Each *control* byte stores `length - 1` for four values, two bits each,
with the first value in the least significant bits.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables by control byte: the four values' lengths, offsets, bit masks and total length.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_OFFSETS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_TOTAL_LENGTHS = _LENGTHS.sum(axis=1)
_BYTES_USED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit `values` and return the control bytes and data bytes."""
    padding = -len(values) % 4
    values = np.concatenate((values, np.zeros(padding, values.dtype))).astype(
        "<u4", copy=False
    )
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = values.view(np.uint8).compress(_BYTES_USED.take(control, axis=0).ravel())
    return control.tobytes(), data[: len(data) - padding].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` values from the output of `encode`, by table lookup on the control bytes."""
    codes = np.frombuffer(control, np.uint8)
    group_lengths = _TOTAL_LENGTHS[codes]
    starts = _OFFSETS.take(codes, axis=0)
    starts += (np.cumsum(group_lengths) - group_lengths)[:, None]
    if group_lengths.sum() != len(data) + -count % 4 or len(codes) != control_size(
        count
    ):
        raise ValueError("control and data bytes do not fit together")
    unaligned_view = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))
    return (
        unaligned_view[starts.ravel()[:count]]
        & _MASKS.take(codes, axis=0).ravel()[:count]
    )
