"""Byte-aligned variable-length encoding of 32-bit integers, with separate control and data streams.

Each integer is stored in the data stream as its one to four low bytes, little-endian. A control byte stores the byte
lengths (minus one) of four integers in two bits each, lowest bits first. This is the Stream VByte layout of Lemire,
Kurz and Rupp (2018). Values can be located without reading the data, so decoding is a table lookup and a gather.

One call encodes many sequences. Each starts at a new control byte, so it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from reelmill.llm.arrays import offsets

# The four lengths encoded by each control byte, packed into one 32-bit integer.
LENGTH_TABLE = np.array(
    [[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)],
    np.uint8,
)
PACKED_LENGTH_TABLE = LENGTH_TABLE.view("<u4").ravel()

# Indexed by byte length: a bitmask of the stored bytes, and the same mask as four boolean flags.
VALUE_MASKS = np.array([2 ** (8 * length) - 1 for length in range(5)], "<u4")
USED_BYTE_FLAGS = VALUE_MASKS & 0x01010101


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode consecutive sequences with lengths ``counts``, returning a control and a data stream for each."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = sum((values >= 2**bits).view(np.uint8) for bits in (8, 16, 24))
    data = values.view(np.uint8).compress(
        USED_BYTE_FLAGS.take(length_codes + 1).view(bool)
    )
    padded_codes = np.zeros(4 * int(_count_control_bytes(counts).sum()), np.uint8)
    padded_codes[_non_padding_mask(counts)] = length_codes
    control = (
        padded_codes[::4]
        | padded_codes[1::4] << 2
        | padded_codes[2::4] << 4
        | padded_codes[3::4] << 6
    )
    data_offsets = offsets(length_codes + 1)[offsets(counts)]
    return to_binary_array(
        control, offsets(_count_control_bytes(counts))
    ), to_binary_array(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all sequences into one flat array. Raise ``ValueError`` if the streams don't match ``counts``."""
    (control_bytes, control_offsets), (data_bytes, data_offsets) = from_binary_array(
        control
    ), from_binary_array(data)
    if not np.array_equal(np.diff(control_offsets), _count_control_bytes(counts)):
        raise ValueError("a control stream doesn't fit its count")
    lengths = PACKED_LENGTH_TABLE.take(control_bytes).view(np.uint8)[
        _non_padding_mask(counts)
    ]
    value_offsets = offsets(lengths)
    if not np.array_equal(value_offsets[offsets(counts)], data_offsets):
        raise ValueError("a data stream doesn't fit its control stream")
    padded = np.concatenate([data_bytes, np.zeros(4, np.uint8)])
    uint32_windows = np.ndarray(len(data_bytes) + 1, "<u4", padded, strides=(1,))
    return uint32_windows.take(value_offsets[:-1]) & VALUE_MASKS.take(lengths)


def to_binary_array(values: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``value_offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer((value_offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(value_offsets) - 1, buffers)


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow binary array, which must not contain nulls."""
    array = array.cast(pa.binary())
    _, offset_buffer, data_buffer = array.buffers()
    bounds = np.frombuffer(
        offset_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _count_control_bytes(counts: np.ndarray) -> np.ndarray:
    return (counts + 3) // 4


def _non_padding_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask over all length fields that excludes the padding in each sequence's last control byte."""
    return np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts, -counts % 4]).ravel(),
    )
