"""Content-defined chunking: boundaries depend only on nearby bytes, so they shift with the content after an insertion.

A 16-bit rolling gear hash, ``hash = (hash << 1) + GEAR_TABLE[byte]``, covers the last 16 bytes of the text. A boundary
is placed wherever the hash is the minimum within ``radius`` bytes on either side. Unlike a zero-bit mask condition,
this rarely produces very small or very large chunks; the average size is ``2 * radius + 1`` bytes. All tied minima
become boundaries, so a repeated word produces identical chunks. Only a run of a single byte value is never split.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reelmill.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_ranges,
    offsets,
    mix64,
    run_start_mask,
)

GEAR_BITS = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)


class Chunks(NamedTuple):
    """The size and 64-bit digest of each chunk in a batch of texts, in order, and the chunk count per text."""

    sizes: np.ndarray
    digests: np.ndarray
    counts: np.ndarray


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash at every byte. Each iteration doubles the window by combining two adjacent ones."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    window = 1
    while window < GEAR_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def chunk_texts(texts: Sequence[bytes], radius: int) -> Chunks:
    """Split each text into chunks, independently of the other texts in the batch. An empty text has no chunks."""
    padding = bytes(radius + GEAR_BITS)
    data = padding.join([b"", *texts, b""])
    lengths = np.array([len(text) for text in texts], np.int64)
    text_starts = offsets(lengths + len(padding))[:-1] + len(padding)

    hashes = gear_hashes(data)
    minima = _window_minima(hashes, radius)
    centers = hashes[radius:-radius]
    is_chunk_start = np.zeros(len(data), bool)
    is_chunk_start[radius:-radius] = centers <= np.minimum(
        minima[: len(centers)], minima[radius + 1 :]
    )
    is_chunk_start &= run_start_mask(hashes)
    is_chunk_start[: len(padding)] = False
    is_chunk_start[text_starts] = True

    starts = np.flatnonzero(is_chunk_start)
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), (text_starts + lengths)[text_indices]
    )
    in_text = starts < ends
    starts, ends = starts[in_text], ends[in_text]
    return Chunks(
        ends - starts,
        hash_ranges(data, starts, ends),
        np.bincount(text_indices[in_text], minlength=len(texts)),
    )


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
