"""Shingle sets and their parity sketches.

Each shingle hash is XORed into one part of the sketch. A shingle in both sets affects both sketches equally, while a
shingle in only one set changes one part of that set's sketch. The Hamming distance between two sketches is therefore
at most the size of the sets' symmetric difference. This bound applies both to the 64-bit parts used as join keys and
to the one-bit parts used to prefilter pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from reelmill.llm.arrays import GOLDEN_RATIO_64, mix64, run_start_mask
from reelmill.llm.words import Words

# Chosen so that a sketch almost always has more non-empty parts than the maximum distance between similar sketches.
PARTS_PER_DIFFERENCE = 3
MIN_PART_BITS = 8

PREFILTER_BITS_PER_SHINGLE = 4


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` forms a single shingle.
    """
    words = Words(texts, lower=True)
    (shingles,) = words.ngrams([shingle_words])
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        doc_shingles = np.sort(
            shingles[start : min(end, max(start + 1, end - shingle_words + 1))]
        )
        sets.append(doc_shingles[run_start_mask(doc_shingles)])
    return sets


def unpack_set(packed: bytes) -> np.ndarray:
    """Deserialize a shingle set that was serialized with ``tobytes()``."""
    return np.frombuffer(packed, np.uint64)


class Sketch(NamedTuple):
    """A set's sketch for one size band: a join key per part, and the maximum number of keys a similar set may lack."""

    parts: np.ndarray
    max_distance: int


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold and the bounds derived from it. Size band b covers sets of 2**b to 2**(b+1) - 1 shingles."""

    shared: int
    out_of: int

    @classmethod
    def at_least(cls, threshold: float) -> "Similarity":
        """Represent the threshold as an exact fraction, so rounding errors cannot affect whether a pair matches."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two non-empty shingle sets meet the Jaccard threshold."""
        overlap = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return self.out_of * overlap >= self.shared * (len(left) + len(right) - overlap)

    def max_difference(self, smaller_size: int) -> int:
        """Return the maximum symmetric difference size of two similar sets, given the size of the smaller set."""
        return smaller_size * (self.out_of - self.shared) // self.shared

    def allows(self, difference: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check whether sets with combined size ``size_sum`` and this symmetric difference can meet the threshold."""
        return difference * (self.out_of + self.shared) <= size_sum * (
            self.out_of - self.shared
        )

    def sketches(self, shingles: np.ndarray) -> Iterator[Sketch]:
        """Yield a sketch for the set's own size band and for each lower band that could contain a similar set."""
        size = len(shingles)
        if not size:
            return
        min_match_size = -(-size * self.shared // self.out_of)
        for band in range(min_match_size.bit_length() - 1, size.bit_length()):
            band_max_size = 2 ** (band + 1) - 1
            part_bits = max(
                MIN_PART_BITS,
                (
                    PARTS_PER_DIFFERENCE * self.max_difference(band_max_size)
                ).bit_length(),
            )
            max_distance = self.max_difference(min(size, band_max_size))
            indices, values = _sketch_parts(
                shingles, part_bits, at_least=max_distance + 1
            )
            yield Sketch(
                mix64(values + (indices * 64 + band) * GOLDEN_RATIO_64), max_distance
            )


def _sketch_parts(
    shingles: np.ndarray, part_bits: int, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the non-empty parts.

    Empty parts match by chance, so they are only included as padding to reach ``at_least`` parts.
    """
    indices = shingles >> (64 - part_bits)
    run_starts = np.flatnonzero(run_start_mask(indices))
    indices = indices[run_starts]
    values = np.bitwise_xor.reduceat(shingles, run_starts)
    if len(indices) >= at_least:
        return indices, values
    empty_indices = np.setdiff1d(np.arange(at_least, dtype=np.uint64), indices)[
        : at_least - len(indices)
    ]
    return np.concatenate([indices, empty_indices]), np.concatenate(
        [values, np.zeros_like(empty_indices)]
    )


def bit_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of parity bits per set, all of the same width, packed into 64-bit integers."""
    width = 64 * (
        1 + PREFILTER_BITS_PER_SHINGLE * sum(map(len, sets)) // (64 * len(sets))
    )
    parities = (
        np.bincount((shingles % width).astype(np.int64), minlength=width) & 1
        for shingles in sets
    )
    return np.stack([np.packbits(bits) for bits in parities]).view(np.uint64)
