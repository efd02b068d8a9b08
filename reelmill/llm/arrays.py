"""Hashing and run-length helpers on numpy arrays, for use inside tasks."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Longer ranges are quicker to hash one by one than eight bytes at a time across the array.
SHORT_RANGE_BYTES = 96


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit numbers in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_FACTORS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_FACTORS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``. At least eight bytes must follow the last range."""
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    heads = eight_bytes_at[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    unfinished = np.flatnonzero((lengths > 8) & (lengths <= SHORT_RANGE_BYTES))
    done = 8
    while unfinished.size:
        left = lengths[unfinished] - done
        following = eight_bytes_at[starts[unfinished] + done] & LOW_BYTE_MASKS.take(
            left, mode="clip"
        )
        hashes[unfinished] = mix64(hashes[unfinished] ^ following)
        unfinished, done = unfinished[left > 8], done + 8

    for long in np.flatnonzero(lengths > SHORT_RANGE_BYTES):
        hashes[long] = xxhash.xxh3_64_intdigest(data[starts[long] : ends[long]])
    return hashes


def offsets(lengths) -> np.ndarray:
    """Where each of several consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags between each two consecutive bounds."""
    return np.diff(offsets(values)[bounds])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Flags the first value and each that differs from the one before."""
    flags = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=flags[1:])
    return flags


def run_lengths(first_of_run: np.ndarray) -> np.ndarray:
    """The length of each run, given the flags of ``starts_run``."""
    return np.diff(np.flatnonzero(first_of_run), append=len(first_of_run))


def true_ranges(flags: np.ndarray) -> np.ndarray:
    """The longest stretches of set flags, as rows of (start, end)."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)
