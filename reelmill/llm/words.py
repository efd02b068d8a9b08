"""Vectorized splitting of UTF-8 texts into hashed words and n-grams, without a Python object per word."""

from collections.abc import Iterator, Sequence

import numpy as np

from reelmill.llm.arrays import GOLDEN_RATIO_64, hash_ranges, offsets, mix64

WHITESPACE = b" \t\n\v\f\r"

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and separators to 0.
NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data[starts[i]:ends[i]]`` is word i. Text t starts at byte ``text_starts[t]`` and has ``counts[t]``
    words, starting at word ``bounds[t]``. If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        word_byte_table: bytes = NON_WHITESPACE_TABLE,
        lower: bool = False,
    ):
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if lower else joined
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def words_left(self) -> np.ndarray:
        """For each word, return the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def ngrams(self, lengths: Sequence[int]) -> Iterator[np.ndarray]:
        """For each n in the ascending ``lengths``, yield the hashes of the n-grams starting at every word.

        N-grams are truncated at the end of their text, and a truncated n-gram never matches a complete one.
        """
        word_hashes = hash_ranges(self.data, self.starts, self.ends)
        rolling_hashes = np.zeros(len(self), np.uint64)
        next_hashes = word_hashes
        last_word_indices = self.bounds[1:][self.counts > 0] - 1
        for length in range(1, max(lengths, default=0) + 1):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += next_hashes
            if length in lengths:
                yield mix64(rolling_hashes)
            next_hashes = np.roll(next_hashes, -1)
            next_hashes[last_word_indices] = 0

    def phrase(self, first: int, count: int) -> bytes:
        """Return ``count`` words starting at word index ``first``, joined by single spaces."""
        ranges = zip(
            self.starts[first : first + count].tolist(),
            self.ends[first : first + count].tolist(),
        )
        return b" ".join([self.data[start:end] for start, end in ranges])


def remove_byte_ranges(text: bytes, ranges: Sequence[Sequence[int]]) -> bytes:
    """Remove the given byte ranges from the text. The ranges must be sorted and non-overlapping."""
    boundaries = [0, *[offset for span in ranges for offset in span], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
