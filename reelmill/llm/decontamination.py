"""Detect benchmark contamination in training documents and remove the matching spans or documents.

The benchmark's windows (word n-grams) are broadcast as a hash set. Each document window is looked up by hash, and
candidate matches are verified against the benchmark's words. The corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores
punctuation, whitespace and case.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import true_ranges
from reelmill.llm.frames import (
    as_bytes,
    cache_per_worker,
    estimate_row_bytes,
    text_udf,
    unique_column_name,
)
from reelmill.llm.words import ALPHANUMERIC_TABLE, Words, remove_byte_ranges
from reelmill.scratch import checkpoint_table

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many of its words matches the benchmark.
WORDS_PER_HIT = 20

# Larger benchmarks are broadcast in shards of about this size, with one pass over the corpus per shard.
PORTION_BYTES = 2**24

# Bits per window in the bitmap prefilter, which rejects almost all lookups early.
SLOTS_PER_WINDOW = 32

FOUND = "n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``; a non-empty item shorter than a window counts as one window. A word
    is a hit if it falls within a matching window. ``spans`` holds the byte ranges of consecutive hits, and
    ``item_ids`` the distinct matching ids as sorted strings; an item with a null id matches but is not listed.
    Rows are evaluated independently, regardless of id, and null text has no words.
    """
    scanned, result_col = _scan_documents(docs, benchmark, window_words)
    fields = {
        name: F.col(result_col)[name]
        for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return scanned.withColumns(
        {**fields, "contaminated": _is_contaminated(result_col, words_per_hit)}
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    scanned, result_col = _scan_documents(docs, benchmark, window_words)
    return scanned.filter(~_is_contaminated(result_col, words_per_hit)).drop(result_col)


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with the ``spans`` of ``find_contamination`` removed from ``text``. Null text stays null."""

    def remove_spans(texts: list[bytes], span_lists: list[list[dict]]):
        return [
            [
                remove_byte_ranges(text, [tuple(span.values()) for span in spans])
                for text, spans in zip(texts, span_lists)
            ]
        ]

    scanned, result_col = _scan_documents(docs, benchmark, window_words)
    cleaned_text = text_udf(remove_spans, "text STRING")(
        "text", F.col(result_col)["spans"]
    )["text"]
    return scanned.withColumn("text", F.when(F.isnotnull("text"), cleaned_text)).drop(
        result_col
    )


def _is_contaminated(found: str, words_per_hit: int) -> Column:
    hit_count = F.col(found)["n_hit"]
    return (hit_count > 0) & (words_per_hit * hit_count >= F.col(found)["n_words"])


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added struct column of schema ``FOUND``, and the name of that column."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(estimate_row_bytes("text"))).first()[0] or 0)
            / PORTION_BYTES
        ),
    )
    result_col = unique_column_name(docs, "_found")
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).distinct()
        scan_udf = _build_scan_udf(shard_items, window_words)
        if shard:
            docs = checkpoint_table(docs)
        docs = docs.withColumn(
            result_col, scan_udf("text", result_col) if shard else scan_udf("text")
        )
    return docs, result_col


def _build_scan_udf(items: DataFrame, window_words: int):
    items_table = items.toArrow()
    texts = as_bytes(items_table["text"])
    windows = _hash_windows(Words(texts, ALPHANUMERIC_TABLE, lower=True), window_words)
    get_index = cache_per_worker(
        items.sparkSession,
        _WindowIndex,
        items_table["item_id"].to_pylist(),
        texts,
        windows,
    )

    def scan_batch(documents: list[bytes], previous_results: Sequence[dict] = ()):
        return _find_hits(
            Words(documents, ALPHANUMERIC_TABLE, lower=True),
            get_index(),
            previous_results,
        )

    return text_udf(scan_batch, FOUND)


def _hash_windows(
    words: Words, window_words: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each window length to the sorted window hashes and their starting word indices."""
    window_lengths = np.repeat(np.minimum(words.counts, window_words), words.counts)
    in_bounds = words.words_left() >= window_lengths
    unique_lengths = np.unique(window_lengths).tolist()
    windows = {}
    for length, hashes in zip(unique_lengths, words.ngrams(unique_lengths)):
        starts = np.flatnonzero(in_bounds & (window_lengths == length))
        starts = starts[np.argsort(hashes[starts])]
        windows[length] = hashes[starts], starts
    return windows


class _WindowIndex:
    """Lookup index over the windows of one benchmark shard."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], windows: dict):
        self.item_ids, self.windows = item_ids, windows
        self.words = Words(texts, ALPHANUMERIC_TABLE, lower=True)
        self.item_of_word = self.words.text_numbers()
        self.slot_shift = 64 - max(
            20, (SLOTS_PER_WINDOW * len(self.words)).bit_length()
        )
        self.slot_bits = np.zeros(2 ** (61 - self.slot_shift), np.uint8)
        for hashes, _ in windows.values():
            np.bitwise_or.at(self.slot_bits, *self._slots(hashes))

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, int, frozenset[str | None]]]:
        """Yield the starting word index, length and benchmark item ids of each matching window."""
        words_left, ids_by_phrase = words.words_left(), {}
        for (length, (indexed, starts)), hashes in zip(
            self.windows.items(), words.ngrams(list(self.windows))
        ):
            byte_indices, bit_masks = self._slots(hashes)
            candidates = np.flatnonzero(self.slot_bits.take(byte_indices) & bit_masks)
            candidates = candidates[words_left[candidates] >= length]
            hits = candidates[
                indexed.take(np.searchsorted(indexed, hashes[candidates]), mode="clip")
                == hashes[candidates]
            ]
            for pos in hits.tolist():
                phrase = words.phrase(pos, length)
                if phrase not in ids_by_phrase:
                    same_hash = starts[
                        indexed.searchsorted(hashes[pos]) : indexed.searchsorted(
                            hashes[pos], "right"
                        )
                    ]
                    exact_matches = [
                        start
                        for start in same_hash
                        if self.words.phrase(start, length) == phrase
                    ]
                    ids_by_phrase[phrase] = frozenset(
                        self.item_ids[item] for item in self.item_of_word[exact_matches]
                    )
                if ids_by_phrase[phrase]:
                    yield pos, length, ids_by_phrase[phrase]

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (hashes >> self.slot_shift).view(np.int64)
        return slots >> 3, np.uint8(1) << (slots.astype(np.uint8) & 7)


def _find_hits(words: Words, index: _WindowIndex, previous_results: Sequence[dict]):
    """Compute the ``FOUND`` fields for each document, merging in ``previous_results`` from earlier benchmark shards."""
    word_to_doc = words.text_numbers()
    is_hit = np.zeros(len(words), bool)
    items_by_doc: dict[int, set[frozenset]] = {}
    for start, length, items in index.occurrences(words):
        is_hit[start : start + length] = True
        items_by_doc.setdefault(word_to_doc[start], set()).add(items)
    for doc, result in enumerate(previous_results):
        for span in result["spans"]:
            is_hit[
                slice(
                    *np.searchsorted(
                        words.starts,
                        words.text_starts[doc] + [span["start"], span["end"]],
                    )
                )
            ] = True
            items_by_doc.setdefault(doc, set()).add(frozenset(result["item_ids"]))

    hit_counts = np.zeros_like(words.counts)
    item_ids = [[]] * len(words.counts)
    spans = [[]] * len(words.counts)
    for doc, items in items_by_doc.items():
        starts, ends = (
            true_ranges(is_hit[words.bounds[doc] : words.bounds[doc + 1]]).T
            + words.bounds[doc]
        )
        hit_counts[doc] = np.sum(ends - starts)
        item_ids[doc] = sorted(set().union(*items) - {None})
        doc_start = words.text_starts[doc]
        spans[doc] = list(
            zip(
                (words.starts[starts] - doc_start).tolist(),
                (words.ends[ends - 1] - doc_start).tolist(),
            )
        )
    return words.counts, hit_counts, item_ids, spans
