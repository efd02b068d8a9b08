"""Deduplicate passages across a corpus using content-defined chunking.

Each text is split into chunks, and each chunk digest is mapped to the smallest id of a document containing it. A chunk
is a duplicate if that id belongs to another document, or if it occurs earlier in the same text. Short repeats are
normal in natural language, so only runs of duplicate chunks spanning at least ``min_bytes`` are removed. The first
occurrence of a passage is kept intact.

A passage's first and last bytes share a chunk with the surrounding text, so a few words remain at its boundaries.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.llm.arrays import offsets, run_start_mask, segment_sums, true_ranges
from reelmill.llm.blocks import Blocks
from reelmill.llm.chunking import Chunks, chunk_texts
from reelmill.llm.frames import as_bytes, batch_slices
from reelmill.llm.tallies import SLICES, KeySpace, KeyOccurrences, BucketedAggregation
from reelmill.llm.words import remove_byte_ranges

# Chunks are about five words and the minimum run about twenty, so a fifty-word passage is comfortably detected.
CHUNK_RADIUS = 16
MIN_PASSAGE_BYTES = 128

# Range boundaries snap inward to whitespace within this distance, falling back to a character boundary.
NEAREST_SPACE = re.compile(rb"\S{0,24}\s")

DEDUPLICATED_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, n_passages BIGINT, removed_bytes BIGINT, text STRING"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_PASSAGE_BYTES,
    chunk_radius: int = CHUNK_RADIUS,
) -> DataFrame:
    """Remove duplicate passages from each document.

    Each output row has the ``doc_id``, the original size ``n_bytes``, the removal counts ``n_passages`` and
    ``removed_bytes``, and the deduplicated ``text``.

    Null texts stay null. Rows that share an id are not deduplicated against each other, and null ids sort last.
    Other columns are ignored. Texts are shuffled once; digests are pre-aggregated per block before their shuffle.
    """
    if chunk_radius < 1:
        raise ValueError("the chunk radius must be at least 1")
    blocks = Blocks(docs)
    key_space = KeySpace.for_blocks(blocks.count)

    def chunk_block(block: pa.Table) -> tuple[Chunks, KeyOccurrences, np.ndarray]:
        texts = block["text"]
        batch_chunks = [
            chunk_texts(as_bytes(texts[batch]), chunk_radius)
            for batch in batch_slices(texts)
        ]
        chunks = Chunks(*map(np.concatenate, zip(*batch_chunks)))
        doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return chunks, KeyOccurrences(chunks.digests), np.repeat(doc_ids, chunks.counts)

    def compute_local_min_ids(block: pa.Table) -> pa.Table:
        _, occurrences, chunk_doc_ids = chunk_block(block)
        return key_space.slices(
            block["block"][0].as_py(),
            occurrences.distinct,
            occurrences.reduce(chunk_doc_ids, np.minimum),
        )

    def deduplicate_block(block: pa.Table, min_doc_ids: pa.Table) -> pa.Table:
        chunks, occurrences, chunk_doc_ids = chunk_block(block)
        row_indices = np.repeat(np.arange(len(block)), chunks.counts)
        is_first_in_row = occurrences.unsorted(
            occurrences.is_first | run_start_mask(row_indices[occurrences.by_key])
        )
        is_duplicate = (
            occurrences.spread(key_space.answered(min_doc_ids)) < chunk_doc_ids
        ) | ~is_first_in_row
        return _remove_repeats(block, chunks, is_duplicate, min_bytes)

    min_doc_ids = BucketedAggregation(
        blocks.map(compute_local_min_ids, SLICES), key_space, np.minimum
    ).answers()
    return blocks.map_with(min_doc_ids, deduplicate_block, DEDUPLICATED_SCHEMA)


def _remove_repeats(
    block: pa.Table, chunks: Chunks, is_duplicate: np.ndarray, min_bytes: int
) -> pa.Table:
    texts = as_bytes(block["text"])
    bounds = offsets(chunks.counts)
    original_sizes = np.array([len(text) for text in texts], np.int64)
    passage_counts = np.zeros(len(texts), np.int64)
    duplicate_bytes = segment_sums(chunks.sizes * is_duplicate, bounds)
    for row in np.flatnonzero(duplicate_bytes >= min_bytes):
        chunk_slice = slice(bounds[row], bounds[row + 1])
        byte_ranges = offsets(chunks.sizes[chunk_slice])[
            true_ranges(is_duplicate[chunk_slice])
        ].tolist()
        trimmed = [
            _trim_to_boundaries(texts[row], start, end)
            for start, end in byte_ranges
            if end - start >= min_bytes
        ]
        passages = [(start, end) for start, end in trimmed if start < end]
        texts[row], passage_counts[row] = remove_byte_ranges(texts[row], passages), len(
            passages
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": original_sizes,
            "n_passages": passage_counts,
            "removed_bytes": original_sizes - [len(text) for text in texts],
            "text": pa.array(
                texts, pa.binary(), mask=block["text"].is_null().to_numpy()
            ).view(pa.string()),
        }
    )


def _trim_to_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a byte range to word boundaries, falling back to UTF-8 character boundaries."""
    if start and (space_match := NEAREST_SPACE.match(text, start - 1, end)):
        start = space_match.end()
    if end < len(text) and (
        space_match := NEAREST_SPACE.match(text[start : end + 1][::-1])
    ):
        end -= space_match.end() - 1
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
