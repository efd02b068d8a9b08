"""Stupid Backoff language model scoring (Brants et al., 2007), with the model stored as a distributed table.

Documents are exploded into n-grams, which are aggregated into hash-partitioned count tables. Scoring joins the
n-grams to these tables and sums the log scores of each document's words:

    S(word | context) = count(context, word) / count(context)   if that n-gram was seen,
                        0.4 * S(word | shorter context)         otherwise,

down to count(word) / total words, and 0.4 / (total words + 1) for an unknown word. A document's first words use
shorter contexts without penalty. The model is never broadcast or collected, so it can be as large as the corpus.

Words are split on ASCII whitespace, and only A-Z is lowercased. An n-gram is identified by its bucket and a 44-bit
fingerprint; about one in ten million collides with another n-gram and shares its count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import offsets, run_lengths, run_start_mask, segment_sums
from reelmill.llm.blocks import Blocks
from reelmill.llm.frames import as_bytes, batch_slices
from reelmill.llm.tallies import SLICES, KeySpace, KeyOccurrences, BucketedAggregation
from reelmill.llm.words import Words

ORDER = 3
BACKOFF_FACTOR = 0.4
FINGERPRINT_BITS = 44

SCORES_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_backed_off BIGINT, n_unknown BIGINT, log_score DOUBLE"


@dataclass(frozen=True)
class NgramModel:
    """Count tables for n-grams of 0 to ``order`` words. The empty n-gram holds the total word count.

    ``counts`` has one row per hash bucket. To reuse a model, write the counts to storage and read them back.
    """

    counts: DataFrame
    space: KeySpace
    order: int


def count_ngrams(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Build an n-gram model from all documents, including duplicates."""
    blocks = Blocks(docs)
    key_space = KeySpace.for_blocks(blocks.count, FINGERPRINT_BITS)
    return NgramModel(
        _count_block_ngrams(blocks, key_space, order).totals(), key_space, order
    )


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unknown``, ``log_score`` and ``perplexity`` per row.

    ``n_backed_off`` counts words whose longest n-gram is missing from the model, and ``n_unknown`` counts
    out-of-vocabulary words. Text that is null or has no words scores 0 and has null perplexity. Ids are passed
    through, so they may be null or duplicated. Other columns are ignored.
    """
    blocks = Blocks(docs)
    return _score_blocks(
        blocks,
        _count_block_ngrams(blocks, model.space, model.order),
        model,
        own_counted=False,
    )


def score_corpus(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score each row as in ``score_documents``, using a leave-one-out model of all other rows.

    A document scored against its own counts would never back off. With those excluded, singleton n-grams affect
    no score, so they can safely be pruned from the count tables.
    """
    blocks = Blocks(docs)
    key_space = KeySpace.for_blocks(blocks.count, FINGERPRINT_BITS)
    ngrams = _count_block_ngrams(blocks, key_space, order)
    return _score_blocks(
        blocks,
        ngrams,
        NgramModel(ngrams.totals(at_least=2), key_space, order),
        own_counted=True,
    )


class _BlockNgrams:
    """The n-grams of a block of documents, with words indexed consecutively across the block."""

    def __init__(self, texts: pa.ChunkedArray, order: int):
        counts, self.hashes = [], []
        for batch_slice in batch_slices(texts):
            words = Words(as_bytes(texts[batch_slice]), lower=True)
            words_left = words.words_left()
            counts.append(words.counts)
            self.hashes.append(
                [
                    hashes[words_left >= n]
                    for n, hashes in enumerate(words.ngrams(range(1, order + 1)), 1)
                ]
            )
        self.counts = np.concatenate(counts)

    def by_length(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(n, hashes)`` starting at n = 1, with the hashes of complete n-grams in text order."""
        return enumerate(map(np.concatenate, zip(*self.hashes)), 1)


def _count_block_ngrams(
    blocks: Blocks, key_space: KeySpace, order: int
) -> BucketedAggregation:
    """Count each distinct n-gram per block, emitting slices of one table per n-gram length."""
    if order < 1:
        raise ValueError("the order must be at least 1")

    def count_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        ngrams = _BlockNgrams(block["text"], order)
        word_count_slices = key_space.slices(
            block_id, np.zeros(1, np.uint64), ngrams.counts.sum(keepdims=True)
        )
        ngram_slices = [
            key_space.counted_slices(block_id, hashes, n)
            for n, hashes in ngrams.by_length()
        ]
        return pa.concat_tables([word_count_slices, *ngram_slices])

    return BucketedAggregation(blocks.map(count_block, SLICES), key_space, np.add)


def _score_blocks(
    blocks: Blocks, ngrams: BucketedAggregation, model: NgramModel, own_counted: bool
) -> DataFrame:
    key_space, order = model.space, model.order

    def score_block(block: pa.Table, joined: pa.Table) -> pa.Table:
        sums = _sum_scores(
            _BlockNgrams(block["text"], order), joined, key_space, own_counted
        )
        return pa.table({"doc_id": block["doc_id"], **sums})

    scores_df = blocks.map_with(
        ngrams.join(model.counts, blocks.count), score_block, SCORES_SCHEMA
    )
    return scores_df.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    )


def _sum_scores(
    ngrams: _BlockNgrams, joined: pa.Table, key_space: KeySpace, own_counted: bool
) -> dict[str, np.ndarray]:
    word_counts = ngrams.counts
    doc_offsets = offsets(word_counts)
    doc_indices = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)
    word_positions = (
        np.arange(len(doc_indices)) - np.repeat(doc_offsets[:-1], word_counts)
    ).astype(np.int32)

    # Track each word's context count and running score, starting from the empty context.
    context_counts = np.repeat(
        np.maximum(key_space.answered(joined)[0] - own_counted * word_counts, 0),
        word_counts,
    )
    log_scores = -np.log1p(context_counts)
    backed_off = np.zeros(len(doc_indices), bool)
    for n, hashes in ngrams.by_length():
        is_ngram_end = word_positions >= n - 1
        counts = np.zeros_like(context_counts)
        ngram_doc_indices = doc_indices[is_ngram_end] if own_counted else None
        counts[is_ngram_end] = _model_counts(
            KeyOccurrences(key_space.keys(hashes)),
            key_space.answered(joined, n),
            ngram_doc_indices,
        )
        seen = counts > 0
        log_scores[is_ngram_end & ~seen] += math.log(BACKOFF_FACTOR)
        log_scores[seen] = np.log(
            counts[seen] / np.maximum(context_counts[seen], counts[seen])
        )
        backed_off[is_ngram_end] = ~seen[is_ngram_end]
        if n == 1:
            unknown = ~seen
        context_counts = np.roll(counts, 1)

    return {
        "n_words": word_counts,
        "n_backed_off": segment_sums(backed_off, doc_offsets),
        "n_unknown": segment_sums(unknown, doc_offsets),
        "log_score": np.bincount(doc_indices, log_scores, len(word_counts)).astype(
            float
        ),
    }


def _model_counts(
    occurrences: KeyOccurrences, totals: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return each occurrence's n-gram count, excluding its own document's count if ``doc_indices`` is given."""
    counts = np.repeat(totals, run_lengths(occurrences.is_first))
    if doc_indices is not None:
        in_doc_counts = run_lengths(
            occurrences.is_first | run_start_mask(doc_indices.take(occurrences.by_key))
        )
        counts = np.maximum(counts - np.repeat(in_doc_counts, in_doc_counts), 0)
    return occurrences.unsorted(counts)
