"""Quality filtering with two heuristic rules and an n-gram likelihood ratio of trusted documents to the raw corpus.

Unigrams, bigrams and two-byte word suffixes are hashed into buckets and counted in both the trusted documents and
the full corpus. That gives two multinomials, as in importance resampling (Xie et al., 2023). A document's score is
the mean log-likelihood ratio of its n-grams under the two, and is compared against a fixed threshold.
The model size is independent of the corpus size, and scoring requires no shuffle.

Words are split on ASCII whitespace. Case and punctuation are preserved because they help identify low-quality text.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_ranges,
    mix64,
    run_start_mask,
    segment_sums,
)
from reelmill.llm.frames import (
    as_bytes,
    broadcast_if_small,
    batch_slices,
    text_udf,
    expand_struct,
)
from reelmill.llm.words import WHITESPACE, Words

BUCKET_BITS = 16

# Additive smoothing for each bucket's observed and expected trusted counts, to downweight rare n-grams.
PRIOR_COUNT = 4

# A text is rejected if its average n-gram is less than half as likely in trusted text as in the corpus.
MIN_LOG_RATIO = math.log(1 / 2)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

ASSESSMENT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,"
    " base_failed BOOLEAN, kept BOOLEAN, log_ratio DOUBLE"
)


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Return each bucket's log ratio of relative n-gram frequency in the trusted documents to that in all ``docs``.

    ``trusted_ids`` has a ``doc_id`` column, which may contain duplicates or nulls. All log ratios are 0 if the
    trusted documents contain no words.
    """
    trusted = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    flagged_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(trusted), "doc_id", "left"
    )
    partial_counts = flagged_docs.select(
        "text", F.isnotnull("trusted").alias("trusted")
    ).mapInArrow(_count_buckets, "bucket BIGINT, raw BIGINT, target BIGINT")
    counts = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in counts.columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(2**BUCKET_BITS)
    log_ratios[buckets] = np.log(
        (target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
    )
    return log_ratios


def assess_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add or replace the ``ASSESSMENT_SCHEMA`` columns. Each row's values depend only on its own text.

    - ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters in ``SYMBOLS``.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    - ``base_failed`` flags texts with under 50 words (including null and empty texts) or over 50% repeated words.
    - ``kept`` flags the remaining texts whose ``log_ratio`` is at least ``min_log_ratio``.
    - ``log_ratio`` is null for texts with no words.
    """
    return expand_struct(docs, _assessment_column(log_ratios, min_log_ratio))


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that ``assess_quality`` flags as ``kept``, with their columns unchanged."""
    return docs.filter(_assessment_column(log_ratios, min_log_ratio)["kept"])


def _ngram_buckets(
    words: Words, unigrams: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Return bucket indices with one row per feature type (unigram, bigram, suffix) and one column per word."""
    suffixes = mix64(
        hash_ranges(words.data, np.maximum(words.starts, words.ends - 2), words.ends)
    )
    return (np.stack([unigrams, bigrams, suffixes]) >> (64 - BUCKET_BITS)).view(
        np.int64
    )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, 2**BUCKET_BITS), np.int64)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"])
    ):
        words = Words(as_bytes(chunk["text"]))
        buckets = _ngram_buckets(words, *words.ngrams([1, 2]))
        is_trusted = np.repeat(
            chunk["trusted"].to_numpy(zero_copy_only=False), words.counts
        )
        raw_counts += np.bincount(buckets.ravel(), minlength=len(raw_counts))
        target_counts += np.bincount(
            buckets.compress(is_trusted, axis=1).ravel(), minlength=len(target_counts)
        )
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _assessment_column(log_ratios: np.ndarray, min_log_ratio: float) -> Column:
    def assess_batch(texts: Sequence[bytes]):
        words = Words(texts)
        unigrams, bigrams, window_hashes = words.ngrams([1, 2, REPEAT_WINDOW_WORDS])
        word_scores = log_ratios.take(_ngram_buckets(words, unigrams, bigrams)).mean(
            axis=0
        )
        log_ratio = np.bincount(
            words.text_numbers(), word_scores, len(texts)
        ) / np.maximum(words.counts, 1)
        repeat_counts = _count_repeated_words(words, window_hashes)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
        )
        return (
            words.counts,
            [
                len(text.translate(None, WHITESPACE + CONTINUATION_BYTES))
                for text in texts
            ],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            repeat_counts,
            base_failed,
            ~base_failed & (log_ratio >= min_log_ratio),
            np.ma.array(log_ratio, mask=words.counts == 0),
        )

    return text_udf(assess_batch, ASSESSMENT_SCHEMA)("text")


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window_hashes: np.ndarray) -> np.ndarray:
    full_window_starts = np.flatnonzero(words.words_left() >= REPEAT_WINDOW_WORDS)
    doc_scoped_hashes = (
        window_hashes + words.text_numbers().astype(np.uint64) * GOLDEN_RATIO_64
    )[full_window_starts]
    order = np.argsort(doc_scoped_hashes)
    is_first = run_start_mask(doc_scoped_hashes[order])
    repeat_starts = full_window_starts[order[~(is_first & np.roll(is_first, -1))]]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return segment_sums(is_repeated, words.bounds)
