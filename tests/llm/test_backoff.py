"""Tests that distributed n-gram backoff scores match an in-memory reference implementation."""

import math
from collections import Counter
from dataclasses import replace

import pytest

from reelmill.llm import blocks, tallies
from reelmill.llm.backoff import count_ngrams, score_corpus, score_documents
from reelmill.scratch import checkpoint_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def count_reference_ngrams(texts, order):
    counts = Counter()
    for words in ((text or "").encode().lower().split() for text in texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def compute_expected_score(doc_id, text, order, counts, held_out_counts):
    def count(ngram):
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram):
        if not ngram:
            return 1 / (count(()) + 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = (text or "").encode().lower().split()
    ngrams = [
        tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
    ]
    log_score = float(sum(math.log(score(ngram)) for ngram in ngrams))
    unseen_counts = sum(not count(ngram) for ngram in ngrams), sum(
        not count(ngram[-1:]) for ngram in ngrams
    )
    return (
        doc_id,
        len(words),
        *unseen_counts,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


def test_score_matches_hand_computed_example(spark):
    model = count_ngrams(documents(spark, [(1, "the cat sat"), (2, "The cat ran")]))
    expected = (2 / 6) * (2 / 2) * (1 / 2) * (0.4**2 * 2 / 6) * (0.4**3 / 7)
    scores_df = score_documents(
        documents(spark, [(3, "the cat sat the dog")]), model
    ).drop("perplexity")
    assert_rows_equal(scores_df, [(3, 5, 2, 1, math.log(expected))])


@pytest.mark.parametrize("order, hop_bits", [(1, 9), (3, 2), (5, 9)])
def test_leave_one_out_scores_match_reference(
    spark, sample_dir, monkeypatch, order, hop_bits
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(tallies, "HOP_BITS", hop_bits)
    rows = EDGE_CASE_ROWS + table_rows(sample_dir, "documents", "doc_id", "text")[:150]
    counts = count_reference_ngrams([text for _, text in rows], order)
    expected = [
        compute_expected_score(
            doc_id, text, order, counts, count_reference_ngrams([text], order)
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        score_corpus(
            add_conflicting_columns(documents(spark, rows), "perplexity"), order
        ),
        expected,
    )


def test_checkpointed_model_scores_new_documents(spark):
    training_rows = [(seed, generate_text(seed % 9, 300)) for seed in range(12)]
    model = count_ngrams(documents(spark, training_rows))
    scores_df = score_documents(
        documents(spark, EDGE_CASE_ROWS),
        replace(model, counts=checkpoint_table(model.counts)),
    )
    counts = count_reference_ngrams([text for _, text in training_rows], 3)
    assert_rows_equal(
        scores_df,
        [compute_expected_score(*row, 3, counts, Counter()) for row in EDGE_CASE_ROWS],
    )


def test_empty_and_single_row_tables(spark):
    assert score_corpus(documents(spark, [])).collect() == []
    assert_rows_equal(
        score_corpus(documents(spark, [(1, "alone")])),
        [(1, 1, 1, 1, math.log(0.4), 2.5)],
    )
