"""Tests for heuristic quality metrics and likelihood-ratio classification of held-out documents."""

from collections import Counter

from reelmill.llm.quality import assess_quality, drop_low_quality, fit_log_ratios
from reelmill.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BOUNDARY_ROWS = [
    (20, generate_text(20, 49)),
    (21, generate_text(21, 50)),
    (22, f"{generate_text(22, 15)} {generate_text(23, 30)} {generate_text(22, 15)}"),
    (23, f"{generate_text(22, 15)} {generate_text(23, 29)} {generate_text(22, 15)}"),
    (24, "a b c\nA b c\na b c\na b c \r\n\n\n#*$%&|<>!@"),
    (25, "a b"),
    (26, "c a b c"),
]


def compute_expected_metrics(doc_id, text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    fails_heuristics = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        fails_heuristics,
    )


def ids(spark, doc_ids):
    return create_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id BIGINT")


def test_metrics_match_python_reference(spark, sample_dir):
    rows = (
        EDGE_CASE_ROWS
        + BOUNDARY_ROWS
        + table_rows(sample_dir, "documents", "doc_id", "text")
    )
    docs_df = add_conflicting_columns(documents(spark, rows), "n_words", "KEPT")
    scored_df = assess_quality(
        docs_df, fit_log_ratios(docs_df, ids(spark, [6, 6, None, 99_999]))
    )
    assert_rows_equal(
        scored_df.select(*METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )
    assert scored_df.filter(
        "(kept AND base_failed) OR (log_ratio IS NULL) != (n_words = 0)"
    ).isEmpty()


def test_predicts_held_out_labels(spark, large_dir):
    docs_df = read_table(spark, large_dir, "documents")
    labels_df = read_table(spark, large_dir, "labels")
    scored_df = assess_quality(
        docs_df,
        fit_log_ratios(docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")),
    )
    held_out_df = scored_df.filter("NOT base_failed AND doc_id % 2 = 1").join(
        labels_df, "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("quality", "kept").collect())
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_applies_only_heuristics_without_trusted_documents(spark):
    docs_df = add_conflicting_columns(documents(spark, BOUNDARY_ROWS), "kept")
    filtered_df = drop_low_quality(docs_df, fit_log_ratios(docs_df, ids(spark, [])))
    assert filtered_df.schema == docs_df.schema
    assert_rows_equal(filtered_df.select("doc_id"), [(21,), (22,)])


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        assess_quality(docs_df, fit_log_ratios(docs_df, ids(spark, [1]))).collect()
        == []
    )
