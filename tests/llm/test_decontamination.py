"""Tests that benchmark contamination detection matches a brute-force n-gram search."""

import re

import numpy as np
import pytest

from reelmill.llm import decontamination
from reelmill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from reelmill.llm.words import ALPHANUMERIC_TABLE, Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

QUESTION = generate_text(100, 30)
WINDOW = " ".join(QUESTION.split()[5:18])
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, WINDOW),
    (3, "Short, short item!"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
]
OVERLAP_ROWS = [
    (20, f"{generate_text(20, 40)} {QUESTION} {generate_text(21, 40)}"),
    (21, "--".join(WINDOW.encode().upper().decode().split())),
    (22, " ".join(QUESTION.split()[:12])),
    (23, " ".join(QUESTION.split()[12:24])),
    (24, f"{WINDOW} {generate_text(24, 247)}"),
    (25, f"{WINDOW} {generate_text(25, 248)}"),
    (26, "short short short_item; short short ITEM and no ID"),
    (27, "short short"),
    (28, "item"),
]
RESULT_COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


@pytest.fixture
def benchmark(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id BIGINT, text STRING")


def compute_expected_contamination(doc_id, text):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        n = min(13, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("portion_bytes", [decontamination.PORTION_BYTES, 300])
def test_contamination_matches_brute_force_search(
    spark, benchmark, monkeypatch, portion_bytes
):
    monkeypatch.setattr(decontamination, "PORTION_BYTES", portion_bytes)
    result_df = find_contamination(
        add_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS + OVERLAP_ROWS), "n_hit"
        ),
        benchmark,
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [compute_expected_contamination(*row) for row in EDGE_CASE_ROWS + OVERLAP_ROWS],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_drops_documents_with_at_least_five_percent_overlap(spark, benchmark):
    docs_df = add_conflicting_columns(documents(spark, OVERLAP_ROWS), "contaminated")
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.schema == docs_df.schema
    assert_rows_equal(clean_df.select("doc_id"), [(22,), (23,), (25,), (27,), (28,)])


def test_removes_benchmark_spans(spark, benchmark):
    docs_df = documents(
        spark,
        [
            (1, f"Vorher é: {QUESTION}. Then (short short item) end"),
            (2, None),
            (3, "clean"),
        ],
    )
    assert_rows_equal(
        remove_benchmark_spans(docs_df, benchmark),
        [(1, "Vorher é: . Then () end"), (2, None), (3, "clean")],
    )


def test_hash_collision_is_not_a_match():
    words = Words([b"other words"], ALPHANUMERIC_TABLE)
    colliding_hashes = {2: (next(words.ngrams([2]))[:1], np.array([0]))}
    assert not list(
        decontamination._WindowIndex(["1"], [b"an item"], colliding_hashes).occurrences(
            words
        )
    )


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert_rows_equal(
        drop_contaminated(documents(spark, OVERLAP_ROWS), benchmark.limit(0)),
        OVERLAP_ROWS,
    )
