"""Tests for content-defined chunking and passage deduplication, which keeps only the first occurrence."""

import numpy as np

from reelmill.llm import blocks
from reelmill.llm.chunking import GEAR_TABLE, chunk_texts, gear_hashes
from reelmill.llm.passages import CHUNK_RADIUS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def compute_reference_rolling_hashes(data: bytes) -> list[int]:
    state = 0
    return [state := (2 * state + int(GEAR_TABLE[byte])) % 2**16 for byte in data]


def compute_expected_chunk_sizes(text: bytes, radius: int) -> list[int]:
    padding = radius + 16
    hashes = compute_reference_rolling_hashes(bytes(padding) + text + bytes(padding))
    offsets = range(padding + 1, padding + len(text))
    local_minima = [
        i
        for i in offsets
        if hashes[i - 1] > hashes[i] == min(hashes[i - radius : i + radius + 1])
    ]
    return (
        np.diff([padding, *local_minima, padding + len(text)]).tolist() if text else []
    )


def test_chunks_match_bytewise_reference():
    texts = [
        generate_text(1, 200).encode(),
        b"",
        b"a",
        b"\0" * 99,
        b"so " * 40,
        generate_text(2, 90).encode(),
    ]
    assert gear_hashes(texts[0]).tolist() == compute_reference_rolling_hashes(texts[0])
    for radius in (1, 5, CHUNK_RADIUS):
        chunks = chunk_texts(texts, radius)
        expected = [compute_expected_chunk_sizes(text, radius) for text in texts]
        assert chunks.counts.tolist() == list(map(len, expected))
        assert chunks.sizes.tolist() == sum(expected, [])


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000).encode()
    before, after = (
        set(chunk_texts([variant], CHUNK_RADIUS).digests)
        for variant in (text, text[:999] + b"!" + text[999:])
    )
    assert len(before) > 300 and len(before - after) <= 3


def test_removes_repeated_fifty_word_passages_and_preserves_other_text(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    long_repeat_docs = {
        i: (
            generate_text(1000 + i, i % 40),
            generate_text(i % 100, 51),
            generate_text(2000 + i, 30),
        )
        for i in range(300)
    }
    short_repeat_docs = {
        i: (generate_text(i, 80), generate_text(999, 12), generate_text(5000 + i, 80))
        for i in range(300, 400)
    }
    texts = {
        doc_id: " ".join(segments)
        for doc_id, segments in (long_repeat_docs | short_repeat_docs).items()
    }
    for row in remove_repeated_passages(documents(spark, texts.items())).collect():
        assert row.n_bytes - row.removed_bytes == len(row.text.encode())
        if 100 <= row.doc_id < 300:
            prefix, passage, suffix = long_repeat_docs[row.doc_id]
            assert (
                row.n_passages == 1
                and len(passage) / 3 < row.removed_bytes < len(passage.encode()) + 20
            )
            assert row.text.startswith(prefix[:-20]) and row.text.endswith(suffix[20:])
            assert set(row.text.split()) <= set(texts[row.doc_id].split())
        else:
            assert row.text == texts[row.doc_id]


def test_handles_exact_duplicates_intra_document_repeats_and_unspaced_text(spark):
    cjk_text = "".join(chr(0x4E00 + i * i % 997) for i in range(300))
    rows = [
        (5, generate_text(1, 60)),
        (7, generate_text(1, 60)),
        (8, f"{generate_text(2, 90)} " * 4),
        (1, cjk_text),
        (2, f"é{cjk_text}é"),
    ]
    actual = {
        row.doc_id: row.text
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert (actual[5], actual[7], actual[1]) == (generate_text(1, 60), "", cjk_text)
    assert actual[8].startswith(generate_text(2, 90)) and len(actual[8]) < 1.5 * len(
        generate_text(2, 90)
    )
    assert len(actual[2]) < 100 and set(actual[2]) <= set(f"é{cjk_text}")


def test_detects_passage_of_single_repeated_word(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {'again ' * 51}{generate_text(10 + doc_id, 40)}",
        )
        for doc_id in (1, 2)
    ]
    (second_doc,) = (
        remove_repeated_passages(documents(spark, rows)).filter("doc_id = 2").collect()
    )
    assert second_doc.n_passages == 1 and second_doc.text.count("again") < 15


def test_edge_case_rows_are_unchanged(spark):
    cleaned_df = remove_repeated_passages(
        add_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, (None, generate_text(8, 70))]), "n_bytes"
        )
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [*EDGE_CASE_ROWS, (None, "")]
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []
