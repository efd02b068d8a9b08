"""Tests that the sketch-based similarity join finds exactly the same pairs as a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from reelmill.llm import blocks, frames, parity_sketch, tiles
from reelmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from reelmill.llm.parity_sketch import Similarity, bit_sketches, shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build exact duplicates, threshold and size-band boundary pairs, a long chain, and a cluster with outliers."""
    texts = ["one", "ONE ", "one two", "É", "é", "a b c d e", "a b c d e f", "a b c d"]
    for size in (7, 10, 16, 34, 64, 67, 70, 127, 130, 259):
        words = generate_text(size + 1000, 2 * size).split()
        max_similar_size = (size - 4) * 4 // 3 + 4
        texts += [" ".join(words[:size]), " ".join(words[:max_similar_size])]
        texts += [
            " ".join(words[::-1][:size]),
            " ".join(words[::-1][: max_similar_size + 1]),
        ]
    chain_words = generate_text(2000, 400).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 9)]
    texts += [
        replace_words(generate_text(3000, 150), seed, seed % 8) for seed in range(160)
    ]
    texts += [
        f"{generate_text(4000, 60)} {generate_text(seed, 5 + seed % 30)}"
        for seed in range(4001, 4060)
    ]
    return list(zip(random.Random(0).sample(range(100, 5000), len(texts)), texts))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_expected_links(rows, threshold_pct=75):
    doc_shingles = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    similar_pairs = (
        (a, b)
        for (a, x), (b, y) in combinations(doc_shingles, 2)
        if x & y and 100 * len(x & y) >= threshold_pct * len(x | y)
    )
    return [(max(pair), min(pair)) for pair in similar_pairs]


def compute_expected_groups(rows):
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    edges = compute_expected_links(rows)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, len(shingles(text)), component_ids[doc_id]) for doc_id, text in rows
    ]


def test_groups_match_brute_force(spark):
    duplicate_id_rows = [(50, generate_text(50, 60))] * 80 + [
        (51, replace_words(generate_text(51, 90), seed, 1)) for seed in range(30)
    ]
    rows = (
        EDGE_CASE_ROWS
        + make_near_duplicate_rows()
        + duplicate_id_rows
        + [(52, generate_text(51, 90))]
    )
    assert_rows_equal(
        find_similar_groups(
            add_conflicting_columns(documents(spark, rows), "component_id")
        ),
        compute_expected_groups(rows),
    )


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_SHINGLES", 8_000)
    monkeypatch.setattr(tiles, "UNGRADED_SLICES", 1)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_rows_equal(
        find_similar_groups(documents(spark, make_near_duplicate_rows())),
        compute_expected_groups(make_near_duplicate_rows()),
    )


@pytest.mark.parametrize("percent", [60, 75])
def test_similar_pairs_match_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(tiles, "TILE_SHINGLES", 20_000)
    monkeypatch.setattr(tiles, "UNGRADED_SLICES", 1)
    canonical_docs = {
        frozenset(shingles(text)): (doc_id, text)
        for doc_id, text in sorted(make_near_duplicate_rows(), reverse=True)
    }
    canonical_id_pairs = [
        (doc_id, canonical_docs[frozenset(shingles(text))][0])
        for doc_id, text in make_near_duplicate_rows()
    ]
    pairs_df, duplicates_df = find_similar_pairs(
        documents(spark, make_near_duplicate_rows()), percent / 100
    )
    assert_rows_equal(
        pairs_df, compute_expected_links(canonical_docs.values(), percent)
    )
    assert_rows_equal(
        duplicates_df, [pair for pair in canonical_id_pairs if pair[0] != pair[1]]
    )


def test_skips_comparing_texts_that_only_share_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SHINGLES", 10_000)
    texts = [
        generate_text(0, 104),
        *[
            f"{generate_text(0, 104)} {generate_text(seed, 22)}"
            for seed in range(1, 600)
        ],
    ]
    packed_shingles = [
        hashes.tobytes()
        for hashes in shingle_sets([text.encode() for text in texts], 5)
    ]
    shingles_df = create_df(
        spark, enumerate(packed_shingles), "node BIGINT, shingles BINARY"
    )
    members_df = shingles_df.selectExpr(
        "0L AS centre", "node", "node AS label", "false AS tied"
    )
    assert (
        tiles.replicate_to_tiles(members_df, shingles_df, Similarity.at_least(0.75))
        .filter("label > 0")
        .count()
        == 599
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, replace_words(generate_text(8, 70), 0, 1)),
        (31, "ONE"),
        (None, "one"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "stays")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [
            (doc_id,)
            for doc_id in [*{doc_id for doc_id, _ in EDGE_CASE_ROWS}, None, None]
        ],
    )


def test_empty_table(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []


def test_sketch_distance_never_exceeds_the_symmetric_difference():
    rng = np.random.default_rng(0)
    for size in range(1, 200, 7):
        hashes = rng.integers(2**64, size=2 * size, dtype=np.uint64)
        first = np.sort(hashes[:size])
        second = np.sort(hashes[rng.integers(size) :])
        sketches = bit_sketches([first, second])
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(
            np.setxor1d(first, second)
        )


def test_sets_skewed_into_one_sketch_partition_share_a_join_key():
    skewed_hashes = np.arange(1, 9, dtype=np.uint64) << (
        50 - parity_sketch.MIN_PART_BITS
    )
    subset_keys, superset_keys = (
        {
            part
            for sketch in Similarity.at_least(0.75).sketches(hashes)
            for part in sketch.parts
        }
        for hashes in (skewed_hashes[:6], skewed_hashes)
    )
    assert subset_keys & superset_keys
