"""Tests that bucketed aggregation returns global key counts to every block for any number of shuffle rounds."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from reelmill.llm import tallies
from reelmill.llm.arrays import mix64
from reelmill.llm.tallies import SLICES, KeySpace, BucketedAggregation

TABLES = (0, 2)
HASHES = {
    (block, table): mix64(
        np.random.default_rng([block, table]).zipf(1.2, 150).astype(np.uint64)
    )
    for block in range(21)
    for table in TABLES
}


def build_tally(spark, key_space, block_count):
    slices = [
        key_space.counted_slices(block, HASHES[block, table], table)
        for block, table in HASHES
        if block < block_count
    ]
    return BucketedAggregation(
        spark.createDataFrame(pa.concat_tables(slices).combine_chunks(), SLICES),
        key_space,
        np.add,
    )


def assert_counts_of_first_blocks(results, key_space, block_count):
    results = results.toArrow()
    for table in TABLES:
        expected_counts = Counter(
            key
            for block in range(block_count)
            for key in key_space.keys(HASHES[block, table])
        )
        for block in range(21):
            actual_counts = key_space.answered(
                results.filter(pc.field("block") == block), table
            )
            assert actual_counts.tolist() == [
                expected_counts[key]
                for key in np.unique(key_space.keys(HASHES[block, table]))
            ]


def test_no_task_writes_to_more_than_512_buckets():
    for block_count, round_count in (
        (1, 1),
        (512, 1),
        (513, 2),
        (2**18, 2),
        (12_500_000, 3),
    ):
        key_space = KeySpace.for_blocks(block_count)
        assert (
            len(key_space.hops) == round_count
            and 2 ** key_space.hops[-1] >= block_count
        )
        assert max(map(key_space.width, range(round_count))) <= 9


@pytest.mark.parametrize("hop_bits", [2, 9])
def test_counts_are_correct_for_any_number_of_shuffle_rounds(
    spark, monkeypatch, hop_bits
):
    monkeypatch.setattr(tallies, "HOP_BITS", hop_bits)
    key_space = KeySpace.for_blocks(21, 40)
    assert_counts_of_first_blocks(
        build_tally(spark, key_space, 21).answers(), key_space, 21
    )


def test_joins_all_blocks_to_totals_from_subset(spark, monkeypatch):
    monkeypatch.setattr(tallies, "HOP_BITS", 1)
    key_space = KeySpace.for_blocks(3)
    totals = build_tally(spark, key_space, 3).totals()
    assert_counts_of_first_blocks(
        build_tally(spark, key_space, 21).join(totals, 21), key_space, 3
    )
