"""Tests that shard assignment is an invertible permutation determined only by the input rows and the seed."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmill.llm.permutation import permute
from reelmill.llm.sharding import (
    assign_shards,
    read_shard,
    row_numbers_for_slots,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, add_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

ROWS = [(3 * i + 20, f"text {i % 7}") for i in range(500)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_invertible_for_any_size(count):
    permuted = permute(np.arange(count), count, 7)
    assert (
        sorted(permuted)
        == permute(permuted, count, 7, inverse=True).tolist()
        == list(range(count))
    )


def test_permutation_decorrelates_adjacent_indices_in_large_range():
    permuted = permute(np.arange(10_000), 10**15, 0)
    assert abs(np.corrcoef(permuted[:-1], permuted[1:])[0, 1]) < 0.05
    assert np.histogram(permuted, 10, (0, 10**15))[0].min() > 900


def test_assigns_unique_shard_slot_to_each_row(spark):
    rows = EDGE_CASE_ROWS + ROWS
    sharded_df = assign_shards(
        add_conflicting_columns(documents(spark, rows), "Shard", "copies"), 24
    )
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert_rows_equal(
        sharded_df.select("slot", "shard"),
        [divmod(position, 24) for position in range(len(rows))],
    )
    assert "Shard" not in sharded_df.columns and {"copies", "row", "key", "a.b"} <= set(
        sharded_df.columns
    )


def test_sharding_is_deterministic_for_same_rows_and_seed(spark, like_a_cluster):
    baseline = collect_sorted_rows(
        assign_shards(documents(spark, EDGE_CASE_ROWS + ROWS), 5)
    )
    assert baseline == collect_sorted_rows(
        assign_shards(documents(spark, (EDGE_CASE_ROWS + ROWS)[::-1]).repartition(3), 5)
    )
    assert baseline != collect_sorted_rows(
        assign_shards(documents(spark, EDGE_CASE_ROWS + ROWS), 5, seed=1)
    )


def test_no_shuffle_after_row_number_join(spark):
    plan = get_physical_plan(assign_shards(documents(spark, ROWS), 4))
    assert "Exchange" not in plan.partition("ShuffledHashJoin")[0], plan


def test_written_shards_contain_expected_rows_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS), 4),
        str(tmp_path / "out"),
        rows_per_file=50,
    )
    tables = [
        pq.read_table(path)
        for path in sorted((tmp_path / "out" / "shard=2").glob("piece=*"))
    ]
    expected = [
        ROWS[row_number]
        for row_number in row_numbers_for_slots(2, np.arange(125), 4, len(ROWS))
    ]
    assert [doc_id for table in tables for doc_id in table["doc_id"].to_pylist()] == [
        row[0] for row in expected
    ]
    assert_rows_equal(
        read_shard(spark, str(tmp_path / "out"), 2).select("doc_id", "text"), expected
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
