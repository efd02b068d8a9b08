"""Tests that exact duplicate rows are distributed without skew and that no rows are lost or added."""

from collections import Counter

import pyarrow as pa
import pytest

from reelmill.llm import blocks, crowds
from reelmill.llm.blocks import Blocks
from reelmill.llm.mixing import mix_sources
from reelmill.llm.sharding import assign_shards
from tests.llm.corpus import documents, add_extra_columns, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan

ROWS = (
    [(i, f"text {i}") for i in range(600)]
    + [(None, None)] * 900
    + [(7, "the same")] * 900
    + [(8, "few")] * 3
)


@pytest.fixture(autouse=True)
def short_stretches(monkeypatch):
    monkeypatch.setattr(crowds, "STRETCH_ROWS", 70)


def test_blocks_are_balanced_despite_duplicates(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4_000)
    doc_blocks = Blocks(documents(spark, ROWS))
    actual = doc_blocks.map(
        lambda block: block, "block INT, doc_id BIGINT, text STRING"
    ).collect()
    assert_rows_equal([row[1:] for row in actual], ROWS)
    assert (
        max(Counter(row.block for row in actual).values())
        < 1.5 * len(ROWS) / doc_blocks.count
    )


def test_table_without_duplicate_skew_is_scanned_once(spark):
    sizes_df = Blocks(documents(spark, ROWS[:600])).map(
        lambda block: pa.table({"rows": [len(block)]}), "rows BIGINT"
    )
    assert not any(
        operator in get_physical_plan(sizes_df) for operator in ("Join", "Union")
    )


def test_duplicates_get_unique_shard_slots(spark):
    sharded_df = assign_shards(
        add_extra_columns(
            add_conflicting_columns(documents(spark, ROWS), "copy", "first", "slot")
        ),
        7,
    )
    actual = sharded_df.select("doc_id", "text", "slot", "shard").collect()
    assert_rows_equal([row[:2] for row in actual], ROWS)
    assert_rows_equal(
        [row[2:] for row in actual],
        [divmod(position, 7) for position in range(len(ROWS))],
    )


def test_mix_upsamples_duplicates_to_target_size(spark):
    docs_df = create_df(
        spark,
        [(1, "two words", "a")] * 3000,
        "doc_id BIGINT, text STRING, source STRING",
    )
    mix = mix_sources(
        add_extra_columns(add_conflicting_columns(docs_df, "slot", "places")),
        {"a": 1},
        shards=4,
    )
    shard_sizes = Counter(row.shard for row in mix.rows.collect())
    assert shard_sizes.total() == 4500 and max(shard_sizes.values()) < 1300
    assert Counter(len(row.places) for row in mix.usage.collect()) == {1: 1500, 2: 1500}
