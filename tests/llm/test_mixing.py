"""Tests that source mixing meets per-source targets and that tree-based shard allocation is balanced and disjoint."""

from collections import Counter

import numpy as np
import pytest

from reelmill.llm import mixing
from reelmill.llm.mixing import (
    mix_sources,
    cyclic_weights,
    shard_allocation,
    allocate_by_weight,
)
from tests.llm.corpus import EDGE_CASE_ROWS, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

FIELDS = "doc_id BIGINT, text STRING, source STRING"
SOURCES = ["hot"] * 6 + ["Z", "é", "é", None]
ROWS = [(i, "word " * (1 + i * i % 37), SOURCES[i % 10]) for i in range(4000)]


def test_allocation_above_cap_is_redistributed():
    assert allocate_by_weight(120, [3, 1, 2], [500, 500, 500]) == [60, 20, 40]
    assert allocate_by_weight(120, [3, 1, 2], [30, 500, 50]) == [30, 40, 50]
    assert allocate_by_weight(120, [3, 0, 2], [0, 500, 50]) == [0, 0, 50]
    with pytest.raises(ValueError):
        allocate_by_weight(1, [-1], [1])


def test_shard_allocations_are_disjoint_balanced_and_hypergeometric():
    quotas = np.array([60_000, 0, 30_000, 10_001])
    num_shards = 301
    offsets, counts = map(
        np.array,
        zip(
            *[
                shard_allocation(quotas, shard, num_shards, 1)
                for shard in range(num_shards)
            ]
        ),
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert np.ptp(counts.sum(axis=1)) == 1
    assert counts[:, 0].var() == pytest.approx(
        quotas.sum() / num_shards * 0.6 * 0.4, rel=0.25
    )


def test_sources_meet_their_targets_in_shuffled_shards(spark):
    mix = mix_sources(create_df(spark, ROWS, FIELDS), cyclic_weights(3, 1, 2), shards=4)
    rows = mix.rows.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(text.split())
    for row in rows:
        sampled_sizes[row.source] += len(row.text.split())
    targets = {source: 2.0 * size for source, size in source_sizes.items()}
    targets["hot"] -= source_sizes.total() / 2
    assert_rows_equal(
        mix.sources,
        [(source, source_sizes[source], targets[source]) for source in source_sizes],
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 2 for source in source_sizes
    )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows) and {
        row.epoch for row in rows
    } == {0, 1}
    for shard in range(4):
        shard_rows = sorted(
            (row.slot, row.doc_id) for row in rows if row.shard == shard
        )
        assert [slot for slot, _ in shard_rows] == list(range(len(shard_rows)))
        assert (
            len(shard_rows) == pytest.approx(len(rows) / 4, rel=0.15)
            and abs(np.corrcoef(*zip(*shard_rows))[0, 1]) < 0.15
        )


def test_mix_is_deterministic_for_same_rows_and_seed(
    spark, like_a_cluster, monkeypatch
):
    def collect_mixed_rows(docs_df, seed):
        return collect_sorted_rows(
            mix_sources(docs_df, {"hot": 1, None: 1}, share=0.5, seed=seed).rows
        )

    baseline = collect_mixed_rows(create_df(spark, ROWS, FIELDS), 0)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    assert {row[2] for row in baseline} == {"hot", None}
    assert (
        baseline
        == collect_mixed_rows(create_df(spark, ROWS[::-1], FIELDS).repartition(5), 0)
        != collect_mixed_rows(create_df(spark, ROWS, FIELDS), 1)
    )


def test_downsamples_small_sources_without_collecting_documents(spark, monkeypatch):
    docs_df = create_df(
        spark, [(i, "word", f"source {i % 30}") for i in range(3000)], FIELDS
    )
    collected_rows = []

    def spy_on(action, to_rows):
        def wrapper(df):
            result = action(df)
            collected_rows.extend(to_rows(result))
            return result

        return wrapper

    def count_scalars(value):
        items = list(value.values()) if isinstance(value, dict) else value
        return sum(map(count_scalars, items)) if isinstance(items, list | tuple) else 1

    with monkeypatch.context() as patch:
        patch.setattr(type(docs_df), "collect", spy_on(type(docs_df).collect, list))
        patch.setattr(
            type(docs_df),
            "toArrow",
            spy_on(type(docs_df).toArrow, lambda table: table.to_pylist()),
        )
        mix = mix_sources(docs_df, cyclic_weights(1), share=0.5)
    assert count_scalars(collected_rows) <= 10 * 30
    assert_rows_equal(
        mix.rows.groupBy("source").count(), [(f"source {i}", 50) for i in range(30)]
    )


def test_upsampling_repeats_edge_case_rows_unchanged(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = add_conflicting_columns(
        create_df(spark, [*rows, (50, None, "wordless")], FIELDS),
        "slot",
        "quota",
        "target",
    )
    mixed_df = mix_sources(docs_df, cyclic_weights(1), share=2).rows
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), 2 * rows)
    assert mixed_df.columns == [*docs_df.drop("slot").columns, "epoch", "shard", "slot"]


def test_empty_table(spark):
    assert [df.collect() for df in mix_sources(create_df(spark, [], FIELDS), {})] == [
        [],
        [],
        [],
    ]
