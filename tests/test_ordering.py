"""Order-dependent operators match a pure Python reference, regardless of partitioning."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from reelmill.operators import dedup, ordering
from tests.support import assert_rows_equal, create_df, get_physical_plan

RNG = random.Random(3)
KEYS = sorted(RNG.sample(range(-40_000, 40_000), 400)) + [2**63 - 1]
ROWS = [
    (key, RNG.choice(["hot", "hot", "a", "b", None]), RNG.randrange(9)) for key in KEYS
]


def groups():
    return [
        [row for row in ROWS if row[1] == group] for group in ("hot", "a", "b", None)
    ]


@pytest.fixture
def rows(spark, like_a_cluster):
    return create_df(
        spark, RNG.sample(ROWS, len(ROWS)), "key BIGINT, kind STRING, amount BIGINT"
    ).repartition(5)


def test_running_totals_span_range_boundaries(rows):
    expected = [
        (*row, preceding_total, sum(other[2] for other in group))
        for group in groups()
        for row, preceding_total in zip(
            group, itertools.accumulate((row[2] for row in group), initial=0)
        )
    ]
    totals_df = ordering.running_total(
        rows, ["key"], "amount", "before", ["kind"], {"whole": "amount"}
    )
    assert_rows_equal(totals_df.select(*rows.columns, "before", "whole"), expected)


def test_row_numbers_follow_sort_order(rows):
    ranked = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert_rows_equal(
        ordering.number_rows(rows, [F.desc("amount"), "key"], "no"),
        [(*row, i) for i, row in enumerate(ranked, 1)],
    )
    assert_rows_equal(
        ordering.with_position(rows, "key", "position"),
        [(*row, i) for i, row in enumerate(ROWS)],
    )


def test_lag_spans_range_boundaries(rows):
    expected = [
        (row[0], previous and previous[0])
        for group in groups()
        for previous, row in zip([None, *group], group)
    ]
    assert_rows_equal(
        ordering.with_previous(rows, ["kind"], ["key"], ["key"], "before").select(
            "key", "before.key"
        ),
        expected,
    )


def test_slices_match_python_list_slicing(rows):
    slices = {
        "head": slice(3),
        "middle": slice(190, 260),
        "tail": slice(-2, None),
        "beyond": slice(900, 905),
    }
    expected = [
        (name, i, *row)
        for name, row_slice in slices.items()
        for i, row in list(enumerate(ROWS))[row_slice]
    ]
    assert_rows_equal(
        ordering.select_slices(rows, "key", slices, "section", "position"), expected
    )


def test_first_and_last_rows_do_not_depend_on_partitioning(rows):
    first_df = dedup.keep_first(rows, ["kind"], ["key"])
    assert_rows_equal(first_df, [group[0] for group in groups()])
    assert_rows_equal(dedup.keep_first(first_df, ["kind"], ["key"]), first_df)
    last_df = dedup.last_with_totals(rows, ["kind"], ["key"], size=F.count("*")).select(
        *rows.columns, "size"
    )
    assert_rows_equal(last_df, [(*group[-1], len(group)) for group in groups()])


def test_deduplicates_map_side_before_shuffle(rows):
    plan = get_physical_plan(dedup.keep_first(rows, ["kind"], ["key"]))
    assert plan.index("Exchange hashpartitioning(kind") < plan.index(
        "row_number(), 1, Partial"
    )
