"""Tests for change sets too large to broadcast, which are merged with existing rows in a single shuffle."""

import pytest
from pyspark.sql import functions as F

from reelmill.sinks import keyed
from reelmill.streaming.ratings import RatingSessionizer
from tests.support import assert_rows_equal, create_df, collect_shuffle_stats


@pytest.fixture(autouse=True)
def all_changes_are_large(like_a_cluster, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_CHANGE_BYTES", 0)


def test_merge_uses_only_latest_non_deleted_rows_for_incoming_keys(spark, destination):
    table = destination.keyed_table("totals", ["key"])
    schema = "key INT, total BIGINT"

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table.merge(
        create_df(spark, [(1, 1), (2, 2), (3, 3), (None, 4), (6, 6)], schema),
        sum_by_key,
    )
    table.upsert(
        create_df(spark, [(1, 10)], schema),
        clearing=create_df(spark, [(2,), (6,)], "key INT"),
    )
    assert (
        table.merge(
            create_df(spark, [(1, 100), (2, 100), (None, 100), (5, 100)], schema),
            sum_by_key,
        ).rows
        == 4
    )
    assert_rows_equal(table.read(), [(1, 110), (2, 100), (3, 3), (None, 104), (5, 100)])


def test_reading_sessions_shuffles_each_stored_fragment_once(spark, destination):
    job = RatingSessionizer(destination)
    schema = (
        "user_id BIGINT, block BIGINT, start BIGINT, end BIGINT, event_count BIGINT"
    )
    for count in (1, 2, 3):
        job.table.upsert(
            create_df(
                spark,
                [(user, 0, 9_000, 9_000 + count, count) for user in range(50)],
                schema,
            )
        )
    assert sum(row_count for row_count, _ in collect_shuffle_stats(job.read())) <= 150
    assert_rows_equal(job.read(), [(user, 9_000, 9_003, 3) for user in range(50)])
