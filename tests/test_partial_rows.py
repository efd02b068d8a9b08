"""Partial aggregates are appended without rewriting existing rows, then merged on read or compaction."""

from pyspark.sql import functions as F

from reelmill.sinks import keyed
from reelmill.sources.tables import SCHEMAS, stream_table
from reelmill.streaming.ratings import RatingSessionizer
from tests.support import assert_rows_equal, create_df

TOTALS_SCHEMA = "key INT, total BIGINT"


def summed(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_new_batch_does_not_rewrite_existing_sessions(spark, destination, tmp_path):
    job = RatingSessionizer(destination)
    input_dir = str(tmp_path / "arrivals")
    epochs = (10_000, 20_000, 30_000)
    for epoch in epochs:
        ratings = [(epoch + user, user, 1, 4.0, epoch) for user in range(20)]
        create_df(spark, ratings, SCHEMAS["ratings"]).write.parquet(input_dir, "append")
        job.start(stream_table(spark, input_dir, "ratings")).awaitTermination()
    assert [
        job.table.read_writes([write]).count() for write in job.table.history()
    ] == [20, 20, 20]
    assert_rows_equal(
        job.read(), [(user, epoch, epoch, 1) for user in range(20) for epoch in epochs]
    )


def test_partial_aggregates_add_to_earlier_upserts_and_are_superseded_by_later_ones(
    spark, destination
):
    table = destination.combining_table("totals", ["key"], summed)
    table.upsert(create_df(spark, [(1, 1), (2, 2), (None, 3)], TOTALS_SCHEMA))
    table.upsert(
        create_df(spark, [(1, 10)], TOTALS_SCHEMA),
        clearing=create_df(spark, [(2,)], "key INT"),
    )
    table.add(
        create_df(spark, [(1, 100), (2, 100), (None, 100), (4, 100)], TOTALS_SCHEMA)
    )
    assert_rows_equal(
        table.lookup(create_df(spark, [(1,), (None,)], "key INT")),
        [(1, 110), (None, 103)],
    )
    table.merge(create_df(spark, [(4, 1_000)], TOTALS_SCHEMA), summed)
    assert_rows_equal(table.read(), [(1, 110), (2, 100), (None, 103), (4, 1_100)])


def test_compacts_partial_aggregates_and_skips_replayed_steps(
    spark, destination, monkeypatch
):
    monkeypatch.setattr(keyed, "FEWEST_CHANGES", 2)
    table = destination.combining_table("totals", ["key"], summed)
    skipped = [
        table.add(create_df(spark, [(1, 1)], TOTALS_SCHEMA), step).skipped
        for step in "abbccd"
    ]
    assert skipped == [False, False, True, False, True, False]
    assert len(table.current_folders()) == 2
    assert_rows_equal(table.read(), [(1, 4)])
