"""Monthly trends scale to more ratings by adding tasks, keeping rows per task bounded."""

from datetime import date

from reelmill.plans.rating_reports import trending_films
from tests.support import assert_rows_equal, create_df, measure_rows_per_task


def test_trending_films_respects_rows_per_task_limit(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("reelmill.operators.partitioning.ROWS_PER_TASK", 100)
    rows = [
        (user_id, 7, epoch)
        for epoch, user_count in [(1, 600), (2, 50), (3_000_000, 1_000)]
        for user_id in range(user_count)
    ]
    trends = trending_films(
        create_df(spark, rows, "user_id BIGINT, movie_id BIGINT, rated_epoch BIGINT")
    )
    assert measure_rows_per_task(trends) <= 100
    assert_rows_equal(
        trends,
        [
            (date(1970, 1, 1), 1, 7, 600, 0, 600),
            (date(1970, 2, 1), 1, 7, 1_000, 600, 400),
        ],
    )
