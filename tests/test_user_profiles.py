"""User profiles scale to more ratings by adding tasks, keeping rows per task bounded."""

from reelmill.plans.rating_reports import user_profiles
from tests.support import assert_rows_equal, create_df, measure_rows_per_task


def test_user_profiles_respects_rows_per_task_limit(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr("reelmill.operators.partitioning.ROWS_PER_TASK", 100)
    rows = [
        (user_id, movie_id, rating)
        for user_id in range(400)
        for movie_id, rating in [(1, 1.0), (1, 2.0), (2, 4.0), (3, 5.0)]
    ]
    ratings = create_df(
        spark,
        [*rows, (-1, 3, 2.0), (-1, 4, 3.0)],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE",
    )
    genres = create_df(
        spark,
        [(1, ["War", "Drama"]), (2, ["Action"]), (3, [])],
        "movie_id BIGINT, genres ARRAY<STRING>",
    )
    profiles = user_profiles(ratings, genres)
    assert measure_rows_per_task(profiles) <= 100
    assert_rows_equal(
        profiles,
        [
            *[(user_id, 4, 3, 3.0, "Drama", 2) for user_id in range(400)],
            (-1, 2, 2, 2.5, None, None),
        ],
    )
