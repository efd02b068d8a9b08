"""Fitting offsets with a broadcast vector matches the join-based fit and avoids a join per iteration."""

from reelmill.models import rating_offsets
from reelmill.models.rating_offsets import RatingOffsets
from reelmill.scratch import checkpoint_table
from tests.support import assert_rows_equal, create_df, collect_shuffle_stats


def test_broadcast_fit_matches_join_fit_without_per_iteration_joins(
    spark, like_a_cluster, monkeypatch
):
    rows = [
        (user, 2**40 + film, 1.0 + (user * film) % 5)
        for user in range(30)
        for film in (1, 1, user % 7, user % 4)
    ]
    ratings_df = create_df(
        spark, rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
    )
    with monkeypatch.context() as patch:
        patch.delattr(rating_offsets, "passes_between")
        broadcast_model = RatingOffsets.fit(ratings_df, 3)
    monkeypatch.setattr(rating_offsets, "MAX_BROADCAST_FILMS", 0)
    join_model = RatingOffsets.fit(ratings_df, 3)
    assert_rows_equal(broadcast_model.films, join_model.films)
    assert_rows_equal(broadcast_model.users, join_model.users)


def test_iteration_avoids_shuffling_one_row_per_task_and_film(
    spark, like_a_cluster, monkeypatch
):
    film_count, shuffle_row_counts = 2_500, []

    def checkpoint_spy(df):
        if "film_offset" in df.columns:
            shuffle_row_counts.extend(
                row_count for row_count, _ in collect_shuffle_stats(df)
            )
        return checkpoint_table(df)

    columns = [
        "pmod(hash(id), 900) AS user_id",
        f"id % {film_count} AS movie_id",
        "1D + id % 9 / 2 AS rating",
    ]
    ratings_df = spark.range(20 * film_count).selectExpr(*columns)
    with monkeypatch.context() as patch:
        patch.setattr(rating_offsets, "checkpoint_table", checkpoint_spy)
        broadcast_model = RatingOffsets.fit(ratings_df, 2)
    assert sum(shuffle_row_counts) < 2.5 * film_count
    monkeypatch.setattr(rating_offsets, "MAX_BROADCAST_FILMS", 0)
    assert_rows_equal(broadcast_model.films, RatingOffsets.fit(ratings_df, 2).films)
