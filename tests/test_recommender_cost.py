"""The recommender scales to more ratings by adding tasks while keeping task size bounded."""

from reelmill.models.recommender import recommend
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    measure_rows_per_task,
    collect_shuffle_stats,
)


def test_scoring_respects_rows_per_task_limit(spark, like_a_cluster, monkeypatch):
    columns = [
        "id % 100 AS user_id",
        "pmod(hash(id), 200) AS movie_id",
        "1D + id % 9 / 2 AS rating",
    ]
    ratings_df = spark.range(4_000).selectExpr(*columns)
    expected = collect_sorted_rows(recommend(ratings_df))
    monkeypatch.setattr("reelmill.operators.partitioning.ROWS_PER_TASK", 400)
    recommendations_df = recommend(ratings_df)
    assert measure_rows_per_task(recommendations_df) <= 400
    assert_rows_equal(recommendations_df, expected)


def test_neighbours_of_liked_film_are_shuffled_in_one_row(spark, like_a_cluster):
    columns = ["id % 100 AS user_id", "pmod(hash(id), 60) AS movie_id", "5D AS rating"]
    recommendations_df = recommend(spark.range(2_000).selectExpr(*columns))
    assert (
        max(row_count for row_count, _ in collect_shuffle_stats(recommendations_df))
        <= 2 * 2_000 + 100
    )
    assert len(collect_sorted_rows(recommendations_df)) == 100 * 10
