"""Tests that co-occurrence counting does not shuffle pairs below the minimum co-occurrence count."""

from reelmill.operators.cooccurrence import most_similar
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    collect_shuffle_stats,
)


def test_shuffle_size_scales_with_edges_not_pairs(spark, like_a_cluster):
    edges = [
        (film_id, user_id)
        for user_id in range(30)
        for film_id in (-1, -2, *range(40 * user_id, 40 * user_id + 40))
    ]
    edges += [
        (film_id, 100 + 2 * film_id + offset)
        for film_id in range(1_200)
        for offset in range(2)
    ]
    similar_df = most_similar(
        create_df(spark, edges, "film INT, fan INT"), "film", "fan", 3, 10
    )
    assert sum(num_rows for num_rows, _ in collect_shuffle_stats(similar_df)) < 4 * len(
        edges
    )
    assert_rows_equal(similar_df, [(-1, 1, -2, 30, 1.0), (-2, 1, -1, 30, 1.0)])


def test_shuffle_size_grows_at_most_linearly_with_adjacency_list_length(
    spark, like_a_cluster
):
    def count_shuffled_rows(list_length: int) -> int:
        user_expr = (
            f"explode(array(id DIV {list_length}, -1 - 2 * id, -2 - 2 * id)) AS fan"
        )
        edges_df = spark.range(20 * list_length).selectExpr("id AS film", user_expr)
        popular_edges_df = spark.range(20).selectExpr(
            "explode(array(-1L, -2L)) AS film", "id AS fan"
        )
        similar_df = most_similar(
            edges_df.union(popular_edges_df), "film", "fan", 3, 10
        )
        total_rows = sum(num_rows for num_rows, _ in collect_shuffle_stats(similar_df))
        assert_rows_equal(similar_df, [(-1, 1, -2, 20, 1.0), (-2, 1, -1, 20, 1.0)])
        return total_rows

    assert count_shuffled_rows(3_000) <= 10 * count_shuffled_rows(300)


def test_oversized_bands_increase_partition_count_without_changing_result(
    spark, like_a_cluster, monkeypatch
):
    edges_df = spark.range(6_000).selectExpr(
        "pmod(hash(id), 900) AS film", "id % 30 AS fan"
    )
    expected = collect_sorted_rows(most_similar(edges_df, "film", "fan", 3, 10))
    monkeypatch.setattr("reelmill.operators.partitioning.ROWS_PER_TASK", 300)
    similar_df = most_similar(edges_df, "film", "fan", 3, 10)
    assert (
        max(num_partitions for _, num_partitions in collect_shuffle_stats(similar_df))
        > 6_000 / 300
    )
    assert_rows_equal(similar_df, expected)
