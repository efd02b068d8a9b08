"""Tests for profiling, distribution and pivot operators on arbitrary tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.operators import distributions, profiling, reshape
from reelmill.queries import ratings
from tests.support import (
    assert_rows_equal,
    create_df,
    run_duckdb_query,
    collect_sorted_rows,
)


def test_summaries_of_continuous_values_match_numpy(spark, like_a_cluster):
    samples = {
        "many": np.random.default_rng(1).lognormal(size=1_002) + 1e6,
        "two": np.array([-1.0, 4.0]),
        None: np.ones(5),
    }
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    df = create_df(
        spark,
        [*rows, ("many", None), ("many", float("nan")), ("void", float("inf"))],
        "name STRING, x DOUBLE",
    )
    expected = [
        (
            name,
            len(x),
            *map(
                float,
                [x.mean(), x.std(ddof=1), *np.percentile(x, [0, 25, 50, 75, 100])],
            ),
        )
        for name, x in samples.items()
    ]
    assert_rows_equal(distributions.describe(df, "x", by=["name"]), expected)


@pytest.mark.parametrize("values", [[0.0, 1.0, 2.5, 5.0, 7.5, 10.0, 10.0], [3.0, 3.0]])
def test_histograms_match_numpy(spark, values):
    counts, edges = map(np.ndarray.tolist, np.histogram(values, bins=4))
    df = create_df(spark, [(value,) for value in [*values, None]], "x DOUBLE")
    assert_rows_equal(
        distributions.histogram(df, "x", bins=4),
        zip(range(1, 5), edges, edges[1:], counts),
    )


def test_detects_constant_columns_of_any_type(spark):
    df = spark.range(2).selectExpr(
        "CAST(NULL AS INT) AS nulls",
        "nullif(id, 0) AS one_and_null",
        "array('a', 'b') AS `same.list`",
        "if(id = 0, map('a', 1, 'b', 2), map('b', 2, 'a', 1)) AS same_map",
        "named_struct('inner', array(parse_json(CAST(id AS STRING)))) AS nested_variants",
    )
    constant_columns = {
        name
        for name, is_constant in collect_sorted_rows(profiling.constant_columns(df))
        if is_constant
    }
    assert constant_columns == {"nulls", "same.list", "same_map"}


def test_drops_sparse_columns_from_typed_table(spark):
    df = spark.range(10).select(
        F.when(F.col("id") < 1, 1).alias("a.b"), F.when(F.col("id") < 2, 1).alias("c.d")
    )
    assert profiling.drop_sparse_columns(df).columns == ["c.d"]
    assert profiling.drop_sparse_columns(df, null_share=0.5).columns == []
    assert collect_sorted_rows(profiling.table_info(df)) == [
        (1, "a.b", "int", 1, 9),
        (2, "c.d", "int", 2, 8),
    ]


def test_value_counts_can_exclude_nulls(spark):
    df = create_df(spark, [(None,), (None,), ("b",), ("a",)], "x STRING")
    assert collect_sorted_rows(profiling.value_counts(df, ["x"], keep_null=False)) == [
        ("x", 1, "a", 1),
        ("x", 2, "b", 1),
    ]


def test_pivot_cells_without_rows_stay_null(spark):
    rows = [
        (1, 4.0, 7),
        (1, 4.0, 8),
        (2, 0.5, 7),
        (2, 4.0, None),
        (None, 1.0, 7),
        (3, None, 7),
    ]
    pivot_df = reshape.pivot_counts(
        create_df(spark, rows, "film INT, stars DOUBLE, user INT"),
        "film",
        "stars",
        "user",
    )
    assert pivot_df.columns == ["film", "0.5", "4.0"]
    assert collect_sorted_rows(pivot_df) == [(1, None, 2), (2, 1, 0)]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_ratings_pivot_matches_sql_counts(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    pivot_df = ratings.pivot_counts(spark, data_dir)
    cells = {
        (row[0], name): n
        for row in collect_sorted_rows(pivot_df)
        for name, n in zip(pivot_df.columns[1:], row[1:])
        if n is not None
    }
    counts = run_duckdb_query(
        data_dir, "SELECT movie_id, rating, count(user_id) FROM ratings GROUP BY ALL"
    )
    assert cells == {
        (film, f"rating_{rating}"): n
        for film, rating, n in counts
        if None not in (film, rating)
    }
