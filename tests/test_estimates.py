"""Tests that approximate queries match the exact results within their error bounds."""

import bisect

import pytest

from reelmill.queries import estimates
from reelmill.queries.shared_sql import (
    CATALOG_CTE,
    HAS_VALID_EPOCH,
    HAS_IDS,
    INFOBOX_CTES,
    RATED_ON,
)
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - exact_value) <= 0.05 * exact_value
        for key, exact_value in exact.items()
    )


def test_film_audience(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT movie_id, count(*), count(DISTINCT user_id),
            count(DISTINCT user_id) FILTER (year({RATED_ON}) >= 2020)
        FROM ratings WHERE {HAS_IDS} AND {HAS_VALID_EPOCH} GROUP BY 1""",
    )
    estimated = collect_sorted_rows(estimates.approx_film_audience(spark, data_dir))
    assert_rows_equal([row[:2] for row in estimated], [row[:2] for row in exact])
    for column_index in (2, 3):
        assert_close(
            *[
                {row[0]: row[column_index] for row in rows}
                for rows in (estimated, exact)
            ]
        )


def test_duplicate_rows_do_not_change_audience_estimate(spark, tmp_path):
    ratings = [
        (user_id, 1, 3.0, 1_400_000_000 + user_id * 9_000) for user_id in range(30_000)
    ]
    baseline_df, duplicated_df = (
        estimates.approx_film_audience(
            spark,
            write_tables(
                tmp_path / name, ratings=[(i, *row) for i, row in enumerate(rows)]
            ),
        )
        for name, rows in {"once": ratings, "twice": ratings[::-1] + ratings}.items()
    )
    assert_rows_equal(
        baseline_df.drop("rating_count"), duplicated_df.drop("rating_count")
    )


def test_key_cardinality(spark, data_dir):
    sql = f"WITH {INFOBOX_CTES} SELECT field, count(*), count(DISTINCT value_json) FROM cells WHERE kind <> 'null' GROUP BY 1"
    estimated = collect_sorted_rows(estimates.approx_key_cardinality(spark, data_dir))
    exact = run_duckdb_query(data_dir, sql)
    assert_close(*[{row[:2]: row[2] for row in rows} for rows in (estimated, exact)])


def test_quantiles(spark, data_dir):
    sql_by_field = {
        name: f"SELECT {name}::DOUBLE AS x FROM ratings WHERE isfinite(x)"
        for name in ("rating", "rated_epoch")
    }
    for name in ("budget", "revenue", "runtime", "popularity"):
        sql_by_field[name] = (
            f"WITH {CATALOG_CTE} SELECT {name}::DOUBLE AS x FROM catalog WHERE x > 0"
        )
    sorted_values = {
        name: sorted(value for (value,) in run_duckdb_query(data_dir, sql))
        for name, sql in sql_by_field.items()
    }
    quantile_rows = collect_sorted_rows(estimates.approx_quantiles(spark, data_dir))
    assert len(quantile_rows) == 5 * sum(map(bool, sorted_values.values()))
    for field, percentile, count, estimate in quantile_rows:
        lower_rank = bisect.bisect_left(sorted_values[field], estimate)
        upper_rank = bisect.bisect_right(sorted_values[field], estimate)
        assert count == len(sorted_values[field]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.001) * count + 1
            and upper_rank >= (percentile / 100 - 0.001) * count - 1
        )


def assert_frequent_films(spark, data_dir: str) -> None:
    exact = dict(
        run_duckdb_query(
            data_dir,
            "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(exact.values())
    estimated = collect_sorted_rows(estimates.approx_most_rated_films(spark, data_dir))
    assert {film_id for film_id, count in exact.items() if count >= total / 1_000} <= {
        row[0] for row in estimated
    }
    for film_id, estimate, total_rows in estimated:
        assert (
            total_rows == total
            and exact[film_id] >= total / 2_000
            and abs(estimate - exact[film_id]) <= total / 2_000
        )


def test_most_rated_films(spark, data_dir):
    assert_frequent_films(spark, data_dir)


def test_most_rated_films_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    film_ids = [i % 250 if i % 4 == 0 else i + 250 for i in range(200_000)]
    assert_frequent_films(
        spark,
        write_tables(
            tmp_path, ratings=[(i, 1, film_id) for i, film_id in enumerate(film_ids)]
        ),
    )
