"""Physical plans of the main jobs contain no unnecessary reads or shuffles."""

import re

import pytest

from reelmill.queries import comparison, films, inputs, ratings, text_values
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def no_broadcasts(session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (text_values.normalize_durations, 0),
        (inputs.clean_catalog, 0),
        (inputs.clean_infoboxes, 1),
        (ratings.film_rating_stats, 1),
        (films.build_movies, 2),
        (films.movies_with_ratings, 4),
    ],
)
def test_number_of_shuffles(spark, sample_dir, job, shuffles):
    assert get_physical_plan(job(spark, sample_dir)).count("Exchange ") == shuffles


def test_each_page_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(films.build_movies(spark, sample_dir)).count(
            "from_json(StructField(pair"
        )
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert get_scanned_columns(
        get_physical_plan(ratings.pivot_rating_counts(spark, sample_dir))
    ) == {"user_id", "movie_id", "rating"}
    plan = get_physical_plan(comparison.title_mismatches(spark, sample_dir))
    assert not get_scanned_columns(plan) & {"overview", "genres", "revenue"}
    assert "EqualTo(adult,False)" in plan


def test_unused_infobox_columns_are_not_computed(spark, sample_dir):
    assert "illi?on" not in get_physical_plan(
        comparison.title_mismatches(spark, sample_dir)
    )


def test_slice_pushes_down_key_range_filter(spark, sample_dir):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(src_order",
        get_physical_plan(ratings.slice_rows(spark, sample_dir)),
    )
