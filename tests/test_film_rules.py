"""Business rules of the film table and reports, tested on small synthetic inputs with explicit expected results."""

import json
from datetime import date

import pytest

from reelmill.operators.validation import ValidationError
from reelmill.queries import catalog, comparison, films, profiles, ratings, stored
from tests.awkward_rows import export, film, make_named_entries, page
from tests.support import assert_rows_equal, write_tables

SECONDS_PER_DAY = 86_400
NEW_YEAR_2025 = 1_735_689_600


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on wiki pages, ratings given as (user, film, rating, timestamp), and any other input tables."""

    def run_job(job, *args, pages=(), rating_rows=(), **tables):
        tables["wiki_records"] = list(enumerate(map(json.dumps, pages)))
        tables["ratings"] = [(i, *row) for i, row in enumerate(rating_rows)]
        return job(spark, write_tables(tmp_path / "landed", **tables), *args)

    return run_job


def test_only_zero_values_are_filled_from_infobox(run):
    infobox = {
        "Running time": "95 minutes",
        "Budget": "$2 million",
        "Box office": "$3,000",
    }
    values = ["0", "100", None, "0"]
    rows = [
        film(i, i, runtime=value, revenue=value, budget=value or "7")
        for i, value in enumerate(values)
    ]
    movies = run(
        films.build_movies,
        pages=[page(0, infobox), page(1, infobox), page(2, infobox), page(3)],
        catalog_rows=rows,
    )
    assert_rows_equal(
        movies.select("kaggle_id", "runtime", "budget", "revenue"),
        [
            (0, 95.0, 2e6, 3e3),
            (1, 100.0, 100.0, 100.0),
            (2, None, 7.0, None),
            (3, None, None, None),
        ],
    )


def test_date_conflict_requires_recent_wiki_date_and_old_catalog_date(run):
    dates = [
        ("December 14, 2006", "1953-08-05"),
        ("January 10, 1996", "1964-12-31"),
        ("1996", "1953-08-05"),
        (None, "1953-08-05"),
        ("2006", "1965-01-01"),
        ("2006", None),
    ]
    tables = {
        "pages": [
            page(i, {"Release date": wiki_date})
            for i, (wiki_date, _) in enumerate(dates)
        ],
        "catalog_rows": [
            film(i, i, release_date=catalog_date)
            for i, (_, catalog_date) in enumerate(dates)
        ],
    }
    assert_rows_equal(
        run(films.build_movies, **tables).select("kaggle_id"), [(2,), (3,), (4,), (5,)]
    )
    assert_rows_equal(
        run(comparison.find_date_conflicts, **tables).select("imdb_id"),
        [("tt0000000",), ("tt0000001",)],
    )


def test_film_table_filters_deduplicates_and_joins_sources(run):
    tables = {
        "pages": [
            page(
                1,
                {
                    "Director": "Loses",
                    "Directed by": "Wins",
                    "Screenplay by": "Loses",
                    "Story by": "Wins",
                },
            ),
            page(1, {"Directed by": "A later scrape"}),
            page(2, {"Directed by": None}, imdb_link="tt00000029"),
            page(3, {"No. of episodes": None}),
            page(4),
            {"title": "No director"},
        ],
        "catalog_rows": [
            film(0, 1, title="Listed"),
            film(1, 1, id="11"),
            film(2, 2),
            film(3, 3),
        ]
        + [
            film(4, 4, adult="True"),
            film(5, 4, adult=None, budget="x"),
            film(6, 4, budget="x"),
        ],
    }
    assert_rows_equal(
        run(films.build_movies, **tables).select(
            "kaggle_id", "title", "director", "writers"
        ),
        [
            (1, "Listed", ["Wins"], ["Wins"]),
            (11, "Film 1", ["Wins"], ["Wins"]),
            (2, "Film 2", None, None),
        ],
    )
    assert_rows_equal(
        run(comparison.join_coverage, **tables).drop("imdb_id"),
        [
            (1, 2, "multiplied"),
            (1, 1, "matched"),
            (0, 1, "catalog_only"),
            (1, 0, "wiki_only"),
        ],
    )
    assert_rows_equal(
        run(profiles.stage_row_counts, **tables),
        [
            ("wiki_raw", 6, None),
            ("wiki_linked", 5, 1),
            ("wiki_films", 4, 1),
            ("wiki_unique", 3, 1),
        ]
        + [
            ("catalog_raw", 7, None),
            ("catalog_not_adult", 5, 2),
            ("catalog_clean", 4, 1),
        ]
        + [("joined", 3, 1), ("movies", 3, 0), ("ratings_raw", 0, None)],
    )


def test_unused_rating_value_has_null_count(run):
    rating_rows = [
        (1, 1, 4.0, 5),
        (2, 1, 4.0, 5),
        (1, 2, 0.5, 5),
        (None, 2, 0.5, 5),
        (1, None, 4.0, 5),
    ]
    tables = {
        "pages": [page(film_id) for film_id in (1, 2, 3)],
        "catalog_rows": [film(i, i) for i in (1, 2, 3)],
    }
    rated_movies = run(films.movies_with_ratings, rating_rows=rating_rows, **tables)
    assert_rows_equal(
        rated_movies.select("kaggle_id", "`rating_0.5`", "`rating_4.0`"),
        [(1, None, 2), (2, 1, None), (3, None, None)],
    )


def test_pivot_supports_high_cardinality_rating_values(run):
    (row,) = run(
        ratings.pivot_counts, rating_rows=[(1, 7, i / 4, 5) for i in range(1_001)]
    ).collect()
    assert list(row) == [7, *[1] * 1_001] and row["rating_250.0"] == 1


def test_strict_cast_raises_on_invalid_values(run):
    rows = [
        film(0, 1),
        film(1, 2, adult="shifted", vote_average="abc"),
        film(2, 3, vote_average=None, budget="abc"),
    ]
    assert_rows_equal(
        run(catalog.cast_strict, catalog_rows=rows), [(0, 6.5), (2, None)]
    )
    with pytest.raises(ValidationError, match=r"budget \(1\)"):
        run(catalog.cast_strict, ["id", "budget"], catalog_rows=rows)
    with pytest.raises(ValidationError, match="vote_average"):
        run(catalog.cast_strict, catalog_rows=[film(0, 1, vote_average="good")])


def test_top_films_require_fifty_ratings_and_break_ties_by_count(run):
    ratings_by_film = {1: (49, 5.0), 2: (50, 4.0), 3: (51, 4.0), 4: (50, 4.0)}
    rating_rows = [
        (1, film_id, rating, 5)
        for film_id, (count, rating) in ratings_by_film.items()
        for _ in range(count)
    ]
    rows = [film(i, film_id) for i, film_id in enumerate([1, 1, 2, 3, 4])]
    top_films = run(
        films.top_films_per_genre,
        pages=map(page, ratings_by_film),
        catalog_rows=rows,
        rating_rows=rating_rows,
    )
    assert_rows_equal(
        top_films,
        [("Drama", 1, 3, 51, 4.0), ("Drama", 2, 2, 50, 4.0), ("Drama", 3, 4, 50, 4.0)],
    )


def test_multi_genre_film_is_counted_once_in_totals(run):
    rows = [
        film(
            1, 1, genres=make_named_entries("War", "Drama"), budget="10", revenue="10"
        ),
        film(2, 2, budget="10", revenue="40"),
        film(3, 3, revenue=None),
        film(4, 4, genres="[]"),
    ]
    drama = (3, 2, 20.0, 50.0, 2.5)
    war = (1, 1, 10.0, 10.0, 1.0)
    assert_rows_equal(
        run(films.genre_year_summary, pages=map(page, range(5)), catalog_rows=rows),
        [
            ("genre_year", "Drama", 2001, *drama),
            ("genre_year", "War", 2001, *war),
            ("year", None, 2001, *drama),
        ]
        + [
            ("genre", "Drama", None, *drama),
            ("genre", "War", None, *war),
            ("all", None, None, *drama),
        ],
    )


def test_director_track_record_excludes_same_day_releases(run):
    releases = [
        ("2001-01-01", "10"),
        ("2001-01-01", "0"),
        ("2001-01-11", "30"),
        ("2001-01-12", "5"),
        (None, "9"),
    ]
    rows = [
        film(i, i, release_date=day, revenue=revenue)
        for i, (day, revenue) in enumerate(releases)
    ]
    records = run(
        films.director_track_record, pages=map(page, range(5)), catalog_rows=rows
    )
    assert_rows_equal(
        records.select("prior_films", "prior_mean_revenue", "days_since_last"),
        [(0, None, None), (0, None, None), (2, 10.0, 10), (3, 20.0, 1)],
    )


def test_vote_agreement_requires_ten_votes_and_ten_ratings(run):
    votes = [
        ("10", "4", 10, 1.0),
        ("10", "8", 10, 4.0),
        ("9", "1", 10, 5.0),
        ("10", "1", 9, 5.0),
    ]
    rows = [
        film(i, i, vote_count=count, vote_average=mean)
        for i, (count, mean, _, _) in enumerate(votes)
    ]
    rating_rows = [
        (user, film_id, rating, 5)
        for film_id, (_, _, count, rating) in enumerate(votes)
        for user in range(count)
    ]
    assert_rows_equal(
        run(films.vote_agreement, catalog_rows=rows, rating_rows=rating_rows),
        [(2000, 2, 6.0, 5.0, 1.0)],
    )


def test_rating_validation_counts_failures_per_check(run):
    rating_rows = [
        (1, 1, 5.0, 1),
        (1, 1, 5.0, 1),
        (1, 1, 5.5, 0),
        (2, 9, 0.5, 4_102_444_800),
        *[(None,) * 4] * 2,
    ]
    failure_counts = {
        "null_user": 2,
        "null_movie": 2,
        "null_rating": 2,
        "null_time": 2,
        "off_scale": 1,
        "bad_time": 2,
    }
    failure_counts |= {"repeated_row": 2, "repeated_pair": 2, "unknown_movie": 1}
    checks = run(
        ratings.validate_ratings,
        rating_rows=rating_rows,
        catalog_rows=[film(0, 1, id=" 1", adult="True")],
    )
    assert_rows_equal(
        checks, [(name, count, 6) for name, count in failure_counts.items()]
    )


def test_late_arriving_older_rating_does_not_replace_latest(run):
    rating_rows = [
        (1, 1, 1.0, 9),
        (1, 1, 2.0, 9),
        (1, 1, 3.0, 8),
        (1, 1, 7.0, 10),
        (1, 1, 4.0, 10**12),
    ]
    assert_rows_equal(
        run(ratings.latest_ratings, rating_rows=rating_rows), [(1, 1, 2.0, 9, 3)]
    )


def test_quartiles_are_interpolated(run):
    rating_rows = [
        (1, 1, 1.0, 5),
        (1, 1, 2.0, 5),
        (1, 1, 3.0, 5),
        (1, 2, 4.0, 5),
        (None, 2, 1.0, 5),
    ]
    expected = [
        (1, 3, 2.0, 1.0, 1.0, 1.5, 2.0, 2.5, 3.0),
        (2, 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0),
    ]
    assert_rows_equal(run(ratings.film_rating_stats, rating_rows=rating_rows), expected)


def test_burst_requires_twenty_ratings_and_ten_times_prior_thirty_day_average(run):
    daily_counts = [
        (1, 0, 19),
        (2, 0, 20),
        (2, 30, 60),
        (3, 0, 20),
        (3, 30, 61),
        (4, 0, 20),
        (4, 31, 61),
    ]
    rating_rows = [
        (None, film_id, 1.0, NEW_YEAR_2025 - days_ago * SECONDS_PER_DAY)
        for film_id, days_ago, count in daily_counts
        for _ in range(count)
    ]
    bursts = (
        run(ratings.rating_bursts, rating_rows=rating_rows)
        .filter("rated_on = DATE '2025-01-01'")
        .drop("rated_on")
    )
    assert_rows_equal(bursts, [(2, 20, 60, 1.0), (4, 20, 0, 1.0)])


def test_trend_compares_with_previous_calendar_month(run):
    events = [(1, -1), (1, 0), (2, 0), (2, 1), (1, 60 * SECONDS_PER_DAY)]
    assert_rows_equal(
        run(
            ratings.monthly_trending_films,
            rating_rows=[
                (user, 7, None, NEW_YEAR_2025 + offset) for user, offset in events
            ],
        ),
        [
            (date(2024, 12, 1), 1, 7, 1, 0, 1),
            (date(2025, 1, 1), 1, 7, 2, 1, 1),
            (date(2025, 3, 1), 1, 7, 1, 0, 1),
        ],
    )


def test_top_genre_ties_are_broken_alphabetically(run):
    rows = [
        film(0, 1, genres=make_named_entries("War", "Drama")),
        film(1, 1, genres=make_named_entries("Action")),
    ]
    rating_rows = [(1, 1, 1.0, 5), (1, 1, 2.0, 5), (1, 9, 3.0, 5), (2, 9, 4.0, 5)]
    assert_rows_equal(
        run(ratings.user_rating_profiles, catalog_rows=rows, rating_rows=rating_rows),
        [(1, 3, 2, 2.0, "Drama", 2), (2, 1, 1, 4.0, None, None)],
    )


def test_change_log_orders_by_export_date_not_arrival(run):
    exports = [
        export(0, 3, 1, title="C", runtime=None),
        export(1, 2, 1, title="B"),
        export(2, 2, 5),
    ]
    assert_rows_equal(
        run(
            catalog.catalog_change_log,
            catalog_rows=[film(0, 1)],
            catalog_updates=exports,
        ).drop("id", "export_date"),
        [
            (1, "title", "Film 1", "B"),
            (0, "title", "B", "C"),
            (0, "runtime", "100", None),
        ],
    )


def test_ratings_join_to_catalog_version_as_of_rating_date(run, destination):
    exports = [
        export(0, 2, 1, title="February"),
        export(1, 1, 1, title="Lost"),
        export(2, 1, 1),
        export(3, 1, 2),
    ]
    rating_rows = [
        (1, film_id, rating, NEW_YEAR_2025 + offset)
        for film_id in (1, 2)
        for rating, offset in [(1.0, -1), (2.0, 0), (9.0, 0)]
    ]
    tables = {"catalog_rows": [film(0, 1)], "catalog_updates": exports}
    tables["rating_files"] = [
        (0, f"header\n1,1,5.0,{NEW_YEAR_2025 + 31 * SECONDS_PER_DAY - 1}\n1,,3.0,5")
    ]
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert_rows_equal(
        run(
            stored.ratings_by_catalog_version,
            destination,
            rating_rows=rating_rows,
            **tables,
        ).drop("popularity", "vote_count"),
        [
            (1, 1, None, january, "Film 1", 1, 1.0),
            (1, 2, january, february, "Film 1", 2, 3.5),
        ]
        + [
            (1, 3, february, None, "February", 0, None),
            (2, 1, january, None, "Film 2", 1, 2.0),
        ],
    )
    assert_rows_equal(
        destination.table("unversioned_ratings").read().select("movie_id", "rating"),
        [(2, 1.0), (None, 3.0)],
    )


def test_serialized_lists_are_normalized_into_bridge_and_dimension_tables(
    run, destination
):
    companies = """[{'name': 'No id'}, {"name": "O'Hara, {'id': 9}", 'id': 7}, {'id': '7', 'name': 'Again'}]"""
    rows = [
        film(
            0,
            1,
            genres="[]",
            production_companies=companies,
            belongs_to_collection="{'id': 7, 'name': '', 'x': None}",
        ),
        film(1, 1, genres=make_named_entries("A later row")),
        # The genres value is intentionally truncated.
        film(
            2,
            2,
            genres="[{'id': 1, 'name': 'Dra",
            production_companies="[{'id': 7, 'name': 'Renamed'}]",
        ),
        film(
            3,
            3,
            genres=None,
            spoken_languages="""[{'iso_639_1': 'ja', 'name': '"日本語"'}, {'iso_639_1': 'xx'}]""",
        ),
    ]
    assert_rows_equal(
        run(stored.load_catalog_dimensions, destination, catalog_rows=rows),
        [
            (1, "production_companies", "7", 2, "O'Hara, {'id': 9}", 2),
            (2, "production_companies", "7", 1, "O'Hara, {'id': 9}", 2),
            (1, "belongs_to_collection", "7", 1, "", 1),
            (3, "spoken_languages", "ja", 1, '"日本語"', 1),
        ],
    )
    assert_rows_equal(
        destination.table("packed_rejects").read(),
        [(2, "genres", "[{'id': 1, 'name': 'Dra")],
    )
