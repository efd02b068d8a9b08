"""Models recover known signals from small synthetic datasets and return a result for every edge-case row."""

import hashlib
import json
import math
from collections import Counter

import numpy as np
import pytest

from reelmill.models import recommender
from reelmill.queries import linking, predictions
from tests.awkward_rows import film, make_named_entries, page
from tests.support import (
    assert_rows_equal,
    assert_scalable,
    create_df,
    collect_sorted_rows,
    write_tables,
)

RECENT_RELEASE_DATE = "2020-05-20"
PAST, LATER = 1_500_000_000, 1_700_000_000
MISSING_FEATURES = {
    "budget": "0",
    "runtime": None,
    "genres": None,
    "vote_count": None,
    "vote_average": "0",
    "imdb_id": None,
}
INVALID_RATINGS = [
    (None, 1, 5.0, PAST),
    (1, None, 5.0, LATER),
    (1, 1, 7.0, PAST),
    (1, 1, None, LATER),
]


def add_row_numbers(rows) -> list[tuple]:
    return [(i, *row) for i, row in enumerate(rows)]


def test_large_budget_in_either_source_predicts_popularity(spark, tmp_path):
    films = [film(i, i, budget="90000000", popularity="30") for i in range(20)]
    films += [film(i, i, budget="200000", popularity="1") for i in range(20, 40)]
    test_features = [
        {"budget": "80000000"},
        {"budget": "80"},
        {"budget": "0"},
        {"budget": "100000"},
        MISSING_FEATURES,
    ]
    films += [
        film(i, i, release_date=RECENT_RELEASE_DATE, **fields)
        for i, fields in enumerate(test_features, 40)
    ]
    data_dir = write_tables(
        tmp_path,
        catalog_rows=films,
        wiki_records=[(0, json.dumps(page(42, Budget="$80 million")))],
    )
    scores = dict(
        predictions.predict_popular_films(spark, data_dir)
        .select("id", "score")
        .collect()
    )
    assert scores[40] == scores[41] == scores[42] > 0.8
    assert scores[43] < 0.2 and 0 < scores[44] < 1


def test_rarest_language_affects_predictions_at_high_cardinality(spark, tmp_path):
    def make_film_in_language(film_id: int, language_id: int, **fields) -> dict:
        return film(film_id, film_id, original_language=f"l{language_id}", **fields)

    films = [
        make_film_in_language(i, i % 60, popularity="1", revenue="20000")
        for i in range(240)
    ]
    films += [
        make_film_in_language(i, 60, popularity="30", revenue="9000000")
        for i in range(240, 243)
    ]
    films += [
        make_film_in_language(300, 60, release_date=RECENT_RELEASE_DATE),
        make_film_in_language(301, 61, release_date=RECENT_RELEASE_DATE),
    ]
    data_dir = write_tables(tmp_path, catalog_rows=films)
    scores = dict(
        predictions.predict_popular_films(spark, data_dir)
        .select("id", "score")
        .collect()
    )
    estimates = dict(
        predictions.estimate_missing_revenue(spark, data_dir)
        .select("id", "estimate")
        .collect()
    )
    assert scores[300] > 1.5 * scores[301] and estimates[300] > 1.5 * estimates[301]


def test_token_seen_once_predicts_genre_with_large_vocabulary(spark, tmp_path):
    def make_overview(film_id: int) -> str:
        return " ".join(
            f"w{film_id // 2}x{position}" for position in range(8)
        ) + " zeppelin" * (film_id == 700)

    films = [
        film(i, i, genres=make_named_entries(f"Genre {i}"), overview=make_overview(i))
        for i in range(1_200)
    ]
    data_dir = write_tables(
        tmp_path,
        catalog_rows=[*films, film(2_000, 2_000, genres="[]", overview="A zeppelin")],
    )
    assert_rows_equal(
        predictions.predict_missing_genres(spark, data_dir).select("predicted_genre"),
        [("Genre 700",)],
    )


def test_revenue_estimate_scales_with_budget(spark, tmp_path):
    budgets = [int(1e5 * 1.15**i) for i in range(50)]
    films = [
        film(i, i, budget=str(budget), revenue=str(3 * budget))
        for i, budget in enumerate(budgets)
    ]
    films += [
        film(50, 50, budget="5000000", revenue="0"),
        film(51, 51, release_date=None, popularity="-9", **MISSING_FEATURES),
    ]
    estimates_df = predictions.estimate_missing_revenue(
        spark, write_tables(tmp_path, catalog_rows=films)
    )
    estimates = dict(estimates_df.select("id", "estimate").collect())
    assert estimates[50] == pytest.approx(15_000_000, rel=0.1)
    assert 3 * min(budgets) <= estimates[51] <= 3 * max(budgets)


def test_keyword_at_end_of_long_overview_predicts_genre(spark, tmp_path):
    train_overviews = {"Western": "the sheriff rides", "Horror": "the ghost waits"}
    films = [
        film(i, i, genres=make_named_entries(genre), overview=train_overviews[genre])
        for i, genre in enumerate([*train_overviews] * 5)
    ]
    test_overviews = [
        "the " * 20_000 + "SHERIFF",
        "the " * 20_000 + "Ghost!",
        "",
        "无关的文字",
    ]
    films += [
        film(i, i, genres="[]", overview=overview)
        for i, overview in enumerate([*test_overviews, None], 10)
    ]
    predicted_df = predictions.predict_missing_genres(
        spark, write_tables(tmp_path, catalog_rows=films)
    )
    genres = dict(predicted_df.select("id", "predicted_genre").collect())
    assert (genres.pop(10), genres.pop(11)) == ("Western", "Horror")
    assert genres.keys() == {12, 13} and set(genres.values()) <= train_overviews.keys()


def test_predicted_ratings_match_reference_implementation(
    spark, tmp_path, like_a_cluster
):
    train_rows = [
        (user, movie, min(5.0, 1 + movie + user % 3 / 2))
        for user in range(12)
        for movie in (0, 0, 1, 2 + user % 2)
    ]
    mean = np.mean([rating for _, _, rating in train_rows])
    user_offsets, movie_offsets = Counter(), Counter()
    for _ in range(2):
        for movie in range(4):
            residuals = [
                rating - mean - user_offsets[user]
                for user, rated_movie, rating in train_rows
                if rated_movie == movie
            ]
            movie_offsets[movie] = sum(residuals) / (len(residuals) + 10)
        for user in range(12):
            residuals = [
                rating - mean - movie_offsets[movie]
                for rater, movie, rating in train_rows
                if rater == user
            ]
            user_offsets[user] = sum(residuals) / (len(residuals) + 5)

    test_pairs = [(0, 0), (0, 0), (2, 3), (99, 3), (2, 99), (99, 99)]
    rows = [
        *[(*row, PAST) for row in train_rows],
        *[(*pair, 3.0, LATER) for pair in test_pairs],
        *INVALID_RATINGS,
        (1, 1, 1.0, 0),
    ]
    predicted_df = predictions.predict_ratings(
        spark, write_tables(tmp_path, ratings=add_row_numbers(rows))
    )
    expected = [
        (user, movie, round(float(mean + user_offsets[user] + movie_offsets[movie]), 6))
        for user, movie in test_pairs
    ]
    assert_rows_equal(predicted_df.select("user_id", "movie_id", "predicted"), expected)


def test_cooccurrence_spans_full_user_history(spark):
    # Three users like film 1 first and film 2 last, with 40 films unique to each user in between.
    likes = {
        user: [1, *range(100 * user, 100 * user + 40), 2] for user in (1, 2, 3)
    } | {4: [1]}
    rows = [
        (user, movie, 5.0, epoch)
        for user, movies in likes.items()
        for epoch, movie in enumerate(movies, 1)
    ]
    ratings_df = create_df(
        spark,
        rows,
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT",
    )
    assert_rows_equal(
        recommender.recommend(ratings_df, count=1, min_films=1).filter("user_id = 4"),
        [(4, 1, 2, 3 / 4 + 3 / 4)],
    )


def test_recommendations_match_brute_force_scoring(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(recommender, "PLACES_PER_ROW", 7)
    rng = np.random.default_rng(6)
    history_sizes = [30, 28, 22, *rng.integers(1, 12, size=40)]
    history = {
        (user, int(movie)): float(rng.choice([2, 5]))
        for user, size in enumerate(history_sizes)
        for movie in rng.permutation(30)[:size]
    }
    rows = [
        (*pair, rating, epoch) for epoch, (pair, rating) in enumerate(history.items())
    ]
    ratings_df = create_df(
        spark,
        rows + rows[:9],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT",
    )
    liked_by = {
        movie: {
            user
            for user, rated_movie, rating, _ in rows
            if (rated_movie, rating) == (movie, 5)
        }
        for movie in range(30)
    }
    similarity = {}
    for movie, users in liked_by.items():
        candidates = [
            (-len(users & other_users) / len(users | other_users), other)
            for other, other_users in liked_by.items()
            if len(users & other_users) >= 3
        ]
        neighbours = [entry for entry in sorted(candidates) if entry[1] != movie][:10]
        similarity |= {(movie, other): round(-score, 7) for score, other in neighbours}
    assert similarity
    rating_counts = Counter(movie for _, movie in history)
    expected = []
    for user in (user for user, size in enumerate(history_sizes) if size >= 5):
        liked_movies = [
            movie for movie in rating_counts if history.get((user, movie)) == 5
        ]
        scores = {
            movie: count / len(history_sizes)
            + round(
                sum(
                    similarity.get((liked_movie, movie), 0)
                    for liked_movie in liked_movies
                ),
                7,
            )
            for movie, count in rating_counts.items()
            if (user, movie) not in history
        }
        top_movies = sorted(scores, key=lambda movie: (-scores[movie], movie))[:10]
        expected += [
            (user, rank, movie, scores[movie])
            for rank, movie in enumerate(top_movies, 1)
        ]
    assert_rows_equal(recommender.recommend(ratings_df), expected)


def test_distinct_distributions_form_clusters_ordered_by_rating(spark, tmp_path):
    rating_patterns = [[0.5], [1.5, 2.0], [0.5, 5.0], [3.5], [5.0]]
    ratings_by_movie = {
        movie: rating_patterns[movie % 5] * (50 + movie) for movie in range(15)
    } | {15: [3.0] * 49}
    rows = [
        (user, movie, rating, None)
        for movie, ratings in ratings_by_movie.items()
        for user, rating in enumerate(ratings)
    ]
    clusters_df = predictions.cluster_rating_shapes(
        spark, write_tables(tmp_path, ratings=add_row_numbers(rows + INVALID_RATINGS))
    )
    assert_rows_equal(
        clusters_df,
        [(movie, len(ratings_by_movie[movie]), movie % 5, 0.0) for movie in range(15)],
    )


def test_duplicate_unlinked_pages_match_first_catalog_duplicate(spark, tmp_path):
    unlinked_page = json.dumps(page(1, {"Running time": "100 minutes"}, imdb_link=None))
    duplicate_films = [film(i, 1) for i in range(7, 300)]
    data_dir = write_tables(
        tmp_path,
        wiki_records=[(i, unlinked_page) for i in range(300)],
        catalog_rows=duplicate_films,
    )
    proposals_df = linking.learn_film_matcher(spark, data_dir).select(
        "src_order_wiki", "src_order_kaggle", "verdict"
    )
    assert_rows_equal(proposals_df, [(i, 7, "proposed") for i in range(300)])


def test_matcher_classifies_every_page_and_proposes_matches_for_bad_links(
    spark, tmp_path
):
    titles = [hashlib.sha256(bytes([i])).hexdigest()[:14] for i in range(31)]

    def make_page_json(i: int, linked_id: int) -> str:
        fields = {
            "Running time": f"{60 + 4 * i} minutes",
            "Budget": f"${1 + i * i} million",
        }
        return json.dumps(
            page(
                linked_id,
                fields,
                title=titles[i],
                year=1930 + 3 * i if i < 30 else 2**63 - 1,
            )
        )

    films = [
        film(
            i,
            i,
            title=titles[i],
            runtime=str(60 + 4 * i),
            budget=f"{1 + i * i}000000",
            release_date=f"{year}-05-20",
        )
        for i, year in enumerate(range(1930, 2020, 3))
    ]
    links = {**{i: i for i in range(28)}, 28: 777, 29: 3, 30: 888}
    data_dir = write_tables(
        tmp_path,
        catalog_rows=films,
        wiki_records=[(i, make_page_json(i, links[i])) for i in links],
    )
    verdicts_df = linking.learn_film_matcher(spark, data_dir).select(
        "src_order_wiki", "src_order_kaggle", "link", "verdict"
    )
    bad_link_rows = [
        (28, 28, "dangling", "proposed"),
        (29, 3, "found", "suspect"),
        (29, 29, "found", "proposed"),
    ]
    assert_rows_equal(
        verdicts_df,
        [
            *[(i, i, "found", "confirmed") for i in range(28)],
            *bad_link_rows,
            (30, None, "dangling", "unmatched"),
        ],
    )


def test_suggests_aliases_when_crawl_renames_most_keys(spark, tmp_path):
    original_page = page(
        1,
        {
            "Country": "Peru",
            "Starring": "Bo Tarn",
            "Language": "Quechua",
            "Running time": "95 minutes",
        },
    )
    renamed_page = {
        key if key == "url" else f"{key.upper()}:": value
        for key, value in original_page.items()
    }
    data_dir = write_tables(
        tmp_path,
        wiki_records=[(0, json.dumps(original_page))],
        wiki_files=[(0, json.dumps([renamed_page]))],
    )
    expected = [
        (f"{key.upper()}:", key.replace("Directed by", "Director"))
        for key in original_page
        if key != "url"
    ]
    assert_rows_equal(
        linking.suggest_key_aliases(spark, data_dir).select("field", "canonical_key"),
        expected,
    )


def test_detects_renamed_key_from_values_alone(spark, tmp_path):
    common_fields = {
        "Country": "Peru",
        "Starring": ["Bo Tarn"],
        "Language": None,
        "Sound": "mono",
    }
    dump = [
        page(i, common_fields | {"Running time": f"{90 + i} minutes"}) for i in range(8)
    ]
    recrawl = [
        page(i, common_fields | {"Spieldauer": ["95 minutes"]}) for i in range(4)
    ]
    pages = list(enumerate([*map(json.dumps, dump), "{}", "cut"]))
    data_dir = write_tables(
        tmp_path, wiki_records=pages, wiki_files=[(0, json.dumps(recrawl))]
    )
    suggestions_df = linking.suggest_key_aliases(spark, data_dir).select(
        "field", "canonical_key", "record_count"
    )
    assert_rows_equal(suggestions_df, [("Spieldauer", "Running time", 4)])


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_popular_films,
        predictions.estimate_missing_revenue,
        predictions.predict_missing_genres,
        predictions.predict_ratings,
        predictions.recommend_films,
        predictions.cluster_rating_shapes,
        linking.learn_film_matcher,
        linking.suggest_key_aliases,
    ],
)
def test_models_handle_small_or_empty_training_sets(request, spark, job, dataset):
    result_df = job(spark, request.getfixturevalue(dataset))
    assert_scalable(result_df)
    outputs = [row[-1] for row in collect_sorted_rows(result_df)]
    assert bool(outputs) == (dataset == "awkward_dir")
    assert all(isinstance(output, str) or math.isfinite(output) for output in outputs)
