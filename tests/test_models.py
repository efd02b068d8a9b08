"""Models outperform simple baselines on held-out sample data, without label leakage."""

import math
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmill.models import key_aliases
from reelmill.operators.records import parse_records
from reelmill.plans.infobox import ALIASES, TYPED_KEYS
from reelmill.queries import linking, predictions
from reelmill.queries.shared_sql import (
    CATALOG_CTE,
    DATE_CONFLICT,
    HAS_VALID_EPOCH,
    MOVIES_CTES,
    STAR_COUNTS,
    VALID_RATINGS_CTE,
    names,
)
from reelmill.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, connect_duckdb, run_duckdb_query

CUTOFF_EPOCH = 1_640_995_200
TRAIN_TEST_CTES = f"""{VALID_RATINGS_CTE},
    past AS (FROM valid WHERE {HAS_VALID_EPOCH} AND rated_epoch < {CUTOFF_EPOCH}),
    later AS (FROM valid WHERE {HAS_VALID_EPOCH} AND rated_epoch >= {CUTOFF_EPOCH})"""
IS_RECENT = "try_cast(release_date AS DATE) >= DATE '2015-01-01'"


@pytest.fixture
def altered(sample_dir, tmp_path):
    """Return a factory that copies the sample tables, replacing columns of one table with SQL expressions."""

    def copy_with_overrides(table: str, **overrides: str) -> str:
        for name in SCHEMAS.keys() - {table}:
            shutil.copyfile(
                f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet"
            )
        replacements = ", ".join(
            f"{expr} AS {name}" for name, expr in overrides.items()
        )
        connect_duckdb(sample_dir).execute(
            f"COPY (SELECT * REPLACE ({replacements}) FROM {table}) TO '{tmp_path}/{table}.parquet'"
        )
        return str(tmp_path)

    return copy_with_overrides


def rmse(y_pred, y_true) -> float:
    return math.sqrt(np.mean(np.square(np.subtract(y_pred, y_true))))


def get_films_per_user(data_dir: str, split: str) -> dict[int, set[int]]:
    rows = run_duckdb_query(
        data_dir,
        f"WITH {TRAIN_TEST_CTES} SELECT user_id, list(movie_id) FROM {split} GROUP BY 1",
    )
    return {user: set(films) for user, films in rows}


def test_popular_films_score_higher(spark, sample_dir, altered):
    scored_df = predictions.predict_popular_films(spark, sample_dir)
    sql = f"""WITH {CATALOG_CTE} SELECT src_order, id, popularity >= 10
        FROM catalog WHERE popularity IS NOT NULL AND {IS_RECENT}"""
    assert_rows_equal(scored_df.drop("score"), run_duckdb_query(sample_dir, sql))
    positive_scores = [row.score for row in scored_df.where("is_popular").collect()]
    negative_scores = [row.score for row in scored_df.where("NOT is_popular").collect()]
    assert (
        np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores)) + 1) / 2
        > 0.8
    )

    all_popular_expr = (
        f"if({IS_RECENT}, regexp_replace(popularity, '^[0-9]+', '50'), popularity)"
    )
    rescored_df = predictions.predict_popular_films(
        spark, altered("catalog_rows", popularity=all_popular_expr)
    )
    assert_rows_equal(rescored_df.drop("is_popular"), scored_df.drop("is_popular"))


def test_revenue_estimates_beat_mean_baseline(spark, sample_dir, altered):
    estimates_df = predictions.estimate_missing_revenue(spark, sample_dir)
    sql = f"""WITH {CATALOG_CTE} SELECT avg(ln(if(teaches, revenue, NULL))), count(*) FILTER (teaches IS NOT TRUE)
        FROM (SELECT *, revenue >= 1000 AND NOT {IS_RECENT} AS teaches FROM catalog)"""
    ((mean_log_revenue, film_count),) = run_duckdb_query(sample_dir, sql)
    rows = estimates_df.collect()
    assert len(rows) == film_count and all(0 < row.estimate < math.inf for row in rows)
    y_pred, y_true = np.log(
        [(row.estimate, row.known_revenue) for row in rows if row.known_revenue]
    ).T
    assert rmse(y_pred, y_true) < 0.65 * rmse(mean_log_revenue, y_true)

    altered_dir = altered("catalog_rows", revenue=f"if({IS_RECENT}, '123456', revenue)")
    altered_estimates_df = predictions.estimate_missing_revenue(spark, altered_dir)
    assert_rows_equal(
        altered_estimates_df.drop("known_revenue"), estimates_df.drop("known_revenue")
    )


def test_predicted_genres_mostly_match_labels(spark, sample_dir, altered):
    predicted_df = predictions.predict_missing_genres(spark, sample_dir)
    actual_genres = dict(
        run_duckdb_query(
            sample_dir,
            f"WITH {CATALOG_CTE} SELECT src_order, {names('genres')} FROM catalog",
        )
    )
    labeled_rows = predicted_df.where("has_genres").collect()
    assert (
        np.mean(
            [
                row.predicted_genre in actual_genres[row.src_order]
                for row in labeled_rows
            ]
        )
        > 0.75
    )

    altered_dir = altered(
        "catalog_rows",
        genres=f"if({IS_RECENT}, '[]', genres)",
        overview="upper(overview)",
    )
    assert_rows_equal(
        predictions.predict_missing_genres(spark, altered_dir).drop("has_genres"),
        predicted_df.drop("has_genres"),
    )


def test_predicted_ratings_beat_mean_baseline(spark, sample_dir, altered):
    predicted_df = predictions.predict_ratings(spark, sample_dir)
    test_rows = run_duckdb_query(
        sample_dir, f"WITH {TRAIN_TEST_CTES} SELECT * EXCLUDE (rated_epoch) FROM later"
    )
    assert_rows_equal(predicted_df.drop("predicted"), test_rows)
    ((mean,),) = run_duckdb_query(
        sample_dir, f"WITH {TRAIN_TEST_CTES} SELECT avg(rating) FROM past"
    )
    has_min_ratings = dict(
        run_duckdb_query(
            sample_dir,
            f"WITH {TRAIN_TEST_CTES} SELECT movie_id, count(*) >= 10 FROM past GROUP BY 1",
        )
    )
    y_pred, y_true = zip(
        *[
            (row.predicted, row.rating)
            for row in predicted_df.collect()
            if has_min_ratings.get(row.movie_id)
        ]
    )
    assert rmse(y_pred, y_true) < 0.92 * rmse(mean, y_true)

    altered_dir = altered(
        "ratings", rating=f"if(rated_epoch >= {CUTOFF_EPOCH} AND rating = 4, 1, rating)"
    )
    assert_rows_equal(
        predictions.predict_ratings(spark, altered_dir).drop("rating"),
        predicted_df.drop("rating"),
    )


def test_recommendation_hit_rate_is_at_least_popularity_baseline(spark, sample_dir):
    train_films = get_films_per_user(sample_dir, "past")
    test_films = get_films_per_user(sample_dir, "later")
    model_recs = defaultdict(set)
    for row in predictions.recommend_films(spark, sample_dir).collect():
        model_recs[row.user_id].add(row.movie_id)
    assert model_recs.keys() == {
        user for user, films in train_films.items() if len(films) >= 5
    }
    assert all(
        len(films - train_films[user]) == 10 for user, films in model_recs.items()
    )

    films_by_popularity = [
        film
        for film, _ in Counter(
            film for films in train_films.values() for film in films
        ).most_common()
    ]
    test_users = model_recs.keys() & test_films.keys()
    baseline_recs = {
        user: set(
            [film for film in films_by_popularity if film not in train_films[user]][:10]
        )
        for user in test_users
    }
    model_hits, baseline_hits = (
        sum(bool(test_films[user] & recs[user]) for user in test_users)
        for recs in (model_recs, baseline_recs)
    )
    assert model_hits >= baseline_hits


def test_rating_distribution_clusters_have_low_inertia(spark, sample_dir):
    sql = f"WITH {VALID_RATINGS_CTE} SELECT movie_id, {STAR_COUNTS} FROM valid GROUP BY 1 HAVING count(*) >= 50 ORDER BY 1"
    counts = {
        film: [count or 0 for count in star_counts]
        for film, *star_counts in run_duckdb_query(sample_dir, sql)
    }
    distributions = np.array(
        [np.divide(star_counts, sum(star_counts)) for star_counts in counts.values()]
    )
    clusters_pdf = (
        predictions.cluster_rating_shapes(spark, sample_dir)
        .orderBy("movie_id")
        .toPandas()
    )
    assert clusters_pdf.movie_id.tolist() == list(counts) and set(
        clusters_pdf.cluster_no
    ) == set(range(5))

    centroids = np.array(
        [
            distributions[clusters_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(5)
        ]
    )
    squared_distances = np.square(distributions[:, None] - centroids).sum(axis=2)
    assert np.allclose(
        clusters_pdf.distance,
        squared_distances[range(len(distributions)), clusters_pdf.cluster_no],
    )
    assert np.mean(squared_distances.argmin(axis=1) == clusters_pdf.cluster_no) > 0.97
    assert (
        clusters_pdf.distance.sum()
        < 0.5 * np.square(distributions - distributions.mean(axis=0)).sum()
    )


def test_matcher_recovers_removed_links_and_flags_incorrect_links(
    spark, sample_dir, altered
):
    wrong_link_expr = f"{DATE_CONFLICT} AND title_wiki <> title_kaggle"
    links = run_duckdb_query(
        sample_dir,
        f"WITH {MOVIES_CTES} SELECT src_order_wiki, src_order_kaggle, {wrong_link_expr} FROM joined",
    )
    held_out = {
        (page, row) for page, row, is_wrong in links if page % 5 == 0 and not is_wrong
    }
    altered_dir = altered(
        "wiki_records",
        record_json="if(src_order % 5 = 0, replace(record_json, '/tt', '/'), record_json)",
    )
    match_rows = linking.learn_film_matcher(spark, altered_dir).collect()
    verdicts = {
        (row.src_order_wiki, row.src_order_kaggle): row.verdict for row in match_rows
    }

    held_out_pages = {page for page, _ in held_out}
    proposed = {
        pair
        for pair, verdict in verdicts.items()
        if verdict == "proposed" and pair[0] in held_out_pages
    }
    assert len(proposed & held_out) > 0.95 * len(proposed) and len(
        proposed & held_out
    ) > 0.85 * len(held_out_pages)
    retained_link_verdicts = [
        (verdicts[page, row], is_wrong) for page, row, is_wrong in links if page % 5
    ]
    assert {verdict for verdict, is_wrong in retained_link_verdicts if is_wrong} == {
        "suspect"
    }
    assert (
        np.mean(
            [
                verdict == "confirmed"
                for verdict, is_wrong in retained_link_verdicts
                if not is_wrong
            ]
        )
        > 0.95
    )


def test_suggests_held_out_aliases(spark, sample_dir):
    held_out = {
        "Length",
        "Released",
        "Country of origin",
        "Productioncompanies ",
        "Screen story by",
        "Producer",
    }
    known_aliases = {
        key: [alias for alias in aliases if alias not in held_out]
        for key, aliases in ALIASES.items()
    }
    records_df = parse_records(read_table(spark, sample_dir, "wiki_records"))
    suggestions = dict(
        key_aliases.suggest_aliases(records_df, TYPED_KEYS, known_aliases)
        .select("field", "canonical_key")
        .collect()
    )
    assert all(alias in ALIASES[suggestions[alias]] for alias in held_out)


def test_suggests_spelling_variants_and_ignores_unrelated_keys(spark, sample_dir):
    suggestions = dict(
        linking.suggest_key_aliases(spark, sample_dir)
        .select("field", "canonical_key")
        .collect()
    )
    expected_aliases = {
        "Languages": "Language",
        "Countries": "Country",
        "Release dates": "Release date",
        "Box Office": "Box office",
    }
    unrelated_keys = {
        "No. of episodes",
        "Occupation",
        "Website",
        "Aspect ratio",
        "Sound mix",
        "Born",
        "Pages",
    }
    assert expected_aliases.items() <= suggestions.items()
    assert not suggestions.keys() & unrelated_keys
