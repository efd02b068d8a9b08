"""Scoring and prediction queries. Predictive models train on data before a cutoff and hold out later rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.columns import is_true
from reelmill.functions.free_text import extract_entry_names
from reelmill.models import film_outcomes, rating_shapes, recommender
from reelmill.models.rating_offsets import RatingOffsets
from reelmill.operators.joins import salted_join
from reelmill.plans.ratings import (
    film_means,
    has_valid_timestamp,
    rating_distribution,
    valid_ratings,
)
from reelmill.queries import inputs
from reelmill.scratch import checkpoint
from reelmill.sources.tables import read_table

FILM_CUTOFF = datetime.date(2015, 1, 1)
RATING_CUTOFF = datetime.datetime(2022, 1, 1, tzinfo=datetime.UTC)
POPULAR_FROM = 10


def predict_popular_films(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FILM_CUTOFF
) -> DataFrame:
    """Predict which films released on or after the cutoff will be popular, using pre-release features."""
    catalog = inputs.clean_catalog(spark, data_dir).dropna(
        subset=["popularity", "release_date"]
    )
    labelled = catalog.withColumn("is_popular", F.col("popularity") >= POPULAR_FROM)
    catalog_features = labelled.select(
        "src_order", "id", "imdb_id", "is_popular", *film_outcomes.RELEASE_COLUMNS
    )
    wiki_budget = F.col("budget").alias("wiki_budget")
    infoboxes = inputs.clean_infoboxes(spark, data_dir).select(
        "imdb_id", wiki_budget, "running_time"
    )
    films = checkpoint(
        salted_join(
            catalog_features, infoboxes, ["imdb_id"], spread_by="src_order", how="left"
        )
    )
    is_train = F.col("release_date") < cutoff
    predictions = film_outcomes.predict_popularity(
        films.filter(is_train), films.filter(~is_train)
    )
    return predictions.select("src_order", "id", "is_popular", "score")


def estimate_missing_revenue(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FILM_CUTOFF
) -> DataFrame:
    """Predict revenue where it is missing, and for holdout films to evaluate against ``known_revenue``."""
    known_revenue = F.when(
        F.col("revenue") >= film_outcomes.MIN_VALID_AMOUNT, F.col("revenue")
    )
    feature_columns = (*film_outcomes.RELEASE_COLUMNS, *film_outcomes.RECEPTION_COLUMNS)
    films = checkpoint(
        inputs.clean_catalog(spark, data_dir).select(
            "src_order", "id", "revenue", *feature_columns
        )
    )
    is_train = is_true(F.isnotnull(known_revenue) & (F.col("release_date") < cutoff))
    predictions = film_outcomes.predict_revenue(
        films.filter(is_train), films.filter(~is_train)
    )
    return predictions.select(
        "src_order", "id", known_revenue.alias("known_revenue"), "estimate"
    )


def predict_missing_genres(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FILM_CUTOFF
) -> DataFrame:
    """Predict a genre from the overview for films without one, and for holdout films used in evaluation."""
    has_genres = is_true(F.array_size(extract_entry_names(F.col("genres"))) > 0).alias(
        "has_genres"
    )
    films_with_overview = inputs.clean_catalog(spark, data_dir).filter(
        F.isnotnull("overview")
    )
    films = checkpoint(
        films_with_overview.select(
            "src_order", "id", "release_date", "overview", "genres", has_genres
        )
    )
    is_train = is_true(F.col("has_genres") & (F.col("release_date") < cutoff))
    predictions = film_outcomes.predict_genres(
        films.filter(is_train), films.filter(~is_train)
    )
    return predictions.select("src_order", "id", "has_genres", "predicted_genre")


def debiased_film_scores(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute film scores corrected for user bias and regularized for films with few ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    model = RatingOffsets.fit(valid_ratings(ratings), iterations)
    scores = model.films.select(
        "movie_id", (F.col("film_offset") + model.mean).alias("score")
    )
    return film_means(ratings).join(scores, "movie_id")


def _split_by_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime
) -> tuple[DataFrame, DataFrame]:
    ratings = valid_ratings(read_table(spark, data_dir, "ratings")).filter(
        has_valid_timestamp()
    )
    is_train = F.col("rated_epoch") < int(cutoff.timestamp())
    return ratings.filter(is_train), ratings.filter(~is_train)


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.datetime = RATING_CUTOFF,
    iterations: int = 2,
) -> DataFrame:
    """Fit a user and film bias model on ratings before the cutoff and predict the remaining ratings.

    Each of the ``iterations`` fits the film biases and then the user biases on the full training set.
    """
    train_df, test_df = _split_by_cutoff(spark, data_dir, cutoff)
    return RatingOffsets.fit(train_df, iterations).predict(test_df.drop("rated_epoch"))


def recommend_films(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = RATING_CUTOFF
) -> DataFrame:
    """Recommend ten unseen films to each active user, training on all users' ratings before the cutoff."""
    train_df, _ = _split_by_cutoff(spark, data_dir, cutoff)
    return recommender.recommend(train_df)


def cluster_rating_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films with at least 50 ratings into five clusters by the shape of their rating distribution."""
    return rating_shapes.cluster_shapes(
        rating_distribution(read_table(spark, data_dir, "ratings"))
    )
