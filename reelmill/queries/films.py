"""Jobs that build the reconciled film table and report on genres, cast and crew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.joins import salted_join
from reelmill.plans import film_reports, movies
from reelmill.plans.ratings import rating_distribution
from reelmill.queries import inputs
from reelmill.sources.tables import read_table


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film table by joining the cleaned sources, dropping false matches and reconciling values."""
    return inputs.film_table(spark, data_dir)


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the film table with a count for each rating value from 0.5 to 5.0."""
    sources = inputs.clean_infoboxes(spark, data_dir), inputs.clean_catalog(
        spark, data_dir
    )
    return movies.build_rated_movies(*sources, read_table(spark, data_dir, "ratings"))


def join_left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rating counts onto all cleaned catalog rows, with or without an infobox; unrated films get nulls."""
    films_df = inputs.clean_catalog(spark, data_dir).select(
        F.col("id").alias("movie_id"), "src_order", "title"
    )
    rating_counts_df = rating_distribution(read_table(spark, data_dir, "ratings"))
    return salted_join(
        films_df, rating_counts_df, ["movie_id"], spread_by="src_order", how="left"
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table of film IDs, titles and URLs."""
    return inputs.film_table(spark, data_dir).select(
        "kaggle_id", "imdb_id", "title", "wikipedia_url", "imdb_link"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the joined columns in ``movies.COLUMN_RENAMES``, without reconciling their values."""
    joined_df = inputs.joined_sources(spark, data_dir)
    return joined_df.select(*movies.COLUMN_RENAMES).withColumnsRenamed(
        movies.COLUMN_RENAMES
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned infoboxes without the columns for which the catalog is the preferred source."""
    return inputs.clean_infoboxes(spark, data_dir).drop(
        "title", "release_date", "languages", "production_companies"
    )


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each film's release year, cast size and return on budget; missing inputs produce null."""
    derived_cols = {
        "release_year": F.year("release_date"),
        "cast_size": F.array_size("starring"),
        "return_on_budget": F.try_divide("revenue", "budget"),
    }
    return (
        inputs.film_table(spark, data_dir)
        .withColumns(derived_cols)
        .select("imdb_id", "kaggle_id", *derived_cols)
    )


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the film table's cast and crew arrays into a single credits table for SQL joins."""
    return movies.film_credits(inputs.film_table(spark, data_dir))


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated films per genre, among those with at least 50 ratings."""
    return film_reports.top_per_genre(
        inputs.film_table(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, budget, revenue and median return by genre and year; subtotals count each film once."""
    return film_reports.genre_year_summary(inputs.film_table(spark, data_dir))


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time director performance for each film, using only earlier releases."""
    return film_reports.director_track_record(inputs.film_table(spark, data_dir))


def vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ratings join to the correct films by comparing them with catalog votes per decade."""
    return film_reports.vote_agreement(
        inputs.clean_catalog(spark, data_dir), read_table(spark, data_dir, "ratings")
    )
