"""Queries on the rating log: data quality checks, per-film counts and statistics, and user and monthly activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.casts import utc_date
from reelmill.operators import distributions, reshape
from reelmill.operators.ordering import select_slices
from reelmill.plans import catalog, rating_reports
from reelmill.plans.ratings import (
    COUNT_COLUMNS,
    has_valid_timestamp,
    rating_counts,
    rating_distribution,
    with_rated_at,
)
from reelmill.queries import inputs
from reelmill.sources.tables import read_table


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of the rating log in arrival order."""
    return _read_ratings(spark, data_dir).orderBy("src_order").limit(count)


def slice_rows(
    spark: SparkSession, data_dir: str, rows: slice = slice(-1_000, None)
) -> DataFrame:
    """Return a positional slice of the rating log, by default the last 1,000 rows in arrival order."""
    return select_slices(
        _read_ratings(spark, data_dir), "src_order", {"rows": rows}, "section", "row_no"
    ).drop("section")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each rating's epoch seconds to a UTC timestamp, regardless of the session time zone."""
    return with_rated_at(_read_ratings(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by film and rating value."""
    return rating_counts(_read_ratings(spark, data_dir))


def pivot_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per film with a count column for each of the ten valid rating values."""
    return rating_distribution(_read_ratings(spark, data_dir))


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per film with a count column for each observed rating value, including invalid ones."""
    return rating_distribution(_read_ratings(spark, data_dir), values=None)


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each film's ratings per UTC weekday, in columns ``weekday_0`` (Monday) to ``weekday_6``."""
    with_weekday = (
        _read_ratings(spark, data_dir)
        .filter(has_valid_timestamp())
        .withColumn("weekday", F.weekday(utc_date(F.col("rated_epoch"))))
    )
    counts = reshape.pivot_counts(
        with_weekday, "movie_id", "weekday", "user_id", values=range(7)
    )
    return reshape.prefix_columns(counts, "weekday_", keep=["movie_id"])


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's mean, standard deviation and exact quartiles using only its ten rating counts."""
    stats = distributions.describe_counts(
        pivot_rating_counts(spark, data_dir), "movie_id", COUNT_COLUMNS
    )
    return stats.withColumnRenamed("value_count", "rating_count")


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over all rating values as a sanity check."""
    return distributions.describe(
        _read_ratings(spark, data_dir), "rating"
    ).withColumnRenamed("value_count", "rating_count")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating values with ten equal-width bins."""
    return distributions.histogram(
        _read_ratings(spark, data_dir), "rating"
    ).withColumnRenamed("value_count", "rating_count")


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid ratings and timestamps, duplicates and unknown film IDs before loading."""
    return rating_reports.run_quality_checks(
        _read_ratings(spark, data_dir), read_table(spark, data_dir, "catalog_rows")
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and film by event time, ignoring late-arriving older ratings."""
    return rating_reports.current_ratings(_read_ratings(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a film's daily rating volume that could distort its counts."""
    return rating_reports.detect_bursts(_read_ratings(spark, data_dir))


def monthly_trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten films by month-over-month increase in distinct raters."""
    return rating_reports.trending_films(_read_ratings(spark, data_dir))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, mean rating and most-rated genre."""
    genres = catalog.film_genres(inputs.clean_catalog(spark, data_dir))
    return rating_reports.user_profiles(_read_ratings(spark, data_dir), genres)
