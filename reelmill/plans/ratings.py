"""Validation rules and per-film aggregations for the rating log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.casts import utc_timestamp
from reelmill.operators import reshape
from reelmill.operators.joins import SALT_COLUMN, HotKeys
from reelmill.operators.partitioning import tasks_for
from reelmill.sources import csv_files
from reelmill.sources.tables import RATING_FIELDS

# Allowed rating values, and the valid timestamp range in Unix epoch seconds (before 2100).
SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))
VALID_EPOCH_RANGE = (1, 4_102_444_799)

COUNT_PREFIX = "rating_"
COUNT_COLUMNS = {stars: f"{COUNT_PREFIX}{stars}" for stars in SCALE}


def has_ids() -> Column:
    """Return whether ``user_id`` and ``movie_id`` are both non-null."""
    return F.isnotnull("user_id") & F.isnotnull("movie_id")


def is_on_scale() -> Column:
    """Return whether the rating is one of the ten values of ``SCALE``."""
    return F.col("rating").isin(*SCALE)


def has_valid_timestamp() -> Column:
    """Return whether ``rated_epoch`` is within ``VALID_EPOCH_RANGE``."""
    return F.col("rated_epoch").between(*VALID_EPOCH_RANGE)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to rows with non-null user and film IDs and a rating in ``SCALE``."""
    return ratings.filter(has_ids() & is_on_scale())


def parse_rating_files(files: DataFrame) -> DataFrame:
    """Parse rating files (file_no, file_text) and return the valid lines as typed rows."""
    return csv_files.filter_valid_lines(
        csv_files.parse_csv_lines(files, RATING_FIELDS)
    ).drop("file_no")


def with_rated_at(ratings: DataFrame) -> DataFrame:
    """Replace ``rated_epoch`` with ``rated_at``, a timezone-naive UTC timestamp."""
    return ratings.withColumn("rated_at", utc_timestamp(F.col("rated_epoch"))).drop(
        "rated_epoch"
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count rows with a non-null user per film and rating, including off-scale ratings. Supports streaming input."""
    return reshape.group_count(
        ratings, ["movie_id", "rating"], "user_id", "rating_count"
    )


def rating_distribution(
    ratings: DataFrame, values: tuple[float, ...] | None = SCALE
) -> DataFrame:
    """One row per film with the counts ``rating_0.5`` to ``rating_5.0``, null where nobody gave that rating.

    With ``values=None`` every rating found in the data gets a column.
    """
    counts = reshape.pivot_counts(ratings, "movie_id", "rating", "user_id", values)
    return reshape.prefix_columns(counts, COUNT_PREFIX, keep=["movie_id"])


def film_means(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count`` and ``mean_rating`` over each film's valid ratings."""
    per_film = valid_ratings(ratings).groupBy("movie_id")
    return per_film.agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating")
    )


def aggregate_user_film_pairs(
    ratings: DataFrame, films: DataFrame, how: str = "inner"
) -> DataFrame:
    """Count (``rows``) and sum (``stars``) ratings per user and film, then join to ``films`` (one row per film).

    The result is partitioned by user, so grouping by user needs no further shuffle. Partition size is bounded
    because even the most active user has only one row per film.
    """
    num_partitions = tasks_for(ratings.sparkSession, ratings.count())
    hot_keys = HotKeys.count(ratings, ["movie_id"], num_partitions)
    films = films.withColumn(
        "movie_id", F.col("movie_id").try_cast(ratings.schema["movie_id"].dataType)
    )
    return (
        hot_keys.scatter(ratings, "user_id")
        .repartition(num_partitions, *hot_keys.join_keys)
        .groupBy(*hot_keys.join_keys, "user_id")
        .agg(F.count("*").alias("rows"), F.sum("rating").alias("stars"))
        .join(
            hot_keys.replicate(films)
            .repartition(num_partitions, *hot_keys.join_keys)
            .hint("shuffle_hash"),
            hot_keys.join_keys,
            how,
        )
        .drop(SALT_COLUMN)
        .repartition(num_partitions, "user_id")
    )
