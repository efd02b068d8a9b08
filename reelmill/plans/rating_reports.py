"""Data quality checks and reports for the rating log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.casts import utc_date, whole_number
from reelmill.functions.columns import named
from reelmill.functions.statistics import sum_counts, sum_columns
from reelmill.operators import sketches
from reelmill.operators.dedup import last_with_totals, top_per_group
from reelmill.operators.partitioning import tasks_for
from reelmill.operators.profiling import aggregate_rows
from reelmill.plans.ratings import (
    has_ids,
    has_valid_timestamp,
    is_on_scale,
    aggregate_user_film_pairs,
    valid_ratings,
)


def run_quality_checks(ratings: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Return one row per check with the number of ``failed`` rows and the total ``row_count``.

    Uses a single scan, aggregating by distinct row, then by user and film, then by film.
    """
    row_checks = {
        "null_user": F.isnull("user_id"),
        "null_movie": F.isnull("movie_id"),
        "null_rating": F.isnull("rating"),
        "null_time": F.isnull("rated_epoch"),
        "off_scale": ~is_on_scale(),
        "bad_time": ~has_valid_timestamp(),
    }
    row_count = F.col("rows")
    film_counts = (
        ratings.groupBy("user_id", "movie_id", "rating", "rated_epoch")
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                name: F.when(is_invalid, row_count)
                for name, is_invalid in row_checks.items()
            }
        )
        .withColumn("repeated_row", row_count - 1)
        .groupBy("user_id", "movie_id")
        .agg(*sum_columns("rows", *row_checks, "repeated_row"))
        .withColumn("repeated_pair", F.when(has_ids(), row_count - 1))
        .groupBy("movie_id")
        .agg(*sum_columns("rows", *row_checks, "repeated_row", "repeated_pair"))
    )
    catalog_ids = catalog_rows.select(
        whole_number(F.col("id")).alias("known_id")
    ).distinct()
    is_unknown = F.isnotnull("movie_id") & F.isnull("known_id")
    joined = film_counts.join(
        catalog_ids, F.col("movie_id") == F.col("known_id"), "left"
    )
    metrics = {
        name: {"failed": sum_counts(name), "row_count": sum_counts(row_count)}
        for name in (*row_checks, "repeated_row", "repeated_pair", "unknown_movie")
    }
    return aggregate_rows(
        joined.withColumn("unknown_movie", F.when(is_unknown, row_count)),
        "check_name",
        metrics,
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and film, with ``times_rated``. Arrival order breaks timestamp ties."""
    valid = valid_ratings(ratings).filter(has_valid_timestamp())
    latest = last_with_totals(
        valid,
        ["user_id", "movie_id"],
        ["rated_epoch", "src_order"],
        times_rated=F.count("*"),
    )
    return latest.drop("src_order")


def detect_bursts(
    ratings: DataFrame, min_ratings: int = 20, factor: int = 10, prior_days: int = 30
) -> DataFrame:
    """Find the UTC days on which a film's rating count was at least ``factor`` times its trailing daily mean."""
    daily_stats = (
        ratings.filter(F.isnotnull("movie_id") & is_on_scale() & has_valid_timestamp())
        .groupBy("movie_id", utc_date(F.col("rated_epoch")).alias("rated_on"))
        .agg(F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating"))
    )
    # With one row per film and day, window partitions are bounded by the date range, not by rating volume.
    trailing_window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("rated_on"))
        .rangeBetween(-prior_days, -1)
    )
    daily_count = F.col("rating_count")
    return (
        daily_stats.withColumn(
            "prior_count",
            F.coalesce(F.sum(daily_count).over(trailing_window), F.lit(0)),
        )
        .filter(
            (daily_count >= min_ratings)
            & (daily_count * prior_days >= F.col("prior_count") * factor)
        )
        .select("movie_id", "rated_on", "rating_count", "prior_count", "mean_rating")
    )


def trending_films(ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` films per UTC month by month-over-month gain in distinct raters."""
    num_partitions = tasks_for(ratings.sparkSession, ratings.count())
    month_start = F.trunc(utc_date(F.col("rated_epoch")), "month").alias("month_start")
    # Hash users into buckets to spread popular films across partitions. Buckets are disjoint, so distinct counts add up.
    user_bucket = F.pmod(F.xxhash64("user_id"), F.lit(num_partitions)).alias("cohort")
    monthly_raters = (
        ratings.filter(has_ids() & has_valid_timestamp())
        .select("movie_id", "user_id", month_start, user_bucket)
        .repartition(num_partitions, "movie_id", "month_start", "cohort")
        .groupBy("movie_id", "month_start", "cohort")
        .agg(F.count_distinct("user_id").alias("raters"))
        .repartition(num_partitions, "movie_id")
        .groupBy("movie_id", "month_start")
        .agg(*sum_columns("raters"))
    )
    # With one row per film and month, window partitions are bounded by the date range.
    month_no = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("movie_id").orderBy(month_no).rangeBetween(-1, -1)
    )
    gains = (
        monthly_raters.withColumn(
            "previous_raters",
            F.coalesce(F.sum("raters").over(previous_month_window), F.lit(0)),
        )
        .withColumn("gain", F.col("raters") - F.col("previous_raters"))
        .filter(F.col("gain") > 0)
    )
    top_films = top_per_group(
        gains, ["month_start"], [F.desc("gain"), "movie_id"], top_n
    )
    return top_films.select(
        "month_start", "place", "movie_id", "raters", "previous_raters", "gain"
    )


def user_profiles(ratings: DataFrame, film_genres: DataFrame) -> DataFrame:
    """Return each user's valid rating count, film count, mean rating and most-rated genre."""
    user_films = aggregate_user_film_pairs(
        valid_ratings(ratings), film_genres, how="left"
    )
    exploded = user_films.select(
        "user_id", "rows", "stars", F.posexplode_outer("genres").alias("place", "genre")
    )
    # To avoid double counting, user totals include only a film's first genre row (its only row if it has no genres).
    is_first_genre = F.zeroifnull("place") == 0
    per_genre = exploded.groupBy("user_id", "genre").agg(
        F.sum("rows").alias("genre_rows"),
        F.count_if(is_first_genre).alias("films"),
        *[
            F.sum(F.when(is_first_genre, F.col(name))).alias(name)
            for name in ("rows", "stars")
        ],
    )
    top_genre = F.min(
        F.when(
            F.isnotnull("genre"),
            F.struct((-F.col("genre_rows")).alias("negated_rows"), "genre"),
        )
    )
    return per_genre.groupBy("user_id").agg(
        F.sum("rows").alias("rating_count"),
        F.sum("films").alias("film_count"),
        (F.sum("stars") / F.sum("rows")).alias("mean_rating"),
        top_genre["genre"].alias("top_genre"),
        (-top_genre["negated_rows"]).alias("top_genre_count"),
    )


def yearly_audiences(ratings: DataFrame) -> DataFrame:
    """Return ``rating_count`` and a bounded-size ``sketch`` of distinct raters per film and UTC year."""
    return (
        ratings.filter(has_ids() & has_valid_timestamp())
        .groupBy("movie_id", F.year(utc_date(F.col("rated_epoch"))).alias("year"))
        .agg(
            F.count("*").alias("rating_count"),
            sketches.distinct_sketch(F.col("user_id")).alias("sketch"),
        )
    )


def audience_estimates(
    yearly_sketches: DataFrame, periods: Mapping[str, Column]
) -> DataFrame:
    """Estimate distinct raters per film and period. Each period is a predicate on ``year`` in ``yearly_audiences``."""
    estimates = {
        name: sketches.merged_estimate(F.when(in_period, F.col("sketch")))
        for name, in_period in periods.items()
    }
    return yearly_sketches.groupBy("movie_id").agg(
        *sum_columns("rating_count"), *named(estimates)
    )
