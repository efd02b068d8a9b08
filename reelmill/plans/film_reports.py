"""Genre, financial and director reports built from the film table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.columns import first_matching_label
from reelmill.functions.free_text import extract_entry_names
from reelmill.functions.statistics import correlation
from reelmill.operators.dedup import top_per_group
from reelmill.operators.distributions import quantiles
from reelmill.operators.joins import null_safe_join, salted_join
from reelmill.plans.catalog import first_per_id
from reelmill.plans.movies import person_name
from reelmill.plans.ratings import film_means
from reelmill.scratch import checkpoint


def top_per_genre(
    movies: DataFrame, ratings: DataFrame, top_n: int = 10, min_ratings: int = 50
) -> DataFrame:
    """Return the top-rated films per genre with at least ``min_ratings`` ratings, ignoring duplicate film rows."""
    film_genres = movies.select(
        "kaggle_id", F.explode(extract_entry_names(F.col("genres"))).alias("genre")
    ).distinct()
    mean_ratings = film_means(ratings).filter(F.col("rating_count") >= min_ratings)
    rated = film_genres.join(
        mean_ratings.withColumnRenamed("movie_id", "kaggle_id"), "kaggle_id"
    )
    top_films = top_per_group(
        rated,
        ["genre"],
        [F.desc("mean_rating"), F.desc("rating_count"), "kaggle_id"],
        top_n,
    )
    return top_films.select(
        "genre", "place", "kaggle_id", "rating_count", "mean_rating"
    )


def genre_year_summary(movies: DataFrame) -> DataFrame:
    """Aggregate film count, budget, revenue and exact median return by genre and year, by each alone, and overall.

    Financial metrics and ``priced_count`` include only films with both a positive budget and positive revenue.
    """
    has_financials = (F.col("budget") > 0) & (F.col("revenue") > 0)
    films = movies.select(
        extract_entry_names(F.col("genres")).alias("genres"),
        F.year("release_date").alias("year"),
        *[
            F.when(has_financials, F.col(name)).alias(name)
            for name in ("budget", "revenue")
        ],
    )
    # Null means "all". Unlike a cube, this counts a film once per subtotal even if it has multiple genres.
    exploded = (
        checkpoint(films.filter(F.isnotnull("year") & (F.array_size("genres") > 0)))
        .withColumn(
            "genre", F.explode(F.array_append("genres", F.lit(None).cast("string")))
        )
        .withColumn("release_year", F.explode(F.array("year", F.lit(None))))
    )
    group_keys = ["genre", "release_year"]
    totals = exploded.groupBy(*group_keys).agg(
        F.count("*").alias("film_count"),
        F.count("budget").alias("priced_count"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
    )
    returns = exploded.withColumn("return", F.col("revenue") / F.col("budget"))
    medians = quantiles(returns, "return", {"median_return": 0.5}, by=group_keys)
    has_genre, has_year = map(F.isnotnull, group_keys)
    grain = first_matching_label(
        {"genre_year": has_genre & has_year, "genre": has_genre, "year": has_year},
        otherwise="all",
    )
    return null_safe_join(totals, medians, group_keys, "left").select(
        grain.alias("grain"), "*"
    )


def director_track_record(movies: DataFrame) -> DataFrame:
    """For each dated film and each of its directors, summarize that director's films released on earlier dates."""
    # All rows for an IMDb id have the same directors because they come from one infobox.
    films = (
        movies.groupBy("imdb_id", "director")
        .agg(
            F.min("release_date").alias("release_date"),
            F.max("revenue").alias("revenue"),
        )
        .filter(F.isnotnull("release_date"))
    )
    directors = F.array_distinct(F.array_compact(F.transform("director", person_name)))
    film_directors = checkpoint(films.withColumn("director", F.explode(directors)))

    group_keys = ["director", "release_date"]
    positive_revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    daily_totals = film_directors.groupBy(*group_keys).agg(
        F.count("*").alias("films"),
        F.sum(positive_revenue).alias("earned"),
        F.count(positive_revenue).alias("earning_films"),
    )
    # With one row per director and date, window partition size is bounded by the number of dates, not films.
    director_window = Window.partitionBy("director").orderBy("release_date")
    preceding = director_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_stats = daily_totals.select(
        *group_keys,
        F.coalesce(F.sum("films").over(preceding), F.lit(0)).alias("prior_films"),
        F.try_divide(
            F.sum("earned").over(preceding), F.sum("earning_films").over(preceding)
        ).alias("prior_mean_revenue"),
        F.datediff("release_date", F.lag("release_date").over(director_window)).alias(
            "days_since_last"
        ),
    )
    return salted_join(
        film_directors, prior_stats, group_keys, spread_by="imdb_id"
    ).select("imdb_id", *prior_stats.columns)


def vote_agreement(
    catalog: DataFrame, ratings: DataFrame, min_votes: int = 10
) -> DataFrame:
    """Compare the clean catalog's vote averages with user ratings per decade, both on a scale of 0 to 10."""
    voted = (
        first_per_id(catalog)
        .filter(
            F.isnotnull("release_date")
            & F.isnotnull("vote_average")
            & (F.col("vote_count") >= min_votes)
        )
        .withColumnRenamed("id", "movie_id")
    )
    rated = film_means(ratings).filter(F.col("rating_count") >= min_votes)
    year = F.year("release_date")
    user_score = F.col("mean_rating") * 2
    return (
        voted.join(rated, "movie_id")
        .groupBy((year - year % 10).alias("decade"))
        .agg(
            F.count("*").alias("film_count"),
            F.avg("vote_average").alias("mean_vote"),
            F.avg(user_score).alias("mean_user_score"),
            correlation(F.col("vote_average"), user_score).alias("correlation"),
        )
    )
