"""Film recommendations using item-based collaborative filtering with a popularity baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.cooccurrence import most_similar
from reelmill.operators.dedup import top_per_group
from reelmill.operators.joins import HotKeys, salted_join
from reelmill.operators.ordering import number_rows
from reelmill.operators.partitioning import task_count, tasks_for
from reelmill.operators.reshape import union_all
from reelmill.scratch import checkpoint_table

LIKED_RATINGS = (4.0, 4.5, 5.0)
MIN_SHARED_FANS = 3
NEIGHBOURS = 10
PLACES_PER_ROW = 1_000
# Similarities are summed as scaled integers, so that floating-point summation order can't break ties.
SIMILARITY_UNITS = 10**7
OFFER = ("movie_id", "raters", "similarity")


def similar_films(ratings: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """Return each film's nearest neighbours by Jaccard similarity of their fans (users who gave at least four stars)."""
    likes = ratings.filter(F.col("rating").isin(*LIKED_RATINGS))
    similar = most_similar(likes, "movie_id", "user_id", MIN_SHARED_FANS, count)
    return similar.withColumnsRenamed({"other": "similar_id", "shared": "shared_fans"})


def recommend(history: DataFrame, count: int = 10, min_films: int = 5) -> DataFrame:
    """Return the top ``count`` unseen films (place, movie_id, score) for each user who rated at least ``min_films``.

    A film's score is its popularity (the fraction of all users who rated it) plus its similarity to each film
    the user liked. Users and films are never cross joined. Films that aren't neighbours of a liked film score
    on popularity alone, so the best of them are among the ``count`` + (films seen) most popular, and the result
    is exact.
    """
    spark = history.sparkSession
    row_count = history.count()
    num_partitions = tasks_for(spark, row_count)
    flagged = history.select(
        "user_id", "movie_id", F.col("rating").isin(*LIKED_RATINGS).alias("liked")
    )
    per_pair = flagged.repartition(num_partitions, "user_id", "movie_id").groupBy(
        "user_id", "movie_id"
    )
    rated = checkpoint_table(per_pair.agg(F.bool_or("liked").alias("liked")))
    per_user = rated.repartition(num_partitions, "user_id").groupBy("user_id")
    users = checkpoint_table(per_user.agg(F.count("*").alias("films_seen")))
    rater_counts = rated.groupBy("movie_id").agg(F.count("*").alias("raters"))
    popularity = checkpoint_table(
        number_rows(rater_counts, [F.desc("raters"), "movie_id"], "chart_place")
    )

    active_users = users.filter(F.col("films_seen") >= min_films).withColumn(
        "reach", F.col("films_seen") + count
    )
    hot_users = HotKeys.from_sizes(
        active_users, ["user_id"], "films_seen", num_partitions
    )
    likes = hot_users.join(
        rated.filter("liked"), active_users, spread_by="movie_id", how="semi"
    )
    hot_films = HotKeys.from_sizes(popularity, ["movie_id"], "raters", num_partitions)
    neighbour_candidates = hot_films.join(
        likes, _neighbour_lists(history, popularity), spread_by="user_id"
    )

    # Candidates far outnumber ratings, so shuffle them as arrays and add the most popular films after the shuffle.
    # A null raters value marks a film that the user has already seen.
    candidate_sources = [
        active_users.select(
            "user_id",
            F.least("reach", F.lit(PLACES_PER_ROW)).cast("int").alias("reach"),
        ),
        _chart_overflow(active_users, popularity).select(
            "user_id", *[F.array(name).alias(name) for name in ("movie_id", "raters")]
        ),
        neighbour_candidates.select("user_id", "offers.*"),
        rated.select("user_id", F.array("movie_id").alias("movie_id")),
    ]
    popular_candidates = F.slice(_top_popular_candidates(popularity), 1, F.col("reach"))
    score = (
        F.max("raters") / max(users.count(), 1)
        + F.zeroifnull(F.sum("similarity")) / SIMILARITY_UNITS
    )
    scored = (
        union_all(candidate_sources)
        # About half of all ratings are likes, each adding its neighbours. Aggregation and ranking share this shuffle.
        .repartition(tasks_for(spark, row_count * NEIGHBOURS // 2), "user_id")
        .withColumns(
            {
                name: F.coalesce(name, popular_candidates[name], F.array())
                for name in OFFER
            }
        )
        .select("user_id", F.inline(F.arrays_zip(*OFFER)))
        .groupBy("user_id", "movie_id")
        .agg(score.alias("score"), F.bool_or(F.isnull("raters")).alias("seen"))
        .filter(~F.col("seen"))
    )
    recommendations = top_per_group(
        scored, ["user_id"], [F.desc("score"), "movie_id"], count
    )
    return recommendations.select("user_id", "place", "movie_id", "score")


def _neighbour_lists(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return one row per film, with its similar films in ``offers`` as one array per ``OFFER`` field."""
    similarity = (
        (F.col("similarity").cast("decimal(8,7)") * SIMILARITY_UNITS)
        .cast("int")
        .alias("similarity")
    )
    neighbours = checkpoint_table(
        similar_films(history).select("movie_id", "similar_id", similarity)
    )
    rater_counts = popularity.select(F.col("movie_id").alias("similar_id"), "raters")
    candidates = F.collect_list(
        F.struct(F.col("similar_id").alias("movie_id"), "raters", "similarity")
    )
    return checkpoint_table(
        salted_join(neighbours, rater_counts, ["similar_id"], spread_by="movie_id")
        .groupBy("movie_id")
        .agg(
            F.struct(*[candidates[name].alias(name) for name in OFFER]).alias("offers")
        )
    )


def _top_popular_candidates(popularity: DataFrame) -> Column:
    """Return the ``PLACES_PER_ROW`` most popular films as a single array of candidates, sorted by rank."""
    candidate = F.struct(
        "chart_place", "movie_id", "raters", F.lit(0).alias("similarity")
    )
    return (
        popularity.filter(F.col("chart_place") <= PLACES_PER_ROW)
        .agg(F.sort_array(F.collect_list(candidate)))
        .scalar()
    )


def _chart_overflow(users: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the films after ``_top_popular_candidates`` up to rank ``reach``, for the few users who need them."""
    max_rank = F.col("reach")
    chunk_start = F.col("first")
    chunk_starts = F.explode(
        F.sequence(F.lit(PLACES_PER_ROW + 1), max_rank, F.lit(PLACES_PER_ROW))
    )
    ranks = F.explode(
        F.sequence(chunk_start, F.least(max_rank, chunk_start + PLACES_PER_ROW - 1))
    ).alias("chart_place")
    chunks = users.filter(max_rank > PLACES_PER_ROW).withColumn("first", chunk_starts)
    repartitioned = chunks.repartition(
        task_count(popularity, PLACES_PER_ROW), "user_id", "first"
    )
    return salted_join(
        repartitioned.select("user_id", ranks),
        popularity,
        ["chart_place"],
        spread_by="user_id",
    )
