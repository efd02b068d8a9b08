"""Baseline rating predictor: the global mean plus a film offset plus a user offset (Koren, 2008)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.statistics import clip, sum_columns
from reelmill.operators.bipartite import (
    MAX_BROADCAST_BYTES,
    PASSES_PER_CHECKPOINT,
    passes_between,
)
from reelmill.operators.joins import HotKeys
from reelmill.operators.ordering import running_total
from reelmill.operators.reshape import union_all
from reelmill.plans.ratings import SCALE, aggregate_user_film_pairs
from reelmill.scratch import checkpoint, checkpoint_table

FILM_DAMPING = 10
USER_DAMPING = 5
MAX_BROADCAST_FILMS = MAX_BROADCAST_BYTES // 8
FILMS_PER_ROW = 1_024


@dataclass(frozen=True)
class RatingOffsets:
    """The ``mean`` rating, ``film_offset`` per ``movie_id`` and ``user_offset`` per ``user_id``."""

    mean: float
    films: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, iterations: int) -> "RatingOffsets":
        """Fit film and user offsets alternately, each as the damped mean residual given the other.

        The damping acts like extra average ratings, shrinking estimates based on few ratings towards the mean.
        """
        if iterations < 1:
            raise ValueError("at least one iteration is needed")
        films = checkpoint_table(_rating_totals(ratings, "movie_id"))
        film_count, mean = films.agg(
            F.count("*"), F.sum("stars") / F.sum("rows")
        ).first()
        mean = mean or sum(SCALE) / len(SCALE)
        if film_count > MAX_BROADCAST_FILMS:
            return cls(mean, *_fit_offsets_with_joins(ratings, mean, iterations))
        return cls(mean, *_fit_offsets_with_broadcast(ratings, films, mean, iterations))

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add ``predicted``, clipped to the rating scale. Unseen films and users get an offset of 0."""
        joined = ratings
        for key, offsets in [("movie_id", self.films), ("user_id", self.users)]:
            joined = HotKeys.count(ratings, [key]).join(
                joined, offsets, spread_by="src_order", how="left"
            )
        predicted = F.round(
            F.zeroifnull("film_offset") + F.zeroifnull("user_offset") + self.mean, 6
        )
        return joined.select(
            *ratings.columns, clip(predicted, min(SCALE), max(SCALE)).alias("predicted")
        )


def _rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.sum("rating").alias("stars")
    )


def _fit_offsets_with_broadcast(
    ratings: DataFrame, films: DataFrame, mean: float, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit film and user offsets with one scan of the user histories per iteration. Only per-film sums are shuffled."""
    residual = (F.col("stars") - F.col("rows") * mean).alias("left_over")
    indexed_films = running_total(films, ["movie_id"], F.lit(1), "film_no")
    films = checkpoint_table(
        indexed_films.select("movie_id", F.col("film_no").cast("int"), "rows", residual)
    )
    histories = checkpoint_table(
        aggregate_user_film_pairs(ratings, films.select("movie_id", "film_no"))
        .groupBy("user_id")
        .agg(
            F.collect_list(F.struct("film_no", "rows")).alias("rated"),
            *sum_columns("rows", "stars"),
        )
        .select(
            "user_id",
            "rows",
            residual,
            "rated.film_no",
            F.col("rated.rows").alias("repeats"),
        )
    )
    film_offset = (F.sum("left_over") / (F.sum("rows") + FILM_DAMPING)).alias(
        "film_offset"
    )

    def fit_film_offsets(*corrections: DataFrame) -> DataFrame:
        return (
            union_all([films, *corrections])
            .groupBy("film_no")
            .agg(F.max("movie_id").alias("movie_id"), film_offset)
        )

    offsets = fit_film_offsets()
    for _ in range(1, iterations):
        offsets = fit_film_offsets(_fit_user_offsets(histories, offsets)[1])
    offsets = checkpoint_table(offsets)
    return offsets.drop("film_no"), checkpoint_table(
        _fit_user_offsets(histories, offsets)[0]
    )


def _fit_user_offsets(
    histories: DataFrame, films: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the user offsets given the film offsets, and the correction to each film's residual (``left_over``)."""
    sc = films.sparkSession.sparkContext
    sorted_films = films.select("film_no", "film_offset").toArrow().sort_by("film_no")
    film_offsets = sc.broadcast(sorted_films["film_offset"].to_numpy())

    def fit_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        film_idx, rating_counts = (
            batch[name].flatten().to_numpy() for name in ("film_no", "repeats")
        )
        user_idx = batch["film_no"].value_parent_indices().to_numpy()
        film_offset_sums = np.bincount(
            user_idx, rating_counts * film_offsets.value[film_idx], len(batch)
        )
        offsets = (batch["left_over"].to_numpy() - film_offset_sums) / (
            batch["rows"].to_numpy() + USER_DAMPING
        )
        return offsets, film_idx, rating_counts * offsets[user_idx]

    def compute_user_offsets(batches):
        for batch in batches:
            yield pa.record_batch(
                {"user_id": batch["user_id"], "user_offset": fit_batch(batch)[0]}
            )

    # Each task sees most films, so shuffle its partial sums in blocks of consecutive films instead of one row per film.
    block_size = FILMS_PER_ROW
    block_count = math.ceil(len(sorted_films) / FILMS_PER_ROW)

    def compute_partial_sums(batches):
        user_offset_sums = np.zeros(block_count * block_size)
        for _, film_idx, weighted_offsets in map(fit_batch, batches):
            np.add.at(user_offset_sums, film_idx, weighted_offsets)
        bounds = np.arange(block_count + 1, dtype=np.int32) * np.int32(block_size)
        yield pa.record_batch(
            {
                "first": bounds[:-1],
                "taken": pa.ListArray.from_arrays(bounds, user_offset_sums),
            }
        )

    def add_block(total: Column, block: Column) -> Column:
        return F.zip_with(total, block, lambda acc, x: acc + x)

    corrections = (
        histories.drop("user_id")
        # Cap the task count: if it scaled with the ratings, shuffle size would grow as ratings times films.
        .coalesce(sc.defaultParallelism)
        .mapInArrow(compute_partial_sums, "first INT, taken ARRAY<DOUBLE>")
        .groupBy("first")
        .agg(
            F.aggregate(
                F.collect_list("taken"),
                F.array_repeat(F.lit(0.0), block_size),
                add_block,
            ).alias("taken")
        )
        .select("first", F.posexplode("taken").alias("place", "amount"))
        .filter(F.col("amount") != 0)
        .select(
            (F.col("first") + F.col("place")).alias("film_no"),
            (-F.col("amount")).alias("left_over"),
        )
    )
    user_schema = histories.select("user_id").schema.add("user_offset", "double")
    return histories.mapInArrow(compute_user_offsets, user_schema), corrections


def _fit_offsets_with_joins(
    ratings: DataFrame, mean: float, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit film and user offsets with joins, for when the film offsets are too large to broadcast."""
    pairs = checkpoint_table(_rating_totals(ratings, "user_id", "movie_id"))

    def compute_offset(other_offset: Column, damping: int) -> Column:
        return F.sum(F.col("stars") - F.col("rows") * (other_offset + mean)) / (
            F.sum("rows") + damping
        )

    film_offset = compute_offset(F.col("user_offset"), FILM_DAMPING).alias(
        "film_offset"
    )
    user_offset = compute_offset(F.col("film_offset"), USER_DAMPING).alias(
        "user_offset"
    )
    films = (
        pairs.withColumn("user_offset", F.lit(0.0)).groupBy("movie_id").agg(film_offset)
    )
    with passes_between(pairs, few="movie_id", many="user_id") as (
        send_to_users,
        send_to_films,
    ):
        for iteration in range(1, iterations):
            if 2 * iteration % PASSES_PER_CHECKPOINT == 0:
                films = checkpoint(films)
            films = send_to_films(send_to_users(films).agg(user_offset)).agg(
                film_offset
            )
        films = checkpoint_table(films)
        return films, checkpoint_table(send_to_users(films).agg(user_offset))
