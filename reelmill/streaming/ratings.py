"""Streaming jobs for incoming ratings.

Ratings can arrive days or years late, so no watermarks are used: late rows are still counted by event time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.casts import utc_date
from reelmill.functions.columns import first_matching_label, is_true
from reelmill.functions.statistics import sum_columns
from reelmill.operators import sessions
from reelmill.plans.ratings import (
    has_ids,
    has_valid_timestamp,
    is_on_scale,
    rating_counts,
    with_rated_at,
)
from reelmill.scratch import checkpoint_table
from reelmill.sinks.destination import Destination
from reelmill.streaming.batches import start_batches, start_upserts

SESSION_GAP_SECONDS = 1_800


class RatingLoader:
    """Appends valid ratings to ``ratings`` and invalid ones, with their status, to ``rating_quarantine``."""

    def __init__(self, destination: Destination):
        self.table = destination.table("ratings")
        self.quarantine = destination.table("rating_quarantine")
        self._progress = destination.progress_folder("rating_loader")

    def start(self, ratings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume loading the stream."""

        def write_batch(batch_df: DataFrame, step: str) -> None:
            valid_df = batch_df.filter(F.col("status") == "loaded").select(
                "user_id", "movie_id", "rating", "rated_epoch"
            )
            self.table.append(with_rated_at(valid_df), step)
            self.quarantine.append(batch_df.filter(F.col("status") != "loaded"), step)

        return start_batches(
            ratings_df.withColumn("status", _load_status()),
            self._progress,
            write_batch,
            every,
        )

    def summary(self) -> DataFrame:
        """Return row counts by status, with loaded rows broken down by UTC month."""
        row_count = F.count("*").alias("row_count")
        month = F.trunc(F.to_date("rated_at"), "month").alias("month")
        monthly_counts_df = self.table.read().groupBy(month).agg(row_count)
        month_text = F.substring(F.col("month").cast("string"), 1, 7).alias(
            "month_text"
        )
        loaded_df = monthly_counts_df.select(
            F.lit("loaded").alias("status"), month_text, "row_count"
        )
        quarantined_df = self.quarantine.read().groupBy("status").agg(row_count)
        return loaded_df.unionByName(
            quarantined_df.withColumn("month_text", F.lit("none"))
        )


def _load_status() -> Column:
    reject_rules = {
        "no_id": ~has_ids(),
        "bad_rating": ~is_true(is_on_scale()),
        "bad_time": ~is_true(has_valid_timestamp()),
    }
    return first_matching_label(reject_rules, otherwise="loaded")


class LiveRatingCounts:
    """Maintains running counts by film and rating, backed by Spark's state store."""

    def __init__(self, destination: Destination):
        self.table = destination.keyed_table(
            "live_rating_counts", ["movie_id", "rating"]
        )
        self._progress = destination.progress_folder(self.table.name)

    def start(self, ratings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming aggregation."""
        return start_upserts(
            rating_counts(ratings_df), self._progress, self.table, every
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last committed batch."""
        return self.table.read()


class GenreActivity:
    """Maintains the weekly rating count and mean rating per genre. Weeks start on Monday, in UTC."""

    def __init__(self, destination: Destination):
        self.table = destination.keyed_table("genre_weeks", ["week_start", "genre"])
        self._progress = destination.progress_folder(self.table.name)

    def start(
        self, ratings_df: DataFrame, film_genres_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. ``film_genres_df`` is static; films without genres count as ``unknown``."""
        film_genres_df = checkpoint_table(film_genres_df)

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.table.keys).agg(
                *sum_columns("rating_count", "stars")
            )

        def write_batch(batch_df: DataFrame, step: str) -> None:
            # Pre-aggregate by week to limit join skew: even the most-rated film yields only a few thousand rows.
            genre_weeks_df = (
                batch_df.groupBy(
                    "movie_id",
                    F.trunc(utc_date(F.col("rated_epoch")), "week").alias("week_start"),
                )
                .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("stars"))
                .join(film_genres_df, "movie_id", "left")
                .withColumn("genre", F.explode_outer("genres"))
                .fillna({"genre": "unknown"})
            )
            self.table.merge(sum_by_key(genre_weeks_df), sum_by_key, step)

        valid_df = ratings_df.filter(
            F.isnotnull("movie_id") & is_on_scale() & has_valid_timestamp()
        )
        return start_batches(
            valid_df.select("movie_id", "rating", "rated_epoch"),
            self._progress,
            write_batch,
            every,
        )

    def read(self) -> DataFrame:
        """Return ``rating_count`` and ``mean_rating`` by week and genre as of the last committed batch."""
        return (
            self.table.read()
            .withColumn("mean_rating", F.col("stars") / F.col("rating_count"))
            .drop("stars")
        )


class RatingSessionizer:
    """Groups each user's ratings into sessions with at most ``gap`` seconds between consecutive events.

    ``session_window`` requires a watermark and would drop late rows. Instead, each batch writes its own session
    fragments, so write cost depends only on the batch. Fragments are merged with all earlier ones on read or
    compaction, so a late row can still bridge two sessions.
    """

    def __init__(self, destination: Destination, gap: int = SESSION_GAP_SECONDS):
        def merge_user_fragments(fragments_df: DataFrame) -> DataFrame:
            return sessions.merge_fragments(fragments_df, "user_id", gap)

        table_name = f"session_fragments_{gap}s"
        keys = ["user_id", "block"]
        self.table = destination.combining_table(
            table_name, keys, merge_user_fragments, F.col("block")
        )
        self._progress = destination.progress_folder(self.table.name)
        self._gap = gap

    def start(self, ratings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume sessionizing the stream."""

        def write_batch(batch_df: DataFrame, step: str) -> None:
            self.table.add(
                sessions.event_spans(batch_df, "user_id", "rated_epoch", self._gap),
                step,
            )

        events_df = ratings_df.filter(
            F.isnotnull("user_id") & has_valid_timestamp()
        ).select("user_id", "rated_epoch")
        return start_batches(events_df, self._progress, write_batch, every)

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions, as of the last committed batch."""
        renames = {
            "start": "start_epoch",
            "end": "end_epoch",
            "event_count": "rating_count",
        }
        return sessions.stitch_fragments(
            self.table.read(), "user_id", self._gap
        ).withColumnsRenamed(renames)
