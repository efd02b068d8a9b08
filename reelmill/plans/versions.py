"""Catalog version history (SCD Type 2) and a point-in-time join of ratings to catalog versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.casts import utc_date
from reelmill.operators.dedup import keep_first
from reelmill.operators.joins import salted_join
from reelmill.operators.reshape import union_all
from reelmill.plans.ratings import has_valid_timestamp, is_on_scale, with_rated_at
from reelmill.scratch import checkpoint_table
from reelmill.sinks.destination import Destination

VERSIONED_COLUMNS = ("title", "popularity", "vote_count")


def version_periods(initial_rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Return each ID's versions, numbered from 1, with ``valid_from`` (inclusive) and ``valid_to`` (exclusive).

    Null bounds are open-ended: the initial catalog row has no start and the latest version has no end. Only the
    last row per ID and export date is kept, so each window partition has at most one row per export date.
    """
    versions = union_all([initial_rows, exports]).select(
        "id", "export_date", "src_order", *VERSIONED_COLUMNS
    )
    version_window = Window.partitionBy("id").orderBy("export_date")
    return keep_first(versions, ["id", "export_date"], [F.desc("src_order")]).select(
        "id",
        F.row_number().over(version_window).alias("version_no"),
        F.col("export_date").alias("valid_from"),
        F.lead("export_date").over(version_window).alias("valid_to"),
        *VERSIONED_COLUMNS,
    )


def with_version(ratings: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the film's ``version_no`` as of the rating's UTC date, or null if no version existed yet.

    Version start dates are collected into one array per film, so the join does not fan out the ratings.
    """
    start_dates = periods.groupBy(F.col("id").alias("movie_id")).agg(
        F.count_if(F.isnull("valid_from")).alias("_undated"),
        F.collect_list("valid_from").alias("_starts"),
    )
    version_no = F.col("_undated") + F.array_size(
        F.filter("_starts", lambda start: start <= utc_date(F.col("rated_epoch")))
    )
    joined = salted_join(
        ratings, start_dates, ["movie_id"], spread_by="rated_epoch", how="left"
    )
    return joined.select(
        *ratings.columns, F.nullifzero(version_no).cast("int").alias("version_no")
    )


def store_versioned_ratings(
    periods: DataFrame, ratings: DataFrame, destination: Destination
) -> None:
    """Overwrite ``catalog_versions``, ``versioned_ratings`` and ``unversioned_ratings``.

    Only on-scale ratings with a non-null user and a valid timestamp are included.
    """
    versions = destination.table("catalog_versions")
    versions.replace(periods)
    valid = ratings.filter(
        F.isnotnull("user_id") & is_on_scale() & has_valid_timestamp()
    )
    joined = checkpoint_table(with_rated_at(with_version(valid, versions.read())))
    destination.table("versioned_ratings").replace(
        joined.filter(F.isnotnull("version_no"))
    )
    destination.table("unversioned_ratings").replace(
        joined.filter(F.isnull("version_no")).drop("version_no")
    )


def version_summary(destination: Destination) -> DataFrame:
    """Return every stored version with its ``rating_count`` and ``mean_rating``."""
    per_version = (
        destination.table("versioned_ratings")
        .read()
        .groupBy(F.col("movie_id").alias("id"), "version_no")
    )
    rating_stats = per_version.agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating")
    )
    versions = destination.table("catalog_versions").read()
    return versions.join(rating_stats, ["id", "version_no"], "left").fillna(
        {"rating_count": 0}
    )
