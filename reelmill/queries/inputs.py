"""Cleaned input DataFrames shared across jobs. Evaluation is lazy, so each job reads only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import catalog, infobox, movies
from reelmill.plans.ratings import parse_rating_files
from reelmill.sources import json_files
from reelmill.sources.tables import read_table


def recrawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page records from the second crawl's parseable files."""
    return json_files.filter_valid_records(
        json_files.explode_json_arrays(read_table(spark, data_dir, "wiki_files"))
    )


def all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rating log with the valid records from the incremental rating files."""
    incremental_df = parse_rating_files(read_table(spark, data_dir, "rating_files"))
    return (
        read_table(spark, data_dir, "ratings")
        .drop("src_order")
        .unionByName(incremental_df)
    )


def clean_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed infobox record per film."""
    return infobox.clean_infoboxes(read_table(spark, data_dir, "wiki_records"))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed catalog, excluding adult rows, corrupt rows and rows with fatal cast failures."""
    return catalog.clean_catalog(read_table(spark, data_dir, "catalog_rows"))


def joined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rows joined to their infoboxes, before reconciliation."""
    return movies.join_sources(
        clean_infoboxes(spark, data_dir), clean_catalog(spark, data_dir)
    )


def film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled film table."""
    return movies.reconcile_sources(joined_sources(spark, data_dir))
