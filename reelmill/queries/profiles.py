"""Profiling queries for the raw sources, the cleaning stages and the final film table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.columns import stack_rows
from reelmill.operators import distributions, profiling
from reelmill.plans import movies, source_reports
from reelmill.plans.catalog import NUMERIC_COLUMNS
from reelmill.queries import inputs
from reelmill.sources.tables import read_table


def _read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("wiki_records", "catalog_rows", "ratings")
    ]


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the three raw sources: null count, distinct count and top value frequency."""
    return source_reports.field_profiles(*_read_sources(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage to show where rows are dropped."""
    return source_reports.stage_counts(*_read_sources(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the cleaned infoboxes and flag sparse columns."""
    return profiling.null_profile(inputs.clean_infoboxes(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the film table: position, type and null count of every column."""
    return profiling.table_info(inputs.film_table(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each film table column, including the catalog's ``video`` flag, is constant."""
    films = movies.reconcile_sources(
        inputs.joined_sources(spark, data_dir), extra=("video",)
    )
    return profiling.constant_columns(films)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for each numeric column of the cleaned catalog."""
    unpivot_expr = stack_rows(
        "field",
        {name: {"value": F.col(name).cast("double")} for name in NUMERIC_COLUMNS},
    )
    return distributions.describe(
        inputs.clean_catalog(spark, data_dir).select(unpivot_expr),
        "value",
        by=["field"],
    )


def histogram(
    spark: SparkSession, data_dir: str, column: str = "runtime", bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of a catalog column, treating zeros as missing."""
    return distributions.histogram(
        inputs.clean_catalog(spark, data_dir).filter(F.col(column) != 0), column, bins
    )
