"""Catalog jobs: data quality checks, type casting, duplicate detection and change tracking."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions import casts
from reelmill.operators import profiling, validation
from reelmill.operators.dedup import find_duplicate_keys
from reelmill.operators.repair import rejoin_split_rows
from reelmill.plans import catalog, source_reports
from reelmill.plans.catalog import (
    FLAG_VALUES,
    NUMERIC_COLUMNS,
    TYPE_RULES,
    is_not_adult,
)
from reelmill.sinks.destination import Destination, Target
from reelmill.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_rows")


def clean_catalog(
    spark: SparkSession, data_dir: str, destination: Target = None, strict: bool = False
) -> DataFrame:
    """Drop adult and corrupt catalog rows and cast the rest to their target types.

    Corrupt rows and rows with fatal cast failures are written to ``catalog_rejects`` with a rejection reason.
    If ``strict``, a fatal cast failure raises an error before the write.
    """
    raw_df = _rows(spark, data_dir)
    clean_df = catalog.clean_catalog(raw_df, strict)
    Destination.at(spark, destination).table("catalog_rejects").replace(
        catalog.rejected_rows(raw_df)
    )
    return clean_df


def rejected_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected during cleaning, with the rejection reason."""
    return catalog.rejected_rows(_rows(spark, data_dir)).select(
        "src_order", "id", "title", "reason"
    )


def corrupt_catalog_rows(
    spark: SparkSession,
    data_dir: str,
    column: str = "adult",
    allowed: Sequence[str] = FLAG_VALUES,
) -> DataFrame:
    """Return rows whose ``column`` value is not in ``allowed``, which indicates a malformed row or shifted columns."""
    return profiling.out_of_domain(_rows(spark, data_dir), column, allowed)


def repair_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble rows split by a newline in the overview, which otherwise lose most fields during cleaning."""
    return rejoin_split_rows(
        _rows(spark, data_dir), order="src_order", broken_in="overview"
    )


def filter_out_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly export rows with an invalid adult flag."""
    return profiling.out_of_domain(
        read_table(spark, data_dir, "catalog_updates"), "adult", FLAG_VALUES
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows flagged as non-adult."""
    return _rows(spark, data_dir).filter(is_not_adult())


def catalog_cast_failures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per cast failure. If ``strict``, fatal failures raise an error reporting their count."""
    non_adult_df = filter_equals(spark, data_dir)
    if strict:
        validation.validate_casts(non_adult_df, TYPE_RULES)
    return validation.cast_failures(non_adult_df, TYPE_RULES, keep=["src_order"])


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of all rows, including corrupt ones; unparseable values become null."""
    numeric_cols = [
        casts.decimal_number(F.col(name)).alias(name) for name in NUMERIC_COLUMNS
    ]
    return _rows(spark, data_dir).select("src_order", *numeric_cols)


def cast_strict(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ("vote_average",)
) -> DataFrame:
    """Cast the given fields of all non-adult rows; any unparseable value fails the job."""
    rules_by_field = {rule.name: replace(rule, fatal=True) for rule in TYPE_RULES}
    non_adult_df = filter_equals(spark, data_dir).select("src_order", *fields)
    return validation.apply_types(
        non_adult_df, [rules_by_field[field] for field in fields], strict=True
    )


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the adult and video flags as booleans; only the exact string ``True`` maps to true."""
    flag_cols = [
        casts.parse_flag(F.col(name)).alias(name) for name in ("adult", "video")
    ]
    return _rows(spark, data_dir).select("src_order", *flag_cols)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed release date for each row."""
    raw_dates_df = _rows(spark, data_dir).select(
        "src_order", F.col("release_date").alias("raw_text")
    )
    return raw_dates_df.withColumn("release_date", casts.iso_date(F.col("raw_text")))


def value_counts(
    spark: SparkSession, data_dir: str, keep_null: bool = True
) -> DataFrame:
    """Return value counts for the flag and language columns, ranked by descending frequency."""
    return profiling.value_counts(
        _rows(spark, data_dir), ["adult", "video", "original_language"], keep_null
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, which cause join fan-out, and distinguish exact duplicates from conflicting versions."""
    return find_duplicate_keys(
        filter_equals(spark, data_dir), ["id", "imdb_id"], order="src_order"
    )


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to the raw title, budget, revenue, runtime and release date between consecutive versions."""
    return source_reports.catalog_changes(
        _rows(spark, data_dir), read_table(spark, data_dir, "catalog_updates")
    )
