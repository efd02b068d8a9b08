"""Reports on the raw sources: field profiles, rows dropped during cleaning, and catalog changes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions import json_values
from reelmill.functions.columns import is_true, stack_rows
from reelmill.functions.statistics import sum_counts, sum_columns
from reelmill.operators import profiling, records
from reelmill.operators.dedup import keep_first
from reelmill.operators.ordering import with_previous
from reelmill.operators.reshape import union_all
from reelmill.operators.validation import is_castable
from reelmill.plans import infobox, movies
from reelmill.plans.catalog import (
    TYPE_RULES,
    VERSION_ORDER,
    clean_catalog,
    is_not_adult,
)
from reelmill.plans.infobox import FILM_PAGE

# The cleaning stages of each source, in order. Each stage after the first filters the previous stage's output.
STAGES = (
    ("wiki_raw", "wiki_linked", "wiki_films", "wiki_unique"),
    ("catalog_raw", "catalog_not_adult", "catalog_clean", "joined", "movies"),
    ("ratings_raw",),
)
TRACKED_FIELDS = ("title", "budget", "revenue", "runtime", "release_date")


def field_profiles(
    pages: DataFrame, catalog_rows: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute null, distinct and top-value counts for every page key, catalog column and ratings column."""
    page_value_counts = (
        records.all_cells(records.parse_records(pages))
        .groupBy("field", json_values.equality_key(F.col("value")).alias("raw_text"))
        .agg(F.count("*").alias("row_count"))
    )
    profiles = {
        "wiki": profiling.summarize_fields(page_value_counts, pages.count()),
        "catalog": profiling.profile_columns(catalog_rows.drop("src_order")),
        "ratings": profiling.profile_columns(ratings.drop("src_order")),
    }
    return union_all(
        profile.select(F.lit(source).alias("source"), "*")
        for source, profile in profiles.items()
    )


def stage_counts(
    pages: DataFrame, catalog_rows: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the ``row_count`` of each stage in ``STAGES`` and the ``rows_lost`` since the previous stage."""
    joined = movies.join_sources(
        infobox.clean_infoboxes(pages), clean_catalog(catalog_rows)
    )
    counts = [
        _page_stage_counts(pages),
        catalog_rows.agg(
            F.count("*").alias("catalog_raw"),
            F.count_if(is_not_adult()).alias("catalog_not_adult"),
            F.count_if(is_not_adult() & is_castable(TYPE_RULES)).alias("catalog_clean"),
        ),
        joined.agg(
            F.count("*").alias("joined"),
            F.count_if(~is_true(movies.has_date_conflict())).alias("movies"),
        ),
        ratings.agg(F.count("*").alias("ratings_raw")),
    ]
    metrics = {}
    for source_stages in STAGES:
        previous_count = F.lit(None).cast("bigint")
        for stage in source_stages:
            row_count = sum_counts(stage)
            metrics[stage] = {
                "row_count": row_count,
                "rows_lost": previous_count - row_count,
            }
            previous_count = row_count
    return profiling.aggregate_rows(union_all(counts), "stage", metrics)


def _page_stage_counts(pages: DataFrame) -> DataFrame:
    return (
        records.parse_records(pages, FILM_PAGE.keys)
        .groupBy(infobox.linked_title_id())
        .agg(
            F.count("*").alias("wiki_raw"),
            F.count_if(replace(FILM_PAGE, none_of=()).accepts()).alias("wiki_linked"),
            F.count_if(FILM_PAGE.accepts()).alias("wiki_films"),
        )
        .agg(
            *sum_columns("wiki_raw", "wiki_linked", "wiki_films"),
            F.count_if(F.col("wiki_films") > 0).alias("wiki_unique")
        )
    )


def catalog_changes(
    catalog_rows: DataFrame, updates: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row for each raw field that changed between consecutive versions of a film."""
    is_eligible = is_not_adult() & F.isnotnull("id")
    first_versions = keep_first(catalog_rows.filter(is_eligible), ["id"], ["src_order"])
    versions = union_all([updates.filter(is_eligible), first_versions]).select(
        "id", *VERSION_ORDER, *fields
    )
    value_pairs = {
        name: {"old_value": F.col("before")[name], "new_value": F.col(name)}
        for name in fields
    }
    return (
        with_previous(versions, ["id"], VERSION_ORDER, fields, "before")
        .filter(F.isnotnull("before"))
        .select("src_order", "id", "export_date", stack_rows("field", value_pairs))
        .filter(~F.equal_null("old_value", "new_value"))
        .select("src_order", "field", "id", "export_date", "old_value", "new_value")
    )
