"""Comparisons between infobox and catalog data, used to determine source precedence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.columns import first_matching_label, stack_rows
from reelmill.functions.free_text import extract_entry_names
from reelmill.operators import reconcile
from reelmill.plans.movies import MEASURES, has_date_conflict
from reelmill.queries import inputs

SIDES = ("wiki", "catalog")
PAIR = ("src_order_kaggle", "imdb_id")
TITLES = ("title_wiki", "title_kaggle")
DATES = ("release_date_wiki", "release_date_kaggle")
AMOUNTS = (
    "running_time",
    "runtime",
    "budget_wiki",
    "budget_kaggle",
    "box_office",
    "revenue",
)
LISTS = (
    "languages",
    "original_language",
    "production_companies_wiki",
    "production_companies_kaggle",
)

GRID_WIDTHS = {
    "runtime": 10,
    "budget": 10_000_000,
    "revenue": 50_000_000,
    "release_year": 5,
}
BILLION = 1_000_000_000


def join_inner_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned sources, keeping all columns and suffixing shared names with ``_wiki`` and ``_kaggle``."""
    return inputs.joined_sources(spark, data_dir)


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corresponding infobox and catalog values for each film side by side."""
    joined_df = inputs.joined_sources(spark, data_dir)
    return joined_df.select(
        "src_order_kaggle",
        "src_order_wiki",
        "imdb_id",
        "id",
        *TITLES,
        *AMOUNTS,
        *DATES,
        *LISTS,
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each IMDb ID matches once, is missing from one source or fans out in the join."""
    sources = {
        "wiki": inputs.clean_infoboxes(spark, data_dir),
        "catalog": inputs.clean_catalog(spark, data_dir),
    }
    wiki_count = F.col("wiki_count")
    catalog_count = F.col("catalog_count")
    cases = {
        "wiki_only": catalog_count == 0,
        "catalog_only": wiki_count == 0,
        "matched": catalog_count == 1,
    }
    return reconcile.key_coverage(sources, "imdb_id").withColumn(
        "status", first_matching_label(cases, otherwise="multiplied")
    )


def find_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false matches where a recent film's infobox links to an old film in the catalog."""
    conflicts_df = inputs.joined_sources(spark, data_dir).filter(has_date_conflict())
    return conflicts_df.select(
        *PAIR, *TITLES, *DATES, F.datediff(*DATES).alias("gap_days")
    )


def drop_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop matches with conflicting release dates; rows with a missing date are kept."""
    matches_df = reconcile.drop_where(
        inputs.joined_sources(spark, data_dir), has_date_conflict()
    )
    return matches_df.select(*PAIR, *TITLES, *DATES)


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched films whose title differs between sources or is missing from either."""
    return reconcile.mismatches(inputs.joined_sources(spark, data_dir), *TITLES).select(
        *PAIR, *TITLES
    )


def filter_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched films whose release date differs between sources or is missing from either."""
    return reconcile.mismatches(inputs.joined_sources(spark, data_dir), *DATES).select(
        *PAIR, *DATES
    )


def missing_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched films missing a catalog title or infobox date, before the other source's column is dropped."""
    checks = {
        "no_catalog_title": {
            "applies": reconcile.is_null_or_empty(F.col("title_kaggle"))
        },
        "no_wiki_date": {"applies": F.isnull("release_date_wiki")},
    }
    checked_df = inputs.joined_sources(spark, data_dir).select(
        "*", stack_rows("problem", checks)
    )
    return checked_df.filter("applies").select(
        "src_order_kaggle", "problem", "imdb_id", *TITLES, *DATES
    )


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned catalog rows, matched or not, whose title is null or empty."""
    untitled_df = inputs.clean_catalog(spark, data_dir).filter(
        reconcile.is_null_or_empty(F.col("title"))
    )
    return untitled_df.select("src_order", "id", "imdb_id", "title", "original_title")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films whose parsed infobox budget and box office are both non-null."""
    amounts_df = inputs.clean_infoboxes(spark, data_dir).select(
        "src_order", "imdb_id", "budget", "box_office"
    )
    return amounts_df.dropna(subset=["budget", "box_office"])


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runtimes and amounts from both sources, with nulls filled with 0 for plotting."""
    return inputs.joined_sources(spark, data_dir).select(*PAIR, *AMOUNTS).fillna(0)


def filter_threshold(
    spark: SparkSession, data_dir: str, below: float = BILLION
) -> DataFrame:
    """Keep films with a non-null box office below the threshold, then fill remaining nulls with 0 for plotting."""
    below_threshold_df = inputs.joined_sources(spark, data_dir).filter(
        F.col("box_office") < below
    )
    return below_threshold_df.select(*PAIR, "title_kaggle", *AMOUNTS).fillna(0)


def box_office_under_billion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare infobox box office with catalog revenue, excluding billion-dollar outliers."""
    return filter_threshold(spark, data_dir).select(
        *PAIR, "title_kaggle", "box_office", "revenue"
    )


def fill_zero_from_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's reconciled runtime, budget and revenue with the source of each value."""
    cols_by_measure = {
        measure: {
            "catalog_value": F.col(catalog_col).cast("double"),
            "wiki_value": F.col(wiki_col),
        }
        for measure, (catalog_col, wiki_col) in MEASURES.items()
    }
    origin = first_matching_label(
        {"none": F.isnull("final_value"), "wiki": F.col("catalog_value") == 0},
        otherwise="catalog",
    )
    return (
        reconcile.drop_where(
            inputs.joined_sources(spark, data_dir), has_date_conflict()
        )
        .select(*PAIR, stack_rows("measure", cols_by_measure))
        .select("src_order_kaggle", "measure", "imdb_id", "catalog_value", "wiki_value")
        .withColumn(
            "final_value",
            reconcile.zero_fallback(F.col("catalog_value"), F.col("wiki_value")),
        )
        .withColumn("origin", origin)
    )


def amounts_in_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog amounts entered in millions, detected by an infobox amount roughly a million times larger.

    Because these amounts are non-zero, they take precedence during reconciliation and distort return on budget.
    """
    dollar_amount = F.col("catalog_value") * 1e6
    return (
        fill_zero_from_fallback(spark, data_dir)
        .filter((F.col("measure") != "runtime") & (dollar_amount > 0))
        .filter(F.col("wiki_value").between(dollar_amount / 2, dollar_amount * 2))
        .select(
            *PAIR,
            "measure",
            "catalog_value",
            "wiki_value",
            dollar_amount.alias("corrected_value"),
        )
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure source agreement on runtime, budget, revenue and release date. Zero amounts are treated as missing."""
    col_pairs = {
        measure: tuple(
            F.nullifzero(F.col(name).cast("double")) for name in (wiki_col, catalog_col)
        )
        for measure, (catalog_col, wiki_col) in MEASURES.items()
    }
    col_pairs["release_date"] = tuple(
        F.unix_date(name).cast("double") for name in DATES
    )
    return reconcile.numeric_agreement(
        inputs.joined_sources(spark, data_dir), col_pairs, SIDES
    )


def source_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin infobox and catalog value pairs into 2D histograms to reveal outliers."""
    col_pairs = {
        measure: (F.zeroifnull(wiki_col), F.zeroifnull(catalog_col))
        for measure, (catalog_col, wiki_col) in MEASURES.items()
    }
    col_pairs["release_year"] = tuple(map(F.year, DATES))
    return reconcile.scatter_grid(
        inputs.joined_sources(spark, data_dir), col_pairs, GRID_WIDTHS, SIDES
    )


def list_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sets of languages and of production companies that the sources give."""
    col_pairs = {
        "languages": (
            F.col("languages"),
            extract_entry_names(F.col("spoken_languages")),
        ),
        "companies": (
            F.col("production_companies_wiki"),
            extract_entry_names(F.col("production_companies_kaggle")),
        ),
    }
    return reconcile.set_agreement(
        inputs.joined_sources(spark, data_dir), col_pairs, SIDES
    )
