"""Join and reconcile the clean infoboxes and clean catalog to build the film table."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import patterns
from reelmill.functions.columns import quoted, stack_rows, with_value
from reelmill.operators import reconcile
from reelmill.operators.joins import HotKeys, salted_join, suffix_overlapping_columns
from reelmill.plans.ratings import COUNT_COLUMNS, rating_distribution

# An infobox dated after the first cutoff can't match a catalog film released before the second.
RECENT_INFOBOX_CUTOFF = datetime.date(1996, 1, 1)
OLD_CATALOG_CUTOFF = datetime.date(1965, 1, 1)

# Measures present in both sources, as (catalog column, infobox fallback used when the catalog value is zero).
MEASURES = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

# The film table's columns in output order, followed by the renames applied to the joined columns.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)
CATALOG_PREFERRED_COLUMNS = ("title", "budget", "release_date", "production_companies")
COLUMN_RENAMES = {
    "id": "kaggle_id",
    "url": "wikipedia_url",
    **{f"{name}_kaggle": name for name in CATALOG_PREFERRED_COLUMNS},
}

CREDITS = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)
CITATION = r"\[\d+\]"


def join_sources(infoboxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join the catalog to the infoboxes on non-null ``imdb_id``, giving one row per matched catalog row.

    Overlapping columns are suffixed with ``_wiki`` and ``_kaggle``. The catalog may contain any number of
    duplicates of an id.
    """
    infoboxes, catalog = suffix_overlapping_columns(
        infoboxes, catalog, ["imdb_id"], ("_wiki", "_kaggle")
    )
    return salted_join(catalog, infoboxes, ["imdb_id"], spread_by="src_order_kaggle")


def has_date_conflict() -> Column:
    """Return whether a joined row is a false match, linking a recent film's page to an old catalog film."""
    return (F.col("release_date_wiki") > RECENT_INFOBOX_CUTOFF) & (
        F.col("release_date_kaggle") < OLD_CATALOG_CUTOFF
    )


def reconcile_sources(joined: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drop false matches and select ``MOVIE_COLUMNS`` and ``extra``, preferring catalog values except zero measures."""
    matched = reconcile.drop_where(joined, has_date_conflict())
    filled = reconcile.fill_zeros(matched, dict(MEASURES.values()))
    return filled.withColumnsRenamed(COLUMN_RENAMES).select(*MOVIE_COLUMNS, *extra)


def build_movies(infoboxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the film table from clean infoboxes and a clean catalog."""
    return reconcile_sources(join_sources(infoboxes, catalog))


def build_rated_movies(
    infoboxes: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build the film table with a count column per rating value. Counts are null for unrated films."""
    films = reconcile_sources(
        join_sources(infoboxes, catalog), extra=("src_order_kaggle",)
    )
    counts = rating_distribution(ratings).withColumnRenamed("movie_id", "kaggle_id")
    # Detect hot keys in the catalog: its ids are a superset of the film ids and are much cheaper to count.
    hot_ids = HotKeys.count(
        catalog.select(F.col("id").alias("kaggle_id")), ["kaggle_id"]
    )
    rated = hot_ids.join(films, counts, spread_by="src_order_kaggle", how="left")
    return rated.select(*MOVIE_COLUMNS, *map(quoted, COUNT_COLUMNS.values()))


def with_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the rating counts of ``build_rated_movies`` to a stored film table, replacing any existing counts."""
    films = movies.select(*MOVIE_COLUMNS, F.xxhash64(*MOVIE_COLUMNS).alias("row_hash"))
    counts = rating_distribution(ratings).withColumnRenamed("movie_id", "kaggle_id")
    rated = salted_join(films, counts, ["kaggle_id"], spread_by="row_hash", how="left")
    return rated.select(*MOVIE_COLUMNS, *map(quoted, COUNT_COLUMNS.values()))


def person_name(entry: Column) -> Column:
    """Strip citation markers from a credit list entry, returning null if no name remains."""
    name = F.trim(patterns.strip(entry, CITATION))
    return with_value(
        name, lambda text: F.when((text != "") & ~text.startswith("["), text)
    )


def film_credits(movies: DataFrame) -> DataFrame:
    """Return one row per film, credit and person. ``billing`` is the person's first 1-based position in that list."""
    credit_lists = movies.select(
        "imdb_id",
        stack_rows("credit", {name: {"entries": F.col(name)} for name in CREDITS}),
    )
    return (
        credit_lists.select(
            "imdb_id",
            "credit",
            F.posexplode(F.transform("entries", person_name)).alias("place", "person"),
        )
        .filter(F.isnotnull("person"))
        .groupBy("imdb_id", "credit", "person")
        .agg((F.min("place") + 1).alias("billing"))
    )
