"""Jobs that write a table or merge incremental updates into it, then read it back."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.joins import null_safe_join
from reelmill.plans import dimensions, versions
from reelmill.plans.catalog import (
    VERSION_ORDER,
    accepted_updates,
    clean_catalog,
    first_per_id,
)
from reelmill.plans.movies import film_credits
from reelmill.plans.rating_loads import load_in_batches
from reelmill.plans.ratings import film_means
from reelmill.plans.updates import (
    StoredCatalog,
    StoredInfoboxes,
    StoredMovies,
    StoredRatingCounts,
)
from reelmill.queries import inputs
from reelmill.sinks.destination import Destination, Target
from reelmill.sinks.jdbc import serialize_nested_columns
from reelmill.sources.tables import read_table


def load_movies_table(
    spark: SparkSession,
    data_dir: str,
    destination: Target = None,
    credentials: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create ``movies`` in a database or folder, serializing arrays as JSON. Fails if the table exists."""
    table = Destination.at(spark, destination, credentials).table("movies")
    table.create(serialize_nested_columns(inputs.film_table(spark, data_dir)))
    return table.read()


def sink_create(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Create ``credits`` from the film table. Fails if ``credits`` already exists."""
    table = Destination.at(spark, destination).table("credits")
    table.create(film_credits(inputs.film_table(spark, data_dir)))
    return table.read()


def sink_append(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Append the cleaned catalog, then its exports, to ``catalog_history``, skipping rows already stored."""
    table = Destination.at(spark, destination).table("catalog_history")
    exports_df = clean_catalog(read_table(spark, data_dir, "catalog_updates"))
    initial_df = inputs.clean_catalog(spark, data_dir).withColumn(
        "export_date", F.lit(None).cast("date")
    )
    for batch_df in (initial_df.select(*exports_df.columns), exports_df):
        if table.exists():
            batch_df = null_safe_join(
                batch_df, table.read().select(*VERSION_ORDER), VERSION_ORDER, "anti"
            )
        table.append(batch_df)
    return table.read()


def sink_replace(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Seed ``film_means`` from the rating log if missing, then overwrite it to include incremental rating files."""
    table = Destination.at(spark, destination).table("film_means")
    if not table.exists():
        table.create(film_means(read_table(spark, data_dir, "ratings")))
    table.replace(film_means(inputs.all_ratings(spark, data_dir)))
    return table.read()


def load_catalog_dimensions(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Normalize catalog genres, companies, collections, countries and languages into lookup and bridge tables.

    Writes ``catalog_lookups`` and ``catalog_links``; unparseable values go to ``packed_rejects``. Returns
    the stored links joined to their lookups.
    """
    target = Destination.at(spark, destination)
    dimensions.store_dimensions(
        first_per_id(inputs.clean_catalog(spark, data_dir)), target
    )
    return dimensions.links_with_lookups(target)


def ratings_by_catalog_version(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Join each rating to the catalog version as of its date, to analyze popularity without look-ahead bias.

    Writes ``catalog_versions``, ``versioned_ratings`` and ``unversioned_ratings``. Returns every version with its
    rating count and mean rating.
    """
    target = Destination.at(spark, destination)
    exports_df = accepted_updates(read_table(spark, data_dir, "catalog_updates"))
    periods_df = versions.version_periods(
        first_per_id(inputs.clean_catalog(spark, data_dir)), exports_df
    )
    versions.store_versioned_ratings(
        periods_df, inputs.all_ratings(spark, data_dir), target
    )
    return versions.version_summary(target)


def load_audit(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Load the ratings in batches of a million rows and report the row range of each batch.

    The audit is also stored, with the elapsed time, in ``batch_audit``.
    """
    audit_df = load_in_batches(
        read_table(spark, data_dir, "ratings"), Destination.at(spark, destination)
    )
    return audit_df.drop("elapsed_seconds")


def upsert_catalog(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Upsert the monthly exports into the cleaned catalog table: update existing films and insert new ones."""
    store = StoredCatalog(Destination.at(spark, destination))
    store.start(read_table(spark, data_dir, "catalog_rows"))
    store.merge(read_table(spark, data_dir, "catalog_updates"))
    return store.read()


def refresh_movies(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Incrementally refresh the stored film table from the exports, rebuilding only the affected films."""
    store = StoredMovies(Destination.at(spark, destination))
    store.start(
        read_table(spark, data_dir, "wiki_records"),
        read_table(spark, data_dir, "catalog_rows"),
    )
    store.refresh(read_table(spark, data_dir, "catalog_updates"))
    return store.read()


def merge_recrawl(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Merge recrawled films into the stored infoboxes, keeping the first record for each film."""
    store = StoredInfoboxes(Destination.at(spark, destination))
    store.start(read_table(spark, data_dir, "wiki_records"))
    store.merge(read_table(spark, data_dir, "wiki_files"))
    return store.read().select("imdb_id", "origin", "url", "title", "recrawl_copies")


def merge_rating_counts(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Merge incremental rating files into the stored counts per film and rating without reprocessing history."""
    store = StoredRatingCounts(Destination.at(spark, destination))
    store.start(read_table(spark, data_dir, "ratings"))
    store.merge(read_table(spark, data_dir, "rating_files"))
    return store.read()
