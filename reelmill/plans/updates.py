"""Tables that are updated incrementally by merging new deliveries.

``start`` performs a table's initial load and is a no-op when called again. Deliveries may then arrive in
any order. An interrupted merge leaves the previous table readable and can be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.columns import first_matching_label
from reelmill.functions.statistics import sum_columns
from reelmill.operators.dedup import first_with_totals, last_with_totals
from reelmill.plans import catalog, infobox, movies
from reelmill.plans.catalog import VERSION_ORDER, accepted_updates
from reelmill.plans.ratings import parse_rating_files, rating_counts
from reelmill.scratch import checkpoint
from reelmill.sinks.destination import Destination
from reelmill.sinks.table import LoadReport
from reelmill.sources import json_files

START = "start"


class StoredCatalog:
    """The clean catalog with the latest version of each film ID."""

    def __init__(self, destination: Destination):
        self.table = destination.keyed_table("catalog", ["id"])
        self.rejects = destination.keyed_table("catalog_update_rejects", VERSION_ORDER)

    def start(self, catalog_rows: DataFrame) -> LoadReport:
        """Load the first clean row per ID with a null export date, so any update supersedes it."""
        deduplicated = catalog.first_per_id(catalog.clean_catalog(catalog_rows))
        initial_rows = deduplicated.withColumns(
            {"export_date": F.lit(None).cast("date"), "is_new": F.lit(False)}
        )
        return self.table.create(initial_rows, START)

    def merge(self, updates: DataFrame) -> LoadReport:
        """Upsert raw export rows, keeping the latest per ID by export date, then arrival order. Nothing is deleted."""

        def keep_latest_versions(versions: DataFrame) -> DataFrame:
            return last_with_totals(
                versions, ["id"], VERSION_ORDER, is_new=F.every("is_new")
            )

        self.rejects.upsert(catalog.rejected_rows(updates, need_id=True))
        return self.table.merge(
            keep_latest_versions(
                accepted_updates(updates).withColumn("is_new", F.lit(True))
            ),
            keep_latest_versions,
        )

    def read(self) -> DataFrame:
        """Read the films with their ``export_date`` and merge ``outcome`` (kept, updated or inserted)."""
        outcome = first_matching_label(
            {"inserted": F.col("is_new"), "kept": F.isnull("export_date")},
            otherwise="updated",
        )
        return (
            self.table.read().withColumn("outcome", outcome).drop("src_order", "is_new")
        )


class StoredMovies:
    """The film table, one row per ``kaggle_id``, kept in sync with a ``StoredCatalog``."""

    def __init__(self, destination: Destination):
        self.catalog = StoredCatalog(destination)
        self.infoboxes = destination.keyed_table("movie_infoboxes", ["imdb_id"])
        self.table = destination.keyed_table("movies", ["kaggle_id"])

    def start(self, pages: DataFrame, catalog_rows: DataFrame) -> LoadReport:
        """Load both cleaned sources and the film table built from them."""
        self.catalog.start(catalog_rows)
        self.infoboxes.create(infobox.clean_infoboxes(pages), START)
        return self.table.create(
            movies.build_movies(self.infoboxes.read(), self.catalog.table.read()), START
        )

    def refresh(self, updates: DataFrame) -> LoadReport:
        """Merge the updates into the catalog, then rebuild only the affected films.

        Rebuilt films are upserted; those that no longer match an infobox are deleted.
        """
        self.catalog.merge(updates)
        affected = checkpoint(
            self.catalog.table.lookup(accepted_updates(updates).select("id").distinct())
        )
        rebuilt = movies.build_movies(
            self.infoboxes.lookup(affected.select("imdb_id").distinct()), affected
        )
        return self.table.upsert(
            rebuilt, clearing=affected.select(F.col("id").alias("kaggle_id"))
        )

    def read(self) -> DataFrame:
        """Read the film table."""
        return self.table.read()


class StoredInfoboxes:
    """One typed infobox per IMDb ID. Later crawls insert new films but never overwrite existing ones."""

    _ARRIVAL = ("merge_no", "file_no", "src_order")

    def __init__(self, destination: Destination):
        self.table = destination.keyed_table("infoboxes", ["imdb_id"])
        self.rejects = destination.keyed_table("recrawl_rejects", ["file_no"])

    def start(self, pages: DataFrame) -> LoadReport:
        """Load the films from the initial dump."""
        dump_pages = pages.withColumn("file_no", F.lit(None).cast("bigint"))
        return self.table.create(self._films(dump_pages, "dump", copies=0), START)

    def merge(self, files: DataFrame) -> LoadReport:
        """Merge crawl files (file_no, file_text) that haven't been merged before."""

        def extract_films(new_files: DataFrame) -> DataFrame:
            records = json_files.filter_valid_records(
                json_files.explode_json_arrays(new_files)
            )
            pages = records.select(
                "file_no",
                F.col("record_no").cast("bigint").alias("src_order"),
                "record_json",
            )
            return self._films(pages, "recrawl", copies=1)

        self.rejects.upsert(
            json_files.filter_rejected_records(
                json_files.explode_json_arrays(files.select("file_no", "file_text"))
            )
        )
        return self.table.merge_files(files, extract_films, self._first_arrivals)

    def read(self) -> DataFrame:
        """Read the films with their ``origin`` and number of occurrences in recrawls."""
        return self.table.read().drop(*self._ARRIVAL)

    def _films(self, pages: DataFrame, origin: str, copies: int) -> DataFrame:
        metadata = {
            "merge_no": self.table.write_count(),
            "origin": origin,
            "recrawl_copies": copies,
        }
        films = infobox.parse_films(pages).filter(F.isnotnull("imdb_id"))
        return self._first_arrivals(
            films.withColumns({name: F.lit(value) for name, value in metadata.items()})
        )

    def _first_arrivals(self, films: DataFrame) -> DataFrame:
        return first_with_totals(
            films, ["imdb_id"], self._ARRIVAL, recrawl_copies=F.sum("recrawl_copies")
        )


class StoredRatingCounts:
    """Counts per film and rating; ``added`` is the portion merged from delivered files."""

    def __init__(self, destination: Destination):
        self.table = destination.keyed_table("rating_counts", ["movie_id", "rating"])

    def start(self, ratings: DataFrame) -> LoadReport:
        """Load the initial counts from the rating history, which is never rescanned."""
        return self.table.create(
            rating_counts(ratings).withColumn("added", F.lit(0).cast("bigint")), START
        )

    def merge(self, files: DataFrame) -> LoadReport:
        """Add counts for the valid lines of rating files (file_no, file_text) that haven't been merged before."""

        def count_new_ratings(new_files: DataFrame) -> DataFrame:
            counts = rating_counts(parse_rating_files(new_files))
            return counts.withColumn("added", F.col("rating_count"))

        def combine_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*self.table.keys).agg(
                *sum_columns("rating_count", "added")
            )

        return self.table.merge_files(files, count_new_ratings, combine_counts)

    def read(self) -> DataFrame:
        """Read the rating counts."""
        return self.table.read()
