"""End-to-end load of the film warehouse from three source paths, and incremental rating appends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.columns import column
from reelmill.functions.statistics import sum_counts
from reelmill.operators.joins import salted_join
from reelmill.operators.partitioning import tasks_for, use_all_cores
from reelmill.operators.reshape import union_all
from reelmill.plans import catalog, infobox, movies
from reelmill.plans.rating_loads import (
    LoadBatch,
    append_export,
    read_export,
    with_row_ranges,
)
from reelmill.plans.ratings import COUNT_COLUMNS, is_on_scale
from reelmill.scratch import checkpoint, checkpoint_table
from reelmill.sinks.destination import Destination
from reelmill.sinks.table import (
    BATCH_ROWS,
    LoadReport,
    TableExistsError,
    make_step_name,
)
from reelmill.sources import csv_files, deliveries, json_files
from reelmill.sources.csv_files import NULL_MARKERS, FILE_SPLIT_COLUMNS
from reelmill.sources.tables import CATALOG_COLUMNS


def load_warehouse(
    infobox_path: str,
    catalog_path: str,
    ratings_path: str,
    destination: Destination,
    strict: bool = False,
    json_lines: bool = False,
    missing_marks: Sequence[str] = NULL_MARKERS,
) -> list[LoadReport]:
    """Load ``movies``, ``ratings`` and ``movies_with_ratings``, and report row count and duration per table.

    Each path is a file, a folder or a glob: scraped pages as JSON arrays or as ``json_lines``, ordered by
    path; catalog CSV; and ratings CSV. Invalid data goes to ``page_rejects``, ``infobox_rejects`` and
    ``catalog_rejects``. The load fails before any write if a CSV header is missing a column or, in
    ``strict`` mode, if a catalog value can't be cast.

    ``ratings`` is overwritten, but the film tables are create-only: ``TableExistsError`` is raised if they exist
    from a different or completed load. An interrupted load resumes when rerun with the same arguments,
    provided no file's size or modification time has changed; otherwise it starts over.
    """
    spark = destination.spark
    page_files, *csv_exports = deliveries.describe_files(
        spark, infobox_path, catalog_path, ratings_path
    )
    step = make_step_name(page_files, *csv_exports, json_lines, tuple(missing_marks))
    movies_table = destination.table("movies")
    rated_movies_table = destination.table("movies_with_ratings")
    if movies_table.exists() or (
        rated_movies_table.exists() and not rated_movies_table.has_step(step)
    ):
        raise TableExistsError(
            "the destination already holds the film tables of an earlier load"
        )

    catalog_rows = _read_catalog(spark, catalog_path, missing_marks)
    ratings = read_export(spark, ratings_path).drop(*FILE_SPLIT_COLUMNS)
    clean_catalog = catalog.clean_catalog(catalog_rows, strict)
    if json_lines:
        page_records = json_files.read_json_lines(spark, infobox_path)
    else:
        page_records = checkpoint(
            json_files.read_arrays(spark, infobox_path, page_files.largest)
        )
    infoboxes = _typed_infoboxes(page_records)

    reports = [
        destination.table("catalog_rejects").replace(
            catalog.rejected_rows(catalog_rows).drop("src_order"), step
        ),
        destination.table("page_rejects").replace(
            json_files.filter_rejected_records(page_records), step
        ),
        destination.table("infobox_rejects").replace(
            infobox.find_parse_failures(infoboxes), step
        ),
        destination.table("ratings").replace(ratings, step),
    ]
    # Reading back from Parquet is faster than recomputing; reading back from a database is not.
    if destination.is_database:
        rated_movies = checkpoint_table(
            movies.build_rated_movies(infoboxes, clean_catalog, ratings)
        )
        reports.append(rated_movies_table.create(rated_movies, step))
    else:
        stored_ratings = destination.table("ratings").read()
        reports.append(
            rated_movies_table.create(
                movies.build_rated_movies(infoboxes, clean_catalog, stored_ratings),
                step,
            )
        )
        rated_movies = rated_movies_table.read()
    # The movies table is written last, so its existence marks the load as complete.
    reports.append(
        movies_table.create(rated_movies.select(*movies.MOVIE_COLUMNS), step)
    )
    return reports


def append_ratings(
    export_path: str, destination: Destination, piece_rows: int = BATCH_ROWS
) -> list[LoadBatch]:
    """Append a ratings export to a loaded warehouse with ``append_export``, then recompute per-film rating counts.

    Counts are computed from all stored ratings, so they stay correct after interruptions, reruns and other appends.
    """
    rated_movies_table = destination.table("movies_with_ratings")
    if not rated_movies_table.exists():
        raise FileNotFoundError("the destination holds no loaded warehouse")
    batches = append_export(export_path, destination, piece_rows)
    rated_movies_table.replace(
        movies.with_rating_counts(
            rated_movies_table.read(), destination.table("ratings").read()
        )
    )
    return batches


def load_exports(
    catalog_path: str, ratings_path: str, destination: Destination
) -> list[LoadReport]:
    """Overwrite ``clean_catalog``, ``catalog_rejects`` and ``ratings`` from CSV exports, without loading infoboxes.

    Files may differ in column order and have extra columns. A missing column fails the load before any write.
    """
    ratings = read_export(destination.spark, ratings_path).drop(*FILE_SPLIT_COLUMNS)
    catalog_rows = _read_catalog(destination.spark, catalog_path, NULL_MARKERS).drop(
        "src_order"
    )
    return [
        destination.table("catalog_rejects").replace(
            catalog.rejected_rows(catalog_rows)
        ),
        destination.table("clean_catalog").replace(catalog.clean_catalog(catalog_rows)),
        destination.table("ratings").replace(ratings),
    ]


def summarize_exports(destination: Destination) -> DataFrame:
    """Return each catalog row from ``load_exports`` with its rating and rater counts, mean rating and latest rating time."""
    per_film = (
        destination.table("ratings")
        .read()
        .filter(is_on_scale())
        .groupBy(F.col("movie_id").alias("id"))
    )
    rating_stats = per_film.agg(
        F.count("*").alias("rating_count"),
        F.count_distinct("user_id").alias("rater_count"),
        # F.avg would add a second count to the shuffle, which has one row per film and rater.
        (F.sum("rating") / F.count("*")).alias("mean_rating"),
        F.max("rated_at").alias("last_rated_at"),
    )
    films = destination.table("clean_catalog").read()
    films = films.select(
        "id", "imdb_id", "title", "budget", "revenue", "runtime", "release_date"
    )
    joined = salted_join(
        films.withColumn("row", F.struct("*")),
        rating_stats,
        ["id"],
        spread_by="row",
        how="left",
    )
    return joined.drop("row").fillna({"rating_count": 0, "rater_count": 0})


def summarize_batches(destination: Destination) -> DataFrame:
    """Summarize the rating batches of a file-based warehouse. Batch 0 is the initial load; appends follow in order.

    Each row has the batch's row count, distinct film count and latest timestamp, plus the sum of all films'
    rating counts.
    """
    stored_ratings = (
        destination.table("ratings")
        .read_numbered()
        .withColumn("is_stored", F.lit(True))
    )
    initial_batch_placeholder = destination.spark.range(1, numPartitions=1).toDF(
        "write_no"
    )
    rows = union_all([stored_ratings, initial_batch_placeholder]).withColumnRenamed(
        "write_no", "piece_no"
    )
    per_batch = rows.repartition(
        tasks_for(destination.spark, stored_ratings.count()), "piece_no", "movie_id"
    ).groupBy("piece_no")
    batch_stats = per_batch.agg(
        F.count("is_stored").alias("rows_loaded"),
        F.count_distinct("movie_id").alias("film_count"),
        F.max("rated_at").alias("last_rated_at"),
    )
    rating_total = (
        destination.table("movies_with_ratings")
        .read()
        .agg(_total_rating_count())
        .first()[0]
    )
    summary = with_row_ranges(batch_stats, "piece_no").withColumn(
        "rating_total", F.lit(rating_total).cast("bigint")
    )
    return summary.select(
        "piece_no",
        "rows_loaded",
        "rows_before",
        "film_count",
        "last_rated_at",
        "rating_total",
    )


def summarize_warehouse(destination: Destination) -> DataFrame:
    """Count the rows, distinct films and ratings in each of the three warehouse tables."""
    measures = {
        "movies": ("kaggle_id", F.lit(None).cast("bigint")),
        "ratings": ("movie_id", F.count("rating")),
        "movies_with_ratings": ("kaggle_id", _total_rating_count()),
    }
    return union_all(
        destination.table(name)
        .read()
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(film_id_column).alias("film_count"),
            rating_total.alias("rating_total"),
        )
        for name, (film_id_column, rating_total) in measures.items()
    )


def _total_rating_count() -> Column:
    return sum_counts(
        sum(F.zeroifnull(column(name)) for name in COUNT_COLUMNS.values())
    )


def _read_catalog(
    spark: SparkSession, path: str, missing_marks: Sequence[str]
) -> DataFrame:
    """Read the catalog columns as strings using each file's header. Checkpointed to avoid reparsing."""
    rows = csv_files.read_text_export(spark, path, CATALOG_COLUMNS, missing_marks)
    return checkpoint_table(
        rows.select(
            F.monotonically_increasing_id().alias("src_order"), *CATALOG_COLUMNS
        )
    )


def _typed_infoboxes(page_records: DataFrame) -> DataFrame:
    """Parse each film's first page, by source position, into typed columns. Checkpointed to avoid reparsing."""
    pages = json_files.filter_valid_records(page_records)
    source_position = F.struct(*pages.drop("record_json").columns)
    pages = use_all_cores(
        pages.select(source_position.alias("src_order"), "record_json"), "src_order"
    )
    films = infobox.deduplicate_films(
        infobox.filter_film_pages(pages, *infobox.TYPED_KEYS)
    )
    return checkpoint(
        films.select(
            "src_order", "imdb_id", *infobox.typed_columns(), infobox.raw_texts()
        )
    )
