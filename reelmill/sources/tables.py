"""Readers and explicit schemas for the raw source tables, each stored as a Parquet dataset."""

from pyspark.sql import DataFrame, SparkSession

# Catalog columns are read as strings and cast downstream.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

_CATALOG_FIELDS = ", ".join(f"{name} STRING" for name in CATALOG_COLUMNS)
RATING_FIELDS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT"
# The corresponding column names in the header of a ratings export.
RATING_HEADER = ("userId", "movieId", "rating", "timestamp")
DELIVERY_FIELDS = "file_no BIGINT, file_text STRING"

SCHEMAS = {
    "wiki_records": "src_order BIGINT, record_json STRING",
    "catalog_rows": f"src_order BIGINT, {_CATALOG_FIELDS}",
    "ratings": f"src_order BIGINT, {RATING_FIELDS}",
    "catalog_updates": f"src_order BIGINT, export_date DATE, {_CATALOG_FIELDS}",
    "wiki_files": DELIVERY_FIELDS,
    "catalog_files": DELIVERY_FIELDS,
    "rating_files": DELIVERY_FIELDS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
