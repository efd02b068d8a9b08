"""Folders of numbered delivery files, such as ``ratings_000017.csv``.

Deliveries grow in number, not in size, so a file is read whole and many files share a task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import filesystem
from reelmill.operators.reshape import union_all

# Matches the last digits before the extension. A dash is a minus sign only after an underscore.
_FILE_NUMBER_PATTERN = r"((?:(?<=_)-)?\d+)\D*\z"


class FileSet(NamedTuple):
    """Summary of the non-empty files at a path. ``version`` fingerprints their names, sizes and modification times."""

    version: str
    largest: int


def file_number(name: Column | str = "_metadata.file_name") -> Column:
    """Extract the delivery number from a URL-encoded file name, which defaults to the row's source file."""
    without_escapes = F.regexp_replace(name, r"%\p{XDigit}{2}", "%")
    return (
        F.regexp_extract(without_escapes, _FILE_NUMBER_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_no")
    )


def describe_files(spark: SparkSession, *paths: str) -> list[FileSet]:
    """Summarize the files at each path from listing metadata, without opening them."""
    listings = [
        _list_files(spark, path).withColumn("place", F.lit(i))
        for i, path in enumerate(paths)
    ]
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime")).cast(
        "string"
    )
    stats = {
        i: rest
        for i, *rest in union_all(listings)
        .groupBy("place")
        .agg(fingerprint, F.max("length"))
        .collect()
    }
    return [FileSet(*stats.get(i, ("", 0))) for i in range(len(paths))]


def read_files(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Read one row per file: file_no (null if the name has no number), file_path and file_text.

    If ``max_bytes`` is set, larger files are skipped.
    """
    text_df = spark.read.text(path, wholetext=True)
    filtered_df = (
        text_df
        if max_bytes is None
        else text_df.filter(F.col("_metadata.file_size") <= max_bytes)
    )
    return _select_file_columns(filtered_df).unionByName(list_empty_files(spark, path))


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``read_files`` rows for zero-byte files, which Spark's file sources list but never scan."""
    listing = _list_files(spark, path)
    all_files = filesystem.input_files(listing).select(
        F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("file_path")
    )
    empty_files = all_files.join(
        listing.select("_metadata.file_path"), "file_path", "anti"
    )
    name = F.substring_index("file_path", "/", -1)
    return empty_files.select(
        file_number(name), "file_path", F.lit("").alias("file_text")
    )


def stream_files(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the non-empty files that arrive at ``path``, with the same schema as ``read_files``."""
    return _select_file_columns(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            path, wholetext=True
        )
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).drop("content")


def _select_file_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        file_number(), "_metadata.file_path", F.col("value").alias("file_text")
    )
