"""Ingest directories of source files, writing invalid input to reject tables in the destination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import json_values
from reelmill.operators.records import RECORD, parse_records, value_of
from reelmill.sinks.destination import Destination
from reelmill.sources import csv_files, deliveries, json_files
from reelmill.sources.tables import RATING_FIELDS


def ingest_pages(input_dir: str, destination: Destination) -> DataFrame:
    """Read a directory of JSON array files into one row per object, with its position, title and key counts.

    Unreadable files and non-object elements are written to ``page_rejects``.
    """
    elements = json_files.explode_json_arrays(
        deliveries.read_files(destination.spark, input_dir)
    )
    destination.table("page_rejects").replace(
        json_files.filter_rejected_records(elements).hint("rebalance")
    )

    def count_values_of_type(json_type: str) -> Column:
        return F.array_size(
            F.filter("kinds", lambda value_type: value_type == json_type)
        )

    value_types = F.transform(F.map_values(RECORD), json_values.kind)
    return (
        parse_records(json_files.filter_valid_records(elements))
        .withColumn("kinds", value_types)
        .select(
            "file_no",
            "record_no",
            F.array_size("kinds").alias("key_count"),
            count_values_of_type("null").alias("null_keys"),
            count_values_of_type("list").alias("list_keys"),
            json_values.string_value(value_of("title")).alias("title"),
            "record_json",
        )
    )


def ingest_ratings(input_dir: str, destination: Destination) -> DataFrame:
    """Read a directory of rating files into typed rows. Invalid lines are written to ``rating_rejects``."""
    lines = csv_files.parse_csv_lines(
        deliveries.read_files(destination.spark, input_dir), RATING_FIELDS
    )
    destination.table("rating_rejects").replace(
        csv_files.filter_invalid_lines(lines).hint("rebalance")
    )
    return csv_files.filter_valid_lines(lines)
