"""Readers for semi-structured JSON files of any size, with one array per file or one object per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions import json_values
from reelmill.functions.columns import evaluate_once
from reelmill.operators.joins import salted_join
from reelmill.operators.ordering import running_total
from reelmill.scratch import checkpoint_table
from reelmill.sources import deliveries

# Array files up to this size are parsed whole, which avoids a shuffle.
WHOLE_FILE_BYTES = 2**25
ELEMENTS_PER_CHUNK = 256


def explode_json_arrays(files: DataFrame) -> DataFrame:
    """Explode the JSON array in each ``file_text`` into one row per element, keeping the file's other columns.

    ``record_no`` is the element's zero-based index and ``record_json`` is its text. ``problem`` is null for an
    object and ``not_an_object`` otherwise. A file that is not a single valid array produces one row with its
    full text and the problem ``unreadable_file``.
    """
    records = F.transform(
        "_elements",
        lambda value: _element(
            json_values.as_text(value), F.when(~value.startswith("{"), "not_an_object")
        ),
    )
    corrupt_fallback = F.array(_element(F.col("file_text"), F.lit("unreadable_file")))
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    return (
        files.withColumn(
            "_elements", evaluate_once(json_values.parse_array(F.col("file_text")))
        )
        .select(
            *passthrough_cols,
            F.posexplode(F.coalesce(records, corrupt_fallback)).alias(
                "record_no", "_element"
            )
        )
        .select(*passthrough_cols, "record_no", "_element.*")
    )


def read_arrays(spark: SparkSession, path: str, largest_file: int) -> DataFrame:
    """Read the files at ``path`` with ``explode_json_arrays``, identifying each by ``file_path``.

    ``largest_file`` is the size of the largest file in bytes. Files larger than ``WHOLE_FILE_BYTES`` are split
    across tasks. If such a file is malformed, its row contains the text around the first parse error.
    """
    elements = explode_json_arrays(
        deliveries.read_files(spark, path, WHOLE_FILE_BYTES).drop("file_no")
    )
    return (
        elements.unionByName(_split_arrays(spark, path))
        if largest_file > WHOLE_FILE_BYTES
        else elements
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per non-blank line, with ``record_json`` and ``problem`` as in ``explode_json_arrays``.

    Line order is given by file_path, block_start and record_no. The record_no values may have gaps.
    """
    line = F.col("value")
    problem = F.when(F.isnull(json_values.parse_object(line, keys=())), "not_an_object")
    lines = spark.read.text(path).filter(F.trim(line) != "")
    return lines.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("record_no"),
        line.alias("record_json"),
        problem.alias("problem"),
    )


def filter_valid_records(elements: DataFrame) -> DataFrame:
    """Return the elements that are JSON objects."""
    return elements.filter(F.isnull("problem")).drop("problem")


def filter_rejected_records(elements: DataFrame) -> DataFrame:
    """Return malformed files and non-object elements, with their ``raw_text``."""
    return elements.filter(F.isnotnull("problem")).withColumnRenamed(
        "record_json", "raw_text"
    )


def _element(text: Column, problem: Column) -> Column:
    return F.struct(text.alias("record_json"), problem.alias("problem"))


def _split_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Parse large files in chunks. A file is a valid array if and only if every bracketed chunk is."""
    elements = checkpoint_table(explode_json_arrays(_read_array_chunks(spark, path)))
    is_malformed = F.col("problem").eqNullSafe("unreadable_file")
    parse_errors = elements.filter(is_malformed).groupBy(
        "file_path", "record_no", "problem"
    )
    parse_errors = parse_errors.agg(
        F.min_by("record_json", "chunk").alias("record_json")
    )

    records = elements.filter((F.col("chunk") == 0) | (F.col("record_no") > 0))
    chunk_sizes = records.groupBy("file_path", "chunk").agg(
        F.count("*").alias("elements")
    )
    valid_chunks = salted_join(
        chunk_sizes, parse_errors, ["file_path"], spread_by="chunk", how="anti"
    )
    offsets = running_total(
        valid_chunks, ["chunk"], "elements", "earlier", within=["file_path"]
    )
    record_no = (
        F.col("earlier") + F.col("record_no") - F.least("chunk", F.lit(1))
    ).alias("record_no")
    numbered = records.join(offsets, ["file_path", "chunk"]).select(
        "file_path", record_no, "record_json", "problem"
    )
    return numbered.unionByName(parse_errors)


def _read_array_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Split large files into small JSON arrays. Every chunk but the first starts with a placeholder element.

    Each file is read as fragments delimited by closing braces. A running quote count identifies fragments that start
    inside a string, and the nesting depth of brackets outside strings identifies those that end an element.
    """
    fragments = spark.read.text(path, lineSep="}").filter(
        F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    )
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    fragments = fragments.select(
        "_metadata.file_path", "_metadata.file_size", position, "value"
    )

    def add_prefix_sum(
        df: DataFrame, amount: Column, output_col: str, **totals: Column
    ) -> DataFrame:
        return running_total(
            df, ["place"], amount.cast("bigint"), output_col, ["file_path"], totals
        )

    without_escapes = F.regexp_replace("value", r"(?s)\\.", "")
    quote_count = F.regexp_count(without_escapes, F.lit('"'))
    requoted = F.concat(
        F.when(F.col("quotes") % 2 == 1, '"').otherwise(""), without_escapes, F.lit("}")
    )
    without_strings = F.regexp_replace(requoted, r'"[^"]*+"?', "")
    depth_delta = F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
        without_strings, F.lit(r"[\]}]")
    )
    ends_element = (F.col("depth") + depth_delta == 1) & (
        (F.col("quotes") + quote_count) % 2 == 0
    )

    fragments = add_prefix_sum(
        fragments, quote_count, "quotes", read_bytes=F.octet_length("value") + 1
    )
    fragments = add_prefix_sum(
        add_prefix_sum(fragments, depth_delta, "depth"),
        ends_element,
        "element",
        ends=ends_element.cast("int"),
    )
    chunk, last_chunk = (
        F.floor(F.col(name) / ELEMENTS_PER_CHUNK) for name in ("element", "ends")
    )
    # The reader drops a trailing brace at the end of a file, which can only be detected from the file size.
    suffix = F.when(F.col("read_bytes") == F.col("file_size"), "}").when(
        chunk < last_chunk, "}]"
    )
    chunks = fragments.groupBy(
        "file_path", chunk.alias("chunk"), suffix.alias("closing")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"], "}"
        ).alias("text")
    )
    prefix = F.when(F.col("chunk") > 0, "[{}")
    return chunks.select(
        "file_path",
        "chunk",
        F.concat_ws("", prefix, "text", "closing").alias("file_text"),
    )
