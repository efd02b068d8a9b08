"""CSV readers for quoted text with ragged rows, exports with columns resolved by header, and numeric deliveries."""

import csv
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from reelmill import filesystem
from reelmill.functions import casts
from reelmill.functions.columns import (
    all_of,
    evaluate_once,
    first_matching_label,
    is_true,
    quoted,
)
from reelmill.operators.reshape import union_all
from reelmill.sources.deliveries import file_number

# Strings that are read as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

# Columns that identify the source file and input split of an export row.
FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")
_SPLIT_METADATA_COLUMNS = [f"_metadata.{name}" for name in FILE_SPLIT_COLUMNS]

_NUMERIC_PARSERS = {LongType(): casts.whole_number, DoubleType(): casts.decimal_number}
_TYPED_CSV_OPTIONS = {"header": True, "escape": '"', "mode": "FAILFAST"}
# Split rows on LF only: CRLF auto-detection also rewrites line breaks inside quoted fields and fails on files with
# mixed line endings. A nullValue that never occurs in the data distinguishes quoted empty fields from missing ones.
_TEXT_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": uuid.uuid4().hex,
}


class HeaderError(ValueError):
    """Raised when a file's header is missing a required column."""


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read CSV files with a header, returning ``file_no`` and ``columns`` as untrimmed strings mapped by position.

    Quoted fields may contain commas, line breaks and doubled quotes; backslashes are treated as literals.
    Short rows are padded with nulls and extra fields are dropped. Multiline fields make a file
    unsplittable, so large exports should be delivered as multiple files.
    """
    df = _split_text_rows(
        _scan_text_rows(spark, path, len(columns)), [file_number()], null_markers
    )
    return df.selectExpr("file_no", *_build_field_aliases(columns, range(len(columns))))


def read_text_export(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read CSV files like ``read_text_csv``, but resolve ``columns`` by name from each file's header.

    Returns ``columns`` and ``FILE_SPLIT_COLUMNS``. Files with the same column count share a single scan,
    regardless of column order.
    """
    layouts = _detect_layouts(spark, path, columns)
    dfs = []
    select_exprs = _build_field_aliases(
        columns, [f"places[{index}]" for index in range(len(columns))]
    )
    for width in sorted({layout.width for layout in layouts}):
        matching_layouts = [layout for layout in layouts if layout.width == width]
        column_indices = F.coalesce(
            *[F.when(layout.files, F.lit(layout.places)) for layout in matching_layouts]
        )
        raw_df = _scan_text_rows(spark, path, width).filter(F.isnotnull(column_indices))
        df = _split_text_rows(
            raw_df,
            [*_SPLIT_METADATA_COLUMNS, column_indices.alias("places")],
            null_markers,
        )
        dfs.append(df.selectExpr(*select_exprs, *FILE_SPLIT_COLUMNS))
    return union_all(dfs)


def read_typed_export(
    spark: SparkSession, path: str, schema: str, header_names: Sequence[str]
) -> DataFrame:
    """Read well-formed CSV files of any size, split across tasks, as ``schema`` plus ``FILE_SPLIT_COLUMNS``.

    ``header_names`` gives the source column name for each schema field. A malformed line fails the job.
    """
    target_schema = StructType.fromDDL(schema)
    dfs = []
    for layout in _detect_layouts(spark, path, header_names):
        fields_by_index = dict(zip(layout.places, target_schema.fields, strict=True))
        fields = [
            fields_by_index.get(i, StructField(f"_unused_{i}", StringType()))
            for i in range(layout.width)
        ]
        df = (
            spark.read.schema(StructType(fields))
            .options(**_TYPED_CSV_OPTIONS)
            .csv(path)
            .filter(layout.files)
        )
        dfs.append(df.select(*target_schema.names, *_SPLIT_METADATA_COLUMNS))
    return union_all(dfs)


def _scan_text_rows(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read with one extra field so that Spark treats every row as malformed and also returns its ``raw`` text."""
    schema = ", ".join(
        f"{name} STRING"
        for name in [*[f"_{index}" for index in range(width + 1)], "raw"]
    )
    return (
        spark.read.schema(schema)
        .options(columnNameOfCorruptRecord="raw", **_TEXT_CSV_OPTIONS)
        .csv(path)
    )


def _split_text_rows(
    raw_df: DataFrame,
    metadata_cols: Sequence[Column | str],
    null_markers: Sequence[str],
) -> DataFrame:
    """Build each row's ``fields`` array, stripping the CR that a CRLF ending leaves on an unquoted last field."""
    fields = F.col("fields")
    last_index = F.col("last_filled")
    non_null_indices = F.transform(
        fields, lambda field, index: F.when(F.isnotnull(field), index)
    )
    ends_in_quotes = is_true(F.right("raw", F.lit(3)).rlike(r'"\r?\n?\z')).alias(
        "ends_in_quotes"
    )
    is_empty_crlf_line = fields[0].eqNullSafe("\r") & last_index.eqNullSafe(0)

    def strip_trailing_cr(field: Column, index: Column) -> Column:
        return F.when(
            index == last_index, F.regexp_replace(field, r"\r\z", "")
        ).otherwise(field)

    values = F.transform(
        F.transform(fields, strip_trailing_cr),
        lambda text: F.when(~text.isin(*null_markers), text),
    )
    return (
        raw_df.select(
            *metadata_cols,
            F.array(*raw_df.columns[:-1]).alias("fields"),
            ends_in_quotes,
        )
        .withColumn(
            "last_filled",
            evaluate_once(
                F.when(~F.col("ends_in_quotes"), F.array_max(non_null_indices))
            ),
        )
        .filter(~is_empty_crlf_line)
        .withColumn("fields", values)
    )


def _build_field_aliases(
    names: Sequence[str], indices: Sequence[int | str]
) -> list[str]:
    return [f"fields[{index}] AS {quoted(name)}" for name, index in zip(names, indices)]


class _CsvLayout(NamedTuple):
    """A header's column count (``width``), required column indices (``places``) and file predicate (``files``)."""

    width: int
    places: list[int]
    files: Column


def _detect_layouts(
    spark: SparkSession, path: str, names: Sequence[str]
) -> list[_CsvLayout]:
    """Return one layout per distinct header. Match names exactly, ignore extra columns and fail fast on missing ones."""
    files_by_header = _group_files_by_header(spark, path) or {tuple(names): []}
    layouts = []
    for header, files in files_by_header.items():
        if missing_cols := [name for name in names if name not in header]:
            raise HeaderError(f"{files[0]} lacks the columns {', '.join(missing_cols)}")
        path_literals = ", ".join(
            f"CAST(X'{file_path.encode().hex()}' AS STRING)" for file_path in files
        )
        file_filter = (
            F.expr(f"_metadata.file_path IN ({path_literals})")
            if len(files_by_header) > 1
            else F.lit(True)
        )
        layouts.append(
            _CsvLayout(len(header), [header.index(name) for name in names], file_filter)
        )
    return layouts


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by header. The paths are collected to the driver, as they are for any file scan."""
    files_by_header = {}
    for file_path, first_line in filesystem.read_first_lines(spark.read.text(path)):
        files_by_header.setdefault(tuple(next(csv.reader([first_line]))), []).append(
            file_path
        )
    return files_by_header


def parse_csv_lines(files: DataFrame, schema: str) -> DataFrame:
    """Split unquoted CSV deliveries into lines and parse them with a schema of BIGINT and DOUBLE fields.

    Returns the file's other columns, line_no, line, status and the parsed fields. Status is ``good`` if the line has
    exactly the schema's fields, each blank or numeric, and ``bad`` otherwise. Headers and empty lines are ``skipped``.
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    fields = StructType.fromDDL(schema).fields
    raw_values = [F.get("_texts", index) for index in range(len(fields))]
    parsed_cols = [
        _NUMERIC_PARSERS[field.dataType](text).alias(field.name)
        for field, text in zip(fields, raw_values)
    ]
    field_checks = [
        F.isnotnull(field.name) | casts.is_blank(text)
        for field, text in zip(fields, raw_values)
    ]
    status = first_matching_label(
        {
            "skipped": (F.col("line_no") == 0) | (F.col("line") == ""),
            "good": (F.size("_texts") == len(fields)) & all_of(field_checks),
        },
        otherwise="bad",
    )
    return (
        files.select(
            *passthrough_cols,
            F.posexplode(F.split("file_text", r"\r?\n")).alias("line_no", "line"),
        )
        .withColumn("_texts", F.split("line", ","))
        .select("*", F.inline(F.array(F.struct(*parsed_cols))))
        .select(
            *passthrough_cols,
            "line_no",
            "line",
            status.alias("status"),
            *[field.name for field in fields],
        )
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_no`` and the parsed fields of the valid lines from ``parse_csv_lines``."""
    return lines.filter(F.col("status") == "good").drop(
        "file_path", "line_no", "line", "status"
    )


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the file columns, ``line_no`` and raw text of the invalid lines from ``parse_csv_lines``."""
    return lines.filter(F.col("status") == "bad").select(
        *lines.columns[: lines.columns.index("status")]
    )
