"""Data quality profiling for any table. Each profile scans its input once, regardless of the column count."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from reelmill.functions import patterns
from reelmill.functions.columns import any_of, column, is_true, named, stack_rows
from reelmill.functions.statistics import sum_counts
from reelmill.operators.ordering import number_rows
from reelmill.operators.reshape import text_rows, union_all
from reelmill.scratch import checkpoint

SPARSE_NULL_THRESHOLD = 0.9


def aggregate_rows(
    df: DataFrame, label_col: str, rows: Mapping[object, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per entry in ``rows``, even if ``df`` is empty."""
    structs = [
        F.struct(F.lit(key).alias(label_col), *named(aggregates))
        for key, aggregates in rows.items()
    ]
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def is_sparse(
    null_count: Column, row_count: Column, null_share: float = SPARSE_NULL_THRESHOLD
) -> Column:
    """Check whether the null ratio is at least ``null_share``, using exact integer arithmetic."""
    threshold = Fraction(null_share).limit_denominator(10_000)
    return null_count * threshold.denominator >= row_count * threshold.numerator


def table_info(df: DataFrame) -> DataFrame:
    """Return the position, name, data type, and null and non-null counts of each column."""
    row_count = F.count("*")
    rows = {}
    for position, (name, data_type) in enumerate(df.dtypes, 1):
        non_null_count = F.count(column(name))
        rows[position] = {
            "column_name": F.lit(name),
            "data_type": F.lit(data_type),
            "non_null_count": non_null_count,
            "null_count": row_count - non_null_count,
        }
    return aggregate_rows(df, "column_no", rows)


def null_profile(df: DataFrame, null_share: float = SPARSE_NULL_THRESHOLD) -> DataFrame:
    """Return each column's null and non-null counts, and whether its null ratio is at least ``null_share``."""
    null_count = F.col("null_count")
    non_null_count = F.col("non_null_count")
    sparse = is_sparse(null_count, null_count + non_null_count, null_share)
    return table_info(df).select(
        "column_name", non_null_count, null_count, sparse.alias("is_sparse")
    )


def drop_sparse_columns(
    df: DataFrame, null_share: float = SPARSE_NULL_THRESHOLD
) -> DataFrame:
    """Drop columns whose null ratio is at least ``null_share``."""
    sparse_columns = null_profile(df, null_share).filter("is_sparse").collect()
    return df.drop(*[row.column_name for row in sparse_columns])


def constant_columns(df: DataFrame) -> DataFrame:
    """Report whether each column has exactly one distinct value. Null counts as a value."""
    row_count = F.count("*")
    rows = {}
    for field in df.schema:
        value = _to_orderable(column(field.name), field.dataType)
        all_equal = F.equal_null(F.min(value), F.max(value)) & F.count(value).isin(
            0, row_count
        )
        rows[field.name] = {"is_constant": (row_count > 0) & all_equal}
    return aggregate_rows(df, "column_name", rows)


def _to_orderable(value: Column, data_type: DataType) -> Column:
    """Convert a value to an orderable type: variants to JSON strings, maps to sorted entry arrays."""
    if not any(
        unorderable in data_type.simpleString() for unorderable in ("variant", "map<")
    ):
        return value
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    if isinstance(data_type, MapType):
        values = F.transform_values(
            value, lambda _, item: _to_orderable(item, data_type.valueType)
        )
        return F.sort_array(F.map_entries(values))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _to_orderable(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _to_orderable(value[field.name], field.dataType) for field in data_type
        ]
        return F.when(F.isnotnull(value), F.struct(*fields))
    return value


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (``row_count``) of each value (``raw_text``) in each column (``field``).

    Values are grouped in their native type, so only distinct values are cast to string.
    """
    types = dict(df.dtypes)
    value_cols = {
        data_type: f"_value{i}"
        for i, data_type in enumerate({types[name]: None for name in columns})
    }
    typed_nulls = {
        value_col: F.lit(None).cast(data_type)
        for data_type, value_col in value_cols.items()
    }
    cells = stack_rows(
        "field",
        {
            name: {**typed_nulls, value_cols[types[name]]: column(name)}
            for name in columns
        },
    )
    text = F.coalesce(
        *[F.col(value_col).cast("string") for value_col in value_cols.values()]
    )
    counts = (
        df.select(cells)
        .groupBy("field", *value_cols.values())
        .agg(F.count("*").alias("row_count"))
    )
    return counts.select("field", text.alias("raw_text"), "row_count")


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_null: bool = True
) -> DataFrame:
    """Build a frequency table for each column, with ``place`` ranking its values by descending frequency."""
    counts = count_values(df, columns)
    if not keep_null:
        counts = counts.filter(F.isnotnull("raw_text"))
    ranked = number_rows(
        counts,
        [F.desc("row_count"), F.asc_nulls_last("raw_text")],
        "place",
        within=["field"],
    )
    return ranked.select("field", "place", "raw_text", "row_count")


def summarize_fields(
    counts: DataFrame, row_count: int, null_share: float = SPARSE_NULL_THRESHOLD
) -> DataFrame:
    """Compute null, distinct and top-value counts per field from the ``count_values`` of ``row_count`` rows."""
    non_null_count = F.when(F.isnotnull("raw_text"), F.col("row_count"))
    total_rows = F.lit(row_count).cast("bigint")
    summary = counts.groupBy("field").agg(
        total_rows.alias("row_count"),
        (total_rows - sum_counts(non_null_count)).alias("null_count"),
        F.count("raw_text").alias("distinct_count"),
        F.zeroifnull(F.max(non_null_count)).alias("top_count"),
    )
    return summary.withColumn(
        "is_sparse", is_sparse(F.col("null_count"), total_rows, null_share)
    )


def profile_columns(
    df: DataFrame, null_share: float = SPARSE_NULL_THRESHOLD
) -> DataFrame:
    """Run ``summarize_fields`` for every column, even if the table is empty."""
    counts = union_all(
        [count_values(df, df.columns), text_rows(df.sparkSession, "field", df.columns)]
    )
    return summarize_fields(counts, df.count(), null_share)


def out_of_domain(
    df: DataFrame, column_name: str, allowed: Sequence[object]
) -> DataFrame:
    """Return rows where the column is null or not in ``allowed``."""
    return df.filter(~is_true(column(column_name).isin(*allowed)))


def pattern_coverage(
    cells: DataFrame, field_patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the values of each field that contain each of its named patterns, ignoring case.

    ``cells`` must have ``field`` and ``raw_text``. Every pattern gets a row, even for a field with no values.
    """
    rows = {}
    for field, named_patterns in field_patterns.items():
        in_field = (F.col("field") == field) & F.isnotnull("raw_text")
        for name, pattern in named_patterns.items():
            rows[len(rows)] = {
                "field": F.lit(field),
                "pattern_name": F.lit(name),
                "value_count": F.count_if(in_field),
                "match_count": F.count_if(
                    in_field
                    & patterns.contains(F.col("raw_text"), pattern, ignore_case=True)
                ),
            }
    return aggregate_rows(cells, "_entry", rows).drop("_entry")


def unmatched_cells(
    cells: DataFrame,
    field_patterns: Mapping[str, Sequence[str]],
    text: Column | None = None,
) -> DataFrame:
    """Return cells whose ``text`` (default ``raw_text``) contains none of the field's patterns, ignoring case."""
    text = F.col("raw_text") if text is None else text
    return cells.filter(
        any_of(
            (F.col("field") == field)
            & ~patterns.contains(text, *known_patterns, ignore_case=True)
            for field, known_patterns in field_patterns.items()
        )
    )


def value_shapes(cells: DataFrame, fields: Sequence[str], order: str) -> DataFrame:
    """Group each field's values by ``patterns.shape``, returning the count, share and first example by ``order``."""
    shapes = (
        cells.filter(F.col("field").isin(*fields))
        .groupBy("field", patterns.shape(F.col("raw_text")).alias("shape"))
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("raw_text", order).alias("example"),
        )
        .transform(checkpoint)
    )
    # Safe to broadcast: at most one row per requested field.
    totals = F.broadcast(
        shapes.groupBy("field").agg(F.sum("value_count").alias("_total"))
    )
    share = (F.col("value_count") / F.col("_total")).alias("share")
    return shapes.join(totals, "field").select(
        "field", "shape", "value_count", share, "example"
    )
