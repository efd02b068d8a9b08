"""Deduplication by key, using an explicit sort order. All null keys form one group.

Rows are reduced map-side before the shuffle, so a skewed key with a third of all rows costs no more than
any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.columns import digest, named, quoted, stack_rows


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the column ``place``.

    For a ``count`` of up to 1,000, Spark plans the filter as a partial group limit before the shuffle.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(place) <= count)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Unlike ``dropDuplicates``, the result doesn't depend on partitioning."""
    return top_per_group(df, keys, order, 1, place="_place").drop("_place")


def first_with_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row per key, with aggregates over all of the key's rows. Supports streaming DataFrames."""
    return _select_with_totals(df, keys, F.min_by, order, totals)


def last_with_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row per key, with aggregates over all of the key's rows. Supports streaming DataFrames."""
    return _select_with_totals(df, keys, F.max_by, order, totals)


def _select_with_totals(
    df: DataFrame, keys: Sequence[str], select_fn, order: Sequence[str], totals: dict
) -> DataFrame:
    value_columns = [
        quoted(name) for name in df.columns if name not in keys and name not in totals
    ]
    selected_row = select_fn(F.struct(*value_columns), F.struct(*order)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(selected_row, *named(totals))
        .select(*keys, "_row.*", *totals)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Find duplicate values in each key column, with their total and distinct row counts.

    Rows are compared on every column except ``order``, so a ``version_count`` of 1 means exact duplicates.
    """
    first_col = f"first_{order}"
    last_col = f"last_{order}"
    versions = df.groupBy(*keys, digest(*df.drop(order).columns)).agg(
        F.count("*").alias("_copies"),
        F.min(order).alias(first_col),
        F.max(order).alias(last_col),
    )
    key_values = stack_rows(
        "field", {key: {"key_text": F.col(key).cast("string")} for key in keys}
    )
    return (
        versions.select(key_values, "_copies", first_col, last_col)
        .filter(F.isnotnull("key_text"))
        .groupBy("field", "key_text")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min(first_col).alias(first_col),
            F.max(last_col).alias(last_col),
        )
        .filter(F.col("row_count") > 1)
    )
