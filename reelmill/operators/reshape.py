"""Union and rename DataFrames, and count events per entity and value in long and wide format."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.columns import all_of, column, string_array_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def text_rows(spark: SparkSession, col_name: str, texts: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame from a few strings without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.explode(string_array_literal(texts)).alias(col_name)
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``keep``."""
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def group_count(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count non-null ``value_col`` values per key, excluding rows with a null in any key column."""
    filtered = df.filter(all_of(F.isnotnull(key) for key in keys))
    return filtered.groupBy(*keys).agg(F.count(value_col).alias(output_col))


def pivot_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    values: Sequence[object] | None = None,
) -> DataFrame:
    """Compute ``group_count`` in wide format: one row per ``index_col`` and one column per ``pivot_col`` value.

    Combinations with no rows are null, not 0. If ``values`` is omitted, an extra pass collects them. Conditional
    sums need one shuffle of pre-aggregated rows, whereas ``DataFrame.pivot`` plans two.
    """
    df = df.filter(F.isnotnull(index_col) & F.isnotnull(pivot_col))
    if values is None:
        values = [
            row[0]
            for row in df.select(pivot_col).distinct().orderBy(pivot_col).collect()
        ]
    else:
        df = df.filter(column(pivot_col).isin(*values))
    if not values:
        return df.select(index_col).distinct()
    non_null_flag = F.isnotnull(value_col).cast("int")
    count_exprs = [
        F.sum(F.when(column(pivot_col) == value, non_null_flag)).alias(str(value))
        for value in values
    ]
    return df.groupBy(index_col).agg(*count_exprs)
