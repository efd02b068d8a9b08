"""Reconciliation helpers for comparing and merging corresponding columns from two joined sources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.columns import column, first_matching_label, is_true, stack_rows
from reelmill.functions.statistics import correlation
from reelmill.operators.profiling import aggregate_rows
from reelmill.operators.reshape import union_all

ColumnPairs = Mapping[str, tuple[Column, Column]]
"""Maps each measure to its column expressions in the left and right sources."""


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def mismatches(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return rows where the two columns differ or either is null."""
    return drop_where(df, column(left_col) == column(right_col))


def is_null_or_empty(text: Column) -> Column:
    """Check for a null or empty string. Whitespace-only strings don't count as empty."""
    return ~is_true(text != "")


def zero_fallback(primary: Column, fallback: Column) -> Column:
    """Replace zeros in ``primary`` with ``fallback``, even if that is null. Unlike ``coalesce``, preserve nulls."""
    return F.when(primary == 0, fallback).otherwise(primary)


def fill_zeros(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Replace zeros in each column with its fallback column's value, then drop the fallback columns."""
    filled = {
        name: zero_fallback(column(name), column(fallback_col))
        for name, fallback_col in fallbacks.items()
    }
    return df.withColumns(filled).drop(*fallbacks.values())


def numeric_agreement(
    df: DataFrame,
    pairs: ColumnPairs,
    source_names: tuple[str, str],
    tolerance: float = 0.5,
) -> DataFrame:
    """Compute agreement metrics between the sources, one row per numeric measure. Nulls count as unknown.

    Two non-null values are considered equal if they differ by less than ``tolerance``.
    """
    rows = {}
    for measure, (left, right) in pairs.items():
        abs_diff = F.abs(left - right)
        rows[measure] = {
            f"{source_names[0]}_unknown": F.count_if(F.isnull(left)),
            f"{source_names[1]}_unknown": F.count_if(F.isnull(right)),
            "equal_count": F.count_if(abs_diff < tolerance),
            "different_count": F.count_if(abs_diff >= tolerance),
            "mean_gap": F.avg(F.when(abs_diff < tolerance, 0.0).otherwise(abs_diff)),
            "correlation": correlation(left, right),
        }
    return aggregate_rows(df, "measure", rows)


def scatter_grid(
    df: DataFrame,
    pairs: ColumnPairs,
    bin_widths: Mapping[str, float],
    source_names: tuple[str, str],
) -> DataFrame:
    """Count value pairs per non-empty 2D bin, for scatter plots at any scale. Pairs with a null are excluded."""

    def floor_to_bin(value: Column, width: float) -> Column:
        rounded = F.round(value.cast("double"))
        return rounded - F.pmod(rounded, F.lit(float(width)))

    axes = [f"{source}_from" for source in source_names]
    bins = {
        measure: {
            axis: floor_to_bin(value, bin_widths[measure])
            for axis, value in zip(axes, pair)
        }
        for measure, pair in pairs.items()
    }
    points = df.select(stack_rows("measure", bins)).filter(
        F.isnotnull(axes[0]) & F.isnotnull(axes[1])
    )
    return points.groupBy("measure", *axes).agg(F.count("*").alias("pair_count"))


def to_normalized_set(entries: Column) -> Column:
    """Trim, lowercase and deduplicate a string array, dropping empty strings. Null becomes an empty array."""
    normalized = F.transform(entries, lambda entry: F.lower(F.trim(entry)))
    return F.coalesce(F.array_distinct(F.array_remove(normalized, "")), F.array())


def set_agreement(
    df: DataFrame, pairs: ColumnPairs, source_names: tuple[str, str]
) -> DataFrame:
    """Count the rows with equal, overlapping, disjoint or empty sets for each array field."""
    sets = {
        field: {"left": to_normalized_set(left), "right": to_normalized_set(right)}
        for field, (left, right) in pairs.items()
    }
    left_empty = F.size("left") == 0
    right_empty = F.size("right") == 0
    relation = first_matching_label(
        {
            "both_empty": left_empty & right_empty,
            f"{source_names[0]}_empty": left_empty,
            f"{source_names[1]}_empty": right_empty,
            "same": F.sort_array("left") == F.sort_array("right"),
            "overlap": F.arrays_overlap("left", "right"),
        },
        otherwise="disjoint",
    )
    classified = df.select(stack_rows("field", sets)).select(
        "field", relation.alias("relation")
    )
    return classified.groupBy("field", "relation").agg(F.count("*").alias("pair_count"))


def key_coverage(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count the rows per non-null key in each source, as ``<source>_count`` columns."""
    tagged = [
        df.select(key, F.lit(name).alias("_source")) for name, df in sources.items()
    ]
    counts = [
        F.count_if(F.col("_source") == name).alias(f"{name}_count") for name in sources
    ]
    return union_all(tagged).filter(F.isnotnull(key)).groupBy(key).agg(*counts)
