"""Statistical and arithmetic expressions that never raise when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation over non-null pairs, or null if either column is constant."""
    x, y = F.when(F.isnotnull(y), x), F.when(F.isnotnull(x), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def sum_counts(counts: Column | str) -> Column:
    """Aggregate: sum the counts, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(counts), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Aggregate: sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements, or null if both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def array_sum(values: Column | str) -> Column:
    """Sum an array's elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
