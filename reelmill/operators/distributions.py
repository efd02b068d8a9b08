"""Exact summaries of numeric columns: quantiles, descriptive statistics and histograms.

Null, NaN and infinite values are excluded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.casts import is_finite
from reelmill.functions.columns import column, named, stack_rows
from reelmill.functions.statistics import sum_counts
from reelmill.operators.ordering import running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _finite_values(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    return df.select(*by, column(value_col).cast("double").alias("_value")).filter(
        is_finite(F.col("_value"))
    )


def _ranked_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their frequency, count of smaller values, and group size and sum."""
    counts = (
        _finite_values(df, value_col, by)
        .groupBy(*by, "_value")
        .agg(F.count("*").alias("_count"))
    )
    group_sums = {"_size": "_count", "_sum": F.col("_value") * F.col("_count")}
    return running_total(counts, ["_value"], "_count", "_below", by, group_sums)


def _quantile(probability: float) -> Column:
    """Build an aggregate over ranked values that interpolates linearly at position ``probability * (n - 1)``."""
    position = (F.col("_size") - 1) * probability
    lower = F.max(F.when(F.col("_below") <= F.floor(position), F.col("_value")))
    upper = F.max(F.when(F.col("_below") <= F.ceil(position), F.col("_value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact interpolated quantiles per group, with one column per named probability.

    Spark's ``percentile`` holds all distinct values of a group in one task; this ranks them across tasks.
    """
    aggregates = {
        name: _quantile(probability) for name, probability in probabilities.items()
    }
    return _ranked_values(df, value_col, by).groupBy(*by).agg(*named(aggregates))


def describe(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, exact quartiles and maximum per group."""
    mean = F.col("_sum") / F.col("_size")
    sum_of_squares = F.sum(F.col("_count") * F.pow(F.col("_value") - mean, 2))
    summary = {
        "value_count": sum_counts("_count"),
        "mean": F.max(mean),
        "std": F.sqrt(F.try_divide(sum_of_squares, F.sum("_count") - 1)),
        "lowest": F.min("_value"),
        **{name: _quantile(probability) for name, probability in QUARTILES.items()},
        "highest": F.max("_value"),
    }
    return _ranked_values(df, value_col, by).groupBy(*by).agg(*named(summary))


def describe_counts(
    df: DataFrame, key: str, count_cols: Mapping[float, str]
) -> DataFrame:
    """Compute the ``describe`` statistics per ``key`` from a table with one count column per value.

    The number of columns bounds the cardinality, so Spark's built-in ``percentile`` is safe here.
    """
    value = F.col("_value")
    frequency = F.col("_count")
    count = F.sum(frequency)
    total = F.sum(value * frequency)
    sum_of_squares = F.greatest(
        F.sum(value * value * frequency) - total * total / count, F.lit(0.0)
    )
    quartiles = F.percentile(value, list(QUARTILES.values()), frequency)
    summary = {
        "value_count": count,
        "mean": total / count,
        "std": F.sqrt(F.try_divide(sum_of_squares, count - 1)),
        "lowest": F.min(value),
        **{name: quartiles[index] for index, name in enumerate(QUARTILES)},
        "highest": F.max(value),
    }
    unpivoted = stack_rows(
        "_value",
        {number: {"_count": column(name)} for number, name in count_cols.items()},
    )
    return (
        df.select(key, unpivoted)
        .filter(frequency > 0)
        .groupBy(key)
        .agg(*named(summary))
    )


def histogram(df: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum. Return no rows if there are no values.

    Each bin includes its lower edge; the last also includes its upper edge. A constant column gets a range of 1.
    """
    values = _finite_values(df, value_col)
    low, high = values.agg(F.min("_value"), F.max("_value")).first()
    has_values = low is not None
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5
    edges = [low + step * (high - low) / bins for step in range(bins + 1)]
    tail_counts = F.array(
        *[F.count_if(F.col("_value") >= edge) for edge in edges[:-1]], F.lit(0)
    )
    rows = {
        bin_no: {
            "lower_edge": F.lit(edges[bin_no - 1]),
            "upper_edge": F.lit(edges[bin_no]),
            "value_count": F.col("_reached")[bin_no - 1] - F.col("_reached")[bin_no],
        }
        for bin_no in range(1, bins + 1)
    }
    return (
        values.agg(tail_counts.alias("_reached"))
        .select(stack_rows("bin_no", rows))
        .filter(F.lit(has_values))
    )
