"""Approximate distinct counts, quantiles and frequent values using mergeable sketches of bounded size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A theta sketch of 2^13 hashes uses at most 64 KiB. It is exact below that cardinality, with 1% error above it.
DISTINCT_SKETCH_BITS = 13
# A KLL sketch of this size has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
MERGE_GROUPS = 256

Aggregate = Callable[[Column], Column]


def distinct_sketch(value: Column) -> Column:
    """Aggregate values into a distinct-count sketch that can be stored and merged later."""
    return F.theta_sketch_agg(value, DISTINCT_SKETCH_BITS)


def merged_estimate(sketch: Column) -> Column:
    """Aggregate non-null sketches into one distinct-count estimate, independent of merge order."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, DISTINCT_SKETCH_BITS))


def _aggregate_sketches(
    df: DataFrame, value_col: str, by: Sequence[str], build: Aggregate, merge: Aggregate
) -> DataFrame:
    """Compute the exact ``value_count`` and merged ``summary`` of each group's non-null values.

    A group appears in nearly every partition, so sketches are merged in two stages to avoid one task reading them all.
    """
    return (
        df.filter(F.isnotnull(value_col))
        .select(*by, value_col, (F.spark_partition_id() % MERGE_GROUPS).alias("_part"))
        .groupBy(*by, "_part")
        .agg(
            F.count("*").alias("value_count"), build(F.col(value_col)).alias("summary")
        )
        .groupBy(*by)
        .agg(
            F.sum("value_count").alias("value_count"),
            merge(F.col("summary")).alias("summary"),
        )
    )


def distinct_estimates(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's exact ``value_count`` and a ``distinct_estimate`` capped at that count."""

    def build_hash_sketch(values: Column) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return distinct_sketch(F.when(F.isnotnull(values), F.xxhash64(values)))

    summaries = _aggregate_sketches(
        df, value_col, by, build_hash_sketch, merged_estimate
    )
    return summaries.select(
        *by, "value_count", F.least("summary", "value_count").alias("distinct_estimate")
    )


def approx_quantiles(
    df: DataFrame, value_col: str, percentiles: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and percentile. Each ``estimate`` is a double value that occurs in the group."""
    summaries = _aggregate_sketches(
        df,
        value_col,
        by,
        build=lambda values: F.kll_sketch_agg_double(values, QUANTILE_SKETCH_SIZE),
        merge=lambda sketches: F.kll_merge_agg_double(sketches, QUANTILE_SKETCH_SIZE),
    )
    estimates = F.kll_sketch_get_quantile_double(
        "summary", F.lit([percentile / 100 for percentile in percentiles])
    )
    rows = F.explode(F.map_from_arrays(F.lit(list(percentiles)), estimates)).alias(
        "percent", "estimate"
    )
    return summaries.select(*by, "value_count", rows).select(
        *by, "percent", "value_count", "estimate"
    )


def frequent_values(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Find values that occur in at least 1 / ``k`` of the non-null rows, with ``count_estimate`` and ``total_rows``.

    A frequent-items sketch never underestimates, and overestimates by at most 3.5 / size of all rows. With a size
    of 8 * ``k`` there are no false negatives, and no value below half the frequency threshold is reported.
    """
    sketch_size = F.lit(8 * k)
    # Group by a constant so that empty input produces no summary instead of an unreadable one.
    summaries = _aggregate_sketches(
        df.withColumn("_table", F.lit(0)),
        value_col,
        ["_table"],
        build=lambda values: F.call_function(
            "approx_top_k_accumulate", values, sketch_size
        ),
        merge=lambda sketches: F.call_function(
            "approx_top_k_combine", sketches, sketch_size
        ),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(2 * k))
    )
    counts = summaries.select(
        top_items.alias(value_col, "count_estimate"),
        F.col("value_count").alias("total_rows"),
    )
    return counts.filter(F.col("count_estimate") * k >= F.col("total_rows"))
