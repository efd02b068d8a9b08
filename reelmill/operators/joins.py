"""Joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here the lookup
side has usually just been grouped by the join key, so hot keys are salted explicitly.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.columns import all_of
from reelmill.operators.partitioning import shuffle_partitions

# Keys at or below this row count are too small to be worth salting.
MIN_HOT_ROWS = 2_000

# Salt buckets are hash-partitioned, so the load balances only if each is small relative to a partition.
SALT_BUCKETS_PER_TASK = 16
SALT_COLUMN = "_slice"


@dataclass(frozen=True)
class HotKeys:
    """Join keys with more rows than the average shuffle partition, and the number of salt buckets for each.

    There can't be more hot keys than shuffle partitions, and ``slices`` holds only a hash and a bucket count
    for each, so it is safe to collect and broadcast at any table size. It is None if no key is hot.

    If ``tasks`` is set, joins use that many partitions instead of the session default, and a shuffle hash join
    keeps only the lookup side in memory.
    """

    keys: Sequence[str]
    slices: DataFrame | None = None
    tasks: int | None = None

    @classmethod
    def count(
        cls, df: DataFrame, keys: Sequence[str], tasks: int | None = None
    ) -> "HotKeys":
        """Detect the hot keys in ``df`` by counting rows per key."""
        key_counts = df.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
            F.count("*").alias("size")
        )
        return replace(cls._among(key_counts, keys, tasks), tasks=tasks)

    @classmethod
    def from_sizes(
        cls,
        lookup: DataFrame,
        keys: Sequence[str],
        count_col: str,
        tasks: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys from the precomputed per-key row counts in ``count_col``."""
        key_counts = lookup.select(
            F.xxhash64(*keys).alias("key_hash"), F.col(count_col).alias("size")
        )
        return replace(cls._among(key_counts, keys, tasks), tasks=tasks)

    @classmethod
    def _among(
        cls, key_counts: DataFrame, keys: Sequence[str], tasks: int | None
    ) -> "HotKeys":
        spark = key_counts.sparkSession
        tasks = tasks or shuffle_partitions(spark)
        # One pass yields the largest keys plus two null-key rows: the small-key subtotal and the grand total.
        large_key = F.when(F.col("size") > MIN_HOT_ROWS, F.col("key_hash")).alias(
            "large_key"
        )
        totals = (
            key_counts.select(large_key, "size")
            .rollup("large_key")
            .agg(F.sum("size").alias("rows"))
        )
        top_counts = totals.orderBy(F.desc("rows")).limit(tasks + 2).collect()
        rows_per_task = max((count or 0 for _, count in top_counts), default=0) / tasks
        hot_keys = {
            key_hash: count
            for key_hash, count in top_counts
            if key_hash is not None and count > rows_per_task
        }
        if not hot_keys:
            return cls(keys)
        bucket_counts = [
            math.ceil(SALT_BUCKETS_PER_TASK * count / rows_per_task)
            for count in hot_keys.values()
        ]
        return cls(
            keys,
            spark.createDataFrame(
                pa.table({"_key_hash": list(hot_keys), "_slices": bucket_counts})
            ),
        )

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the salt column if any key is hot."""
        return list(self.keys) if self.slices is None else [*self.keys, SALT_COLUMN]

    def scatter(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row to a salt bucket, hashing ``spread_by`` so that task retries are deterministic."""
        return self._with_slice(
            df, lambda num_buckets: F.pmod(F.xxhash64(spread_by), num_buckets)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row to every salt bucket of its key."""
        return self._with_slice(
            lookup, lambda num_buckets: F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join the skewed ``df`` to ``lookup``, salting the hot keys. Supports inner, left, semi and anti joins."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched lookup rows of hot keys"
            )
        if (
            self.slices is not None
            and df.select(*self.keys).dtypes != lookup.select(*self.keys).dtypes
        ):
            raise TypeError(
                f"the key columns {list(self.keys)} must have the same types on both sides"
            )
        df = self.scatter(df, spread_by)
        lookup = self.replicate(lookup)
        if self.tasks:
            df = df.repartition(self.tasks, *self.join_keys)
            lookup = lookup.repartition(self.tasks, *self.join_keys).hint(
                "shuffle_hash"
            )
        return df.join(lookup, self.join_keys, how).drop(SALT_COLUMN)

    def _with_slice(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.slices is None:
            return df
        return (
            df.withColumn("_key_hash", F.xxhash64(*self.keys))
            .join(F.broadcast(self.slices), "_key_hash", "left")
            .withColumn(SALT_COLUMN, salt_fn(F.coalesce("_slices", F.lit(1))))
            .drop("_key_hash", "_slices")
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup``, which has few rows per key, salting any hot keys.

    ``spread_by`` is a column of ``df`` that varies within a key. Detecting hot keys takes an extra scan of
    the key columns, so checkpoint ``df`` first if it is expensive to compute.
    """
    return HotKeys.count(df, keys).join(df, lookup, spread_by, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Add each side's suffix to the non-key columns present in both DataFrames, to disambiguate a join."""
    overlapping = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }
    overlapping -= {key.lower() for key in keys}

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *[
                name + suffix if name.lower() in overlapping else name
                for name in df.columns
            ]
        )

    return add_suffix(left, suffixes[0]), add_suffix(right, suffixes[1])
