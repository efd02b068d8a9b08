"""Helpers for sizing partitions and controlling parallelism."""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Choose a partition count for stages that adaptive execution can't size. ``df`` should be cheap to count."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, df.count() // rows_per_task
    )
    return min(target_partitions, shuffle_partitions(spark))


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that limits each partition to about ``ROWS_PER_TASK`` rows at any input size.

    An aggregation over nearly unique keys holds all of a task's rows in memory. Repartitioning to this count
    first bounds memory use, unlike input splits and shuffle partitions sized by compressed bytes.
    """
    return max(
        min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)),
        math.ceil(row_count / ROWS_PER_TASK),
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def use_all_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that uses at most half the cores, such as an unsplittable file, before expensive parsing."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df
