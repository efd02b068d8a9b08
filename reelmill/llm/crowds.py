"""Skew handling for exact duplicate rows, which hash partitioning cannot separate.

A salt based on row order would not be deterministic across task retries. Instead, the rows of each hot key are
counted, deduplicated within each task, and then regenerated with copy numbers across as many tasks as the count needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.frames import broadcast_if_small
from reelmill.operators.dedup import keep_first
from reelmill.operators.partitioning import shuffle_partitions
from reelmill.scratch import checkpoint

# A key with more identical rows than this is treated as a hot key.
CROWD_ROWS = 64
STRETCH_ROWS = 256


class Crowds:
    """The hot keys of a table in which only identical rows share a ``key``.

    ``counts`` holds each ``key`` and its number of ``copies``. It is read twice, so it should be cheap to evaluate.
    """

    def __init__(self, counts: DataFrame):
        hot_keys = counts.filter(F.col("copies") > CROWD_ROWS)
        # The optimizer eliminates joins with a known-empty relation, so they cost nothing when there are no hot keys.
        self._crowds = (
            broadcast_if_small(checkpoint(hot_keys))
            if hot_keys.count()
            else hot_keys.limit(0)
        )

    @classmethod
    def among(cls, keys: DataFrame) -> "Crowds":
        """Detect hot keys from a DataFrame containing the ``key`` of every row."""
        return cls(keys.groupBy("key").agg(F.count("*").alias("copies")))

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return rows.join(self._crowds, "key", "anti")

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the hot-key rows, evenly partitioned, with the ``counts`` columns and a zero-based ``copy`` index."""
        return (
            keep_first(rows.join(self._crowds, "key"), ["key"], ["copies"])
            .withColumn(
                "first",
                F.explode(
                    F.sequence(F.lit(0), F.col("copies") - 1, F.lit(STRETCH_ROWS))
                ),
            )
            .repartition(shuffle_partitions(rows.sparkSession), "key", "first")
            .withColumn(
                "offset", F.explode(F.sequence(F.lit(0), F.lit(STRETCH_ROWS - 1)))
            )
            .withColumn("copy", F.col("first") + F.col("offset"))
            .filter(F.col("copy") < F.col("copies"))
            .drop("first", "offset")
        )

    def scattered(self, rows: DataFrame) -> DataFrame:
        """Return all rows, salting each hot-key row so it has its own ``key``. The key must be a 64-bit hash."""
        salted = self.members(rows).withColumn("key", F.xxhash64("key", "copy"))
        return self.others(rows).unionByName(salted.select(*rows.columns))
