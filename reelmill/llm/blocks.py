"""Partition documents into size-bounded blocks for operators that run a corpus-wide lookup, then reread each block.

Rows are assigned to blocks by hash, so blocks stay balanced even with heavily duplicated text, and a retried task
sees the same rows. Both passes reuse a single shuffle of the text.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmill.llm.crowds import Crowds
from reelmill.llm.frames import estimate_row_bytes
from reelmill.operators.partitioning import shuffle_partitions
from reelmill.scratch import checkpoint_table

BLOCK_BYTES = 2**23


def row_stats_columns() -> list[Column]:
    """Return the ``key`` and ``bytes`` columns used to partition documents into blocks."""
    key = F.xxhash64(F.isnull("doc_id"), F.col("doc_id").cast("bigint"), "text")
    return [key.alias("key"), estimate_row_bytes("text").alias("bytes")]


class Blocks:
    """Documents partitioned into ``count`` tables of (block, doc_id, text).

    Pass ``stats_df`` to avoid an extra scan of the text. It must contain ``row_stats_columns`` for every row in
    ``docs``, and may include other rows.
    """

    def __init__(self, docs: DataFrame, stats_df: DataFrame | None = None):
        spark = docs.sparkSession
        stats_df = (
            checkpoint_table(docs.select(*row_stats_columns()))
            if stats_df is None
            else stats_df
        )
        text_bytes = stats_df.agg(F.sum("bytes")).first()[0] or 0
        self.count = max(
            math.ceil(text_bytes / BLOCK_BYTES), spark.sparkContext.defaultParallelism
        )
        self._tasks = min(self.count, shuffle_partitions(spark))
        rows = Crowds.among(stats_df).scattered(
            docs.select(F.col("doc_id").cast("bigint"), "text", *row_stats_columns())
        )
        self._rows = rows.select(
            F.pmod("key", F.lit(self.count)).cast("int").alias("block"),
            "doc_id",
            "text",
        )

    def map(self, func: Callable[[pa.Table], pa.Table], fields: str) -> DataFrame:
        """Apply ``func`` to each block, returning rows with the schema ``fields``."""
        return self._by_block(self._rows).applyInArrow(func, fields)

    def map_with(
        self,
        lookup_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        fields: str,
    ) -> DataFrame:
        """Cogroup the documents with ``lookup_df`` on ``block`` and apply ``func`` to each pair of groups."""
        return (
            self._by_block(self._rows)
            .cogroup(self._by_block(lookup_df))
            .applyInArrow(func, fields)
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        # Assign blocks round-robin to avoid skew: hash partitioning would give some tasks several and others none.
        return rows.repartitionById(self._tasks, "block").groupBy("block")
