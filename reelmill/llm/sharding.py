"""Deterministic shuffling of a corpus into shards whose row counts differ by at most one.

Rows are numbered in ID order, and a Feistel permutation maps each row number to a shuffled position.
Position p is slot p // num_shards of shard p % num_shards. The mapping is purely arithmetic in both directions: a row
number determines its shard and slot, and a data loader can compute which row is in any slot without an index.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.llm.crowds import Crowds
from reelmill.llm.frames import row_hash, unpack_row, pack_row
from reelmill.llm.permutation import permute
from reelmill.operators.ordering import running_total
from reelmill.scratch import checkpoint_table

ROWS_PER_FILE = 50_000


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace the ``row_no``, ``shard`` and ``slot`` columns, each numbered consecutively from 0.

    The result depends on the rows and the seed, not on input partitioning or order. Every row gets a unique slot,
    regardless of its text. Null IDs sort first, and ties between duplicate IDs are broken by a hash of the row.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, row_count = _number_rows(docs)

    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permute(row_numbers.to_numpy(), row_count, seed))

    position = F.arrow_udf(permute_row_numbers, "BIGINT")("row_no")
    columns = {
        "shard": (position % num_shards).cast("int"),
        "slot": F.call_function("div", position, F.lit(num_shards)),
    }
    return unpack_row(numbered.withColumns(columns), "row_no", "shard", "slot")


def row_numbers_for_slots(
    shard: int, slots: np.ndarray, num_shards: int, row_count: int, seed: int = 0
) -> np.ndarray:
    """Return the ``row_no`` that ``assign_shards`` assigns to each of the given slots in a shard."""
    return permute(slots * num_shards + shard, row_count, seed, inverse=True)


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``assign_shards`` output to the new directory ``path``, partitioned as ``shard=S/piece=P`` in slot order.

    Each shard is split into pieces of consecutive slots to maintain write parallelism when there are only a few
    large shards. Any existing ``piece`` column is replaced.
    """
    pieces = sharded_docs.withColumn(
        "piece", F.call_function("div", F.col("slot"), F.lit(rows_per_file))
    )
    ordered = pieces.repartition("shard", "piece").sortWithinPartitions(
        "shard", "piece", "slot"
    )
    ordered.write.partitionBy("shard", "piece").parquet(path, compression="zstd")


def read_shard(spark: SparkSession, path: str, shard: int) -> DataFrame:
    """Read a single shard. Partition pruning skips the files of other shards."""
    return spark.read.parquet(path).filter(F.col("shard") == shard).drop("piece")


def _number_rows(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``row_no``, plus the row count. Only keys are ranked; texts are shuffled once."""
    rows = docs.select("doc_id", pack_row(docs))
    # Make the key's fields nullable to match the checkpointed schema, or the join's cast would lose its partitioning.
    key = F.struct("doc_id", row_hash(rows)).cast(
        StructType([rows.schema["doc_id"]]).add("hash", "long").toNullable()
    )
    rows = rows.select(key.alias("key"), "row")
    key_counts = checkpoint_table(rows.groupBy("key").agg(F.count("*").alias("copies")))
    key_offsets = running_total(key_counts, ["key"], "copies", "first_no")
    hot_keys = Crowds(key_offsets)
    copy_index = F.row_number().over(Window.partitionBy("key").orderBy("first_no")) - 1
    non_skewed = (
        hot_keys.others(rows)
        .join(key_offsets.hint("shuffle_hash"), "key")
        .withColumn("copy", copy_index)
    )
    numbered = non_skewed.unionByName(hot_keys.members(rows)).withColumn(
        "row_no", F.col("first_no") + F.col("copy")
    )
    return numbered, key_counts.agg(F.sum("copies")).first()[0] or 0
