"""Row numbers, running totals and lag without moving a whole table or group to a single partition.

Rows are range-partitioned by their sort order. Each partition is processed independently, and only one
summary row per partition is needed to combine the results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.columns import any_of, named
from reelmill.functions.statistics import sum_counts
from reelmill.scratch import checkpoint

BLOCK_BITS = 12


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order``, adding the partition ID ``_range`` and the constant ``_table``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads and retries.
    """
    partitioned = df.repartitionByRange(*order)
    return checkpoint(
        partitioned.withColumns({"_range": F.spark_partition_id(), "_table": F.lit(0)})
    )


def _sum_preceding(
    value_col: Column | str,
    partition_cols: Sequence[str],
    order: Sequence[Column | str],
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def running_total(
    df: DataFrame,
    order: Sequence[Column | str],
    value_col: Column | str,
    output_col: str,
    within: Sequence[str] = (),
    group_sums: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` over the preceding rows of each ``within`` group.

    ``order`` must be unique within a group. ``group_sums`` adds totals over the whole group.
    """
    group_sums = group_sums or {}
    partitioned = _range_partition(df, [*within, *order])
    group_cols = ["_table", *within]
    range_cols = [*group_cols, "_range"]
    sums = {
        name: F.sum(value)
        for name, value in {"_offset": value_col, **group_sums}.items()
    }
    offsets = (
        partitioned.groupBy(*range_cols)
        .agg(*named(sums))
        .withColumns(
            {
                "_offset": _sum_preceding("_offset", group_cols, ["_range"]),
                **{
                    name: F.sum(name).over(Window.partitionBy(*group_cols))
                    for name in group_sums
                },
            }
        )
    )
    return (
        partitioned.join(
            offsets.withColumn("_piece", F.struct(*range_cols)).drop(*range_cols),
            F.struct(*range_cols) == F.col("_piece"),
        )
        .withColumn(
            output_col, F.col("_offset") + _sum_preceding(value_col, ["_piece"], order)
        )
        .drop("_table", "_range", "_piece", "_offset")
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    return running_total(df, order, F.lit(1), output_col, within).withColumn(
        output_col, F.col(output_col) + 1
    )


def with_previous(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the previous row's ``columns``, or null for a group's first row."""
    partitioned = _range_partition(df, [*within, *order])
    boundary_rows = (
        partitioned.groupBy("_table", "_range")
        .agg(F.max_by(F.struct(*df.columns), F.struct(*within, *order)).alias("_last"))
        .select(
            "_last.*",
            F.lead("_range")
            .over(Window.partitionBy("_table").orderBy("_range"))
            .alias("_range"),
        )
        .filter(F.isnotnull("_range"))
    )
    previous = F.lag(F.struct(*columns)).over(
        Window.partitionBy("_range", *within).orderBy(*order)
    )
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(output_col, previous)
        .filter(F.isnotnull("_table"))
        .drop("_table", "_range")
    )


def _key_blocks(df: DataFrame, key: str) -> DataFrame:
    """Return the row count and start offset of each block of consecutive keys. Unique keys bound the block size."""
    block_sizes = df.groupBy(F.shiftright(key, BLOCK_BITS).alias("_block")).agg(
        F.count("*").alias("_rows")
    )
    return running_total(block_sizes, ["_block"], "_rows", "_start")


def _position_in_blocks(
    df: DataFrame, blocks: DataFrame, key: str, output_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(key))
    return (
        df.withColumn("_block", F.shiftright(key, BLOCK_BITS))
        # The window needs the rows shuffled by block anyway, so a broadcast would save nothing.
        .join(blocks.hint("shuffle_hash"), "_block")
        .withColumn(output_col, F.col("_start") + row_number - 1)
        .drop("_block", "_rows", "_start")
    )


def with_position(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the 0-based row index, ordered by a unique integer key that may have gaps."""
    return _position_in_blocks(df, _key_blocks(df, key), key, output_col)


def select_slices(
    df: DataFrame, key: str, slices: Mapping[str, slice], label: str, position: str
) -> DataFrame:
    """Select rows by Python slices such as ``slice(-5, None)``, indexing in order of a unique integer key.

    A row is returned once per slice that contains it. Counting reads only the key column; full rows are read
    only from each slice's key range, so the scan can skip the rest.
    """
    if any(row_slice.step not in (None, 1) for row_slice in slices.values()):
        raise ValueError("a slice can't have a step")
    blocks = checkpoint(_key_blocks(df, key))
    row_count = blocks.agg(sum_counts("_rows")).first()[0]
    bounds = {
        name: row_slice.indices(row_count)[:2] for name, row_slice in slices.items()
    }

    def get_key_range(start: int, stop: int) -> Column:
        overlaps = (F.col("_start") < stop) & (F.col("_start") + F.col("_rows") > start)
        block_min_key = F.when(overlaps, F.shiftleft("_block", BLOCK_BITS))
        return F.array(F.min(block_min_key), F.max(block_min_key) + (2**BLOCK_BITS - 1))

    key_ranges = blocks.agg(*[get_key_range(*span) for span in bounds.values()]).first()
    candidates = df.filter(
        any_of(
            F.col(key).between(low, high) for low, high in key_ranges if low is not None
        )
    )
    labels = [
        F.when(F.col(position).between(start, stop - 1), name)
        for name, (start, stop) in bounds.items()
    ]
    indexed = _position_in_blocks(candidates, blocks, key, position)
    return indexed.select(
        F.explode(F.array_compact(F.array(*labels))).alias(label), position, *df.columns
    )
