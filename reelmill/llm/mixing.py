"""Mix sources by target weight into shards that are each a representative sample of the whole mix.

1. The word budget is allocated to the sources by weight, with a cap on the number of epochs per source.
2. Each source's documents are hash-partitioned into blocks. Its quota covers all blocks once per full epoch, plus as
   many as it needs to reach its target. The last block contributes only the documents that get closest to the target.
3. A binary tree over the shards splits the quotas: each node samples its left subtree's block counts from the
   multivariate hypergeometric distribution. Seeding per node lets each shard compute its allocation independently.
4. Each shard takes its own disjoint range of every source's permuted blocks and shuffles its rows.

Only a few statistics per source are collected to the driver, where the caller already holds one weight per source.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.llm.crowds import Crowds
from reelmill.llm.frames import (
    MAX_BROADCAST_ROWS,
    row_hash,
    text_udf,
    unpack_row,
    unique_column_name,
    pack_row,
)
from reelmill.llm.permutation import permute
from reelmill.llm.words import Words
from reelmill.operators.ordering import running_total
from reelmill.operators.partitioning import shuffle_partitions
from reelmill.scratch import checkpoint_table

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MIX_SHARE = 1.5
MAX_EPOCHS = 2
BLOCK_ROWS = 64
SHARD_WORDS = 2**23
MIN_SHARDS = 16

# NumPy's exact sampling requires fewer than 10**9 blocks, so very large corpora use more rows per block.
MAX_BLOCKS = 5 * 10**8


class Mix(NamedTuple):
    """The mixed ``rows``, the ``sources`` as (source, source_size, target), and the ``usage`` of every input row.

    ``usage`` adds the row's ``size``, its source's ``source_size`` and ``target``, the size ``taken`` from the row
    (measured on the output shards), and its ``places``: one (shard, slot) per occurrence in the mix.
    Duplicate rows may all report the positions of the first copy.
    """

    rows: DataFrame
    sources: DataFrame
    usage: DataFrame


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return text_udf(lambda texts: [Words(texts).counts], "words BIGINT")(text)["words"]


def cyclic_weights(*cycle: float) -> Weights:
    """Assign the weights in ``cycle`` round-robin to the sources, which arrive in code point order with null last."""
    return lambda sources: {
        source: cycle[i % len(cycle)] for i, source in enumerate(sources)
    }


def allocate_by_weight(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``limits`` the same way."""
    if min(weights, default=0) < 0:
        raise ValueError("a weight can't be negative")
    weights, limits = list(map(Fraction, weights)), list(map(Fraction, limits))
    allocations = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    for i in sorted(np.flatnonzero(weights), key=lambda i: limits[i] / weights[i]):
        allocations[i] = min(limits[i], remaining * weights[i] / remaining_weight)
        remaining = remaining - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = MIX_SHARE,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    shards: int | None = None,
    seed: int = 0,
) -> Mix:
    """Sample whole documents, each at most ``max_epochs`` times, targeting ``share`` times the corpus word count.

    Output rows have the columns of ``docs`` plus zero-based ``epoch``, ``shard`` and ``slot``, which overwrite any
    columns with those names. The result depends only on the input rows and the seed. ``size`` overrides the word
    count of ``text``, for example with a token count.

    Null is treated as a regular source. Sources with no weight or no words are excluded, and empty documents are
    sampled with their block. Duplicate rows count separately, but are included or excluded together in small groups.
    """
    spark = docs.sparkSession
    size = F.coalesce(word_count("text") if size is None else size, F.lit(0)).cast(
        "bigint"
    )
    packed_df = docs.select("source", size.alias("size"), pack_row(docs))
    keyed_df = packed_df.withColumn("key", row_hash(packed_df, seed))
    sizes_df = checkpoint_table(keyed_df.drop("row"))
    duplicate_groups = Crowds.among(sizes_df)
    keyed_df = duplicate_groups.scattered(keyed_df.drop("size"))
    sizes_df = duplicate_groups.scattered(sizes_df)

    plan = _plan_sources(sizes_df, weights, share, max_epochs)
    partial_epochs = checkpoint_table(
        _plan_partial_epochs(_assign_blocks(sizes_df, plan), len(plan))
    )
    plan = _with_quotas(plan, partial_epochs)
    quotas = plan["quota"].to_numpy()
    shards = shards or max(
        MIN_SHARDS, math.ceil(sum(plan["target"].to_pylist()) / SHARD_WORDS)
    )
    assignments = _with_join_hint(
        _sample_blocks(spark, quotas, plan["blocks"].to_numpy(), shards, seed),
        quotas.sum(),
    )

    bucketed_df = _assign_blocks(keyed_df, plan)
    in_last_part = F.isnull("last_keys") | F.array_contains("last_keys", F.col("key"))
    is_last_block = (
        F.col("epoch") * F.col("blocks") + F.col("block") == F.col("quota") - 1
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "epoch"), "key", "epoch"
    )
    sampled_df = (
        bucketed_df.join(
            _with_join_hint(partial_epochs, len(plan) * BLOCK_ROWS),
            ["source_no", "block"],
            "left",
        )
        .withColumn("in_last_part", in_last_part)
        .join(assignments, ["source_no", "block"])
        .filter(F.col("in_last_part") | ~is_last_block)
        .repartitionById(min(shards, shuffle_partitions(spark)), "shard")
        .withColumn("slot", F.row_number().over(shard_window).cast("bigint") - 1)
    )
    sources = spark.createDataFrame(plan.select(["source", "source_size", "target"]))
    return Mix(
        unpack_row(sampled_df, "epoch", "shard", "slot"),
        sources,
        _compute_usage(bucketed_df, sizes_df, sampled_df, size),
    )


def shard_allocation(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all preceding shards and to this shard."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            counts = counts - left_counts
            offsets = offsets + left_counts
    return offsets, counts


def _plan_sources(
    sizes_df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> pa.Table:
    """Compute each source's target, split into ``whole_epochs`` and ``further_words``, and its number of ``blocks``."""
    totals = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    stats = totals.toArrow().sort_by("source")
    names = stats["source"].to_pylist()
    sizes = stats["source_size"].to_pylist()
    row_counts = stats["rows"].to_numpy()
    source_weights = weights(names) if callable(weights) else weights
    limits = [max_epochs * size for size in sizes]
    targets = allocate_by_weight(
        Fraction(share) * sum(sizes),
        [source_weights.get(name, 0) for name in names],
        limits,
    )
    epochs = [divmod(round(target), size or 1) for target, size in zip(targets, sizes)]
    rows_per_block = max(
        BLOCK_ROWS, math.ceil(max_epochs * row_counts.sum() / MAX_BLOCKS)
    )
    return pa.table(
        {
            "source": stats["source"],
            "source_no": np.arange(len(names)),
            "source_size": stats["source_size"],
            "target": np.array(targets, float),
            "whole_epochs": np.array(
                [whole_epochs for whole_epochs, _ in epochs], np.int64
            ),
            "further_words": np.array([remainder for _, remainder in epochs], np.int64),
            "blocks": np.maximum(1, row_counts // rows_per_block),
        }
    )


def _with_join_hint(table: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if its upper bound ``rows`` is small enough, else a sort-merge join."""
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS else table.hint("merge")


def _assign_blocks(keyed_df: DataFrame, plan: pa.Table) -> DataFrame:
    plan_df = keyed_df.sparkSession.createDataFrame(plan).withColumnRenamed(
        "source", "planned"
    )
    plan_df = _with_join_hint(plan_df, len(plan) * BLOCK_ROWS)
    return keyed_df.join(plan_df, F.equal_null("source", "planned")).withColumn(
        "block", F.pmod("key", "blocks")
    )


def _with_quotas(plan: pa.Table, partial_epochs: DataFrame) -> pa.Table:
    """Add each source's block ``quota``, covering its full epochs and its partial epoch through the last block."""
    last_blocks = partial_epochs.select("source_no", "block").toArrow()
    quotas = plan["whole_epochs"].to_numpy() * plan["blocks"].to_numpy()
    quotas[last_blocks["source_no"].to_numpy()] += last_blocks["block"].to_numpy() + 1
    return plan.append_column("quota", pa.array(quotas))


def _plan_partial_epochs(sizes_df: DataFrame, source_count: int) -> DataFrame:
    """For each source with a partial epoch, return its last ``block`` and the ``last_keys`` selected from it."""

    def select_keys(block_docs: pa.Array, target_sizes: pa.Array) -> pa.Array:
        documents = (
            [(entry["size"], entry["key"]) for entry in block.as_py()]
            for block in block_docs
        )
        return pa.array(
            map(_closest_subset, documents, target_sizes.to_pylist()),
            pa.list_(pa.int64()),
        )

    block_sizes = sizes_df.groupBy("source_no", "further_words", "block").agg(
        F.sum("size").alias("words")
    )
    remaining_words = F.col("further_words") - F.col("before")
    last_blocks = (
        running_total(block_sizes, ["block"], "words", "before", within=["source_no"])
        .filter(remaining_words.between(1, F.col("words")))
        .select("source_no", "block", remaining_words.alias("wanted"))
    )
    last_block_docs = (
        sizes_df.join(
            _with_join_hint(last_blocks, source_count), ["source_no", "block"]
        )
        .groupBy("source_no", "block", "wanted", "key")
        .agg(F.sum("size").alias("size"))
        .groupBy("source_no", "block", "wanted")
        .agg(F.collect_list(F.struct("size", "key")).alias("documents"))
    )
    last_keys = F.arrow_udf(select_keys, "ARRAY<BIGINT>")("documents", "wanted")
    return last_block_docs.select("source_no", "block", last_keys.alias("last_keys"))


def _closest_subset(documents: Sequence[tuple[int, int]], wanted: int) -> list[int]:
    """Greedily select keys, largest document first, up to a total size of ``wanted``; add one more if it is closer."""
    selected_keys, smallest_skipped = [], None
    for size, key in sorted(documents, reverse=True):
        if size <= wanted:
            selected_keys.append(key)
            wanted -= size
        else:
            smallest_skipped = size, key
    return (
        [*selected_keys, smallest_skipped[1]]
        if smallest_skipped and smallest_skipped[0] < 2 * wanted
        else selected_keys
    )


def _compute_usage(
    bucketed_df: DataFrame, sizes_df: DataFrame, sampled_df: DataFrame, size: Column
) -> DataFrame:
    sample_col = unique_column_name(unpack_row(sampled_df), "draw")
    with_position = sampled_df.withColumn(
        sample_col, F.struct("key", "epoch", F.struct("shard", "slot").alias("place"))
    )
    sampled_sizes = (
        unpack_row(with_position, sample_col)
        .select(f"{sample_col}.*", size.alias("size"))
        .repartition("key")
    )
    by_epoch = sampled_sizes.groupBy("key", "epoch").agg(
        F.min("place").alias("place"), F.max("size").alias("size")
    )
    positions = F.sort_array(F.collect_list("place")).alias("places")
    usage_by_key = by_epoch.groupBy("key").agg(F.sum("size").alias("taken"), positions)
    size_by_key = sizes_df.groupBy("key").agg(F.max("size").alias("size"))
    usage_df = bucketed_df.join(size_by_key.hint("merge"), "key").join(
        usage_by_key.hint("merge"), "key", "left"
    )
    usage_df = usage_df.withColumns(
        {"taken": F.zeroifnull("taken"), "places": F.coalesce("places", F.array())}
    )
    return unpack_row(usage_df, "size", "source_size", "target", "taken", "places")


def _sample_blocks(
    spark: SparkSession, quotas: np.ndarray, blocks: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign each sampled (source, block, epoch) to a shard."""

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_allocation(quotas, shard, shards, seed)
            permuted_indices = [
                permute(
                    offsets[source] + np.arange(counts[source]),
                    int(quotas[source]),
                    seed,
                    source,
                )
                for source in np.flatnonzero(counts)
            ]
            if permuted_indices:
                source_no = np.repeat(np.arange(len(counts)), counts)
                epoch, block = np.divmod(
                    np.concatenate(permuted_indices), blocks[source_no]
                )
                assignment = {
                    "epoch": epoch.astype(np.int32),
                    "shard": np.full(len(block), shard, np.int32),
                }
                yield pa.record_batch(
                    {"source_no": source_no, "block": block, **assignment}
                )

    shard_ids = spark.range(shards if quotas.any() else 0)
    return shard_ids.mapInArrow(
        sample_shards, "source_no BIGINT, block BIGINT, epoch INT, shard INT"
    )
