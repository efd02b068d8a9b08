"""Exact nearest neighbours of items by the Jaccard similarity of their members, such as films by their fans.

Items co-occur only through a shared member. Every member is counted, but a high-degree member must not incur
quadratic cost, especially within a single task:

- Items with too few members and members with a single item can't affect the result and are pruned first.
- The ``HUB_COUNT`` highest-degree members (hubs) are never expanded into pairs. Each item has a bitmask of its hubs,
  which is used to count shared hubs and to find neighbours that share only hubs.

Most pairs co-occur only once, so they are counted without shuffling them. Items are ranked roughly by size and
assigned round-robin to bands, one per task. A member's sorted ranks are sent once to each band they fall in, and
each band counts the pairs between its own items and later-ranked ones. This distributes a long list across all
tasks and keeps the work for a popular item small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.dedup import top_per_group
from reelmill.operators.joins import HotKeys
from reelmill.operators.ordering import number_rows
from reelmill.operators.partitioning import tasks_for
from reelmill.scratch import checkpoint_table

HUB_COUNT = 10
# A task counts about TILE_SIDE**2 pairs at a time. Only a member with more than TILE_SIDE items can be a hub.
TILE_SIDE = 256
# Approximate number of packed ranks that take as much space as one row.
RANKS_PER_ROW = 16


def most_similar(
    df: DataFrame, item_col: str, member_col: str, min_shared: int, count: int
) -> DataFrame:
    """Find each item's ``count`` nearest neighbours among items sharing at least ``min_shared`` members with it.

    Returns ``item_col``, place, other, shared and similarity. Ties are broken by the lower item.
    """
    spark = df.sparkSession
    raw_edges = df.select(
        F.col(item_col).alias("item"), F.col(member_col).alias("member")
    ).dropna()
    num_partitions = tasks_for(spark, raw_edges.count())
    edges = checkpoint_table(
        raw_edges.repartition(num_partitions, "item", "member").distinct()
    )
    degrees = checkpoint_table(
        edges.repartition(num_partitions, "member")
        .groupBy("member")
        .agg(F.count("*").alias("degree"))
    )
    degree = F.col("degree")
    hub_bit = _hub_bit(degrees.filter(degree > TILE_SIDE))
    items = edges.groupBy("item").agg(
        F.count("*").alias("size"), F.bit_or(hub_bit).alias("hubs")
    )
    items = items.filter(F.col("size") >= min_shared).withColumn(
        "size_class", F.floor(F.log2("size"))
    )
    items = number_rows(items, ["size_class", "hubs", "item"], "rank")
    items = checkpoint_table(items.withColumn("rank", F.col("rank").cast("int")))

    num_bands = _band_count(degrees.filter(hub_bit == 0))
    ranked_edges = HotKeys.from_sizes(items, ["item"], "size", num_partitions).join(
        edges.filter(hub_bit == 0), items, "member"
    )
    rank_lists = _band_lists(
        ranked_edges.repartition(num_partitions, "member"), num_bands
    )

    def join_item_stats(pairs: DataFrame, side: str) -> DataFrame:
        item_stats = items.toDF(
            *[f"{side}_{name}" for name in items.columns]
        ).repartition(num_partitions, f"{side}_rank")
        return pairs.join(item_stats.hint("shuffle_hash"), f"{side}_rank")

    overlaps = (
        _cooccurring_pairs(rank_lists, items, num_bands, min_shared)
        .unionByName(_hub_candidate_pairs(items, min_shared, count))
        .repartition(num_partitions, "low_rank")
        .groupBy("low_rank", "high_rank")
        .agg(F.max("shared").alias("shared"))
        .transform(join_item_stats, "low")
        .repartition(num_partitions, "high_rank")
        .transform(join_item_stats, "high")
    )
    return _top_neighbors(overlaps, item_col, count)


def _top_neighbors(overlaps: DataFrame, item_col: str, count: int) -> DataFrame:
    both_directions = F.stack(
        F.lit(2), "low_item", "high_item", "high_item", "low_item"
    ).alias(item_col, "other")
    similarity = (
        F.col("shared") / (F.col("low_size") + F.col("high_size") - F.col("shared"))
    ).alias("similarity")
    scored = overlaps.select(both_directions, "shared", similarity)
    nearest = top_per_group(scored, [item_col], [F.desc("similarity"), "other"], count)
    return nearest.select(item_col, "place", "other", "shared", "similarity")


def _hub_bit(high_degree_members: DataFrame) -> Column:
    """Return the member's bit in the hub bitmask, or 0 if it isn't a hub."""
    hubs = (
        high_degree_members.orderBy(F.desc("degree"), "member")
        .limit(HUB_COUNT)
        .collect()
    )
    bits = [F.when(F.col("member") == hub.member, 1 << i) for i, hub in enumerate(hubs)]
    return F.coalesce(*bits, F.lit(0))


def _hub_candidate_pairs(items: DataFrame, min_shared: int, count: int) -> DataFrame:
    """Pair each item with those that could be its top neighbours on shared hubs alone. ``shared`` counts only hubs.

    Among items that share the same number of hubs with it, the smallest are the most similar. That selection depends
    only on the item's mask, so it is computed once for each of the at most 2^``HUB_COUNT`` masks and broadcast.
    """
    candidates = items.filter(F.bit_count("hubs") >= min_shared)
    masks = F.lit(
        [row.hubs for row in candidates.select("hubs").distinct().collect()]
    ).cast("array<int>")

    def keep_smallest(df: DataFrame, *keys: str) -> DataFrame:
        # Keep one extra row, because an item may match itself.
        return top_per_group(df, keys, ["size", "item"], count + 1)

    neighbours = (
        keep_smallest(candidates, "hubs")
        .withColumn("mask", F.explode(masks))
        .withColumn("overlap", F.bit_count(F.col("hubs").bitwiseAND(F.col("mask"))))
        .filter(F.col("overlap") >= min_shared)
        .transform(keep_smallest, "mask", "overlap")
        .select(F.col("mask").alias("hubs"), F.col("rank").alias("partner"), "overlap")
    )
    pairs = candidates.join(F.broadcast(neighbours), "hubs").filter(
        F.col("rank") != F.col("partner")
    )
    low = F.least("rank", "partner")
    high = F.greatest("rank", "partner")
    return pairs.select(
        low.alias("low_rank"), high.alias("high_rank"), F.col("overlap").alias("shared")
    )


def _band_count(degrees: DataFrame) -> int:
    """Choose just enough bands to use all cores and bound the ranks per band, since more bands replicate more data."""
    spark = degrees.sparkSession
    degree = F.col("degree")
    degree_buckets = (
        degrees.groupBy(F.floor(F.log2(degree)))
        .agg(F.sum(degree), F.sum(degree * (degree + 1)))
        .collect()
    )

    def estimate_shuffled_ranks(num_bands: int) -> int:
        return sum(
            min(edge_count * num_bands, squares // 2)
            for _, edge_count, squares in degree_buckets
        )

    num_bands = tasks_for(spark, 0)
    while (
        tasks_for(spark, estimate_shuffled_ranks(num_bands) // RANKS_PER_ROW)
        > num_bands
    ):
        num_bands *= 2
    return num_bands


def _band_lists(edges: DataFrame, num_bands: int) -> DataFrame:
    """Replicate each member's sorted ``ranks`` to its bands' partitions, starting at its first rank in each band."""
    start = F.array_position("bands", F.col("band")).cast("int")
    return (
        edges.groupBy("member")
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        .withColumn("bands", F.transform("ranks", lambda rank: rank % num_bands))
        .withColumn("band", F.explode(F.array_distinct("bands")))
        .select("band", F.slice("ranks", start, F.size("ranks")).alias("ranks"))
        .filter(F.size("ranks") > 1)
        .repartitionById(num_bands, "band")
        .select("ranks")
    )


def _cooccurring_pairs(
    rank_lists: DataFrame, items: DataFrame, num_bands: int, min_shared: int
) -> DataFrame:
    """Return the pairs that co-occur in ``_band_lists`` and share at least ``min_shared`` members, including hubs."""
    # Within a size class, ranks are ordered by hub mask, so the masks can be run-length encoded by class and mask.
    runs = (
        items.groupBy("size_class", "hubs")
        .agg(F.min("rank").alias("first"))
        .toArrow()
        .sort_by("first")
    )
    run_starts = runs["first"].to_numpy()
    masks = runs["hubs"].to_numpy()
    popcounts = np.array([mask.bit_count() for mask in range(2**HUB_COUNT)])

    def count_band_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [batch["ranks"] for batch in batches]
        if not columns:
            return
        ranks = np.concatenate([column.flatten().to_numpy() for column in columns])
        lengths = np.concatenate(
            [column.value_lengths().to_numpy() for column in columns]
        )
        ends = np.cumsum(lengths)
        in_band_idx = np.flatnonzero(
            ranks % num_bands == np.repeat(ranks[ends - lengths] % num_bands, lengths)
        )
        suffix_lengths = (
            ends[np.searchsorted(ends, in_band_idx, "right")] - in_band_idx - 1
        )
        rank_order = np.argsort(ranks[in_band_idx])
        in_band_idx = in_band_idx[rank_order]
        suffix_lengths = suffix_lengths[rank_order]
        # Align tiles to item boundaries, so all occurrences of a pair fall in the same tile.
        unaligned_starts = np.searchsorted(
            np.cumsum(suffix_lengths),
            np.arange(0, suffix_lengths.sum(), TILE_SIDE**2),
            "right",
        )
        tile_starts = np.unique(
            np.searchsorted(ranks[in_band_idx], ranks[in_band_idx[unaligned_starts]])
        )
        for indices, counts in zip(
            np.split(in_band_idx, tile_starts), np.split(suffix_lengths, tile_starts)
        ):
            other_ranks = ranks[
                np.repeat(indices + 1 + counts - np.cumsum(counts), counts)
                + np.arange(counts.sum())
            ]
            packed_pairs = (
                np.repeat(ranks[indices].astype(np.int64) << 32, counts) | other_ranks
            )
            pairs, pair_counts = np.unique(packed_pairs, return_counts=True)
            low, high = (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
            low_hubs, high_hubs = (
                masks[np.searchsorted(run_starts, side, "right") - 1]
                for side in (low, high)
            )
            shared = pair_counts + popcounts[low_hubs & high_hubs]
            keep_mask = shared >= min_shared
            yield pa.record_batch(
                {
                    "low_rank": low[keep_mask],
                    "high_rank": high[keep_mask],
                    "shared": shared[keep_mask],
                }
            )

    return rank_lists.mapInArrow(
        count_band_pairs, "low_rank INT, high_rank INT, shared BIGINT"
    )
