"""Iterative message passing over a bipartite graph, such as users and films."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmill.operators.joins import HotKeys
from reelmill.operators.partitioning import task_count
from reelmill.scratch import cached, checkpoint

EDGES_PER_TASK = 250_000
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_NODE = 64
PASSES_PER_CHECKPOINT = 4

GroupingFn = Callable[[DataFrame], GroupedData]
"""Joins one side's node values to the edges and groups by the other side, ready to aggregate."""


@contextmanager
def passes_between(
    edges: DataFrame, few: str, many: str
) -> Iterator[tuple[GroupingFn, GroupingFn]]:
    """Yield functions that send node values from ``few`` to ``many`` and back over checkpointed ``edges``.

    Within the context, the edges are cached, partitioned by node with hot keys salted, and never reshuffled.
    If the ``few`` side is estimated to be small enough, its values are broadcast to avoid a shuffle;
    otherwise a second copy of the edges is partitioned by that side.
    """
    num_partitions = task_count(edges, EDGES_PER_TASK)
    with ExitStack() as stack:

        def partition_edges(source: str, target: str) -> tuple[DataFrame, GroupingFn]:
            hot_keys = HotKeys.count(edges, [source])
            cached_edges = stack.enter_context(
                cached(
                    hot_keys.scatter(edges, target).repartition(
                        num_partitions, *hot_keys.join_keys
                    )
                )
            )

            def send(values: DataFrame) -> GroupedData:
                copartitioned = hot_keys.replicate(values).repartition(
                    num_partitions, *hot_keys.join_keys
                )
                return cached_edges.join(
                    copartitioned.hint("shuffle_hash"), hot_keys.join_keys
                ).groupBy(target)

            return cached_edges, send

        edges_by_many, send_to_few = partition_edges(many, few)
        if _estimate_node_bytes(edges, few) <= MAX_BROADCAST_BYTES:
            yield lambda values: edges_by_many.join(F.broadcast(values), few).groupBy(
                many
            ), send_to_few
        else:
            yield partition_edges(few, many)[1], send_to_few


def _estimate_node_bytes(edges: DataFrame, side: str) -> int:
    """Estimate the size in bytes of a table with a few numeric values per node of ``side``."""
    row_bytes = F.octet_length(F.col(side).cast("string")) + BYTES_PER_NODE
    return edges.select(side).distinct().agg(F.sum(row_bytes)).first()[0] or 0


def page_rank(
    edges: DataFrame, side: str, other_side: str, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of the ``side`` nodes of an undirected bipartite graph.

    All scores start at 1 and update synchronously. A side's scores depend only on the other side's scores from
    the previous iteration, so each iteration computes only the side that contributes to the result.
    """
    edges = checkpoint(edges.select(side, other_side).distinct())
    degree = F.count("*").alias("degree")
    score = (1 - damping + damping * F.sum(F.col("score") / F.col("degree"))).alias(
        "score"
    )
    scores = edges.groupBy(other_side if iterations % 2 else side).agg(
        degree, F.lit(1.0).alias("score")
    )
    with passes_between(edges, few=other_side, many=side) as (
        send_to_side,
        send_to_other_side,
    ):
        for remaining_passes in reversed(range(iterations)):
            scores = (send_to_other_side if remaining_passes % 2 else send_to_side)(
                scores
            ).agg(degree, score)
            if remaining_passes % PASSES_PER_CHECKPOINT == 1:
                scores = checkpoint(scores)
        return checkpoint(scores)
