"""Connected components of a graph held as a table of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import HotKeys, salted_join
from reelmill.scratch import checkpoint, checkpoint_table


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """A ``component`` label for every ``node`` with an edge to another node. The label is one of its nodes.

    Randomized contraction (Bögeholz, Brand and Todor, 2020): every node joins the neighbour with the lowest
    hash, and the graph of these groups is contracted again. It shrinks by a constant factor each time, so
    a chain of any length takes a logarithmic number of steps.
    """
    both_ways = F.stack(F.lit(2), left, right, right, left).alias("node", "other")
    links = checkpoint(
        edges.filter(F.col(left) != F.col(right)).select(both_ways).distinct()
    )
    contractions = []
    while not links.isEmpty():
        # Each hash serves twice: a hub first takes over its lowest neighbour's, then attracts the rest.
        groups, links = _contract(links, seed=len(contractions) // 2)
        contractions.append(groups)

    labels = (
        contractions.pop()
        if contractions
        else links.withColumnRenamed("other", "component")
    )
    for groups in reversed(contractions):
        later = labels.select(
            F.col("node").alias("component"), F.col("component").alias("_later")
        )
        followed = salted_join(
            groups, later, ["component"], spread_by="node", how="left"
        )
        labels = checkpoint(
            followed.select(
                "node", F.coalesce("_later", "component").alias("component")
            )
        )
    return labels


def _contract(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each node's group, and the links that remain between different groups."""

    def ranked(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("hash"), F.col(node).alias("node")
        )

    lowest = F.min(F.least(ranked("node"), ranked("other")))["node"]
    groups = checkpoint(
        links.groupBy("node").agg(
            lowest.alias("component"), F.count("*").alias("degree")
        )
    )
    hubs = HotKeys.from_sizes(groups, ["node"], "degree")
    groups = groups.drop("degree")

    def rename_and_turn(edges: DataFrame) -> DataFrame:
        joined = hubs.join(edges, groups, spread_by="other")
        return joined.select(
            F.col("other").alias("node"), F.col("component").alias("other")
        )

    remaining = rename_and_turn(rename_and_turn(links)).filter(
        F.col("node") != F.col("other")
    )
    # As a table, whose size is known: size estimates would be cubed by the joins of every step.
    return groups, checkpoint_table(remaining.distinct())
