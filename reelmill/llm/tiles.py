"""Pairwise comparison of the shingle sets in a neighbourhood, using tiles of bounded size.

A neighbourhood is partitioned into slices, and each tile compares a pair of slices. Two types of tile cannot produce
a new edge and are pruned, which avoids quadratic cost for the two common types of very large neighbourhood:

- Near duplicates that are already linked to the centre (``tied``) do not need to be compared with each other.
- Texts generated from the same template have unique (``private``) shingles, found in no other member. These are always
  in a pair's symmetric difference and never in its intersection. A member's ``grade`` quantizes how much of the allowed
  difference its unique shingles consume, and two slices are compared only if the sum of their grades permits a match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.frames import as_bytes, text_udf
from reelmill.llm.parity_sketch import Similarity, bit_sketches, unpack_set
from reelmill.operators.joins import salted_join
from reelmill.scratch import checkpoint

# Target number of shingles per slice, and the minimum that each document counts towards that target.
TILE_SHINGLES = 2**19
MIN_DOCUMENT_SHINGLES = 2**9

# With up to this many slices of members not linked to the centre, building every tile is cheaper than finding
# unique shingles.
UNGRADED_SLICES = 4
MAX_TOP_GRADE = 254


def compare_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    every_link: bool,
) -> DataFrame:
    """Return edges (doc_id, other_id) between the labels of similar members.

    All edges are returned if ``every_link`` is set; otherwise, enough to give the same connected components.
    ``members`` has ``centre``, ``node``, ``label`` and ``tied`` columns. ``shingle_sets`` has the packed ``shingles``
    of each ``node``.
    """

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity, every_link)

    tiles = replicate_to_tiles(members, shingle_sets, similarity).groupBy(
        "centre", "low", "high"
    )
    return tiles.applyInArrow(compare, "doc_id BIGINT, other_id BIGINT")


def replicate_to_tiles(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Replicate each member to every tile (low, high) in which its ``slice`` must be compared."""
    weight = F.greatest(F.col("size"), F.lit(MIN_DOCUMENT_SHINGLES)) / TILE_SHINGLES
    sizes = shingle_sets.select(
        "node", (F.octet_length("shingles") / 8).cast("bigint").alias("size")
    )
    members = _assign_grades(
        checkpoint(members.join(sizes, "node").withColumn("weight", weight)),
        shingle_sets,
        similarity,
    )
    groups = members.groupBy("centre", "tied", "grade").agg(
        F.ceil(F.sum("weight")).alias("slices")
    )
    layouts = groups.groupBy("centre").agg(
        F.collect_list(F.struct("tied", "grade", "slices")).alias("kinds")
    )

    def is_member_group(group: Column) -> Column:
        return (group["tied"] == F.col("tied")) & (group["grade"] == F.col("grade"))

    def is_candidate(group: Column) -> Column:
        return ~(group["tied"] & F.col("tied")) & (
            group["grade"] + F.col("grade") <= F.col("top_grade")
        )

    def get_slice_id(group: Column, index: Column) -> Column:
        return (
            F.pmod(index, group["slices"]) * (MAX_TOP_GRADE + 2) + group["grade"]
        ) * 2 + group["tied"].cast("int")

    def list_slice_ids(group: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), group["slices"]),
            lambda index: get_slice_id(group, index),
        )

    slice_id = get_slice_id(F.filter("kinds", is_member_group)[0], F.xxhash64("node"))
    return (
        salted_join(members, layouts, ["centre"], spread_by="node")
        .select(
            "centre",
            "node",
            "label",
            slice_id.alias("slice"),
            F.filter("kinds", is_candidate).alias("partners"),
        )
        .join(shingle_sets, "node")
        .withColumn(
            "partner", F.explode(F.flatten(F.transform("partners", list_slice_ids)))
        )
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .select("centre", "low", "high", "slice", "label", "shingles")
    )


def _assign_grades(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each member's ``grade``, and ``top_grade``, the upper bound on the sum of a similar pair's grades.

    A neighbourhood gets about as many grades as it has slices, so that few slices are underfilled.
    """
    weights = members.groupBy("centre").agg(
        F.least(F.ceil(F.sum("weight")), F.lit(MAX_TOP_GRADE)).alias("top_grade"),
        F.sum(F.when(~F.col("tied"), F.col("weight"))).alias("loose"),
    )
    large_neighbourhoods = weights.filter(F.col("loose") > UNGRADED_SLICES).drop(
        "loose"
    )
    if not large_neighbourhoods.count():
        return members.withColumns({"top_grade": F.lit(0), "grade": F.lit(0)})

    members = checkpoint(
        salted_join(
            members, large_neighbourhoods, ["centre"], spread_by="node", how="left"
        )
    )
    unpack_udf = text_udf(
        lambda batch: [[unpack_set(packed).view(np.int64) for packed in batch]],
        "hashes ARRAY<BIGINT>",
    )
    unique_counts = (
        members.filter(F.isnotnull("top_grade"))
        .join(shingle_sets, "node")
        .select(
            "centre",
            "node",
            F.explode(unpack_udf("shingles")["hashes"]).alias("shingle"),
        )
        .groupBy("centre", "shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter(F.col("holders") == 1)
        .groupBy("centre", "node")
        .agg(F.count("*").alias("private"))
    )
    scaled_diff = F.col("top_grade") * F.col("private") * similarity.shared
    allowed_diff = F.greatest(
        (F.col("size") - F.col("private")) * (similarity.out_of - similarity.shared),
        F.lit(1),
    )
    grade = F.least(
        F.call_function("div", scaled_diff, allowed_diff), F.col("top_grade") + 1
    )
    members_with_counts = members.join(
        unique_counts, ["centre", "node"], "left"
    ).fillna(0, ["top_grade", "private"])
    return checkpoint(members_with_counts.withColumn("grade", grade))


def _compare_tile(tile: pa.Table, similarity: Similarity, every_link: bool) -> pa.Table:
    tile = tile.sort_by([("slice", "ascending"), ("label", "ascending")])
    shingle_sets = [unpack_set(packed) for packed in as_bytes(tile["shingles"])]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = bit_sketches(shingle_sets)
    labels = tile["label"].to_numpy().copy()
    slices = tile["slice"].to_numpy()
    high_rows = np.flatnonzero(slices == tile["high"][0].as_py())
    edges = []
    for row in np.flatnonzero(slices == tile["low"][0].as_py()):
        candidates = high_rows[(high_rows > row) & (labels[high_rows] != labels[row])]
        hamming_distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        diff_lower_bounds = np.maximum(
            hamming_distances, np.abs(sizes[candidates] - sizes[row])
        )
        for candidate in candidates[
            similarity.allows(diff_lower_bounds, sizes[candidates] + sizes[row])
        ]:
            if labels[candidate] != labels[row] and similarity.holds(
                shingle_sets[row], shingle_sets[candidate]
            ):
                edges.append(sorted((labels[row], labels[candidate])))
                if not every_link:
                    labels[labels == labels[candidate]] = labels[row]
    other_ids, doc_ids = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"doc_id": doc_ids, "other_id": other_ids})
