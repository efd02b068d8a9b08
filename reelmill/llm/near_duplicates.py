"""Find and group near-duplicates with an exact Jaccard self-join on word shingles, using parity sketches.

1. Documents with identical shingle sets are linked to the one with the smallest id, which then represents them.
2. Sketches of similar sets differ in at most d parts, so by the pigeonhole principle they match on at least one of
   any d + 1. Part frequencies are counted, and each sketch is joined on its d + 1 rarest parts (prefix filtering).
   For most documents these are unique, which rules out a match. Boilerplate is frequent and stays out of the join.
3. Each remaining candidate is verified against its leader, the most typical document sharing one of its join keys.
   This connects a near-duplicate cluster of any size with one comparison per member.
4. Candidates that share a join key but are not yet connected are compared in tiles of bounded size: first by the
   Hamming distance of their sketches, then by their shingle sets.

Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are compared by 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.blocks import Blocks, row_stats_columns
from reelmill.llm.frames import (
    as_bytes,
    broadcast_if_small,
    row_hash,
    batch_slices,
    text_udf,
    unpack_row,
    pack_row,
)
from reelmill.llm.parity_sketch import Similarity, Sketch, shingle_sets, unpack_set
from reelmill.llm.tallies import SLICES, KeySpace, KeyOccurrences, BucketedAggregation
from reelmill.llm.tiles import compare_members
from reelmill.operators.components import connected_components
from reelmill.operators.dedup import keep_first
from reelmill.operators.joins import HotKeys, salted_join
from reelmill.scratch import checkpoint, checkpoint_table

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

# Fingerprint collisions only inflate part frequencies, so they cause no false negatives.
PART_FINGERPRINT_BITS = 36


class SimilarPairs(NamedTuple):
    """(doc_id, other_id) pairs: ``links`` between distinct shingle sets, and ``copies`` for duplicates of a set."""

    links: DataFrame
    copies: DataFrame


def find_similar_groups(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text shorter than ``shingle_words`` forms a single shingle. A text that is null or has no words has no shingles
    and matches nothing. Rows that share an id are treated as one document with the links of all their texts. Rows
    with a null id have no links and a null component. Other columns are ignored.
    """
    similarity = Similarity.at_least(threshold)
    doc_stats, duplicate_links, candidates = _prefilter_documents(
        docs, similarity, shingle_words
    )
    buckets = _CandidateBuckets(candidates)
    labelled_df = checkpoint(buckets.follow_leaders(similarity))
    leader_links = labelled_df.select("doc_id", F.col("label").alias("other_id"))
    cross_label_links = buckets.compare_unconnected(
        labelled_df, similarity, every_link=False
    )
    components = _connected_components(
        duplicate_links.unionByName(leader_links).unionByName(cross_label_links)
    )
    return doc_stats.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Return each similar pair once, with the smaller id as ``other_id``.

    Input rows are handled as in ``find_similar_groups``. The number of pairs is quadratic in cluster size, so prefer
    that function unless you need the individual pairs.
    """
    similarity = Similarity.at_least(threshold)
    _, duplicate_links, candidates = _prefilter_documents(
        docs, similarity, shingle_words
    )
    buckets = _CandidateBuckets(candidates)
    singletons = buckets.with_leaders().withColumn("label", F.col("doc_id"))
    return SimilarPairs(
        buckets.compare_unconnected(singletons, similarity, every_link=True).distinct(),
        duplicate_links,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similar_groups``, preserving all columns.

    Ties on that id are broken deterministically. Rows with a null id or no words are all kept.
    """
    groups = find_similar_groups(docs, threshold, shingle_words).filter(
        F.isnotnull("doc_id")
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("row_count"),
        (F.min("component_id") == F.col("doc_id")).alias("stays"),
    )
    duplicate_ids = checkpoint(
        id_stats.filter((F.col("row_count") > 1) | ~F.col("stays"))
    )
    packed_df = docs.select("doc_id", pack_row(docs))
    unaffected_df = packed_df.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    tied_df = packed_df.join(
        broadcast_if_small(duplicate_ids.filter("stays").select("doc_id")),
        "doc_id",
        "semi",
    )
    return unpack_row(
        unaffected_df.unionByName(
            keep_first(tied_df, ["doc_id"], [row_hash(packed_df)])
        )
    )


def _prefilter_documents(
    docs: DataFrame, similarity: Similarity, shingle_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row shingle statistics, links between exact duplicates, and the remaining candidate documents."""

    def compute_set_stats(texts: list[bytes]):
        sets = shingle_sets(texts, shingle_words)
        return [len(shingles) for shingles in sets], [
            xxhash.xxh3_128_digest(shingles) for shingles in sets
        ]

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    set_stats = text_udf(compute_set_stats, "n_shingles BIGINT, digest BINARY")("text")
    with_stats = docs.select("doc_id", *row_stats_columns(), set_stats.alias("set"))
    doc_stats = checkpoint_table(with_stats.select("*", "set.*").drop("set"))

    valid_df = doc_stats.filter(
        F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    ).select("doc_id", "digest")
    canonical_ids = checkpoint(
        valid_df.groupBy("digest").agg(
            F.min("doc_id").alias("other_id"), F.count("*").alias("rows")
        )
    )
    duplicate_digests = canonical_ids.filter(F.col("rows") > 1)
    with_canonical = HotKeys.from_sizes(canonical_ids, ["digest"], "rows").join(
        valid_df, duplicate_digests, spread_by="doc_id"
    )
    duplicate_links = checkpoint(
        with_canonical.filter(F.col("doc_id") != F.col("other_id")).select(
            "doc_id", "other_id"
        )
    )

    redundant_ids = duplicate_links.select("doc_id").join(
        canonical_ids.select(F.col("other_id").alias("doc_id")), "doc_id", "anti"
    )
    deduplicated_df = docs.filter(F.isnotnull("doc_id")).join(
        broadcast_if_small(checkpoint(redundant_ids)), "doc_id", "anti"
    )
    # Document ids may repeat, so give each candidate a unique node id. Checkpointing keeps it stable across retries.
    candidates = _find_candidates(
        Blocks(deduplicated_df, doc_stats), similarity, shingle_words
    )
    return (
        doc_stats,
        duplicate_links,
        checkpoint_table(
            candidates.withColumn("node", F.monotonically_increasing_id())
        ),
    )


def _find_candidates(
    blocks: Blocks, similarity: Similarity, shingle_words: int
) -> DataFrame:
    """Return documents whose rarest sketch parts include non-unique ones, with those ``parts`` and the ``shingles``."""
    key_space = KeySpace.for_blocks(blocks.count, PART_FINGERPRINT_BITS)

    def sketch_block(
        block: pa.Table,
    ) -> tuple[list[np.ndarray], list[list[Sketch]], np.ndarray]:
        texts = block["text"]
        sets = [
            shingles
            for batch in batch_slices(texts)
            for shingles in shingle_sets(as_bytes(texts[batch]), shingle_words)
        ]
        sketches = [list(similarity.sketches(shingles)) for shingles in sets]
        return (
            sets,
            sketches,
            np.concatenate(
                [
                    np.empty(0, np.uint64),
                    *[
                        sketch.parts
                        for doc_sketches in sketches
                        for sketch in doc_sketches
                    ],
                ]
            ),
        )

    def count_parts(block: pa.Table) -> pa.Table:
        return key_space.counted_slices(
            block["block"][0].as_py(), sketch_block(block)[2]
        )

    def select_prefix_parts(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        sets, sketches, parts = sketch_block(block)
        counts = KeyOccurrences(key_space.keys(parts)).spread(
            key_space.answered(global_counts)
        )
        rows, end = [], 0
        for doc_id, shingles, doc_sketches in zip(
            block["doc_id"].to_pylist(), sets, sketches
        ):
            start = end
            end = end + sum(len(sketch.parts) for sketch in doc_sketches)
            if shared_parts := _shared_prefix_parts(doc_sketches, counts[start:end]):
                typicality = np.log(counts[start:end]).mean()
                rows.append(
                    (
                        doc_id,
                        typicality,
                        np.concatenate(shared_parts).view(np.int64),
                        shingles.tobytes(),
                    )
                )
        types = {
            "doc_id": pa.int64(),
            "typicality": pa.float64(),
            "parts": pa.list_(pa.int64()),
        }
        schema = pa.schema({**types, "shingles": pa.binary()})
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    part_counts = BucketedAggregation(
        blocks.map(count_parts, SLICES), key_space, np.add
    ).answers()
    output_schema = (
        "doc_id BIGINT, typicality DOUBLE, parts ARRAY<BIGINT>, shingles BINARY"
    )
    return blocks.map_with(part_counts, select_prefix_parts, output_schema)


def _shared_prefix_parts(
    sketches: list[Sketch], counts: np.ndarray
) -> list[np.ndarray]:
    """Return the parts among each sketch's ``max_distance + 1`` rarest that may also occur in another sketch."""
    shared_parts = []
    for parts, max_distance in sketches:
        part_counts = counts[: len(parts)]
        counts = counts[len(parts) :]
        unique_count = np.count_nonzero(part_counts == 1)
        if unique_count <= max_distance:
            shared_parts.append(
                parts[np.lexsort((parts, part_counts))[unique_count : max_distance + 1]]
            )
    return shared_parts


class _CandidateBuckets:
    """Candidates bucketed by sketch part. Pairs are never materialized because bucket size is unbounded."""

    def __init__(self, candidates: DataFrame):
        self.candidates = candidates
        rank = F.struct("typicality", "doc_id", "node").alias("rank")
        entries = candidates.select("node", rank, F.explode("parts").alias("part"))
        buckets = entries.groupBy("part").agg(
            F.max("rank").alias("leader"), F.count("*").alias("members")
        )
        buckets = checkpoint(buckets.filter(F.col("members") > 1))
        self.hot_parts = HotKeys.from_sizes(buckets, ["part"], "members")
        members = self.hot_parts.join(entries.drop("rank"), buckets, spread_by="node")
        self.leaders = checkpoint(
            members.groupBy("node").agg(F.max("leader").alias("leader"))
        )

    def with_leaders(self) -> DataFrame:
        """Return candidates that share a bucket, each with its ``leader``.

        The leader is the most typical member of the candidate's buckets, and may be the candidate itself.
        """
        return self.candidates.join(self.leaders, "node")

    def follow_leaders(self, similarity: Similarity) -> DataFrame:
        """Add a ``label`` shared only by connected documents: the leader's id if similar, else the document's own."""

        def verify_pairs(packed_sets: list[bytes], other_sets: list[bytes]):
            return [
                [
                    similarity.holds(*map(unpack_set, pair))
                    for pair in zip(packed_sets, other_sets)
                ]
            ]

        leader_node = F.col("leader.node").alias("leading")
        leader_sets = self.candidates.select(
            F.col("node").alias("leading"), F.col("shingles").alias("other")
        )
        hot_leaders = HotKeys.count(self.leaders.select(leader_node), ["leading"])
        pairs = hot_leaders.join(
            self.with_leaders().select("*", leader_node), leader_sets, spread_by="node"
        )
        is_similar = text_udf(verify_pairs, "similar BOOLEAN")("shingles", "other")[
            "similar"
        ]
        label = F.when(is_similar, F.col("leader.doc_id")).otherwise(F.col("doc_id"))
        return pairs.select("node", "doc_id", "parts", "leader", label.alias("label"))

    def compare_unconnected(
        self, labelled_df: DataFrame, similarity: Similarity, every_link: bool
    ) -> DataFrame:
        """Return links between the labels of similar documents that share a bucket.

        If ``every_link`` is false, return only enough links to produce the same connected components.
        """
        candidate_sets = self.candidates.select("node", "shingles")
        return compare_members(
            self._neighbourhoods(labelled_df), candidate_sets, similarity, every_link
        )

    def _neighbourhoods(self, labelled_df: DataFrame) -> DataFrame:
        """Group the members of buckets with multiple labels by each bucket's top-ranked leader, the ``centre``.

        Two documents can share many buckets. Grouping shuffles their sets once per centre instead of once per bucket.
        """
        entries = labelled_df.select(
            "node", "leader", "label", F.explode("parts").alias("part")
        )
        buckets = entries.groupBy("part").agg(
            F.max("leader").alias("best"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
        mixed_buckets = buckets.filter("mixed").select(
            "part", F.col("best.node").alias("centre"), "best.doc_id"
        )
        members = self.hot_parts.join(
            entries.drop("leader"), mixed_buckets, spread_by="node"
        )
        return members.select(
            "centre", "node", "label", (F.col("label") == F.col("doc_id")).alias("tied")
        ).distinct()


def _connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its ``component_id``, the smallest id in its connected component."""
    labels = connected_components(links, "doc_id", "other_id")
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    with_component_id = salted_join(labels, min_ids, ["component"], spread_by="node")
    return with_component_id.select(F.col("node").alias("doc_id"), "component_id")
