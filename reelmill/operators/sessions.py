"""Gap-based sessionization that handles late-arriving events and hot keys efficiently.

Time is divided into blocks of ``GAPS_PER_BLOCK`` gaps. A *fragment* is the part of a session within one block.
New events affect only the fragments of their own key and block, and the block length bounds the group size
regardless of how many events a key has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.columns import is_true

GAPS_PER_BLOCK = 2048


def event_spans(events: DataFrame, key: str, time_col: str, gap: int) -> DataFrame:
    """Pre-aggregate events with integer timestamps into spans shorter than ``gap``, each within one session."""
    buckets = events.groupBy(key, F.floor(F.col(time_col) / gap).alias("_slot")).agg(
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
        F.count("*").alias("event_count"),
    )
    return buckets.withColumn("block", F.floor(F.col("_slot") / GAPS_PER_BLOCK)).drop(
        "_slot"
    )


def merge_fragments(spans: DataFrame, key: str, gap: int) -> DataFrame:
    """Merge event spans and existing fragments, in any order, into fragments per key and block."""
    return _merge_spans(spans, [key, "block"], gap)


def stitch_fragments(fragments: DataFrame, key: str, gap: int) -> DataFrame:
    """Merge fragments into sessions (key, start, end, event_count), shuffling only those near a block boundary."""
    block_start = F.col("block") * (gap * GAPS_PER_BLOCK)
    at_boundary = (F.col("start") < block_start + gap) | (
        F.col("end") >= block_start + gap * (GAPS_PER_BLOCK - 1)
    )
    # A plain negation would push a null check into only one branch, preventing reuse of upstream shuffles.
    complete = fragments.filter(~is_true(at_boundary)).drop("block")
    return _merge_spans(fragments.filter(at_boundary), [key], gap).unionByName(complete)


def _merge_spans(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("_opens", F.col("start") > prev_max_end + gap)
        .withColumn(
            "_session",
            F.count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_session")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_session")
    )
