"""Exact text similarity join using trigram Jaccard similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.columns import evaluate_once
from reelmill.functions.patterns import trigrams
from reelmill.functions.statistics import jaccard
from reelmill.operators.joins import HotKeys
from reelmill.scratch import checkpoint, checkpoint_table

PARTNERS_PER_SLICE = 2_000
BITMAP_WORDS = ("bits_0", "bits_1", "bits_2", "bits_3")


def similar_texts(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Find all left/right ``text`` pairs in the same ``block`` with a similarity of at least ``threshold``.

    Returns block, left_text, right_text and similarity, with one row per distinct pair. Prefix filtering
    (Xiao, Wang, Lin and Yu, 2008) avoids a cross join: sufficiently similar texts must share one of their few
    rarest trigrams, so only those are used as join keys. Most candidates are still false positives, which a
    trigram bitmap filter prunes inside the join, before any pair is shuffled.
    """
    texts = checkpoint(
        left.select("block", "text", F.lit(True).alias("is_left"))
        .union(right.select("block", "text", F.lit(False)))
        .dropna()
        .distinct()
        .withColumns(
            {
                "text_id": F.monotonically_increasing_id(),
                "grams": trigrams(F.col("text")),
            }
        )
        .withColumns(_bitmap(F.col("grams")))
    )

    def select_side(side: str, *extra_cols: str) -> DataFrame:
        return texts.select(
            *extra_cols,
            *[F.col(name).alias(f"{side}_{name}") for name in ("text_id", "text")],
        )

    # Trigram arrays are much larger than their source text, so recompute them after the shuffles.
    return (
        _candidate_pairs(texts, Fraction(threshold).limit_denominator(10_000))
        .join(select_side("left", "block"), "left_text_id")
        .join(select_side("right"), "right_text_id")
        .withColumn("left_grams", evaluate_once(trigrams(F.col("left_text"))))
        .withColumn("right_grams", evaluate_once(trigrams(F.col("right_text"))))
        .select(
            "block",
            "left_text",
            "right_text",
            jaccard("left_grams", "right_grams").alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _bitmap(grams: Column) -> dict[str, Column]:
    """Build the ``BITMAP_WORDS`` columns by hashing each trigram to one bit."""

    def build_word(index: int) -> Column:
        def set_bit(acc: Column, gram: Column) -> Column:
            return acc.bitwiseOR(
                F.call_function(
                    "shiftleft", F.lit(1).cast("bigint"), F.hash(gram).bitwiseAND(63)
                )
            )

        word_grams = F.filter(
            grams,
            lambda gram: F.pmod(F.xxhash64(gram), F.lit(len(BITMAP_WORDS))) == index,
        )
        return F.aggregate(word_grams, F.lit(0).cast("bigint"), set_bit)

    return {name: build_word(index) for index, name in enumerate(BITMAP_WORDS)}


def _candidate_pairs(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the text id pairs that pass the prefix, positional and bitmap filters.

    ``rest`` counts a text's remaining trigrams, including the current one, ordered rarest first. Frequent
    trigrams are salted into slices so that no single task generates all their pairs. The bitmap filter has no false
    negatives, as each differing bit implies a trigram found in only one text (Sandes, Teodoro and Melo, 2020).
    """
    gram_keys = ["block", "gram"]
    grams = texts.select(
        "block", "is_left", "text_id", F.explode("grams").alias("gram")
    )
    left_count = F.col("lefts")
    right_count = F.col("uses") - F.col("lefts")
    gram_counts = grams.groupBy(*gram_keys).agg(
        F.count("*").alias("uses"), F.count_if("is_left").alias("lefts")
    )
    # Trigrams found on only one side rank as the rarest, so dropping them doesn't affect ``rest``.
    gram_counts = checkpoint_table(
        gram_counts.filter((left_count > 0) & (right_count > 0))
    )
    frequency_window = Window.partitionBy("text_id").orderBy(
        F.desc("meetings"), F.desc("gram")
    )
    num_slices = F.ceil(right_count / PARTNERS_PER_SLICE).alias("slices")
    signatures = texts.select(
        "text_id", "block", "is_left", F.size("grams").alias("size"), *BITMAP_WORDS
    )
    prefixes = (
        HotKeys.from_sizes(gram_counts, gram_keys, "uses")
        .join(grams, gram_counts.hint("shuffle_hash"), spread_by="text_id")
        .select(
            "text_id", "gram", (left_count * right_count).alias("meetings"), num_slices
        )
        .withColumn("rest", F.row_number().over(frequency_window))
        .join(signatures.hint("shuffle_hash"), "text_id")
        .filter(
            F.col("rest") * threshold.denominator >= F.col("size") * threshold.numerator
        )
        .drop("meetings")
        .transform(checkpoint_table)
    )

    def select_side(side: str, is_left: bool, salt) -> DataFrame:
        side_cols = [
            F.col(name).alias(f"{side}_{name}")
            for name in ("text_id", "size", "rest", *BITMAP_WORDS)
        ]
        return prefixes.filter(F.col("is_left") == is_left).select(
            *gram_keys, *side_cols, salt.alias("slice")
        )

    replicated_left = select_side(
        "left", True, F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    salted_right = select_side("right", False, F.pmod(F.xxhash64("text_id"), "slices"))
    max_overlap = F.least("left_rest", "right_rest")
    total_size = F.col("left_size") + F.col("right_size")
    min_union_size = total_size - max_overlap
    min_distance = sum(
        F.bit_count(F.col(f"left_{word}").bitwiseXOR(F.col(f"right_{word}")))
        for word in BITMAP_WORDS
    )
    return (
        replicated_left.join(salted_right.hint("merge"), [*gram_keys, "slice"])
        .filter(
            max_overlap * threshold.denominator >= min_union_size * threshold.numerator
        )
        .filter(
            (total_size - min_distance) * threshold.denominator
            >= (total_size + min_distance) * threshold.numerator
        )
        .select("left_text_id", "right_text_id")
        .distinct()
    )
