"""Schema matching: detect unknown infobox keys that are likely aliases of a canonical key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions import json_values, patterns
from reelmill.functions.columns import evaluate_once, string_array_literal, with_value
from reelmill.functions.statistics import clip, jaccard, share
from reelmill.operators.dedup import keep_first
from reelmill.operators.joins import salted_join
from reelmill.operators.records import RECORD, Aliases, all_cells, spellings
from reelmill.scratch import checkpoint

MIN_SCORE = 0.35

# A page containing this fraction of the canonical keys, under any alias, gets full context weight.
TYPICAL_SHARE = 1 / 3


def suggest_aliases(
    records_df: DataFrame,
    canonical_keys: Sequence[str],
    aliases: Aliases,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the best-matching canonical key for each unknown key, if its ``score`` is at least ``min_score``.

    Uses all parsed records in ``records_df``. The score combines four signals, each from 0 to 1:

    - ``name_similarity``: the trigram similarity between the key and the closest known spelling;
    - ``value_similarity``: the fraction of the key's items, with digits masked, found under that canonical key
      rather than under another or none;
    - ``exclusivity``: how much less often the canonical key occurs with this key than overall. A page rarely uses
      two aliases of the same key, so value similarity gets full weight only when the keys are mutually exclusive;
    - ``context``: how well the key's pages fit the canonical schema, based on their keys that are canonical or
      resemble one. For example, a birth date looks like a release date but appears on a different type of page.
    """
    alias_to_key = {
        spelling: key for key in canonical_keys for spelling in spellings(aliases, key)
    }
    key_lookup = F.map_from_arrays(
        string_array_literal(alias_to_key), string_array_literal(alias_to_key.values())
    )
    present_keys = F.array_distinct(
        F.array_compact(F.transform(F.map_keys(RECORD), lambda key: key_lookup[key]))
    )
    pages_df = checkpoint(
        records_df.select(RECORD, evaluate_once(present_keys).alias("present"))
    )
    cells_df = all_cells(pages_df).withColumn(
        "canonical_key", key_lookup[F.col("field")]
    )

    value_score = F.col("value_similarity") * (0.6 + 0.4 * F.col("exclusivity"))
    scored_df = (
        _name_and_exclusivity(
            pages_df,
            cells_df.filter(F.isnull("canonical_key")),
            canonical_keys,
            aliases,
        )
        .join(
            _value_similarity(cells_df, canonical_keys),
            ["field", "canonical_key"],
            "left",
        )
        .fillna({"value_similarity": 0.0})
        .withColumn(
            "likeness", F.round((F.col("name_similarity") + value_score) / 2, 6)
        )
    )
    candidates_df = scored_df.filter(F.col("likeness") >= min_score)
    best_matches_df = checkpoint(
        keep_first(candidates_df, ["field"], [F.desc("likeness"), "canonical_key"])
    )
    result_df = best_matches_df.join(
        _context_scores(pages_df, best_matches_df, len(canonical_keys)), "field"
    )
    result_df = result_df.withColumn(
        "score", F.round(F.col("likeness") * F.col("context"), 6)
    ).drop("likeness")
    return result_df.filter(F.col("score") >= min_score)


def _context_scores(
    pages_df: DataFrame, best_matches_df: DataFrame, canonical_count: int
) -> DataFrame:
    """Return the mean page weight for each key in ``best_matches_df``, scoring each distinct key set once."""
    key_sets = pages_df.groupBy(
        F.array_sort(F.map_keys(RECORD)).alias("keys"),
        F.array_sort("present").alias("present"),
    )
    keys_df = checkpoint(key_sets.count()).select("*", F.explode("keys").alias("field"))
    keys_df = keys_df.withColumn("keys", F.xxhash64("keys"))
    matched_df = salted_join(
        keys_df,
        best_matches_df.select("field", "canonical_key"),
        ["field"],
        spread_by="keys",
    )
    covered_count = F.size(F.array_union("present", F.collect_set("canonical_key")))
    weight = (
        F.least(
            covered_count / max(1, int(TYPICAL_SHARE * canonical_count)), F.lit(1.0)
        )
        ** 2
    )
    return (
        matched_df.groupBy("keys", "present", "count")
        .agg(weight.alias("weight"), F.collect_list("field").alias("fields"))
        .select(F.explode("fields").alias("field"), "weight", "count")
        .groupBy("field")
        .agg(
            (F.sum(F.col("weight") * F.col("count")) / F.sum("count")).alias("context")
        )
    )


def _name_and_exclusivity(
    pages_df: DataFrame,
    unknown_cells_df: DataFrame,
    canonical_keys: Sequence[str],
    aliases: Aliases,
) -> DataFrame:
    """Score name similarity and exclusivity for each unknown key paired with each of the few canonical keys."""
    presence = F.array(
        *[
            F.zeroifnull(F.avg(F.array_contains("present", key).cast("int")))
            for key in canonical_keys
        ]
    )
    baseline_presence = F.lit(pages_df.agg(presence).first()[0])
    names = F.array(
        *[string_array_literal(spellings(aliases, key)) for key in canonical_keys]
    )
    key_index = F.col("place")
    return (
        unknown_cells_df.groupBy("field")
        .agg(F.count("*").alias("record_count"), presence.alias("presence"))
        .select(
            "field", "record_count", F.posexplode("presence").alias("place", "presence")
        )
        .select(
            "field",
            string_array_literal(canonical_keys)[key_index].alias("canonical_key"),
            "record_count",
            _name_similarity(F.col("field"), names[key_index]).alias("name_similarity"),
            (1 - clip(share("presence", baseline_presence[key_index]), 0.0, 1.0)).alias(
                "exclusivity"
            ),
        )
    )


def _name_similarity(key: Column, names: Column) -> Column:
    """Return the best trigram Dice coefficient, which penalizes a name that extends another less than Jaccard."""

    def to_trigrams(name: Column) -> Column:
        return patterns.trigrams(patterns.letters_and_digits(name))

    max_jaccard = F.zeroifnull(
        F.array_max(
            F.transform(
                names, lambda name: jaccard(to_trigrams(key), to_trigrams(name))
            )
        )
    )
    return with_value(max_jaccard, lambda value: 2 * value / (1 + value))


def _value_similarity(cells_df: DataFrame, canonical_keys: Sequence[str]) -> DataFrame:
    """Score each (unknown, canonical) key pair by the canonical key's mean share of the unknown key's items."""
    item = F.explode(json_values.items(F.col("value"))).alias("item")
    masked_item = patterns.replace(F.lower(F.trim("item")), r"\d", "9").alias("item")
    items_df = cells_df.select(
        F.coalesce("canonical_key", "field").alias("field"), item
    )
    counts_df = checkpoint(
        items_df.groupBy("field", masked_item).agg(F.count("*").alias("uses"))
    )

    is_canonical = F.col("field").isin(*canonical_keys)
    # Window partitions stay small: an item has at most one row per canonical key.
    item_share = (F.col("uses") / F.sum("uses").over(Window.partitionBy("item"))).alias(
        "share"
    )
    shares_df = counts_df.filter(is_canonical).select(
        "item", F.col("field").alias("canonical_key"), item_share
    )
    unknown_df = counts_df.filter(~is_canonical)
    return (
        salted_join(unknown_df, shares_df, ["item"], spread_by="field")
        .groupBy("field", "canonical_key")
        .agg(F.sum(F.col("uses") * F.col("share")).alias("explained"))
        .join(unknown_df.groupBy("field").agg(F.sum("uses").alias("total")), "field")
        .select(
            "field",
            "canonical_key",
            (F.col("explained") / F.col("total")).alias("value_similarity"),
        )
    )
