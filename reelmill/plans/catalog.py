"""Cast the all-string film catalog to typed rows. Columns outside the catalog schema pass through."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import casts
from reelmill.functions.columns import evaluate_once, is_true
from reelmill.functions.free_text import extract_entry_names
from reelmill.operators import validation
from reelmill.operators.dedup import keep_first
from reelmill.operators.validation import TypeRule

# Valid boolean flag values. Any other value in ``adult`` indicates a corrupt row or shifted columns.
FLAG_VALUES = ("True", "False")

TYPE_RULES = (
    TypeRule("budget", casts.whole_number, fatal=True, required=True),
    TypeRule("id", casts.whole_number, fatal=True),
    TypeRule("popularity", casts.decimal_number, fatal=True),
    TypeRule("release_date", casts.iso_date, fatal=True),
    TypeRule("revenue", casts.decimal_number),
    TypeRule("runtime", casts.decimal_number),
    TypeRule("vote_average", casts.decimal_number),
    TypeRule("vote_count", casts.whole_number),
)

NUMERIC_COLUMNS = (
    "budget",
    "popularity",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
)

# Sort columns that order a film's versions from oldest to newest.
VERSION_ORDER = ("export_date", "src_order")


def is_not_adult() -> Column:
    """Return whether ``adult`` is exactly ``False``, which also excludes corrupt rows."""
    return F.col("adult") == "False"


def clean_catalog(raw_catalog: DataFrame, strict: bool = False) -> DataFrame:
    """Drop adult and corrupt rows and cast the rest, without deduplicating.

    Rows with fatal cast failures are dropped or, if ``strict``, raise ``ValidationError`` eagerly.
    """
    typed = validation.apply_types(
        raw_catalog.filter(is_not_adult()).drop("adult"), TYPE_RULES, strict
    )
    return typed.withColumn("video", casts.parse_flag(F.col("video")))


def accepted_updates(updates: DataFrame) -> DataFrame:
    """Return the typed catalog export rows that pass validation and have a non-null id."""
    return clean_catalog(updates).filter(F.isnotnull("id"))


def rejected_rows(raw_catalog: DataFrame, need_id: bool = False) -> DataFrame:
    """Return raw rows that are corrupt or have fatal cast failures, with a ``reason``. Adult films aren't rejects.

    ``need_id`` also rejects rows without an id, which can't be merged into a stored catalog.
    """
    rules = [
        replace(rule, required=True) if need_id and rule.name == "id" else rule
        for rule in TYPE_RULES
    ]
    is_corrupt = ~is_true(F.col("adult").isin(*FLAG_VALUES))
    reason = F.when(is_corrupt, "corrupt adult flag").when(
        is_not_adult(), validation.rejection_reason(rules)
    )
    return raw_catalog.withColumn("reason", evaluate_once(reason)).filter(
        F.isnotnull("reason")
    )


def first_per_id(catalog: DataFrame) -> DataFrame:
    """Deduplicate a clean catalog, keeping the first row for each non-null ``id``."""
    return keep_first(catalog.filter(F.isnotnull("id")), ["id"], ["src_order"])


def film_genres(catalog: DataFrame) -> DataFrame:
    """Return ``movie_id`` and the ``genres`` array from each film's first row in a clean catalog."""
    return first_per_id(catalog).select(
        F.col("id").alias("movie_id"),
        extract_entry_names(F.col("genres")).alias("genres"),
    )
