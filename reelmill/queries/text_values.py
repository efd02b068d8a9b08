"""Jobs that parse infobox amounts, dates and durations, and profile the formats the parsers don't cover."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions import free_text, patterns
from reelmill.functions.free_text import DURATION, GROUPED_DOLLARS, SCALED_DOLLARS
from reelmill.operators import profiling
from reelmill.operators.records import Aliases
from reelmill.plans import infobox
from reelmill.plans.infobox import ALIASES, FREE_TEXT_KEYS, MONEY_KEYS
from reelmill.scratch import checkpoint
from reelmill.sinks.destination import Destination, Target
from reelmill.sinks.table import Table
from reelmill.sources.tables import read_table

# Candidate formats per field, each with a strict and a relaxed pattern.
MINUTES_LOOSE = r"\A\d*\s*m"
MONEY_FORMATS = {
    "scaled_strict": r"\$\d+\.?\d*\s*[mb]illion",
    "grouped_strict": r"\$\d{1,3}(?:,\d{3})+",
    "scaled": SCALED_DOLLARS,
    "grouped": GROUPED_DOLLARS,
}
CANDIDATE_FORMATS = {
    "Box office": MONEY_FORMATS,
    "Budget": MONEY_FORMATS,
    "Running time": {
        "minutes_strict": r"\A\d*\s*minutes\z",
        "minutes_loose": MINUTES_LOOSE,
    },
}
KNOWN_FORMATS = {
    **dict.fromkeys(MONEY_KEYS, (SCALED_DOLLARS, GROUPED_DOLLARS)),
    "Running time": (MINUTES_LOOSE,),
}


def _texts(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    aliases: Aliases | None = None,
) -> DataFrame:
    return infobox.free_text_cells(
        read_table(spark, data_dir, "wiki_records"), keys, aliases
    ).drop("value")


def list_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each money, date and duration value as a string, concatenating lists and leaving strings unchanged."""
    return _texts(spark, data_dir, FREE_TEXT_KEYS)


def _store_rejects(values: DataFrame, parsed_col: str, table: Table) -> DataFrame:
    """Checkpoint ``values``, overwrite ``table`` with the rows where ``parsed_col`` is null, and return all rows."""
    values = checkpoint(values)
    table.replace(values.filter(F.isnull(parsed_col)).drop(parsed_col))
    return values


def normalize_money(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Parse box office and budget values as dollars; failures yield null and are written to ``money_rejects``."""
    text = F.col("raw_text")
    dollars = F.when(
        F.col("field") == "Budget", infobox.budget_dollars(text)
    ).otherwise(free_text.dollars(text))
    amounts_df = _texts(spark, data_dir, MONEY_KEYS).withColumn("dollars", dollars)
    return _store_rejects(
        amounts_df, "dollars", Destination.at(spark, destination).table("money_rejects")
    )


def normalize_dates(
    spark: SparkSession, data_dir: str, destination: Target = None
) -> DataFrame:
    """Parse release dates from free text; failures yield null and are written to ``date_rejects``."""
    text = F.col("raw_text")
    raw_df = _texts(spark, data_dir, ["Release date"], ALIASES).drop("field")
    dates_df = raw_df.withColumns(
        {"form": free_text.date_form(text), "release_date": free_text.date(text)}
    )
    return _store_rejects(
        dates_df,
        "release_date",
        Destination.at(spark, destination).table("date_rejects"),
    )


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert running times in hours and minutes to total minutes; values without a duration yield 0."""
    text = F.col("raw_text")
    raw_df = _texts(spark, data_dir, ["Running time"], ALIASES).drop("field")
    return raw_df.withColumns(
        {
            "matched": patterns.contains(text, DURATION),
            "minutes": free_text.minutes(text),
        }
    )


def unreadable_infobox_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amounts and dates that fail to parse and become null in the cleaned infobox table."""
    films_df = infobox.filter_film_pages(
        read_table(spark, data_dir, "wiki_records"), *infobox.TYPED_KEYS
    )
    return infobox.find_page_parse_failures(infobox.deduplicate_films(films_df))


def pattern_coverage(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, Mapping[str, str]] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Count the values that match each candidate format, per field."""
    return profiling.pattern_coverage(_texts(spark, data_dir, list(formats)), formats)


def filter_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the money and duration values that match no known format, even after dollar ranges are collapsed."""
    text = F.col("raw_text")
    normalized_text = F.when(
        F.col("field").isin(*MONEY_KEYS), free_text.collapse_dollar_ranges(text)
    ).otherwise(text)
    return profiling.unmatched_cells(
        _texts(spark, data_dir, list(KNOWN_FORMATS)), KNOWN_FORMATS, normalized_text
    )


def unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each value that matches no known format, to help extend the parsing rules."""
    grouped = filter_unmatched(spark, data_dir).groupBy("field", "raw_text")
    return grouped.agg(
        F.count("*").alias("record_count"), F.min("src_order").alias("first_src_order")
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover formats by grouping values by shape: ``$21.5 million`` has the shape ``$9.9 a``."""
    return profiling.value_shapes(
        _texts(spark, data_dir, FREE_TEXT_KEYS), FREE_TEXT_KEYS, order="src_order"
    )


def regex_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which candidate formats occur in each money value, ignoring case."""
    text = F.col("raw_text")
    match_flags = {
        name: patterns.contains(text, pattern, ignore_case=True)
        for name, pattern in MONEY_FORMATS.items()
    }
    return _texts(spark, data_dir, MONEY_KEYS).withColumns(match_flags)


def regex_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the substring that is parsed as the release date: the leftmost match of any date format."""
    raw_df = _texts(spark, data_dir, ["Release date"], ALIASES).drop("field")
    return raw_df.withColumn("date_text", free_text.extract_date(F.col("raw_text")))


def regex_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each running time's capture groups as strings: hours and minutes, or standalone minutes."""
    group_names = ("hours", "minutes_past", "minutes_alone")
    groups = {
        name: patterns.capture_group(F.col("raw_text"), DURATION, index)
        for index, name in enumerate(group_names, 1)
    }
    return (
        _texts(spark, data_dir, ["Running time"], ALIASES)
        .drop("field")
        .withColumns(groups)
    )


def collapse_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the dollar ranges in each money value to their upper bound."""
    collapsed = free_text.collapse_dollar_ranges(F.col("raw_text"))
    return _texts(spark, data_dir, MONEY_KEYS).withColumn("collapsed_text", collapsed)


def strip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove citation markers from each budget value."""
    stripped = patterns.strip(F.col("raw_text"), infobox.BUDGET_CITATION)
    return (
        _texts(spark, data_dir, ["Budget"])
        .drop("field")
        .withColumn("stripped_text", stripped)
    )
