"""Extract amounts, dates, durations and identifiers from free text. Unparseable input never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions import patterns
from reelmill.functions.columns import (
    first_matching_label,
    string_array_literal,
    with_value,
)

# Dollar amounts such as "$21.5 million" and "$12,345,678", and the lower bound of a dollar range.
SCALED_DOLLARS = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED_DOLLARS = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
RANGE_START = r"\$.*[-—–](?![a-z])"

# Date formats from most to least precise: "March 12, 1999", "1999-03-12", "March 1999" and "1999".
MONTHS = "January February March April May June July August September October November December".split()
MONTH = f"(?:{'|'.join(MONTHS)})"
DATE_FORMS = (
    MONTH + r"\s[123]\d,\s\d{4}",
    r"\d{4}.[01]\d.[123]\d",
    MONTH + r"\s\d{4}",
    r"\d{4}",
)

# A duration: hours with optional minutes (groups 1 and 2), or minutes only (group 3).
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# A title id as it appears in URLs.
TITLE_ID = r"tt\d{7}"


def title_id(link: Column) -> Column:
    """Extract the first title id from a link. Longer ids are truncated to seven digits."""
    return patterns.first_match(link, TITLE_ID)


def collapse_dollar_ranges(text: Column) -> Column:
    """Reduce a dollar range to its upper end: ``$10–12 million`` becomes ``$12 million``."""
    return patterns.replace(text, RANGE_START, "$")


def extract_amount(text: Column) -> Column:
    """Extract the first substring that matches ``SCALED_DOLLARS`` or ``GROUPED_DOLLARS``."""
    return patterns.first_match(text, SCALED_DOLLARS, GROUPED_DOLLARS, ignore_case=True)


def dollars(text: Column, ignore: str | None = None) -> Column:
    """Parse the first dollar amount in the text, using the upper bound of a range.

    Matches of the ``ignore`` pattern are removed before searching. Returns null for other currencies, amounts
    with no scale or thousands separator (such as ``$950``), and amounts with multiple dots.
    """
    text = collapse_dollar_ranges(text)
    if ignore:
        text = patterns.strip(text, ignore)

    def parse_amount(amount: Column) -> Column:
        multiplier = first_matching_label(
            {1e6: amount.contains("m"), 1e9: amount.contains("b")}, otherwise=1.0
        )
        return patterns.strip(amount, r"[^\d.]").try_cast("double") * multiplier

    return with_value(F.lower(extract_amount(text)), parse_amount)


def extract_date(text: Column) -> Column:
    """Extract the first substring that matches one of ``DATE_FORMS``."""
    return patterns.first_match(text, *DATE_FORMS)


def date_form(text: Column) -> Column:
    """Return the 1-based index of the ``DATE_FORMS`` pattern that matches the first date."""
    return with_value(
        extract_date(text),
        lambda match: first_matching_label(
            {
                index: patterns.contains(match, r"\A" + pattern)
                for index, pattern in enumerate(DATE_FORMS, 1)
            }
        ),
    )


def date(text: Column) -> Column:
    """Parse the first date in the text. A missing day or month defaults to 1.

    Days 1 to 9 match neither full format, so those dates fall back to the year only. Returns null for invalid
    dates and year 0.
    """

    def parse_date(match: Column) -> Column:
        is_numeric = patterns.contains(match, DATE_FORMS[1])
        year = F.regexp_extract(match, r"\d{4}", 0)
        month_index = F.array_position(
            string_array_literal(MONTHS), F.regexp_extract(match, "[A-Za-z]+", 0)
        )
        month = F.when(is_numeric, F.substring(match, 6, 2)).otherwise(
            F.greatest(month_index, F.lit(1)).cast("string")
        )
        day = F.when(is_numeric, F.substring(match, 9, 2)).otherwise(
            patterns.capture_group(match, r"(\d\d),", 1)
        )
        date_str = F.concat_ws("-", year, month, F.coalesce(day, F.lit("1")))
        return F.when(year != "0000", date_str).try_cast("date")

    return with_value(extract_date(text), parse_date)


def minutes(text: Column) -> Column:
    """Parse the first duration in the text as minutes. Returns 0 if there is no match, and null for null input."""
    hours, extra_minutes, minutes_only = (
        F.concat(
            F.lit("0"), F.regexp_extract(text, patterns.jvm_pattern(DURATION), group)
        ).cast("double")
        for group in (1, 2, 3)
    )
    return hours * 60 + extra_minutes + minutes_only


def extract_entry_names(text: Column) -> Column:
    """Extract the distinct names from text like ``[{'id': 101, 'name': 'Drama'}]``. Nulls are preserved."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("'name': '([^']*)'"), 1))
