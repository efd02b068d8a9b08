r"""Regular expression helpers for scraped text.

In all patterns passed to these functions, ``\s`` matches any Unicode whitespace (non-breaking spaces are
common in scraped pages), ``\d`` matches 0-9, and ``.`` matches anything except a line feed.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def jvm_pattern(*alternatives: str, ignore_case: bool = False) -> str:
    """Combine the alternatives into one Java regex. Earlier ones take precedence at the same position."""
    pattern = "|".join(f"(?:{alternative})" for alternative in alternatives)
    pattern = re.sub(
        r"\\.",
        lambda match: r"\p{IsWhite_Space}" if match[0] == r"\s" else match[0],
        pattern,
    )
    return ("(?di)" if ignore_case else "(?d)") + pattern


def contains(text: Column, *patterns: str, ignore_case: bool = False) -> Column:
    """Return whether any of the patterns occurs in the text."""
    return text.rlike(jvm_pattern(*patterns, ignore_case=ignore_case))


def first_match(text: Column, *patterns: str, ignore_case: bool = False) -> Column:
    """Return the leftmost match of any of the patterns, or null if none match."""
    return F.regexp_substr(text, F.lit(jvm_pattern(*patterns, ignore_case=ignore_case)))


def capture_group(text: Column, pattern: str, group: int) -> Column:
    """Return a capture group of the first match, or null if the group is empty or unused, or nothing matches."""
    return F.nullif(F.regexp_extract(text, jvm_pattern(pattern), group), F.lit(""))


def replace(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match with a literal string."""
    return F.regexp_replace(
        text, jvm_pattern(pattern), re.sub(r"[\\$]", r"\\\g<0>", replacement)
    )


def strip(text: Column, *patterns: str) -> Column:
    """Remove every match of any of the patterns."""
    return F.regexp_replace(text, jvm_pattern(*patterns), "")


def shape(text: Column) -> Column:
    """Collapse each run of letters to ``a``, digits to ``9`` and whitespace to a single space."""
    return replace(replace(replace(text, r"\p{L}+", "a"), r"\d+", "9"), r"\s+", " ")


def words(text: Column) -> Column:
    """Tokenize into case-folded alphanumeric words, in order. Handles letters like ß with no uppercase form."""
    return F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"[\p{L}\p{M}\d]+"), 0)


def letters_and_digits(text: Column) -> Column:
    """Lowercase the text and remove non-alphanumeric characters."""
    return strip(F.lower(text), r"[^\p{L}\d]+")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or an empty array for text shorter than three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))
