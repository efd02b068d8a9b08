"""DuckDB reference queries for the money, date and duration parsing jobs."""

from reelmill.queries import shared_sql as sql
from reelmill.queries.shared_sql import (
    DATE_PATTERNS,
    DURATION_PATTERN,
    GROUPED_AMOUNT_PATTERN,
    INFOBOX_CTES,
    SCALED_AMOUNT_PATTERN,
    WHITESPACE_PATTERN,
)

_TEXTS_CTES = f"""{INFOBOX_CTES},
texts AS (
    SELECT src_order, field, raw_text FROM cells
    WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time') AND kind <> 'null'),
money AS (SELECT * FROM texts WHERE field IN ('Box office', 'Budget')),
dates AS (SELECT src_order, raw_text FROM merged WHERE field = 'Release date' AND kind <> 'null'),
durations AS (SELECT src_order, raw_text FROM merged WHERE field = 'Running time' AND kind <> 'null')"""

_COLLAPSED = sql.collapse_money_ranges("raw_text")
_DOLLARS = sql.dollars(
    f"if(field = 'Budget', {sql.strip_citations(_COLLAPSED)}, {_COLLAPSED})"
)
_FOUND_DATE = sql.first_match("raw_text", "|".join(DATE_PATTERNS))
_MONEY_FORMAT_CHECKS = {
    "scaled_strict": rf"regexp_matches(raw_text, '(?i)\$\d+\.?\d*{WHITESPACE_PATTERN}*[mb]illion')",
    "grouped_strict": r"regexp_matches(raw_text, '\$\d{1,3}(,\d{3})+')",
    "scaled": f"regexp_matches({sql.mark_units('raw_text')}, '(?i){SCALED_AMOUNT_PATTERN}')",
    "grouped": f"regexp_matches({sql.mark_units('raw_text')}, '{GROUPED_AMOUNT_PATTERN}')",
}
_DURATION_FORMAT_CHECKS = {
    "minutes_strict": rf"regexp_full_match(raw_text, '(?i)\d*{WHITESPACE_PATTERN}*minutes')",
    "minutes_loose": rf"regexp_matches(raw_text, '(?i)^\d*{WHITESPACE_PATTERN}*m')",
}

LIST_TO_STRING = f"WITH {_TEXTS_CTES} SELECT * FROM texts"

NORMALIZE_MONEY = f"WITH {_TEXTS_CTES} SELECT *, {_DOLLARS} AS dollars FROM money"

NORMALIZE_DATES = f"""
WITH {_TEXTS_CTES}
SELECT src_order, raw_text,
    CASE {" ".join(f"WHEN regexp_full_match(hit, '{pattern}') THEN {index}" for index, pattern in enumerate(DATE_PATTERNS, 1))} END
        AS form,
    {sql.extract_date("raw_text")} AS release_date
FROM (SELECT *, {_FOUND_DATE} AS hit FROM dates)"""

NORMALIZE_DURATIONS = f"""
WITH {_TEXTS_CTES}
SELECT *, regexp_matches(raw_text, '{DURATION_PATTERN}') AS matched, {sql.extract_minutes("raw_text")} AS minutes FROM durations"""

UNREADABLE_INFOBOX_VALUES = f"""
WITH {INFOBOX_CTES}
SELECT src_order, imdb_id, field, raw_text FROM infoboxes JOIN merged USING (src_order)
WHERE kind <> 'null' AND CASE field WHEN 'Box office' THEN box_office IS NULL WHEN 'Budget' THEN budget IS NULL
    WHEN 'Release date' THEN release_date IS NULL END"""

PATTERN_COVERAGE = f"WITH {_TEXTS_CTES} " + " UNION ALL ".join(
    f"""SELECT '{field}' AS field, '{name}' AS pattern_name, count(*) AS value_count,
        count(*) FILTER ({predicate}) AS match_count FROM texts WHERE texts.field = '{field}'"""
    for field, predicates in {
        "Box office": _MONEY_FORMAT_CHECKS,
        "Budget": _MONEY_FORMAT_CHECKS,
        "Running time": _DURATION_FORMAT_CHECKS,
    }.items()
    for name, predicate in predicates.items()
)

FILTER_UNMATCHED = f"""
WITH {_TEXTS_CTES}
SELECT * FROM money WHERE NOT regexp_matches({sql.mark_units(_COLLAPSED)}, '(?i){SCALED_AMOUNT_PATTERN}|{GROUPED_AMOUNT_PATTERN}')
UNION ALL SELECT * FROM texts WHERE field = 'Running time' AND NOT {_DURATION_FORMAT_CHECKS["minutes_loose"]}"""

UNMATCHED_VALUES = f"""
SELECT field, raw_text, count(*) AS record_count, min(src_order) AS first_src_order
FROM ({FILTER_UNMATCHED}) GROUP BY ALL"""

VALUE_SHAPES = rf"""
WITH {_TEXTS_CTES}
SELECT field,
    regexp_replace(regexp_replace(regexp_replace(raw_text, '\p{{L}}+', 'a', 'g'), '\d+', '9', 'g'), '{WHITESPACE_PATTERN}+', ' ',
        'g') AS shape,
    count(*) AS value_count, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
    arg_min(raw_text, src_order) AS example
FROM texts GROUP BY field, shape"""

REGEX_CONTAINS = f"""
WITH {_TEXTS_CTES} SELECT *, {', '.join(f'{predicate} AS {name}' for name, predicate in _MONEY_FORMAT_CHECKS.items())} FROM money"""

REGEX_FIRST_MATCH = (
    f"WITH {_TEXTS_CTES} SELECT *, {_FOUND_DATE} AS date_text FROM dates"
)

REGEX_GROUPS = f"""
WITH {_TEXTS_CTES}
SELECT *, {sql.first_match("raw_text", DURATION_PATTERN, 1)} AS hours,
    {sql.first_match("raw_text", DURATION_PATTERN, 2)} AS minutes_past,
    {sql.first_match("raw_text", DURATION_PATTERN, 3)} AS minutes_alone
FROM durations"""

COLLAPSE_RANGES = (
    f"WITH {_TEXTS_CTES} SELECT *, {_COLLAPSED} AS collapsed_text FROM money"
)

STRIP_PATTERNS = f"""
WITH {_TEXTS_CTES} SELECT src_order, raw_text, {sql.strip_citations("raw_text")} AS stripped_text
FROM money WHERE field = 'Budget'"""
