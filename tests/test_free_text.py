"""Tests for parsing amounts, dates, durations and IDs from free text."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.functions import free_text, patterns
from reelmill.plans.infobox import budget_dollars
from reelmill.queries import text_values
from tests.support import evaluate

AMOUNT_CASES = {
    "$21.5 million": 21_500_000,
    "$1.5 billion": 1_500_000_000,
    "US$ 7 Million": 7_000_000,
    "$7\u00a0million": 7_000_000,
    "$2.5 millon": 2_500_000,
    "$12,345,678": 12_345_678,
    "$10–12 million": 12_000_000,
    "$10-$12 million": 12_000_000,
    "$3 million (re-release)": 3_000_000,
    "$5 million (1998–1999)": None,
    "$5 million\n(1998–1999)": 5_000_000,
    "$5 million\r(1998–1999)": None,
    "$6[2] million": None,
    "$1.234": 1.234,
    "$1.234.567": None,
    "$1,234 million": None,
    "$1,234,567 million": 1_234,
    "$950": None,
    "$5000": None,
    "$٥ million": None,
    "£4 million": None,
    "": None,
    None: None,
}

DATE_CASES = {
    "March 12, 1999": (1, date(1999, 3, 12)),
    "March\u00a012,\u00a01999": (1, date(1999, 3, 12)),
    "1999-03-12": (2, date(1999, 3, 12)),
    "1999/03/12": (2, date(1999, 3, 12)),
    "1999003012": (2, date(1999, 3, 12)),
    "12 March 1999": (3, date(1999, 3, 1)),
    "March 5, 1999": (4, date(1999, 1, 1)),
    "1999-03-05": (4, date(1999, 1, 1)),
    "march 12, 1999": (4, date(1999, 1, 1)),
    "1998 (festival), March 12, 1999": (4, date(1998, 1, 1)),
    "December 30, 2011": (1, date(2011, 12, 30)),
    "0001": (4, date(1, 1, 1)),
    "February 31, 1999 or 2000": (1, None),
    "1999-13-12": (2, None),
    "May 0000": (3, None),
    "TBA": (None, None),
    None: (None, None),
}

DURATION_CASES = {
    "102 minutes": 102,
    "102\u00a0min": 102,
    "1 hour 42 minutes": 102,
    "1h 42m": 102,
    "2 hours": 120,
    "1 hour, 42 minutes": 60,
    "1.5 hours": 300,
    "95–100 minutes": 100,
    "88 minutes 97 minutes (cut)": 88,
    "90 Minutes": 0,
    "unknown": 0,
    None: None,
}


def test_parses_amounts(spark):
    assert dict(
        zip(AMOUNT_CASES, evaluate(spark, free_text.dollars, AMOUNT_CASES))
    ) == pytest.approx(AMOUNT_CASES)


def test_citation_markers_are_stripped_only_from_budgets(spark):
    assert evaluate(
        spark, budget_dollars, ["$6[2] million", "$6[2]ss million", "$6[a] million"]
    ) == [6e6, 6e6, None]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY"])
def test_date_parsing_is_independent_of_time_zone_and_parser_policy(
    spark, session_settings, zone, policy
):
    session_settings(
        {
            "spark.sql.session.timeZone": zone,
            "spark.sql.legacy.timeParserPolicy": policy,
        }
    )
    actual = zip(
        evaluate(spark, free_text.date_form, DATE_CASES),
        evaluate(spark, free_text.date, DATE_CASES),
    )
    assert dict(zip(DATE_CASES, actual)) == DATE_CASES


def test_parses_durations(spark):
    assert (
        dict(zip(DURATION_CASES, evaluate(spark, free_text.minutes, DURATION_CASES)))
        == DURATION_CASES
    )


def test_extracts_title_ids(spark):
    links = [
        "https://titles.example/tt1234567/",
        "tt12345678",
        "tt123456 tt7654321",
        "TT1234567",
        None,
    ]
    assert evaluate(spark, free_text.title_id, links) == [
        "tt1234567",
        "tt1234567",
        "tt7654321",
        None,
        None,
    ]


def test_parses_values_at_end_of_long_text(spark):
    padding = "word " * 50_000
    assert evaluate(spark, free_text.dollars, [padding + "$2 million"]) == [2e6]
    assert evaluate(spark, free_text.date, [padding + "June 2001"]) == [
        date(2001, 6, 1)
    ]
    assert evaluate(spark, free_text.minutes, [padding + "2 h"]) == [120]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.integers(1_000, 10**14), min_size=20),
    st.lists(st.dates(date(1000, 1, 1)), min_size=20),
)
def test_formatted_values_round_trip(spark, amounts, days):
    assert (
        evaluate(
            spark,
            free_text.dollars,
            [f"about ${amount:,} (est.)" for amount in amounts],
        )
        == amounts
    )
    expected = [day if day.day >= 10 else date(day.year, 1, 1) for day in days]
    assert (
        evaluate(
            spark, free_text.date, [f"{day:%B} {day.day}, {day.year}" for day in days]
        )
        == expected
    )


def test_extracts_shapes_words_and_trigrams(spark):
    assert evaluate(
        spark, patterns.shape, ["$21.5 million", " Été\u00a0\t1999", ""]
    ) == ["$9.9 a", " a 9", ""]
    assert evaluate(spark, patterns.words, ["One, TWO's 3"]) == [
        ["one", "two", "s", "3"]
    ]
    assert evaluate(spark, patterns.trigrams, ["ababa", "ab", "a𠀀𠀁b"]) == [
        ["aba", "bab"],
        [],
        ["a𠀀𠀁", "𠀀𠀁b"],
    ]


def test_replacements_and_escaped_backslashes_are_literal(spark):
    assert evaluate(
        spark, lambda text: patterns.replace(text, r"\\s", r"$1\n"), ["a\\s b"]
    ) == ["a$1\\n b"]


def test_unparseable_values_are_written_to_reject_tables(
    spark, awkward_dir, destination
):
    text_values.normalize_money(spark, awkward_dir, destination)
    text_values.normalize_dates(spark, awkward_dir, destination)
    money_rejects, date_rejects = (
        destination.table(name).read().collect()
        for name in ("money_rejects", "date_rejects")
    )
    assert {row.raw_text for row in money_rejects} == {
        "$1.234.567",
        "true",
        '{"note":"é"}',
    }
    assert {row.raw_text for row in date_rejects} == {"0000", "February 31, 1999"}
