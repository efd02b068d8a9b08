"""Casts from strings and table-level validation."""

from datetime import date, datetime

import pytest

from reelmill.functions import casts
from reelmill.operators.validation import ValidationError
from reelmill.queries import catalog
from reelmill.sources.tables import CATALOG_COLUMNS
from tests.awkward_rows import film
from tests.support import evaluate, collect_sorted_rows, write_tables

INTEGER_CASES = {
    " +7 ": 7,
    "-007": -7,
    str(2**63 - 1): 2**63 - 1,
    str(2**63): None,
    "7.0": None,
    "7\n": None,
    "\t7": None,
}
DECIMAL_CASES = {
    "3e-06": 3e-06,
    " -.5 ": -0.5,
    "5.": 5.0,
    "1,000": None,
    "1d": None,
    "NaN": None,
    "1e999": None,
    ".": None,
}
DATE_CASES = {
    " 2000-02-29 ": date(2000, 2, 29),
    "1900-02-29": None,
    "2000-2-9": None,
    "0000-01-01": None,
    "2000": None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("cast", "cases"),
    [
        (casts.whole_number, INTEGER_CASES),
        (casts.decimal_number, DECIMAL_CASES),
        (casts.iso_date, DATE_CASES),
    ],
)
def test_invalid_strings_cast_to_null_regardless_of_ansi_mode(
    spark, session_settings, ansi, cast, cases
):
    session_settings({"spark.sql.ansi.enabled": ansi})
    cases = {**cases, "": None, None: None}
    assert dict(zip(cases, evaluate(spark, cast, cases))) == cases


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_are_utc_regardless_of_session_time_zone(
    spark, session_settings, zone
):
    session_settings({"spark.sql.session.timeZone": zone})
    timestamps_by_epoch = {
        1_000_000_000: datetime(2001, 9, 9, 1, 46, 40),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        253_402_300_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800: None,
        -(2**63): None,
    }
    assert evaluate(spark, casts.utc_timestamp, timestamps_by_epoch, "BIGINT") == list(
        timestamps_by_epoch.values()
    )
    assert evaluate(spark, casts.utc_date, [-1, 86_399], "BIGINT") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_strict_cleaning_reports_failure_counts_per_column_and_writes_nothing(
    spark, awkward_dir, destination
):
    with pytest.raises(ValidationError, match=r"budget \(3\)") as exc_info:
        catalog.clean_catalog(spark, awkward_dir, destination, strict=True)
    assert exc_info.value.counts == {
        "budget": 3,
        "id": 1,
        "popularity": 2,
        "release_date": 3,
    }
    assert not destination.table("catalog_rejects").exists()
    with pytest.raises(ValidationError):
        catalog.catalog_cast_failures(spark, awkward_dir, strict=True)


def test_lenient_cleaning_stores_rejects_with_their_reason(
    spark, awkward_dir, destination
):
    catalog.clean_catalog(spark, awkward_dir, destination)
    assert dict(
        collect_sorted_rows(
            destination.table("catalog_rejects").read().select("src_order", "reason")
        )
    ) == {
        15: "budget missing, id unreadable, popularity unreadable, release_date unreadable",
        16: "budget unreadable, popularity unreadable, release_date unreadable",
        17: "budget unreadable, release_date unreadable",
        **dict.fromkeys([19, 20, 21], "corrupt adult flag"),
    }


def test_repairs_row_split_by_unquoted_newline(spark, tmp_path, like_a_cluster):
    # A synthetic row, intentionally split to simulate an unquoted newline.
    intact_row = [
        film(0, 1, overview="It waits\n by the tide.").get(name, "x")
        for name in CATALOG_COLUMNS
    ]
    head, tail = (fragment.split("|") for fragment in "|".join(intact_row).split("\n"))
    rows = [(5, *head), (9, *tail), (10, *head), (11, *intact_row), (12, *tail)]
    assert collect_sorted_rows(
        catalog.repair_split_rows(spark, write_tables(tmp_path, catalog_rows=rows))
    ) == [(5, 9, *intact_row)]
