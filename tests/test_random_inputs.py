"""Fuzz tests for readers and text parsing rules, using thousands of synthetic, mostly malformed inputs."""

import csv
import io
import json
import random

import pytest

from reelmill.queries import (
    catalog,
    catalog_sql,
    stored,
    stored_sql,
    text_values,
    text_values_sql,
)
from reelmill.sources import csv_files
from tests.awkward_rows import film
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_numbered_files,
    write_tables,
)

MONEY_FRAGMENTS = [
    "$",
    "$",
    "$1",
    "12",
    ",345",
    ".678",
    ".5",
    " ",
    "\u00a0",
    "\n",
    "-",
    "–",
    "[3]",
    "s",
    "x",
    "X",
]
MONEY_FRAGMENTS += [" million", "Millon", "\u2009BILLION"]
DATE_FRAGMENTS = [
    "May",
    "March ",
    "may ",
    " ",
    "\u00a0",
    "\n",
    "12, ",
    "31, ",
    "1999",
    "0000",
    "-02",
    "-30",
    "/11",
    "0",
]
DURATION_FRAGMENTS = [
    "1",
    "0",
    "42",
    " ",
    "\u00a0",
    "h",
    "hr",
    " hours ",
    "m",
    " minutes",
    "M",
    ".",
    ",",
    "\n",
]
NUMBER_FRAGMENTS = [
    "",
    "1",
    "0",
    "25",
    "9" * 18,
    " ",
    "-",
    "+",
    ".",
    "e",
    "E3",
    "2001",
    "-02",
    "-29",
    "\t",
    "d",
]
FIELD_FRAGMENTS = ["a", "é", " ", ",", '"', '""', "\\", "\n", "\r\n", "NA", "#", "'"]


def generate_random_text(
    rng: random.Random, fragments: list[str], max_fragments: int
) -> str:
    return "".join(rng.choices(fragments, k=rng.randrange(max_fragments + 1)))


@pytest.fixture(scope="module")
def garbled_dir(tmp_path_factory):
    rng = random.Random(11)
    fragments_by_field = {
        "Box office": MONEY_FRAGMENTS,
        "Budget": MONEY_FRAGMENTS,
        "Release date": DATE_FRAGMENTS,
        "Running time": DURATION_FRAGMENTS,
    }
    pages = [
        json.dumps(
            {
                key: generate_random_text(rng, fragments, 8)
                for key, fragments in fragments_by_field.items()
            }
        )
        for _ in range(8_000)
    ]
    typed_columns = (
        "budget",
        "id",
        "popularity",
        "release_date",
        "revenue",
        "vote_count",
    )
    films = [
        film(
            i,
            i,
            **{
                name: generate_random_text(rng, NUMBER_FRAGMENTS, 4)
                for name in typed_columns
            },
        )
        for i in range(5_000)
    ]
    lines = [
        ",".join(
            generate_random_text(rng, NUMBER_FRAGMENTS, 2)
            for _ in range(rng.choice([3, 4, 4]))
        )
        for _ in range(5_000)
    ]
    files = [(i, rng.choice(["\n", "\r\n"]).join(lines[i::10])) for i in range(10)]
    data_dir = tmp_path_factory.mktemp("garbled")
    return write_tables(
        data_dir,
        wiki_records=list(enumerate(pages)),
        catalog_rows=films,
        rating_files=files,
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (text_values.normalize_money, text_values_sql.NORMALIZE_MONEY),
        (text_values.normalize_dates, text_values_sql.NORMALIZE_DATES),
        (text_values.normalize_durations, text_values_sql.NORMALIZE_DURATIONS),
        (text_values.pattern_coverage, text_values_sql.PATTERN_COVERAGE),
        (text_values.unmatched_values, text_values_sql.UNMATCHED_VALUES),
        (text_values.value_shapes, text_values_sql.VALUE_SHAPES),
        (catalog.catalog_cast_failures, catalog_sql.CATALOG_CAST_FAILURES),
        (catalog.cast_lenient, catalog_sql.CAST_LENIENT),
        (stored.merge_rating_counts, stored_sql.MERGE_RATING_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql_on_malformed_text(spark, garbled_dir, job, sql):
    assert_matches_sql(job(spark, garbled_dir), sql, garbled_dir)


def test_csv_round_trip_preserves_random_fields(spark, tmp_path):
    rng = random.Random(12)
    rows = [
        [generate_random_text(rng, FIELD_FRAGMENTS, 4) for _ in range(3)]
        for _ in range(5_000)
    ]
    csv_buffer = io.StringIO(newline="")
    for row in [["a", "b", "c"], *rows]:
        line_buffer = io.StringIO(newline="")
        csv.writer(
            line_buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        csv_buffer.write(
            line_buffer.getvalue().removesuffix("\r\n") + rng.choice(["\n", "\r\n"])
        )
    actual_df = csv_files.read_text_csv(
        spark,
        write_numbered_files(tmp_path, [(1, csv_buffer.getvalue())], "csv"),
        ["a", "b", "c"],
        [""],
    )
    assert_rows_equal(
        actual_df, [(1, *[field or None for field in row]) for row in rows]
    )
