"""Tests that license detection handles any layout, distinguishes licenses by wording, and avoids false positives."""

import textwrap

import pytest

from reelmill.llm.license_templates import (
    BSD_THIRD_CLAUSE,
    BSD_TWO_CLAUSES,
    CUE_PATTERN,
    MIT_TERMS,
    TEMPLATES,
    LicenseTemplate,
)
from reelmill.llm.licenses import LicenseScanner, find_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

STATEMENTS = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(TEMPLATES, CUE_PATTERN)
    return lambda text: scanner.notices(text.encode())


def test_detects_each_template_standalone_and_in_comment(scan):
    for seed, (name, text) in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(text.upper(), 40), "  // ")
        for variant in (
            text,
            f"{generate_text(seed, 400)}\n{comment}\n{generate_text(seed + 99, 400)}",
        ):
            assert [
                (notice.license, notice.missing_words, notice.added_words)
                for notice in scan(variant)
            ] == [(name, [], [])]


def test_detects_adjacent_notices_with_byte_offsets(scan):
    text = f"{generate_text(1, 5000)} " + " ".join(30 * list(STATEMENTS.values()))
    notices = scan(text)
    assert [notice.license for notice in notices] == 30 * list(STATEMENTS)
    assert text.encode()[notices[0].start : notices[0].end] == b"All rights reserved"


def test_fuzzy_match_reports_missing_and_added_words(scan):
    (notice,) = scan(
        MIT_TERMS.replace("sublicense, ", "").replace("any person", "any legal person")
    )
    assert (notice.license, notice.missing_words, notice.added_words) == (
        "MIT",
        [b"sublicense"],
        [b"legal"],
    )
    clause_with_holder = BSD_THIRD_CLAUSE.replace(
        "the copyright holder", "Example Inc."
    ).replace("3.", "*")
    assert [
        notice.license for notice in scan(BSD_TWO_CLAUSES + clause_with_holder)
    ] == ["BSD-3-Clause"]


@pytest.mark.parametrize(
    "text",
    [
        "She lost her driving license under the bridge at MIT.",
        "All seats reserved; rights of way apply.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 1.",
        MIT_TERMS.replace("hereby granted", "hereby not granted"),
    ],
)
def test_rejects_similar_text_with_different_meaning(scan, text):
    assert scan(text) == []


def test_corpus_licenses_agree_with_substring_search(spark, large_dir):
    def normalize_text(text):
        return " ".join(
            "".join(char if char.isalnum() else " " for char in text.lower()).split()
        )

    rows = table_rows(large_dir, "documents", "doc_id", "text")[:3000]
    licenses_by_doc = dict(
        find_licenses(documents(spark, rows)).select("doc_id", "licenses").collect()
    )
    for doc_id, text in rows:
        assert {
            name for name, statement in STATEMENTS.items() if statement in text
        } <= set(licenses_by_doc[doc_id])
        for name in licenses_by_doc[doc_id]:
            assert any(
                normalize_text(template) in normalize_text(text)
                for license_id, template in TEMPLATES
                if license_id == name
            )


def test_handles_edge_cases_custom_templates_and_empty_table(spark):
    custom_templates = [
        LicenseTemplate(
            "House", "For use inside the house only, by permission of the cook."
        )
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, custom_templates[0].text)]),
        "licenses",
    )
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [(None, ["House"])]
    assert_rows_equal(
        find_licenses(docs_df, custom_templates).select("doc_id", "licenses"), expected
    )
    assert find_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="House"):
        find_licenses(docs_df, [LicenseTemplate("House", "Do as you like.")])
