"""Tests for user-defined rules written as column expressions, Python UDFs and pandas UDFs."""

import pandas as pd

from reelmill.operators import rules
from reelmill.queries import user_rules
from tests.awkward_rows import film
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)


def test_applies_udfs_as_record_cell_column_and_row_rules(spark, tmp_path):
    def uppercase_title(record):
        return {"title": (record["title"] or "?").upper()}

    def sum_amounts(revenue: pd.Series, budget: pd.Series) -> pd.Series:
        return revenue + budget

    result_df = user_rules.apply_user_rules(
        spark,
        write_tables(
            tmp_path, catalog_rows=[film(0, 1), film(1, 2, title=None, budget=None)]
        ),
        record_rule=rules.python_rule(uppercase_title, "title STRING"),
        cell_rule=rules.python_rule(len, "INT"),
        column_rule=rules.python_rule(lambda text: len(text or ""), "INT"),
        row_rule=rules.pandas_rule(sum_amounts, "BIGINT"),
    )
    assert collect_sorted_rows(result_df) == [
        (0, "FILM 1", 6, 7, 7, 3, 14),
        (1, "?", 1, 0, 7, 3, 7),
    ]
    assert "BatchEvalPython" not in get_physical_plan(result_df)


def test_rules_leave_their_input_unchanged(spark):
    df = create_df(spark, [(1, 2)], "a INT, b INT")
    assert collect_sorted_rows(
        rules.map_records(df, lambda record: {"a": record["b"], "b": record["a"]})
    ) == [(2, 1)]
    assert collect_sorted_rows(df) == [(1, 2)]


def test_strips_accents_from_titles(spark, tmp_path):
    expected_titles = {
        "Élvür café": "Elvur cafe",
        "한글 ガ": "한글 ガ",
        "": "",
        None: None,
    }
    data_dir = write_tables(
        tmp_path,
        catalog_rows=[
            film(i, i, title=title) for i, title in enumerate(expected_titles)
        ],
    )
    assert {
        title: unaccented
        for _, title, unaccented in collect_sorted_rows(
            user_rules.map_values(spark, data_dir)
        )
    } == expected_titles
