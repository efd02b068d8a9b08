"""Tests for schemaless records and page job output tables. Pages are synthetic, and some are deliberately malformed."""

import json

import pytest
from pyspark.sql import functions as F

from reelmill.functions import json_values
from reelmill.operators import records
from reelmill.operators.records import KeyFilter
from reelmill.queries import pages
from tests.awkward_rows import page
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def parse_json_texts(spark, *texts, keys=None):
    return records.parse_records(
        create_df(spark, enumerate(texts), "place INT, record_json STRING"), keys
    )


@pytest.mark.parametrize("keys", [None, ["k"], ["k", "K"]])
def test_distinguishes_missing_null_list_and_string_values(spark, keys):
    texts = [
        '{"K": 1}',
        '{"k": null}',
        '{"k": []}',
        '{"k": "[1]"}',
        '{"k": 0, "k": [1, null, ["é"], "x"]}',
        '{"k": 1} x',
    ]
    value = records.value_of("k")
    cells_df = parse_json_texts(spark, *texts, keys=keys).select(
        "place",
        json_values.kind(value),
        json_values.items(value),
        json_values.joined_text(value, "|"),
    )
    assert collect_sorted_rows(cells_df) == [
        (0, None, None, None),
        (1, "null", None, None),
        (2, "list", [], ""),
        (3, "string", ["[1]"], "[1]"),
        (4, "list", ["1", '["é"]', "x"], '1|["é"]|x'),
        (5, None, None, None),
    ]


@pytest.mark.parametrize("keys", [None, ["[k]"]])
def test_preserves_raw_json_values(spark, keys):
    values = [
        '{"z":1,"a":2}',
        '{"a":1,"a":{"b":null,"b":"{"}}',
        "2.0",
        "2",
        "-0",
        "1e2",
        "0.12345678901234567890123",
    ]
    values += [
        '[1.50,true,null,"[x]","null",["😀\\\\uD83D\\n"]]',
        '"true"',
        "false",
        '"{}"',
        '"a\\"]"',
        '""',
        "[]",
    ]
    texts = [
        '{ "other": {"a": 1, "a": 2},\n"[k]" : ' + value + " }" for value in values
    ]
    raw_values_df = parse_json_texts(spark, *texts, keys=keys).select(
        "place", json_values.as_json(records.value_of("[k]"))
    )
    assert_rows_equal(raw_values_df, enumerate(values))


@pytest.mark.parametrize("keys", [None, ["k"]])
def test_accepts_same_objects_as_stdlib_json(spark, keys):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = '{"k": [1.5, "a", {"b": null}], "c": true}'
    texts = [
        valid_json + suffix
        for suffix in ("", " ", ',"x":1', ",{}", '],"x":[{}', "]}", ",null", "}", ",")
    ] + ["{1: 2}"]
    texts += [
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for replacement in ("", *'"0,:]}x')
    ]
    actual_df = parse_json_texts(spark, *texts, keys=keys).select(
        "place", F.isnotnull("record")
    )
    assert_rows_equal(actual_df, enumerate(map(is_object, texts)))


def test_key_filter_supports_all_of_any_of_and_none_of(spark):
    texts = ['{"a": null, "b": 1}', '{"a": 1}', '{"a": 1, "b": 1, "c": null}', "{}"]

    def get_matching_indices(key_filter):
        return [
            index
            for (index,) in collect_sorted_rows(
                parse_json_texts(spark, *texts)
                .filter(key_filter.accepts())
                .select("place")
            )
        ]

    assert get_matching_indices(KeyFilter(all_of=("a", "b"), none_of=("c",))) == [0]
    assert get_matching_indices(KeyFilter(any_of=("b", "c"))) == [0, 2]
    assert get_matching_indices(KeyFilter()) == [0, 1, 2, 3]


def test_uses_highest_priority_alias_even_when_null(spark):
    texts = [
        '{"name": 1, "old": 2, "older": 3}',
        '{"older": 3, "old": null, "other": 4}',
        "{}",
    ]
    merged_df = records.merge_aliases(
        parse_json_texts(spark, *texts), {"name": ["old", "older"]}
    )
    cells_df = records.all_cells(merged_df).select(
        "place", "field", json_values.as_json(F.col("value"))
    )
    assert collect_sorted_rows(cells_df) == [
        (0, "name", "2"),
        (1, "name", "null"),
        (1, "other", "4"),
    ]


def test_colliding_keys_get_unique_column_names():
    keys = [
        "Budget",
        "budget",
        "budget ",
        "Budget 2",
        "No. of [parts]",
        "片名",
        "",
        "3D",
        "src_order",
    ]
    assert list(records.build_column_names(keys, taken=["src_order"]).values()) == [
        "budget",
        "budget_2",
        "budget_3",
        "budget_2_2",
        "no_of_parts",
        "key",
        "key_2",
        "key_3d",
        "src_order_2",
    ]


def test_pivot_keys_are_unlimited_unless_max_width_is_set(spark):
    assert (
        len(
            records.collect_pivot_keys(
                spark.range(10_001).select(F.col("id").cast("string").alias("field"))
            )
        )
        == 10_001
    )
    with pytest.raises(ValueError, match="more than 2 keys"):
        records.collect_pivot_keys(
            records.all_cells(parse_json_texts(spark, '{"a": 1, "b": 2, "c": 3}')),
            max_width=2,
        )


def test_wide_table_keeps_every_record_and_stores_column_mapping(
    spark, tmp_path, destination
):
    data_dir = write_tables(
        tmp_path,
        wiki_records=[(1, '{"A": "x", "a": []}'), (2, "{}"), (3, '{"b.c": null}')],
    )
    pages.records_to_table(spark, data_dir, destination)
    wide_df = destination.table("wide_pages").read()
    assert wide_df.columns == ["src_order", "a", "a_2", "b_c"]
    assert collect_sorted_rows(wide_df) == [
        (1, ["x"], [], None),
        (2, None, None, None),
        (3, None, None, None),
    ]
    assert collect_sorted_rows(destination.table("wide_page_columns").read()) == [
        ("A", "a"),
        ("a", "a_2"),
        ("b.c", "b_c"),
    ]


@pytest.fixture
def ten_films(tmp_path):
    extra_fields = [
        {"Rare": "x", "Common": "y", "French": "Un", "Budget": "$950"},
        {"Common": ["z"], "Rare": None},
    ]
    films = [page(i, **(extra_fields[i] if i < 2 else {})) for i in range(10)]
    return write_tables(tmp_path, wiki_records=list(enumerate(map(json.dumps, films))))


def test_drops_column_exactly_at_null_threshold(spark, ten_films, destination):
    pages.drop_sparse_columns(spark, ten_films, destination)
    dense_df = destination.table("dense_infoboxes").read()
    assert dense_df.columns == [
        "src_order",
        "imdb_id",
        "common",
        "director",
        "imdb_link",
        "title",
        "url",
        "year",
    ]
    assert dense_df.count() == 10
    pages.drop_sparse_columns(spark, ten_films, destination, null_share=0.95)
    assert {"rare", "alt_titles", "budget"} <= set(
        destination.table("dense_infoboxes").read().columns
    )


def test_clean_wiki_stores_alt_titles_extra_keys_and_rejects(
    spark, ten_films, destination
):
    pages.clean_wiki(spark, ten_films, destination)
    films_df = destination.table("infobox_films").read()
    assert films_df.columns[-3:] == ["alt_titles", "common", "year"]
    assert dict(films_df.select("src_order", "alt_titles").collect()) == {
        **dict.fromkeys(range(10)),
        0: {"French": ["Un"]},
    }
    assert collect_sorted_rows(destination.table("infobox_rejects").read()) == [
        (0, "tt0000000", "Budget", "$950")
    ]
