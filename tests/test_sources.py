"""Reading JSON and CSV files."""

import bz2
import csv
import gzip
import io
import json
import random
from itertools import permutations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reelmill.plans import intake
from reelmill.queries.shared_sql import RATING_LINES_CTES
from reelmill.sources import csv_files, deliveries, json_files
from reelmill.sources.tables import CATALOG_COLUMNS, RATING_FIELDS, RATING_HEADER
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    measure_bytes_read,
    read_delivered_files,
    evaluate,
    write_numbered_files,
    get_physical_plan,
    collect_sorted_rows,
)

parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["sample_dir", "awkward_dir", "empty_dir"]
)

# Two small exports in different column orders, with a duplicate row and an all-null row.
STANDARD_CSV = b"userId,movieId,rating,timestamp\n1,2,3.0,4\n1,2,3.0,4\n,,,\n"
STANDARD_ROWS = [(1, 2, 3.0, 4), (1, 2, 3.0, 4), (None, None, None, None)]
REVERSED_CSV = b"timestamp,rating,movieId,userId\n8,7.0,,5\n"
REVERSED_ROWS = [(5, None, 7.0, 8)]


def _read_ratings(spark, folder, files: dict[str, bytes]):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return csv_files.read_typed_export(
        spark, str(folder), RATING_FIELDS, RATING_HEADER
    ).drop(*csv_files.FILE_SPLIT_COLUMNS)


def _elements(text: str) -> list | None:
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


@parametrize_datasets
def test_json_reader_matches_standard_library(request, tmp_path, destination, dataset):
    files = read_delivered_files(request.getfixturevalue(dataset), "wiki_files")
    expected, expected_rejects = [], []
    for file_no, text in files:
        elements = _elements(text)
        if elements is None:
            expected_rejects.append((file_no, 0, "unreadable_file"))
        for record_no, record in enumerate(elements or []):
            if isinstance(record, dict):
                value_types = [type(value) for value in record.values()]
                title = (
                    record["title"] if isinstance(record.get("title"), str) else None
                )
                expected.append(
                    (
                        file_no,
                        record_no,
                        len(value_types),
                        value_types.count(type(None)),
                        value_types.count(list),
                        title,
                        record,
                    )
                )
            else:
                expected_rejects.append((file_no, record_no, "not_an_object"))

    actual = collect_sorted_rows(
        intake.ingest_pages(
            write_numbered_files(tmp_path / "in", files, "json"), destination
        )
    )
    assert_rows_equal([(*row[:-1], json.loads(row[-1])) for row in actual], expected)
    assert_rows_equal(
        destination.table("page_rejects")
        .read()
        .select("file_no", "record_no", "problem"),
        expected_rejects,
    )


@parametrize_datasets
def test_text_csv_reader_matches_standard_library(request, spark, tmp_path, dataset):
    files = read_delivered_files(request.getfixturevalue(dataset), "catalog_files")
    num_columns = len(CATALOG_COLUMNS)
    expected = [
        (
            file_no,
            *[
                None if field in csv_files.NULL_MARKERS else field
                for field in (row + [""] * num_columns)[:num_columns]
            ],
        )
        for file_no, text in files
        for row in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    ]
    assert_rows_equal(
        csv_files.read_text_csv(
            spark, write_numbered_files(tmp_path, files, "csv"), CATALOG_COLUMNS
        ),
        expected,
    )


def test_line_endings_and_control_characters_in_fields_are_preserved(spark, tmp_path):
    rng = random.Random(0)
    values = [
        "x\r",
        "\r",
        "\0",
        "a\r\nb",
        "\n",
        "\r\n",
        'say "hi"',
        " ",
        "plain",
        "a,b",
    ]
    rows = [(str(index), *rng.choices(values, k=2)) for index in range(400)]

    def format_csv_line(row) -> str:
        fields = [
            (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set('\r\n",')
                else value
            )
            for value in row
        ]
        return ",".join(fields) + rng.choice(["\n", "\r\n"])

    folder = write_numbered_files(
        tmp_path, [(1, "a,b,c\n" + "".join(map(format_csv_line, rows)))], "csv"
    )
    assert_rows_equal(
        csv_files.read_text_csv(spark, folder, ["a", "b", "c"]).drop("file_no"), rows
    )


def test_json_numbers_preserve_precision(tmp_path, destination):
    record = '{"z":0.12345678901234567890123,"a":[2.0,{"k":1,"k":1E400}],"title":"😀 \\\\uD83D"}'
    pages = intake.ingest_pages(
        write_numbered_files(tmp_path / "in", [(1, f"[ {record} ]")], "json"),
        destination,
    )
    assert collect_sorted_rows(pages.select("key_count", "title", "record_json")) == [
        (3, "😀 \\uD83D", record)
    ]


def test_chunked_array_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, session_settings
):
    edge_cases = [
        {"a": '}"}\\', "b": {"c": [{}, "]"]}},
        "}",
        [{}],
        7,
        {"d": '{[\\"'},
        {},
    ]
    # The last five files are intentionally malformed.
    texts = [
        json.dumps(9 * edge_cases, indent=1),
        json.dumps([{}] * 6),
        "[]",
        "[1, 2]",
        "[{},{}]}",
        "[{},{},{}{}]",
    ]
    texts += [
        json.dumps(9 * edge_cases)[:-1],
        json.dumps(edge_cases) * 2,
        '{"a": {}, "b": {}, "c": {}, "d": {}}',
    ]
    folder = write_numbered_files(tmp_path, enumerate(texts), "json")
    select_exprs = (
        "file_path",
        "record_no",
        "problem",
        "if(problem <=> 'unreadable_file', NULL, record_json)",
    )
    expected = collect_sorted_rows(
        json_files.read_arrays(spark, folder, 10_000).selectExpr(*select_exprs)
    )

    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    monkeypatch.setattr(json_files, "WHOLE_FILE_BYTES", 1)
    monkeypatch.setattr(json_files, "ELEMENTS_PER_CHUNK", 3)
    assert_rows_equal(
        json_files.read_arrays(spark, folder, 10_000).selectExpr(*select_exprs),
        expected,
    )


def test_null_markers_are_configurable(spark, tmp_path):
    folder = write_numbered_files(
        tmp_path, [(1, '\ufeffa,b.c,d,e\r\nNA,"",,-\r\n')], "csv"
    )
    header = ["a", "b.c", "d", "e"]
    assert collect_sorted_rows(
        csv_files.read_text_export(spark, folder, ["e", "a"], []).select("e", "a")
    ) == [("-", "NA")]
    assert collect_sorted_rows(
        csv_files.read_text_csv(spark, folder, header, ["-"])
    ) == [(1, "NA", "", None, None)]
    assert collect_sorted_rows(csv_files.read_text_csv(spark, folder, header, [])) == [
        (1, "NA", "", None, "-")
    ]


def test_column_orders_share_a_scan_and_no_file_is_read_twice(spark, tmp_path):
    headers = [*permutations("abc"), *permutations("abcd")]
    texts = [
        ",".join(header)
        + "\n"
        + (",".join(100 * name for name in header) + "\n") * 2_000
        for header in headers
    ]
    df = csv_files.read_text_export(
        spark, write_numbered_files(tmp_path, enumerate(texts), "csv"), ["c", "a"]
    )
    assert get_physical_plan(df).count("FileScan csv") == 2
    counts = df.groupBy("c", "a").count()
    expected = [(100 * "c", 100 * "a", 2_000 * len(headers))]
    assert measure_bytes_read(
        spark, lambda: assert_rows_equal(counts, expected)
    ) < 1.1 * sum(map(len, texts))


def test_irregular_rows_are_parsed_with_per_file_headers(spark, tmp_path):
    # Synthetic short, long, blank and duplicate rows.
    body = '1,2,3\r\n1,2,3\n4\r\n\r\n,,\nNA,5,""\n"x\ny",6,"z\r"\r\n7,8,9,10,11\n'
    texts = [f"a,b,c\r\n{body}", f"c,b,a\n{body}", f"note,a,b,c\n{body}", "b,a,c\n", ""]
    df = csv_files.read_text_export(
        spark, write_numbered_files(tmp_path, enumerate(texts), "csv"), ["a", "c"]
    )
    standard_rows = [
        ("1", "3"),
        ("1", "3"),
        ("4", None),
        (None, None),
        (None, None),
        ("x\ny", "z\r"),
        ("7", "9"),
    ]
    extra_column_rows = [
        ("2", None),
        ("2", None),
        (None, None),
        (None, None),
        ("5", None),
        ("6", None),
        ("8", "10"),
    ]
    assert_rows_equal(
        df.select("a", "c"),
        [*standard_rows, *[row[::-1] for row in standard_rows], *extra_column_rows],
    )


@parametrize_datasets
def test_rating_files_split_into_valid_and_rejected_rows(
    request, tmp_path, destination, dataset
):
    data_dir = request.getfixturevalue(dataset)
    valid_df = intake.ingest_ratings(
        write_numbered_files(
            tmp_path / "in", read_delivered_files(data_dir, "rating_files"), "csv"
        ),
        destination,
    )
    assert_matches_sql(
        valid_df,
        f"WITH {RATING_LINES_CTES} SELECT * EXCLUDE (is_good) FROM rating_lines WHERE is_good",
        data_dir,
    )
    rejected_df = destination.table("rating_rejects").read().select("file_no")
    assert_matches_sql(
        rejected_df,
        f"WITH {RATING_LINES_CTES} SELECT file_no FROM rating_lines WHERE NOT is_good",
        data_dir,
    )


def test_large_export_is_partitioned_and_fails_on_malformed_record(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "2000"})
    path = tmp_path / "ratings.csv"
    path.write_text(
        "userId,movieId,rating,timestamp\n"
        + "".join(f"{user_id},1,2.5,\n" for user_id in range(1_000))
    )
    df = csv_files.read_typed_export(
        spark, str(path), RATING_FIELDS, RATING_HEADER
    ).drop(*csv_files.FILE_SPLIT_COLUMNS)
    assert df.rdd.getNumPartitions() > 4
    assert_rows_equal(df, [(user_id, 1, 2.5, None) for user_id in range(1_000)])

    # Intentionally malformed.
    path.write_text("userId,movieId,rating,timestamp\n1,2,four,3\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        csv_files.read_typed_export(
            spark, str(path), RATING_FIELDS, RATING_HEADER
        ).collect()


def test_header_detection_avoids_full_scan(spark, tmp_path):
    content = STANDARD_CSV + b"1,2,3.0,4\n" * 200_000
    (tmp_path / "ratings.csv").write_bytes(content)
    assert (
        0
        < measure_bytes_read(spark, lambda: _read_ratings(spark, tmp_path, {}))
        < len(content) / 10
    )
    assert (
        measure_bytes_read(
            spark, lambda: csv_files.read_text_export(spark, str(tmp_path), ["rating"])
        )
        < len(content) / 10
    )


def test_header_detection_handles_compressed_and_irregular_files(spark, tmp_path):
    bom = "\ufeff".encode()
    empty_files = {
        "empty.csv": b"",
        "empty.csv.gz": b"",
        "empty.csv.bz2": b"",
        "nothing.csv.gz": gzip.compress(b""),
        "blank.csv": bom + b"\n\r\n",
    }
    assert_rows_equal(_read_ratings(spark, tmp_path, empty_files), [])
    files = {
        "header.csv": b"rating,userId,movieId,timestamp",
        "usual.csv.gz": gzip.compress(STANDARD_CSV),
        "marked.csv": bom + STANDARD_CSV,
        "cr.csv": STANDARD_CSV.replace(b"\n", b"\r"),
        "reversed.csv.bz2": bz2.compress(REVERSED_CSV),
        "late.csv": bom + b"\n\r\n" + REVERSED_CSV,
        "crlf.csv": REVERSED_CSV.replace(b"\n", b"\r\n"),
    }
    assert_rows_equal(
        _read_ratings(spark, tmp_path, files), 3 * (STANDARD_ROWS + REVERSED_ROWS)
    )


def test_reads_files_with_special_characters_in_names(spark, tmp_path):
    names = [
        f"{name} {index}"
        for name in ("100%", "%20", "[1]{a,b}*", "?#+&=", "é日本", "a\\b")
        for index in range(6)
    ]
    files = {f"{name} a.csv": STANDARD_CSV for name in names} | {
        f"{name} b.csv": REVERSED_CSV for name in names
    }
    assert_rows_equal(
        _read_ratings(spark, tmp_path, files),
        len(names) * (STANDARD_ROWS + REVERSED_ROWS),
    )


def test_corrupt_file_is_named_in_error_unless_ignore_corrupt_files_is_set(
    spark, tmp_path, session_settings
):
    # The second file is synthetic and intentionally corrupt.
    files = {"good.csv": STANDARD_CSV, "broken.csv.gz": b"not compressed"}
    with pytest.raises((PySparkException, Py4JJavaError), match="broken.csv.gz"):
        _read_ratings(spark, tmp_path, files)
    session_settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    assert_rows_equal(_read_ratings(spark, tmp_path, files), STANDARD_ROWS)


def test_extracts_file_number_from_name(spark):
    names = [
        "ratings_000017.csv",
        "2025-03.json",
        "x_-0004.csv",
        "part2_5.tar.gz",
        "latest.csv",
    ]
    assert evaluate(spark, deliveries.file_number, names) == [17, 3, -4, 5, None]
