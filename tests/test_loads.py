"""End-to-end tests for the warehouse and rating loads, from source files to destination tables."""

import csv
import datetime
import json
import re
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from reelmill import cli
from reelmill.operators.validation import ValidationError
from reelmill.plans import rating_loads, warehouse
from reelmill.queries import films_sql, stored_sql
from reelmill.queries.shared_sql import RATED_AT
from reelmill.scratch import checkpoint
from reelmill.sinks.table import TableExistsError
from reelmill.sources.csv_files import HeaderError
from reelmill.sources.tables import CATALOG_COLUMNS, read_table
from tests.awkward_rows import (
    CATALOG_ROWS,
    RATING_FILES,
    RATINGS,
    RATINGS_HEADER,
    film,
    page,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    measure_bytes_read,
    write_numbered_files,
    get_physical_plan,
    run_duckdb_query,
    collect_sorted_rows,
    write_tables,
)

LOADED_RATINGS = (
    f"SELECT user_id, movie_id, rating, {RATED_AT} AS rated_at FROM ratings"
)
# Synthetic pages; six films are duplicated under a different URL.
PAGES = [
    page(
        i % 14, url=f"https://wiki.example/{i}", Budget="$2 million" if i % 2 else "n/a"
    )
    for i in range(20)
]
# SQL databases reject NaN and infinite values.
FINITE_RATINGS = [row for row in RATINGS if row[2] != 31]


def write_csv(path, header, rows) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows([header, *rows])
    return str(path)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "wiki_records": list(enumerate(map(json.dumps, PAGES))),
        "catalog_rows": CATALOG_ROWS,
        "ratings": FINITE_RATINGS,
    }
    return write_tables(tmp_path_factory.mktemp("landed"), **tables)


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    """Write the `data_dir` records as source files. The catalog has an extra column and a different column order."""
    source_dir = tmp_path_factory.mktemp("sources")
    # The last file is intentionally truncated.
    json_files = [
        (0, json.dumps(PAGES[:9])),
        (1, json.dumps([7, *PAGES[9:]], indent=1)),
        (2, '[{"cut'),
    ]
    header = ["homepage", *reversed(CATALOG_COLUMNS)]
    return (
        write_numbered_files(source_dir / "pages", json_files, "json"),
        write_csv(
            source_dir / "catalog.csv",
            header,
            [[row.get(name) for name in header] for row in CATALOG_ROWS],
        ),
        write_csv(
            source_dir / "ratings.csv",
            RATINGS_HEADER.split(","),
            [row[1:] for row in FINITE_RATINGS],
        ),
    )


def test_interrupted_load_resumes_and_completed_load_rejects_rerun(
    spark, paths, data_dir, destination, stop_before_publishing
):
    destination.table("ratings").create(spark.range(5))
    stop_before_publishing("movies")
    with pytest.raises(InterruptedError):
        warehouse.load_warehouse(*paths, destination, missing_marks=())
    reports = warehouse.load_warehouse(*paths, destination, missing_marks=())
    assert [report.table for report in reports if not report.skipped] == ["movies"]
    with pytest.raises(TableExistsError):
        warehouse.load_warehouse(*paths, destination, missing_marks=())

    expected = {
        "movies": films_sql.BUILD_MOVIES,
        "ratings": LOADED_RATINGS,
        "movies_with_ratings": films_sql.MOVIES_WITH_RATINGS,
    }
    for name, sql in expected.items():
        assert_matches_sql(destination.table(name).read(), sql, data_dir)
    reject_counts = {
        name: destination.table(f"{name}_rejects").read().count()
        for name in ("page", "infobox", "catalog")
    }
    assert reject_counts == {"page": 2, "infobox": 7, "catalog": 6}


def test_loads_json_lines_pages_split_across_partitions(
    paths, data_dir, destination, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "1500"})
    jsonl_path = tmp_path / "pages.jsonl"
    # The last three lines are intentionally malformed.
    jsonl_path.write_text(
        "\n".join([*map(json.dumps, PAGES), "", "[{}]", "7", '{"cut'])
    )
    warehouse.load_warehouse(
        str(jsonl_path), *paths[1:], destination, json_lines=True, missing_marks=()
    )
    assert_matches_sql(
        destination.table("movies").read(), films_sql.BUILD_MOVIES, data_dir
    )
    assert_rows_equal(
        destination.table("page_rejects").read().select("raw_text"),
        [("[{}]",), ("7",), ('{"cut',)],
    )


def test_pages_are_deduplicated_before_parsing_fields(
    paths, destination, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(warehouse, "checkpoint", capture_plan_and_checkpoint)
    # Synthetic pages: two films scraped twice, two pages without a title ID, and an empty page.
    budgets = [(1, "unknown"), (1, "$2 million"), (2, None), (2, "secret")]
    pages = [page(film_id, Budget=text) for film_id, text in budgets]
    pages += [
        {**page(3, Budget=text), "imdb_link": "no id"} for text in ("small", "large")
    ]
    warehouse.load_warehouse(
        write_numbered_files(tmp_path / "in", [(0, json.dumps([*pages, {}]))], "json"),
        *paths[1:],
        destination,
    )

    rejects = destination.table("infobox_rejects").read().filter("field = 'Budget'")
    assert_rows_equal(
        rejects.select("src_order.record_no", "raw_text"),
        [(0, "unknown"), (4, "small")],
    )
    after_shuffle, before_shuffle = plans[-1].split("Exchange hashpartitioning(imdb_id")
    assert "AS running_time" in after_shuffle and "running_time" not in before_shuffle


def test_loads_warehouse_into_database(paths, data_dir, database):
    warehouse.load_warehouse(*paths, database, missing_marks=())
    assert_matches_sql(
        database.table("movies").read(), stored_sql.LOAD_MOVIES_TABLE, data_dir
    )
    rated_movies = run_duckdb_query(data_dir, films_sql.MOVIES_WITH_RATINGS)
    film_count = len({row[1] for row in rated_movies} - {None})
    assert collect_sorted_rows(warehouse.summarize_warehouse(database)) == [
        ("movies", len(rated_movies), film_count, None),
        (
            "movies_with_ratings",
            len(rated_movies),
            film_count,
            sum(count or 0 for row in rated_movies for count in row[-10:]),
        ),
        *run_duckdb_query(
            data_dir,
            "SELECT 'ratings', count(*), count(DISTINCT movie_id), count(rating) FROM ratings",
        ),
    ]


def test_load_writes_nothing_on_invalid_input_or_table_conflict(
    spark, paths, destination, tmp_path
):
    with pytest.raises(ValidationError):
        warehouse.load_warehouse(*paths, destination, strict=True)
    with pytest.raises(ValueError, match="lacks the columns adult"):
        warehouse.load_warehouse(paths[0], paths[2], paths[2], destination)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.load_warehouse(
            paths[0], paths[1], str(tmp_path / "absent.csv"), destination
        )
    assert not list(tmp_path.iterdir())

    destination.table("movies_with_ratings").create(spark.range(1))
    with pytest.raises(TableExistsError):
        warehouse.load_warehouse(*paths, destination)
    assert not destination.table("ratings").exists()


def test_overwrite_load_retains_all_batches(paths, data_dir, destination):
    for batch_rows in (100, 7_000):
        assert rating_loads.load_ratings(
            paths[2], replace(destination, batch_rows=batch_rows)
        ).rows == len(FINITE_RATINGS)
        assert_matches_sql(
            destination.table("ratings").read(), LOADED_RATINGS, data_dir
        )


def test_overwrite_load_scans_source_file_once(tmp_path, destination, session_settings):
    session_settings({"spark.sql.files.maxPartitionBytes": "2m"})
    rows = [
        (1, 2, 3.5, 86_400),
        (None, None, None, None),
        (1, 2, 9.0, 10**12),
    ] * 100_000
    path = write_csv(tmp_path / "ratings.csv", RATINGS_HEADER.split(","), rows)
    size = (tmp_path / "ratings.csv").stat().st_size
    assert (
        size
        <= measure_bytes_read(
            destination.spark, lambda: rating_loads.load_ratings(path, destination)
        )
        < 1.2 * size
    )

    stored = destination.table("ratings").read()
    expected = [
        (1, 2, 3.5, datetime.datetime(1970, 1, 2)),
        (None, None, None, None),
        (1, 2, 9.0, None),
    ]
    assert_rows_equal(
        stored.groupBy(*stored.columns).count(), [(*row, 100_000) for row in expected]
    )


def test_csv_columns_are_resolved_per_file_header(tmp_path, destination):
    rows = [
        film(i, i, budget="111", revenue="999", title="NA" if i else "Two\nlines")
        for i in range(3)
    ]
    rating = {
        "userId": 5,
        "rating": 4.0,
        "timestamp": 86_400,
        "note": 'a "quoted", note',
    }
    for name, default_header in {
        "catalog": list(CATALOG_COLUMNS),
        "ratings": RATINGS_HEADER.split(","),
    }.items():
        (tmp_path / name).mkdir()
        for i, header in enumerate(
            [default_header, default_header[::-1], ["note", *default_header]]
        ):
            values = rows[i] if name == "catalog" else {**rating, "movieId": i}
            write_csv(
                tmp_path / name / f"it's part {i}.csv",
                header,
                [[values.get(column) for column in header]],
            )
    source_dirs = str(tmp_path / "catalog"), str(tmp_path / "ratings")

    warehouse.load_exports(*source_dirs, destination)
    summary = warehouse.summarize_exports(destination).drop(
        "imdb_id", "runtime", "release_date"
    )
    measures = 111, 999.0, 1, 1, 4.0, datetime.datetime(1970, 1, 2)
    assert_rows_equal(
        summary,
        [(0, "Two\nlines", *measures), (1, None, *measures), (2, None, *measures)],
    )

    write_csv(
        tmp_path / "ratings" / "late.csv",
        ["userId", "MovieId", "rating", "timestamp"],
        [],
    )
    with pytest.raises(HeaderError, match="late.csv lacks the columns movieId"):
        warehouse.load_exports(
            *source_dirs, replace(destination, address=str(tmp_path / "refused"))
        )
    assert not (tmp_path / "refused").exists()


def test_rating_count_and_mean_share_one_count_aggregate(tmp_path, destination):
    films = [film(i, film_id) for i, film_id in enumerate([1, 1, 2, 3])] + [
        {**film(4, 4), "id": None}
    ]
    # Synthetic ratings: a duplicate, a null user ID, a null film ID, and two invalid values (null and out of range).
    ratings = 2 * [(7, 1, 4.0, 0)] + [
        (None, 1, 0.5, None),
        (7, None, 3.0, 9),
        (8, 1, None, 9),
        (8, 2, 6.0, 9),
    ]
    warehouse.load_exports(
        write_csv(
            tmp_path / "catalog.csv",
            CATALOG_COLUMNS,
            [map(row.get, CATALOG_COLUMNS) for row in films],
        ),
        write_csv(tmp_path / "ratings.csv", RATINGS_HEADER.split(","), ratings),
        destination,
    )
    summary = warehouse.summarize_exports(destination).select(
        "id", "rating_count", "rater_count", "mean_rating"
    )
    partial_aggregates = re.findall(
        r"functions=\[(partial_.*?)\]", get_physical_plan(summary)
    )
    assert [
        re.findall(r"partial_(\w+)", functions) for functions in partial_aggregates
    ] == [["count", "sum"]]
    assert collect_sorted_rows(summary) == [(1, 3, 1, 8.5 / 3)] * 2 + [
        (film_id, 0, 0, None) for film_id in (2, 3, None)
    ]


def test_interrupted_load_restarts_when_source_file_changes(
    paths, tmp_path, destination, stop_before_publishing
):
    ratings_path = write_csv(
        tmp_path / "ratings.csv", RATINGS_HEADER.split(","), [(1, 1, 1.0, 5)]
    )
    stop_before_publishing("movies_with_ratings")
    with pytest.raises(InterruptedError):
        warehouse.load_warehouse(*paths[:2], ratings_path, destination)
    write_csv(tmp_path / "ratings.csv", RATINGS_HEADER.split(","), [(2, 1, 5.0, 5)] * 5)
    warehouse.load_warehouse(*paths[:2], ratings_path, destination)
    assert_rows_equal(destination.table("ratings").read().select("user_id"), [(2,)] * 5)
    counts = destination.table("movies_with_ratings").read().filter("kaggle_id = 1")
    assert_rows_equal(
        counts.select("`rating_1.0`", "`rating_5.0`").distinct(), [(None, 5)]
    )


def test_appends_file_in_resumable_chunks(
    paths, tmp_path, destination, stop_before_publishing, session_settings
):
    header = RATINGS_HEADER.split(",")
    warehouse.load_warehouse(
        *paths[:2],
        write_csv(tmp_path / "first.csv", header, [(1, 10, 3.0, 0)]),
        destination,
    )
    export_path = write_csv(
        tmp_path / "export.csv", header, [(i, 10 + i % 2, 4.0, i) for i in range(250)]
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "700"})
    stop_before_publishing("ratings", write_no=2)
    with pytest.raises(InterruptedError):
        warehouse.append_ratings(export_path, destination, piece_rows=100)
    chunks = warehouse.append_ratings(export_path, destination, piece_rows=7)
    assert [(*chunk[:3], chunk.skipped) for chunk in chunks] == [
        (1, 1, 100, True),
        (2, 101, 200, False),
        (3, 201, 250, False),
    ]
    assert 0 < chunks[1].elapsed_seconds < chunks[2].elapsed_seconds

    expected = [
        (0, 1, 0, 1, 0),
        (1, 100, 1, 2, 99),
        (2, 100, 101, 2, 199),
        (3, 50, 201, 2, 249),
    ]
    epoch = datetime.datetime(1970, 1, 1)
    expected = [
        (*row, epoch + datetime.timedelta(seconds=last_timestamp), 126)
        for *row, last_timestamp in expected
    ]
    assert_rows_equal(warehouse.summarize_batches(destination), expected)

    assert all(
        chunk.skipped for chunk in rating_loads.append_export(export_path, destination)
    )
    write_csv(tmp_path / "export.csv", header, [(1, 10, 2.0, 0)])
    rating_loads.append_export(export_path, destination)
    assert destination.table("ratings").read().count() == 252


def test_appends_export_to_database_idempotently(paths, database):
    assert len(rating_loads.append_export(paths[2], database, piece_rows=400)) == 2
    assert [
        chunk.skipped for chunk in rating_loads.append_export(paths[2], database)
    ] == [True, True]
    assert database.table("ratings").read().count() == len(FINITE_RATINGS)


def test_batches_are_consecutive_despite_gaps_and_interruptions(
    spark, data_dir, destination, like_a_cluster, stop_before_publishing
):
    ratings = read_table(spark, data_dir, "ratings")
    destination = replace(destination, batch_rows=100)
    stop_before_publishing("batched_ratings", write_no=4)
    with pytest.raises(InterruptedError):
        rating_loads.load_in_batches(ratings, destination)
    for _ in range(2):
        audit = rating_loads.load_in_batches(ratings, destination)
        assert (
            audit.filter("elapsed_seconds > 0")
            .select("elapsed_seconds")
            .distinct()
            .count()
            == 8
        )
        assert_matches_sql(
            audit.drop("elapsed_seconds"),
            stored_sql.LOAD_AUDIT.replace("1000000", "100"),
            data_dir,
        )


def test_files_with_duplicate_or_missing_numbers_are_audited_separately(
    tmp_path, destination
):
    (tmp_path / "in").mkdir()
    for name, row_count in {
        "2024-03.csv": 1,
        "2025-03.csv": 2,
        "latest one.csv": 3,
        "no lines.csv": 0,
    }.items():
        (tmp_path / "in" / name).write_text(
            f"{RATINGS_HEADER}\n" * bool(row_count) + "1,2,3.0,4\n" * row_count
        )
    audit = rating_loads.append_deliveries(str(tmp_path / "in"), destination)
    assert_rows_equal(
        audit.select("file_no", "rows_loaded", "rows_after"),
        [(None, 3, 3), (None, 0, 3), (3, 1, 4), (3, 2, 6)],
    )


def test_delivered_files_are_loaded_exactly_once_across_interruptions_and_reruns(
    tmp_path, destination, stop_before_publishing
):
    source_dir = write_numbered_files(tmp_path / "in", RATING_FILES[:4], "csv")
    stop_before_publishing("rating_audit", write_no=2)
    with pytest.raises(Exception, match="stopped by the test"):
        rating_loads.append_deliveries(source_dir, destination, files_per_write=2)
    write_numbered_files(tmp_path / "in", RATING_FILES[4:], "csv")
    expected = [
        (-3, 1, 0, 0, 1),
        (1, 2, 6, 1, 3),
        (5, 4, 0, 3, 7),
        (7, 1, 5, 7, 8),
        (8, 0, 0, 8, 8),
        (10, 0, 0, 8, 8),
        (11, 1, 1, 8, 9),
    ]
    for _ in range(2):
        assert_rows_equal(
            rating_loads.append_deliveries(source_dir, destination).drop("file_path"),
            expected,
        )
        assert destination.table("ratings").read().count() == 9
        assert destination.table("rating_rejects").read().count() == 12


def test_command_line(spark, paths, data_dir, destination, capsys):
    cli.main(["load", *paths, "--to", destination.address])
    assert f"ratings: {len(FINITE_RATINGS)} rows" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="earlier load"):
        cli.main(["load", *paths, "--to", destination.address])
    cli.main(
        ["append-export", paths[2], "--piece-rows", "500", "--to", destination.address]
    )
    assert (
        f"piece 2: rows 501 to {len(FINITE_RATINGS)} stored after"
        in capsys.readouterr().out
    )
    cli.main(["run", "clean_catalog", data_dir, "--to", destination.address])
    assert destination.table("clean_catalog").read().count() == 17
    cli.main(["jobs"])
    assert "movies_with_ratings" in capsys.readouterr().out
