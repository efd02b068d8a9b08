"""Merges into stored tables are order-independent, idempotent and safe to retry after an interruption."""

import json

import pytest

from reelmill.plans.updates import (
    StoredCatalog,
    StoredInfoboxes,
    StoredMovies,
    StoredRatingCounts,
)
from reelmill.queries import stored_sql
from reelmill.sources.tables import DELIVERY_FIELDS, read_table
from tests.awkward_rows import page
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def test_merge_handles_late_and_duplicate_exports(table, awkward_dir, destination):
    catalog = StoredCatalog(destination)
    for month_filter in ("> 2", "<= 2", "> 2"):
        catalog.start(table("catalog_rows"))
        catalog.merge(
            table("catalog_updates").filter(f"month(export_date) {month_filter}")
        )
    assert_matches_sql(catalog.read(), stored_sql.UPSERT_CATALOG, awkward_dir)
    expected_rejects = [
        (3, "budget unreadable"),
        (8, "id missing"),
        (10, "corrupt adult flag"),
    ]
    assert_rows_equal(
        catalog.rejects.read().select("src_order", "reason"), expected_rejects
    )


def test_interrupted_refresh_preserves_existing_movies_and_can_be_retried(
    table, awkward_dir, destination, stop_before_publishing
):
    movies = StoredMovies(destination)
    movies.start(table("wiki_records"), table("catalog_rows"))
    rows_before = collect_sorted_rows(movies.read())
    stop_before_publishing("movies")
    with pytest.raises(InterruptedError):
        movies.refresh(table("catalog_updates"))
    assert_rows_equal(movies.read(), rows_before)

    # Four IDs are affected, and three of them match an infobox after the refresh.
    assert [movies.refresh(table("catalog_updates")).rows for _ in range(2)] == [
        4 + 3
    ] * 2
    assert_matches_sql(movies.read(), stored_sql.REFRESH_MOVIES, awkward_dir)
    ids_before, ids_after = (
        {row[1] for row in rows}
        for rows in (rows_before, collect_sorted_rows(movies.read()))
    )
    assert (ids_before - ids_after, ids_after - ids_before) == ({4}, {2, 40})


def test_recrawl_merge_preserves_existing_records_and_is_idempotent(
    spark, table, awkward_dir, destination
):
    infoboxes = StoredInfoboxes(destination)
    infoboxes.start(table("wiki_records"))
    for _ in range(2):
        infoboxes.merge(table("wiki_files"))
    merged_df = infoboxes.read().select(
        "imdb_id", "origin", "url", "title", "recrawl_copies"
    )
    assert_matches_sql(merged_df, stored_sql.MERGE_RECRAWL, awkward_dir)
    unreadable_df = infoboxes.rejects.read().filter("problem = 'unreadable_file'")
    assert_rows_equal(unreadable_df.select("file_no"), [(4,), (5,), (6,), (8,), (12,)])

    infoboxes.merge(
        create_df(
            spark,
            [(0, json.dumps([page(50, title="Earlier number, later merge")]))],
            DELIVERY_FIELDS,
        )
    )
    assert collect_sorted_rows(
        infoboxes.read()
        .filter("imdb_id = 'tt0000050'")
        .select("title", "recrawl_copies")
    ) == [("Film 50", 4)]


def test_files_are_counted_exactly_once_across_failures_and_redeliveries(
    table, awkward_dir, destination, stop_before_publishing
):
    counts = StoredRatingCounts(destination)
    counts.start(table("ratings"))
    counts.merge(table("rating_files").filter("file_no > 5"))
    stop_before_publishing("rating_counts")
    with pytest.raises(InterruptedError):
        counts.merge(table("rating_files"))
    for _ in range(2):
        StoredRatingCounts(destination).merge(table("rating_files"))
    assert_matches_sql(counts.read(), stored_sql.MERGE_RATING_COUNTS, awkward_dir)
