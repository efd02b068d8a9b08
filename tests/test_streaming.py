"""Streaming jobs match the batch result despite out-of-order rows and a mid-stream restart."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmill.operators import sessions
from reelmill.plans.catalog import film_genres
from reelmill.plans.infobox import FILM_COLUMNS
from reelmill.plans.ratings import SCALE
from reelmill.queries import inputs, pages_sql, ratings_sql
from reelmill.sources.tables import stream_table
from reelmill.streaming.films import LiveCatalog, LiveInfoboxes
from reelmill.streaming.ratings import (
    GenreActivity,
    LiveRatingCounts,
    RatingLoader,
    RatingSessionizer,
)
from tests.awkward_rows import RATINGS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    write_tables,
)


def is_valid_epoch(epoch: int | None) -> bool:
    return epoch is not None and 1 <= epoch < 4_102_444_800


@pytest.fixture
def run_with_a_stop(spark, tmp_path, stop_before_publishing):
    """Stream a table in random order over three micro-batches, failing the second write and restarting the job."""

    def run(data_dir: str, source_table: str, failing_table: str, start_query) -> None:
        arrow_table = pq.read_table(f"{data_dir}/{source_table}.parquet")
        shuffled_indices = random.Random(4).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
        stream = stream_table(spark, str(input_dir), source_table, files_per_batch=1)
        stop_before_publishing(failing_table, write_no=2)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()

    return run


def test_loading_ratings(awkward_dir, destination, run_with_a_stop):
    job = RatingLoader(destination)
    run_with_a_stop(awkward_dir, "ratings", "rating_quarantine", job.start)

    def classify_rating(user_id, movie_id, rating, epoch):
        violations = {
            "no_id": None in (user_id, movie_id),
            "bad_rating": rating not in SCALE,
            "bad_time": not is_valid_epoch(epoch),
        }
        reject_reason = next(
            (name for name, violated in violations.items() if violated), None
        )
        return (
            (reject_reason, "none")
            if reject_reason
            else ("loaded", f"{datetime.fromtimestamp(epoch, UTC):%Y-%m}")
        )

    assert_rows_equal(
        job.summary(),
        [
            (*key, n)
            for key, n in Counter(classify_rating(*row[1:]) for row in RATINGS).items()
        ],
    )


def test_rating_counts(awkward_dir, destination, run_with_a_stop):
    job = LiveRatingCounts(destination)
    run_with_a_stop(awkward_dir, "ratings", job.table.name, job.start)
    assert_matches_sql(job.read(), ratings_sql.GROUP_COUNT, awkward_dir)


def test_genre_activity(spark, awkward_dir, destination, run_with_a_stop):
    job = GenreActivity(destination)
    genres = film_genres(inputs.clean_catalog(spark, awkward_dir))
    run_with_a_stop(
        awkward_dir, "ratings", job.table.name, lambda stream: job.start(stream, genres)
    )
    genres_by_movie = dict(collect_sorted_rows(genres))
    ratings_by_week_and_genre = defaultdict(list)
    for _, _, movie_id, rating, epoch in RATINGS:
        if movie_id is not None and rating in SCALE and is_valid_epoch(epoch):
            day = datetime.fromtimestamp(epoch, UTC).date()
            for genre in genres_by_movie.get(movie_id) or ["unknown"]:
                ratings_by_week_and_genre[day - timedelta(day.weekday()), genre].append(
                    rating
                )
    assert_rows_equal(
        job.read(),
        [
            (*key, len(ratings), sum(ratings) / len(ratings))
            for key, ratings in ratings_by_week_and_genre.items()
        ],
    )


def test_sessions_across_batches_and_time_blocks(
    tmp_path, destination, run_with_a_stop, monkeypatch
):
    monkeypatch.setattr(sessions, "GAPS_PER_BLOCK", 4)
    rng = random.Random(2)
    gaps = [rng.choice([0, 60, 1_799, 1_800, 1_800, 1_801, 9_000]) for _ in range(600)]
    events = [(-1, 1 + sum(gaps[:count])) for count in range(600)] + [
        (row[1], row[4]) for row in RATINGS
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[
            (index, user_id, None, None, epoch)
            for index, (user_id, epoch) in enumerate(events)
        ],
    )
    job = RatingSessionizer(destination)
    run_with_a_stop(data_dir, "ratings", job.table.name, job.start)

    expected = []
    for user_id, epoch in sorted(
        event for event in events if event[0] is not None and is_valid_epoch(event[1])
    ):
        if expected and expected[-1][0] == user_id and epoch - expected[-1][2] <= 1_800:
            expected[-1][2:] = epoch, expected[-1][3] + 1
        else:
            expected.append([user_id, epoch, epoch, 1])
    assert_rows_equal(job.read(), expected)


def test_infoboxes(awkward_dir, destination, run_with_a_stop):
    job = LiveInfoboxes(destination)
    run_with_a_stop(awkward_dir, "wiki_records", job.table.name, job.start)
    assert_matches_sql(
        job.read().select(*FILM_COLUMNS), pages_sql.CLEAN_WIKI, awkward_dir
    )


def test_catalog_versions(awkward_dir, destination, run_with_a_stop):
    job = LiveCatalog(destination)
    run_with_a_stop(awkward_dir, "catalog_updates", job.table.name, job.start)
    latest_versions = [
        (1, "March again", 3),
        (2, "Film 2", 1),
        (4, "Film 4", 1),
        (40, "Film 40", 2),
    ]
    assert_rows_equal(
        job.read().select("id", "title", "version_count"), latest_versions
    )
    assert_rows_equal(job.rejects.read().select("src_order"), [(3,), (8,), (10,)])
