"""Folder and database tables: round trips, rejected writes and failure recovery."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelmill import filesystem, scratch
from reelmill.queries import stored, stored_sql
from reelmill.sinks import folder, keyed
from reelmill.sinks.table import RowCountError, TableExistsError
from tests.awkward_rows import export, film
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    write_tables,
)


@pytest.fixture(params=["destination", "database"])
def either(request):
    return request.getfixturevalue(request.param)


def test_create_replace_and_append(spark, either):
    table = either.table("numbers")
    assert not table.exists()
    assert table.create(spark.range(3)).rows == 3
    with pytest.raises(TableExistsError):
        table.create(spark.range(9))
    table.append(spark.range(-2, 0))
    assert_rows_equal(table.read(), spark.range(-2, 3))
    assert table.replace(spark.range(0)).rows == 0
    assert table.exists() and either.table("numbers").read().isEmpty()


def test_append_is_idempotent_per_step(spark, either):
    for step in ("first", "second", "first"):
        either.table("numbers").append(spark.range(2), step)
    assert either.table("numbers").read().count() == 4
    assert not either.table("others").has_step("first")


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_failed_write_preserves_existing_rows(spark, either, mode):
    table = either.table("numbers")
    table.create(spark.range(3))
    failing_df = spark.range(0, 100, 1, 2).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, mode)(failing_df, step="load")
    assert_rows_equal(table.read(), spark.range(3))
    assert getattr(table, mode)(spark.range(5), step="load").rows == 5


def test_movies_table_round_trips_and_is_never_overwritten(spark, awkward_dir, either):
    # Dummy credentials, which the test database ignores.
    stored_movies = stored.load_movies_table(
        spark, awkward_dir, either.address, {"user": "app", "password": "made-up"}
    )
    with pytest.raises(TableExistsError):
        stored.load_movies_table(spark, awkward_dir, either)
    assert_matches_sql(stored_movies, stored_sql.LOAD_MOVIES_TABLE, awkward_dir)


def test_duplicate_rows_from_task_retry_are_not_committed(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_one_partition_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(spark.range(1).write, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_one_partition_twice)
    with pytest.raises(RowCountError, match="3 rows were built but 4"):
        database.table("numbers").create(spark.range(3))
    assert not database.table("numbers").exists()


def test_files_respect_batch_size_and_superseded_files_are_retained(spark, destination):
    table = replace(destination, batch_rows=4).table("numbers")
    table.create(spark.range(0, 10, 1, 1))
    table.replace(spark.range(1))
    (old_folder,), (new_folder,) = table.superseded(), table.current_folders()
    assert pq.read_table(new_folder).num_rows == 1
    assert sorted(
        pq.read_metadata(path).num_rows for path in Path(old_folder).glob("*.parquet")
    ) == [2, 4, 4]


def test_upserts_insert_update_and_delete_across_compactions(
    spark, destination, monkeypatch
):
    monkeypatch.setattr(keyed, "FEWEST_CHANGES", 3)
    table = destination.keyed_table("pairs", ["key"])
    expected = {}
    for changes in [
        {1: "a", 2: "b", None: "c"},
        {1: "d", 3: "e"},
        {2: None, None: "f"},
        {3: None, 2: "g"},
        {1: None},
    ]:
        changes_df = create_df(spark, changes.items(), "key INT, value STRING")
        table.upsert(changes_df.dropna(subset="value"), clearing=changes_df)
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert_rows_equal(
            destination.keyed_table("pairs", ["key"]).read(), expected.items()
        )
    assert len(table.superseded()) == 4


def test_lookup_scans_only_matching_buckets(spark, destination, session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "2000"})
    table = destination.keyed_table("squares", ["id"])
    table.create(spark.range(5_000).withColumn("square", F.col("id") ** 2))
    table.upsert(create_df(spark, [(7, -1.0), (8, -1.0)], "id BIGINT, square DOUBLE"))
    result_df = destination.keyed_table("squares", ["id"]).lookup(
        create_df(spark, [(7,)], "id INT")
    )
    base_scan, change_scan = re.findall("FileScan .*", get_physical_plan(result_df))
    assert re.search(r"PartitionFilters: \[_part#\d+ IN", base_scan)
    assert all(
        re.search(r"PushedFilters: .*EqualTo\(_bucket", scan)
        for scan in (base_scan, change_scan)
    )
    assert_rows_equal(result_df, [(7, -1.0)])
    assert_rows_equal(table.lookup(spark.range(8, 10)), [(8, -1.0), (9, 81.0)])


def test_commit_marker_listing_stays_bounded_as_history_grows(
    spark, destination, monkeypatch
):
    monkeypatch.setattr(folder, "WRITES_PER_PAGE", 3)
    table = destination.table("numbers")
    listings = []
    original_plain_names = filesystem.plain_names
    monkeypatch.setattr(
        filesystem,
        "plain_names",
        lambda *args: listings.append(original_plain_names(*args)) or listings[-1],
    )
    for step in [*range(10), 0, 5]:
        table.append(spark.range(step, step + 1, 1, 1), f"step {step}")
    assert max(map(len, listings)) == 3
    assert_rows_equal(destination.table("numbers").read(), spark.range(10))


def test_repeated_replace_is_skipped_only_if_table_is_unchanged(spark, either):
    table = either.table("numbers")
    assert [table.replace(spark.range(2), "load").skipped for _ in range(2)] == [
        False,
        True,
    ]
    table.append(spark.range(9))
    assert table.replace(spark.range(2), "load").rows == table.read().count() == 2


def test_dropping_table_resets_step_history(spark, database):
    table = database.table("numbers")
    for _ in range(2):
        assert (
            table.create(spark.range(2), "first").rows,
            table.append(spark.range(3), "second").rows,
        ) == (2, 3)
        with table._transaction() as connection:
            connection.execute("DROP TABLE numbers")


def test_later_exports_in_the_same_folder_are_appended_once(
    spark, tmp_path, destination
):
    for exports in (
        [export(0, 1, 1)],
        [export(0, 1, 1), export(1, 2, 1)],
        [export(0, 3, 1)],
    ):
        data_dir = write_tables(
            tmp_path / "in", catalog_rows=[film(0, 1)], catalog_updates=exports
        )
        history = stored.sink_append(spark, data_dir, destination)
    assert_rows_equal(
        history.select(F.month("export_date")), [(None,), (1,), (2,), (3,)]
    )


def test_replace_overwrites_previous_mean_ratings(spark, tmp_path, destination):
    stored.sink_replace(
        spark, write_tables(tmp_path / "old", ratings=[(0, 1, 7, 1.0, 5)]), destination
    )
    data_dir = write_tables(
        tmp_path / "new",
        ratings=[(0, 1, 8, 2.0, 5)],
        rating_files=[(0, "header\n2,8,5.0,6")],
    )
    assert_rows_equal(stored.sink_replace(spark, data_dir, destination), [(8, 2, 3.5)])


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "table").startswith(
        "hdfs:///shared/table-"
    )
