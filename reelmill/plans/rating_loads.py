"""Load ratings from full exports, chunked exports, numbered batches and delivered files."""

import logging
import math
import time
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.columns import named
from reelmill.functions.statistics import sum_counts
from reelmill.operators.ordering import running_total, with_position
from reelmill.plans.ratings import with_rated_at
from reelmill.scratch import cached, checkpoint, new_scratch_path
from reelmill.sinks.destination import Destination
from reelmill.sinks.table import BATCH_ROWS, LoadReport, Table, make_step_name
from reelmill.sources import csv_files, deliveries
from reelmill.sources.csv_files import FILE_SPLIT_COLUMNS
from reelmill.sources.tables import RATING_FIELDS, RATING_HEADER
from reelmill.streaming.batches import start_batches

FILES_PER_WRITE = 10_000

log = logging.getLogger(__name__)


class LoadBatch(NamedTuple):
    """A batch's row range and the seconds elapsed from the start of the load until it was written.

    Batch and row numbers are 1-based. ``skipped`` is true if an earlier run already wrote the batch.
    """

    piece_no: int
    first_row: int
    last_row: int
    elapsed_seconds: float
    skipped: bool


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings CSV export with converted timestamps and ``FILE_SPLIT_COLUMNS``.

    Column positions are resolved from each file's header.
    """
    return with_rated_at(
        csv_files.read_typed_export(spark, path, RATING_FIELDS, RATING_HEADER)
    )


def load_ratings(path: str, destination: Destination) -> LoadReport:
    """Overwrite the ``ratings`` table with a CSV export, converting its timestamps.

    Batches of at most ``destination.batch_rows`` rows are written in parallel and committed together, so the
    table is overwritten once per load and no batch overwrites another.
    """
    return destination.table("ratings").replace(
        read_export(destination.spark, path).drop(*FILE_SPLIT_COLUMNS)
    )


def append_export(
    path: str, destination: Destination, piece_rows: int = BATCH_ROWS
) -> list[LoadBatch]:
    """Append a CSV export (one or more files of any size) in consecutive batches of ``piece_rows`` rows.

    An interrupted load keeps its committed batches, and rerunning it writes the rest using the original batch
    size. If file sizes or modification times have changed, the export is treated as new and appended in full.
    """
    if piece_rows < 1:
        raise ValueError("a piece must have at least one row")
    spark = destination.spark
    start_time = time.monotonic()
    ratings = read_export(spark, path)
    (file_stats,) = deliveries.describe_files(spark, path)

    export_id = make_step_name(file_stats.version)
    exports_table = destination.table("rating_exports")
    export_record = spark.range(1, numPartitions=1).select(
        *named({"export": F.lit(export_id), "piece_rows": F.lit(piece_rows)})
    )
    if exports_table.append(
        export_record.withColumn("piece_rows", F.col("piece_rows").cast("bigint")),
        export_id,
    ).skipped:
        piece_rows = (
            checkpoint(exports_table.read())
            .filter(F.col("export") == export_id)
            .first()
            .piece_rows
        )

    numbered, row_count = _number_lines(ratings)
    return list(
        _append_batches(
            numbered,
            row_count,
            piece_rows,
            destination.table("ratings"),
            export_id,
            start_time,
        )
    )


def load_in_batches(ratings: DataFrame, destination: Destination) -> DataFrame:
    """Append ratings to ``batched_ratings`` in batches of ``destination.batch_rows``, ordered by ``src_order``.

    Resuming or repeating a load of the same rows appends only the missing batches. Audit metrics are computed
    from the stored table, written to ``batch_audit`` with the elapsed time at each batch's commit, and returned.
    """
    spark = destination.spark
    start_time = time.monotonic()
    table = destination.table("batched_ratings")
    audit = destination.table("batch_audit")
    content_hash = F.zeroifnull(F.bit_xor(F.xxhash64(*ratings.columns)))
    row_count, load_id = ratings.agg(
        F.count("*"), F.xxhash64(content_hash, F.lit(destination.batch_rows))
    ).first()
    batch_columns = {
        "load_id": F.lit(load_id).cast("bigint"),
        "batch_no": F.expr(f"row_no DIV {destination.batch_rows:d}"),
    }
    numbered = with_rated_at(with_position(ratings, "src_order", "row_no")).withColumns(
        batch_columns
    )
    batches = _append_batches(
        numbered,
        row_count,
        destination.batch_rows,
        table,
        make_step_name(load_id),
        start_time,
    )

    timings = [(batch.piece_no - 1, batch.elapsed_seconds) for batch in batches]
    bounds = {
        "first_src_order": F.min("src_order"),
        "last_src_order": F.max("src_order"),
    }
    audit.replace(
        table.read()
        .filter(F.col("load_id") == load_id)
        .groupBy("batch_no")
        .agg(F.count("*").alias("rows_loaded"), *named(bounds))
        .transform(with_row_ranges, "batch_no")
        .select("batch_no", "rows_loaded", "rows_before", "rows_after", *bounds)
        .join(
            spark.createDataFrame(timings, "batch_no BIGINT, elapsed_seconds DOUBLE"),
            "batch_no",
        ),
        make_step_name(load_id),
    )
    return audit.read()


def append_deliveries(
    folder: str, destination: Destination, files_per_write: int = FILES_PER_WRITE
) -> DataFrame:
    """Append the folder's rating files that haven't been loaded yet, and return ``delivery_audit``.

    Invalid lines go to ``rating_rejects``; per-file counts and elapsed time go to ``rating_audit``. Rerunning
    after an interruption completes the pending files without loading any file twice.
    """
    spark = destination.spark
    ratings, rejects, audit = map(
        destination.table, ("ratings", "rating_rejects", "rating_audit")
    )

    def load_files(files: DataFrame, step: str | None = None) -> None:
        start_time = time.monotonic()
        with cached(csv_files.parse_csv_lines(files, RATING_FIELDS)) as lines:
            ratings.append(
                with_rated_at(csv_files.filter_valid_lines(lines)).drop("file_no"), step
            )
            rejects.append(
                csv_files.filter_invalid_lines(lines).hint("rebalance"), step
            )
            counts = lines.groupBy("file_no", "file_path").agg(
                F.count_if(F.col("status") == "good").alias("rows_loaded"),
                F.count_if(F.col("status") == "bad").alias("rows_rejected"),
            )
            audit.append(
                counts.withColumn(
                    "elapsed_seconds", F.lit(time.monotonic() - start_time)
                ),
                step,
            )

    checkpoint_dir = destination.progress_folder(f"deliveries-{make_step_name(folder)}")
    start_batches(
        deliveries.stream_files(spark, folder, files_per_write),
        checkpoint_dir,
        load_files,
    ).awaitTermination()

    # The file stream skips zero-byte files, but they must still appear in the audit.
    empty_files = deliveries.list_empty_files(spark, folder)
    if audit.exists():
        empty_files = checkpoint(
            empty_files.join(audit.read().select("file_path"), "file_path", "anti")
        )
    if not audit.exists() or not empty_files.isEmpty():
        load_files(empty_files.select("file_no", "file_path", "file_text"))
    return delivery_audit(destination)


def delivery_audit(destination: Destination) -> DataFrame:
    """Return loaded and rejected row counts per file, with running totals of loaded rows by file number and path."""
    return with_row_ranges(
        destination.table("rating_audit").read().drop("elapsed_seconds"),
        "file_no",
        "file_path",
    )


def with_row_ranges(counts: DataFrame, *order: str) -> DataFrame:
    """Add ``rows_before`` and ``rows_after``, the running totals of ``rows_loaded``."""
    with_offsets = running_total(counts, order, "rows_loaded", "rows_before")
    return with_offsets.withColumn(
        "rows_after", F.col("rows_before") + F.col("rows_loaded")
    )


def _number_lines(df: DataFrame) -> tuple[DataFrame, int]:
    """Replace ``FILE_SPLIT_COLUMNS`` with a 0-based ``row_no`` in file order, and also return the row count.

    IDs within a file split are consecutive and deterministic, so one offset per split is enough and the rows
    are not shuffled.
    """
    with_ids = df.withColumn("row_no", F.monotonically_increasing_id())
    splits = checkpoint(
        with_ids.groupBy(*FILE_SPLIT_COLUMNS).agg(
            F.count("*").alias("lines"), F.min("row_no").alias("first")
        )
    )
    split_key = F.xxhash64(*FILE_SPLIT_COLUMNS).alias("split")
    offsets = running_total(splits, FILE_SPLIT_COLUMNS, "lines", "before").select(
        split_key, (F.col("before") - F.col("first")).alias("shift")
    )
    numbered = with_ids.select("*", split_key).join(F.broadcast(offsets), "split")
    row_count = splits.agg(sum_counts("lines")).first()[0]
    return (
        numbered.withColumn("row_no", F.col("row_no") + F.col("shift")).drop(
            *FILE_SPLIT_COLUMNS, "split", "shift"
        ),
        row_count,
    )


def _append_batches(
    numbered: DataFrame,
    row_count: int,
    piece_rows: int,
    table: Table,
    load_id: str,
    start_time: float,
) -> Iterator[LoadBatch]:
    """Stage rows in batches by ``row_no`` in one parallel pass, then append the uncommitted batches in order."""
    spark = numbered.sparkSession
    batch_count = math.ceil(row_count / piece_rows)
    steps = [make_step_name(load_id, index) for index in range(batch_count)]
    committed_count = bisect_left(
        steps, True, key=lambda step: not table.has_step(step)
    )

    staging_dir = new_scratch_path(spark, "pieces")
    df = numbered.drop("row_no")
    if committed_count < batch_count:
        batched = numbered.withColumn(
            "piece", F.expr(f"row_no DIV {piece_rows:d}")
        ).drop("row_no")
        batched.filter(F.col("piece") >= committed_count).write.partitionBy(
            "piece"
        ).parquet(staging_dir)
    elif not table.exists():
        table.append(df.limit(0))

    staged = (
        spark.read.schema(df.schema).parquet(f"{staging_dir}/piece={index}")
        for index in range(committed_count, batch_count)
    )
    reports = chain(
        [None] * committed_count,
        table.append_each(zip(staged, steps[committed_count:])),
    )
    for index, report in enumerate(reports):
        last_row = min((index + 1) * piece_rows, row_count)
        batch = LoadBatch(
            index + 1,
            index * piece_rows + 1,
            last_row,
            time.monotonic() - start_time,
            skipped=report is None,
        )
        log.info("%s: %s", table.name, batch)
        yield batch
