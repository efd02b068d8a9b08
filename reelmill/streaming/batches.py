"""Helpers for writing micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmill.sinks.keyed import KeyedTable
from reelmill.sinks.table import make_step_name


def start_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch(batch_df, step)`` for each micro-batch.

    On restart, Spark replays the uncommitted batch with the same ``step``, so tables that already committed
    it skip the write. The query stops once all available data is processed, unless ``every`` sets a trigger
    interval such as ``"1 minute"``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint directory, so it only changes when batch IDs reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, make_step_name(query_id or checkpoint_dir, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def start_upserts(
    agg_df: DataFrame, checkpoint_dir: str, table: KeyedTable, every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only the keys updated in each micro-batch.

    A replayed batch is rewritten rather than skipped: the upsert is idempotent, and Spark only commits its
    state store when the batch is consumed.
    """
    return start_batches(
        agg_df,
        checkpoint_dir,
        lambda batch_df, _: table.upsert(batch_df),
        every,
        mode="update",
    )
