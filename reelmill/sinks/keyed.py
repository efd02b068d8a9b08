"""Merge-on-read Parquet tables whose upsert cost scales with the size of the change rather than the table."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.operators.joins import null_safe_join
from reelmill.operators.partitioning import (
    estimated_bytes,
    shuffle_partitions,
    tasks_for,
)
from reelmill.scratch import cached
from reelmill.sinks.folder import FolderTable, Write
from reelmill.sinks.table import LoadReport

# Between these upsert counts, a table is compacted once its deltas reach a fraction of the base snapshot's size.
FEWEST_CHANGES = 16
MOST_CHANGES = 256
CHANGED_SHARE = 0.25

BUCKET_BITS = 14

# Larger deltas can't be broadcast. A key join would add a shuffle, so all versions are unioned and shuffled once.
SMALL_CHANGE_BYTES = 8 * 2**20

Transform = Callable[[DataFrame], DataFrame]


class KeyedTable(FolderTable):
    """A ``FolderTable`` in which newer rows replace all older rows with the same ``keys``. Matching is null-safe.

    An upsert appends only the changed rows as a delta, and reads merge the deltas with the latest base snapshot.
    Once enough deltas accumulate, the table is compacted into a new snapshot.

    Keys are bucketed by hash, or by ``locality``, an integer expression shared by keys that change together.
    Files are sorted by bucket and snapshots are partitioned by it, so a lookup scans only the relevant buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        keys: Sequence[str],
        locality: Column | None = None,
    ):
        super().__init__(spark, root, name)
        self.keys = list(keys)
        self._bucket = F.pmod(
            F.xxhash64(*keys) if locality is None else locality, F.lit(2**BUCKET_BITS)
        ).cast("int")
        self._merged_files = FolderTable(spark, root, f"{name}_files")

    def read(self) -> DataFrame:
        return self._rows_after(self._current())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which is evaluated twice and should have few rows per key."""
        rows, versions = self._versions_near(keys_df)
        return self._live_rows(
            null_safe_join(rows, self._keys_like(keys_df, rows), self.keys, "semi"),
            versions,
        )

    def upsert(
        self,
        rows: DataFrame,
        step: str | None = None,
        clearing: DataFrame | None = None,
    ) -> LoadReport:
        """Insert or replace ``rows``. Keys in ``clearing`` with no match in ``rows`` are deleted."""
        if not self.exists():
            return self.replace(rows, step)
        changes = rows.withColumn("_live", F.lit(True))
        if clearing is not None:
            changes = changes.unionByName(
                clearing.select(*self.keys), allowMissingColumns=True
            )
        report = self.append(
            changes.withColumn("_change", F.lit(self.write_count())), step
        )
        if self._is_due_for_rewrite():
            self.replace(self.read())
        return report

    def merge(
        self, changes: DataFrame, combine: Transform, step: str | None = None
    ) -> LoadReport:
        """Apply ``combine`` to ``changes`` and the existing rows with the same keys, then upsert the result.

        ``changes`` must have the table's columns and should be pre-aggregated to few rows per key.
        """
        if not self.exists():
            return self.replace(combine(changes), step)
        with cached(changes):
            return self.upsert(combine(self._with_stored(changes)), step)

    def merge_files(
        self, files: DataFrame, extract_changes: Transform, combine: Transform
    ) -> LoadReport:
        """Merge changes from the delivery files whose ``file_no`` has not been processed yet.

        File numbers are recorded first, but count as processed only once the merge for the same step commits.
        A failure between the two writes therefore neither skips a file nor double-counts it.
        """
        committed_steps = {write.step for write in self.history()}
        committed_writes = [
            write
            for write in self._merged_files.history()
            if write.step in committed_steps
        ]
        if committed_writes:
            files = files.join(
                self._merged_files.read_writes(committed_writes), "file_no", "anti"
            )
        step = uuid.uuid4().hex
        self._merged_files.append(files.select("file_no"), step)
        return self.merge(extract_changes(files), combine, step)

    def _rows_after(self, writes: Sequence[Write]) -> DataFrame:
        """Merge a base snapshot with its subsequent deltas."""
        base, *deltas = writes
        base_df = self.read_writes([base]).drop("_part", "_bucket")
        if not deltas:
            return base_df
        changes = self.read_writes(deltas).drop("_bucket")
        if estimated_bytes(changes) > SMALL_CHANGE_BYTES:
            return self._live_rows(
                self._by_key(_as_base_change(base_df).unionByName(changes)),
                versions=1 + len(deltas),
            )
        unchanged_df = null_safe_join(
            base_df, changes.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(self._live_rows(changes, versions=len(deltas)))

    def _keys_like(self, keys_df: DataFrame, target_df: DataFrame) -> DataFrame:
        return keys_df.select(
            *[
                F.col(key).cast(target_df.schema[key].dataType).alias(key)
                for key in self.keys
            ]
        )

    def _versions_near(self, keys_df: DataFrame) -> tuple[DataFrame, int]:
        """Return all row versions in the buckets of ``keys_df``, and the maximum number of versions per key."""
        base, *deltas = self._current()
        base_df = self.read_writes([base])
        buckets = (
            self._keys_like(keys_df, base_df)
            .agg(F.collect_set(self._bucket))
            .first()[0]
        )
        partition_ids = {
            _part(bucket, bits) for bucket in buckets for bits in range(BUCKET_BITS + 1)
        }
        rows = _as_base_change(
            base_df.filter(_is_in("_part", partition_ids)).drop("_part")
        )
        if deltas:
            rows = rows.unionByName(self.read_writes(deltas))
        return rows.filter(_is_in("_bucket", buckets)).drop("_bucket"), 1 + len(deltas)

    def _with_stored(self, changes: DataFrame) -> DataFrame:
        """Union the cached ``changes`` with the existing rows for the same keys."""
        if estimated_bytes(changes.select("*")) <= SMALL_CHANGE_BYTES:
            return self.lookup(changes).unionByName(changes)
        target_df, _ = self._versions_near(changes)
        rows = self._by_key(
            target_df.unionByName(
                changes.withColumns({"_live": F.lit(True), "_change": F.lit(None)})
            )
        )
        key_window = Window.partitionBy(*self.keys)
        is_new = F.isnull("_change")
        is_latest_match = F.bool_or(is_new).over(key_window) & (
            F.col("_change") == F.max("_change").over(key_window)
        )
        return (
            rows.withColumn("_live", F.col("_live") & (is_new | is_latest_match))
            .filter("_live")
            .drop("_change", "_live")
        )

    def _by_key(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks_for(self.spark, rows.count()), *self.keys)

    def _live_rows(self, changes: DataFrame, versions: int) -> DataFrame:
        if versions > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_change"))
            changes = changes.withColumn("_age", F.rank().over(newest_first)).filter(
                "_age = 1"
            )
        return changes.filter("_live").drop("_change", "_live", "_age")

    def _save_files(
        self, df: DataFrame, write: Write, partition_by: Sequence[str] = ()
    ) -> int:
        df = df.withColumn("_bucket", self._bucket)
        if write.mode == "append":
            return super()._save_files(df.sortWithinPartitions("_bucket"), write)
        num_tasks = min(
            shuffle_partitions(self.spark), self.spark.sparkContext.defaultParallelism
        )
        df = df.withColumn(
            "_part",
            _part(F.col("_bucket"), min(num_tasks.bit_length() - 1, BUCKET_BITS)),
        )
        row_count = super()._save_files(
            df.hint("rebalance", "_part").sortWithinPartitions("_part", "_bucket"),
            write,
            ["_part"],
        )
        # An empty partitioned write produces no files, so write an empty file to preserve the schema.
        return row_count or super()._save_files(
            self.spark.createDataFrame([], df.schema).coalesce(1), write
        )

    def _is_due_for_rewrite(self) -> bool:
        base, *deltas = self._current()
        if len(deltas) < FEWEST_CHANGES:
            return False
        base_bytes, delta_bytes = (
            estimated_bytes(self.read_writes(writes)) for writes in ([base], deltas)
        )
        return len(deltas) >= MOST_CHANGES or delta_bytes >= CHANGED_SHARE * base_bytes


class CombiningTable(KeyedTable):
    """A ``KeyedTable`` that also accepts partial aggregates and merges them per key with ``combine`` on read.

    When most batches update most keys, ``merge`` shuffles and rewrites the existing rows every time. ``add`` defers
    that work until the next compaction. ``combine`` must return the same result regardless of how the rows were
    previously aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        keys: Sequence[str],
        combine: Transform,
        locality: Column | None = None,
    ):
        super().__init__(spark, root, name, keys, locality)
        self._combine = combine

    def read(self) -> DataFrame:
        writes = self._current()
        add_writes = [write for write in writes if write.mode == "add"]
        if not add_writes:
            return self._rows_after(writes)
        rows = self.read_writes(add_writes)
        prior_writes = writes[: -len(add_writes)]
        return self._combine(
            self._by_key(
                self._rows_after(prior_writes).unionByName(rows)
                if prior_writes
                else rows
            )
        )

    def add(self, rows: DataFrame, step: str | None = None) -> LoadReport:
        """Append partial aggregates without replacing existing rows. ``rows`` must have the table's columns."""
        report = self._load(rows, "add", step)
        if self._is_due_for_rewrite():
            self.replace(self.read())
        return report

    def upsert(
        self,
        rows: DataFrame,
        step: str | None = None,
        clearing: DataFrame | None = None,
    ) -> LoadReport:
        """Upsert ``rows``, first compacting any partial aggregates so that they never precede an upsert."""
        if self._has_partial_rows():
            self.replace(self.read())
        return super().upsert(rows, step, clearing)

    def _has_partial_rows(self) -> bool:
        return next((write.mode == "add" for write in self._newest_first()), False)

    def _versions_near(self, keys_df: DataFrame) -> tuple[DataFrame, int]:
        return (
            (_as_base_change(self.read()), 1)
            if self._has_partial_rows()
            else super()._versions_near(keys_df)
        )

    def _save_files(
        self, df: DataFrame, write: Write, partition_by: Sequence[str] = ()
    ) -> int:
        if write.mode == "add":
            return FolderTable._save_files(
                self, df.sortWithinPartitions(*self.keys), write
            )
        return super()._save_files(df, write, partition_by)


def _as_base_change(whole: DataFrame) -> DataFrame:
    """Tag a base snapshot's rows as change 0, which precedes all deltas."""
    return whole.withColumns({"_live": F.lit(True), "_change": F.lit(0)})


def _part(bucket, bits: int):
    """Map a bucket to one of 2**bits partitions. The ID also encodes ``bits``, which can vary between snapshots."""
    return bucket % 2**bits + 2**bits


def _is_in(name: str, values) -> Column:
    """Build an ``isin`` predicate with a single JVM call instead of one per value."""
    return (
        F.expr(f"{name} IN ({', '.join(map(str, sorted(values)))})")
        if values
        else F.lit(False)
    )
