"""Parquet-backed tables on any filesystem that Spark can write to.

Spark's ``overwrite`` deletes existing data first, and its ``append`` exposes partial output. Here each write
goes to a new subdirectory and is committed atomically by an empty marker file of the same name::

    ratings/00000001-replace-<step>-<attempt>/part-*.parquet
    ratings/_published/0/00000001-replace-<step>-<attempt>
    ratings/_steps/<step>/00000001-replace-<step>-<attempt>

Commit markers are grouped into numbered pages, and a named write is also indexed by step before it is committed,
so neither writing nor checking whether a step has completed requires listing the table's full history.

Files are never renamed or deleted. ``superseded`` lists the directories that a retention job can remove.
"""

import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill import filesystem
from reelmill.sinks.table import BATCH_ROWS, LoadReport, Mode, Table, make_step_name

WRITES_PER_PAGE = 256
PARALLEL_WRITES = 64


class Write(NamedTuple):
    """Metadata for a single write, encoded in its directory name."""

    number: int
    mode: str
    step: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> "Write":
        """Parse a directory or commit marker name into a ``Write``."""
        number, *rest = name.split("-")
        return cls(int(number), *rest)

    def __str__(self) -> str:
        return f"{self.number:08d}-{self.mode}-{self.step}-{self.attempt}"


class FolderTable(Table):
    """A Parquet table stored at ``root/name``, with at most ``batch_rows`` rows per file."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, batch_rows: int = BATCH_ROWS
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self._batch_rows = batch_rows
        self._last_page = 0
        self._latest_schemas: dict[str, tuple[Write, StructType]] = {}

    def exists(self) -> bool:
        return self.write_count() > 0

    def has_step(self, step: str) -> bool:
        attempts = filesystem.plain_names(
            self.spark, f"{self.path}/_steps/{make_step_name(step)}"
        )
        return any(
            filesystem.exists(self.spark, self._marker(Write.named(name)))
            for name in attempts
        )

    def ends_with_step(self, step: str) -> bool:
        latest_write = next(self._newest_first(), None)
        return latest_write is not None and latest_write.step == make_step_name(step)

    def read(self) -> DataFrame:
        return self.read_writes(self._current())

    def read_numbered(self) -> DataFrame:
        """Read the table with a ``write_no`` column: 0 for the latest full write, incremented for each append."""
        writes = self._current()
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        number = F.substring_index(relative_path, "-", 1).cast("bigint")
        return self.read_writes(writes).withColumn(
            "write_no", number - writes[0].number
        )

    def append_each(
        self, batches: Iterable[tuple[DataFrame, str]]
    ) -> Iterator[LoadReport]:
        """Write batches concurrently, since one rarely saturates the cluster, and commit them in order."""
        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            for group in batched(batches, PARALLEL_WRITES):
                start_time = time.monotonic()
                pending = enumerate(
                    [batch for batch in group if not self.has_step(batch[1])],
                    self.write_count() + 1,
                )
                futures = {
                    step: pool.submit(self._save, df, number, "append", step)
                    for number, (df, step) in pending
                }
                for _, step in group:
                    row_count = (
                        self._publish(*futures[step].result()) if step in futures else 0
                    )
                    yield LoadReport(
                        self.name,
                        row_count,
                        time.monotonic() - start_time,
                        skipped=step not in futures,
                    )

    def write_count(self) -> int:
        """Return the number of committed writes."""
        return next((write.number for write in self._newest_first()), 0)

    def history(self) -> list[Write]:
        """Return all committed writes, oldest first."""
        return sorted(self._newest_first())

    def read_writes(self, writes: Sequence[Write]) -> DataFrame:
        """Read the given writes, which must share a schema."""
        cached_schema = dict(self._latest_schemas.values()).get(writes[-1])
        reader = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        )
        return reader.parquet(*map(self._folder, writes))

    def current_folders(self) -> list[str]:
        """Return the directories in the current table version, for external Parquet readers."""
        return [self._folder(write) for write in self._current()]

    def superseded(self) -> list[str]:
        """Return the directories of writes superseded by a later overwrite."""
        history = self.history()
        return (
            [self._folder(write) for write in history[: -len(self._current())]]
            if history
            else []
        )

    def _newest_first(self) -> Iterator[Write]:
        while filesystem.exists(
            self.spark, f"{self.path}/_published/{self._last_page + 1}"
        ):
            self._last_page += 1
        for page in range(self._last_page, -1, -1):
            markers = filesystem.plain_names(
                self.spark, f"{self.path}/_published/{page}"
            )
            yield from sorted(map(Write.named, markers), reverse=True)

    def _current(self) -> list[Write]:
        """Return the latest full write and all subsequent writes, or every write if there is no full write."""
        writes = []
        for write in self._newest_first():
            writes.append(write)
            if write.mode in ("create", "replace"):
                break
        if not writes:
            raise FileNotFoundError(f"no table at {self.path}")
        return writes[::-1]

    def _folder(self, write: Write) -> str:
        return f"{self.path}/{write}"

    def _marker(self, write: Write) -> str:
        return f"{self.path}/_published/{write.number // WRITES_PER_PAGE}/{write}"

    def _write(self, df: DataFrame, mode: Mode, step: str | None) -> int:
        return self._publish(*self._save(df, self.write_count() + 1, mode, step))

    def _save(
        self, df: DataFrame, number: int, mode: Mode, step: str | None
    ) -> tuple[Write, int]:
        write = Write(
            number,
            mode,
            make_step_name(step) if step else "unnamed",
            uuid.uuid4().hex[:8],
        )
        row_count = self._save_files(df, write)
        if mode == "create":
            self._check_rows(row_count, self.read_writes([write]).count())
        if step:
            filesystem.create_empty_file(
                self.spark, f"{self.path}/_steps/{write.step}/{write}"
            )
        return write, row_count

    def _save_files(
        self, df: DataFrame, write: Write, partition_by: Sequence[str] = ()
    ) -> int:
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.option("maxRecordsPerFile", self._batch_rows).parquet(
            self._folder(write), "append", list(partition_by)
        )
        self._latest_schemas[write.mode] = write, df.schema
        return observation.get["rows"]

    def _publish(self, write: Write, rows: int) -> int:
        filesystem.create_empty_file(self.spark, self._marker(write))
        return rows
