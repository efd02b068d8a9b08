"""The output location for a job's tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession

from reelmill.scratch import new_scratch_path, get_shared_folder
from reelmill.sinks.folder import FolderTable
from reelmill.sinks.jdbc import JdbcTable
from reelmill.sinks.keyed import CombiningTable, KeyedTable, Transform
from reelmill.sinks.table import BATCH_ROWS, Table, make_step_name


@dataclass(frozen=True)
class Destination:
    """An output folder, or a database if ``address`` is a JDBC URL. Pass credentials in ``options``."""

    spark: SparkSession
    address: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_rows: int = BATCH_ROWS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        target: "Target",
        options: Mapping[str, str] | None = None,
    ) -> "Destination":
        """Resolve ``target`` to a destination, using a new scratch path in the shared folder if it is None."""
        if isinstance(target, Destination):
            return target
        return cls(spark, target or new_scratch_path(spark, "tables"), options or {})

    @property
    def is_database(self) -> bool:
        """Whether the destination is a JDBC database."""
        return self.address.startswith("jdbc:")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if self.is_database:
            return JdbcTable(
                self.spark, self.address, name, self.options, self.batch_rows
            )
        return FolderTable(self.spark, self.address, name, self.batch_rows)

    def keyed_table(
        self, name: str, keys: Sequence[str], locality: Column | None = None
    ) -> KeyedTable:
        """Return a handle to the named table for upserts on ``keys``."""
        return KeyedTable(self.spark, self._folder_for(name), name, keys, locality)

    def combining_table(
        self,
        name: str,
        keys: Sequence[str],
        combine: Transform,
        locality: Column | None = None,
    ) -> CombiningTable:
        """Return a handle to the named keyed table, which merges partial rows using ``combine``."""
        return CombiningTable(
            self.spark, self._folder_for(name), name, keys, combine, locality
        )

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this destination."""
        if self.is_database:
            return f"{get_shared_folder(self.spark)}/progress-{make_step_name(self.address)}/{job_name}"
        return f"{self.address}/_progress/{job_name}"

    def _folder_for(self, table_name: str) -> str:
        if self.is_database:
            raise ValueError(
                f"{table_name} is updated by key, which needs a folder as the destination"
            )
        return self.address


Target = Destination | str | None
