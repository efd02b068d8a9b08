"""Common interface for sink tables."""

import hashlib
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

BATCH_ROWS = 1_000_000

Mode = Literal["create", "replace", "append", "add"]

log = logging.getLogger(__name__)


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class RowCountError(RuntimeError):
    """Raised when the written row count differs from the input row count. The write is not committed."""


@dataclass(frozen=True)
class LoadReport:
    """Row count and duration of a single write. ``skipped`` is true if the step was already committed."""

    table: str
    rows: int
    seconds: float
    skipped: bool = False


def make_step_name(*parts: object) -> str:
    """Hash ``parts`` into a short, deterministic step name."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


class Table(ABC):
    """A persistent table that supports one writer at a time.

    Writes are atomic. A write with a ``step`` name is also idempotent: the table records the name, so a
    restarted job skips completed steps. A ``replace`` is skipped only if its step is still the table's most
    recent write.
    """

    name: str

    @abstractmethod
    def exists(self) -> bool:
        """Return whether any write has been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def has_step(self, step: str) -> bool:
        """Return whether ``step`` has been committed."""

    @abstractmethod
    def ends_with_step(self, step: str) -> bool:
        """Return whether ``step`` is the table's latest committed write."""

    def create(self, df: DataFrame, step: str | None = None) -> LoadReport:
        """Create the table from the schema of ``df``, load it and validate the row count."""
        return self._load(df, "create", step)

    def replace(self, df: DataFrame, step: str | None = None) -> LoadReport:
        """Overwrite the table with ``df``. Existing rows remain readable until the write commits."""
        return self._load(df, "replace", step)

    def append(self, df: DataFrame, step: str | None = None) -> LoadReport:
        """Append ``df``, creating the table if needed."""
        return self._load(df, "append", step)

    def append_each(
        self, batches: Iterable[tuple[DataFrame, str]]
    ) -> Iterator[LoadReport]:
        """Append each ``(df, step)`` batch in order, yielding its report as soon as it is committed."""
        return (self.append(df, step) for df, step in batches)

    @abstractmethod
    def _write(self, df: DataFrame, mode: Mode, step: str | None) -> int:
        """Write and commit ``df``, and return the row count."""

    def _load(self, df: DataFrame, mode: Mode, step: str | None) -> LoadReport:
        is_committed = self.ends_with_step if mode == "replace" else self.has_step
        if step is not None and is_committed(step):
            log.info("%s: step %s is already stored", self.name, step)
            return LoadReport(self.name, 0, 0.0, skipped=True)
        if mode == "create" and self.exists():
            raise TableExistsError(f"table {self.name} already exists")
        start_time = time.monotonic()
        report = LoadReport(
            self.name, self._write(df, mode, step), time.monotonic() - start_time
        )
        log.info(
            "%s: %s, %d rows in %.2f s", self.name, mode, report.rows, report.seconds
        )
        return report

    def _check_rows(self, expected_count: int, actual_count: int) -> None:
        if expected_count != actual_count:
            raise RowCountError(
                f"{self.name}: {expected_count} rows were built but {actual_count} were stored"
            )
