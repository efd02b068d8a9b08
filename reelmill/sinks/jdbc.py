"""SQL database tables accessed over JDBC.

Spark commits JDBC writes per partition, so a lost executor or an aborted job could leave missing or duplicate
rows. Data is therefore written to a staging table first. Once its row count is validated, a single transaction
publishes the rows and records the step. The database must support transactional DDL, as PostgreSQL does.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from reelmill.functions.columns import column
from reelmill.scratch import checkpoint_table
from reelmill.sinks.table import BATCH_ROWS, Mode, Table, make_step_name

STEPS_TABLE = "load_steps"
STEP_COLUMNS = "step VARCHAR(64) PRIMARY KEY, loaded VARCHAR(128), is_last SMALLINT"
DEFAULT_OPTIONS = {"numPartitions": "16", "fetchsize": "10000"}
ROWS_PER_INSERT = 10_000
SPLIT_COLUMNS = 4


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map, struct and variant columns to compact JSON strings, preserving nulls."""
    nested = (ArrayType, MapType, StructType, VariantType)
    return df.withColumns(
        {
            f.name: F.to_json(column(f.name))
            for f in df.schema
            if isinstance(f.dataType, nested)
        }
    )


class JdbcTable(Table):
    """The table ``name`` in the database at ``url``. ``options`` are Spark JDBC options, such as ``user``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str],
        batch_rows: int = BATCH_ROWS,
    ):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.name = name
        self._url = url
        self._options = {
            **DEFAULT_OPTIONS,
            "batchsize": str(min(batch_rows, ROWS_PER_INSERT)),
            **options,
        }

    def exists(self) -> bool:
        with self._transaction() as database:
            return database.has_table(self.name)

    def has_step(self, step: str) -> bool:
        return self._is_recorded(f"step = '{make_step_name(self.name, step)}'")

    def ends_with_step(self, step: str) -> bool:
        return self._is_recorded(
            f"step = '{make_step_name(self.name, step)}' AND is_last = 1"
        )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioning on several columns to avoid skew from a hot key."""
        fields = self.spark.read.jdbc(
            self._url, self.name, properties=self._options
        ).schema.fields
        exprs = [
            f'"{field.name}"'
            for field in fields
            if isinstance(field.dataType, IntegralType)
        ]
        exprs += [
            f'LENGTH("{field.name}")'
            for field in fields
            if isinstance(field.dataType, StringType)
        ]
        num_partitions = int(self._options["numPartitions"]) if exprs else 1
        hash_expr = " + ".join(
            [
                "0",
                *[
                    f"ABS(MOD(COALESCE({e}, 0), {num_partitions}))"
                    for e in exprs[:SPLIT_COLUMNS]
                ],
            ]
        )
        predicates = [
            f"MOD({hash_expr}, {num_partitions}) = {partition_id}"
            for partition_id in range(num_partitions)
        ]
        return self.spark.read.jdbc(
            self._url, self.name, predicates=predicates, properties=self._options
        )

    def _is_recorded(self, condition: str) -> bool:
        with self._transaction() as database:
            has_tables = database.has_table(self.name) and database.has_table(
                STEPS_TABLE
            )
            return has_tables and database.count(f"{STEPS_TABLE} WHERE {condition}") > 0

    def _write(self, df: DataFrame, mode: Mode, step: str | None) -> int:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        # Materialize first so the whole cluster computes the rows, not just the few tasks with a JDBC connection.
        serialized_df = checkpoint_table(serialize_nested_columns(df))
        row_count = serialized_df.count()
        try:
            serialized_df.write.jdbc(
                self._url, staging_table, mode="errorifexists", properties=self._options
            )
            with self._transaction() as database:
                self._check_rows(row_count, database.count(staging_table))
                self._publish(database, staging_table, mode, step)
            return row_count
        finally:
            with self._transaction() as database:
                if database.has_table(staging_table):
                    database.execute(f"DROP TABLE {staging_table}")

    def _publish(
        self, database: "_Database", staging_table: str, mode: Mode, step: str | None
    ) -> None:
        exists = database.has_table(self.name)
        if mode == "append" and exists:
            columns = ", ".join(f'"{name}"' for name in database.columns(staging_table))
            database.execute(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
            )
        else:
            if mode == "replace" and exists:
                database.execute(f"DROP TABLE {self.name}")
            database.rename(staging_table, self.name)
        self._record(database, step, keeps_earlier=mode == "append" and exists)

    def _record(
        self, database: "_Database", step: str | None, keeps_earlier: bool
    ) -> None:
        """Record the step, clearing earlier steps if the table was overwritten or dropped externally."""
        if database.has_table(STEPS_TABLE):
            statement = (
                f"UPDATE {STEPS_TABLE} SET is_last = 0"
                if keeps_earlier
                else f"DELETE FROM {STEPS_TABLE}"
            )
            database.execute(
                f"{statement} WHERE loaded = '{self.name}' AND is_last >= {keeps_earlier:d}"
            )
        elif step is not None:
            database.execute(f"CREATE TABLE {STEPS_TABLE} ({STEP_COLUMNS})")
        if step is not None:
            database.execute(
                f"INSERT INTO {STEPS_TABLE} VALUES ('{make_step_name(self.name, step)}', '{self.name}', 1)"
            )

    @contextmanager
    def _transaction(self) -> Iterator["_Database"]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Database(connection)
                connection.commit()
            finally:
                connection.rollback()


class _Database:
    """A wrapper for running SQL statements on an open JDBC connection."""

    def __init__(self, connection):
        self._statement = connection.createStatement()
        self._schema = connection.getSchema()
        self._about = connection.getMetaData()

    def execute(self, sql: str) -> None:
        self._statement.executeUpdate(sql)

    def count(self, from_clause: str) -> int:
        with closing(
            self._statement.executeQuery(f"SELECT COUNT(*) FROM {from_clause}")
        ) as result:
            result.next()
            return result.getLong(1)

    def columns(self, table: str) -> list[str]:
        with closing(
            self._statement.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
        ) as result:
            metadata = result.getMetaData()
            return [
                metadata.getColumnName(index + 1)
                for index in range(metadata.getColumnCount())
            ]

    def has_table(self, name: str) -> bool:
        stored_name = (
            name.upper() if self._about.storesUpperCaseIdentifiers() else name.lower()
        )
        with closing(
            self._about.getTables(None, self._schema, stored_name, None)
        ) as tables:
            while tables.next():
                # getTables treats the name as a LIKE pattern, where an underscore matches any character.
                if tables.getString("TABLE_NAME") == stored_name:
                    return True
        return False

    def rename(self, old: str, new: str) -> None:
        is_derby = "Derby" in self._about.getDatabaseProductName()
        self.execute(
            f"RENAME TABLE {old} TO {new}"
            if is_derby
            else f"ALTER TABLE {old} RENAME TO {new}"
        )
