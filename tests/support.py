"""Test helpers for building small tables and comparing Spark results against DuckDB."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def force_join_salting(monkeypatch) -> None:
    """Lower the hot-key threshold so that joins are salted even on tiny tables."""
    monkeypatch.setattr("reelmill.operators.joins.MIN_HOT_ROWS", 2)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def evaluate(
    spark: SparkSession, column_fn, inputs, input_type: str = "STRING"
) -> list:
    """Apply a column function to each input and return the results in input order."""
    result_df = create_df(
        spark, enumerate(inputs), f"place INT, x {input_type}"
    ).select("place", column_fn(F.col("x")))
    return [
        value for _, value in sorted(result_df.collect(), key=lambda row: row.place)
    ]


def write_tables(folder: Path, **tables: list) -> str:
    """Write all source tables as Parquet from tuple or dict rows. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (field, ARROW_TYPES[sql_type])
                for field, sql_type in map(str.split, ddl.split(","))
            ]
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def read_delivered_files(data_dir: str, table_name: str) -> list[tuple[int, str]]:
    """Return the (file_no, file_text) rows from a table of delivered files."""
    return run_duckdb_query(data_dir, f"SELECT file_no, file_text FROM {table_name}")


def write_numbered_files(folder: Path, files, extension: str) -> str:
    """Write (file_no, file_text) pairs as numbered files."""
    folder.mkdir(exist_ok=True)
    for file_no, text in files:
        (folder / f"delivery_{file_no}.{extension}").write_bytes(text.encode())
    return str(folder)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort rows so that small floating-point differences don't affect their order."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame | list, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a floating-point tolerance of 1e-9."""
    actual_rows, expected_rows = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        expected_dtypes = [
            (name, SPARK_TYPES.get(str(sql_type), str(sql_type).lower()))
            for name, sql_type, *_ in result.description
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} instead of {expected_dtypes}"
        assert_rows_equal(actual, result.fetchall())


def measure_bytes_read(spark: SparkSession, action) -> int:
    """Run the action and return the file bytes read during it, by both tasks and the driver, in a local session."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
    hadoop_fs.getLocal(spark._jsc.hadoopConfiguration())
    statistics = hadoop_fs.getGlobalStorageStatistics().get("file")
    bytes_before = statistics.getLong("bytesRead")
    action()
    return statistics.getLong("bytesRead") - bytes_before


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df: DataFrame) -> list[tuple[int, int]]:
    """Execute the plan and return (rows written, partition count) for each shuffle."""

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def measure_rows_per_task(df: DataFrame) -> float:
    """Return the highest mean row count per partition across the plan's shuffles."""
    return max(
        num_rows / num_partitions
        for num_rows, num_partitions in collect_shuffle_stats(df)
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, unpartitioned windows or Python UDF evaluation."""
    plan = get_physical_plan(df)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython", plan), plan
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    ), plan


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
