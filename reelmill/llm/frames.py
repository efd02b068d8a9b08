"""Utilities for passing text to Python in size-bounded batches, and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelmill.functions.columns import column, with_value
from reelmill.llm.arrays import offsets, run_start_mask

# Texts are processed in slices small enough to fit in the CPU cache.
RUN_BYTES = 2**19
ROW_OVERHEAD_BYTES = 32
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

MAX_BROADCAST_ROWS = 2_000_000


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def batch_slices(
    values: pa.Array | pa.ChunkedArray, target_bytes: int = RUN_BYTES
) -> Iterator[slice]:
    """Split a string or binary column into consecutive slices of about ``target_bytes`` plus at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(run_start_mask(offsets(sizes)[:-1] // target_bytes))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


@contextmanager
def batches_of(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Temporarily set the approximate Arrow batch size for actions run inside the block."""
    previous_value = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, batch_bytes)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_value)


def text_udf(batch_fn: Callable[..., Sequence], fields: str) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a struct with the DDL schema ``fields``.

    ``batch_fn`` receives a batch of texts as bytes and the extra columns as lists. It returns one sequence per field.
    """
    return_type = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(return_type)

    def compute_batch(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in batch_slices(texts):
            outputs = batch_fn(
                as_bytes(texts[row_slice]),
                *[col[row_slice].to_pylist() for col in extra_cols],
            )
            columns = [
                pa.array(values, field.type)
                for values, field in zip(outputs, arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    return F.arrow_udf(compute_batch, return_type)


def cache_per_worker[Built](
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Broadcast ``arguments`` and return a getter that tasks call to lazily build and cache ``build(*arguments)``.

    The arguments must be plain data of bounded size. Python workers retain broadcasts across tasks, so the cached
    object and any state it accumulates are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_build


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing existing columns with the same names."""
    names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in names})


def estimate_row_bytes(text: str) -> Column:
    """Estimate a row's in-memory size in bytes from its text column."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Triggers a count and assumes a few numeric columns."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """Hash all values in the ``row`` struct, regardless of data type."""

    def iter_hash_inputs(struct: Column, schema: StructType) -> Iterator[Column]:
        for field in schema:
            value = struct[field.name]
            data_type = field.dataType
            yield F.isnull(value)
            yield from (
                iter_hash_inputs(value, data_type)
                if isinstance(data_type, StructType)
                else [value.cast("string")]
            )

    # The lambda hides the fields from constraint propagation, whose cost would otherwise double with each field.
    schema = rows.schema["row"].dataType
    return F.xxhash64(
        F.lit(seed),
        with_value(
            F.col("row"), lambda row: F.xxhash64(*iter_hash_inputs(row, schema))
        ),
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of ``row`` followed by ``extra_cols``, which replace fields with the same names."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in field_names], *extra_cols
    )
