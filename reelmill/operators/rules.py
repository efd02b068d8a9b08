"""Apply user-defined cleaning rules per record, value, column or row.

A rule maps columns to a column expression, so it runs in the JVM. Wrap logic that Spark's built-in functions
can't express with ``python_rule`` or ``pandas_rule``; the UDF receives only its input columns, in Arrow batches.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.columns import column, quoted

Rule = Callable[..., Column]
RecordRule = Callable[[Column], Column | Mapping[str, Column]]


def python_rule(func: Callable, return_type: str) -> Rule:
    """Wrap a scalar Python function as a UDF rule. Nulls map to None, and ``return_type`` is a Spark type."""
    return F.udf(func, return_type, useArrow=True)


def pandas_rule(func: Callable, return_type: str) -> Rule:
    """Wrap a vectorized function of pandas Series as a UDF rule. ``return_type`` is a Spark type."""
    return F.pandas_udf(func, return_type)


def map_records(df: DataFrame, rule: RecordRule) -> DataFrame:
    """Apply a rule to each full record, passed as a struct.

    The rule returns the fields to add or replace, as a struct or as a mapping from names to columns.
    """
    changes = rule(F.struct(*map(quoted, df.columns)))
    if isinstance(changes, Mapping):
        return df.withColumns(dict(changes))
    with_changes = df.withColumn("_changes", changes)
    fields = with_changes.schema["_changes"].dataType.names
    return with_changes.withColumns(
        {name: F.col("_changes")[name] for name in fields}
    ).drop("_changes")


def map_values(
    df: DataFrame, name: str, rule: Rule, into: str | None = None
) -> DataFrame:
    """Apply a rule to one column, replacing it unless ``into`` names another output column."""
    return df.withColumn(into or name, rule(column(name)))


def map_columns(df: DataFrame, names: Sequence[str], rule: Rule) -> DataFrame:
    """Apply the same rule to each column in ``names``, replacing its values."""
    return df.withColumns({name: rule(column(name)) for name in names})


def map_rows(df: DataFrame, names: Sequence[str], rule: Rule, into: str) -> DataFrame:
    """Derive the column ``into`` from several fields of each row, passed to the rule in order."""
    return df.withColumn(into, rule(*map(column, names)))
