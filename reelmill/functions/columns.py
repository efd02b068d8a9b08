"""Small helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from typing import Any, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Builder = TypeVar("Builder", bound=Callable)


def built_once(build: Builder) -> Builder:
    """Memoize an expression builder per SparkContext.

    Every column operation is a JVM call, so building a large expression can take almost a second.
    """

    @lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args, **kwargs):
        return build(*args, **kwargs)

    return wraps(build)(
        lambda *args, **kwargs: build_cached(
            SparkContext._active_spark_context, *args, **kwargs
        )
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The top-level column with exactly this name, such as ``rating_0.5``."""
    return F.col(quoted(name))


def string_array_literal(values: Iterable[str]) -> Column:
    """A literal ``array<string>``, even of no texts."""
    return F.lit(list(values)).cast("array<string>")


def digest(*names: str) -> Column:
    """Return a SHA-256 digest of the named columns, for comparing wide rows without shuffling them."""
    return F.sha2(F.to_json(F.struct(*map(quoted, names))), 256)


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false, so that it is safe to negate."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def first_matching_label(cases: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def stack_rows(label_col: str, rows: Mapping[Any, Mapping[str, Column]]) -> Column:
    """Build a generator that emits one row per entry: its key in ``label_col``, followed by its expressions."""
    structs = [
        F.struct(F.lit(key).alias(label_col), *named(columns))
        for key, columns in rows.items()
    ]
    return F.inline(F.array(*structs))


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that downstream filters reuse it instead of inlining it."""
    return F.explode(F.array(value))
