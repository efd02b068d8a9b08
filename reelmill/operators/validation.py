"""Cast string columns to their target types and report every cast failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.casts import is_blank
from reelmill.functions.columns import all_of, built_once, column, stack_rows


class ValidationError(ValueError):
    """Raised on fatal cast failures in strict mode. ``counts`` holds the failure count per column."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        super().__init__(
            "cells that can't be typed: "
            + ", ".join(f"{name} ({n})" for name, n in counts.items())
        )


@dataclass(frozen=True)
class TypeRule:
    """Casting rule for one string column. Blank strings are treated as null.

    ``read`` returns null for unparseable input. A failure in a ``fatal`` column rejects the row; otherwise
    the value just becomes null. In a ``required`` column, null is also a failure.
    """

    name: str
    read: Callable[[Column], Column]
    fatal: bool = False
    required: bool = False

    @built_once
    def value(self) -> Column:
        """Return the column cast to its target type."""
        return self.read(column(self.name))

    @built_once
    def passes(self) -> Column:
        """Return whether the value satisfies this rule. The result is never null."""
        is_parsed = F.isnotnull(self.value())
        return is_parsed if self.required else is_blank(column(self.name)) | is_parsed

    @built_once
    def problem(self) -> Column:
        """Return the failure reason, ``missing`` or ``unreadable``, or null for a valid value."""
        return F.when(
            ~self.passes(),
            F.when(is_blank(column(self.name)), "missing").otherwise("unreadable"),
        )


def is_castable(rules: Sequence[TypeRule]) -> Column:
    """Return whether the row has no fatal cast failures."""
    return all_of(rule.passes() for rule in rules if rule.fatal)


def rejection_reason(rules: Sequence[TypeRule]) -> Column:
    """Describe the row's fatal failures, e.g. ``budget missing, id unreadable``; null if there are none."""
    reasons = [
        F.concat(F.lit(f"{rule.name} "), rule.problem()) for rule in rules if rule.fatal
    ]
    return F.nullif(F.concat_ws(", ", *reasons), F.lit(""))


def cast_failures(
    df: DataFrame, rules: Sequence[TypeRule], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cast failure, with the ``keep`` columns, field, raw_text, problem and is_fatal."""
    results_by_field = {
        rule.name: {
            "raw_text": column(rule.name),
            "problem": rule.problem(),
            "is_fatal": F.lit(rule.fatal),
        }
        for rule in rules
    }
    return df.select(*keep, stack_rows("field", results_by_field)).filter(
        F.isnotnull("problem")
    )


def validate_casts(df: DataFrame, rules: Sequence[TypeRule]) -> None:
    """Raise ``ValidationError`` if there are any fatal cast failures.

    This requires a separate pass because Spark prunes the casts of unused columns.
    """
    count_exprs = [
        F.count_if(~rule.passes()).alias(rule.name) for rule in rules if rule.fatal
    ]
    counts = df.agg(*count_exprs).first().asDict() if count_exprs else {}
    if any(counts.values()):
        raise ValidationError({name: count for name, count in counts.items() if count})


def apply_types(
    df: DataFrame, rules: Sequence[TypeRule], strict: bool = False
) -> DataFrame:
    """Cast the columns. Drop rows with fatal failures or, if ``strict``, raise ``ValidationError``."""
    if strict:
        validate_casts(df, rules)
    else:
        df = df.filter(is_castable(rules))
    return df.withColumns({rule.name: rule.value() for rule in rules})
