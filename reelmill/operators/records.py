"""Schemaless JSON records: parsing, filtering by key, merging aliases, nesting keys and pivoting to columns.

A parsed record is stored in the ``record`` column. ``record[key]`` is a JSON value, or SQL null if the key
is absent; see ``functions.json_values`` for reading it.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions import json_values
from reelmill.functions.columns import (
    any_of,
    built_once,
    evaluate_once,
    first_matching_label,
    quoted,
    stack_rows,
    string_array_literal,
    with_value,
)

RECORD = "record"

Aliases = Mapping[str, Sequence[str]]
"""Maps each canonical key to its aliases, highest precedence first. The canonical key has the lowest precedence."""


def parse_records(
    df: DataFrame, keys: Iterable[str] | None = None, json_col: str = "record_json"
) -> DataFrame:
    """Parse a JSON string column into ``record``, which is null where the input isn't a JSON object.

    Keys match exactly, and duplicate keys keep their last value. Without ``keys``, the record is a map of
    all entries. With ``keys``, only those keys are parsed and may be looked up.
    """
    selected_keys = list(dict.fromkeys(keys or ()))
    names_are_distinct = len({key.lower() for key in selected_keys}) == len(
        selected_keys
    )
    if selected_keys and names_are_distinct:
        record = json_values.parse_object(F.col(json_col), selected_keys)
    else:
        record = with_value(
            json_values.parse_object(F.col(json_col)), _deduplicate_map_keys
        )
    return df.withColumn(RECORD, evaluate_once(record))


def _deduplicate_map_keys(record: Column) -> Column:
    keys = F.map_keys(record)
    last_entries = F.filter(
        F.map_entries(record),
        lambda entry, index: index
        == F.size(keys) - F.array_position(F.reverse(keys), entry["key"]),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(record)


@built_once
def value_of(*spellings: str) -> Column:
    """Return the value of the first key in ``spellings`` that the record contains, even if it is JSON null."""
    record = F.col(RECORD)
    values = [record[key] for key in spellings]
    return values[0] if len(values) == 1 else F.coalesce(*values)


def has_key(*spellings: str) -> Column:
    """Check whether the record contains any of the keys, regardless of value."""
    return F.isnotnull(value_of(*spellings)) if spellings else F.lit(False)


@dataclass(frozen=True)
class KeyFilter:
    """Accepts records with at least one key in ``any_of``, every key in ``all_of`` and no key in ``none_of``."""

    any_of: tuple[str, ...] = ()
    all_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """All keys referenced by the filter."""
        return (*self.any_of, *self.all_of, *self.none_of)

    @built_once
    def accepts(self) -> Column:
        """Return whether the record passes all three checks."""
        return ~any_of(self._failures())

    def verdict(self, failed: tuple[str, str, str], passed: str) -> Column:
        """Return the ``failed`` label of the first failing check, or ``passed`` if all three pass."""
        return F.coalesce(*map(F.when, self._failures(), failed), F.lit(passed))

    def _failures(self) -> list[Column]:
        return [
            ~has_key(*self.any_of) if self.any_of else F.lit(False),
            any_of(~has_key(key) for key in self.all_of),
            has_key(*self.none_of),
        ]


def spellings(aliases: Aliases, *keys: str) -> list[str]:
    """Expand each canonical key into its aliases in precedence order, followed by the key itself."""
    return [name for key in keys for name in (*aliases.get(key, ()), key)]


def merge_aliases(records: DataFrame, aliases: Aliases) -> DataFrame:
    """Store the highest-precedence value under each canonical key and remove the aliases."""
    other_entries = F.map_filter(
        RECORD, lambda key, _: ~key.isin(spellings(aliases, *aliases))
    )
    resolved_entries = F.map_from_arrays(
        string_array_literal(aliases),
        F.array(*[value_of(*spellings(aliases, key)) for key in aliases]),
    )
    present_entries = F.map_filter(
        resolved_entries, lambda _, value: F.isnotnull(value)
    )
    return records.withColumn(RECORD, F.map_concat(other_entries, present_entries))


def resolve_aliases(records: DataFrame, aliases: Aliases) -> DataFrame:
    """Return one row per record and resolved canonical key (``field``), with its ``source_key`` and ``value``."""
    resolved = {
        field: {
            "source_key": first_matching_label(
                {key: has_key(key) for key in spellings(aliases, field)}
            ),
            "value": value_of(*spellings(aliases, field)),
        }
        for field in aliases
    }
    return (
        records.select("*", stack_rows("field", resolved))
        .filter(F.isnotnull("value"))
        .drop(RECORD)
    )


def find_alias_conflicts(records: DataFrame, aliases: Aliases) -> DataFrame:
    """Return one row per record and key whose conflicting items would be discarded by merging aliases."""
    candidates = {}
    for field in aliases:
        keys = spellings(aliases, field)
        resolved = {
            "field": F.lit(field),
            "kept_key": first_matching_label({key: has_key(key) for key in keys}),
            "kept": value_of(*keys),
        }
        candidates.update(
            {key: {**resolved, "lost": value_of(key)} for key in keys[1:]}
        )
    return (
        records.select("*", stack_rows("lost_key", candidates))
        .filter(
            json_values.has_value(F.col("lost"))
            & (F.col("lost_key") != F.col("kept_key"))
        )
        .withColumns(
            {
                f"{name}_items": json_values.items(F.col(name))
                for name in ("lost", "kept")
            }
        )
        .filter(~F.equal_null("lost_items", "kept_items"))
        .drop(RECORD, "lost", "kept")
    )


def nest_keys(records: DataFrame, keys: Sequence[str], into: str) -> DataFrame:
    """Move ``keys`` from each record to the map column ``into``, which is null if none are present."""
    nested = F.map_filter(RECORD, lambda key, _: key.isin(*keys))
    return records.withColumns(
        {
            into: with_value(
                nested, lambda entries: F.when(F.size(entries) > 0, entries)
            ),
            RECORD: F.map_filter(RECORD, lambda key, _: ~key.isin(*keys)),
        }
    )


def all_cells(records: DataFrame) -> DataFrame:
    """Explode each record into one (``field``, ``value``) row per key, including JSON null values."""
    return records.select("*", F.explode(RECORD).alias("field", "value")).drop(RECORD)


def select_cells(
    records: DataFrame, fields: Sequence[str], aliases: Aliases | None = None
) -> DataFrame:
    """Explode each record into one (``field``, ``value``) row per requested field that has a value."""
    cells = {
        field: {"value": value_of(*spellings(aliases or {}, field))} for field in fields
    }
    stacked = records.select("*", stack_rows("field", cells))
    return stacked.filter(json_values.has_value(F.col("value"))).drop(RECORD)


def collect_pivot_keys(df: DataFrame, max_width: int | None = None) -> list[str]:
    """Collect the sorted distinct ``field`` values to pivot on. Raise if their count exceeds ``max_width``, if set."""
    keys = df.select("field").distinct()
    if max_width is not None and keys.count() > max_width:
        raise ValueError(
            f"the records have more than {max_width} keys; keep them as cells instead of columns"
        )
    return sorted(row.field for row in keys.collect())


def build_column_names(
    keys: Sequence[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a snake_case column name, adding a numeric suffix on collisions."""
    used_names = {name.lower() for name in taken}
    column_names = {}
    for key in keys:
        base_name = "_".join(re.findall(r"[a-z0-9]+", key.lower()))
        base_name = (
            base_name if base_name[:1].isalpha() else f"key_{base_name}".rstrip("_")
        )
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        column_names[key] = name
    return column_names


def pivot_records(records: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
    """Pivot ``record`` into one array column per key, using the mapping from ``build_column_names``."""
    selected_entries = F.map_filter(RECORD, lambda key, _: key.isin(*column_names))
    items = F.transform_values(
        selected_entries, lambda _, value: json_values.items(value)
    )
    items_by_index = F.transform_keys(
        items, lambda key, _: F.array_position(string_array_literal(column_names), key)
    )
    columns = [
        f"{RECORD}[{index}] AS {quoted(name)}"
        for index, name in enumerate(column_names.values(), 1)
    ]
    return (
        records.withColumn(RECORD, items_by_index)
        .selectExpr("*", *columns)
        .drop(RECORD)
    )


def unpivot_records(wide_df: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
    """Reverse ``pivot_records``, returning one row per non-null cell with its key (``field``) and ``items``."""
    cells = F.expr(
        f"CAST(array({', '.join(map(quoted, column_names.values()))}) AS ARRAY<ARRAY<STRING>>)"
    )
    id_cols = [
        quoted(name) for name in wide_df.columns if name not in column_names.values()
    ]
    long_df = wide_df.select(
        *id_cols, F.posexplode(cells).alias("_place", "items")
    ).filter(F.isnotnull("items"))
    return long_df.select(
        *id_cols,
        string_array_literal(column_names)[F.col("_place")].alias("field"),
        "items",
    )


def build_column_mapping(
    spark: SparkSession, column_names: Mapping[str, str]
) -> DataFrame:
    """Convert the result of ``build_column_names`` to a DataFrame of ``field`` and ``column_name``."""
    mapping = F.map_from_arrays(
        string_array_literal(column_names), string_array_literal(column_names.values())
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(mapping).alias("field", "column_name")
    )
