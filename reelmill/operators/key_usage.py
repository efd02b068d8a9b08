"""Key profiling for parsed records: value types, completeness and schema drift between two datasets."""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions import json_values
from reelmill.functions.columns import first_matching_label, named
from reelmill.functions.statistics import sum_counts
from reelmill.operators.ordering import number_rows
from reelmill.operators.profiling import SPARSE_NULL_THRESHOLD, is_sparse
from reelmill.operators.records import RECORD, all_cells
from reelmill.operators.reshape import text_rows, union_all
from reelmill.scratch import checkpoint


def profile_keys(records: DataFrame, order: str) -> DataFrame:
    """Return the alphabetical rank, record counts by value type and minimum ``order`` for each key (``field``)."""
    value_type = F.col("kind")
    key_stats = (
        all_cells(records)
        .withColumn("kind", json_values.kind(F.col("value")))
        .groupBy("field")
        .agg(
            F.count("*").alias("record_count"),
            *[
                F.count_if(value_type == name).alias(f"{name}_count")
                for name in ("null", "string", "list")
            ],
            F.count_if(~value_type.isin("null", "string", "list")).alias("other_count"),
            F.min(order).alias(f"first_{order}"),
        )
    )
    return number_rows(key_stats, ["field"], "place").select(
        "field", "place", *key_stats.columns[1:]
    )


def key_completeness(
    records: DataFrame,
    columns: Sequence[str] = (),
    null_share: float = SPARSE_NULL_THRESHOLD,
) -> DataFrame:
    """Return ``null_count``, ``row_count`` and ``kept`` (true unless sparse) for each key (``field``).

    The top-level ``columns`` are profiled too, and take precedence over record keys with the same name.
    """
    record_fields = F.map_filter(
        F.coalesce(RECORD, F.create_map()), lambda key, _: ~key.isin(*columns)
    )
    populated_flags = F.map_concat(
        F.transform_values(
            record_fields, lambda _, value: json_values.has_value(value)
        ),
        *[F.create_map(F.lit(name), F.isnotnull(name)) for name in columns],
    )
    cells = records.select(
        F.posexplode_outer(populated_flags).alias("place", "field", "is_filled")
    )
    # Flag each record's first cell to get the record count in the same pass.
    cells = cells.withColumn("is_first", F.zeroifnull("place") == 0)
    counts = checkpoint(
        union_all([cells, text_rows(records.sparkSession, "field", columns)])
        .groupBy("field")
        .agg(
            F.count_if("is_filled").alias("filled"),
            F.count_if("is_first").alias("records"),
        )
    )
    row_count = F.lit(counts.agg(sum_counts("records")).first()[0]).cast("bigint")
    null_count = row_count - F.col("filled")
    is_retained = ~is_sparse(null_count, row_count, null_share)
    metrics = {"null_count": null_count, "row_count": row_count, "kept": is_retained}
    return counts.filter(F.isnotnull("field")).select("field", *named(metrics))


def key_drift(
    old_df: DataFrame, new_df: DataFrame, tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return the record count and share in both datasets, and a drift ``status``, for each key (``field``).

    The status is ``new``, ``gone``, ``shifted`` (the share changed by more than ``tolerance``) or ``stable``.
    """
    # Count every record under a null key as well, to get both totals in the same pass.
    keys = F.concat(
        F.array(F.lit(None).cast("string")), F.coalesce(F.map_keys(RECORD), F.array())
    )
    counts = checkpoint(
        old_df.select(F.explode(keys).alias("field"), F.lit(False).alias("is_new"))
        .union(new_df.select(F.explode(keys), F.lit(True)))
        .groupBy("field")
        .agg(
            F.count_if(~F.col("is_new")).alias("old_count"),
            F.count_if("is_new").alias("new_count"),
        )
    )
    _, *totals = counts.filter(F.isnull("field")).first() or (None, 0, 0)
    old_total, new_total = (max(total, 1) for total in totals)

    old_count = F.col("old_count")
    new_count = F.col("new_count")
    # Compare with integer arithmetic, since floating-point error could push the difference over the tolerance.
    scaled_diff = F.abs(
        old_count.cast("decimal(18,0)") * new_total
        - new_count.cast("decimal(18,0)") * old_total
    )
    has_drift = scaled_diff > Decimal(int(old_total * new_total * tolerance))
    status = first_matching_label(
        {"new": old_count == 0, "gone": new_count == 0, "shifted": has_drift},
        otherwise="stable",
    )
    metrics = {
        "old_share": old_count / old_total,
        "new_share": new_count / new_total,
        "status": status,
    }
    return counts.filter(F.isnotnull("field")).withColumns(metrics)
