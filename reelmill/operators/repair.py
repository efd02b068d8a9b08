"""Repair CSV rows that were split in two by an unquoted line break."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.columns import all_of, column
from reelmill.operators.ordering import with_previous


def rejoin_split_rows(df: DataFrame, order: str, broken_in: str) -> DataFrame:
    """Return one merged row for each pair of adjacent rows split by a line break in the column ``broken_in``.

    The first half has only nulls after that column. The second starts with the remaining text, so its fields
    are shifted left and its trailing fields are null. The merged row keeps the first half's ``order`` and stores
    the second's in ``continued_in``. Only ``order`` and two flags per row are shuffled to find the pairs.
    """
    fields = [name for name in df.columns if name != order]
    split_index = fields.index(broken_in)
    cols_before = fields[:split_index]
    cols_after = fields[split_index + 1 :]
    is_first_half = F.isnotnull(column(broken_in)) & all_of(
        F.isnull(column(name)) for name in cols_after
    )
    is_second_half = ~is_first_half & all_of(
        F.isnull(column(name)) for name in fields[len(cols_after) + 1 :]
    )

    flags = df.select(
        order, is_first_half.alias("opens"), is_second_half.alias("closes")
    )
    pairs = (
        with_previous(flags, [], [order], [order, "opens"], "previous")
        .filter(F.col("closes") & F.col("previous")["opens"])
        .select(
            F.col("previous")[order].alias(order), F.col(order).alias("continued_in")
        )
    )
    realigned_cols = [
        column(source).alias(target)
        for source, target in zip(fields, ["_rest", *cols_after])
    ]
    return (
        pairs.join(
            df.filter(is_first_half).select(
                order, *map(column, [*cols_before, broken_in])
            ),
            order,
        )
        .join(
            df.filter(is_second_half).select(
                F.col(order).alias("continued_in"), *realigned_cols
            ),
            "continued_in",
        )
        .withColumn(broken_in, F.concat_ws("\n", column(broken_in), "_rest"))
        .select(order, "continued_in", *map(column, fields))
    )
