"""Jobs that apply user-defined cleaning rules to the catalog. The default rules serve as examples of each type."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.casts import decimal_number
from reelmill.operators import rules
from reelmill.operators.reconcile import is_null_or_empty
from reelmill.operators.rules import Rule
from reelmill.sources.tables import read_table

AMOUNTS = ("budget", "revenue", "runtime")


def title_or_original(record: Column) -> Mapping[str, Column]:
    """Record rule: fall back to the original title when the title is null or empty."""
    return {
        "title": F.when(
            is_null_or_empty(record["title"]), record["original_title"]
        ).otherwise(record["title"])
    }


def word_count(text: Column) -> Column:
    """Cell rule: count the space-separated words."""
    return F.regexp_count(text, F.lit("[^ ]+"))


def number_or_zero(text: Column) -> Column:
    """Column rule: parse the text as a number, defaulting to 0 if it is missing or invalid."""
    return F.zeroifnull(decimal_number(text))


def profit(revenue: Column, budget: Column) -> Column:
    """Row rule: return revenue minus budget if both are positive, otherwise null."""
    return F.when((revenue > 0) & (budget > 0), revenue - budget)


def apply_user_rules(
    spark: SparkSession,
    data_dir: str,
    record_rule: rules.RecordRule = title_or_original,
    cell_rule: Rule = word_count,
    column_rule: Rule = number_or_zero,
    row_rule: Rule = profit,
) -> DataFrame:
    """Apply the record, cell, column and row rules to the whole catalog, in that order."""
    return (
        read_table(spark, data_dir, "catalog_rows")
        .transform(rules.map_records, record_rule)
        .transform(rules.map_values, "title", cell_rule, into="title_words")
        .transform(rules.map_columns, AMOUNTS, column_rule)
        .transform(rules.map_rows, ["revenue", "budget"], row_rule, into="profit")
        .select("src_order", "title", "title_words", *AMOUNTS, "profit")
    )


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from titles with a pandas UDF, since Spark has no built-in Unicode decomposition."""

    def strip_accents(titles: pd.Series) -> pd.Series:
        decomposed = titles.astype("string").str.normalize("NFD")
        return decomposed.str.replace("[\u0300-\u036f]", "", regex=True).str.normalize(
            "NFC"
        )

    titles_df = read_table(spark, data_dir, "catalog_rows").select("src_order", "title")
    return rules.map_values(
        titles_df,
        "title",
        rules.pandas_rule(strip_accents, "string"),
        into="plain_title",
    )


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse budget, revenue and runtime in the monthly exports; missing or invalid values become 0."""
    updates_df = read_table(spark, data_dir, "catalog_updates").select(
        "src_order", *AMOUNTS
    )
    return rules.map_columns(updates_df, AMOUNTS, number_or_zero)


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit from revenue and budget for each monthly export row."""
    return rules.map_rows(
        map_columns(spark, data_dir), ["revenue", "budget"], profit, into="profit"
    ).drop("runtime")
