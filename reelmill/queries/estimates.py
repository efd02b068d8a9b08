"""Approximate aggregations using mergeable, bounded-size sketches, for checks where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions import json_values
from reelmill.functions.casts import is_finite
from reelmill.functions.columns import evaluate_once, stack_rows
from reelmill.operators import records, sketches
from reelmill.plans import rating_reports
from reelmill.queries import inputs
from reelmill.sinks.destination import Destination, Target
from reelmill.sources.tables import read_table

PERCENTS = (1, 25, 50, 75, 99)


def approx_film_audience(
    spark: SparkSession,
    data_dir: str,
    destination: Target = None,
    recent_from: int = 2020,
) -> DataFrame:
    """Estimate each film's distinct rater count, overall and in recent years.

    Writes one sketch per film and year to ``audience_sketches`` and computes both estimates from that table.
    """
    sketch_table = Destination.at(spark, destination).table("audience_sketches")
    sketch_table.replace(
        rating_reports.yearly_audiences(read_table(spark, data_dir, "ratings"))
    )
    period_filters = {
        "raters": F.lit(True),
        "recent_raters": F.col("year") >= recent_from,
    }
    return rating_reports.audience_estimates(sketch_table.read(), period_filters)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each infobox key to distinguish identifiers from categorical fields."""
    cells_df = records.all_cells(
        records.parse_records(read_table(spark, data_dir, "wiki_records"))
    )
    values_df = cells_df.select(
        "field", evaluate_once(json_values.equality_key(F.col("value"))).alias("value")
    )
    return sketches.distinct_estimates(values_df, "value", by=["field"])


def approx_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate quantiles of rating values, rating timestamps and positive catalog measures."""

    def unpivot_columns(*col_names: str) -> Column:
        return stack_rows(
            "field", {name: {"value": F.col(name).cast("double")} for name in col_names}
        )

    ratings_df = read_table(spark, data_dir, "ratings").select(
        unpivot_columns("rating", "rated_epoch")
    )
    catalog_df = inputs.clean_catalog(spark, data_dir).select(
        unpivot_columns("budget", "revenue", "runtime", "popularity")
    )
    values_df = ratings_df.filter(is_finite(F.col("value"))).unionByName(
        catalog_df.filter(F.col("value") > 0)
    )
    return sketches.approx_quantiles(values_df, "value", percents, by=["field"])


def approx_most_rated_films(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find films with at least ``1 / one_in`` of all ratings (heavy hitters), without counting every film."""
    return sketches.frequent_values(
        read_table(spark, data_dir, "ratings"), "movie_id", one_in
    )
