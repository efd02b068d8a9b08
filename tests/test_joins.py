"""Check that salted joins return the same rows as unsalted joins and reduce partition skew."""

import pytest
from pyspark.sql import functions as F

from reelmill.operators.joins import (
    HotKeys,
    null_safe_join,
    salted_join,
    suffix_overlapping_columns,
)
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in a third of the rows, some null keys and some keys missing from the lookup."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 500)
    return spark.range(6_000).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return spark.range(450).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(like_a_cluster, skewed, lookup, how):
    assert HotKeys.count(skewed, ["key"]).slices.count() == 1
    assert_rows_equal(
        salted_join(skewed, lookup, ["key"], "id", how), skewed.join(lookup, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(like_a_cluster, skewed, lookup):
    def get_max_partition_rows(df):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert get_max_partition_rows(skewed.join(lookup, "key")) > 2_000
    assert get_max_partition_rows(salted_join(skewed, lookup, ["key"], "id")) < 1_200


def test_uniformly_distributed_keys_are_not_salted(spark, like_a_cluster):
    assert (
        HotKeys.count(
            spark.range(1_000).select((F.col("id") % 100).alias("key")), ["key"]
        ).slices
        is None
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(
    like_a_cluster, skewed, lookup
):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, lookup, ["key"], "id", "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            skewed, lookup.withColumn("key", F.col("key").cast("int")), ["key"], "id"
        )


def test_null_safe_join_matches_null_keys(spark):
    left = create_df(spark, [(None, "a"), (1, "b")], "key INT, Name STRING")
    right = create_df(spark, [(None, "c"), (2, "d")], "key INT, name STRING")
    joined = null_safe_join(
        *suffix_overlapping_columns(left, right, ["key"], ("_left", "_right")), ["key"]
    )
    assert joined.columns == ["key", "Name_left", "name_right"]
    assert_rows_equal(joined, [(None, "a", "c")])
