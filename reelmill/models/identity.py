"""Entity resolution: cluster the pages and catalog rows that are transitively linked by shared film identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import json_values, patterns
from reelmill.functions.free_text import TITLE_ID
from reelmill.operators.components import connected_components
from reelmill.operators.joins import HotKeys, salted_join
from reelmill.operators.records import value_of
from reelmill.plans import infobox
from reelmill.scratch import checkpoint, checkpoint_table


def identity_clusters(pages_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return each raw row's key with its cluster's first member (root_source, root_order) and cluster_size.

    Rows are linked by title id or by a source-specific id: the page URL or catalog film id. Each source-specific id
    is first mapped to its minimum title id, so the graph only needs edges for conflicting title ids, and
    duplicate rows add no edges.
    """
    identifiers = checkpoint(
        _page_identifiers(pages_df).unionByName(_catalog_identifiers(catalog_df))
    )
    min_title_ids = identifiers.groupBy("own_id").agg(F.min("title_id").alias("anchor"))
    node = F.coalesce(
        "title_id", "anchor", "own_id", F.concat_ws(" ", "source", "src_order")
    ).alias("node")
    joined = salted_join(
        identifiers, min_title_ids, ["own_id"], spread_by="src_order", how="left"
    )
    row_nodes = checkpoint_table(joined.select("source", "src_order", node, "anchor"))

    components = connected_components(row_nodes, "node", "anchor")
    labelled = salted_join(
        row_nodes, components, ["node"], spread_by="src_order", how="left"
    )
    members = checkpoint(
        labelled.select(
            "source", "src_order", F.coalesce("component", "node").alias("cluster")
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min(F.when(F.col("source") == "catalog", F.col("src_order"))).alias(
            "first_in_catalog"
        ),
        F.min("src_order").alias("first"),
        F.count("*").alias("cluster_size"),
    )
    return (
        HotKeys.from_sizes(clusters, ["cluster"], "cluster_size")
        .join(members, clusters, spread_by="src_order")
        .select(
            "source",
            "src_order",
            F.when(F.isnull("first_in_catalog"), "wiki")
            .otherwise("catalog")
            .alias("root_source"),
            F.coalesce("first_in_catalog", "first").alias("root_order"),
            "cluster_size",
        )
    )


def _page_identifiers(pages_df: DataFrame) -> DataFrame:
    url = F.nullif(json_values.string_value(value_of("url")), F.lit(""))
    return infobox.parse_pages(pages_df, "url", "imdb_link").select(
        F.lit("wiki").alias("source"),
        "src_order",
        infobox.linked_title_id().alias("title_id"),
        F.concat(F.lit("address "), url).alias("own_id"),
    )


def _catalog_identifiers(catalog_df: DataFrame) -> DataFrame:
    def full_match_or_null(col_name: str, pattern: str) -> Column:
        return F.when(
            patterns.contains(F.col(col_name), rf"\A{pattern}\z"), F.col(col_name)
        )

    return catalog_df.select(
        F.lit("catalog").alias("source"),
        "src_order",
        full_match_or_null("imdb_id", TITLE_ID).alias("title_id"),
        F.concat(F.lit("number "), full_match_or_null("id", r"\d+")).alias("own_id"),
    )
