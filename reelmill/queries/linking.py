"""Record linkage, schema matching, similarity and graph jobs for relationships the IMDb ID alone cannot resolve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.models import identity, key_aliases, matching, recommender
from reelmill.operators.bipartite import page_rank
from reelmill.operators.records import parse_records
from reelmill.operators.reshape import union_all
from reelmill.plans.infobox import ALIASES, ALT_TITLE_KEYS, FILM_PAGE, TYPED_KEYS
from reelmill.plans.movies import film_credits
from reelmill.queries import inputs
from reelmill.sources.tables import read_table


def fuzzy_title_links(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find candidate catalog matches by title similarity and year for film pages without a valid IMDb link."""
    pages_df = read_table(spark, data_dir, "wiki_records")
    return matching.link_by_title(
        pages_df, inputs.clean_catalog(spark, data_dir), threshold
    )


def learn_film_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a matching model on linked pairs, then score each film page and predict its catalog match."""
    return matching.predict_matches(
        read_table(spark, data_dir, "wiki_records"),
        inputs.clean_catalog(spark, data_dir),
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages and catalog rows by film, using connected components over shared identifiers."""
    return identity.identity_clusters(
        *[
            read_table(spark, data_dir, name)
            for name in ("wiki_records", "catalog_rows")
        ]
    )


def suggest_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest mappings from rare or new keys in both crawls to canonical keys."""
    pages_df = union_all(
        [
            read_table(spark, data_dir, "wiki_records"),
            inputs.recrawled_pages(spark, data_dir),
        ]
    )
    canonical_keys = (*TYPED_KEYS, "year", "alt_titles")
    aliases = {**ALIASES, "alt_titles": ALT_TITLE_KEYS}
    return key_aliases.suggest_aliases(
        parse_records(pages_df), (*canonical_keys, *FILM_PAGE.none_of), aliases
    )


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar films for each film, by Jaccard similarity of the users who liked them."""
    return recommender.similar_films(read_table(spark, data_dir, "ratings"))


def rank_people(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Score cast and crew by PageRank on the credits graph, as a measure of prominence."""
    scores_df = page_rank(
        film_credits(inputs.film_table(spark, data_dir)),
        "person",
        "imdb_id",
        iterations,
    )
    return scores_df.select("person", F.col("degree").alias("film_count"), "score")
