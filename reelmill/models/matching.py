"""Record linkage between film pages and catalog rows, for pages whose IMDb link is missing or unreliable."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions import json_values
from reelmill.functions.casts import whole_number
from reelmill.functions.columns import (
    digest,
    evaluate_once,
    first_matching_label,
    named,
    stack_rows,
)
from reelmill.functions.free_text import extract_entry_names
from reelmill.functions.patterns import letters_and_digits, trigrams
from reelmill.functions.statistics import clip, jaccard
from reelmill.models.linear import LinearModel
from reelmill.operators.dedup import keep_first
from reelmill.operators.joins import HotKeys, salted_join, suffix_overlapping_columns
from reelmill.operators.ordering import with_previous
from reelmill.operators.reconcile import to_normalized_set
from reelmill.operators.records import value_of
from reelmill.operators.reshape import union_all
from reelmill.operators.similarity import similar_texts
from reelmill.plans import infobox
from reelmill.scratch import checkpoint, checkpoint_table

FILM_PAGE_LINK_OPTIONAL = replace(infobox.FILM_PAGE, all_of=())
YEAR_TOLERANCE = 1
MIN_CANDIDATE_SIMILARITY = 0.5
MATCH_PROBABILITY_THRESHOLD = 0.5

PAGE_KEY = "src_order_wiki"
CATALOG_KEY = "src_order_kaggle"
PAIR_KEYS = (PAGE_KEY, CATALOG_KEY)
ORDER_COLUMNS = ("src_order",)


def _page_year() -> Column:
    """Return the page's year if it is a whole JSON number."""
    return whole_number(json_values.as_json(value_of("year")))


def _parse_film_pages(pages: DataFrame, *keys: str) -> DataFrame:
    return infobox.filter_film_pages(
        pages, "year", *keys, rule=FILM_PAGE_LINK_OPTIONAL
    ).withColumn("year", _page_year())


def match_titles(pages: DataFrame, films: DataFrame, threshold: float) -> DataFrame:
    """Return ``PAIR_KEYS`` and similarity for all pairs of rows with similar titles.

    Both inputs need src_order, title and year. Years may differ by up to ``YEAR_TOLERANCE``.
    Titles are compared by the trigrams of their letters and digits.
    """
    text = letters_and_digits(F.col("title")).alias("text")
    year = F.col("year").cast("bigint")
    year_offsets = range(-YEAR_TOLERANCE, YEAR_TOLERANCE + 1)
    year_blocks = F.explode(
        F.array_compact(
            F.array(*[F.try_add(year, F.lit(offset)) for offset in year_offsets])
        )
    ).alias("block")
    left = checkpoint(
        pages.select(F.col("src_order").alias(PAGE_KEY), text, year_blocks)
    )
    right = checkpoint(
        films.select(F.col("src_order").alias(CATALOG_KEY), text, year.alias("block"))
    )
    matches = checkpoint_table(similar_texts(left, right, threshold))
    for df, text_col, id_col in [
        (left, "left_text", PAGE_KEY),
        (right, "right_text", CATALOG_KEY),
    ]:
        matches = salted_join(
            df.withColumnRenamed("text", text_col),
            matches,
            ["block", text_col],
            spread_by=id_col,
        )
    return matches.select(*PAIR_KEYS, "similarity")


def link_by_title(pages: DataFrame, catalog: DataFrame, threshold: float) -> DataFrame:
    """Match film pages that have no usable IMDb link to a cleaned catalog using ``match_titles``."""
    title = json_values.string_value(value_of("title")).alias("title")
    unlinked = (
        _parse_film_pages(pages, "title")
        .filter(F.isnull("imdb_id"))
        .select("src_order", title, "year")
    )
    return match_titles(
        unlinked, catalog.withColumn("year", F.year("release_date")), threshold
    )


def predict_matches(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each film page's link and propose a catalog row for pages without a confirmed one.

    The model doesn't use ids as features. Linked pairs, which are mostly correct, are its positive examples;
    similar titles with different ids and deliberately mismatched pairs are its negative examples.

    A page's ``link`` is ``found`` in the catalog, ``dangling`` or ``absent``. For a found link, ``verdict`` is
    ``confirmed`` or ``suspect``. A page without a confirmed link gets its best match as ``proposed`` if the
    ``probability`` is at least 0.5. A page with neither a found link nor a proposal is ``unmatched``.
    """
    films = _catalog_attributes(catalog)
    wiki = _with_link(_page_attributes(pages), films)
    all_pages = wiki.select("src_order", "digest", "title", "link").toDF(
        PAGE_KEY, "digest_wiki", "title_wiki", "link"
    )
    is_match = F.col("probability") >= MATCH_PROBABILITY_THRESHOLD
    is_link = F.col("label") == 1
    scored = (
        _with_probability(_candidate_pairs(wiki, films))
        .drop("agreements")
        .filter(is_link | is_match)
    )
    scored = checkpoint_table(
        salted_join(
            checkpoint_table(scored), all_pages, [PAGE_KEY], spread_by=CATALOG_KEY
        )
    )
    link_verdicts = scored.filter(is_link).withColumn(
        "verdict", first_matching_label({"confirmed": is_match}, "suspect")
    )

    best_matches = keep_first(
        scored.filter(is_match), ["digest_wiki"], [F.desc("probability"), CATALOG_KEY]
    )
    best_matches = best_matches.select(
        "digest_wiki", CATALOG_KEY, "title_kaggle", "probability"
    )
    unconfirmed = all_pages.join(
        link_verdicts.filter(is_match).select(PAGE_KEY).distinct(), PAGE_KEY, "anti"
    )
    proposals = HotKeys.count(all_pages, ["digest_wiki"]).join(
        unconfirmed, best_matches, spread_by=PAGE_KEY, how="left"
    )
    verdict = first_matching_label(
        {"proposed": F.isnotnull(CATALOG_KEY), "unmatched": F.col("link") != "found"}
    )
    verdicts = union_all(
        [
            link_verdicts,
            proposals.withColumn("verdict", verdict).filter(F.isnotnull("verdict")),
        ]
    )
    return verdicts.select(
        *PAIR_KEYS, "title_wiki", "title_kaggle", "link", "probability", "verdict"
    )


def _with_link(wiki: DataFrame, films: DataFrame) -> DataFrame:
    """Add the ``link`` status and ``linked_row``, the first catalog row with the page's IMDb id."""
    first_rows = films.groupBy("imdb_id").agg(F.min("src_order").alias("linked_row"))
    status = first_matching_label(
        {"found": F.isnotnull("linked_row"), "dangling": F.isnotnull("imdb_id")},
        otherwise="absent",
    )
    return checkpoint(
        salted_join(wiki, first_rows, ["imdb_id"], "src_order", how="left").withColumn(
            "link", status
        )
    )


def _candidate_pairs(wiki: DataFrame, films: DataFrame) -> DataFrame:
    """Build the pairs for training and scoring, with ``agreements`` features. ``label`` is set only for found links.

    An id may be duplicated on both sides, so its first page is paired with all its catalog rows and its other
    pages only with the first row. Rows with identical attributes would score the same, so they are deduplicated
    before title matching. Pairs far outnumber the input rows, so they omit the digest and store a title instead
    of its trigrams.
    """
    title_pairs = match_titles(
        *[keep_first(side, ["digest"], ORDER_COLUMNS) for side in (wiki, films)],
        MIN_CANDIDATE_SIMILARITY,
    )
    wiki, films = suffix_overlapping_columns(wiki, films, [], ("_wiki", "_kaggle"))
    first_pages = wiki.groupBy(F.col("imdb_id_wiki").alias("imdb_id_kaggle")).agg(
        F.min(PAGE_KEY).alias(PAGE_KEY)
    )
    links = salted_join(films, first_pages, ["imdb_id_kaggle"], spread_by=CATALOG_KEY)
    links = checkpoint(links.select(*PAIR_KEYS, "companies_kaggle", "languages_kaggle"))
    first_row_links = wiki.select(
        PAGE_KEY, F.col("linked_row").alias(CATALOG_KEY)
    ).dropna()
    pairs = union_all(
        [links, first_row_links, title_pairs, _negative_pairs(links)]
    ).select(*PAIR_KEYS)
    pairs = checkpoint_table(pairs.distinct())

    enriched = salted_join(pairs, wiki, [PAGE_KEY], spread_by=CATALOG_KEY)
    enriched = HotKeys.count(pairs, [CATALOG_KEY]).join(
        enriched, films, spread_by=PAGE_KEY
    )
    for side in ("wiki", "kaggle"):
        enriched = enriched.withColumn(
            f"title_grams_{side}",
            evaluate_once(_title_trigrams(F.col(f"title_{side}"))),
        )
    same_id = F.when(
        F.col("link") == "found", F.col("imdb_id_wiki") == F.col("imdb_id_kaggle")
    )
    model_columns = {"label": same_id.cast("double"), "agreements": _agreement_scores()}
    return checkpoint_table(
        enriched.select(*PAIR_KEYS, "title_kaggle", *named(model_columns))
    )


def _title_trigrams(title: Column) -> Column:
    return trigrams(letters_and_digits(title))


def _page_attributes(pages: DataFrame) -> DataFrame:
    """Extract the matching attributes of every film page, using the catalog's column names."""
    typed = (
        _parse_film_pages(pages, *infobox.TYPED_KEYS)
        .select("src_order", "imdb_id", "year", *infobox.typed_columns())
        .withColumnsRenamed({"running_time": "runtime", "box_office": "revenue"})
    )
    year = F.coalesce("year", F.year("release_date"))
    return _extract_attributes(
        typed, year, F.col("production_companies"), F.col("languages")
    )


def _catalog_attributes(catalog: DataFrame) -> DataFrame:
    name_arrays = [
        extract_entry_names(F.col(name))
        for name in ("production_companies", "spoken_languages")
    ]
    return _extract_attributes(catalog, F.year("release_date"), *name_arrays)


def _extract_attributes(
    df: DataFrame, year: Column, companies: Column, languages: Column
) -> DataFrame:
    derived = {
        "title_grams": _title_trigrams(F.col("title")),
        "year": year,
        "companies": to_normalized_set(companies),
        "languages": to_normalized_set(languages),
    }
    attributes = df.select(
        "src_order", "imdb_id", "title", "runtime", "budget", "revenue", *named(derived)
    )
    return checkpoint(attributes.withColumn("digest", digest(*ATTRIBUTE_COMPARATORS)))


def _negative_pairs(links: DataFrame) -> DataFrame:
    """Generate negative examples by pairing each linked page with the preceding catalog row in two sort orders.

    One order is pseudo-random. The other sorts by production companies and languages to produce hard negatives,
    so the model learns that agreement on those alone isn't enough.
    """
    sort_keys = {
        "random": {"rank": F.xxhash64(*PAIR_KEYS).cast("string")},
        "makers": {"rank": F.concat_ws("|", "companies_kaggle", "languages_kaggle")},
    }
    stacked = links.select(*PAIR_KEYS, stack_rows("queue", sort_keys))
    lagged = with_previous(
        stacked, ["queue"], ["rank", CATALOG_KEY], [CATALOG_KEY], "neighbour"
    )
    return lagged.select(PAGE_KEY, "neighbour.*").dropna()


def _amount_similarity(a: Column, b: Column) -> Column:
    """Score two positive amounts by their ratio. A 10% difference scores roughly 0.5."""
    return F.when((a > 0) & (b > 0), F.pow(F.least(a, b) / F.greatest(a, b), 8))


def _set_similarity(a: Column, b: Column) -> Column:
    return F.when((F.size(a) > 0) & (F.size(b) > 0), jaccard(a, b))


def _year_similarity(a: Column, b: Column) -> Column:
    """Score two years by their difference: about 0.5 for a decade, and 0 for a century or more."""
    return clip(1 - F.log1p(F.abs(a.cast("double") - b)) / math.log(100), 0.0, 1.0)


# Model features for a pair: a similarity from 0 to 1 per attribute, null if it is missing on either side.
ATTRIBUTE_COMPARATORS = {
    "title_grams": _set_similarity,
    "year": _year_similarity,
    "runtime": _amount_similarity,
    "budget": _amount_similarity,
    "revenue": _amount_similarity,
    "companies": _set_similarity,
    "languages": _set_similarity,
}


def _agreement_scores() -> Column:
    """Rescale the ``ATTRIBUTE_COMPARATORS`` scores to run from -1 (disagree) to 1 (agree), with 0 for missing."""
    similarities = [
        compare(F.col(f"{name}_wiki"), F.col(f"{name}_kaggle"))
        for name, compare in ATTRIBUTE_COMPARATORS.items()
    ]
    return F.transform(
        F.array(*similarities), lambda value: F.zeroifnull(value * 2 - 1)
    )


def _with_probability(pairs: DataFrame) -> DataFrame:
    """Add the match ``probability`` from a logistic regression, using equal weights if either class has no examples.

    Some links are wrong, so the model is refitted without the examples that the first fit misclassifies.
    """
    features = F.col("agreements")
    label = F.col("label")
    labelled = pairs.filter(F.isnotnull(label))
    model = LinearModel([1.0] * len(ATTRIBUTE_COMPARATORS), 0.0)
    for _ in range(2):
        if labelled.agg(F.avg(label)).first()[0] in (None, 0.0, 1.0):
            break
        model = LinearModel.logistic(labelled, features, label, prior=1)
        labelled = labelled.filter(
            F.abs(model.probability(features) - label) < MATCH_PROBABILITY_THRESHOLD
        )
    return pairs.withColumn("probability", evaluate_once(model.probability(features)))
