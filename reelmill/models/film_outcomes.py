"""Predict film popularity, revenue and genre with models trained on earlier films.

No frequency cutoff is applied to genres, languages or words. Each function fits only on ``train_df`` and reads only
input features from ``films_df``, never the target.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.free_text import extract_entry_names
from reelmill.functions.patterns import words
from reelmill.functions.statistics import clip
from reelmill.models.linear import LinearModel
from reelmill.operators.joins import salted_join
from reelmill.scratch import checkpoint, checkpoint_table

# Catalog columns available before a film's release, and those available only after it.
RELEASE_COLUMNS = (
    "budget",
    "runtime",
    "release_date",
    "belongs_to_collection",
    "genres",
    "original_language",
)
RECEPTION_COLUMNS = ("popularity", "vote_count", "vote_average")

# Smaller amounts are missing (0) or were entered in millions.
MIN_VALID_AMOUNT = 1_000


def _log_dollars(amount: Column) -> Column:
    """Return the clipped natural log of the amount divided by ten million, or null if it is missing."""
    dollars = F.when(amount >= MIN_VALID_AMOUNT, amount).when(amount > 0, amount * 1e6)
    return clip(F.log(dollars / 1e7), -7.0, 5.0)


def _pre_release_features(budget: Column, runtime: Column) -> list[Column]:
    """Return the features available before release, each scaled to lie near 0 and null where missing."""
    return [
        _log_dollars(budget),
        clip((F.nullifzero(runtime) - 100) / 30, -3.0, 3.0),
        clip((F.year("release_date") - 2000) / 20, -5.0, 2.0),
        F.isnotnull("belongs_to_collection").cast("double"),
    ]


def _numeric_features(columns: Sequence[Column]) -> Column:
    """Build a feature array with nulls imputed as 0 and a missing-value indicator for each column."""
    return F.flatten(
        F.transform(
            F.array(*columns),
            lambda value: F.array(F.zeroifnull(value), F.isnull(value).cast("double")),
        )
    )


def _categorical_features() -> Column:
    language = F.concat(F.lit("language "), "original_language")
    return F.array_compact(
        F.array_append(
            F.coalesce(extract_entry_names(F.col("genres")), F.array()), language
        )
    )


def predict_popularity(train_df: DataFrame, films_df: DataFrame) -> DataFrame:
    """Add ``score``, the probability of ``is_popular``, predicted from pre-release features.

    Both inputs hold cleaned catalog rows with the infobox's ``wiki_budget`` and ``running_time``.
    """
    positive_rate = train_df.agg(F.avg(F.col("is_popular").cast("double"))).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return films_df.withColumn(
            "score", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    valid_budgets = [
        F.when(F.col(name) >= MIN_VALID_AMOUNT, F.col(name))
        for name in ("budget", "wiki_budget")
    ]
    inputs = _pre_release_features(
        F.coalesce(*valid_budgets, "budget"),
        F.coalesce(F.nullifzero("runtime"), "running_time"),
    )
    features = _numeric_features(inputs)
    categories = _categorical_features()
    model = LinearModel.logistic(
        train_df, features, F.col("is_popular"), prior=3, categories=categories
    )
    return films_df.withColumn("score", model.probability(features, categories))


def predict_revenue(train_df: DataFrame, films_df: DataFrame) -> DataFrame:
    """Add ``estimate``, in dollars, using ridge regression of log revenue on the other catalog columns."""
    log_min, log_max = train_df.agg(
        F.min(F.log("revenue")), F.max(F.log("revenue"))
    ).first()
    if log_min == log_max:
        return films_df.withColumn(
            "estimate",
            F.lit(float(MIN_VALID_AMOUNT) if log_min is None else math.exp(log_min)),
        )
    inputs = [
        *_pre_release_features(F.col("budget"), F.col("runtime")),
        clip(F.log(F.col("popularity") + 0.05), -3.0, 8.0),
        clip(F.log(F.col("vote_count") + 1.0), 0.0, 16.0),
        clip(F.nullifzero("vote_average"), 0.0, 10.0) - 6,
    ]
    features = _numeric_features(inputs)
    categories = _categorical_features()
    model = LinearModel.ridge(
        train_df, features, F.log("revenue"), prior=5, categories=categories
    )
    return films_df.withColumn(
        "estimate",
        F.rint(F.exp(clip(model.value(features, categories), log_min, log_max))),
    )


def predict_genres(train_df: DataFrame, films_df: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` based on all words in ``overview``, or null if there is no training data.

    Uses complement naive Bayes (Rennie et al., 2003) to handle class imbalance. Each training film's weight is
    split evenly across its genres. The model is a (word, genre) table joined to the words of ``films_df``, whose
    rows are keyed by ``src_order``, so there is no limit on vocabulary size.
    """
    genres = extract_entry_names(F.col("genres"))
    overview_words = F.array_distinct(words(F.col("overview")))
    labelled = checkpoint(
        train_df.select(overview_words.alias("words"), genres.alias("genres")).filter(
            "size(genres) > 0"
        )
    )
    examples = labelled.select(
        "words",
        (1 / F.size("genres")).alias("weight"),
        F.explode("genres").alias("genre"),
    )
    genre_totals = checkpoint(
        examples.groupBy("genre").agg(
            F.sum(F.col("weight") * F.size("words")).alias("genre_uses")
        )
    )
    default_genre, total_count = genre_totals.agg(
        F.min(F.struct("genre_uses", "genre"))["genre"], F.sum("genre_uses")
    ).first()
    if not total_count:
        return films_df.withColumn(
            "predicted_genre", F.lit(default_genre).cast("string")
        )

    # Among genres that share no words with a film, the smallest scores best, so add a row for it to every word.
    examples = examples.union(
        labelled.select("words", F.lit(0.0), F.lit(default_genre))
    )
    word_counts = examples.select(
        F.explode("words").alias("word"), "genre", "weight"
    ).groupBy("word", "genre")
    word_counts = checkpoint_table(word_counts.agg(F.sum("weight").alias("uses")))
    vocabulary_size = word_counts.filter(F.col("genre") == default_genre).count()
    word_total = F.sum("uses").over(Window.partitionBy("word"))
    model = salted_join(word_counts, genre_totals, ["genre"], spread_by="word").select(
        "word",
        "genre",
        F.log((word_total + 1) / (word_total - F.col("uses") + 1)).alias("gain"),
        F.log(total_count - F.col("genre_uses") + vocabulary_size).alias("per_word"),
    )

    film_words = films_df.select("src_order", F.explode(overview_words).alias("word"))
    grouped = salted_join(film_words, model, ["word"], spread_by="src_order").groupBy(
        "src_order", "genre", "per_word"
    )
    known_word_count = F.max("matches").over(Window.partitionBy("src_order"))
    predictions = (
        grouped.agg(F.sum("gain").alias("gain"), F.count("*").alias("matches"))
        .withColumn(
            "loss", -F.round(F.col("gain") + known_word_count * F.col("per_word"), 9)
        )
        .groupBy("src_order")
        .agg(F.min(F.struct("loss", "genre"))["genre"].alias("predicted_genre"))
    )
    return films_df.join(predictions, "src_order", "left").fillna(
        {"predicted_genre": default_genre}
    )
