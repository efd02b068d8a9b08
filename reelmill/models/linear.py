"""Linear models fitted with Spark ML and applied as native column expressions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.statistics import array_sum

CATEGORY_SLOTS = 2**14


@dataclass(frozen=True)
class LinearModel:
    """A linear model with a weight per numeric feature, a weight per category hash bucket, and an intercept.

    Features should be scaled to about 1. ``categories`` is a string array with no limit on cardinality.
    Fitting applies L2 regularization with a strength equivalent to about ``prior`` rows, which stabilizes the fit
    on a small training set and has little effect on a large one.
    """

    weights: Sequence[float]
    intercept: float
    slot_weights: Sequence[float] = ()

    @classmethod
    def ridge(
        cls,
        df: DataFrame,
        features: Column,
        target: Column,
        prior: float,
        categories: Column | None = None,
    ) -> "LinearModel":
        """Fit a ridge regression model (L2-regularized least squares)."""
        return cls._fit(
            LinearRegression(tol=1e-5), df, features, categories, target, prior
        )

    @classmethod
    def logistic(
        cls,
        df: DataFrame,
        features: Column,
        label: Column,
        prior: float,
        categories: Column | None = None,
    ) -> "LinearModel":
        """Fit a binary logistic regression model. ``df`` must contain both classes."""
        return cls._fit(
            LogisticRegression(tol=1e-4, family="binomial"),
            df,
            features,
            categories,
            label,
            prior,
        )

    @classmethod
    def _fit(
        cls,
        estimator,
        df: DataFrame,
        features: Column,
        categories: Column | None,
        label: Column,
        prior: float,
    ) -> "LinearModel":
        vector = array_to_vector(features)
        label = label.cast("double").alias("label")
        if categories is None:
            train_df = df.select(vector.alias("features"), label)
        else:
            # HashingTF hashes integers the same way as SQL's ``hash``, so ``value`` can compute the same bucket.
            hashed_df = df.select(
                vector.alias("numbers"),
                F.transform(categories, _hash_category).alias("codes"),
                label,
            )
            encoded_df = HashingTF(
                numFeatures=CATEGORY_SLOTS, inputCol="codes", outputCol="flags"
            ).transform(hashed_df)
            train_df = VectorAssembler(
                inputCols=["numbers", "flags"], outputCol="features"
            ).transform(encoded_df)
        model = estimator.setParams(
            regParam=prior / df.count(), standardization=False
        ).fit(train_df)
        weights = model.coefficients.toArray().tolist()
        numeric_count = len(weights) - (0 if categories is None else CATEGORY_SLOTS)
        return cls(weights[:numeric_count], model.intercept, weights[numeric_count:])

    def value(self, features: Column, categories: Column | None = None) -> Column:
        """Return the linear predictor: the weighted sum of the features plus the category weights and intercept."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        if categories is not None:
            buckets = F.from_json(F.lit(json.dumps(self.slot_weights)), "ARRAY<DOUBLE>")
            category_terms = F.transform(
                categories,
                lambda name: buckets[
                    F.pmod(F.hash(_hash_category(name)), F.lit(CATEGORY_SLOTS))
                ],
            )
            terms = F.concat(terms, category_terms)
        return array_sum(terms) + self.intercept

    def probability(self, features: Column, categories: Column | None = None) -> Column:
        """Return the sigmoid of ``value``, rounded to six decimals so summation order doesn't affect the result."""
        return F.round(1 / (1 + F.exp(-self.value(features, categories))), 6)


def _hash_category(category: Column) -> Column:
    return F.xxhash64(category)
