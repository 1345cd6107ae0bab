"""Shared helpers for regression on categorical and numeric features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.workspace import materialized

# Every categorical feature is hashed to a coefficient, however rare it is. Allocate many buckets per feature
# to limit hash collisions, but cap the total so the vector stays cheap to broadcast.
_HASH_BUCKETS_PER_FEATURE = 32
_MAX_HASH_BUCKETS = 1 << 22


def build_categorical_features(**categories: Column) -> Column:
    """Encode categorical columns as an array of ``name=value`` strings. Null is treated as its own category."""
    return F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in categories.items()
        ]
    )


def word_traits(column: str) -> Column:
    """Tokenize a text column into distinct lowercase words, encoded as ``column=word`` features."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(column, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    return F.transform(
        F.array_distinct(words), lambda word: F.concat(F.lit(f"{column}="), word)
    )


def fit_regression(
    train_df: DataFrame,
    family: str,
    numeric_columns: Sequence[str] = (),
    prior_weight: float = 1.0,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a ``gaussian`` or ``binomial`` ridge regression and return a function that adds a ``prediction`` column.

    ``train_df`` must contain ``traits``, ``label``, ``weight`` and the ``numeric_columns``. Rows with
    identical features are aggregated first. The L2 penalty is ``prior_weight`` divided by the total
    weight, so a rare feature gets the same regularization regardless of dataset size.
    If the training set is empty, every prediction is zero.
    """
    label, weight = F.col("label"), F.col("weight")
    aggregated_df = train_df.groupBy("traits", *numeric_columns).agg(
        (F.sum(label * weight) / F.sum(weight)).alias("label"),
        F.sum(weight).alias("weight"),
    )
    with materialized(aggregated_df) as aggregated_df:
        if not (total_weight := aggregated_df.agg(F.sum(weight)).first()[0]):
            return lambda df: df.withColumn("prediction", F.lit(0.0))
        num_features = (
            aggregated_df.select(F.explode("traits").alias("trait"))
            .agg(F.approx_count_distinct("trait"))
            .first()[0]
        )
        num_buckets = min(
            1 << (_HASH_BUCKETS_PER_FEATURE * num_features).bit_length(),
            _MAX_HASH_BUCKETS,
        )
        encoder = PipelineModel(
            [
                HashingTF(
                    inputCol="traits",
                    outputCol="_indicators",
                    numFeatures=num_buckets,
                    binary=True,
                ),
                VectorAssembler(
                    inputCols=["_indicators", *numeric_columns], outputCol="_features"
                ),
            ]
        )
        common_params = {
            "featuresCol": "_features",
            "weightCol": "weight",
            "standardization": False,
            "maxIter": 60,
        }
        if family == "binomial":
            estimator = LogisticRegression(
                **common_params,
                rawPredictionCol="",
                probabilityCol="_chances",
                family=family,
            )
            prediction = vector_to_array(F.col("_chances"))[1]
            outcomes = F.stack(
                F.lit(2), F.lit(1.0), label * weight, F.lit(0.0), (1 - label) * weight
            )
            aggregated_df = aggregated_df.select(
                "traits", *numeric_columns, outcomes.alias("label", "weight")
            ).filter(weight > 0)
        else:
            estimator, prediction = LinearRegression(
                **common_params, solver="l-bfgs"
            ), F.col("prediction")
        model = estimator.setRegParam(prior_weight / total_weight).fit(
            encoder.transform(aggregated_df)
        )
    return lambda df: model.transform(encoder.transform(df)).select(
        *df.columns, prediction.alias("prediction")
    )
