"""Ad engagement models: click rate prediction and engagement clustering."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide, sum_or_zero
from adloom.operators.keyed import join_lookup
from adloom.operators.records import action_count, get_latest_daily_records
from adloom.plans.models.regression import (
    fit_regression,
    build_categorical_features,
    word_traits,
)
from adloom.workspace import materialize

RESPONSE_ACTION_TYPES = {
    "click_rate": "link_click",
    "view_rate": "video_view",
    "reaction_rate": "post_reaction",
}

# Smoothing prior: at this many expected clicks, an ad's own history and the model have equal weight.
_PRIOR_CLICKS = 25


def predict_click_rates(records: DataFrame, train_before: date) -> DataFrame:
    """Train on records before ``train_before`` and predict link click rates for the remaining records.

    A logistic regression on audience, weekday and name tokens scores every ad, including unseen
    ones. Predictions for ads with history are scaled by their smoothed ratio of actual to expected clicks.
    """
    impressions = F.col("impressions")
    clicks = F.col("link_clicks")
    categorical_features = build_categorical_features(
        age=F.lower(F.trim("age")),
        gender=F.lower(F.trim("gender")),
        weekday=F.weekday("report_date"),
    )
    dataset = materialize(
        get_latest_daily_records(
            records, link_clicks=F.zeroifnull(action_count("link_click"))
        )
        .filter((impressions > 0) & clicks.between(0, impressions))
        .select(
            "record_id",
            "ad_id",
            impressions,
            clicks,
            (F.col("report_date") < train_before).alias("is_training"),
            F.concat(
                categorical_features,
                *map(word_traits, ["campaign_name", "adset_name", "ad_name"]),
            ).alias("traits"),
        )
    )
    train_df = dataset.filter("is_training")
    predict = fit_regression(
        train_df.withColumns(
            {
                "label": safe_divide(clicks, impressions),
                "weight": impressions.cast("double"),
            }
        ),
        "binomial",
    )
    base_rate = F.col("prediction")
    ad_factors = (
        predict(train_df)
        .groupBy("ad_id")
        .agg(
            (
                (F.sum(clicks) + _PRIOR_CLICKS)
                / (F.sum(base_rate * impressions) + _PRIOR_CLICKS)
            ).alias("factor")
        )
    )
    predicted_rate = F.least(base_rate * F.coalesce("factor", F.lit(1.0)), F.lit(1.0))
    return join_lookup(
        predict(dataset.filter(~F.col("is_training"))), ad_factors, ["ad_id"]
    ).select("record_id", impressions, clicks, predicted_rate.alias("predicted_rate"))


def cluster_ads_by_engagement(
    records: DataFrame,
    num_clusters: int = 4,
    min_impressions: int = 1000,
    attempts: int = 3,
) -> DataFrame:
    """Cluster ads with at least ``min_impressions`` by their standardized click, view and reaction rates.

    k-means can converge to a poor local optimum, so the lowest-cost model of ``attempts`` seeded runs is used.
    """
    action_counts = {
        name: action_count(action_type)
        for name, action_type in RESPONSE_ACTION_TYPES.items()
    }
    ad_rates = materialize(
        get_latest_daily_records(records, **action_counts)
        .groupBy("ad_id")
        .agg(
            F.sum("impressions").alias("impressions"),
            *[sum_or_zero(name).alias(name) for name in RESPONSE_ACTION_TYPES],
        )
        .filter(F.col("impressions") >= max(min_impressions, 1))
        .select(
            "ad_id",
            *[
                safe_divide(F.col(name), F.col("impressions")).alias(name)
                for name in RESPONSE_ACTION_TYPES
            ],
        )
    )
    if len(ad_rates.select(*RESPONSE_ACTION_TYPES).distinct().take(2)) < 2:
        return ad_rates.withColumn("cluster", F.lit(0))

    assembled_df = VectorAssembler(
        inputCols=list(RESPONSE_ACTION_TYPES), outputCol="rates"
    ).transform(ad_rates)
    scaler = StandardScaler(inputCol="rates", outputCol="features", withMean=True).fit(
        assembled_df
    )
    scaled_df = scaler.transform(assembled_df)
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit(
            scaled_df
        )
        for seed in range(attempts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*ad_rates.columns, "cluster")
