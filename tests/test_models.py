"""Test that the models outperform simple baselines on holdout dates and handle poor-quality data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from adloom.plans.models import ads, expected_sql, jobs, operations
from adloom.sources.tables import read_table
from tests.support import create_df, run_sql, collect_row_multiset


def compute_click_error_ratio(spark, data_dir: str) -> float:
    scored = jobs.click_rate_model(spark, data_dir).toPandas()
    training = (
        run_sql(data_dir, expected_sql.CLICK_EXAMPLES).to_pandas().query("is_training")
    )
    assert scored.predicted_rate.between(0, 1).all()

    def compute_weighted_mse(predicted) -> float:
        return np.average(
            (scored.link_clicks / scored.impressions - predicted) ** 2,
            weights=scored.impressions,
        )

    return compute_weighted_mse(scored.predicted_rate) / compute_weighted_mse(
        training.link_clicks.sum() / training.impressions.sum()
    )


def compute_cluster_quality(spark, data_dir: str) -> tuple[float, float]:
    """Return the ratio of within-cluster to total variance and the fraction of ads assigned to their nearest centroid."""
    clustered = jobs.ad_engagement_clusters(spark, data_dir).toPandas()
    assert set(clustered.cluster) == {0, 1, 2, 3}
    rates = clustered[list(ads.RESPONSE_ACTION_TYPES)]
    scaled_rates = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = scaled_rates.groupby(clustered.cluster).mean().to_numpy()
    squared_distances = ((scaled_rates.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    squared_errors = squared_distances[np.arange(len(scaled_rates)), clustered.cluster]
    return (
        squared_errors.sum() / (scaled_rates**2).sum().sum(),
        (squared_distances.argmin(axis=1) == clustered.cluster).mean(),
    )


def compute_duration_error_ratio(spark, data_dir: str) -> float:
    scored = jobs.duration_model(spark, data_dir).toPandas()
    training = (
        run_sql(data_dir, expected_sql.DURATION_EXAMPLES)
        .to_pandas()
        .query("is_training")
    )
    assert (scored.predicted_seconds >= 0).all()
    assert (scored.slow == (scored.actual_seconds > 3 * scored.predicted_seconds)).all()
    actual = np.log1p(scored.actual_seconds)
    baseline = np.log1p(training.actual_seconds).mean()
    return np.linalg.norm(actual - np.log1p(scored.predicted_seconds)) / np.linalg.norm(
        actual - baseline
    )


def compute_forecast_error_ratio(spark, data_dir: str) -> float:
    forecast = jobs.volume_forecast(spark, data_dir).toPandas()
    assert (forecast.forecast_rows >= 0).all()
    log_counts = np.log1p(
        forecast[["actual_rows", "forecast_rows", "baseline_rows"]].dropna()
    )
    return (log_counts.actual_rows - log_counts.forecast_rows).abs().sum() / (
        log_counts.actual_rows - log_counts.baseline_rows
    ).abs().sum()


def compute_failure_auc(spark, data_dir: str) -> float:
    scored = jobs.transfer_failure_model(spark, data_dir).toPandas()
    assert scored.failure_probability.between(0, 1).all()
    failure_count = scored.failed.sum()
    success_count = (~scored.failed).sum()
    return (
        scored.failure_probability.rank()[scored.failed].mean()
        - (failure_count + 1) / 2
    ) / success_count


def test_click_rate_model_outperforms_pooled_baseline(spark, sample_dir):
    assert compute_click_error_ratio(spark, sample_dir) <= 0.6


def test_clusters_are_compact_and_converged(spark, sample_dir):
    within_variance_ratio, nearest_centroid_fraction = compute_cluster_quality(
        spark, sample_dir
    )
    assert within_variance_ratio <= 0.35
    assert nearest_centroid_fraction >= 0.95


def test_duration_model_outperforms_mean_baseline(spark, sample_dir):
    assert compute_duration_error_ratio(spark, sample_dir) <= 0.75


def test_volume_forecast_outperforms_mean_baseline(spark, sample_dir):
    assert compute_forecast_error_ratio(spark, sample_dir) <= 0.85


def test_failure_model_meets_minimum_auc(spark, sample_dir):
    assert compute_failure_auc(spark, sample_dir) >= 0.65


def test_failure_model_learns_high_cardinality_route_effects(spark):
    row_id, route = F.col("id"), F.col("id") % 8000
    is_failed = F.pmod(F.xxhash64(row_id), F.lit(10)) < F.when(
        route % 5 == 0, 8
    ).otherwise(1)
    transfers = spark.range(80_000).select(
        row_id.alias("load_id"),
        route.cast("string").alias("context"),
        F.when(is_failed, "F").otherwise("S").alias("transfer_status"),
        F.date_add(F.lit(date(2024, 2, 18)), (row_id / 8000).cast("int"))
        .cast("timestamp_ntz")
        .alias("load_dttm"),
    )
    transfers = create_df(spark, "file_transfers", []).unionByName(
        transfers, allowMissingColumns=True
    )
    scored = operations.predict_transfer_failures(
        transfers, datetime(2024, 2, 26)
    ).toPandas()
    mean_rank = scored.failure_probability.rank()[scored.failed].mean()
    assert (mean_rank - (scored.failed.sum() + 1) / 2) / (~scored.failed).sum() >= 0.75


def test_holdout_end_times_do_not_leak_into_predicted_durations(spark, sample_dir):
    executions, processes = (
        read_table(spark, sample_dir, name)
        for name in ("etl_executions", "etl_processes")
    )
    is_scored = (F.to_date("startdttm") >= date(2024, 2, 26)) & (
        F.col("enddttm") >= F.col("startdttm")
    )
    delay = F.make_dt_interval(hours=is_scored.cast("int"))
    original_predictions, perturbed_predictions = (
        dict(
            operations.predict_durations(df, processes, datetime(2024, 2, 26))[
                "load_id", "predicted_seconds"
            ].collect()
        )
        for df in (
            executions,
            executions.withColumn("enddttm", F.col("enddttm") + delay),
        )
    )
    assert original_predictions == pytest.approx(perturbed_predictions)


def test_forecast_learns_weekly_seasonality_and_ignores_outlier(spark):
    start_times = [
        datetime(2024, 1, 29, 3) + timedelta(days=offset) for offset in range(42)
    ]
    row_counts = {
        start: 100 if start.weekday() >= 5 else 1000 for start in start_times[:35]
    }
    row_counts |= {start_times[30]: 0, start_times[36]: 999_999}
    executions = [
        {"process_id": 1, "status": "S", "startdttm": start, "rowsprocessed": n}
        for start, n in row_counts.items()
    ]
    forecast = operations.forecast_volume(
        create_df(spark, "etl_executions", executions), date(2024, 3, 4)
    )
    daily_forecasts = forecast.orderBy("forecast_date").collect()
    assert [row.forecast_rows for row in daily_forecasts] == pytest.approx(
        [1000] * 5 + [100] * 2
    )
    assert [row.actual_rows for row in daily_forecasts] == [None, 999_999] + [None] * 5


@pytest.mark.parametrize(("status", "low", "high"), [("S", 0, 0.05), ("F", 0.95, 1)])
def test_model_trained_on_single_class_predicts_that_class(spark, status, low, high):
    history = [
        {
            "load_id": day,
            "context": "sftp",
            "transfer_status": status,
            "load_dttm": datetime(2024, 1, day),
        }
        for day in range(1, 30)
    ]
    unseen_route = {
        "load_id": 99,
        "context": "pigeon",
        "transfer_status": "F",
        "load_dttm": datetime(2024, 3, 1),
    }
    transfers = create_df(spark, "file_transfers", [*history, unseen_route])
    (prediction,) = operations.predict_transfer_failures(
        transfers, datetime(2024, 2, 1)
    ).collect()
    assert low <= prediction.failure_probability <= high


def test_clustering_handles_fewer_ads_than_clusters(spark):
    daily_fields = {
        "date_start": "2024-01-01",
        "date_stop": "2024-01-01",
        "impressions": "5000",
    }
    records = create_df(
        spark, "insight_records", [{"record_id": 1, "ad_id": "only", **daily_fields}]
    )
    assert list(collect_row_multiset(ads.cluster_ads_by_engagement(records))) == [
        ("only", 0.0, 0.0, 0.0, 0)
    ]
