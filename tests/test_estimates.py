"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from adloom.plans.ads import estimates
from adloom.plans.ads import expected_sql as ads_sql
from adloom.plans.ads import jobs as ads
from adloom.plans.feeds import expected_sql as feeds_sql
from adloom.plans.feeds import jobs as feeds
from adloom.plans.feeds.loads import find_frequent_rejected_values
from adloom.plans.runs import expected_sql as runs_sql
from adloom.plans.runs import jobs as runs
from adloom.plans.upkeep.quality import estimate_column_cardinality
from tests.builders import make_ad_record
from tests.support import (
    multiset,
    create_df,
    run_sql,
    collect_row_multiset,
    write_tables,
)


def pair_with_exact_rows(
    estimated_df, data_dir: str, sql: str, *keys: str
) -> list[tuple[dict, dict]]:
    """Pair each estimated row with the exact row for its key. Both sides must have the same keys."""
    estimated_rows = estimated_df.toArrow().to_pylist()
    exact_by_key = {
        tuple(row[key] for key in keys): row
        for row in run_sql(data_dir, sql).to_pylist()
    }
    pairs = [
        (row, exact_by_key.pop(tuple(row[key] for key in keys)))
        for row in estimated_rows
    ]
    assert not exact_by_key
    return pairs


def assert_is_quantile(estimate: float, percentile: int, sorted_values: list) -> None:
    tolerance = 1e-9 * abs(estimate)
    lower_rank = bisect_left(sorted_values, estimate - tolerance)
    upper_rank = bisect_right(sorted_values, estimate + tolerance)
    assert lower_rank < upper_rank
    assert 100 * upper_rank >= (percentile - 1) * len(sorted_values)
    assert 100 * lower_rank <= (percentile + 1) * len(sorted_values)


def test_approx_active_ads_within_tolerance(spark, data_dir):
    for row, exact in pair_with_exact_rows(
        ads.approx_active_ads(spark, data_dir),
        data_dir,
        ads_sql.EXACT_ACTIVE_ADS,
        "report_date",
    ):
        for period in ("ads_1d", "ads_7d", "ads_30d"):
            assert row[period] == pytest.approx(exact[period], rel=0.05, abs=2)


def test_stored_sketches_merge_incremental_loads_without_double_counting(
    spark, tmp_path
):
    for load_index, ad_ids in enumerate([["a", "b", ""], ["b", "c"]]):
        records = [make_ad_record(ad_id, impressions="1") for ad_id in ad_ids]
        data_dir = write_tables(tmp_path / f"in{load_index}", insight_records=records)
        active_ads_df = ads.approx_active_ads(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )
    assert collect_row_multiset(active_ads_df, "ads_1d") == multiset((4,))


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    day = F.lit("2024-01-01")
    records_df = spark.range(500_000).withColumns(
        {
            "ad_id": F.col("id").cast("string"),
            "date_start": day,
            "date_stop": day,
            "impressions": F.lit("1"),
        }
    )
    sketches_df = estimates.daily_ad_sketches(records_df)
    assert len(sketches_df.first().ads) < 2**14 + 100
    assert estimates.estimate_active_ads(sketches_df).first().ads_30d == pytest.approx(
        500_000, rel=0.05
    )


def test_cpm_quantiles_within_tolerance(spark, data_dir):
    estimated_df = ads.approx_cpm_quantiles(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        estimated_df, data_dir, ads_sql.ALL_CPM_VALUES, "age", "gender"
    ):
        assert row["records"] == len(exact["cpm_values"])
        for percentile in (10, 50, 90):
            assert_is_quantile(
                row[f"cpm_p{percentile}"], percentile, exact["cpm_values"]
            )


def test_duration_quantiles_within_tolerance(spark, data_dir):
    estimated_df = runs.approx_duration_quantiles(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        estimated_df, data_dir, runs_sql.ALL_DURATIONS, "process_id", "processname"
    ):
        assert (row["executions"], row["max_seconds"]) == (
            len(exact["durations"]),
            exact["durations"][-1],
        )
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}_seconds"], percentile, exact["durations"]
            )


def test_cardinality_estimates_when_sketch_capacity_is_exceeded(spark):
    df = spark.range(200_000).selectExpr(
        "id AS unique",
        "if(id % 20 = 0, -1, id) AS heavy",
        "if(id < 4, id % 2, NULL) AS sparse",
        "string(NULL) AS unused",
    )
    stats_by_column = {
        name: stats
        for name, *stats in estimate_column_cardinality(df, df.columns).collect()
    }
    assert stats_by_column == {
        "unique": [
            200_000,
            pytest.approx(200_000, rel=0.05),
            pytest.approx(0, abs=0.01),
        ],
        "heavy": [
            200_000,
            pytest.approx(190_001, rel=0.05),
            pytest.approx(0.05, abs=0.01),
        ],
        "sparse": [4, 2, 0.5],
        "unused": [0, 0, None],
    }


def test_frequent_rejected_values_within_tolerance(spark, data_dir):
    estimated_df = feeds.frequent_rejected_values(spark, data_dir)
    estimated_by_key = {
        (row.columnname, row.rawfieldvalue): row for row in estimated_df.collect()
    }
    for exact in run_sql(data_dir, feeds_sql.EXACT_REJECTED_VALUE_COUNTS).to_pylist():
        exact_count = exact["exact_count"]
        column_errors = exact["column_errors"]
        if row := estimated_by_key.pop(
            (exact["columnname"], exact["rawfieldvalue"]), None
        ):
            assert 100 * exact_count >= column_errors == row.column_errors
            assert 100 * abs(row.estimated_count - exact_count) <= column_errors
        else:
            assert 50 * exact_count < column_errors
    assert not estimated_by_key


def test_detects_frequent_values_in_long_tail_distribution(spark):
    value_expr = "CASE WHEN id % 50 = 0 THEN 'two percent' WHEN id % 102 = 1 THEN 'under one' ELSE string(id) END"
    errors_df = spark.range(200_000).selectExpr(
        "'amount' AS columnname", f"{value_expr} AS rawfieldvalue"
    )
    (frequent_row,) = find_frequent_rejected_values(errors_df).collect()
    assert (frequent_row.rawfieldvalue, frequent_row.estimated_count) == (
        "two percent",
        pytest.approx(4000, abs=400),
    )


def test_estimated_reach_approximates_simulated_reach(spark):
    rng = np.random.default_rng(0)
    records = []
    true_reach = {}
    for audience_size in (300, 3000, 30_000, 300_000):
        reached_users = set()
        for gender in ("female", "male"):
            for ad_index in range(14):
                viewer_ids = rng.integers(audience_size, size=rng.integers(500, 5000))
                reached_users |= {(gender, viewer_id) for viewer_id in viewer_ids}
                reach = str(len(set(viewer_ids))) if ad_index else "n/a"
                fields = {
                    "impressions": str(len(viewer_ids)),
                    "reach": reach,
                    "gender": gender,
                }
                day = f"2024-01-0{ad_index % 7 + 1}"
                records.append(
                    make_ad_record(
                        f"{audience_size}-{ad_index}",
                        day,
                        campaign_id=str(audience_size),
                        **fields,
                    )
                )
        true_reach[str(audience_size)] = len(reached_users)

    weekly_rows = estimates.reach_rollup_estimate(
        create_df(spark, "insight_records", records)
    ).collect()
    assert {
        row.campaign_id: row.estimated_reach for row in weekly_rows
    } == pytest.approx(true_reach, rel=0.05)


def test_estimated_reach_within_bounds(spark, data_dir):
    for row in ads.reach_rollup_estimate(spark, data_dir).collect():
        assert row.reach_low <= row.estimated_reach <= row.reach_high
        assert row.estimated_frequency == pytest.approx(
            row.impressions / row.estimated_reach
        )
