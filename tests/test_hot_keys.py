"""Tests that skew-aware operators match naive implementations without processing a hot key in a single task."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adloom.operators import keyed, markers
from adloom.operators.ordered import (
    running_last,
    running_count,
    running_min,
    running_sum,
    with_running_aggregates,
    with_row_number,
)
from adloom.session import session_settings
from adloom.workspace import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    multiset,
    get_executed_plan,
    create_df,
    collect_row_multiset,
)

ROWS = 6000


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 50% zero keys and 25% null keys. Sparse values force forward fills over long gaps."""
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 301 END AS key",
        "CASE WHEN id % 1999 < 4 THEN hash(id) END AS value",
    )


def compute_max_partition_share(df) -> float:
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    latest_df = keyed.latest_per_key(skewed, ["key"], ["id"])
    plan = get_executed_plan(latest_df)
    assert "Partial" in plan[plan.index("Exchange") :]
    assert collect_row_multiset(latest_df, "key", "id") == collect_row_multiset(
        skewed.groupBy("key").agg(F.max("id"))
    )


def test_group_aggregates_split_hot_key_across_partitions(spark, skewed, as_if_large):
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with session_settings(spark, skew_join_settings):
        result_df = keyed.with_group_aggregates(skewed, ["key"], size=F.count("*"))
        assert "skew=true" in get_executed_plan(result_df)
        assert compute_max_partition_share(result_df) < 0.2
    assert collect_row_multiset(result_df) == collect_row_multiset(
        skewed.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_running_aggregates_match_window_functions_with_balanced_partitions(
    skewed, as_if_large, keys, direction
):
    value = F.col("value")
    aggregates = {
        "n": running_count(),
        "sum": running_sum(value),
        "min": running_min(value),
        "last": running_last(value),
    }
    result_df = with_running_aggregates(skewed, keys, [direction("id")], **aggregates)

    window = (
        Window.partitionBy(*keys)
        .orderBy(direction("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = [
        F.count("*").over(window),
        F.zeroifnull(F.sum(value).over(window)),
        F.min(value).over(window),
    ]
    assert collect_row_multiset(result_df) == collect_row_multiset(
        skewed.select(
            "*", *expected_columns, F.last(value, ignorenulls=True).over(window)
        )
    )
    assert compute_max_partition_share(result_df) < 0.2


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, skewed, as_if_large):
    numbered_df = with_row_number(skewed.repartition(5), [], ["id"], "number").select(
        "id", "number"
    )
    expected = multiset(*[(i, i + 1) for i in range(ROWS)])
    assert collect_row_multiset(numbered_df) == expected
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_row_multiset(numbered_df) == expected


@pytest.mark.parametrize(
    "limit", ["MAX_BROADCAST_MARKERS", "MAX_BROADCAST_MARKERS_PER_DAY", None]
)
def test_marker_lookahead_with_and_without_broadcast(
    spark, as_if_large, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(markers, limit, 1)
    rng = Random(0)
    log_rows = [
        (datetime(2024, 1, 1) + timedelta(hours=9 * rng.randrange(60)), row_id)
        for row_id in range(300)
    ]
    marker_rows = [
        (*row, rng.randrange(50) + rank)
        for rank, row in enumerate(sorted(log_rows)[40:-40])
        if rank % 9 == 0
    ]

    marker_lookup = markers.Markers(
        create_df(spark, "at timestamp_ntz, id long, value int", marker_rows),
        "at",
        "id",
        "value",
    )
    matched_df = marker_lookup.least_ahead(
        create_df(spark, "at timestamp_ntz, id long", log_rows), "least"
    )
    expected = [
        (
            *row,
            min(
                (marker[2] for marker in marker_rows if marker[:2] >= row), default=None
            ),
        )
        for row in log_rows
    ]
    assert collect_row_multiset(matched_df) == multiset(*expected)
    assert ("_is_row" in get_executed_plan(matched_df)) == bool(limit)


@pytest.mark.parametrize(
    ("inlined", "words", "expected_in_plan"),
    [
        (1000, 0, "PushedFilters: [In(id"),
        (0, 1000, "BroadcastHashJoin"),
        (0, 0, "SortMergeJoin"),
    ],
    ids=["filter", "bitmap", "shuffle"],
)
def test_filter_by_keys_with_pushdown_broadcast_and_shuffle(
    spark, as_if_large, monkeypatch, inlined, words, expected_in_plan
):
    monkeypatch.setattr(keyed, "MAX_INLINED_KEYS", inlined)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_WORDS", words)
    ids = [(key,) for key in (-(2**63), None, 2**63 - 2, 2**63 - 1, *range(-200, 200))]
    source_df = materialize(create_df(spark, "id long", ids))

    filtered_df = keyed.filter_by_keys(
        source_df,
        create_df(spark, "id long", [*ids[::3], *ids[::6], (999,), (None,)]),
        "id",
    )
    assert collect_row_multiset(filtered_df) == multiset(*ids[::3])
    assert expected_in_plan in get_executed_plan(filtered_df)
    assert keyed.filter_by_keys(source_df, spark.range(0), "id").isEmpty()
