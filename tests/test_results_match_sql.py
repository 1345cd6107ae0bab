"""Test the comparison of job results against their reference SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from adloom.plans.runs import expected_sql, jobs
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.unionByName(df.limit(1)),
        lambda df: df.withColumn("daily_row_count", F.zeroifnull("daily_row_count")),
        lambda df: df.withColumn("stddev", F.col("stddev") * 1.00001),
        lambda df: df.withColumn(
            "one_day_avg_alert", F.col("one_day_avg_alert").cast("long")
        ),
    ],
    ids=["repeated row", "zero for null", "slightly off", "other type"],
)
def test_sql_comparison_detects_mismatches(spark, sample_dir, spoil):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spoil(jobs.volume_alerts(spark, sample_dir)),
            sample_dir,
            expected_sql.VOLUME_ALERTS,
        )
