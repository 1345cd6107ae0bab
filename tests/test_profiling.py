"""Test relationship and table statistics used for data quality profiling."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from adloom.operators import profiling
from tests.support import multiset, create_df, collect_row_multiset


def test_null_join_keys_do_not_match_and_mean_rounds_half_up(spark):
    parent = create_df(spark, "key int", [(1,), (1,), (1,), (2,), (3,), (None,)])
    child = create_df(spark, "key int", [(1,), (2,), (2,), (9,), (None,)])
    assert collect_row_multiset(
        profiling.relationship_stats(child, parent, ["key"])
    ) == multiset((6, 5, 2, 2, 2, Decimal("1.3")))


def test_table_size_counts_each_data_file_once(spark, tmp_path):
    spark.range(300_000).selectExpr("xxhash64(id)").repartition(3).write.parquet(
        str(tmp_path / "large")
    )
    spark.range(0).write.parquet(str(tmp_path / "empty"))
    sizes = {
        path.name: sum(file.stat().st_size for file in path.glob("*.parquet"))
        for path in tmp_path.iterdir()
    }
    stats = profiling.table_stats(
        spark, {name: str(tmp_path / name) for name in sizes}, date(2024, 1, 1)
    )
    assert collect_row_multiset(
        stats, "tablename", "tablerowcount", "size_bytes", "tablesize_mb"
    ) == multiset(
        ("large", 300_000, sizes["large"], 3), ("empty", 0, sizes["empty"], 1)
    )
