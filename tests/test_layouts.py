"""Tests for physical table layouts and for rewriting a table with a new layout."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from adloom.session import session_settings
from adloom.sinks import rewrite
from adloom.sinks.layout import Layout, write_with_layout
from tests.support import LARGE_DATA_SETTINGS, stopping_at, collect_row_multiset

BY_KEY = Layout(dist_key="key", sort_keys=["key"])


def assert_table_layout(df: DataFrame, dist_key: str, sort_keys: list[str]) -> None:
    files_per_key = Counter()
    for uri in df.inputFiles():
        path = Path.from_uri(uri)
        parquet_file = pq.ParquetFile(path)
        pandas_df = parquet_file.read().to_pandas()
        assert pandas_df.set_index(sort_keys).index.is_monotonic_increasing
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
        files_per_key.update((path.parent, key) for key in set(pandas_df[dist_key]))
    assert set(files_per_key.values()) == {1}
    assert len(df.inputFiles()) > len(
        {partition_dir for partition_dir, _ in files_per_key}
    )


def test_even_distribution_splits_skewed_partition_into_multiple_files(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 8).withColumn(
        "folder", F.least(F.col("id"), F.lit(3))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        write_with_layout(df, str(tmp_path / "t"), Layout(partition_by="folder"))
    assert len(list((tmp_path / "t" / "folder=3").glob("*.parquet"))) >= 4
    assert spark.read.parquet(str(tmp_path / "t")).count() == 20_000


@pytest.fixture
def table(spark, tmp_path) -> str:
    table_name = f"t_{uuid4().hex}"
    df = spark.range(200).selectExpr("id % 17 AS key", "nullif(id % 3, 0) AS value")
    df.write.saveAsTable(table_name, "parquet", path=str(tmp_path / "original"))
    return table_name


def list_tables_with_prefix(spark, prefix: str) -> list[str]:
    return [table.name for table in spark.catalog.listTables(pattern=f"{prefix}*")]


@pytest.mark.parametrize(
    "stop",
    [None, ("_require_equal", 1), ("_rename", 1), ("_rename", 2), ("_drop", 2)],
    ids=str,
)
def test_rewrite_recovers_from_failure_at_any_step(spark, tmp_path, table, stop):
    original_rows = collect_row_multiset(spark.table(table))
    if stop:
        with stopping_at(rewrite, *stop):
            rewrite.rewrite_table(spark, table, BY_KEY, str(tmp_path / "first"))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        rewrite.rewrite_table(spark, table, BY_KEY, str(tmp_path / "second"))

    assert (
        collect_row_multiset(spark.table(table))
        == collect_row_multiset(spark.read.parquet(str(tmp_path / "original")))
        == original_rows
    )
    assert list_tables_with_prefix(spark, table) == [table]
    assert_table_layout(spark.table(table), "key", ["key"])


def test_rewrite_rejects_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable(table_name := f"t_{uuid4().hex}")
    with pytest.raises(ValueError, match="not an external table"):
        rewrite.rewrite_table(spark, table_name, Layout(), str(tmp_path / "copy"))
