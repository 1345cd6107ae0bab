"""Test helpers for building small tables and comparing Spark results against DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.sources.tables import TABLE_SCHEMAS, get_table_path


def create_arrow_table(schema: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a warehouse table name or a DDL string."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all warehouse tables as Parquet and return the directory. Tables are empty unless rows are given."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = get_table_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that the result matches the query's column names, types and rows, excluding ``ignored_columns``."""
    assert set(ignored_columns) <= set(result_df.columns)
    actual = result_df.drop(*ignored_columns).toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = _sort_rows(actual, float_columns)
    expected_rows = _sort_rows(expected, float_columns)
    actual_counts = Counter(key for key, _ in actual_rows)
    expected_counts = Counter(key for key, _ in expected_rows)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"{actual.column_names}\nsurplus: {unexpected}\nmissing: {missing}"
    for (key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert all(map(_is_close, actual_floats, expected_floats)), (
            key,
            actual_floats,
            expected_floats,
        )


def _is_close(actual: float | None, expected: float | None) -> bool:
    return (
        actual is expected
        if None in (actual, expected)
        else isclose(actual, expected, rel_tol=1e-9)
    )


def _sort_rows(table: pa.Table, float_columns: list[str]) -> list[tuple[tuple, tuple]]:
    rows = [
        (
            tuple(value for name, value in row.items() if name not in float_columns),
            tuple(row[name] for name in float_columns),
        )
        for row in table.to_pylist()
    ]
    return sorted(rows, key=repr) if float_columns else rows


# Simulate a large job on small test data by disabling partition coalescing and automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_visible_entries(directory: Path) -> list[str]:
    """Return sorted directory entry names, skipping those that readers ignore (prefixed with ``_`` or ``.``)."""
    return sorted(
        entry.name
        for entry in directory.iterdir()
        if not entry.name.startswith(("_", "."))
    )


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise on call number ``call``, and assert that the block fails with that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield
