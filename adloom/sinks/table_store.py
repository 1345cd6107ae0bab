"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses rows if a job fails mid-write. Instead, every write goes to a new
subdirectory, and a small numbered JSON manifest then lists the active subdirectories::

    <root>/<table>/write_id=<id>/[<day column>=<day>/]part-*.parquet
    <root>/commits/0000000007.json

For date-partitioned tables, a load reads only the affected partitions, and an upsert rewrites only
the files containing its keys; the remaining files in their directory are then listed individually.
Data from earlier runs is never deleted; :meth:`TableStore.unused_folders` lists the paths that a
retention job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import copy
import json
from collections import Counter, deque
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.files import HadoopDirectory, ManagedDirectory
from adloom.functions.columns import column_named
from adloom.sinks.layout import NO_REBALANCE_LAYOUT, Layout, write_with_layout
from adloom.workspace import resolve_output_folder

_COMMITS_DIR = "commits"
_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Once a partition accumulates this many small files, the next upsert into it compacts them.
_SMALL_FILE_BYTES, _MAX_SMALL_FILES = 4 << 20, 8


def build_daily_layout(day_column: str, *sort_keys: str) -> Layout:
    """Return a layout partitioned by day, with evenly sized files."""
    return Layout(partition_by=day_column, sort_keys=sort_keys)


def collect_distinct_days(df: DataFrame, day_column: str) -> list[date]:
    """Collect the distinct days in ``df``. The result size is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(day_column).distinct().collect()]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


class _WriteRetentionTracker:
    """Tracks the directories written by one run and deletes those unreferenced by the last ``keep_versions`` commits."""

    def __init__(self, keep_versions: int):
        self._writes: dict[str, ManagedDirectory] = {}
        self._listed: deque[set[str]] = deque(maxlen=keep_versions)

    def add(self, write_dir: ManagedDirectory, entries: Iterable[str]) -> None:
        self._writes |= dict.fromkeys([write_dir.name, *entries], write_dir)

    def remove_replaced(self, committed_entries: Collection[str]) -> None:
        self._listed.append(
            {*committed_entries, *_get_ancestor_dirs(committed_entries)}
        )
        for entry in set(self._writes).difference(*self._listed):
            self._writes.pop(entry).remove(entry.partition("/")[2])


class TableStore:
    """The tables under one root directory, as of the last commit or the open transaction.

    If ``keep_versions`` is set, directories written by this instance are deleted that many commits after they
    were last active. This bounds storage for long runs, but also limits how long a snapshot stays readable.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self._own_writes = (
            _WriteRetentionTracker(keep_versions) if keep_versions else None
        )
        self._root = HadoopDirectory(spark, root)
        self._in_transaction = False
        self._commit = 0
        self._state = {"tables": {}, "marks": {}}
        if commits := self._root.entries(_COMMITS_DIR):
            self._commit = int(commits[-1].removesuffix(".json"))
            self._state = json.loads(
                self._root.read_text(f"{_COMMITS_DIR}/{commits[-1]}")
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically on exit, or roll them back if it raises."""
        if self._in_transaction:
            yield
            return
        committed_state, self._in_transaction = copy.deepcopy(self._state), True
        try:
            yield
            if changed := self._state != committed_state:
                self._root.write_text(
                    f"{_COMMITS_DIR}/{self._commit + 1:010d}.json",
                    json.dumps(self._state),
                )
                self._commit += 1
        except BaseException:
            self._state = committed_state
            raise
        finally:
            self._in_transaction = False
        if changed and self._own_writes:
            self._own_writes.remove_replaced(
                [
                    entry
                    for name in self._state["tables"]
                    for entry in self._folders(name)
                ]
            )

    def mark(self, name: str) -> str | int | None:
        """Return a progress marker committed atomically with the data, such as a batch ID."""
        return self._state["marks"].get(name)

    def set_mark(self, name: str, value: str | int) -> None:
        with self.transaction():
            self._state["marks"][name] = value

    def read(self, table: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally pruned to ``days``. Later writes do not affect the result."""
        return self._read(
            table,
            (
                self._folders(table)
                if days is None
                else _filter_folders_by_day(self._folders(table), days)
            ),
        )

    def days(self, table: str) -> list[date]:
        """Return the dates for which a date-partitioned table has rows."""
        partition_values = set(map(_get_partition_value, self._folders(table)))
        return sorted(
            date.fromisoformat(value) for value in partition_values - {_NULL_PARTITION}
        )

    def replace(
        self, table: str, df: DataFrame, layout: Layout = NO_REBALANCE_LAYOUT
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(table, df, layout, kept=[])

    def create(
        self, table: str, df: DataFrame, layout: Layout = NO_REBALANCE_LAYOUT
    ) -> None:
        """Create the table from ``df`` if it does not exist."""
        if table not in self:
            self.replace(table, df, layout)

    def append(
        self, table: str, df: DataFrame, layout: Layout = NO_REBALANCE_LAYOUT
    ) -> None:
        """Append ``df`` to the table, creating the table if needed."""
        self._write(table, df, layout, kept=self._folders(table))

    def append_new(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        layout: Layout = NO_REBALANCE_LAYOUT,
    ) -> None:
        """Append only the rows whose ``keys`` are not in the table yet, making the append idempotent.

        For a date-partitioned table, only the partitions present in ``df`` are checked.
        """
        if table in self:
            days = (
                collect_distinct_days(df, layout.partition_by)
                if layout.partition_by
                else None
            )
            df = df.join(
                self.read(table, days).select(*keys), list(keys), "left_anti"
            ).select(*df.columns)
        self.append(table, df, layout)

    def replace_days(
        self, table: str, df: DataFrame, layout: Layout, days: Collection[date]
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Those with no rows in ``df`` end up empty."""
        replaced = set(_filter_folders_by_day(self._folders(table), days))
        self._write(
            table,
            df,
            layout,
            kept=[folder for folder in self._folders(table) if folder not in replaced],
        )

    def merge_days(
        self,
        table: str,
        source_df: DataFrame,
        layout: Layout,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        days: Collection[date] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``source_df`` with ``merge_fn(their existing rows, source_df)``.

        Rows are only matched within a partition, so the merge key must determine the day. Pass ``days``
        if they are already known to avoid an extra scan of ``source_df``.
        """
        if table not in self:
            self.replace(table, merge_fn(source_df.limit(0), source_df), layout)
            return
        if days is None:
            days = collect_distinct_days(source_df, layout.partition_by)
        if days:
            self.replace_days(
                table, merge_fn(self.read(table, days), source_df), layout, days
            )

    def merge_keys(
        self,
        table: str,
        source_df: DataFrame,
        layout: Layout,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert like :meth:`merge_days`, for merges that only combine rows with the same ``keys``.

        Scans the key columns and rewrites only the files that contain a source key. Write volume
        therefore scales with the size of the load, and new keys cause no rewrites.
        """
        if table not in self:
            self.replace(table, merge_fn(source_df.limit(0), source_df), layout)
            return
        files = self._files_to_merge(table, source_df, layout.partition_by, keys)
        files_to_rewrite = {
            file for file, needs_rewrite in files.items() if needs_rewrite
        }
        affected_dirs = {
            _get_parent_dir(file) for file in files_to_rewrite
        }.intersection(self._folders(table))
        kept = [
            entry
            for entry in self._folders(table)
            if entry not in files_to_rewrite and entry not in affected_dirs
        ]
        kept += [
            file
            for file in sorted(files.keys() - files_to_rewrite)
            if _get_parent_dir(file) in affected_dirs
        ]
        self._write(
            table,
            merge_fn(self._read(table, sorted(files_to_rewrite)), source_df),
            layout,
            kept,
        )

    def unused_folders(self, table: str) -> list[str]:
        """List orphaned paths from superseded or aborted writes. They can be deleted once no job is using the table."""
        active_entries = set(self._folders(table))
        ancestor_dirs = _get_ancestor_dirs(active_entries)

        def find_orphaned_paths(folder: str) -> Iterator[str]:
            for name in self._root.entries(f"{table}/{folder}"):
                if (entry := f"{folder}/{name}".lstrip("/")) in ancestor_dirs:
                    yield from find_orphaned_paths(entry)
                elif entry not in active_entries:
                    yield self._root / f"{table}/{entry}"

        return list(find_orphaned_paths(""))

    def _folders(self, table: str) -> list[str]:
        return self._state["tables"][table]["folders"] if table in self else []

    def _read(self, table: str, entries: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not entries:
            return empty_table(self.spark, schema)
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add(_WRITE_ID, "string")).option(
            "basePath", self._root / table
        )
        df = reader.parquet(*[self._root / f"{table}/{entry}" for entry in entries])
        return df.select(*map(column_named, columns))

    def _files_to_merge(
        self, table: str, source_df: DataFrame, day_column: str, keys: Sequence[str]
    ) -> dict[str, bool]:
        """Map each file in the partitions affected by ``source_df`` to whether it needs rewriting."""
        if not (
            entries := _filter_folders_by_day(
                self._folders(table), collect_distinct_days(source_df, day_column)
            )
        ):
            return {}
        key_hash = F.xxhash64(*keys).alias("key")
        file_path = F.substring_index("_metadata.file_path", "/", -3).alias("name")
        file_stats = (
            self._read(table, entries)
            .select(
                key_hash,
                file_path,
                (F.col("_metadata.file_size") < _SMALL_FILE_BYTES).alias("small"),
            )
            .join(
                source_df.select(key_hash, F.lit(True).alias("hit")).distinct(),
                "key",
                "left",
            )
            .groupBy("name", "small")
            .agg((F.count("hit") > 0).alias("hit"))
            .collect()
        )
        small_file_counts = Counter(
            _get_partition_value(path) for path, is_small, _ in file_stats if is_small
        )
        return {
            path: has_match
            or (
                is_small
                and small_file_counts[_get_partition_value(path)] >= _MAX_SMALL_FILES
            )
            for path, is_small, has_match in file_stats
        }

    def _write(
        self, table: str, df: DataFrame, layout: Layout, kept: list[str]
    ) -> None:
        if kept:
            self._require_same_columns(table, df)
        write_dir = ManagedDirectory(
            self.spark, self._root / table, f"{_WRITE_ID}={self._commit + 1}"
        )
        write_with_layout(df, write_dir.uri, layout)
        new_entries = (
            [f"{write_dir.name}/{partition}" for partition in write_dir.entries()]
            if layout.partition_by
            else [write_dir.name]
        )
        if self._own_writes:
            self._own_writes.add(write_dir, new_entries)
        with self.transaction():
            self._state["tables"][table] = {
                "schema": df.schema.jsonValue(),
                "folders": kept + new_entries,
            }

    def _require_same_columns(self, table: str, df: DataFrame) -> None:
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        mismatched_columns = {
            (field.name, field.dataType.simpleString()) for field in schema
        } ^ set(df.dtypes)
        if mismatched_columns:
            raise ValueError(
                f"the rows do not fit the table {table}: {sorted(mismatched_columns)}"
            )


def open_store(spark: SparkSession, output_dir: str | None, label: str) -> TableStore:
    """Open the store in ``output_dir``, or create one in the shared workspace."""
    return TableStore(spark, resolve_output_folder(spark, output_dir, label))


def _filter_folders_by_day(folders: list[str], days: Collection[date]) -> list[str]:
    partition_values = {
        _NULL_PARTITION if day is None else day.isoformat() for day in days
    }
    return [
        folder for folder in folders if _get_partition_value(folder) in partition_values
    ]


def _get_partition_value(entry: str) -> str:
    return entry.split("/")[1].partition("=")[2]


def _get_parent_dir(entry: str) -> str:
    return entry.rpartition("/")[0]


def _get_ancestor_dirs(entries: Iterable[str]) -> set[str]:
    """Return the partition and write directories that contain the entries."""
    return {
        folder
        for entry in entries
        for folder in (_get_parent_dir(entry), _get_parent_dir(_get_parent_dir(entry)))
    }
