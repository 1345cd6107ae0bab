"""Tests for TableStore commits and the merge operators used to write to it."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from adloom.operators import merge
from adloom.session import session_settings
from adloom.sinks.table_store import TableStore, build_daily_layout
from adloom.workspace import materialized, create_scratch_folder, get_shared_root
from tests.support import multiset, create_df, collect_row_multiset

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
DAILY_LAYOUT = build_daily_layout("day")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "day date, key string, version int", values)


def test_failed_transaction_rolls_back_all_tables(spark, tmp_path, store, rows):
    store.replace("first", rows((MONDAY, "old", 1)))
    with pytest.raises(InterruptedError), store.transaction():
        store.replace("first", rows((MONDAY, "new", 2)))
        store.replace("second", rows())
        store.set_mark("batch", 1)
        assert collect_row_multiset(store.read("first"), "key") == multiset(("new",))
        assert collect_row_multiset(
            TableStore(spark, str(tmp_path)).read("first"), "key"
        ) == multiset(("old",))
        raise InterruptedError
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert collect_row_multiset(reader.read("first"), "key") == multiset(("old",))
        assert "second" not in reader
        assert reader.mark("batch") is None


def test_merge_days_rewrites_only_affected_partitions(store, rows):
    upsert_latest = partial(
        merge.upsert_newest, keys=["day", "key"], version=["version"]
    )
    store.merge_days(
        "t",
        rows((MONDAY, "a", 1), (TUESDAY, None, 1), (TUESDAY, "b", 5), (None, "c", 1)),
        DAILY_LAYOUT,
        upsert_latest,
    )
    snapshot_df = store.read("t")
    monday_files = store.read("t", [MONDAY]).inputFiles()
    store.merge_days(
        "t",
        rows((TUESDAY, None, 2), (TUESDAY, "b", 4), (None, "c", 2)),
        DAILY_LAYOUT,
        upsert_latest,
    )

    assert collect_row_multiset(store.read("t")) == multiset(
        (MONDAY, "a", 1), (TUESDAY, None, 2), (TUESDAY, "b", 5), (None, "c", 2)
    )
    assert store.read("t", [MONDAY]).inputFiles() == monday_files
    assert (TUESDAY, None, 1) in collect_row_multiset(snapshot_df)
    unused_partitions = {Path(folder).name for folder in store.unused_folders("t")}
    assert unused_partitions == {"day=2024-01-02", "day=__HIVE_DEFAULT_PARTITION__"}


def test_upsert_rewrites_only_files_with_matching_keys(spark, store, rows):
    def upsert_and_list_monday_files(*values: tuple) -> set[str]:
        upsert_latest = partial(
            merge.upsert_newest, keys=["day", "key"], version=["version"]
        )
        store.merge_keys(
            "t", rows(*values), DAILY_LAYOUT, ["day", "key"], upsert_latest
        )
        return {Path(file).name for file in store.read("t", [MONDAY]).inputFiles()}

    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        initial_files = upsert_and_list_monday_files(
            (MONDAY, "a", 1), (MONDAY, "b", 1), (MONDAY, None, 1), (TUESDAY, "a", 1)
        )
    files_after_upsert = upsert_and_list_monday_files((MONDAY, None, 2))
    assert {
        Path(unused_path).name for unused_path in store.unused_folders("t")
    } == initial_files - files_after_upsert
    assert len(initial_files & files_after_upsert) == 2
    assert len(initial_files & upsert_and_list_monday_files((MONDAY, "a", 2))) == 1

    assert [
        len(upsert_and_list_monday_files((MONDAY, key, 1))) for key in "cdefgh"
    ] == [4, 5, 6, 7, 8, 1]
    assert store.days("t") == [MONDAY, TUESDAY]
    assert collect_row_multiset(store.read("t")) == multiset(
        (MONDAY, "a", 2),
        (MONDAY, None, 2),
        (TUESDAY, "a", 1),
        *[(MONDAY, key, 1) for key in "bcdefgh"],
    )


def test_version_retention_deletes_only_superseded_files_from_same_run(
    spark, tmp_path, store, rows
):
    store.replace("t", rows((MONDAY, "earlier run", 0)), DAILY_LAYOUT)
    store_with_retention = TableStore(spark, str(tmp_path), keep_versions=2)
    store_with_retention.replace(
        "t", rows((MONDAY, "a", 1), (TUESDAY, "b", 1)), DAILY_LAYOUT
    )
    for version in (2, 3, 4):
        store_with_retention.replace_days(
            "t", rows((MONDAY, "a", version)), DAILY_LAYOUT, [MONDAY]
        )

    assert collect_row_multiset(
        store_with_retention.read("t"), "key", "version"
    ) == multiset(("a", 4), ("b", 1))
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "t")
    )
    assert collect_row_multiset(on_disk_df) == multiset(
        ("earlier run", 0), ("a", 3), ("a", 4), ("b", 1)
    )


def test_replace_days_with_empty_input_removes_partition(store, rows):
    store.replace("t", rows((MONDAY, "a", 1), (TUESDAY, "b", 1)), DAILY_LAYOUT)
    store.replace_days("t", rows(), DAILY_LAYOUT, [MONDAY])
    assert store.days("t") == [TUESDAY]
    assert store.read("t", [MONDAY]).dtypes == rows().dtypes


def test_append_rejects_schema_mismatch(store, rows):
    store.replace("t", rows((MONDAY, "a", 1)))
    with pytest.raises(ValueError, match="version"):
        store.append("t", rows().drop("version"))


def test_stale_writer_cannot_commit(spark, tmp_path, store, rows):
    stale_writer = TableStore(spark, str(tmp_path))
    store.replace("t", rows((MONDAY, "a", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace("t", rows())
    assert TableStore(spark, str(tmp_path)).read("t").count() == 1


def test_materialized_uses_checkpoint_dir_and_cleans_up_own_files(spark):
    assert get_shared_root(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    other_scratch_folder = create_scratch_folder(spark)
    with materialized(spark.range(3)) as materialized_df:
        file = Path.from_uri(materialized_df.inputFiles()[0])
        assert file.is_relative_to(get_shared_root(spark))
    assert not file.exists()
    assert other_scratch_folder.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=str),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_insert_then_update_upserts_including_null_values(spark):
    target = create_df(
        spark,
        "id int, name string, setting string",
        [(1, "a", "x"), (2, "a", "y"), (3, "b", "z")],
    )
    source = create_df(
        spark, "name string, setting string", [("a", None), ("c", "new")]
    )
    upserted = merge.update_existing(
        merge.insert_missing(target, source, ["name"]), source, ["name"], ["setting"]
    )
    assert collect_row_multiset(upserted) == multiset(
        (1, "a", None), (2, "a", None), (3, "b", "z"), (None, "c", "new")
    )

    with pytest.raises(PySparkException, match="repeats a key"):
        merge.update_existing(
            target, source.union(source), ["name"], ["setting"]
        ).collect()


def test_replace_by_key_deletes_in_scope_keys_missing_from_source(rows):
    target = rows((MONDAY, "a", 1), (MONDAY, "a", 2), (MONDAY, "b", 1))
    source = rows((MONDAY, "a", 3))
    assert collect_row_multiset(
        merge.replace_by_key(target, source, ["key"]), "key", "version"
    ) == multiset(("a", 3), ("b", 1))
    assert collect_row_multiset(
        merge.replace_by_key(target, source, ["key"], scope=target)
    ) == collect_row_multiset(source)
