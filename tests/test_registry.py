"""Test that updates to the stored registry are atomic and idempotent."""

from __future__ import annotations

from datetime import datetime

import pytest

from adloom.files import HadoopDirectory
from adloom.plans.registry import deployment, jobs
from adloom.plans.registry.deployment import PARAM_TABLE, REGISTRY_TABLE
from adloom.plans.registry.marks import WATERMARK_TABLE
from adloom.sinks.table_store import TableStore
from tests.builders import make_execution, make_process
from tests.support import multiset, stopping_at, collect_row_multiset, write_tables

RELEASED_AT = datetime(2024, 3, 5)


def make_release(release_id: int, name: str, params: list | None) -> dict:
    return {
        **make_process(0, name, "core"),
        "release_id": release_id,
        "released_at": RELEASED_AT,
        "params": params,
    }


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        etl_processes=[
            make_process(4, "known", lastcompletiondttm=RELEASED_AT, workflow="old"),
            make_process(9, "untouched"),
        ],
        etl_params=[
            (1, "known", "a", None, "1"),
            (2, "untouched", "a", None, "2"),
            (3, "emptied", "a", None, "3"),
        ],
        process_releases=[
            make_release(1, "known", [("b", None, "older")]),
            make_release(2, "known", [("b", None, "newer")]),
        ]
        + [make_release(3, "emptied", None)],
        etl_executions=[
            make_execution(1, 4, "2024-03-01", "2024-03-02"),
            make_execution(2, 9, "2024-03-09", "2024-03-10"),
        ],
        file_transfers=[
            {"process_id": 4, "load_id": n, "load_dttm": datetime(2024, 3, n)}
            for n in (2, 3, 9, 11)
        ],
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def read_stored_rows(spark, output_dir: str, table: str, *columns: str):
    return collect_row_multiset(TableStore(spark, output_dir).read(table), *columns)


def test_deployment_is_atomic_and_idempotent(spark, data_dir, output_dir):
    with stopping_at(deployment, "replace_params"):
        jobs.metadata_deploy(spark, data_dir, output_dir=output_dir)
    assert read_stored_rows(
        spark, output_dir, REGISTRY_TABLE, "process_id", "workflow"
    ) == multiset((4, "old"), (9, None))

    for expected_change in ("inserted", "updated"):
        changes = jobs.metadata_deploy(spark, data_dir, output_dir=output_dir)
        assert collect_row_multiset(changes, "process_id", "change") == multiset(
            (4, "updated"), (9, "kept"), (10, expected_change)
        )
        assert read_stored_rows(
            spark,
            output_dir,
            REGISTRY_TABLE,
            "processname",
            "workflow",
            "lastcompletiondttm",
        ) == multiset(
            ("known", None, RELEASED_AT),
            ("untouched", None, None),
            ("emptied", None, None),
        )
        assert read_stored_rows(
            spark, output_dir, PARAM_TABLE, "param_id", "param_value"
        ) == multiset((2, "2"), (4, "newer"))


def test_table_promotion_copies_its_processes_and_parameters(
    spark, tmp_path, data_dir, output_dir
):
    jobs.metadata_deploy(spark, data_dir, output_dir=output_dir)
    for value in ("tuned", "tuned again on the same day"):
        dev_dir = write_tables(
            tmp_path / value,
            etl_processes=[
                make_process(70, "known", table_name="sales"),
                make_process(71, "draft", table_name="unfinished"),
            ],
            etl_params=[
                (1, "known", "c", None, value),
                (2, "draft", "c", None, "not yet"),
            ],
        )
        changes = jobs.metadata_promote(
            spark, dev_dir, tables=["sales"], output_dir=output_dir
        )
        assert collect_row_multiset(
            changes.filter("change != 'kept'"), "process_id", "table_name"
        ) == multiset((4, "sales"))
        assert read_stored_rows(
            spark, output_dir, PARAM_TABLE, "param_value"
        ) == multiset(("2",), (value,))


def test_parameter_replacement_is_idempotent(spark, data_dir, output_dir):
    first_result = collect_row_multiset(
        jobs.param_replace(spark, data_dir, output_dir=output_dir)
    )
    stored_params = read_stored_rows(spark, output_dir, PARAM_TABLE)
    assert (
        collect_row_multiset(jobs.param_replace(spark, data_dir, output_dir=output_dir))
        == first_result
    )
    assert read_stored_rows(spark, output_dir, PARAM_TABLE) == stored_params


def test_watermarks_commit_atomically_with_incremental_extract(
    spark, data_dir, output_dir
):
    with stopping_at(HadoopDirectory, "write_text"):
        jobs.incremental_extract(spark, data_dir, output_dir=output_dir)
    assert WATERMARK_TABLE not in TableStore(spark, output_dir)

    for _ in range(2):
        incremental_df = jobs.incremental_extract(
            spark, data_dir, output_dir=output_dir
        )
        assert collect_row_multiset(incremental_df, "load_id", "reread") == multiset(
            (3, True), (9, False)
        )
    next_incremental_df = jobs.incremental_extract(
        spark, data_dir, as_of=datetime(2024, 3, 12), output_dir=output_dir
    )
    assert collect_row_multiset(next_incremental_df, "load_id", "reread") == multiset(
        (9, True), (11, False)
    )


def test_watermarks_advance_monotonically(spark, data_dir, output_dir):
    report = jobs.completion_mark_advance(spark, data_dir, output_dir=output_dir)
    assert collect_row_multiset(
        report, "process_id", "new_successes", "stale"
    ) == multiset((4, 0, True), (9, 1, False))
    assert read_stored_rows(
        spark, output_dir, WATERMARK_TABLE, "workflow", "lastcompletiondttm"
    ) == multiset(("old", RELEASED_AT), (None, datetime(2024, 3, 10)))


def test_later_runs_pick_up_new_processes_and_overlap_changes(
    spark, tmp_path, data_dir, output_dir
):
    jobs.incremental_extract(spark, data_dir, output_dir=output_dir)
    transfers = [(4, 5), (4, 7), (12, 1)]
    next_day_dir = write_tables(
        tmp_path / "next day",
        etl_processes=[
            make_process(4, "known", lastcompletiondttm=RELEASED_AT, extractoverlap=5),
            make_process(12, "new"),
        ],
        etl_executions=[make_execution(3, 12, "2024-03-01", "2024-03-02")],
        file_transfers=[
            {"process_id": p, "load_id": day, "load_dttm": datetime(2024, 3, day)}
            for p, day in transfers
        ],
    )
    options = {"as_of": datetime(2024, 3, 12), "output_dir": output_dir}
    assert collect_row_multiset(
        jobs.completion_mark_advance(spark, next_day_dir, **options),
        "process_id",
        "new_completion",
    ) == multiset((4, datetime(2024, 3, 11)), (12, datetime(2024, 3, 2)))
    assert collect_row_multiset(
        jobs.incremental_extract(spark, next_day_dir, **options),
        "process_id",
        "load_id",
    ) == multiset(*transfers[1:])


def test_backfill_is_rejected_and_preserves_watermarks(spark, data_dir, output_dir):
    jobs.incremental_extract(spark, data_dir, output_dir=output_dir)
    with pytest.raises(ValueError, match="already extracted until 2024-03-11"):
        jobs.incremental_extract(
            spark, data_dir, as_of=datetime(2024, 1, 1), output_dir=output_dir
        )
    assert set(
        read_stored_rows(spark, output_dir, WATERMARK_TABLE, "lastcompletiondttm")
    ) == {(datetime(2024, 3, 11),)}
