"""Test that streams restart without data loss or duplicates and that late data updates earlier results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from adloom.sinks.table_store import TableStore
from adloom.sources.tables import TABLE_SCHEMAS, get_table_path
from adloom.streaming import jobs, runner
from adloom.workspace import get_shared_root
from tests.builders import (
    make_ad_record,
    make_execution,
    make_fetch,
    make_page_body,
    make_process,
)
from tests.support import (
    create_arrow_table,
    multiset,
    stopping_at,
    collect_row_multiset,
)


class StreamingTestHarness:
    """Write input files to warehouse table directories and run streaming jobs to process them."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.data_dir = str(base_dir / "in")
        self.output_dir = str(base_dir / "out")
        for name in TABLE_SCHEMAS:
            Path(get_table_path(self.data_dir, name)).mkdir(parents=True)

    def add(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            staging_path = Path(get_table_path(self.data_dir, name), "_arriving")
            pq.write_table(create_arrow_table(name, rows), staging_path)
            staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))

    def catch_up(self, job, **tables: list[dict]):
        self.add(**tables)
        return job(self.spark, self.data_dir, output_dir=self.output_dir)


@pytest.fixture
def landing(spark, tmp_path) -> StreamingTestHarness:
    return StreamingTestHarness(spark, tmp_path)


def test_stale_page_does_not_overwrite_and_invalid_input_is_quarantined_once(landing):
    # The non-JSON response is synthetic test data.
    newer_fetches = [
        make_fetch(
            2,
            1,
            1,
            make_page_body([make_ad_record("a", spend="2"), make_ad_record(None)]),
        ),
        make_fetch(3, 1, 2, "<html>"),
    ]
    stale_fetch = make_fetch(
        9,
        1,
        1,
        make_page_body([make_ad_record("a", spend="1")]),
        fetched_at=datetime(2024, 1, 1),
    )
    landing.catch_up(jobs.stream_fact_ingest, report_pages=newer_fetches)
    facts = landing.catch_up(
        jobs.stream_fact_ingest, report_pages=[stale_fetch, *newer_fetches]
    )

    assert collect_row_multiset(facts, "spend", "fetch_id") == multiset((2, 2))
    store = TableStore(landing.spark, landing.output_dir)
    assert collect_row_multiset(
        store.read("rejected_records"), "fetch_id", "position", "reason"
    ) == multiset((2, 1, "ad_id is required"))
    assert collect_row_multiset(
        store.read("unusable_fetches"), "fetch_id", "body"
    ) == multiset((3, "<html>"))


def test_restated_record_is_removed_from_previous_campaign(landing):
    for record_id, campaign, expected in [
        (2, "old", "old"),
        (3, "new", "new"),
        (1, "older", "new"),
    ]:
        record = make_ad_record(
            "a",
            record_id=record_id,
            extracted_at=datetime(2024, 1, 6),
            campaign_id=campaign,
        )
        totals = landing.catch_up(jobs.stream_campaign_totals, insight_records=[record])
        assert collect_row_multiset(totals, "campaign_id", "records") == multiset(
            (expected, 1)
        )


def test_stream_vacuums_superseded_campaign_totals(landing):
    landing.add(
        insight_records=[
            make_ad_record(ad_id, record_id=1, extracted_at=datetime(2024, 1, 6))
            for ad_id in "abc"
        ]
    )
    totals = landing.catch_up(partial(jobs.stream_campaign_totals, keep_versions=1))
    assert collect_row_multiset(totals, "records") == multiset((3,))
    store = TableStore(landing.spark, landing.output_dir)
    assert store.unused_folders("campaign_totals") == []
    # Inserting new keys must not rewrite the existing files for that day.
    assert len(store.read("current_figures").inputFiles()) == 3


def test_late_execution_retracts_alert_in_later_week(landing):
    executions = [
        make_execution(1, 1, "2024-01-01 03:00", rows=10),
        make_execution(2, 1, "2024-01-20 03:00", rows=100),
    ]
    executions += [make_execution(3, 2, "2024-01-20 03:00", rows=0)]
    landing.add(etl_processes=[make_process(1, "busy"), make_process(2, "idle")])
    idle_alert = ("idle", date(2024, 1, 20), 0, 0, "zero_average")

    alerts = landing.catch_up(jobs.stream_volume_alerts, etl_executions=executions)
    assert collect_row_multiset(alerts) == multiset(
        ("busy", date(2024, 1, 20), 100, 55, "high"), idle_alert
    )
    alerts = landing.catch_up(
        jobs.stream_volume_alerts,
        etl_executions=[make_execution(4, 1, "2024-01-01 09:00", rows=90)],
    )
    assert collect_row_multiset(alerts) == multiset(idle_alert)


def test_volume_alerts_handle_null_counts_duplicates_and_shared_names_across_batches(
    landing,
):
    landing.add(
        etl_processes=[
            make_process(1, "shared"),
            make_process(2, "shared"),
            make_process(3, "blank"),
            make_process(4, None),
        ]
    )
    first_start = "2024-01-01 03:00"
    second_start = "2024-02-20 03:00"
    executions = [make_execution(1, 1, first_start, rows=5)] * 2 + [
        make_execution(2, 3, first_start, rows=None),
        make_execution(3, 2, second_start, rows=None),
    ]
    executions += [
        make_execution(4, 4, first_start),
        make_execution(5, None, first_start),
        make_execution(6, 9, first_start),
    ]
    null_count_alert = ("blank", date(2024, 1, 1), None, None, "no_count")
    job = partial(jobs.stream_volume_alerts, batches=1)

    alerts = landing.catch_up(job, etl_executions=executions)
    assert collect_row_multiset(alerts) == multiset(
        null_count_alert, ("shared", date(2024, 2, 20), None, 10, "no_count")
    )
    for new_executions in ([make_execution(7, 1, second_start, rows=30)], []):
        alerts = landing.catch_up(job, etl_executions=new_executions)
        assert collect_row_multiset(alerts) == multiset(
            null_count_alert, ("shared", date(2024, 2, 20), 30, 20, "high")
        )


def test_late_marker_splits_closed_run(landing):
    landing.add(etl_processes=[make_process(1, "load"), make_process(2, "VacuumFull")])
    start_times = [
        "2024-01-01 03:00",
        "2024-01-02 03:00",
        "2024-01-02 20:00",
        "2024-01-04 03:00",
    ]
    executions = [
        make_execution(i, 1, start, rows=10**i) for i, start in enumerate(start_times)
    ]
    columns = ("runendtag", "closed", "extracted_rows")
    last_run_end = datetime(2024, 1, 3, 13)
    open_run = (datetime(2099, 1, 1, 0, 0, 1), False, 1000)

    executions.append(make_execution(8, 2, "2024-01-03 12:00", "2024-01-03 13:00"))
    summary = landing.catch_up(jobs.stream_run_summary, etl_executions=executions)
    assert collect_row_multiset(summary, *columns) == multiset(
        (last_run_end, True, 111), open_run
    )
    late_marker = make_execution(9, 2, "2024-01-02 12:00", "2024-01-02 13:00")
    summary = landing.catch_up(jobs.stream_run_summary, etl_executions=[late_marker])
    assert collect_row_multiset(summary, *columns) == multiset(
        (datetime(2024, 1, 2, 13), True, 11), (last_run_end, True, 100), open_run
    )


def test_late_control_file_matches_transfer_within_one_day_inclusive(landing):
    load_time = datetime(2024, 1, 5, 12)
    transfer = {
        "filename": "f_part_01.txt.gz",
        "load_dttm": load_time,
        "rows_processed": 10,
        "transfer_status": "S",
    }
    matches = landing.catch_up(
        jobs.stream_file_control_match, file_transfers=[transfer]
    )
    assert collect_row_multiset(matches, "total_records", "difference") == multiset(
        (None, None)
    )

    time_offsets = {
        7: timedelta(days=1),
        8: -timedelta(days=1),
        9: timedelta(days=1, microseconds=1),
    }
    control_files = [
        {
            "extract_filename": "f_control.txt",
            "total_records": total,
            "load_dttm": load_time + offset,
        }
        for total, offset in time_offsets.items()
    ]
    matches = landing.catch_up(
        jobs.stream_file_control_match, control_files=control_files
    )
    assert collect_row_multiset(matches, "total_records", "difference") == multiset(
        (7, 3), (8, 2)
    )


def test_missing_checkpoint_with_committed_batches_raises(landing):
    TableStore(landing.spark, landing.output_dir).set_mark("stream_transfer_windows", 4)
    with pytest.raises(FileNotFoundError, match="restore it"):
        landing.catch_up(jobs.stream_transfer_windows)


def test_running_stream_picks_up_new_files(landing):
    stream = runner.StreamRun(
        landing.spark, "copy", landing.output_dir, interval="100 milliseconds"
    )
    query = stream.start(
        stream.read(landing.data_dir, "etl_params"),
        lambda store, batch: store.append("seen", batch),
    )
    try:
        for count in (1, 2):
            landing.add(etl_params=[{"param_id": count}])
            query.processAllAvailable()
            assert stream.store.read("seen").count() == count
    finally:
        query.stop()


def test_running_stream_processes_backlog_in_bounded_batches(landing):
    for param_id in range(5):
        landing.add(etl_params=[{"param_id": param_id}])
    stream = runner.StreamRun(
        landing.spark, "copy", interval="100 milliseconds", max_files=2
    )
    batch_sizes = []
    query = stream.start(
        stream.read(landing.data_dir, "etl_params"),
        lambda _, batch: batch_sizes.append(batch.count()),
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [2, 2, 1]


def test_restart_between_batches_leaves_no_duplicates_or_scratch_dirs(spark, landing):
    initial_scratch_dirs = set(Path(get_shared_root(spark)).glob("_scratch*"))
    executions = [
        make_execution(i, 1, "2024-01-01 03:00", rows=10**i) for i in range(3)
    ]
    with stopping_at(TableStore, "set_mark", call=2):
        landing.catch_up(
            jobs.stream_run_summary,
            etl_processes=[make_process(1, "load")],
            etl_executions=executions,
        )
    assert collect_row_multiset(
        landing.catch_up(jobs.stream_run_summary), "extracted_rows"
    ) == multiset((111,))
    assert set(Path(get_shared_root(spark)).glob("_scratch*")) == initial_scratch_dirs
