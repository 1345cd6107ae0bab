"""Tests for the daily run: complete report selection, failure recovery and record reconciliation."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from adloom.plans.extracts import jobs, logged_loads, paging
from adloom.plans.extracts.daily_run import DailyRun, DailyRunConfig
from adloom.sinks.table_store import TableStore
from adloom.sources.tables import read_table
from adloom.steps import StepLog
from tests.builders import make_ad_record, make_fetch, make_page_body, make_request
from tests.support import (
    multiset,
    create_df,
    stopping_at,
    collect_row_multiset,
    list_visible_entries,
    write_tables,
)

REQUESTS = [
    make_request(1),
    make_request(2),
    make_request(3),
    make_request(4, async_status="Job Failed"),
    make_request(5, "b", since_date=date(2024, 2, 1), until_date=date(2024, 2, 1)),
]
# The truncated body and the error response are synthetic test data.
FETCHES = [
    make_fetch(10, 1, 1, make_page_body([make_ad_record("superseded")], "p2")),
    make_fetch(
        11,
        1,
        1,
        make_page_body(
            [
                make_ad_record("one", spend="1"),
                make_ad_record("bad", impressions="2.0"),
            ],
            "p2",
        ),
    ),
    make_fetch(12, 1, 1, make_page_body([make_ad_record("cut")])[:-3]),
    make_fetch(13, 1, 2, make_page_body([make_ad_record("one", spend="2")], "p2")),
    make_fetch(14, 1, 3, make_page_body([make_ad_record("past the end")])),
    make_fetch(20, 2, 2, make_page_body([make_ad_record("after a gap")])),
    make_fetch(30, 3, 1, make_page_body([make_ad_record("never ends")], "p2")),
    make_fetch(31, 3, 2, '{"error": "busy"}', http_status=429),
    make_fetch(40, 4, 1, make_page_body([make_ad_record("failed report")])),
    make_fetch(
        50, 5, 1, make_page_body([make_ad_record("other", "2024-02-01", spend="3")])
    ),
]


@pytest.fixture
def start(spark, tmp_path):
    """Return a factory that creates a fresh DailyRun on each call, as a scheduler would."""

    def create_run(fetches: list[dict] = FETCHES, **config_overrides) -> DailyRun:
        config = DailyRunConfig(output_dir=str(tmp_path), **config_overrides)
        return DailyRun(
            create_df(spark, "report_requests", REQUESTS),
            create_df(spark, "report_pages", fetches),
            config,
        )

    return create_run


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_extract_includes_complete_reports_and_logs_incomplete_reports(
    start, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(paging, "MAX_BROADCAST_REPORTS", broadcast_limit)
    run = start()
    assert collect_row_multiset(run.write_extract(), "ad_id") == multiset(
        ("one",), ("one",), ("bad",), ("other",)
    )
    assert collect_row_multiset(
        run.tables.read("incomplete_reports"), "report_run_id", "reason"
    ) == multiset((2, "pages are missing"), (3, "no page ends the report"))


def test_extract_filters_by_account_and_date_and_is_idempotent(start, tmp_path):
    naming_options = {"name_prefix": "weekly", "as_of": datetime(2024, 2, 2, 6, 30, 59)}
    for _ in range(2):
        assert start(accounts=["a"], **naming_options).write_extract().count() == 3
    assert list_visible_entries(tmp_path / "extracts") == ["weekly_20240202_0630"]
    assert collect_row_multiset(
        start(since=date(2024, 1, 8), **naming_options).write_extract(), "ad_id"
    ) == multiset(("other",))
    assert start(until=date(2023, 12, 31), **naming_options).write_extract().isEmpty()
    assert list_visible_entries(tmp_path / "extracts") == [
        f"weekly_20240202_0630{suffix}" for suffix in ("", "_2", "_3")
    ]


def test_run_recovers_from_failure_at_every_step(start):
    # Each retry logs one step's start and success and the next step's start, then fails before logging its success.
    for failing_call in (2, 4, 4, 4, 4):
        with stopping_at(StepLog, "_add", call=failing_call):
            start().load_facts()
    run = start(as_of=datetime(2024, 3, 11, 0, 5))
    facts_df = run.load_facts()

    assert run.name == "ads_extract_20240311_0000"
    assert collect_row_multiset(
        facts_df, "ad_id", "spend", "load_id", "extract_filename"
    ) == multiset(
        ("one", 2, 1, f"{run.name}_with_origin"),
        ("other", 3, 5, f"{run.name}_with_origin"),
    )
    (rejected_row,) = run.warehouse.read("rejected_records").collect()
    assert (rejected_row.fetch_id, rejected_row.position, rejected_row.reason) == (
        11,
        1,
        "impressions is not a valid bigint",
    )
    assert '"impressions":"2.0"' in rejected_row.raw_record
    completed_steps = (
        run.steps.entries()
        .filter("status = 'S' AND started_at <= ended_at")
        .orderBy("entry")
        .collect()
    )
    assert [entry.step for entry in completed_steps] == [
        "pages",
        "flatten",
        "csv",
        "stage",
        "load",
    ]
    assert [entry.rows for entry in completed_steps] == [4, 4, 4, 4, 3]
    assert run.steps.entries().filter("status = 'I'").count() == 10


def test_later_run_updates_restated_facts_and_preserves_others(start):
    start().load_facts()
    restated_fetches = [
        make_fetch(
            60,
            1,
            1,
            make_page_body([make_ad_record("one", spend="7")]),
            fetched_at=datetime(2024, 3, 12),
        )
    ]
    facts_df = start(restated_fetches, as_of=datetime(2024, 3, 12)).load_facts()
    assert collect_row_multiset(facts_df, "ad_id", "spend", "load_dttm") == multiset(
        ("one", 7, datetime(2024, 3, 12)), ("other", 3, datetime(2024, 3, 11))
    )


def test_runs_in_same_minute_load_new_accounts_and_pages(start):
    assert collect_row_multiset(
        start(accounts=["a"]).load_facts(), "ad_id"
    ) == multiset(("one",))
    assert collect_row_multiset(
        start(accounts=["b"]).load_facts(), "ad_id"
    ) == multiset(("one",), ("other",))
    updated_fetches = [
        *FETCHES,
        make_fetch(60, 5, 1, make_page_body([make_ad_record("late")])),
    ]
    assert collect_row_multiset(
        start(updated_fetches, accounts=["b"]).load_facts(), "ad_id"
    ) == multiset(("one",), ("other",), ("late",))


def test_republishing_does_not_double_count_in_transfer_log(spark, tmp_path):
    records = [
        make_ad_record("a", record_id=i, extracted_at=datetime(2024, 1, 6 + i % 2))
        for i in range(3)
    ]
    for _ in range(2):
        jobs.extract_stage_publish(
            spark,
            write_tables(tmp_path, insight_records=records),
            output_dir=str(tmp_path),
        )
    transfer_log_df = TableStore(spark, str(tmp_path / "warehouse")).read(
        "transfer_log"
    )
    assert collect_row_multiset(
        transfer_log_df, "extract_name", "rows_processed"
    ) == multiset(("ads_extract_20240106", 2), ("ads_extract_20240107", 1))


def test_page_scan_quarantines_unusable_fetches_with_response_bodies(spark, tmp_path):
    jobs.page_scan(
        spark,
        write_tables(tmp_path / "in", report_pages=FETCHES),
        output_dir=str(tmp_path / "out"),
    )
    quarantine_df = TableStore(spark, str(tmp_path / "out")).read("unusable_fetches")
    assert collect_row_multiset(quarantine_df, "fetch_id", "body") == multiset(
        (12, FETCHES[2]["body"]), (31, '{"error": "busy"}')
    )


def test_control_logs_reconcile_without_duplicates_after_rerun(spark, tmp_path):
    requests = [*REQUESTS, make_request(6, requested_at=datetime(2024, 1, 9, 23, 59))]
    fetches = [
        *FETCHES,
        make_fetch(51, 5, 1, make_page_body([make_ad_record(None, spend="x")])),
        make_fetch(60, 6, 1, make_page_body([])),
    ]
    data_dir = write_tables(
        tmp_path / "in", report_requests=requests, report_pages=fetches
    )
    with stopping_at(TableStore, "merge_days", call=3):
        jobs.daily_run_monitoring(spark, data_dir, output_dir=str(tmp_path))
    for date_filter in ({}, {"until": date(2024, 1, 8)}):
        assert collect_row_multiset(
            jobs.daily_run_monitoring(
                spark, data_dir, output_dir=str(tmp_path), **date_filter
            )
        ) == multiset(
            (date(2024, 1, 8), 20240108, 4, 4, 2, 2, 2, 3, 1, "balanced"),
            (date(2024, 1, 9), 20240109, 0, 0, 0, 0, 0, 0, 0, "balanced"),
        )

    store = TableStore(spark, str(tmp_path / "warehouse"))
    control_logs = {
        name: logged_loads.read_control_log(store, name)
        for name in logged_loads.CONTROL_LOGS
    }
    assert [log_df.count() for log_df in control_logs.values()] == [2, 2, 2, 3]
    assert all(
        log_df.dtypes == read_table(spark, data_dir, name).dtypes
        for name, log_df in control_logs.items()
    )
    assert collect_row_multiset(
        store.read("ad_facts"), "ad_id", "spend", "load_id"
    ) == multiset(("one", 2, 20240108))

    error = control_logs["load_error_log"].filter("columnname = 'impressions'").first()
    staged_dir = tmp_path / "staging" / error.extract_filename
    lines = [
        line
        for part_file in list_visible_entries(staged_dir)
        for line in (staged_dir / part_file).read_text().splitlines()[1:]
    ]
    assert ",bad," in lines[error.linenumber - 2]


def test_select_report_filters_by_account_and_date(spark, tmp_path):
    records = [
        make_ad_record(f"{account}{day}", f"2024-01-0{day}", account_id=account)
        for account in "ab"
        for day in "123"
    ]
    data_dir = write_tables(tmp_path, insight_records=records)
    report_df = jobs.select_report(
        spark, data_dir, accounts=["a"], until=date(2024, 1, 2), fields=["ad_id"]
    )
    assert collect_row_multiset(report_df, "ad_id") == multiset(("a1",), ("a2",))
