"""Test run reports and volume alerts against hand-calculated results in current and legacy modes."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from adloom.plans.runs import jobs, volumes
from tests.builders import make_execution, make_process
from tests.support import multiset, create_df, collect_row_multiset, write_tables

PROCESSES = [
    make_process(1, "etl_extract_fx_orders"),
    make_process(2, "etl_core_fv_sales", "core"),
]
RUN_END_PROCESS = make_process(3, "VacuumFull", "maintenance")
EXECUTION_LOG = [
    make_execution(1, 1, "2024-01-01 10:00:59", "2024-01-01 10:03:04", rows=100),
    make_execution(2, 2, "2024-01-01 10:04:00", status="F"),
    make_execution(3, 3, "2024-01-01 10:05:00", "2024-01-01 10:06:01"),
    make_execution(4, 1, "2024-01-02 10:00:00", "2024-01-02 10:01:00", rows=151),
]
CLOSED = datetime(2024, 1, 1, 10, 6, 1)
OPEN = datetime(2099, 1, 1, 0, 0, 1)
RUN_END_LABEL = "Ended 2024-01-01 02:06:01 (PST)"


@pytest.fixture
def log_dir(spark, tmp_path) -> str:
    return write_tables(
        tmp_path,
        etl_processes=[*PROCESSES, RUN_END_PROCESS],
        etl_executions=EXECUTION_LOG,
    )


def test_run_report_today(spark, log_dir):
    assert collect_row_multiset(
        jobs.run_report_today(spark, log_dir),
        "load_id",
        "run_tag",
        "area",
        "source",
        "minutes",
    ) == multiset(
        (1, RUN_END_LABEL, "1) Extract", "FN", Decimal("2.08")),
        (2, RUN_END_LABEL, "4) Core", "FV", 0),
        (3, RUN_END_LABEL, "5) Maint", "--", Decimal("1.02")),
        (4, "Partial Run", "1) Extract", "FN", 1),
    )


def test_legacy_run_report_today_adds_placeholder_and_reports_seconds_as_minutes(
    spark, log_dir
):
    first_row, *_, placeholder = rows = (
        jobs.run_report_today(spark, log_dir, legacy=True).orderBy("load_id").collect()
    )
    assert len(rows) == 5
    assert first_row.minutes == Decimal("125.08")
    assert (placeholder.activity, placeholder.start_pst) == (
        "VacuumFull",
        datetime(2098, 12, 31, 16, 0, 1),
    )


def test_run_stats(spark, log_dir):
    assert list(map(tuple, jobs.run_report_stats(spark, log_dir).collect())) == [
        (OPEN, "Partial Run", "No", 1, "0h 1m 0s", 60, 1, 0),
        (CLOSED, RUN_END_LABEL, "Yes", 5, "0h 5m 2s", 186, 2, 1),
    ]


def test_legacy_run_stats(spark, log_dir):
    open_run, closed_run = jobs.run_report_stats(spark, log_dir, legacy=True).collect()
    assert tuple(closed_run) == (CLOSED, RUN_END_LABEL, "No", 6, "0h 6m 2s", 186, 2, 1)
    assert (
        open_run.activity_instances_succeeded,
        open_run.activity_instances_failed,
    ) == (1, 1)


def test_run_end_marker_and_time_zone_are_configurable(spark, log_dir):
    stats = jobs.run_report_stats(
        spark,
        log_dir,
        count=2,
        marker="etl_extract_fx_orders",
        zone="CET",
        zone_label="CET",
    )
    assert collect_row_multiset(
        stats, "run_tag", "activity_instances_succeeded"
    ) == multiset(("Ended 2024-01-02 11:01:00 (CET)", 2))


def test_run_report_without_registered_marker(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, etl_processes=PROCESSES, etl_executions=EXECUTION_LOG
    )
    assert collect_row_multiset(
        jobs.run_report(spark, data_dir), "load_id", "runendtag"
    ) == multiset((1, OPEN), (2, OPEN), (4, OPEN))
    assert jobs.run_report(spark, data_dir, legacy=True).isEmpty()


def test_run_report_handles_failed_overlapping_unfinished_and_tied_markers(
    spark, tmp_path
):
    executions = [
        make_execution(1, 3, "2024-01-01 01:00", "2024-01-01 09:00"),
        make_execution(2, 1, "2024-01-01 02:00"),
        make_execution(3, 3, "2024-01-01 02:00", "2024-01-01 03:00", status="F"),
        make_execution(4, 1, "2024-01-01 02:00"),
        make_execution(5, 3, "2024-01-01 04:00"),
    ]
    report = jobs.run_report(
        spark,
        write_tables(
            tmp_path,
            etl_processes=[*PROCESSES, RUN_END_PROCESS],
            etl_executions=executions,
        ),
    )
    run_end = datetime(2024, 1, 1, 3)
    assert dict(report.select("load_id", "runendtag").collect()) == {
        1: run_end,
        2: run_end,
        3: run_end,
        4: OPEN,
        5: OPEN,
    }


def test_volume_alerts_on_second_day(spark, log_dir):
    (alert,) = (
        jobs.volume_alerts(spark, log_dir).filter("start_date = '2024-01-02'").collect()
    )
    assert tuple(alert)[2:] == (
        151,
        251,
        125,
        125,
        125,
        26.0,
        1,
        1.208,
        1,
        1.208,
        1,
        1.208,
    )
    assert (
        jobs.volume_alerts(spark, log_dir, legacy=True)
        .filter("start_date = '2099-01-01'")
        .count()
        == 1
    )


@pytest.mark.parametrize(("legacy", "ratio_of_empty_day"), [(False, 0.0), (True, None)])
def test_alert_thresholds_and_zero_counts(spark, legacy, ratio_of_empty_day):
    counts_by_activity = {
        "low edge": [110, 90],
        "high edge": [90, 110],
        "above": [89, 111],
        "from zero": [0, 1],
        "to zero": [8, 0],
    }
    daily_counts = create_df(
        spark,
        "activity_name string, start_date date, daily_row_count long",
        [
            (name, date(2024, 1, 1 + 9 * i), n)
            for name, counts in counts_by_activity.items()
            for i, n in enumerate(counts)
        ],
    )
    alerts = volumes.add_volume_alerts(daily_counts, legacy=legacy).filter(
        "start_date = '2024-01-10'"
    )
    assert collect_row_multiset(
        alerts, "activity_name", "one_day_avg_alert", "one_day_percent_of_avg"
    ) == multiset(
        ("low edge", 0, 0.9),
        ("high edge", 0, 1.1),
        ("above", 1, 1.11),
        ("from zero", 1, None),
        ("to zero", 1, ratio_of_empty_day),
    )
