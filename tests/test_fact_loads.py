"""Tests that fact table loads are idempotent, order-independent and safe to interrupt."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from adloom.files import HadoopDirectory
from adloom.functions.hashing import row_hash
from adloom.plans.facts import jobs, loads
from adloom.plans.facts.table import FACT_TABLE
from adloom.schemas import EXTRACT_COLUMNS, FACT_COLUMNS
from adloom.sinks.table_store import TableStore
from tests.builders import make_ad_record
from tests.support import (
    multiset,
    create_df,
    stopping_at,
    collect_row_multiset,
    write_tables,
)

MONDAY = datetime(2024, 1, 8)
TUESDAY = datetime(2024, 1, 9)


def make_staged_file(
    file_id: int, extracted_at: datetime, *records: dict
) -> list[dict]:
    lines = [
        EXTRACT_COLUMNS,
        *([record.get(name, "") for name in EXTRACT_COLUMNS] for record in records),
    ]
    file_metadata = {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "extracted_at": extracted_at,
    }
    return [
        {**file_metadata, "line_number": line_number, "raw_line": ",".join(line)}
        for line_number, line in enumerate(lines, 1)
    ]


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


def test_file_loads_are_order_independent_and_idempotent(spark, store):
    newer_lines = make_staged_file(
        2,
        TUESDAY,
        make_ad_record("a", spend="2"),
        make_ad_record("", spend="x"),
        make_ad_record("b,c"),
    )
    older_lines = make_staged_file(
        1, MONDAY, make_ad_record("a", spend="1"), make_ad_record("b", spend="1")
    )
    loads.load_staged_lines(
        store, create_df(spark, "extract_lines", newer_lines), MONDAY
    )
    loads.load_staged_lines(
        store, create_df(spark, "extract_lines", older_lines), MONDAY
    )

    assert collect_row_multiset(
        store.read(FACT_TABLE), "ad_id", "spend", "load_id"
    ) == multiset(("a", 2, 2), ("b", 1, 1))
    assert collect_row_multiset(
        store.read(loads.REJECTED_LINES_TABLE), "file_name", "line_number", "reason"
    ) == multiset(
        ("2.csv", 3, "ad_id is required; spend is not a valid decimal(18,2)"),
        ("2.csv", 4, "the line is not 39 well-formed CSV fields"),
    )
    assert collect_row_multiset(store.read(loads.TRACKER_TABLE)) == multiset(
        (1, 2, 2, 0, 2, False, None),
        (
            2,
            3,
            1,
            2,
            1,
            True,
            "2 of 3 records were rejected, over the limit of 5 percent",
        ),
    )

    tables = (FACT_TABLE, loads.REJECTED_LINES_TABLE, loads.TRACKER_TABLE)
    snapshots = [collect_row_multiset(store.read(table)) for table in tables]
    loads.load_staged_lines(
        store, create_df(spark, "extract_lines", older_lines + newer_lines), TUESDAY
    )
    assert [collect_row_multiset(store.read(table)) for table in tables] == snapshots


def test_flags_files_only_above_reject_threshold_and_reruns_are_idempotent(
    spark, tmp_path
):
    valid_record = make_ad_record("a")
    invalid_record = make_ad_record("")
    files = {
        1: [invalid_record] + [valid_record] * 19,
        2: [invalid_record] + [valid_record] * 18,
        3: [],
    }
    lines = [
        line
        for file_id, records in files.items()
        for line in make_staged_file(file_id, MONDAY, *records)
    ]
    data_dir = write_tables(tmp_path / "in", extract_lines=lines)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        tracker_df = jobs.extract_load_tracker(spark, data_dir, output_dir=output_dir)
        errors_df = jobs.extract_load_errors(spark, data_dir, output_dir=output_dir)
    assert collect_row_multiset(tracker_df, "file_id", "isbadfile") == multiset(
        (1, False), (2, True), (3, False)
    )
    assert collect_row_multiset(errors_df, "file_id", "errorreason") == multiset(
        (1, "ad_id is required"), (2, "ad_id is required")
    )


def test_row_hashes_map_one_to_one_to_fact_values(spark, sample_dir):
    facts_df = jobs.add_audit_columns(spark, sample_dir)
    projections = (FACT_COLUMNS, ["rowhash"], [*FACT_COLUMNS, "rowhash"])
    distinct_counts = {
        facts_df.select(*columns).distinct().count() for columns in projections
    }
    assert len(distinct_counts) == 1
    assert distinct_counts.pop() < facts_df.count()


def create_insight_records_df(spark, extracted_at: datetime, *records: dict):
    defaults = {
        "report_run_id": extracted_at.day,
        "extracted_at": extracted_at,
        "campaign_id": "c",
    }
    rows = [
        {"record_id": 10 * extracted_at.day + i, **defaults, **record}
        for i, record in enumerate(records)
    ]
    return create_df(spark, "insight_records", rows)


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, store):
    first_df = create_insight_records_df(
        spark,
        MONDAY,
        make_ad_record("kept"),
        make_ad_record("same", spend="1"),
        make_ad_record("changed", spend="1"),
    )
    second_df = create_insight_records_df(
        spark,
        TUESDAY,
        make_ad_record("new"),
        make_ad_record("same", spend="1.001"),
        make_ad_record("changed"),
    )
    loads.upsert_records(store, first_df, 1, MONDAY)
    snapshot = collect_row_multiset(store.read(loads.TRACKED_FACT_TABLE))

    with stopping_at(HadoopDirectory, "write_text"):
        loads.upsert_records(store, second_df, 2, TUESDAY)
    store = TableStore(spark, str(tmp_path / "store"))
    assert collect_row_multiset(store.read(loads.TRACKED_FACT_TABLE)) == snapshot

    loads.upsert_records(store, second_df, 2, TUESDAY)
    assert collect_row_multiset(
        loads.get_load_changes(store, 2),
        "ad_id",
        "spend",
        "record_id",
        "load_dttm",
        "change",
    ) == multiset(
        ("kept", None, 80, MONDAY, "kept"),
        ("same", 1, 81, MONDAY, "unchanged"),
        ("changed", None, 92, TUESDAY, "updated"),
        ("new", None, 90, TUESDAY, "inserted"),
    )
    snapshot = collect_row_multiset(store.read(loads.TRACKED_FACT_TABLE))
    loads.upsert_records(store, second_df, 2, datetime(2024, 6, 1))
    loads.upsert_records(store, first_df, 1, datetime(2024, 6, 1))
    assert collect_row_multiset(store.read(loads.TRACKED_FACT_TABLE)) == snapshot


def test_upsert_handles_null_keys_duplicates_stale_records_and_empty_loads(
    spark, store
):
    first_df = create_insight_records_df(
        spark,
        MONDAY,
        *[make_ad_record("a", spend=spend) for spend in "123"],
        make_ad_record("a", age="18-24"),
    )
    second_df = create_insight_records_df(
        spark,
        TUESDAY,
        make_ad_record("a", spend="9"),
        make_ad_record("a", age="", spend="3"),
        make_ad_record(None),
    )
    stale_df = create_insight_records_df(
        spark,
        datetime(2024, 1, 7),
        make_ad_record("a", age="18-24", spend="7"),
        make_ad_record("b", "no day"),
    )
    null_timestamp_df = create_insight_records_df(
        spark,
        TUESDAY,
        *[make_ad_record("b", spend=spend, extracted_at=None) for spend in "45"],
    )
    loads.upsert_records(store, create_insight_records_df(spark, MONDAY), 0, MONDAY)
    loads.upsert_records(store, first_df.union(first_df), 1, MONDAY)
    loads.upsert_records(
        store,
        second_df.union(second_df).union(stale_df).union(null_timestamp_df),
        2,
        TUESDAY,
    )
    loads.upsert_records(store, create_insight_records_df(spark, TUESDAY), 3, TUESDAY)

    facts_df = loads.get_load_changes(store, 2)
    assert collect_row_multiset(
        facts_df,
        "ad_id",
        "target_age_range",
        "spend",
        "record_id",
        "last_seen.record_id",
        "change",
    ) == multiset(
        ("a", None, 3, 82, 91, "unchanged"),
        ("a", "18-24", None, 83, 83, "kept"),
        ("b", None, 5, 91, 91, "inserted"),
    )
    assert collect_row_multiset(facts_df) == collect_row_multiset(
        facts_df.withColumn("rowhash", row_hash(FACT_COLUMNS))
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 0)])
def test_newer_report_overwrites_only_matching_campaign_days(spark, store, order):
    batches = [
        create_insight_records_df(
            spark,
            MONDAY,
            make_ad_record("withdrawn"),
            make_ad_record("restated"),
            make_ad_record("other day", "2024-01-06"),
        ),
        create_insight_records_df(spark, TUESDAY, make_ad_record("restated")),
    ]
    for batch_index in order:
        loads.replace_campaign_days(store, batches[batch_index])
    result_df = store.read(loads.CAMPAIGN_DAY_TABLE)
    assert collect_row_multiset(result_df, "ad_id", "record_id") == multiset(
        ("restated", 90), ("other day", 82)
    )


def test_period_report_runs_standalone_and_prunes_date_partitions(
    spark, tmp_path, store
):
    daily_metrics = [
        ("a", 4, "9", "9"),
        ("a", 5, "4", "0"),
        ("a", 7, "3", "2"),
        ("b", 8, "3", ""),
        ("a", 9, "9", "9"),
    ]
    records = [
        make_ad_record(
            ad_id,
            f"2024-01-0{day}",
            account_id="x",
            campaign_id="c",
            gender=ad_id,
            spend=spend,
            link_click=clicks,
        )
        for ad_id, day, spend, clicks in daily_metrics
    ]
    records += [
        records[2] | {"date_stop": "2024-01-08"},
        records[2] | {"ad_id": "z", "account_id": "y"},
    ]
    loads.load_staged_lines(
        store,
        create_df(spark, "extract_lines", make_staged_file(1, MONDAY, *records)),
        MONDAY,
    )

    options = {
        "facts_dir": str(tmp_path / "store"),
        "since": date(2024, 1, 7),
        "until": date(2024, 1, 8),
    }
    report_df = jobs.fact_period_report(spark, "unused", accounts=["x"], **options)
    assert collect_row_multiset(report_df) == multiset(
        ("x", "c", 2, None, 6, 2, 3.0, 1, None, 4, 0, None, 1.5)
    )
    assert {file.split("report_date=")[1][:10] for file in report_df.inputFiles()} == {
        f"2024-01-0{day}" for day in "578"
    }
    by_gender_df = jobs.fact_period_report(
        spark, "unused", level="account", breakdowns=["gender"], **options
    )
    assert collect_row_multiset(
        by_gender_df, "account_id", "gender", "spend"
    ) == multiset(("x", "a", 3), ("x", "b", 3), ("y", "a", 3))
